import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from assayer.llm import queries
from assayer.llm.packing import assemble_sequences, pack
from assayer.llm.packing_plan import best_fit, plan_packing
from assayer.llm.tokens import tokenize
from assayer.session import create_local_dataframe
from tests.llm.corpus import (
    create_documents_df,
    random_text,
    collect_sorted_rows,
    with_edge_case_rows,
)
from tests.support import data_dir

HISTOGRAMS = st.dictionaries(st.integers(1, 40), st.integers(1, 12), max_size=15)


def tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(docs, path, max_length):
    tokenizer, pieces = Tokenizer.from_file(path), []
    for doc_id, text in (doc for doc in docs if doc[0] is not None):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(token_ids), max_length):
            piece = np.array(token_ids[start : start + max_length], "<u4")
            pieces.append(
                (doc_id, start // max_length, start, len(piece), piece.tobytes())
            )
    return sorted(pieces)


def count_sequences(packed_df, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets[sequence_id] and offset + length <= capacity
        end_offsets[sequence_id] += length
    return len(end_offsets)


@settings(max_examples=200, deadline=None)
@given(HISTOGRAMS)
def test_plan_assigns_every_piece_exactly_once(histogram):
    assigned_counts = Counter()
    for pieces, repeats in plan_packing(histogram, 40):
        assert repeats > 0 and 0 < sum(pieces.elements()) <= 40
        assigned_counts.update(
            {length: count * repeats for length, count in pieces.items()}
        )
    assert assigned_counts == Counter(histogram)


@settings(max_examples=200, deadline=None)
@given(HISTOGRAMS)
def test_histogram_best_fit_matches_per_piece_best_fit(histogram):
    gaps = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        gaps = sorted([*gaps, 40])
        gaps[next(i for i, gap in enumerate(gaps) if gap >= length)] -= length
    planned_gaps = [
        40 - sum(p.elements())
        for p, repeats in best_fit(histogram, 40)
        for _ in range(repeats)
    ]
    assert sorted(planned_gaps) == sorted(gap for gap in gaps if gap < 40)


def test_exact_fit_plan_is_compact_and_uses_fewer_sequences_than_best_fit():
    histogram = {51: 6 * 10**9, 27: 6 * 10**9, 26: 6 * 10**9, 23: 12 * 10**9}
    plan = plan_packing(histogram, 100)
    assert len(plan) == 2 and sum(repeats for _, repeats in plan) == 9 * 10**9
    assert sum(repeats for _, repeats in best_fit(histogram, 100)) == 11 * 10**9


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_pieces_match_full_text_tokenization(spark, name, by_word):
    edge_case_text = (
        "It's 12,5 <|endoftext|>x e \u0301 ΟΔΟΣ İ a\u2003b\x1cc \u00a0 don 't "
        + "y" * 5_000
    )
    docs = with_edge_case_rows(
        [edge_case_text, random_text(0, 20_000), "a " * 63, "a " * 64, "a " * 127]
    )
    pieces = tokenize(
        create_documents_df(spark, docs), tokenizer_path(name), 64, 0, by_word
    )
    assert collect_sorted_rows(pieces, "*") == expected_pieces(
        docs, tokenizer_path(name), 64
    )


def test_packing_is_independent_of_partitioning_with_edge_cases_and_skew(spark):
    rows = [(n, 0, 7 if n % 3 else n % 20 + 1, "old", "kept") for n in range(600)]
    rows += [rows[1], (None, None, 5, "old", "kept")] + [
        (-1, 0, n, "old", "kept") for n in (None, 0, 21)
    ]
    pieces = create_local_dataframe(
        spark, rows, "doc_id long, piece int, length int, offset string, rank string"
    )
    packed_df = pack(pieces, 20)
    repacked_df = pack(pieces.repartition(5), 20)
    assert Counter(packed_df.collect()) == Counter(repacked_df.collect())
    assert packed_df.filter("rank = 'kept'").count() == len(rows)
    assert (
        collect_sorted_rows(
            packed_df.filter("sequence_id IS NULL AND offset IS NULL"), "doc_id"
        )
        == [(-1,)] * 3
    )
    count_sequences(packed_df.filter("sequence_id IS NOT NULL"), 20)


def test_assembled_sequences_contain_pieces_at_assigned_offsets(spark):
    docs = create_documents_df(spark, [(n, random_text(n, n)) for n in range(30)])
    packed_df = pack(tokenize(docs, tokenizer_path(), 32, 0, by_word=True), 32)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert piece.offset in sequence.starts
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)


def test_empty_input_returns_no_rows(spark):
    assert pack(queries.tokenize_into_pieces(create_documents_df(spark, []))).isEmpty()


def test_packing_is_near_optimal_on_stored_documents(spark):
    input_dir = data_dir("sf0.01")
    docs = collect_sorted_rows(
        queries.read(spark, input_dir, "documents"), "doc_id", "text"
    )
    pieces = expected_pieces(docs, tokenizer_path(), 2048)
    packed_df = queries.packed_pieces(spark, input_dir)
    actual = collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    )
    assert actual == [(*piece, zlib.crc32(token_ids)) for *piece, token_ids in pieces]
    assert (
        count_sequences(packed_df, 2048) <= sum(piece[3] for piece in pieces) / 2048 + 2
    )
