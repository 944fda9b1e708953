"""Detect training documents that contain benchmark items.

Benchmark items are stored in a BM25 index. Each document passage is run as a query and retrieves the
items for which it reaches a minimum fraction of the item's self-match score. Candidates are then
verified by the n-gram overlap of their question and answer with the text around the passage.

The corpus is never shuffled. The index is broadcast to the tasks in shards of bounded size.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    log1p,
    regexp_extract_all,
    row_number,
    size,
    struct,
    xxhash64,
)

from assayer.llm.steps import WorkerBroadcast, stored_steps
from assayer.llm.wand import PostingIndex
from assayer.llm.words import (
    ALPHANUMERIC,
    Words,
    coverage_mask,
    hash_ngrams,
    map_texts,
    ranges,
    select_texts,
)
from assayer.operators.running import add_running_totals
from assayer.operators.skew import look_up
from assayer.session import create_local_dataframe
from assayer.sources.sinks import Materializer, materialize_table

# Word limit per broadcast index shard, exceeded by at most one item. Each shard of a larger
# benchmark requires its own pass over the corpus.
SHARD_WORDS = 1_000_000
# Maximum words per index entry. Passages overlap by the same amount, so any entry quoted in a
# document is fully contained in one passage.
ENTRY_WORDS = 64
PASSAGE_WORDS = 192

# Standard BM25 parameters for term frequency saturation and length normalisation.
_K1, _B = 1.2, 0.75
_LEAKS_SCHEMA = (
    "doc_id long, item_id long, passage_start long, score double, "
    "question_overlap double, answer_overlap double"
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for reporting a benchmark item as leaked.

    A passage must reach ``min_score`` of an entry's self-match BM25 score. N-grams of ``gram_words``
    words found near the passage must then cover ``min_overlap`` of both the question and the answer,
    or ``question_alone`` of the question. Items shorter than ``min_words`` are never reported because
    they would match by chance.
    """

    min_score: float = 0.5
    min_overlap: float = 0.5
    question_alone: float = 0.8
    gram_words: int = 4
    min_words: int = 5

    def holds(
        self, question_overlap: float | None, answer_overlap: float | None
    ) -> bool:
        """Return whether the overlaps indicate a leak. An overlap is None if that part is empty."""
        both_match = all(
            overlap >= self.min_overlap
            for overlap in (question_overlap, answer_overlap)
            if overlap is not None
        )
        return both_match or (question_overlap or 0.0) >= self.question_alone


def as_completions(benchmark: DataFrame) -> DataFrame:
    """Convert ``text`` items to completion tasks, using the last quarter of the words as the answer."""
    words = benchmark.select(
        "item_id", regexp_extract_all("text", lit(r"\S+"), 0).alias("w")
    )
    question_length = "size(w) - size(w) div 4"
    return words.selectExpr(
        "item_id",
        f"array_join(slice(w, 1, {question_length}), ' ') AS question",
        f"array_join(slice(w, {question_length} + 1, size(w)), ' ') AS answer",
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per document and leaked benchmark item ``(item_id, question, answer)``.

    Each row describes the best-matching passage: its word offset, normalised BM25 ``score``, and
    question and answer overlaps (null for an empty part). Ties go to the earliest passage. Matching
    ignores case and ASCII punctuation. Null texts, questions and answers are treated as empty, and
    empty documents never match. Duplicate documents and items count once; those with a null id are
    dropped. Texts and items are never truncated. The result is empty if there are no items.
    """
    spark = docs.sparkSession
    with stored_steps(spark) as materialize:
        indexed_items = _index(items, rule, materialize)
        shard_results = [create_local_dataframe(spark, [], _LEAKS_SCHEMA)]
        for (shard_id,) in indexed_items.select("shard").distinct().collect():
            broadcast_shard = WorkerBroadcast(
                spark,
                _IndexShard(indexed_items.filter(col("shard") == shard_id).toArrow()),
            )
            search = partial(_find_batch_leaks, shared=broadcast_shard, rule=rule)
            shard_results.append(
                materialize(map_texts(select_texts(docs), search, _LEAKS_SCHEMA))
            )
            broadcast_shard.release()
        total_overlap = expr(
            "coalesce(question_overlap, 0) + coalesce(answer_overlap, 0)"
        )
        sort_order = [total_overlap.desc(), desc("score"), "passage_start"]
        rank = row_number().over(
            Window.partitionBy("doc_id", "item_id").orderBy(*sort_order)
        )
        ranked = reduce(DataFrame.unionByName, shard_results).withColumn("place", rank)
        return materialize_table(ranked.filter("place = 1").drop("place"), "leaks")


def _index(items: DataFrame, rule: LeakRule, materialize: Materializer) -> DataFrame:
    """Build the index: one row per item with its word hashes, ``shard`` and postings."""
    hash_words = arrow_udf(_to_word_hash_lists, "array<long>")
    text_columns = [
        coalesce(name, lit("")).alias(name) for name in ("question", "answer")
    ]
    prepared = (
        items.select(col("item_id").cast("long"), *text_columns).dropna().distinct()
    )
    prepared = prepared.withColumns(
        {name: hash_words(name) for name in ("question", "answer")}
    )
    with_counts = prepared.selectExpr("*", "size(question) + size(answer) AS n_words")
    with_counts = with_counts.withColumn(
        "item", struct("item_id", xxhash64("question", "answer"))
    )
    valid_items = materialize(
        with_counts.filter(col("n_words") >= max(rule.min_words, 1))
    )

    with_offsets = add_running_totals(
        valid_items, [], [xxhash64("item")], {"words": col("n_words")}
    )
    sharded = with_offsets.withColumn("shard", expr(f"words_before div {SHARD_WORDS}"))
    indexed = sharded.join(_build_postings(valid_items, materialize), "item")
    return materialize(
        indexed.select("shard", "item_id", "question", "answer", "postings")
    )


def _build_postings(items: DataFrame, materialize: Materializer) -> DataFrame:
    """Compute each item's BM25 weights by entry and term, normalised to sum to 1 per entry.

    Statistics are computed over all items. The last entry of a long item overlaps the previous one,
    because a short trailing entry could match by chance.
    """
    start = f"greatest(least(entry * {ENTRY_WORDS}, n_words - {ENTRY_WORDS}), 0) + 1"
    entries = items.withColumn(
        "entry", expr(f"explode(sequence(0, int((n_words - 1) div {ENTRY_WORDS})))")
    ).selectExpr(
        "item", "entry", f"slice(concat(question, answer), {start}, {ENTRY_WORDS}) AS w"
    )
    n_entries, mean_length = entries.agg(count("*"), avg(size("w"))).first()
    terms = entries.selectExpr(
        "item", "entry", "size(w) AS length", "explode(w) AS term"
    )
    term_freqs = materialize(terms.groupBy(*terms.columns).agg(count("*").alias("tf")))
    doc_freqs = term_freqs.groupBy("term").agg(count("*").alias("df"))

    tf = col("tf")
    df = col("df")
    length = col("length")
    idf = log1p((n_entries - df + 0.5) / (df + 0.5))
    weight = (
        idf * tf * (_K1 + 1) / (tf + _K1 * (1 - _B + _B * length / (mean_length or 1)))
    )
    normalised_weight = weight / F.sum(weight).over(Window.partitionBy("item", "entry"))
    weighted_terms = look_up(term_freqs, doc_freqs, ["term"]).withColumn(
        "share", normalised_weight
    )
    return weighted_terms.groupBy("item").agg(
        collect_list(struct("entry", "term", "share")).alias("postings")
    )


def _tokenize_words(texts: pa.Array) -> Words:
    return Words(pc.utf8_lower(texts), ALPHANUMERIC)


def _to_word_hash_lists(texts: pa.Array) -> pa.Array:
    words = _tokenize_words(texts)
    return pa.ListArray.from_arrays(
        words.bounds.astype(np.int32), words.names().view(np.int64)
    )


class _IndexShard:
    """A shard of items and their inverted index, sorted by posting count to tighten block bounds."""

    def __init__(self, items: pa.Table) -> None:
        posting_counts = pc.list_value_length(items["postings"])
        items = items.take(pc.sort_indices(posting_counts)).combine_chunks()
        postings = items["postings"].chunk(0)
        entries, terms, weights = (
            field.to_numpy() for field in postings.flatten().flatten()
        )
        item_indices = postings.value_parent_indices().to_numpy()
        keys, entry_ids = np.unique(item_indices << 32 | entries, return_inverse=True)
        self.index = PostingIndex(terms.view(np.uint64), entry_ids, weights)
        self.item_of_entry = keys >> 32
        self.items = items.select(["item_id", "question", "answer"])

    def item(self, entry_id: int) -> tuple[int, np.ndarray, np.ndarray]:
        """Return the item id, question word hashes and answer word hashes for an index entry."""
        item_id, *parts = (
            column[self.item_of_entry[entry_id]] for column in self.items.columns
        )
        return item_id.as_py(), *(
            part.values.to_numpy().view(np.uint64) for part in parts
        )


def _find_batch_leaks(
    batch: pa.RecordBatch, shared: WorkerBroadcast, rule: LeakRule
) -> list:
    shard = shared.value
    words = _tokenize_words(batch["text"])
    unique_hashes, codes = words.distinct_names()
    posting_list_ids = shard.index.lists_of(unique_hashes)[codes]

    stride = PASSAGE_WORDS - ENTRY_WORDS
    n_passages = np.maximum(-(-(words.counts - ENTRY_WORDS) // stride), 1)
    rows = np.repeat(np.arange(len(batch)), n_passages)
    starts = words.bounds[rows] + ranges(np.zeros_like(n_passages), n_passages) * stride
    ends = np.minimum(starts + PASSAGE_WORDS, words.bounds[rows + 1])
    indexed_positions = np.flatnonzero(posting_list_ids >= 0)
    term_starts, term_ends = np.searchsorted(indexed_positions, [starts, ends])
    query_ids = np.repeat(np.arange(len(starts)), term_ends - term_starts)
    terms = posting_list_ids[
        indexed_positions[ranges(term_starts, term_ends - term_starts)]
    ]

    leaks = []
    for passage, entry_id, score in zip(
        *shard.index.search(query_ids, terms, rule.min_score - 1e-9)
    ):
        item_id, question, answer = shard.item(entry_id)
        row = rows[passage]
        margin = len(question) + len(answer)
        doc_start, doc_end = words.bounds[row : row + 2]
        context = codes[
            max(starts[passage] - margin, doc_start) : min(
                ends[passage] + margin, doc_end
            )
        ]
        overlaps = [
            _ngram_overlap(part, unique_hashes[context], rule.gram_words)
            for part in (question, answer)
        ]
        if rule.holds(*overlaps):
            location = (
                batch["doc_id"][row].as_py(),
                item_id,
                starts[passage] - doc_start,
            )
            leaks.append((*location, round(score, 9), *overlaps))
    return [list(column) for column in zip(*leaks)] or [[]] * 6


def _ngram_overlap(
    item_words: np.ndarray, text_words: np.ndarray, ngram_size: int
) -> float | None:
    """Return the fraction of ``item_words`` covered by n-grams that also occur in ``text_words``."""
    if not len(item_words):
        return None
    n = min(ngram_size, len(item_words))
    match_starts = np.flatnonzero(
        np.isin(hash_ngrams(item_words, n), hash_ngrams(text_words, n))
    )
    return float(coverage_mask(len(item_words), match_starts, match_starts + n).mean())
