import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from assayer.llm import components, queries, simhash
from assayer.llm.steps import stored_steps
from assayer.session import create_local_dataframe
from tests.llm.corpus import (
    ascii_lower,
    create_documents_df,
    random_text,
    collect_sorted_rows,
    with_edge_case_rows,
    split_words,
)
from tests.support import data_dir


def reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    bit_counts = [
        int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def brute_force_groups(fingerprints, max_distance):
    """Compare all pairs and return each row's id, fingerprint and connected component's minimum id."""
    hashes = np.array([fingerprint for _, fingerprint in fingerprints], np.uint64)
    adjacency = np.bitwise_count(hashes[:, None] ^ hashes) <= max_distance
    labels, previous_labels = np.array([doc_id for doc_id, _ in fingerprints]), None
    while not np.array_equal(labels, previous_labels):
        labels, previous_labels = (
            np.where(adjacency, labels, labels.max()).min(axis=1),
            labels,
        )
    return sorted((*row, label) for row, label in zip(fingerprints, labels))


def collect_unsigned(groups_df):
    return sorted(
        (doc_id, fingerprint % 2**64, label)
        for doc_id, fingerprint, label in groups_df.collect()
    )


def test_matches_brute_force_with_edge_cases_and_many_duplicates(spark):
    base = random_text(0, 600)
    texts = [base, base.upper(), "Two words", random_text(1, 200_000), *[base] * 30]
    docs = with_edge_case_rows(
        texts + [f"{base} {random_text(seed, 2)}" for seed in range(80)]
    )
    fingerprints = [
        (doc_id, reference_simhash(text)) for doc_id, text in docs if doc_id is not None
    ]
    assert collect_unsigned(
        simhash.near_duplicates(create_documents_df(spark, docs))
    ) == brute_force_groups(fingerprints, 2)


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_grouping_matches_brute_force_with_skewed_segments(spark, max_distance):
    rng, hashes = random.Random(max_distance), []
    for size, max_flips in [(250, 6)] + [(4, 3)] * 100:
        centre = rng.getrandbits(64)
        for _ in range(size):
            flipped_bits = rng.sample(
                rng.choice([range(64), range(30, 64)]), rng.randint(0, max_flips)
            )
            hashes.append(centre ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = list(enumerate(hashes))
    signed_rows = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in fingerprints
    ]
    df = create_local_dataframe(spark, signed_rows, "doc_id long, fingerprint long")
    assert collect_unsigned(
        simhash.group_fingerprints(df, max_distance)
    ) == brute_force_groups(fingerprints, max_distance)


def test_labels_propagate_along_long_chains_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(components, "TASK_EDGES", 1)
    nodes = spark.range(30_002).selectExpr("id AS node", "100000 - id AS label")
    edges = (
        spark.range(30_000).filter("id != 9999").selectExpr("id AS a", "id + 1 AS b")
    )
    with stored_steps(spark) as materialize:
        labelled_df = components.propagate_min_labels(
            nodes, edges.repartition(5), materialize
        )
        component_sizes = collect_sorted_rows(labelled_df.groupBy("label").count(), "*")
    assert component_sizes == [(69_999, 1), (70_000, 20_001), (90_001, 10_000)]


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_near_duplicate_groups_match_brute_force_on_stored_documents(spark):
    input_dir = data_dir("sf0.01")
    docs = collect_sorted_rows(
        queries.read(spark, input_dir, "documents"), "doc_id", "text"
    )
    expected = brute_force_groups(
        [(doc_id, reference_simhash(text)) for doc_id, text in docs], 2
    )
    actual = collect_sorted_rows(queries.near_duplicate_groups(spark, input_dir), "*")
    assert actual == [
        (doc_id, f"{fingerprint:016x}", label)
        for doc_id, fingerprint, label in expected
    ]
