from itertools import product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from assayer.llm import quality, queries, toxicity
from assayer.llm.chain import compute_marginals
from assayer.llm.samples import SampleLimit, labelled_sample
from assayer.session import create_local_dataframe
from tests.llm.corpus import (
    create_documents_df,
    random_text,
    collect_sorted_rows,
    with_edge_case_rows,
)
from tests.support import data_dir

LABELS_SCHEMA = "doc_id long, mark int"


def test_labelled_sample_respects_limits_without_truncating_texts(spark):
    docs = create_documents_df(
        spark,
        with_edge_case_rows(
            [f"{n % 2} {'x' * 98}" for n in range(200)] + ["y" * 5_000]
        ),
    )
    label_rows = [(n, n % 2) for n in range(201)] + [
        (1, 0),
        (2, None),
        (4, 7),
        (None, 1),
        (999, 1),
    ]
    labels = create_local_dataframe(spark, label_rows, LABELS_SCHEMA)
    for limit, rows_per_class in [
        (SampleLimit(7, 4_000), 7),
        (SampleLimit(500, 1_250), 12),
    ]:
        sample = labelled_sample(docs, labels, "mark", limit)
        assert sample == labelled_sample(docs.repartition(4), labels, "mark", limit)
        assert sorted(zip(*sample.to_pydict().values())) == [
            (f"{label} {'x' * 98}", label)
            for label in (0, 1)
            for _ in range(rows_per_class)
        ]


@pytest.mark.parametrize(
    ("query", "column"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_accuracy(spark, query, column):
    labels = queries.read(spark, data_dir("sf0.1"), "labels")
    held_out_df = (
        query(spark, data_dir("sf0.1")).filter("held_out").join(labels, "doc_id")
    )
    outcomes = np.array(collect_sorted_rows(held_out_df, column, "predicted"))
    assert (outcomes[:, 0] == outcomes[:, 1]).mean() >= 0.98


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path, query):
    input_dir = data_dir("sf0.001")
    held_out = F.crc32(col("doc_id").cast("string")) % 5 == 0
    flipped = {
        c: when(held_out, 1 - col(c)).otherwise(col(c)) for c in ("quality", "toxic")
    }
    queries.read(spark, input_dir, "labels").withColumns(flipped).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    queries.read(spark, input_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    baseline, actual = (
        collect_sorted_rows(query(spark, d), "doc_id", "held_out", "score")
        for d in (input_dir, str(tmp_path))
    )
    assert np.allclose(baseline, actual)
    assert all(
        is_held_out == (crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, is_held_out, _ in baseline
    )


def test_models_handle_empty_labels_and_empty_input(spark):
    docs = create_documents_df(spark, [(1, "some text"), (2, None)])
    labels = create_local_dataframe(spark, [], LABELS_SCHEMA)
    network = quality.fit_quality(docs, labels, "mark")
    tagger = toxicity.fit_from_labels(docs, labels, "mark")
    assert collect_sorted_rows(quality.score_quality(docs, network), "score") == [
        (0.5,),
        (0.5,),
    ]
    assert (
        toxicity.tag_toxicity(docs, tagger)
        .filter("score > 1e-9 OR size(spans) > 0")
        .isEmpty()
    )
    assert quality.score_quality(docs.limit(0), network).isEmpty()
    assert toxicity.tag_toxicity(docs.limit(0), tagger).isEmpty()


def random_network(seed):
    rng = np.random.default_rng(seed)
    return quality.QualityModel(
        *(rng.normal(0, 0.3, w.shape) for w in quality._init_model(rng))
    )


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = random_network(1)
    chunks = rng.integers(257, size=(quality.CHUNK_BYTES, 6))
    targets = np.array([0, 1, 1])

    def compute_loss(network):
        features = network.features(network.responses(chunks).max(axis=0))
        probs = network.probability(features.reshape(3, 2, -1).mean(axis=1))
        return -np.log(np.where(targets, probs, 1 - probs)).mean()

    for name, gradient in (
        quality._compute_gradients(model, chunks, targets)._asdict().items()
    ):
        delta = 1e-7 * rng.normal(size=gradient.shape)
        perturbed = model._replace(**{name: getattr(model, name) + delta})
        assert compute_loss(perturbed) - compute_loss(model) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


@pytest.mark.parametrize("size", [1, 127, 128, 129, 248, 249, 700])
def test_every_byte_affects_quality_score(size):
    texts = ["a" * size, *("a" * i + "b" + "a" * (size - i - 1) for i in range(size))]
    baseline_score, *mutated_scores = random_network(2).score(pa.array(texts))
    assert baseline_score not in mutated_scores


def test_quality_score_is_independent_of_other_documents(spark):
    model = random_network(3)
    docs = with_edge_case_rows([random_text(0, 50), random_text(1, 200_000)])
    scores = collect_sorted_rows(
        quality.score_quality(create_documents_df(spark, docs), model), "*"
    )
    unbatched_scores = [
        (n, model.score(pa.array([text or ""]))[0]) for n, text in docs if n is not None
    ]
    assert np.allclose(scores, sorted(unbatched_scores))


@pytest.mark.parametrize("lengths", [(1,), (2,), (7,), (3, 1, 1, 6), (8, 5)])
def test_marginals_match_enumeration(lengths):
    rng = np.random.default_rng(sum(lengths))
    transitions = rng.normal(0, 2, (2, 2))
    emissions = [rng.normal(0, 3, n) for n in lengths]
    marginals = []
    transition_counts = np.zeros((2, 2))
    for scores in emissions:
        paths = np.array(list(product((0, 1), repeat=len(scores))))
        weights = np.exp(
            paths @ scores + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        weights /= weights.sum()
        marginals += list(weights @ paths)
        np.add.at(transition_counts, (paths[:, :-1], paths[:, 1:]), weights[:, None])
    is_sequence_start = np.concatenate([np.arange(n) == 0 for n in lengths])
    actual = compute_marginals(
        np.concatenate(emissions), transitions, is_sequence_start
    )
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


@pytest.mark.parametrize("supervision", ["spans", "labels"])
def test_tagger_returns_character_spans_for_edge_case_and_long_texts(
    spark, supervision
):
    # "Grobnik" and "zarf" are insults made up for the test.
    rows = []
    for n in range(200):
        prefix = random_text(n, 30, 300)
        insult = ["", "", "grobnik", "Zarf grobnik", "zarf"][n % 5]
        spans = [(len(prefix) + 1, len(prefix) + 1 + len(insult))] if insult else []
        rows.append(
            (
                n,
                f"{prefix} {insult} {random_text(n + 500, 30, 300)}",
                spans,
                int(bool(insult)),
            )
        )
    schema = (
        "doc_id long, text string, spans array<struct<start long, end long>>, toxic int"
    )
    train_df = create_local_dataframe(spark, rows, schema)
    if supervision == "spans":
        model = toxicity.fit_from_spans(train_df)
    else:
        model = toxicity.fit_from_labels(train_df, train_df)

    long_text = random_text(0, 200_000)
    docs = with_edge_case_rows(
        [
            "wé \U0001f600 GROBNIK, zarf! lo",
            "zarf",
            "grobnik ka",
            f"{long_text} zarf",
            long_text,
        ]
    )
    docs_df = create_documents_df(spark, docs)
    tagged = toxicity.tag_toxicity(docs_df, model).collect()
    span_texts = {
        r.doc_id: [docs[r.doc_id][1][s.start : s.end] for s in r.spans]
        for r in tagged
        if r.spans
    }
    assert span_texts == {
        0: ["GROBNIK, zarf"],
        1: ["zarf"],
        2: ["grobnik"],
        3: ["zarf"],
    }
    assert len(tagged) == len(docs) - 1
    assert all(
        0.5 <= row.score <= 1 if row.spans else 0 <= row.score < 0.1 for row in tagged
    )
    scores_df = docs_df.dropna(subset="doc_id").select(
        toxicity.toxicity_score(col("text"), model)
    )
    assert np.allclose(
        sorted(scores_df.collect()), sorted((row.score,) for row in tagged)
    )


def test_tagger_learns_word_stem_and_toxicity_threshold_from_labels(spark):
    # "Grobnik" is an insult made up for the test. Each occurrence has a unique suffix.
    def make_text(n, n_insults):
        insults = (
            f"grobnik{n}x{k} {random_text(9 * n + k, 5, 300)}" for k in range(n_insults)
        )
        return " ".join([random_text(-n, 60, 300), *insults])

    counts = [3, 1, *[0] * 8] * 30
    rows = [(n, make_text(n, count), int(count > 1)) for n, count in enumerate(counts)]
    train_df = create_local_dataframe(
        spark, rows, "doc_id long, text string, toxic int"
    )
    model = toxicity.fit_from_labels(train_df, train_df)

    test_df = create_documents_df(
        spark, [(count, make_text(1_000 + count, count)) for count in (0, 1, 3)]
    )
    tagged = toxicity.tag_toxicity(test_df, model).selectExpr(
        "doc_id", "score >= 0.5", "size(spans)"
    )
    assert collect_sorted_rows(tagged, "*") == [
        (0, False, 0),
        (1, False, 1),
        (3, True, 3),
    ]
