"""Deterministic, size-limited samples of labelled texts for training classifiers."""

from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct, xxhash64

from assayer.llm.words import select_texts
from assayer.session import create_local_dataframe


class SampleLimit(NamedTuple):
    """Maximum number of rows and bytes of text to sample per class."""

    rows: int = 2_500
    text_bytes: int = 10 << 20


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    sample_limit: SampleLimit,
    *extra_columns: str,
) -> pa.RecordBatch:
    """Sample documents, returning full ``text``, ``label`` and extra columns in pseudorandom order.

    ``labels[label_column]`` labels documents 0 or 1; nulls and other values are ignored, and
    conflicting labels resolve to 1. Sampling uses only ids and sizes, so unsampled texts are never
    shuffled or collected. Rows are deduplicated by id, keeping the text that sorts first.
    """
    spark = docs.sparkSession
    texts = select_texts(docs, *extra_columns)
    doc_labels = labels.select(
        col("doc_id").cast("long"), col(label_column).cast("int").alias("label")
    )
    doc_labels = (
        doc_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    doc_labels = doc_labels.join(
        texts.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    order = [xxhash64("doc_id"), "doc_id"]
    negatives, positives = (
        doc_labels.filter(f"label = {n}").orderBy(*order).limit(sample_limit.rows)
        for n in (0, 1)
    )

    def join_texts(labelled_ids: list) -> DataFrame:
        return texts.join(
            broadcast(
                create_local_dataframe(spark, labelled_ids, "doc_id long, label int")
            ),
            "doc_id",
        )

    candidates = join_texts(negatives.union(positives).collect()).groupBy(
        "doc_id", "label"
    )
    sizes = candidates.agg(F.max(octet_length("text")).alias("size")).select(
        order[0], "*"
    )
    bytes_by_label, selected = Counter(), []
    for _, doc_id, label, size in sorted(sizes.collect()):
        if bytes_by_label[label] + size <= sample_limit.text_bytes:
            bytes_by_label[label] += size
            selected.append((doc_id, label))

    first_row = F.min(struct("text", "label", *extra_columns)).alias("row")
    deduplicated = (
        join_texts(selected)
        .groupBy("doc_id")
        .agg(first_row)
        .select(order[0].alias("draw"), "row.*")
    )
    sample = deduplicated.toArrow().sort_by("draw").drop_columns("draw")
    return pa.record_batch(
        [column.combine_chunks() for column in sample], schema=sample.schema
    )
