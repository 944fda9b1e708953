"""Pack document pieces into as few fixed-capacity training sequences as possible.

Pieces of equal length are interchangeable, so a single plan is computed for the whole corpus from
the length histogram (see :mod:`packing_plan`). The n-th piece of each length is assigned to the
plan's n-th slot for that length.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from assayer.functions.columns import quoted
from assayer.llm.packing_plan import PackingPattern, plan_packing
from assayer.session import create_local_dataframe
from assayer.sources.sinks import materialize_table

CAPACITY = 2048

_PLACEMENT_COLUMNS = ("sequence_id", "offset")
_SLOTS_SCHEMA = "length long, first_rank long, last_rank long, first_sequence long, each long, base long"


def pack(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    key_columns: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence.

    Pieces in a sequence are contiguous from offset 0, with a total ``length`` of at most
    ``capacity``. Pieces of equal length are assigned by a hash of ``key_columns``, so the result does
    not depend on row order or partitioning. Duplicate rows each get their own slot. Both columns are
    null for pieces whose length is null, below 1 or above the capacity. All input columns are
    preserved, except that existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    passthrough_columns = [
        quoted(name)
        for name in pieces.columns
        if name.lower() not in _PLACEMENT_COLUMNS
    ]
    rows = pieces.select(
        col("length").cast("long"),
        struct(*key_columns).alias("key"),
        struct(*passthrough_columns).alias("row"),
    )
    rows = materialize_table(rows, "pieces")
    valid_rows = rows.filter(col("length").between(1, capacity))
    histogram = dict(valid_rows.groupBy("length").count().collect())
    slots = create_local_dataframe(
        pieces.sparkSession,
        _generate_slots(plan_packing(histogram, capacity)),
        _SLOTS_SCHEMA,
    )

    ranked = _rank_within_length(rows, n_buckets=isqrt(sum(histogram.values())) + 1)
    join_condition = (ranked.length == slots.length) & expr(
        "rank BETWEEN first_rank AND last_rank"
    )
    return ranked.join(broadcast(slots), join_condition, "left").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div each AS sequence_id",
        "base + (rank - first_rank) % each * row.length AS offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate the binary ``ids`` of packed pieces per sequence, with their offsets as ``starts``."""
    parts = array_sort(collect_list(struct("offset", "ids"))).alias("parts")
    sequences = (
        packed_pieces.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(parts)
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("parts.offset").alias("starts")
    )


def _rank_within_length(df: DataFrame, n_buckets: int) -> DataFrame:
    """Assign a zero-based rank per length by ranking within salted buckets and adding bucket offsets.

    With sqrt(n) buckets for n pieces, both windows are limited to about sqrt(n) rows per partition.
    """
    salted = df.withColumn("bucket", pmod(xxhash64("key"), lit(n_buckets)))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("bucket"))
    bucket_sizes = salted.groupBy("length", "bucket").count()
    bucket_offsets = bucket_sizes.select(
        "length", "bucket", (running_count - col("count")).alias("before")
    )
    local_rank = (
        row_number().over(Window.partitionBy("length", "bucket").orderBy("key")) - 1
    )
    ranked = salted.withColumn("place", local_rank).join(
        bucket_offsets, ["length", "bucket"], "left"
    )
    return ranked.selectExpr("length", "row", "before + place AS rank")


def _generate_slots(patterns: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and sequence placement for each piece length in each pattern."""
    assigned_counts, first_sequence = Counter(), 0
    for pieces, repeats in patterns:
        base_offset = 0
        for length, per_sequence in sorted(pieces.items(), reverse=True):
            first_rank = assigned_counts[length]
            assigned_counts[length] += per_sequence * repeats
            yield length, first_rank, assigned_counts[
                length
            ] - 1, first_sequence, per_sequence, base_offset
            base_offset += per_sequence * length
        first_sequence += repeats
