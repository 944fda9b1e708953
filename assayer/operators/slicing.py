"""Range-partition large ordered groups into slices that each fit in one task.

Slice boundaries are sort keys taken from a hash-based sample. They affect only how work is
distributed, never the results. Unlike the boundaries of ``repartitionByRange``, they are fixed
before execution, so every branch of a query plan and every retried task sees the same slices
without persisting the input.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    get,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from assayer.functions.draws import uniform_draw
from assayer.session import cached, create_local_dataframe

# Target rows per slice. Slices grow larger if their count would otherwise exceed MAX_SLICES.
SLICE_ROWS = 32_768
# Caps the data that is collected and broadcast, regardless of input size.
MAX_SLICES = 32_768

_SAMPLES_PER_SLICE = 16
_MAX_FILTER_VALUES = 100


@dataclass(frozen=True)
class SliceBoundaries:
    """Range boundaries that split large groups into slices.

    ``cuts`` is a flat array of boundary keys, concatenated by group. ``ranges`` maps each ``_group``
    to its offset in that array (``_first_cut``) and its boundary count (``_n_cuts``).
    """

    COLUMNS = ("_first_cut", "_n_cuts", "_slice")

    by: Sequence[str]
    order: Sequence[Column]
    cuts: Column
    ranges: DataFrame
    most_cuts: int
    scan_filter: Column

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice`` by binary search: the count of group boundaries at or below the row's key."""
        rows = self._with_ranges(rows).withColumns(
            {"_key": sort_key(self.order), "_at": lit(0)}
        )
        for bit in reversed(range(self.most_cuts.bit_length())):
            candidate = col("_at") + (1 << bit)
            boundary = get(self.cuts, col("_first_cut") + candidate - 1)
            should_advance = (candidate <= col("_n_cuts")) & (boundary <= col("_key"))
            rows = rows.withColumn(
                "_at", when(should_advance, candidate).otherwise(col("_at"))
            )
        # When tracing a join key or pushing down a filter, Catalyst inlines each step into the next,
        # tripling the expression size per step. The generator acts as an optimization barrier.
        return rows.withColumn("_slice", explode(array("_at"))).drop("_key", "_at")

    def spread(self, group_data: DataFrame) -> DataFrame:
        """Replicate each group's row once per slice."""
        slice_ids = expr("explode(sequence(0, coalesce(_n_cuts, 0)))").alias("_slice")
        return self._with_ranges(group_data).select(*group_data.columns, slice_ids)

    def only_cut_groups(self, sliced_df: DataFrame) -> DataFrame:
        """Keep only the rows of groups that were split into multiple slices."""
        return sliced_df.filter(col("_n_cuts").isNotNull() & self.scan_filter)

    def look_up(
        self, rows: DataFrame, lookup_df: DataFrame, *extra_keys: str
    ) -> DataFrame:
        """Broadcast and left-join a lookup table bounded to one row per split group or per slice.

        Its ``_group`` column is a struct of the grouping columns, which makes the join null-safe.
        """
        if not self.by:
            return rows.join(
                broadcast(lookup_df.drop("_group")), list(extra_keys), "left"
            )
        keyed_df = rows.withColumn("_group", group_key(self.by))
        return keyed_df.join(
            broadcast(lookup_df), ["_group", *extra_keys], "left"
        ).drop("_group")

    def _with_ranges(self, rows: DataFrame) -> DataFrame:
        if not self.by:
            return rows.withColumns(
                {"_first_cut": lit(0), "_n_cuts": lit(self.most_cuts)}
            )
        return self.look_up(rows, self.ranges)


def find_slice_boundaries(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    rows_per_slice: int | None = None,
) -> SliceBoundaries | None:
    """Return boundaries for large groups, or ``None`` if ``by`` is set and no group needs splitting."""
    draw = uniform_draw("slices", 0, order[-1]).alias("draw")
    keyed_df = rows.select(group_key(by), sort_key(order).alias("key"), draw)
    sample = _collect_bounded_sample(keyed_df, rows_per_slice or SLICE_ROWS)

    sampled_keys = defaultdict(list)
    for group, key, _ in sample:
        sampled_keys[group].append(key)
    large_groups = {
        g: keys
        for g, keys in sampled_keys.items()
        if len(keys) >= 2 * _SAMPLES_PER_SLICE
    }
    boundaries = {
        g: sorted(keys)[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]
        for g, keys in large_groups.items()
    }
    if by and not boundaries:
        return None

    # When split groups hold a minority of the rows, a filtered rescan is cheaper than rereading
    # the full shuffle output.
    leading_keys = {group[0] for group in boundaries}
    is_selective = 2 * sum(map(len, large_groups.values())) < len(sample)
    scan_filter = lit(True)
    if (
        by
        and is_selective
        and len(leading_keys) <= _MAX_FILTER_VALUES
        and None not in leading_keys
    ):
        scan_filter = col(by[0]).isin(list(leading_keys))

    spark, (group_field, key_field, _) = rows.sparkSession, keyed_df.schema
    keys_schema = StructType().add("keys", ArrayType(key_field.dataType))
    boundary_array = create_local_dataframe(
        spark, [[list(chain(*boundaries.values()))]], keys_schema
    ).scalar()
    counts = [len(keys) for keys in boundaries.values()]
    ranges_schema = StructType(
        [group_field, *StructType.fromDDL("_first_cut int, _n_cuts int")]
    )
    ranges = create_local_dataframe(
        spark, zip(boundaries, accumulate(counts, initial=0), counts), ranges_schema
    )
    return SliceBoundaries(
        by, order, boundary_array, ranges, max(counts, default=0), scan_filter
    )


def group_key(by: Sequence[str]) -> Column:
    """Combine the grouping columns into a struct. If ``by`` is empty, all rows get key ``(0,)``."""
    return struct(*by or [lit(0)]).alias("_group")


def sort_key(order: Sequence[Column]) -> Column:
    """Combine the sort keys into a struct with the same ordering."""
    return struct(*(key.alias(f"key_{i}") for i, key in enumerate(order)))


def _collect_bounded_sample(keyed_df: DataFrame, rows_per_slice: int) -> list[Row]:
    """Collect a sample sized for ``rows_per_slice``, downsampling to stay within the size limit."""
    fraction = min(1.0, _SAMPLES_PER_SLICE / rows_per_slice)
    max_samples = MAX_SLICES * _SAMPLES_PER_SLICE
    with cached(keyed_df.filter(col("draw") < fraction)) as sample_df:
        # Most samples are small enough to skip the count() action.
        sampled_rows = sample_df.take(MAX_SLICES)
        if len(sampled_rows) < MAX_SLICES:
            return sampled_rows
        fraction *= min(1.0, 0.9 * max_samples / sample_df.count())
        return sample_df.filter(col("draw") < fraction).take(max_samples)
