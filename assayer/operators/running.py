"""Ranks and running totals over ordered groups of any size.

A window function sorts an entire group in one task. To avoid that bottleneck, large groups are
range-partitioned into slices (see :mod:`slicing`). The window is evaluated per slice, and the
results are then offset by the totals of the preceding slices.
"""

from bisect import bisect_right
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate, takewhile

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, row_number, struct

from assayer.operators.slicing import (
    SliceBoundaries,
    find_slice_boundaries,
    group_key,
    sort_key,
)
from assayer.session import cached

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


def add_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    sums: Mapping[str, Column],
    *,
    maxima: Mapping[str, Column] | None = None,
    group_data: DataFrame | None = None,
    small_groups: bool = False,
) -> DataFrame:
    """Add running totals (excluding the current row) and group totals to each row.

    ``order`` holds non-null ascending sort keys, the last of which must be unique within a group.
    Each entry of ``sums`` adds ``<name>_before`` (0 on a group's first row) and ``<name>_total``.
    Each entry of ``maxima`` adds ``<name>_before`` (null on a group's first row).

    ``group_data`` must have at most one row per group. It is left-joined per slice, which reuses
    the window's shuffle and keeps large groups distributed. Set ``small_groups`` when every group
    is known to fit in one task, to skip the sampling pass that detects large groups.
    """
    partition_cols, maxima = list(by), maxima or {}
    value_cols = {f"_{name}": value for name, value in {**sums, **maxima}.items()}
    boundaries = None if small_groups else find_slice_boundaries(df, by, order)
    if boundaries:
        df = boundaries.assign(df)
        partition_cols = [*by, "_slice"]

    # Repartition first to keep the derived columns and sort keys out of the shuffle.
    partitioned_df = df.repartition(*partition_cols).withColumns(value_cols)
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    result = partitioned_df.withColumns(_build_window_totals(window, sums, maxima))
    if group_data is not None:
        result = result.join(
            boundaries.spread(group_data) if boundaries else group_data,
            partition_cols,
            "left",
        )
    if boundaries:
        result = _add_slice_offsets(
            result, df.withColumns(value_cols), boundaries, sums, maxima
        )
    return result.drop(*SliceBoundaries.COLUMNS, *value_cols)


def with_rank(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    group_data: DataFrame | None = None,
) -> DataFrame:
    """Add ``rows_before`` (the 0-based rank within the group) and ``rows_total`` (the group size)."""
    return add_running_totals(df, by, order, {"rows": lit(1)}, group_data=group_data)


def split_into_ranges(
    df: DataFrame, order: Sequence[Column], get_sizes: Callable[[int], Sequence[int]]
) -> tuple[Column, list[int]]:
    """Split the ordered rows into contiguous ranges sized by ``get_sizes(row_count)``.

    Returns an expression for each row's 0-based range index, and the range sizes. Only the boundary
    keys are looked up, by counting rows per slice and sorting the few slices that contain a
    boundary. The full rows are neither shuffled nor sorted.
    """
    key = sort_key(order)
    sliced_df = (
        find_slice_boundaries(df, [], order)
        .assign(df)
        .select("_slice", key.alias("key"))
    )
    with cached(sliced_df) as keys_df:
        counts = dict(keys_df.groupBy("_slice").count().collect())
        slice_sizes = [
            counts.get(slice_id, 0) for slice_id in range(max(counts, default=0) + 1)
        ]
        *slice_starts, row_count = accumulate(slice_sizes, initial=0)
        range_sizes = list(get_sizes(row_count))

        range_starts = []
        for row_idx in takewhile(
            lambda row_idx: row_idx < row_count, accumulate(range_sizes)
        ):
            slice_id = bisect_right(slice_starts, row_idx) - 1
            range_starts.append((slice_id, row_idx - slice_starts[slice_id]))
        start_keys = _get_keys_at_positions(keys_df, range_starts)

    key_type = sliced_df.schema["key"].dataType
    boundary_checks = (
        key >= struct(*map(lit, start_keys[start])).cast(key_type)
        for start in range_starts
    )
    return sum((check.cast("int") for check in boundary_checks), lit(0)), range_sizes


def _get_keys_at_positions(
    keys_df: DataFrame, positions: list[tuple[int, int]]
) -> dict[tuple[int, int], Row]:
    """Return the sort key at each ``(slice_id, offset)`` position."""
    if not positions:
        return {}
    row_offset = row_number().over(Window.partitionBy("_slice").orderBy("key")) - 1
    matched_df = (
        keys_df.filter(col("_slice").isin([slice_id for slice_id, _ in positions]))
        .withColumn("position", row_offset)
        .filter(
            " OR ".join(
                f"_slice = {slice_id} AND position = {offset}"
                for slice_id, offset in positions
            )
        )
    )
    return {(slice_id, offset): key for slice_id, key, offset in matched_df.collect()}


def _build_window_totals(
    window: WindowSpec, sums: Mapping, maxima: Mapping
) -> dict[str, Column]:
    preceding_frame = window.rowsBetween(*_PRECEDING_ROWS)
    full_frame = window.rowsBetween(*_ALL_ROWS)
    totals = {
        f"{name}_before": F.max(f"_{name}").over(preceding_frame) for name in maxima
    }
    zero = lit(0)
    for name in sums:
        sum_expr = F.sum(f"_{name}")
        totals[f"{name}_before"] = coalesce(sum_expr.over(preceding_frame), zero)
        totals[f"{name}_total"] = sum_expr.over(full_frame)
    return totals


def _add_slice_offsets(
    windowed_df: DataFrame,
    sliced_df: DataFrame,
    boundaries: SliceBoundaries,
    sums: Mapping,
    maxima: Mapping,
) -> DataFrame:
    """Convert slice-level totals to group-level totals for groups with multiple slices."""
    agg_exprs = [f"sum(_{name}) AS _{name}" for name in sums]
    agg_exprs += [f"max(_{name}) AS _{name}" for name in maxima]
    split_groups_df = boundaries.only_cut_groups(sliced_df)
    slice_totals_df = split_groups_df.groupBy(*boundaries.by, "_slice").agg(
        *map(expr, agg_exprs)
    )
    cross_slice_totals = _build_window_totals(
        Window.partitionBy(*boundaries.by).orderBy("_slice"), sums, maxima
    )
    offset_cols = [
        total.alias(f"_outer_{name}") for name, total in cross_slice_totals.items()
    ]
    offsets_df = slice_totals_df.select(
        group_key(boundaries.by), "_slice", *offset_cols
    )

    merge_exprs = {
        f"{name}_before": f"greatest({name}_before, _outer_{name}_before)"
        for name in maxima
    }
    for name in sums:
        merge_exprs[f"{name}_before"] = (
            f"coalesce(_outer_{name}_before, 0) + {name}_before"
        )
        merge_exprs[f"{name}_total"] = f"coalesce(_outer_{name}_total, {name}_total)"
    return (
        boundaries.look_up(windowed_df, offsets_df, "_slice")
        .withColumns({name: expr(sql) for name, sql in merge_exprs.items()})
        .drop(*(f"_outer_{name}" for name in cross_slice_totals))
    )
