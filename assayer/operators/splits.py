"""Reproducible train/test splits and cross-validation folds.

Rows need a unique ``key``. Assignments depend on the keys and the seed, never on
partitioning or row order.
"""

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, floor, lit, row_number, when

from assayer.functions.draws import shuffle_key, uniform_draw
from assayer.operators.running import split_into_ranges, with_rank

TRAIN, TEST = "train", "test"
TEST_FRACTION = 0.2
RANDOM_SPLIT_SEED = 57104


class TrainTestSplit(NamedTuple):
    """The training and test DataFrames of a split."""

    train: DataFrame
    test: DataFrame


def separate_train_test(df: DataFrame) -> TrainTestSplit:
    """Separate a DataFrame into training and test sets by its ``split`` column."""
    return TrainTestSplit(
        *(df.filter(col("split") == subset).drop("split") for subset in (TRAIN, TEST))
    )


def random_split(
    df: DataFrame,
    key: str,
    test_share: float = TEST_FRACTION,
    seed: int = RANDOM_SPLIT_SEED,
) -> DataFrame:
    """Add ``split``, sampled independently per row. Adding or removing rows never reassigns others."""
    is_test = uniform_draw("split", seed, key) < float(_as_fraction(test_share))
    return df.withColumn("split", _split_label(is_test))


def exact_split(
    df: DataFrame, key: str, test_share: float = TEST_FRACTION, seed: int = 0
) -> DataFrame:
    """Add ``split`` with exactly ``n_test`` test rows: ``test_share`` of the total, rounded up."""

    def compute_split_sizes(n: int) -> tuple[int, int]:
        n_test = math.ceil(n * _as_fraction(test_share))
        return n_test, n - n_test

    range_index, (n_test, _) = split_into_ranges(
        df, _random_sort_keys("split", seed, key), compute_split_sizes
    )
    return df.withColumns(
        {"split": _split_label(range_index == 0), "n_test": lit(n_test).cast("bigint")}
    )


def stratified_split(
    df: DataFrame,
    key: str,
    label: str,
    test_share: float = TEST_FRACTION,
    seed: int = 0,
) -> DataFrame:
    """Like :func:`exact_split`, but allocate the test rows proportionally across labels.

    Adds ``split``, ``label_rows`` and ``label_test_rows``. Quotas use the largest remainder method:
    each is rounded down, and leftover rows go to the largest remainders, with ties broken by the
    lower label. Rows with a null label are dropped.
    """
    labelled = df.filter(col(label).isNotNull())
    quotas = _compute_label_quotas(labelled, label, test_share)
    ranked = with_rank(
        labelled, [label], _random_sort_keys("split", seed, key), group_data=quotas
    )
    is_test = col("rows_before") < col("label_test_rows")
    return ranked.withColumn("split", _split_label(is_test)).drop(
        "rows_before", "rows_total"
    )


def assign_folds(df: DataFrame, key: str, n_folds: int = 5, seed: int = 0) -> DataFrame:
    """Add ``fold``, sampled independently per row. Needs no shuffle, but fold sizes vary randomly."""
    return df.withColumn(
        "fold", floor(uniform_draw("fold", seed, key) * n_folds).cast("int")
    )


def assign_contiguous_folds(df: DataFrame, key: str, n_folds: int = 5) -> DataFrame:
    """Split rows in key order into folds whose sizes differ by at most one, larger folds first.

    Adds ``fold`` and its size, ``fold_rows``.
    """
    return _assign_ordered_folds(df, [col(key)], n_folds)


def assign_shuffled_folds(
    df: DataFrame, key: str, n_folds: int = 5, seed: int = 0
) -> DataFrame:
    """Like :func:`assign_contiguous_folds`, but in random order."""
    return _assign_ordered_folds(df, _random_sort_keys("fold", seed, key), n_folds)


def _assign_ordered_folds(
    df: DataFrame, sort_keys: list[Column], n_folds: int
) -> DataFrame:
    if n_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    fold, fold_sizes = split_into_ranges(
        df,
        sort_keys,
        lambda n: [n // n_folds + (i < n % n_folds) for i in range(n_folds)],
    )
    fold_rows = lit(fold_sizes)[col("fold")].cast("bigint")
    return df.withColumn("fold", fold).withColumn("fold_rows", fold_rows)


def _compute_label_quotas(df: DataFrame, label: str, test_share: float) -> DataFrame:
    """Compute each label's test row count. The unpartitioned windows hold only one row per label."""
    label_counts = df.groupBy(label).agg(count("*").alias("label_rows"))
    global_window = Window.partitionBy()
    numerator, denominator = _as_fraction(test_share).as_integer_ratio()
    n_test = expr(f"(n * {numerator} + {denominator - 1}) div {denominator}")
    allocations = (
        label_counts.withColumn("n", F.sum("label_rows").over(global_window))
        # The product of two row counts can overflow a long.
        .withColumn("n_test", n_test.cast("decimal(18, 0)")).selectExpr(
            "*", "n_test * label_rows div n AS whole", "n_test * label_rows % n AS rest"
        )
    )
    n_unallocated = col("n_test") - F.sum("whole").over(global_window)
    remainder_rank = row_number().over(global_window.orderBy(desc("rest"), label))
    quota = col("whole") + (remainder_rank <= n_unallocated).cast("int")
    return allocations.select(label, "label_rows", quota.alias("label_test_rows"))


def _random_sort_keys(purpose: str, seed: int, key: str) -> list[Column]:
    return [shuffle_key(purpose, seed, key), col(key)]


def _split_label(is_test: Column) -> Column:
    return when(is_test, TEST).otherwise(TRAIN)


def _as_fraction(test_share: float) -> Fraction:
    if not 0 < test_share < 1:
        raise ValueError("the test share must lie strictly between 0 and 1")
    return Fraction(test_share).limit_denominator(100_000)
