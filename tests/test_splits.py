import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from assayer.operators import splits
from assayer.plans import preparation
from assayer.session import create_local_dataframe
from tests.support import assert_same_rows, collect_by_key, data_dir


def assert_test_fraction_near_one_fifth(rows) -> None:
    n_test = sum(row.split == "test" for row in rows)
    assert abs(n_test - len(rows) / 5) <= 2.4 * math.sqrt(len(rows))


@pytest.mark.parametrize(
    "split",
    [preparation.random_split, preparation.exact_split, preparation.stratified_split],
)
def test_splits_are_unbiased_by_id_and_quality_and_written_as_partitions(
    spark, tmp_path, split
):
    wines_df = split(spark, data_dir("sf0.01"), f"{tmp_path}/sets")
    rows = sorted(collect_by_key(wines_df, "sample_id").values())
    for start in range(0, len(rows) - 500, 500):
        assert_test_fraction_near_one_fifth(rows[start : start + 500])
    for quality in (4, 5, 6, 7):
        assert_test_fraction_near_one_fifth(
            [row for row in rows if row.quality == quality]
        )
    for split_name in ("train", "test"):
        written_df = spark.read.parquet(f"{tmp_path}/sets/split={split_name}")
        assert "alcohol" in written_df.columns
        assert written_df.count() == sum(row.split == split_name for row in rows)


def test_random_split_is_stable_as_table_grows(spark):
    small_df = splits.random_split(spark.range(500), "id")
    large_df = splits.random_split(spark.range(0, 900, 1, 3), "id")
    assert_same_rows(small_df, large_df.filter("id < 500"))
    assert (
        small_df.collect()
        != splits.random_split(spark.range(500), "id", seed=1).collect()
    )


@pytest.mark.parametrize(
    ("n", "share", "n_test"), [(1, 0.2, 1), (15, 0.2, 3), (501, 0.3, 151)]
)
def test_exact_split_has_exact_sizes(spark, small_tasks, n, share, n_test):
    rows = splits.exact_split(spark.range(n), "id", share).collect()
    assert sum(row.split == "test" for row in rows) == n_test
    assert [row.n_test for row in rows] == [n_test] * n


def test_splits_do_not_depend_on_partitioning_or_slicing(spark, request):
    def compute_splits(df):
        labelled_df = df.withColumn("label", col("id") % 3)
        exact_df = splits.exact_split(df, "id")
        folds_df = splits.assign_shuffled_folds(df, "id")
        stratified_df = splits.stratified_split(labelled_df, "id", "label")
        return [split_df.toArrow() for split_df in (exact_df, folds_df, stratified_df)]

    expected_splits = compute_splits(spark.range(600))
    request.getfixturevalue("small_tasks")
    for actual, expected in zip(
        compute_splits(spark.range(599, -1, -1, 5)), expected_splits
    ):
        assert_same_rows(actual, expected)


def test_stratified_quotas_use_largest_remainder_method(spark, small_tasks):
    sizes = {3: 1, 4: 12, 5: 12, 6: 200, 7: 12, 9: 2, None: 5}
    labels = [label for label, size in sizes.items() for _ in range(size)]
    df = create_local_dataframe(spark, enumerate(labels), "id bigint, label int")
    rows = splits.stratified_split(df, "id", "label").collect()

    # The test set needs 48 of 239 rows, and the floored quotas sum to 46. Three labels tie on the
    # largest remainder, so the two lowest each get one of the remaining rows.
    quotas = {3: 0, 4: 3, 5: 3, 6: 40, 7: 2, 9: 0}
    assert len(rows) == 239
    assert Counter(row.label for row in rows if row.split == "test") == Counter(quotas)
    assert all(
        (r.label_rows, r.label_test_rows) == (sizes[r.label], quotas[r.label])
        for r in rows
    )


@pytest.mark.parametrize(
    ("n", "sizes"), [(3, [1, 1, 1]), (13, [3, 3, 3, 2, 2]), (400, [80] * 5), (0, [])]
)
def test_contiguous_folds_are_balanced_with_larger_folds_first(
    spark, small_tasks, n, sizes
):
    ids_df = spark.range(n).select((col("id") * col("id") - 50).alias("id"))
    rows = sorted(splits.assign_contiguous_folds(ids_df, "id").collect())
    expected = [(fold, size) for fold, size in enumerate(sizes) for _ in range(size)]
    assert [(row.fold, row.fold_rows) for row in rows] == expected


def test_stable_folds_are_roughly_balanced_and_depend_only_on_id(spark):
    folds_df = preparation.stable_folds(spark, data_dir("sf0.01"))
    sizes = dict(folds_df.groupBy("fold").count().collect())
    assert sizes == pytest.approx(
        dict.fromkeys(range(5), sum(sizes.values()) / 5), rel=0.1
    )
    subset_df = folds_df.filter("sample_id < 3000")
    assert_same_rows(
        splits.assign_folds(subset_df.drop("fold"), "sample_id"), subset_df
    )


def test_random_split_rejects_out_of_range_test_share(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        splits.random_split(spark.range(3), "id", test_share=20)
