"""Wine data preparation: column profiling, feature vectors, train/test splits and CV folds.

Splits are written as two Parquet partitions, ``split=train`` and ``split=test``, under ``output``
or a new work folder.
"""

from pyspark.sql import DataFrame, SparkSession

from assayer.operators import features, profiling, splits
from assayer.sources.sinks import write_table
from assayer.sources.storage import new_work_folder
from assayer.sources.tables import (
    LABEL,
    MEASURES,
    read_rated_wines,
    read_table,
    read_wine_records,
    read_wines,
)

HASH_WIDTHS = tuple(1 << bits for bits in range(4, 19))


def wine_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of profiling statistics for each feature column and the label.

    Null and non-finite values are counted separately and excluded from the other statistics.
    """
    profile = profiling.profile_columns(
        read_wines(spark, data_dir), [*MEASURES, LABEL], LABEL
    )
    return profile.withColumnRenamed("label_corr", "quality_corr")


def approx_split_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 31 approximate quantiles of each feature's finite values (32 equal-frequency bins)."""
    return profiling.split_candidates(read_wines(spark, data_dir), MEASURES)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wine's feature array, in ``MEASURES`` order, and its label.

    The array is null if any feature is missing; ``n_missing`` counts the missing features.
    """
    assembled = features.assemble_features(read_wines(spark, data_dir), MEASURES)
    return assembled.select("sample_id", "features", "n_missing", LABEL)


def hashed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero entries of each wine's hashed feature vector, including its vineyard.

    Strings are hashed without normalization, and missing features are omitted.
    """
    hashed = features.hash_features(
        read_wine_records(spark, data_dir), MEASURES, ["vineyard"]
    )
    return features.with_sparse_entries(hashed).select(
        "sample_id", "slots", "amounts", LABEL
    )


def hash_width_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feature hash collisions for each vector size in ``HASH_WIDTHS``.

    Smaller vectors make the model cheaper, but risk collisions among features and vineyards.
    """
    samples = read_table(spark, data_dir, "wine_samples")
    return features.hash_collisions(samples, MEASURES, "vineyard", HASH_WIDTHS)


def random_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the wines approximately 80/20. Assignments are stable as the table grows."""
    split_df = _write_split(
        splits.random_split(read_wine_records(spark, data_dir), "sample_id"), output
    )
    return split_df.select("sample_id", LABEL, "split")


def exact_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Randomly split the wines 80/20 into train and test sets of exact sizes."""
    split_df = _write_split(
        splits.exact_split(read_wines(spark, data_dir), "sample_id"), output
    )
    return split_df.select("sample_id", LABEL, "split", "n_test")


def stratified_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the labeled wines 80/20, stratified by grade."""
    wines = read_wine_records(spark, data_dir)
    split_df = _write_split(splits.stratified_split(wines, "sample_id", LABEL), output)
    count_exprs = ("label_rows AS grade_rows", "label_test_rows AS grade_test_rows")
    return split_df.selectExpr("sample_id", LABEL, "split", *count_exprs)


def contiguous_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the rated wines to five balanced, contiguous folds ordered by ``sample_id``."""
    folds_df = splits.assign_contiguous_folds(
        read_rated_wines(spark, data_dir), "sample_id"
    )
    return folds_df.select("sample_id", "fold", "fold_rows")


def stable_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the rated wines to five random folds. Assignments are stable as the table grows."""
    folds_df = splits.assign_folds(read_rated_wines(spark, data_dir), "sample_id")
    return folds_df.select("sample_id", "fold")


def _write_split(wines: DataFrame, output: str | None) -> DataFrame:
    return write_table(
        wines, output or new_work_folder(wines.sparkSession, "split"), ["split"]
    )
