"""Table schemas, with batch and streaming readers.

Each table is stored at ``<data_dir>/<name>.parquet``, as a single file or a directory. Explicit
schemas avoid a Spark job for schema inference and make reads fail early on schema drift.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from assayer.functions.numeric import all_finite, is_finite

# Wine lab measures, in the order used by the lab files and by every weight vector.
MEASURES = (
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
)
LABEL = "quality"

# Maximum files per trigger, so that a backlog is processed in bounded micro-batches.
FILES_PER_TRIGGER = 1_000

_MEASURES_SCHEMA = ", ".join(f"{measure} double" for measure in MEASURES)

SCHEMAS = {
    "wine_lines": "line_id bigint, file_name string, line_no int, raw_line string",
    "wine_samples": (
        "sample_id bigint, winery_id bigint, vineyard string, tested_at timestamp, "
        f"{_MEASURES_SCHEMA}, quality int"
    ),
    "linear_models": "winery_id bigint, intercept double, weights array<double>",
    "tree_nodes": (
        "node_id bigint, tree_id bigint, winery_id bigint, is_root boolean, feature string, "
        "threshold double, left_id bigint, right_id bigint, n_samples bigint, "
        "mean_quality double, mse double"
    ),
    "tuning_runs": (
        "run_id bigint, search_id bigint, grid_index int, param_name string, "
        "param_value double, metric string"
    ),
    "holdout_predictions": (
        "prediction_id bigint, run_id bigint, fold int, quality int, prediction double, "
        "scored_at timestamp"
    ),
    "drive_models": (
        "drive_model string, match_order int, pop bigint, pos bigint, sample_pop bigint, "
        "sample_pos bigint"
    ),
    "disk_scores": (
        "disk_id bigint, drive_model string, score double, failed int, scored_at timestamp"
    ),
    "score_lines": (
        "line_id bigint, disk_id bigint, source_path string, scored_at timestamp, raw_line string"
    ),
    "batches": "batch_id bigint, file_class string, factor int, started_at timestamp",
    "batch_files": (
        "file_id bigint, batch_id bigint, disk_id bigint, size_blocks bigint, file_path string, "
        "written_at timestamp"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the storage path of a table."""
    return f"{data_dir}/{name}.parquet"


def read_with_table_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet data from any path using the named table's schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as stored, without deduplicating redelivered rows."""
    return read_with_table_schema(spark, table_path(data_dir, name), name)


def stream_table(
    spark: SparkSession,
    input_dir: str,
    name: str,
    files_per_delivery: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Stream a table's Parquet files as they arrive in a directory or its subdirectories."""
    # With the default maxFileAge, Spark silently skips files a week older than the newest one.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_delivery, maxFileAge="36500d"
    )
    return reader.schema(SCHEMAS[name]).parquet(input_dir, recursiveFileLookup=True)


def read_wine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read distinct wine samples, for queries that also need the string columns.

    Deduplicating on entire rows allows hash aggregation.
    """
    return read_table(spark, data_dir, "wine_samples").distinct()


def read_wines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read wine samples deduplicated by ID. Only the columns in use are read and shuffled."""
    return read_table(spark, data_dir, "wine_samples").dropDuplicates(["sample_id"])


def filter_complete_wines(samples: DataFrame) -> DataFrame:
    """Return deduplicated samples whose measures are all finite. Supports streaming DataFrames."""
    return samples.filter(all_finite(MEASURES)).dropDuplicates(["sample_id"])


def filter_rated_wines(samples: DataFrame) -> DataFrame:
    """Return the complete samples that have a quality label. Supports streaming DataFrames."""
    return filter_complete_wines(samples.filter(col(LABEL).isNotNull()))


def read_complete_wines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read complete wine samples for model scoring."""
    return filter_complete_wines(read_table(spark, data_dir, "wine_samples"))


def read_rated_wines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read complete, labelled wine samples for model training."""
    return filter_rated_wines(read_table(spark, data_dir, "wine_samples"))


def filter_usable_predictions(predictions: DataFrame) -> DataFrame:
    """Return deduplicated, finite predictions that have a label. Supports streaming DataFrames."""
    valid_df = predictions.filter(col(LABEL).isNotNull() & is_finite("prediction"))
    return valid_df.dropDuplicates(["prediction_id"])


def read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the holdout predictions from past tuning runs that are valid for evaluation."""
    return filter_usable_predictions(read_table(spark, data_dir, "holdout_predictions"))


def deduplicate_files(write_log: DataFrame, *extra_columns: str) -> DataFrame:
    """Return a write log's distinct files with their batch, disk, size and any extra columns."""
    columns = ["file_id", "batch_id", "disk_id", "size_blocks", *extra_columns]
    return write_log.select(*columns).distinct()


def read_files(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Read deduplicated file records from ``batch_files``."""
    return deduplicate_files(read_table(spark, data_dir, "batch_files"), *extra_columns)
