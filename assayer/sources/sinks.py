"""Write results as plain Parquet tables."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from assayer.functions.columns import quoted
from assayer.sources.storage import Folder, scratch_folder, new_work_folder

# Writes a DataFrame to storage and returns a DataFrame backed by the written files.
Materializer = Callable[[DataFrame], DataFrame]


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to a new table and read it back. The path must not exist."""
    df.write.partitionBy(*partition_by).parquet(path)
    return read_with_schema_of(df, path)


def materialize_table(df: DataFrame, prefix: str, path: str | None = None) -> DataFrame:
    """Write a DataFrame to ``path`` (by default a new work directory) and read it back."""
    return write_table(df, path or new_work_folder(df.sparkSession, prefix))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize_table` whose tables are deleted on exit."""
    table_ids = count()
    with scratch_folder(spark) as scratch_dir:
        yield lambda df: write_table(df, f"{scratch_dir}/{next(table_ids)}")


def append_missing(
    df: DataFrame, path: str, key: Sequence[str], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append rows whose key is not yet in the table, and return the full table.

    Existing rows are never modified. Spark only commits complete files, so a rerun after a failure
    at any point appends exactly the missing rows. Concurrent writers are not supported.
    """
    missing_df = df
    if Folder(df.sparkSession, path).exists():
        missing_df = df.join(
            read_with_schema_of(df, path).select(*key), list(key), "left_anti"
        )
    # The default committer algorithm would also commit the output of tasks completed by a killed
    # run, duplicating the rows that are now being written again.
    writer = missing_df.write.option(
        "mapreduce.fileoutputcommitter.algorithm.version", 2
    )
    writer.mode("append").partitionBy(*partition_by).parquet(path)
    return read_with_schema_of(df, path)


def read_with_schema_of(df: DataFrame, path: str) -> DataFrame:
    """Read a table with the schema and column order of ``df``, even if it has no data files."""
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    if stored_df.columns == df.columns:
        return stored_df
    return stored_df.selectExpr(*map(quoted, df.columns))
