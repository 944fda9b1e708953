"""Strict CSV readers and writers for well-formed delimited files.

A malformed line fails the read. For files that may be corrupt, use :mod:`raw_files`, which allows
lines to be parsed individually and quarantined.
"""

import csv
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    replace,
    try_url_decode,
    when,
)

from assayer.functions.columns import as_column, quoted
from assayer.functions.numeric import finite_or_null
from assayer.functions.text import INTEGER_FIELD, is_full_match, parse_number
from assayer.sources.drive_models import DriveModels
from assayer.sources.score_lines import FAILED_FIELD, SCORE_FIELD
from assayer.sources.storage import escape_glob
from assayer.sources.tables import LABEL, MEASURES
from assayer.sources.wine_lines import SEPARATOR

_WINE_TYPES = {"sample_id": "bigint", **dict.fromkeys(MEASURES, "double"), LABEL: "int"}


def read_delimited(
    spark: SparkSession, path: str, sep: str = SEPARATOR, schema: str | None = None
) -> DataFrame:
    """Read delimited UTF-8 files that each have a header row.

    If a schema is given, every file's header must match its column names. Otherwise the schema is
    inferred, which requires an extra pass over the files.
    """
    reader = spark.read.options(
        sep=sep, header=True, mode="FAILFAST", enforceSchema=False
    )
    # With column pruning, Spark would validate headers only for the columns that a query uses.
    reader = reader.option("columnPruning", False)
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def read_by_header(
    spark: SparkSession,
    path: str,
    sep: str = SEPARATOR,
    text_columns: Sequence[str] = (),
) -> DataFrame:
    """Read the files under a directory and union them by header name, so column order may vary.

    A column is cast to ``bigint`` or ``double`` if its values in all files fit that type, unless it
    is listed in ``text_columns``. Empty fields and columns missing from a file are null. Quoted
    fields may contain separators, doubled quotes and line breaks.
    """
    first_splits = spark.read.text(path, recursiveFileLookup=True).filter(
        "_metadata.file_block_start = 0"
    )
    numbered = first_splits.select(
        "value", source_path().alias("file"), monotonically_increasing_id().alias("n")
    )
    headers = numbered.groupBy("file").agg(min_by("value", "n").alias("header"))
    # Safe to collect: this returns one path per file, which Spark's file listing already holds.
    files_by_header = sorted(
        headers.groupBy("header").agg(collect_list("file")).collect()
    )
    if not files_by_header:
        raise ValueError(f"there is no file with a header in {path}")

    def read_file_group(header: str, files: list[str]) -> DataFrame:
        names = next(csv.reader([header], delimiter=sep))
        reader = spark.read.options(
            sep=sep, header=True, mode="FAILFAST", multiLine=True, escape='"'
        )
        string_schema = ", ".join(f"{quoted(name)} string" for name in names)
        return reader.csv([escape_glob(file) for file in files], schema=string_schema)

    raw_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        starmap(read_file_group, files_by_header),
    )
    types = raw_df.agg(
        *(_infer_narrowest_type(as_column(name)) for name in raw_df.columns)
    ).first()
    casts = {
        name: as_column(name).cast(dtype) for name, dtype in zip(raw_df.columns, types)
    }
    return raw_df.withColumns(
        {name: casts[name] for name in casts if name not in text_columns}
    )


def read_positional(
    spark: SparkSession,
    path: str,
    columns: Mapping[int, tuple[str, str]],
    sep: str = ",",
) -> DataFrame:
    """Read headerless files under a directory, selecting fields by position.

    ``columns`` maps a zero-based index to a column name and type. Empty and missing fields are
    null, unmapped fields are ignored, and ``source_path`` holds each row's source file.
    """
    schema = ", ".join(f"field_{index} string" for index in range(max(columns) + 1))
    raw_df = spark.read.csv(path, schema=schema, sep=sep, recursiveFileLookup=True)
    casts = [
        col(f"field_{index}").cast(dtype).alias(name)
        for index, (name, dtype) in columns.items()
    ]
    return raw_df.select(*casts, source_path().alias("source_path"))


def source_path() -> Column:
    """Return the URL-decoded path of each row's source file."""
    return expr("url_decode(replace(_metadata.file_path, '+', '%2B'))")


def attach_priors(df: DataFrame, models: DriveModels, source: Column) -> DataFrame:
    """Add the drive model matched in ``source`` and its class counts. Fails if none matches."""
    unknown_model_error = raise_error(
        concat(lit("no listed drive model is named in: "), source)
    )
    model = coalesce(models.named_in(source), unknown_model_error)
    return models.with_counts(df.withColumn("drive_model", model))


def header_name(column: str) -> str:
    """Return the header name that lab files use for a column."""
    if column not in MEASURES:
        return column
    return "pH" if column == "ph" else column.replace("_", " ")


def write_wine_folder(
    wines: DataFrame, path: str, rows_per_file: int = 5_000_000
) -> None:
    """Export wines as lab files with quoted headers. Missing values become empty fields."""
    header = SEPARATOR.join(
        f'"{header_name(c)}"' if c in MEASURES else c for c in _WINE_TYPES
    )
    values = [
        finite_or_null(name) if name in MEASURES else col(name) for name in _WINE_TYPES
    ]
    # All values are numeric, so quoting is disabled and the header names can be pre-quoted.
    writer = wines.select(*values).toDF(*header.split(SEPARATOR)).write
    writer.options(
        sep=SEPARATOR, header=True, quote="", maxRecordsPerFile=rows_per_file
    ).csv(path)


def read_wine_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read exported lab files, validating each header and restoring the table's column names."""
    schema = ", ".join(
        f"`{header_name(name)}` {dtype}" for name, dtype in _WINE_TYPES.items()
    )
    return read_delimited(spark, path, schema=schema).toDF(*_WINE_TYPES)


def write_score_folders(disk_scores: DataFrame, path: str) -> None:
    """Export disk scores as headerless CSV files, partitioned by drive model."""
    score = finite_or_null("score").alias("score")
    export_df = disk_scores.select(
        "disk_id", "scored_at", score, "failed", "drive_model"
    )
    export_df.write.partitionBy("drive_model").csv(path)


def read_score_folders(
    spark: SparkSession, path: str, models: DriveModels
) -> DataFrame:
    """Read exported score files and add class counts for the model in each directory name."""
    columns = {
        0: ("disk_id", "bigint"),
        SCORE_FIELD: ("score", "double"),
        FAILED_FIELD: ("failed", "int"),
    }
    partition_value = expr(
        "substring_index(split_part(source_path, '/', -2), 'drive_model=', -1)"
    )
    # Spark escapes some characters in partition directory names.
    unescaped = try_url_decode(replace(partition_value, lit("+"), lit("%2B")))
    scores = read_positional(spark, path, columns)
    scores = scores.withColumn("source_path", coalesce(unescaped, partition_value))
    return attach_priors(scores, models, col("source_path")).drop("source_path")


def _infer_narrowest_type(field: Column) -> Column:
    """Return an aggregate expression naming the narrowest type that fits all of a field's values."""
    integer_value = when(is_full_match(field, INTEGER_FIELD), field.try_cast("bigint"))
    return (
        when(count(field) == 0, "string")
        .when(count(integer_value) == count(field), "bigint")
        .when(count(parse_number(field)) == count(field), "double")
        .otherwise("string")
    )
