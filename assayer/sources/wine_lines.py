"""Parse and ingest raw lines from wine lab files, and infer each file's schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    get,
    min_by,
    posexplode_outer,
    size,
    split,
    struct,
    translate,
    when,
)

from assayer.functions import text
from assayer.functions.numeric import all_finite
from assayer.sources.ingest import Ingested, ingest
from assayer.sources.tables import LABEL, MEASURES

SEPARATOR = ";"
BYTE_ORDER_MARK = "\ufeff"

_DATA_LINE_PATTERN = (
    f"(?:{text.NUMBER_FIELD}{SEPARATOR}){{{len(MEASURES)}}}{text.INTEGER_FIELD}"
)


def parse_wine_lines(lines: DataFrame) -> DataFrame:
    """Add a ``status`` to every line and, for ``ok`` lines, the typed measures and label.

    Other statuses are ``blank``, ``field_count`` (wrong number of fields), ``header`` and
    ``bad_value``. Value ranges are not validated. Supports streaming DataFrames.
    """
    raw_line = col("raw_line")
    fields = col("_fields")
    types = {**dict.fromkeys(MEASURES, "double"), LABEL: "int"}
    casts = [
        f"try_cast(if(_numeric, get(_fields, {index}), null) AS {dtype}) AS {name}"
        for index, (name, dtype) in enumerate(types.items())
    ]
    is_numeric = text.is_full_match(raw_line, _DATA_LINE_PATTERN)
    split_df = lines.withColumns(
        {"_fields": split(raw_line, SEPARATOR), "_numeric": is_numeric}
    )
    typed_df = split_df.selectExpr("*", *casts)

    status = (
        when(col(LABEL).isNotNull() & all_finite(MEASURES), "ok")
        .when(text.trim_field(raw_line) == "", "blank")
        .when(size(fields) != len(types), "field_count")
        .when(
            text.trim_field(get(fields, len(MEASURES))).isin(LABEL, f'"{LABEL}"'),
            "header",
        )
        .otherwise("bad_value")
    )
    value_exprs = [f"if(status = 'ok', {name}, null) AS {name}" for name in types]
    return typed_df.withColumn("status", status).selectExpr(
        *lines.columns, "status", *value_exprs
    )


def ingest_wine_lines(
    lines: DataFrame, path: str, key: Sequence[str] = ("line_id",)
) -> Ingested:
    """Incrementally ingest new lines and quarantine those that do not match the schema."""
    return ingest(parse_wine_lines(lines), path, key, harmless=("blank", "header"))


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """Return the name, value counts by kind and inferred type of each column in each file.

    A file's first line is its header, and only lines with the same field count are included. Counts
    are aggregated before joining to the headers, so the join input stays small even for large
    files. The header's own fields are then subtracted from the counts.
    """
    fields = split("raw_line", SEPARATOR)
    join_keys = ["file_name", "n_fields", "place"]

    def explode_fields(df: DataFrame) -> DataFrame:
        split_df = df.select(
            "file_name", fields.alias("fields"), size(fields).alias("n_fields")
        )
        exploded_df = split_df.select(
            *join_keys[:2], posexplode_outer("fields").alias("place", "field")
        )
        return exploded_df.withColumn("kind", _classify_field(col("field")))

    kinds = ("empty", "integer", "decimal", "text")
    kind_counts = (
        explode_fields(lines)
        .groupBy(*join_keys)
        .agg(*(expr(f"count_if(kind = '{kind}') AS n_{kind}") for kind in kinds))
    )
    first_line = min_by("raw_line", struct("line_no", "line_id")).alias("raw_line")
    headers = explode_fields(lines.groupBy("file_name").agg(first_line))
    column_stats = headers.join(kind_counts, join_keys).withColumns(
        {f"n_{kind}": expr(f"n_{kind} - int(kind = '{kind}')") for kind in kinds}
    )

    n_numbers = col("n_integer") + col("n_decimal")
    inferred_type = (
        when((col("n_text") > 0) | (n_numbers == 0), "string")
        .when(col("n_decimal") == 0, "int")
        .otherwise("double")
    )
    column_name = translate(text.trim_field(col("field")), f'{BYTE_ORDER_MARK}"', "")
    return column_stats.select(
        "file_name",
        (col("place") + 1).alias("column_no"),
        column_name.alias("column_name"),
        "n_empty",
        n_numbers.alias("n_numbers"),
        "n_text",
        inferred_type.alias("inferred_type"),
    )


def _classify_field(field: Column) -> Column:
    return (
        when(text.parse_integer(field).isNotNull(), "integer")
        .when(text.parse_number(field).isNotNull(), "decimal")
        .when(text.trim_field(field) == "", "empty")
        .otherwise("text")
    )
