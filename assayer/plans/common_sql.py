"""DuckDB SQL fragments shared by the reference queries."""

from assayer.sources.tables import MEASURES

MEASURE_NAMES = "[" + ", ".join(f"'{measure}'" for measure in MEASURES) + "]"
MEASURE_VALUES = "[" + ", ".join(MEASURES) + "]"
IS_COMPLETE = (
    "coalesce(" + " AND ".join(f"isfinite({m})" for m in MEASURES) + ", false)"
)

WINES = f"""
wines AS (SELECT DISTINCT * FROM wine_samples),
complete AS (SELECT *, {MEASURE_VALUES} AS measures FROM wines WHERE {IS_COMPLETE}),
rated_wines AS (SELECT * FROM complete WHERE quality IS NOT NULL)"""


def trim_field(field: str) -> str:
    """Return SQL that trims spaces, tabs and carriage returns from a field."""
    return f"trim({field}, ' ' || chr(9) || chr(13))"


def parse_number(field: str) -> str:
    """Return SQL that parses a field as a finite decimal number, or null if it is invalid."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"try_cast({trim_field(field)} AS DOUBLE)"
    matches = f"regexp_full_match({trim_field(field)}, '{pattern}')"
    return f"CASE WHEN {matches} AND isfinite({value}) THEN {value} END"


def parse_integer(field: str) -> str:
    """Return SQL that parses a field as an integer, or null if it is invalid or out of range."""
    matches = f"regexp_full_match({trim_field(field)}, '[+-]?[0-9]+')"
    return f"CASE WHEN {matches} THEN try_cast({trim_field(field)} AS INTEGER) END"
