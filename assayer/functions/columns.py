"""Helpers for column references and SQL literals."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName | float) -> Column:
    """Convert a value to a Column, treating strings as column names and numbers as literals."""
    if isinstance(value, Column):
        return value
    return col(quoted(value)) if isinstance(value, str) else lit(value)


def quoted(name: str) -> str:
    """Quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float) -> str:
    """Format a finite number as a SQL literal that round-trips to the same double."""
    return f"({float(value)!r}D)"


def double_array(values: Iterable[float]) -> Column:
    """Build an array literal from finite doubles."""
    return expr(f"array({', '.join(map(double_literal, values))})")
