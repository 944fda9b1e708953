"""Numeric predicates, rounding and arithmetic over lists of columns.

Expressions that repeat for every column in a list are built as SQL strings, so they take a
single JVM call regardless of the number of columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, rint, signum, when

from assayer.functions.columns import ColumnOrName, as_column, quoted


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null input."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.abs(as_column(value)) < float("inf")


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    if isinstance(value, str):
        return expr(f"if({_finite_sql(value)}, {quoted(value)}, null)")
    return when(is_finite(value), value)


def all_finite(columns: Sequence[str]) -> Column:
    """Check whether all the given columns are finite. Never returns null."""
    return expr(f"coalesce({' AND '.join(map(_finite_sql, columns))}, false)")


def count_not_finite(columns: Sequence[str]) -> Column:
    """Count how many of the given columns are null, NaN or infinite in each row."""
    return expr(" + ".join(f"if({_finite_sql(name)}, 0, 1)" for name in columns))


def feature_array_sql(columns: Sequence[str]) -> str:
    """Build SQL that packs the columns into an array of doubles, or null unless all are finite."""
    values = ", ".join(f"double({quoted(name)})" for name in columns)
    return f"if({' AND '.join(map(_finite_sql, columns))}, array({values}), null)"


def dot(columns: Sequence[str], weights_col: str, start: str) -> Column:
    """Add the dot product of ``columns`` and the ``weights_col`` array to the ``start`` column."""
    terms = (
        f"{quoted(name)} * {quoted(weights_col)}[{i}]" for i, name in enumerate(columns)
    )
    return expr(" + ".join([quoted(start), *terms]))


def round_to_class(prediction: ColumnOrName) -> Column:
    """Round to the nearest integer, with ties away from zero. Returns an unclamped double."""
    prediction = as_column(prediction)
    nearest = rint(prediction)
    away_from_zero = prediction + signum(prediction) * 0.5
    # Adding zero normalizes -0.0 to 0.0.
    return when(F.abs(prediction - nearest) == 0.5, away_from_zero).otherwise(
        nearest + 0.0
    )


def zero_below(value: ColumnOrName, threshold: float) -> Column:
    """Replace values whose magnitude is below ``threshold`` with exactly 0."""
    value = as_column(value)
    return when(F.abs(value) < threshold, 0.0).otherwise(value)


def _finite_sql(name: str) -> str:
    return f"abs(double({quoted(name)})) < double('Infinity')"
