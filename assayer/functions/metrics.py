"""Regression metrics as aggregate expressions, for use in any ``groupBy``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, lit, sqrt, try_divide, var_pop, when

from assayer.functions.columns import ColumnOrName, as_column


def absolute_error(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Return the per-row absolute difference between prediction and label."""
    return F.abs(as_column(prediction) - as_column(label))


def mse(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Mean squared error."""
    error = absolute_error(label, prediction)
    return avg(error * error)


def rmse(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Root mean squared error."""
    return sqrt(mse(label, prediction))


def mae(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Mean absolute error."""
    return avg(absolute_error(label, prediction))


def r2(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Coefficient of determination, ``1 - SSE/SST``. Can be negative; null for a constant label.

    This differs from Spark's ``regr_r2``, a squared correlation that ignores bias and scale.
    """
    label = as_column(label)
    r_squared = 1 - try_divide(mse(label, prediction), var_pop(label))
    return when(F.min(label) < F.max(label), r_squared)


def mape(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Mean absolute error as a percentage of the signed label. Zero labels are skipped."""
    return avg(try_divide(100 * absolute_error(label, prediction), as_column(label)))


def safe_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, if_empty: float
) -> Column:
    """Return ``numerator / denominator``, or ``if_empty`` for a zero denominator or null input."""
    return coalesce(
        try_divide(as_column(numerator), as_column(denominator)), lit(if_empty)
    )
