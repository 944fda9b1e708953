"""Expressions that convert classifier failure scores to a bit error rate for a set of files."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_if,
    exp,
    expm1,
    lit,
    log1p,
    raise_error,
    try_divide,
    when,
)

from assayer.functions.columns import ColumnOrName, as_column

# Risk model constants: the file size at which a file's risk equals its disk's failure
# probability, the target bit error rate for a factor of 1, and the relative tolerance by which
# a batch may exceed its target.
RISK_SIZE_DIVISOR = 2e10
BASE_ERROR_RATE = 1e-15
TARGET_TOLERANCE = 0.1

Operand = ColumnOrName | float


def to_odds(probability: ColumnOrName) -> Column:
    """Convert a probability to odds, ``p / (1 - p)``. Returns null for a probability of 1."""
    probability = as_column(probability)
    return try_divide(probability, 1 - probability)


def is_probability(value: ColumnOrName) -> Column:
    """Check whether the value is in [0, 1]. Returns false for null and NaN."""
    value = as_column(value)
    return value.isNotNull() & value.between(0.0, 1.0)


def calibrate(
    score: ColumnOrName,
    n_total: Operand,
    n_pos: Operand,
    n_sample: Operand,
    n_sample_pos: Operand,
) -> Column:
    """Correct a classifier score for undersampling of the training data.

    The full dataset has ``n_pos`` failures in ``n_total`` records, and the training sample has
    ``n_sample_pos`` in ``n_sample``. This is the prior correction of Saerens, Latinne and
    Decaestecker (2002): it increases monotonically with the score, preserves 0 and 1, and maps
    the sample failure rate to the true rate.
    """
    score = as_column(score)
    true_rate = as_column(n_pos) / as_column(n_total)
    sample_rate = as_column(n_sample_pos) / as_column(n_sample)
    pos_weight = score * true_rate / sample_rate
    neg_weight = (1 - score) * (1 - true_rate) / (1 - sample_rate)
    return pos_weight / (pos_weight + neg_weight)


def file_risk(
    probability: ColumnOrName, size: ColumnOrName, divisor: float = RISK_SIZE_DIVISOR
) -> Column:
    """Estimate a file's corruption risk as the disk failure probability scaled by file size."""
    return as_column(probability) * as_column(size) / divisor


def log_survival(probability: ColumnOrName) -> Column:
    """Compute ``ln(1 - p)``, numerically stable for small ``p``. Returns null when ``p`` is 1."""
    return log1p(-as_column(probability))


def prob_exactly_one_from_sums(
    log_survival_sum: ColumnOrName, odds_sum: ColumnOrName
) -> Column:
    """Compute the probability that exactly one of several independent events (``p < 1``) occurs.

    This equals the probability that none occurs times the sum of the odds. Both inputs are sums
    over the events, so they support partial aggregation, running totals and streaming state.
    """
    return exp(as_column(log_survival_sum)) * as_column(odds_sum)


def exactly_one_prob(probability: ColumnOrName) -> Column:
    """Aggregate: the probability that exactly one of a group's independent events occurs.

    Null probabilities are ignored, and a group with no events returns 0.
    """
    n_certain = _count_certain_events(probability)
    log_survival_sum = _sum_log_survival(probability)
    odds_sum = coalesce(F.sum(to_odds(probability)), lit(0.0))
    return (
        when(n_certain == 0, prob_exactly_one_from_sums(log_survival_sum, odds_sum))
        .when(n_certain == 1, exp(log_survival_sum))
        .otherwise(0.0)
    )


def none_prob(probability: ColumnOrName) -> Column:
    """Aggregate: the probability that none of a group's independent events occurs."""
    p_none = exp(_sum_log_survival(probability))
    return when(_count_certain_events(probability) == 0, p_none).otherwise(0.0)


def any_prob(probability: ColumnOrName) -> Column:
    """Aggregate: the probability that at least one of a group's independent events occurs."""
    p_any = 0.0 - expm1(_sum_log_survival(probability))
    return when(_count_certain_events(probability) == 0, p_any).otherwise(1.0)


def error_rate(error_prob: ColumnOrName, total_size: ColumnOrName) -> Column:
    """Convert a batch's error probability to a bit error rate, at eight bits per unit of size."""
    return try_divide(as_column(error_prob), as_column(total_size) * 8.0)


def within_target(
    rate: ColumnOrName,
    factor: Operand,
    base_rate: float = BASE_ERROR_RATE,
    tolerance: float = TARGET_TOLERANCE,
) -> Column:
    """Check whether an error rate is at most ``base_rate / factor``, within a relative tolerance.

    A factor of 0 or less disables the target and returns null.
    """
    factor = as_column(factor)
    return when(factor > 0, as_column(rate) <= base_rate * (1 + tolerance) / factor)


def _count_certain_events(probability: ColumnOrName) -> Column:
    probability = as_column(probability)
    range_error = raise_error("a probability lies outside [0, 1]")
    return count_if(
        when(~probability.between(0.0, 1.0), range_error).otherwise(probability == 1.0)
    )


def _sum_log_survival(probability: ColumnOrName) -> Column:
    return coalesce(F.sum(log_survival(probability)), lit(0.0))
