"""Select the files to verify so that each batch meets its error-rate target.

A plan orders files by descending risk and selects the shortest prefix that brings the residual
error rate within the target. Evaluating each prefix separately is quadratic. Instead, one
cumulative sum per batch in ascending risk order gives the error rate of every suffix and adds the
small terms first.

The error rate is based on the probability of *exactly* one error. As the suffix grows, that
probability increases until the odds sum to 1 and decreases monotonically afterwards. So if the
whole batch misses its target, the suffixes that miss it are precisely the longest ones. Selection
is therefore a per-row predicate: a file is verified if both the whole batch and the suffix
starting at that file miss the target.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    explode,
    expr,
    floor,
    least,
    lit,
    log,
    raise_error,
    struct,
    when,
)

from assayer.functions import probability
from assayer.functions.columns import ColumnOrName
from assayer.functions.metrics import safe_ratio
from assayer.operators.risk import DEFAULT_FACTOR, risk_sums, with_default_settings
from assayer.operators.running import add_running_totals

BATCH_KEY = ("batch_id",)

# Bytes per block: 4 kB for the "small" file class, 1 MiB for all others.
SMALL_BLOCK_BYTES = 4_000
LARGE_BLOCK_BYTES = 1_048_576

# Maps each ordering policy to its priority column. The highest values are read first.
POLICIES = {"risk": "risk", "disk": "probability", "size": "size_blocks"}


def residual_risk(
    file_risks: DataFrame,
    by: Sequence[str] = BATCH_KEY,
    priority: str = "risk",
    settings: DataFrame | None = None,
) -> DataFrame:
    """Rank each batch's files by descending ``priority``, breaking ties by ascending ``file_id``.

    Adds ``risk_rank`` (1-based), ``read_blocks`` (cumulative, inclusive), ``total_blocks``,
    ``residual_rate`` (the error rate after verifying this file and all preceding files) and
    ``deciding_rate`` (see :func:`must_verify`), and joins the batch's ``settings`` if given.
    Risks must be below 1.
    """
    sums = {
        "files": lit(1),
        "blocks": col("size_blocks"),
        "log_survival": probability.log_survival("risk"),
        "odds": _checked_odds(),
    }
    ascending_priority = [col(priority), bitwise_not("file_id")]
    totals_df = add_running_totals(
        file_risks, by, ascending_priority, sums, group_data=settings
    )

    residual_rate = _error_rate_from_sums(
        "log_survival_before", "odds_before", "blocks_total"
    )
    inclusive_rate = _error_rate_from_sums(
        col("log_survival_before") + sums["log_survival"],
        col("odds_before") + sums["odds"],
        "blocks_total",
    )
    batch_rate = _error_rate_from_sums(
        "log_survival_total", "odds_total", "blocks_total"
    )
    ranked_df = totals_df.withColumns(
        {
            "risk_rank": col("files_total") - col("files_before"),
            "read_blocks": col("blocks_total") - col("blocks_before"),
            "total_blocks": col("blocks_total"),
            "residual_rate": residual_rate,
            "deciding_rate": least(inclusive_rate, batch_rate),
        }
    )
    ranked_df = ranked_df.drop(
        *(f"{name}_{suffix}" for name in sums for suffix in ("before", "total"))
    )
    return ranked_df if settings is None else with_default_settings(ranked_df)


def must_verify(factor: ColumnOrName | int) -> Column:
    """Return whether a ranked file needs verification. A factor of 0 or less selects no files."""
    return probability.within_target("deciding_rate", factor).eqNullSafe(False)


def plan_verification(
    file_risks: DataFrame,
    batches: DataFrame | None = None,
    factor: int | None = None,
    by: Sequence[str] = BATCH_KEY,
    priority: str = "risk",
) -> DataFrame:
    """Rank the files and add a ``selected`` flag marking those that need verification.

    Uses ``factor`` if given, falling back to the batch's factor in ``batches``, then the default.
    """
    settings = None if batches is None else batches.select(*by, "factor", "file_class")
    ranked_df = residual_risk(file_risks, by, priority, settings)
    if factor is not None or batches is None:
        ranked_df = ranked_df.withColumn(
            "factor", lit(DEFAULT_FACTOR if factor is None else factor)
        )
    return ranked_df.withColumn("selected", must_verify("factor"))


def work_list(plan: DataFrame) -> DataFrame:
    """Return the selected files with the columns a reader needs, using rank as ``read_order``."""
    return plan.filter("selected").select(
        "file_id",
        "batch_id",
        col("risk_rank").alias("read_order"),
        "disk_id",
        "size_blocks",
        "file_path",
        "is_error",
    )


def diff_work_lists(current_df: DataFrame, desired_df: DataFrame) -> DataFrame:
    """Return the rows that differ between two work lists, with the change type in ``change``.

    The type is ``added``, ``dropped``, or ``moved`` (in both, with a different read order or flag).
    """
    old_df = current_df.select("file_id", struct(*desired_df.columns).alias("old"))
    new_df = desired_df.select("file_id", struct(*desired_df.columns).alias("new"))
    change_type = expr(
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'dropped' END"
    )
    return (
        old_df.join(new_df, "file_id", "full")
        .filter("NOT (old <=> new)")
        .select(coalesce("new", "old").alias("file"), change_type.alias("change"))
        .select("file.*", coalesce("change", lit("moved")).alias("change"))
    )


def verification_report(
    plan: DataFrame, by: Sequence[str] = BATCH_KEY, *extra_aggs: Column
) -> DataFrame:
    """Compute a plan's I/O cost and error capture metrics per batch, plus any ``extra_aggs``.

    ``io_overhead`` is the fraction of blocks verified. ``capture_rate`` is the fraction of files
    on failed disks that are verified, or 1 if there are no such files.
    """
    selected_blocks = expr("sum(if(selected, size_blocks, 0))")
    metrics_df = plan.groupBy(*by).agg(
        count("*").alias("n_files"),
        count_if("selected").alias("n_selected"),
        count_if("is_error").alias("n_errors"),
        expr("count_if(selected AND is_error)").alias("n_caught"),
        (selected_blocks / F.sum("size_blocks")).alias("io_overhead"),
        *extra_aggs,
    )
    return metrics_df.withColumn(
        "capture_rate", safe_ratio("n_caught", "n_errors", if_empty=1.0)
    )


def residual_error_rate() -> Column:
    """Return an aggregate for a batch's error rate after its selected files are verified."""
    unverified_risk = when(~col("selected"), col("risk"))
    return probability.error_rate(
        probability.exactly_one_prob(unverified_risk), F.sum("size_blocks")
    )


def summarize_batches(report: DataFrame, by: Sequence[str]) -> DataFrame:
    """Macro-average the batch ratios, weighting batches equally regardless of size."""
    return report.groupBy(*by).agg(
        count("*").alias("n_batches"),
        F.sum("n_selected").alias("n_selected"),
        avg("io_overhead").alias("io_overhead"),
        avg("capture_rate").alias("capture_rate"),
    )


def plan_at_factors(
    file_risks: DataFrame, batches: DataFrame, factors: Sequence[int]
) -> DataFrame:
    """Build one plan per factor from a single sort, ignoring the factors in ``batches``."""
    ranked_df = residual_risk(
        file_risks, settings=batches.select("batch_id", "file_class")
    )
    per_factor_df = ranked_df.withColumn("factor", explode(lit(list(factors))))
    return per_factor_df.withColumn("selected", must_verify("factor"))


def plan_within_budgets(file_risks: DataFrame, percentages: Sequence[int]) -> DataFrame:
    """Build one plan per budget: the longest risk-ranked prefix within that percentage of blocks."""
    per_budget_df = residual_risk(file_risks).withColumn(
        "budget_pct", explode(lit(list(percentages)))
    )
    # This integer arithmetic is exact at the budget boundary and cannot overflow.
    max_blocks_sql = (
        "total_blocks div 100 * budget_pct + total_blocks % 100 * budget_pct div 100"
    )
    return per_budget_df.withColumn(
        "selected", col("read_blocks") <= expr(max_blocks_sql)
    )


def plan_by_policies(file_risks: DataFrame, batches: DataFrame) -> DataFrame:
    """Build one plan per ordering policy in ``POLICIES``, using each batch's own target."""
    # Encode policies as integers, which are cheaper to shuffle and sort than strings.
    stack_args = ", ".join(
        f"{i}, double({column})" for i, column in enumerate(POLICIES.values())
    )
    files = file_risks.selectExpr(
        "*", f"stack({len(POLICIES)}, {stack_args}) AS (policy, priority)"
    )
    settings = batches.withColumn("policy", explode(lit(list(range(len(POLICIES))))))
    plans = plan_verification(
        files, settings, by=("batch_id", "policy"), priority="priority"
    )
    return plans.withColumn("policy", lit(list(POLICIES))[col("policy")])


def verification_cutoffs(
    file_risks: DataFrame, batches: DataFrame, tolerance: float = 0.04
) -> DataFrame:
    """Compute a risk ``cutoff`` per batch that selects a superset of the exact plan's files.

    To avoid sorting files, risks are aggregated into log-scale buckets whose lower bound is
    ``1 - tolerance`` times the upper bound, and whole buckets are selected. The range of a double
    bounds the bucket count, so a batch of any size fits in one window partition.
    """
    log_step = -math.log1p(-tolerance)
    bucketed_files = file_risks.withColumn("band", floor(log("risk") / log_step))
    bucket_sums = risk_sums(bucketed_files, ("batch_id", "band"))
    bucket_sums = with_default_settings(
        bucket_sums.join(batches.select("batch_id", "factor"), "batch_id", "left")
    )

    window = Window.partitionBy("batch_id").orderBy(asc_nulls_first("band"))
    cumulative_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_blocks = F.sum("total_blocks").over(full_frame)
    rates = [
        _error_rate_from_sums(
            F.sum("log_survival").over(frame), F.sum("odds").over(frame), total_blocks
        )
        for frame in (cumulative_frame, full_frame)
    ]
    is_selected = must_verify("factor")
    return (
        bucket_sums.withColumn("deciding_rate", least(*rates))
        .groupBy("batch_id")
        .agg(
            F.sum("n_files").alias("n_files"),
            exp(F.min(when(is_selected, col("band"))) * log_step).alias("cutoff"),
            F.sum(when(is_selected, col("n_files")).otherwise(0)).alias("n_selected"),
        )
    )


def disk_load(plan: DataFrame) -> DataFrame:
    """Compute a plan's read load per disk: file count, batch count and GiB read."""
    is_small = col("file_class") == "small"
    block_gib = when(is_small, SMALL_BLOCK_BYTES).otherwise(LARGE_BLOCK_BYTES) / float(
        1 << 30
    )
    return (
        plan.filter("selected")
        .groupBy("disk_id")
        .agg(
            count("*").alias("n_files"),
            count_distinct("batch_id").alias("n_batches"),
            F.sum(col("size_blocks") * block_gib).alias("read_gib"),
        )
    )


def _error_rate_from_sums(
    log_survival: ColumnOrName, odds: ColumnOrName, blocks: ColumnOrName
) -> Column:
    return probability.error_rate(
        probability.prob_exactly_one_from_sums(log_survival, odds), blocks
    )


def _checked_odds() -> Column:
    is_valid = expr("risk >= 0 AND risk < 1")
    range_error = raise_error("a file's risk must be at least 0 and below 1")
    return when(is_valid, probability.to_odds("risk")).otherwise(range_error)
