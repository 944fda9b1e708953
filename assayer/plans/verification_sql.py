"""DuckDB reference queries for :mod:`assayer.plans.verification`.

Plans are computed from their definition, without the planner's optimization: selection stops at
the first rank where the remaining files meet the target error rate.
"""

from assayer.plans.disks_sql import usable_disks_cte
from assayer.plans.ingestion_sql import MERGED_SCORES

RATED_FILES = """
rated AS (
    SELECT *, probability * size_blocks / 2e10 AS risk
    FROM (SELECT DISTINCT * FROM batch_files WHERE size_blocks > 0) JOIN disks USING (disk_id)
),
with_settings AS (
    SELECT rated.*, coalesce(factor, 2) AS factor, coalesce(file_class, 'small') AS file_class
    FROM rated LEFT JOIN batches USING (batch_id)
)"""

RATIOS = """
    coalesce(sum(size_blocks) FILTER (selected), 0) / sum(size_blocks) AS io_overhead,
    coalesce(count(*) FILTER (selected AND is_error) / nullif(count(*) FILTER (is_error), 0), 1)
        AS capture_rate"""


def ranked_cte(
    source: str = "rated", partition_by: str = "batch_id", priority: str = "risk"
) -> str:
    """Build the ``ranked`` CTE: each file's rank and the residual error rate before and after it."""
    window_spec = f"PARTITION BY {partition_by} ORDER BY {priority} DESC, file_id"
    return f"""
ranked AS (
    SELECT *, row_number() OVER so_far AS risk_rank,
        (sum(size_blocks) OVER so_far)::BIGINT AS read_blocks,
        sum(size_blocks) OVER (PARTITION BY {partition_by}) AS total_blocks,
        product(1 - risk) OVER rest * sum(risk / (1 - risk)) OVER rest
            / (8 * total_blocks) AS rest_rate,
        coalesce(product(1 - risk) OVER later * sum(risk / (1 - risk)) OVER later, 0)
            / (8 * total_blocks) AS residual_rate
    FROM {source}
    WINDOW so_far AS ({window_spec}),
        rest AS ({window_spec} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
        later AS ({window_spec} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)"""


def planned_cte(
    source: str = "with_settings",
    partition_by: str = "batch_id",
    priority: str = "risk",
) -> str:
    """Build the ``ranked`` CTE and the ``planned`` CTE, which adds the ``selected`` flag."""
    return f"""{ranked_cte(source, partition_by, priority)},
planned AS (
    SELECT *, factor > 0 AND coalesce(
        risk_rank < min(risk_rank) FILTER (rest_rate <= 1.1e-15 / greatest(factor, 1))
            OVER (PARTITION BY {partition_by}),
        true) AS selected
    FROM ranked
)"""


RATED = f"{usable_disks_cte()}, {RATED_FILES}"
PLANNED = f"{RATED}, {planned_cte()}"

FILE_INPUT_AUDIT = """
SELECT batch_id,
    CASE WHEN coalesce(size_blocks, 0) <= 0 THEN 'bad_size'
         WHEN f.disk_id IS NULL THEN 'no_disk'
         WHEN d.disk_id IS NULL THEN 'unknown_disk'
         WHEN pop IS NULL THEN 'unknown_model'
         WHEN score BETWEEN 0 AND 1 THEN 'ok' ELSE 'bad_score' END AS status,
    count(*) AS n_files, sum(copies - 1)::BIGINT AS n_repeats,
    coalesce(sum(size_blocks) FILTER (size_blocks > 0), 0)::BIGINT AS total_blocks
FROM (SELECT *, count(*) AS copies FROM batch_files GROUP BY ALL) f
LEFT JOIN disk_scores d ON f.disk_id = d.disk_id
LEFT JOIN drive_models USING (drive_model)
GROUP BY batch_id, status
"""

FILE_RISKS = f"""
WITH {RATED}
SELECT file_id, batch_id, disk_id, size_blocks, score, probability, risk, is_error FROM rated
"""

BATCH_TOTALS = """
SELECT batch_id, count(file_id) AS n_files,
    coalesce(sum(size_blocks) FILTER (size_blocks > 0), 0)::BIGINT AS total_blocks,
    count(DISTINCT disk_id) AS n_disks, count(*) FILTER (failed = 1) AS n_errors
FROM (SELECT DISTINCT * FROM batch_files)
LEFT JOIN disk_scores USING (disk_id)
FULL JOIN batches USING (batch_id)
GROUP BY batch_id
"""

BATCH_ERROR_RATES = f"""
WITH {RATED}
SELECT batch_id, count(*) AS n_files, sum(size_blocks)::BIGINT AS total_blocks,
    product(1 - risk) * sum(risk / (1 - risk)) AS exactly_one,
    exactly_one / (8 * total_blocks) AS error_rate,
    CASE WHEN factor > 0 THEN error_rate <= 1.1e-15 / factor END AS within_target
FROM with_settings GROUP BY batch_id, factor
"""

BATCH_DISK_FAILURE_CHANCES = f"""
WITH {usable_disks_cte()},
chances AS (
    SELECT batch_id, count(*) AS n_disks, count(*) FILTER (score = 1) AS n_certain,
        coalesce(product(1 - probability) FILTER (score < 1), 1) AS others_survive,
        CASE WHEN n_certain = 0 THEN others_survive ELSE 0 END AS no_failure,
        CASE n_certain
            WHEN 0 THEN others_survive * sum(probability / nullif(1 - probability, 0))
            WHEN 1 THEN others_survive ELSE 0 END AS one_failure
    FROM (SELECT DISTINCT batch_id, disk_id FROM batch_files) JOIN disks USING (disk_id)
    GROUP BY batch_id
)
SELECT batch_id, n_disks, n_certain,
    CASE WHEN no_failure < 1e-300 THEN 0 ELSE no_failure END AS p_none,
    CASE WHEN one_failure < 1e-300 THEN 0 ELSE one_failure END AS p_exactly_one,
    1 - no_failure AS p_any
FROM chances
"""

RESIDUAL_RISK_CURVE = f"""
WITH {RATED}, {ranked_cte()}
SELECT file_id, batch_id, risk, risk_rank, read_blocks, residual_rate FROM ranked
"""

VERIFICATION_PLAN = f"""
WITH {PLANNED} SELECT file_id, batch_id, risk, risk_rank, selected FROM planned
"""

FILES_TO_VERIFY = f"""
WITH {PLANNED}
SELECT file_id, batch_id, risk_rank AS read_order, disk_id, size_blocks, file_path, is_error
FROM planned WHERE selected
"""

BATCH_VERIFICATION_REPORT = f"""
WITH {PLANNED}
SELECT batch_id, factor, count(*) AS n_files, count(*) FILTER (selected) AS n_selected,
    count(*) FILTER (is_error) AS n_errors, count(*) FILTER (selected AND is_error) AS n_caught,
    {RATIOS}
FROM planned GROUP BY batch_id, factor
"""

VERIFICATION_SUMMARY = f"""
WITH {PLANNED},
reports AS (
    SELECT file_class, factor, count(*) FILTER (selected) AS n_selected, {RATIOS}
    FROM planned GROUP BY batch_id, file_class, factor
)
SELECT file_class, factor, count(*) AS n_batches, sum(n_selected)::BIGINT AS n_selected,
    avg(io_overhead) AS io_overhead, avg(capture_rate) AS capture_rate
FROM reports GROUP BY file_class, factor
"""

FACTOR_SWEEP = f"""
WITH {RATED},
swept AS (SELECT * EXCLUDE (factor), unnest([0, 1, 2, 10, 100]) AS factor FROM with_settings),
{planned_cte("swept", "batch_id, factor")},
reports AS (
    SELECT factor, file_class, count(*) FILTER (selected) AS n_selected, {RATIOS}
    FROM planned GROUP BY batch_id, factor, file_class
)
SELECT factor, file_class, count(*) AS n_batches, sum(n_selected)::BIGINT AS n_selected,
    avg(io_overhead) AS io_overhead, avg(capture_rate) AS capture_rate
FROM reports GROUP BY factor, file_class
"""

PRESET_SENSITIVITY = f"""
WITH presets AS (
    SELECT *, unnest([1, 2]) AS preset, unnest([404 / 1985684, 1616 / 16321688]) AS rate
    FROM disk_scores WHERE score BETWEEN 0 AND 1
),
disks AS (
    SELECT disk_id, preset, coalesce(failed = 1, false) AS is_error,
        score * rate / (score * rate + (1 - score) * (1 - rate)) AS probability
    FROM presets
),
{RATED_FILES},
{planned_cte("(SELECT *, 2 AS factor FROM rated)", "batch_id, preset")}
SELECT preset, batch_id, count(*) AS n_files, count(*) FILTER (selected) AS n_selected, {RATIOS}
FROM planned GROUP BY preset, batch_id
"""

DISK_REREAD_LOAD = f"""
WITH {PLANNED}
SELECT disk_id, count(*) AS n_files, count(DISTINCT batch_id) AS n_batches,
    sum(size_blocks * CASE file_class WHEN 'small' THEN 4000 ELSE 1048576 END) / 2 ** 30 AS read_gib
FROM planned WHERE selected GROUP BY disk_id
"""

BUDGETED_VERIFICATION = f"""
WITH {RATED}, {ranked_cte()},
budgets AS (SELECT *, unnest([5, 10, 25, 50]) AS budget_pct FROM ranked),
chosen AS (SELECT *, 100 * read_blocks <= budget_pct * total_blocks AS selected FROM budgets)
SELECT batch_id, budget_pct, count(*) FILTER (selected) AS n_selected,
    coalesce(product(1 - risk) FILTER (NOT selected)
        * sum(risk / (1 - risk)) FILTER (NOT selected), 0) / (8 * sum(size_blocks))
        AS residual_rate,
    {RATIOS}
FROM chosen GROUP BY batch_id, budget_pct
"""

ORDERING_POLICY_COMPARISON = f"""
WITH {RATED},
policies AS (
    SELECT *, unnest(['risk', 'disk', 'size']) AS policy,
        unnest([risk, probability, size_blocks]) AS priority
    FROM with_settings
),
{planned_cte("policies", "batch_id, policy", "priority")}
SELECT policy, batch_id, count(*) FILTER (selected) AS n_selected, {RATIOS}
FROM planned GROUP BY policy, batch_id
"""

REPLAN_AFTER_RESCORE = f"""
WITH earlier AS (WITH {PLANNED} SELECT file_id, batch_id FROM planned WHERE selected),
replanned AS (
    WITH {MERGED_SCORES}, {usable_disks_cte("merged")}, {RATED_FILES}, {planned_cte()}
    SELECT file_id, batch_id FROM planned WHERE selected
)
SELECT *, 'added' AS change FROM (FROM replanned EXCEPT FROM earlier)
UNION ALL
SELECT *, 'dropped' FROM (FROM earlier EXCEPT FROM replanned)
"""
