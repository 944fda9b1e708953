"""DuckDB reference query for the verification job in :mod:`assayer.plans.jobs`."""

from assayer.plans.disks_sql import usable_disks_cte
from assayer.plans.ingestion_sql import SCORE_LINES
from assayer.plans.verification_sql import RATED_FILES, RATIOS, planned_cte

VERIFICATION_JOB = f"""
WITH {SCORE_LINES}, {usable_disks_cte("latest")}, {RATED_FILES}, {planned_cte()},
reports AS (SELECT file_class, factor, {RATIOS} FROM planned GROUP BY batch_id, file_class, factor)
SELECT file_class, factor, count(*) AS n_batches, avg(io_overhead) AS io_overhead,
    avg(capture_rate) AS capture_rate
FROM reports GROUP BY file_class, factor
"""
