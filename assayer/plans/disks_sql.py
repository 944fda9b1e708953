"""DuckDB reference queries for :mod:`assayer.plans.disks`."""

_FAILURE_WEIGHT = "score * (pos / pop) / (sample_pos / sample_pop)"
_HEALTHY_WEIGHT = "(1 - score) * (1 - pos / pop) / (1 - sample_pos / sample_pop)"
PROBABILITY = f"({_FAILURE_WEIGHT}) / ({_FAILURE_WEIGHT} + {_HEALTHY_WEIGHT})"


def usable_disks_cte(source_table: str = "disk_scores") -> str:
    """Build the ``disks`` CTE: calibrated ``source_table`` rows with a valid score and known model."""
    return f"""
disks AS (
    SELECT disk_id, drive_model, score, {PROBABILITY} AS probability,
        coalesce(failed = 1, false) AS is_error
    FROM {source_table} JOIN drive_models USING (drive_model)
    WHERE score BETWEEN 0 AND 1
)"""


CALIBRATED_DISK_SCORES = f"""
SELECT disk_id, drive_model,
    CASE WHEN pop IS NULL THEN 'unknown_model'
         WHEN score BETWEEN 0 AND 1 THEN 'ok' ELSE 'bad_score' END AS status,
    CASE WHEN score BETWEEN 0 AND 1 THEN {PROBABILITY} END AS probability
FROM disk_scores LEFT JOIN drive_models USING (drive_model)
"""

SCORE_RELIABILITY = f"""
WITH {usable_disks_cte()}
SELECT drive_model, least(floor(10 * score), 9)::INTEGER AS band, count(*) AS n_disks,
    count(*) FILTER (is_error) AS n_failed, n_failed / n_disks AS failure_rate,
    avg(score) AS mean_score, avg(probability) AS mean_probability
FROM disks GROUP BY drive_model, band
"""

SCORE_CAPTURE_CURVE = f"""
WITH {usable_disks_cte()},
flagged AS (
    SELECT DISTINCT drive_model, score AS threshold,
        count(*) OVER from_top AS n_flagged, count(*) FILTER (is_error) OVER from_top AS n_caught,
        count(*) OVER model AS n_disks, count(*) FILTER (is_error) OVER model AS n_failed
    FROM disks
    WINDOW model AS (PARTITION BY drive_model),
        from_top AS (PARTITION BY drive_model ORDER BY score DESC)
)
SELECT drive_model, threshold, n_flagged, n_caught,
    coalesce(n_caught / nullif(n_failed, 0), 1) AS capture_rate,
    coalesce((n_flagged - n_caught) / nullif(n_disks - n_failed, 0), 0) AS false_alarm_rate
FROM flagged
"""
