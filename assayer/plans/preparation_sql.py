"""DuckDB reference queries for :mod:`assayer.plans.preparation`."""

from assayer.plans.common_sql import IS_COMPLETE, MEASURE_VALUES, WINES
from assayer.sources.tables import LABEL, MEASURES

_PROFILE = """
SELECT '{name}' AS column_name, count(*) - count(cell) AS n_null,
    count(cell) - count(x) AS n_nonfinite, count(x) AS n_finite, min(x) AS min_value,
    max(x) AS max_value, avg(x) AS mean_value, stddev_pop(x) AS std_value,
    CASE WHEN isfinite(corr(x, quality)) THEN corr(x, quality) END AS quality_corr
FROM (
    SELECT quality, {name}::DOUBLE AS cell, CASE WHEN isfinite(cell) THEN cell END AS x FROM wines
)"""

WINE_COLUMN_PROFILE = f"WITH {WINES}" + " UNION ALL ".join(
    _PROFILE.format(name=name) for name in (*MEASURES, LABEL)
)

FEATURE_VECTORS = f"""
WITH {WINES}
SELECT sample_id, CASE WHEN {IS_COMPLETE} THEN {MEASURE_VALUES} END AS features,
    (11 - len([x FOR x IN {MEASURE_VALUES} IF isfinite(x)]))::INTEGER AS n_missing, quality
FROM wines
"""

CONTIGUOUS_FOLDS = f"""
WITH {WINES}
SELECT sample_id, fold, count(*) OVER (PARTITION BY fold) AS fold_rows
FROM (SELECT sample_id, (ntile(5) OVER (ORDER BY sample_id) - 1)::INTEGER AS fold FROM rated_wines)
"""
