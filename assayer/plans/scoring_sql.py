"""DuckDB reference queries for :mod:`assayer.plans.scoring`."""

PREDICTIONS = """
used AS (
    SELECT DISTINCT *, prediction - quality AS error, round(prediction) + 0 AS predicted_grade
    FROM holdout_predictions WHERE quality IS NOT NULL AND isfinite(prediction)
)"""

R2 = "CASE WHEN min(quality) < max(quality) THEN 1 - avg(error * error) / var_pop(quality) END"

_FOLDS = f"""{PREDICTIONS},
folds AS (
    SELECT run_id, -avg(error * error) AS neg_mse, sqrt(avg(error * error)) AS rmse, {R2} AS r2
    FROM used WHERE fold IS NOT NULL GROUP BY run_id, fold
)"""

REGRESSION_METRICS = f"""
WITH {PREDICTIONS}
SELECT run_id, count(*) AS n, avg(error * error) AS mse, sqrt(mse) AS rmse,
    avg(abs(error)) AS mae, {R2} AS r2
FROM used GROUP BY run_id
"""

MAPE_ACCURACY = f"""
WITH {PREDICTIONS}
SELECT run_id, count(*) AS n, count(*) FILTER (quality = 0) AS n_skipped,
    avg(100 * abs(error) / nullif(quality, 0)) AS mape, 100 - mape AS accuracy
FROM used GROUP BY run_id
"""

WEIGHTED_F1 = f"""
WITH {PREDICTIONS},
truth AS (
    SELECT run_id, quality::DOUBLE AS grade, count(*) AS actual,
        count(*) FILTER (predicted_grade = quality) AS correct
    FROM used GROUP BY run_id, quality
),
guesses AS (SELECT run_id, predicted_grade AS grade, count(*) AS guessed FROM used GROUP BY ALL)
SELECT run_id, sum(actual)::BIGINT AS n, count(*) AS n_grades, sum(correct)::BIGINT AS n_correct,
    sum(actual * 2 * correct / (actual + coalesce(guessed, 0))) / n AS f1
FROM truth LEFT JOIN guesses USING (run_id, grade) GROUP BY run_id
"""

GRADE_CONFUSION = f"""
WITH {PREDICTIONS}
SELECT run_id, quality, predicted_grade, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY run_id, quality) AS share_of_true,
    count(*) / sum(count(*)) OVER (PARTITION BY run_id, predicted_grade) AS share_of_predicted
FROM used GROUP BY run_id, quality, predicted_grade
"""

CV_SCORE_SUMMARY = f"""
WITH {_FOLDS}
SELECT run_id, count(*) AS n_folds,
    avg(neg_mse) AS neg_mse_mean, stddev_pop(neg_mse) AS neg_mse_std,
    avg(rmse) AS rmse_mean, stddev_pop(rmse) AS rmse_std,
    avg(r2) AS r2_mean, stddev_pop(r2) AS r2_std
FROM folds GROUP BY run_id
"""

BEST_GRID_POINTS = f"""
WITH {_FOLDS},
scored AS (
    SELECT tuning_runs.*,
        avg(CASE metric WHEN 'r2' THEN r2 WHEN 'rmse' THEN rmse WHEN 'neg_mse' THEN neg_mse END)
            AS mean_score
    FROM tuning_runs JOIN folds USING (run_id) GROUP BY ALL
),
compared AS (
    SELECT *, count(*) OVER rivals AS n_runs,
        CASE metric WHEN 'rmse' THEN min(mean_score) OVER rivals
            ELSE max(mean_score) OVER rivals END AS best
    FROM scored WHERE mean_score IS NOT NULL
    WINDOW rivals AS (PARTITION BY search_id, metric)
)
SELECT search_id, metric, n_runs, run_id, grid_index, param_name, param_value, mean_score
FROM compared WHERE abs(mean_score - best) <= 1e-9
QUALIFY row_number() OVER (PARTITION BY search_id, metric ORDER BY grid_index, run_id) = 1
"""

WORST_PREDICTIONS = f"""
WITH {PREDICTIONS}
SELECT run_id,
    (row_number() OVER (PARTITION BY run_id ORDER BY abs(error) DESC, prediction_id))::INTEGER
        AS error_rank,
    prediction_id, quality, prediction, abs(error) AS abs_error
FROM used QUALIFY error_rank <= 20
"""
