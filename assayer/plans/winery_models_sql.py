"""DuckDB reference queries for :mod:`assayer.plans.winery_models`."""

from assayer.plans.common_sql import IS_COMPLETE, MEASURE_NAMES, WINES
from assayer.sources.tables import MEASURES

LINEAR_PREDICTION = " + ".join(
    [
        "intercept",
        *(f"weights[{i}] * {name}" for i, name in enumerate(MEASURES, start=1)),
    ]
)

_NODES = """
nodes AS (
    SELECT *, feature IS NULL OR threshold IS NULL OR left_id IS NULL OR right_id IS NULL AS is_leaf
    FROM tree_nodes
)"""

VOTES = f"""RECURSIVE {WINES}, {_NODES},
visits AS (
    SELECT sample_id, quality, measures, node_id, NULL::VARCHAR AS tested,
        NULL::DOUBLE AS parent_mean
    FROM complete JOIN nodes USING (winery_id) WHERE is_root
    UNION ALL
    SELECT sample_id, quality, measures,
        CASE WHEN measures[list_position({MEASURE_NAMES}, feature)] <= threshold
            THEN left_id ELSE right_id END,
        feature, mean_quality
    FROM visits JOIN nodes USING (node_id) WHERE NOT is_leaf
),
votes AS (SELECT * FROM visits JOIN nodes USING (node_id) WHERE is_leaf),
forest AS (
    SELECT sample_id, avg(mean_quality) AS prediction, min(mean_quality) AS lowest,
        max(mean_quality) AS highest
    FROM votes GROUP BY sample_id
)"""

_DEPTHS = f"""RECURSIVE {_NODES},
depths AS (
    SELECT node_id, 0 AS depth FROM nodes WHERE is_root
    UNION ALL
    SELECT unnest([left_id, right_id]), depth + 1
    FROM depths JOIN nodes USING (node_id) WHERE NOT is_leaf
)"""

LINEAR_BATCH_SCORING = f"""
WITH {WINES}
SELECT sample_id, winery_id,
    CASE WHEN intercept IS NULL THEN 'no_model'
         WHEN {IS_COMPLETE} THEN 'ok' ELSE 'incomplete' END AS status,
    CASE WHEN status = 'ok' THEN {LINEAR_PREDICTION} END AS prediction,
    round(prediction) + 0 AS grade
FROM wines LEFT JOIN linear_models USING (winery_id)
"""

FOREST_BATCH_SCORING = f"""
WITH {VOTES}
SELECT sample_id, coalesce(n_trees, 0) AS n_trees, prediction, lowest, highest
FROM wines
LEFT JOIN (SELECT winery_id, count(DISTINCT tree_id) AS n_trees FROM nodes GROUP BY winery_id)
    USING (winery_id)
LEFT JOIN forest USING (sample_id)
"""

STORED_MODEL_COMPARISON = f"""
WITH {VOTES},
errors AS (
    SELECT winery_id, {LINEAR_PREDICTION} - quality AS of_linear, prediction - quality AS of_forest
    FROM rated_wines JOIN linear_models USING (winery_id) JOIN forest USING (sample_id)
)
SELECT winery_id, count(*) AS n,
    sqrt(avg(of_linear ** 2)) AS linear_rmse, sqrt(avg(of_forest ** 2)) AS forest_rmse,
    avg(abs(of_linear)) AS linear_mae, avg(abs(of_forest)) AS forest_mae,
    CASE WHEN linear_rmse - forest_rmse > 1e-9 THEN 'forest' ELSE 'linear' END AS winner
FROM errors GROUP BY winery_id
"""

_CREDITS = ", ".join(
    f"coalesce(sum(mean_quality - parent_mean) FILTER (tested = '{name}'), 0)"
    for name in MEASURES
)

PREDICTION_CONTRIBUTIONS = f"""
WITH {VOTES},
credited AS (
    SELECT sample_id, avg(mean_quality) FILTER (is_root) AS base,
        count(*) FILTER (is_root) AS n_trees, [{_CREDITS}] AS credits
    FROM visits JOIN nodes USING (node_id) GROUP BY sample_id
)
SELECT sample_id, base,
    [CASE WHEN abs(c / n_trees) < 1e-9 THEN 0 ELSE c / n_trees END FOR c IN credits]
        AS contributions,
    prediction
FROM credited JOIN forest USING (sample_id)
"""

NODE_STATISTICS_REFRESH = f"""
WITH {VOTES}
SELECT node_id, tree_id, mean_quality AS stored_mean, count(quality) AS new_n,
    avg(quality) AS new_mean, var_pop(quality) AS new_mse
FROM nodes LEFT JOIN visits USING (node_id) GROUP BY node_id, tree_id, mean_quality
"""

FOREST_SIZE_CURVE = f"""
WITH {VOTES},
growing AS (
    SELECT *, (row_number() OVER so_far)::INTEGER AS n_trees,
        avg(mean_quality) OVER so_far AS together
    FROM votes WHERE quality IS NOT NULL
    WINDOW so_far AS (PARTITION BY sample_id ORDER BY tree_id)
)
SELECT tree_id, winery_id, n_trees, count(*) AS n,
    sqrt(avg((mean_quality - quality) ** 2)) AS tree_rmse,
    sqrt(avg((together - quality) ** 2)) AS forest_rmse
FROM growing GROUP BY tree_id, winery_id, n_trees
"""

FOREST_IMPORTANCES = f"""
WITH {_NODES},
gains AS (
    SELECT s.winery_id, s.tree_id, s.feature,
        s.n_samples * s.mse - l.n_samples * l.mse - r.n_samples * r.mse AS gain
    FROM nodes s JOIN nodes l ON l.node_id = s.left_id JOIN nodes r ON r.node_id = s.right_id
    WHERE NOT s.is_leaf AND gain >= 1e-6
),
shares AS (
    SELECT winery_id, feature, gain / sum(gain) OVER (PARTITION BY tree_id)
        / count(DISTINCT tree_id) OVER (PARTITION BY winery_id) AS share
    FROM gains
),
every_measure AS (
    SELECT winery_id, unnest({MEASURE_NAMES}) AS feature, unnest(range(11)) AS place
    FROM (SELECT DISTINCT winery_id FROM nodes)
),
summed AS (
    SELECT winery_id, feature, place, coalesce(sum(share), 0) AS importance,
        round_even(importance, 2) AS rounded
    FROM every_measure LEFT JOIN shares USING (winery_id, feature)
    GROUP BY winery_id, feature, place
)
SELECT winery_id, feature, importance, rounded,
    (row_number() OVER (PARTITION BY winery_id ORDER BY rounded DESC, place))::INTEGER
        AS importance_rank
FROM summed
"""

TREE_SHAPES = f"""
WITH {_DEPTHS}
SELECT tree_id, winery_id, count(*) AS n_nodes, count(*) FILTER (is_leaf) AS n_leaves,
    max(depth) AS max_depth,
    (count(DISTINCT feature) FILTER (NOT is_leaf))::INTEGER AS n_features,
    sum(depth * n_samples) FILTER (is_leaf) / sum(n_samples) FILTER (is_leaf) AS mean_leaf_depth
FROM depths JOIN nodes USING (node_id) GROUP BY tree_id, winery_id
"""

LEAF_RULES = f"""
WITH {_DEPTHS},
steps AS (
    SELECT node_id AS parent_id, feature, threshold, unnest([left_id, right_id]) AS child_id,
        unnest([true, false]) AS went_left
    FROM nodes WHERE NOT is_leaf
),
climb AS (
    SELECT node_id AS leaf_id, node_id AS child_id, NULL::VARCHAR AS feature,
        NULL::DOUBLE AS threshold, NULL::BOOLEAN AS went_left
    FROM depths JOIN nodes USING (node_id) WHERE is_leaf
    UNION ALL
    SELECT leaf_id, parent_id, steps.feature, steps.threshold, steps.went_left
    FROM climb JOIN steps USING (child_id)
),
rules AS (
    SELECT leaf_id AS node_id, feature, max(threshold) FILTER (NOT went_left) AS above,
        min(threshold) FILTER (went_left) AS at_most
    FROM climb WHERE feature IS NOT NULL GROUP BY leaf_id, feature
)
SELECT node_id, rules.feature, tree_id, above, at_most, depth, mean_quality,
    bool_and(coalesce(above < at_most, true)) OVER (PARTITION BY node_id) AS reachable
FROM rules JOIN depths USING (node_id) JOIN nodes USING (node_id)
"""
