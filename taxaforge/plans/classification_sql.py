"""Reference DuckDB SQL for the classifiers with exactly defined results, used as test oracles."""

from taxaforge.plans.preparation_sql import DENSE_PREVALENT_CELLS, STORED_CELLS

GAUSSIAN_NB_PREDICTIONS = f"""
WITH dense AS MATERIALIZED ({DENSE_PREVALENT_CELLS}),
smoothing AS (
    SELECT 1e-9 * max(v) AS added
    FROM (SELECT var_pop(x) AS v FROM dense WHERE fold > 0 GROUP BY feature_id)
),
model AS (
    SELECT label AS predicted, feature_id, avg(x) AS mean, var_pop(x) + any_value(added) AS v,
           count(*) / sum(count(*)) OVER (PARTITION BY feature_id) AS prior
    FROM dense, smoothing WHERE fold > 0 GROUP BY label, feature_id
),
scores AS (
    SELECT sample_id, label, fold = 0 AS held_out, predicted,
           ln(any_value(prior)) - sum(ln(2 * pi() * v) + (x - mean) ** 2 / v) / 2 AS log_score
    FROM dense JOIN model USING (feature_id) GROUP BY ALL
)
SELECT * FROM scores
QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY log_score DESC, predicted) = 1
"""

DISCRETE_NB_PREDICTIONS = f"""
WITH dense AS MATERIALIZED ({DENSE_PREVALENT_CELLS}),
model AS (
    SELECT label AS predicted, feature_id,
           count(*) / sum(count(*)) OVER (PARTITION BY feature_id) AS prior,
           (count_if(x > 0) + 1) / (count(*) + 2) AS presence,
           (sum(x) + 1) / sum(sum(x) + 1) OVER (PARTITION BY label) AS share
    FROM dense WHERE fold > 0 GROUP BY label, feature_id
),
scores AS (
    SELECT sample_id, variant, label, fold = 0 AS held_out, predicted,
           ln(any_value(prior)) + sum(CASE WHEN variant = 'multinomial' THEN x * ln(share)
                                           WHEN x > 0 THEN ln(presence)
                                           ELSE ln(1 - presence) END) AS log_score
    FROM dense JOIN model USING (feature_id), (VALUES ('bernoulli'), ('multinomial')) v(variant)
    GROUP BY ALL
)
SELECT * FROM scores
QUALIFY row_number() OVER (PARTITION BY sample_id, variant ORDER BY log_score DESC, predicted) = 1
"""

NEIGHBOUR_VOTES = f"""
WITH vectors AS MATERIALIZED (
    SELECT sample_id, label, fold, list(x ORDER BY feature_id) AS v
    FROM ({DENSE_PREVALENT_CELLS}) GROUP BY ALL
),
ranked AS (
    SELECT held.sample_id, held.label, train.label AS predicted,
           list_distance(held.v, train.v) AS distance,
           row_number() OVER (PARTITION BY held.sample_id ORDER BY distance, train.sample_id)
               AS place
    FROM vectors held, vectors train WHERE held.fold = 0 AND train.fold > 0
),
tallies AS (
    SELECT sample_id, k, label, predicted, count(*)::INT AS n_votes, max(distance) AS farthest
    FROM ranked JOIN (VALUES (5), (10), (15), (20)) counts(k) ON place <= k GROUP BY ALL
)
SELECT * EXCLUDE (farthest), max(farthest) OVER (PARTITION BY sample_id, k) AS kth_distance
FROM tallies
QUALIFY row_number() OVER (PARTITION BY sample_id, k ORDER BY n_votes DESC, predicted) = 1
"""

SAVED_MODEL_PREDICTIONS = f"""
WITH lists AS (
    SELECT *, unnest(range(1, len(weights) + 1)) AS list_no FROM saved_models
),
terms AS (
    SELECT model_name, scaler, list_no, unnest(feature_ids) AS feature_id,
           unnest(weights[list_no]) AS weight
    FROM lists
),
sums AS (
    SELECT model_name, list_no, sample_id,
           sum(weight * CASE scaler WHEN 'identity' THEN x WHEN 'binarize' THEN (x > 0)::DOUBLE
                                    ELSE ln(1 + x) END) AS total
    FROM terms JOIN ({STORED_CELLS}) USING (feature_id) GROUP BY ALL
),
margins AS (
    SELECT *, intercepts[list_no] + coalesce(total, 0) AS margin
    FROM (FROM lists, (SELECT DISTINCT sample_id FROM matrix_cells))
    LEFT JOIN sums USING (model_name, list_no, sample_id)
)
SELECT model_name, sample_id,
       class_names[CASE WHEN len(weights) = 1 THEN 1 + (margin > 0)::INT ELSE list_no END]
           AS predicted,
       margin
FROM margins
QUALIFY row_number() OVER (PARTITION BY model_name, sample_id ORDER BY margin DESC, list_no) = 1
"""
