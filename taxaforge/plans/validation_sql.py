"""DuckDB reference queries used to test the cross-validation jobs that have exact results."""

from taxaforge.plans.preparation_sql import DENSE_PREVALENT_CELLS, LABELLED_SAMPLES

NESTED_FOLDS = f"""
WITH placed AS (
    SELECT sample_id, outer_fold::INT AS outer_fold, label, own_fold = outer_fold AS held_out
    FROM (
        SELECT *, ntile(10) OVER (PARTITION BY label ORDER BY sample_id) - 1 AS own_fold
        FROM ({LABELLED_SAMPLES})
    ), range(10) AS folds(outer_fold)
)
SELECT *, CASE WHEN NOT held_out THEN ntile(5) OVER rest - 1 END::INT AS inner_fold
FROM placed
WINDOW rest AS (PARTITION BY outer_fold, label, held_out ORDER BY sample_id)
"""

SCALER_FOLD_SCORES = f"""
WITH dense AS MATERIALIZED (
    SELECT *, sqrt(sum(x * x) OVER (PARTITION BY sample_id)) AS length
    FROM ({DENSE_PREVALENT_CELLS})
),
fitted AS (
    SELECT held, feature_id, avg(x) AS mean, coalesce(nullif(stddev_pop(x), 0), 1) AS sd
    FROM dense JOIN range(5) AS folds(held) ON fold <> held GROUP BY ALL
),
scaled AS MATERIALIZED (
    SELECT held, sample_id, label, fold = held AS tested, feature_id,
           unnest(['identity', 'binarize', 'log1p', 'unit_length', 'standard']) AS scaler,
           unnest([x, (x > 0)::DOUBLE, ln(1 + x), x / length, (x - mean) / sd]) AS z
    FROM dense JOIN fitted USING (feature_id)
),
smoothing AS (
    SELECT scaler, held, 1e-9 * max(v) AS added
    FROM (
        SELECT scaler, held, feature_id, var_pop(z) AS v FROM scaled WHERE NOT tested GROUP BY ALL
    )
    GROUP BY ALL
),
model AS (
    SELECT scaler, held, label AS candidate, feature_id, count(*) AS n, avg(z) AS mean,
           var_pop(z) + any_value(added) AS v
    FROM scaled JOIN smoothing USING (scaler, held) WHERE NOT tested GROUP BY ALL
),
scores AS (
    SELECT scaler, held, sample_id, label, tested, candidate,
           ln(any_value(n)) - sum(ln(v) + (z - mean) ** 2 / v) / 2 AS score
    FROM scaled JOIN model USING (scaler, held, feature_id) GROUP BY ALL
)
SELECT scaler, held::INT AS fold, avg((candidate = label)::INT) FILTER (tested) AS test_score,
       avg((candidate = label)::INT) FILTER (NOT tested) AS train_score
FROM (
    FROM scores
    QUALIFY row_number() OVER (PARTITION BY scaler, held, sample_id ORDER BY -score, candidate) = 1
)
GROUP BY ALL
"""
