"""DuckDB reference queries used to test the scaling jobs."""

from taxaforge.plans.preparation_sql import (
    DENSE_CELLS,
    DENSE_PREVALENT_CELLS,
    STORED_CELLS,
)

ELEMENTWISE_SCALED = f"""
SELECT sample_id, feature_id, x AS unscaled, (x > 0)::DOUBLE AS binarized, ln(1 + x) AS logged,
       sqrt(x) AS custom
FROM ({STORED_CELLS})
"""

UNIT_LENGTH_SCALED = f"""
SELECT sample_id, feature_id, x / sqrt(sum(x * x) OVER (PARTITION BY sample_id)) AS scaled
FROM ({STORED_CELLS}) WHERE x > 0
"""

_CELLS_WITH_STATISTICS = f"""
SELECT * FROM ({STORED_CELLS}) JOIN (
    SELECT feature_id, min(x) AS lo, max(x) AS hi, avg(x) AS mean,
           CASE WHEN lo = hi THEN 1 ELSE hi - lo END AS span,
           CASE WHEN lo = hi THEN 1 ELSE stddev_pop(x) END AS sd,
           quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
    FROM ({DENSE_CELLS}) GROUP BY feature_id
) USING (feature_id)
WHERE x > 0
"""

RANGE_SCALED = f"""
SELECT sample_id, feature_id, (x - lo) / span AS min_max, (0 - lo) / span AS zero_min_max,
       x / hi AS max_abs
FROM ({_CELLS_WITH_STATISTICS})
"""

STANDARD_SCALED = f"""
SELECT sample_id, feature_id, (x - mean) / sd AS scaled, (0 - mean) / sd AS zero_scaled
FROM ({_CELLS_WITH_STATISTICS})
"""

ROBUST_SCALED = f"""
SELECT sample_id, feature_id, iqr, CASE WHEN iqr = 0 THEN x ELSE x / iqr END AS scaled
FROM ({_CELLS_WITH_STATISTICS})
"""

TRAINING_FOLD_STATISTICS = f"""
SELECT held::INT AS fold, feature_id, count(x) AS n_train, min(x) AS min_value, max(x) AS max_value,
       avg(x) AS mean_value, stddev_pop(x) AS std_value,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.75) AS q75
FROM (
    SELECT held, feature_id, CASE WHEN fold <> held THEN x END AS x
    FROM ({DENSE_PREVALENT_CELLS}), range(5) AS folds(held)
)
GROUP BY held, feature_id
"""
