"""DuckDB reference queries used by the tests to verify the matrix preparation jobs."""

STORED_CELLS = """
SELECT DISTINCT sample_id, feature_id, greatest(coalesce(abundance, 0), 0) AS x FROM matrix_cells
"""

LABELLED_SAMPLES = """
SELECT DISTINCT sample_id, label FROM sample_labels
WHERE label IS NOT NULL AND sample_id IN (SELECT sample_id FROM matrix_cells)
"""

# Cross join of labelled samples with the features positive in at least one of them, zero-filled.
DENSE_CELLS = f"""
WITH labelled AS ({LABELLED_SAMPLES}), stored AS ({STORED_CELLS})
SELECT sample_id, label, feature_id, coalesce(x, 0) AS x
FROM (
    FROM labelled,
    (SELECT DISTINCT feature_id FROM stored JOIN labelled USING (sample_id) WHERE x > 0)
)
LEFT JOIN stored USING (sample_id, feature_id)
"""

ENCODED_LABELS = f"""
WITH labelled AS ({LABELLED_SAMPLES}),
classes AS (
    SELECT label, count(*) AS class_size, (rank() OVER (ORDER BY label) - 1)::INT AS label_code,
           count(*) OVER () AS n_classes, min(count(*)) OVER () = max(count(*)) OVER () AS balanced
    FROM labelled GROUP BY label
)
SELECT sample_id, label, label_code, regexp_replace(label, ' +', '_', 'g') AS display_name,
       list_transform(range(n_classes), lambda code: (code = label_code)::INT) AS indicators,
       class_size, balanced
FROM labelled JOIN classes USING (label)
"""

CLASS_PREVALENCE = f"""
SELECT feature_id, label, count(*) FILTER (x > 0) AS n_present, count(*) AS class_size,
       n_present / class_size AS prevalence
FROM ({DENSE_CELLS}) GROUP BY feature_id, label
"""

PREVALENT_CELLS = f"""
SELECT sample_id, feature_id, label, x AS abundance
FROM ({STORED_CELLS}) JOIN ({LABELLED_SAMPLES}) USING (sample_id)
WHERE x > 0 AND feature_id IN (SELECT feature_id FROM ({CLASS_PREVALENCE}) WHERE prevalence > 0.2)
"""

# The zero-filled, prevalence-filtered matrix, with samples assigned to five stratified folds.
DENSE_PREVALENT_CELLS = f"""
WITH kept AS MATERIALIZED ({PREVALENT_CELLS}),
folded AS (
    SELECT *, (ntile(5) OVER (PARTITION BY label ORDER BY sample_id) - 1)::INT AS fold
    FROM (SELECT DISTINCT sample_id, label FROM kept)
)
SELECT sample_id, label, fold, feature_id, coalesce(abundance, 0) AS x
FROM (FROM folded, (SELECT DISTINCT feature_id FROM kept))
LEFT JOIN kept USING (sample_id, label, feature_id)
"""

PREVALENT_RELATIVE_ABUNDANCES = f"""
SELECT sample_id, feature_id, abundance / total AS share
FROM ({PREVALENT_CELLS})
JOIN (SELECT sample_id, sum(x) AS total FROM ({STORED_CELLS}) GROUP BY ALL) USING (sample_id)
"""

FEATURE_INFORMATION = f"""
SELECT feature_id, count(DISTINCT x) AS n_symbols, entropy(x) AS entropy_bits,
       entropy(x) + entropy(label) - entropy(x || ' ' || label) AS mi_bits
FROM ({DENSE_CELLS}) GROUP BY feature_id
"""
