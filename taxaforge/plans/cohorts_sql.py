"""Reference DuckDB SQL for the cohort jobs, used as test oracles."""

from taxaforge.plans.repository_sql import (
    ABUNDANCE_RECORDS,
    CLEAN_CATALOGUE,
    CLEAN_METADATA,
    RANK_COLUMNS,
    MERGED_ABUNDANCES,
    TAXON_PATHS,
)

_GENUS_CELLS = f"SELECT * FROM ({ABUNDANCE_RECORDS}) WHERE tax_rank = 'genus'"

SEQUENCED_DISEASES = f"""
SELECT seq_type, disease, count(DISTINCT run_id) AS n_runs
FROM run_metadata SEMI JOIN ({_GENUS_CELLS}) USING (seq_type, run_id)
WHERE disease <> 'D006262' AND disease IN (SELECT disease FROM phenotypes)
GROUP BY ALL
"""

COHORT_MEMBERS = f"""
WITH usable AS (FROM ({CLEAN_METADATA}) SEMI JOIN ({_GENUS_CELLS}) USING (seq_type, run_id)),
cases AS (
    SELECT seq_type, disease, run_id, project_id, true AS is_case FROM usable
    WHERE disease <> 'D006262' AND disease IN (SELECT disease FROM phenotypes)
),
controls AS (
    SELECT DISTINCT seq_type, cases.disease, usable.run_id, project_id, false
    FROM cases JOIN usable USING (seq_type, project_id) WHERE usable.disease = 'D006262'
)
SELECT *, count(*) FILTER (is_case) OVER cohort AS n_cases,
       count(*) FILTER (NOT is_case) OVER cohort AS n_controls
FROM (FROM cases UNION ALL FROM controls)
WINDOW cohort AS (PARTITION BY seq_type, disease)
"""

COHORT_CELLS = f"""
SELECT seq_type, disease, tax_rank, run_id, taxon_id, is_case, relative_abundance / 100 AS fraction
FROM ({COHORT_MEMBERS}) JOIN ({ABUNDANCE_RECORDS}) USING (seq_type, run_id)
"""

BUNDLE_MANIFEST = f"""
SELECT seq_type, disease, tax_rank,
       seq_type || '/diseases/' || folder_name || '/' || tax_rank AS folder,
       count(DISTINCT run_id) FILTER (is_case) AS n_cases,
       count(DISTINCT run_id) FILTER (NOT is_case) AS n_controls,
       count(DISTINCT taxon_id) AS n_taxa, count(*) AS n_cells
FROM ({COHORT_CELLS}) JOIN ({CLEAN_CATALOGUE}) USING (disease)
GROUP BY ALL
"""

BUNDLE_CHANGES = f"""
WITH merged AS MATERIALIZED ({MERGED_ABUNDANCES}),
cells AS (
    SELECT *, count(old.fraction) OVER run > 0 AS was_in, count(new.fraction) OVER run > 0 AS is_in,
           new.is_case AS new_case, new.fraction AS new_fraction,
           coalesce(abs(old.fraction - new.fraction) > 1e-9, true) AS differs
    FROM ({COHORT_CELLS}) old
    FULL JOIN ({COHORT_CELLS.replace(ABUNDANCE_RECORDS, "FROM merged")}) new
        USING (seq_type, disease, tax_rank, run_id, taxon_id)
    WINDOW run AS (PARTITION BY seq_type, disease, tax_rank, run_id)
)
SELECT seq_type, disease, tax_rank,
       CASE WHEN NOT bool_or(was_in) THEN 'new' WHEN NOT bool_or(is_in) THEN 'dropped'
            WHEN bool_or(differs) THEN 'changed' ELSE 'unchanged' END AS status,
       count(DISTINCT run_id) FILTER (NOT was_in) AS n_added,
       count(DISTINCT run_id) FILTER (NOT is_in) AS n_removed,
       count(DISTINCT run_id) FILTER (was_in AND is_in AND differs) AS n_revised,
       count(DISTINCT run_id) FILTER (new_case) AS n_cases,
       count(DISTINCT run_id) FILTER (NOT new_case) AS n_controls,
       count(DISTINCT taxon_id) FILTER (new_fraction IS NOT NULL) AS n_taxa,
       count(new_fraction) AS n_cells
FROM cells GROUP BY seq_type, disease, tax_rank
"""

TAXON_LEVELS = f"""
SELECT seq_type, disease, tax_rank, taxon_id, {RANK_COLUMNS}
FROM (SELECT DISTINCT seq_type, disease, tax_rank, taxon_id FROM ({COHORT_CELLS}))
JOIN ({TAXON_PATHS}) USING (taxon_id)
"""

RANKED_MARKERS = f"""
WITH cells AS MATERIALIZED ({COHORT_CELLS}),
presence AS (
    SELECT seq_type, disease, tax_rank, taxon_id, is_case, fraction IS NOT NULL AS present
    FROM (SELECT DISTINCT seq_type, disease, tax_rank, run_id, is_case FROM cells)
    JOIN (SELECT DISTINCT seq_type, disease, tax_rank, taxon_id FROM cells)
        USING (seq_type, disease, tax_rank)
    LEFT JOIN cells USING (seq_type, disease, tax_rank, run_id, is_case, taxon_id)
),
markers AS MATERIALIZED (
    SELECT seq_type, disease, tax_rank, taxon_id,
           count_if(present AND is_case) / count_if(is_case) AS case_prevalence,
           count_if(present AND NOT is_case) / count_if(NOT is_case) AS control_prevalence,
           entropy(present::INT) + entropy(is_case::INT) - entropy(2 * present::INT + is_case::INT)
               AS mi_bits
    FROM presence GROUP BY seq_type, disease, tax_rank, taxon_id
    HAVING count(DISTINCT is_case) = 2 AND greatest(case_prevalence, control_prevalence) > 0.2
)
SELECT *, (
    SELECT 1 + count(*) FROM markers other
    WHERE other.seq_type = own.seq_type AND other.disease = own.disease
      AND other.tax_rank = own.tax_rank AND other.mi_bits > own.mi_bits + 1e-9
)::INT AS marker_rank
FROM markers own
"""
