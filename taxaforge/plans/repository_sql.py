"""DuckDB reference queries used by the tests to verify the repository jobs."""

ABUNDANCE_RECORDS = """
SELECT seq_type, tax_rank, run_id, taxon_id, sum(relative_abundance) AS relative_abundance,
       count(*) AS n_records, count(DISTINCT scientific_name) AS n_names
FROM (SELECT DISTINCT * FROM run_abundance)
WHERE taxon_id > 0 AND relative_abundance > 0
GROUP BY ALL
"""

_VALID_FETCHES = """
SELECT DISTINCT * FROM run_payloads
WHERE CASE WHEN json_valid(body)
           THEN 'ARRAY' IN (json_type(body, '$.species'), json_type(body, '$.genus')) END
"""

PAYLOAD_RECORDS = f"""
WITH valid AS MATERIALIZED ({_VALID_FETCHES}),
lists AS (
    SELECT *, 'species' AS tax_rank, json_extract(body, '$.species[*]') AS entries FROM valid
    UNION ALL
    SELECT *, 'genus', json_extract(body, '$.genus[*]') FROM valid
)
SELECT fetch_id, tax_rank, entry_no::INT AS entry_no, run_id, seq_type,
       (entry ->> 'taxon_id')::BIGINT AS taxon_id,
       entry ->> 'scientific_name' AS scientific_name,
       (entry ->> 'relative_abundance')::DOUBLE AS relative_abundance
FROM (
    SELECT fetch_id, run_id, seq_type, tax_rank,
           unnest(entries) AS entry, unnest(range(len(entries))) AS entry_no
    FROM lists
)
"""

_LATEST_FETCHES = f"""
SELECT fetch_id, fetched_at, seq_type, run_id FROM ({_VALID_FETCHES})
QUALIFY row_number() OVER (
    PARTITION BY seq_type, run_id ORDER BY fetched_at DESC, fetch_id DESC
) = 1
"""

FETCHED_ABUNDANCES = f"""
SELECT seq_type, tax_rank, run_id, taxon_id, sum(relative_abundance) AS relative_abundance,
       fetch_id, fetched_at
FROM (SELECT DISTINCT * EXCLUDE (entry_no) FROM ({PAYLOAD_RECORDS}))
JOIN ({_LATEST_FETCHES}) USING (fetch_id, seq_type, run_id)
WHERE taxon_id > 0 AND relative_abundance > 0
GROUP BY ALL
"""

MERGED_ABUNDANCES = f"""
SELECT * EXCLUDE (fetched_at) FROM ({FETCHED_ABUNDANCES})
UNION ALL
SELECT seq_type, tax_rank, run_id, taxon_id, relative_abundance, NULL
FROM ({ABUNDANCE_RECORDS}) ANTI JOIN ({_LATEST_FETCHES}) USING (seq_type, run_id)
"""

TAXON_PATHS = """
WITH RECURSIVE walk AS (
    SELECT taxon_id, [taxon_id] AS ids, [taxon_name] AS names, [taxon_rank] AS ranks
    FROM taxon_nodes
    WHERE parent_id = taxon_id OR parent_id NOT IN (SELECT taxon_id FROM taxon_nodes)
    UNION ALL
    SELECT n.taxon_id, ids || [n.taxon_id], names || [n.taxon_name], ranks || [n.taxon_rank]
    FROM walk JOIN taxon_nodes n ON n.parent_id = walk.taxon_id AND n.parent_id <> n.taxon_id
)
SELECT *, list_transform(names[3:9], lambda name, level: 'kpcofgs'[level] || '__' || name)
          || CASE WHEN len(names) = 8 THEN ['s__'] ELSE [] END AS pieces
FROM walk
"""

_LINEAGES = f"""
SELECT taxon_id, len(ids)::INT AS depth, coalesce(array_to_string(pieces, ';'), '') AS lineage
FROM ({TAXON_PATHS})
"""

RANK_COLUMNS = """
pieces[1] AS domain_name, pieces[2] AS phylum_name, pieces[3] AS class_name,
pieces[4] AS order_name, pieces[5] AS family_name, pieces[6] AS genus_name,
pieces[7] AS species_name
"""

ABUNDANCES_WITH_LINEAGES = f"""
SELECT seq_type, tax_rank, run_id, taxon_id, relative_abundance, lineage
FROM ({FETCHED_ABUNDANCES}) SEMI JOIN run_metadata USING (seq_type, run_id)
LEFT JOIN ({_LINEAGES}) USING (taxon_id)
"""

CLEAN_CATALOGUE = """
SELECT disease, replace(replace(replace(term, ' ', '_'), ',', '_'), '__', '_') AS clean_term,
       note, disease || '_' || left(clean_term, 20) AS folder_name
FROM phenotypes
"""

CLEAN_METADATA = """
SELECT * FROM (SELECT DISTINCT * FROM run_metadata WHERE disease IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY seq_type, run_id) = 1
"""

DENSE_RUN_ROWS = f"""
WITH cells AS ({ABUNDANCE_RECORDS})
SELECT seq_type, tax_rank, run_id,
       list(coalesce(relative_abundance, 0) ORDER BY taxon_id) AS abundances
FROM (SELECT DISTINCT seq_type, tax_rank, run_id FROM cells)
JOIN (SELECT DISTINCT seq_type, tax_rank, taxon_id FROM cells) USING (seq_type, tax_rank)
LEFT JOIN cells USING (seq_type, tax_rank, run_id, taxon_id)
GROUP BY ALL
"""

TAXON_NAMES = """
SELECT *, count(*) OVER (PARTITION BY seq_type, tax_rank, taxon_id) > 1 AS conflicting
FROM (
    SELECT DISTINCT seq_type, tax_rank, taxon_id, scientific_name FROM run_abundance
    WHERE taxon_id > 0 AND scientific_name IS NOT NULL
)
"""

RUN_COVERAGE = """
WITH statuses AS (
    SELECT seq_type, run_id,
           CASE count(disease) WHEN 0 THEN 'no_disease' WHEN 1 THEN 'clean' ELSE 'ambiguous' END
               AS status
    FROM (SELECT DISTINCT * FROM run_metadata) GROUP BY ALL
),
taxa AS (
    SELECT seq_type, run_id,
           count(DISTINCT taxon_id) FILTER (seen AND tax_rank = 'genus') AS n_genera,
           count(DISTINCT taxon_id) FILTER (seen AND tax_rank = 'species') AS n_species
    FROM (SELECT *, taxon_id > 0 AND relative_abundance > 0 AS seen FROM run_abundance) GROUP BY ALL
)
SELECT seq_type, run_id, coalesce(status, 'missing') AS metadata_status,
       coalesce(n_genera, 0) AS n_genera, coalesce(n_species, 0) AS n_species
FROM statuses FULL JOIN taxa USING (seq_type, run_id)
"""

TABLE_SHAPES = """
SELECT seq_type, tax_rank, sum(copies)::BIGINT AS n_rows, count(*) AS n_distinct_rows,
       count(*) FILTER (kept) AS n_kept_rows,
       count(DISTINCT run_id) FILTER (kept) AS n_runs,
       count(DISTINCT taxon_id) FILTER (kept) AS n_taxa,
       count(DISTINCT (run_id, taxon_id)) FILTER (kept) AS n_cells,
       n_cells / nullif(n_runs * n_taxa, 0) AS density
FROM (
    SELECT *, taxon_id > 0 AND relative_abundance > 0 AS kept, count(*) AS copies
    FROM run_abundance GROUP BY ALL
)
GROUP BY seq_type, tax_rank
"""

REPORTED_LINEAGES = f"""
SELECT * FROM (SELECT DISTINCT taxon_id FROM run_abundance WHERE taxon_id > 0)
LEFT JOIN ({_LINEAGES}) USING (taxon_id)
"""

ANCESTORS_BY_RANK = f"""
SELECT taxon_id, {RANK_COLUMNS}
FROM (
    SELECT taxon_id, list_transform(
        ['superkingdom', 'phylum', 'class', 'order', 'family', 'genus', 'species'],
        lambda wanted: names[list_position(ranks, wanted)]
    ) AS pieces
    FROM ({TAXON_PATHS})
)
"""

SPLIT_LINEAGES = f"""
SELECT study, feature_id, lineage, coalesce(len(pieces), 0)::INT AS n_pieces, {RANK_COLUMNS}
FROM (SELECT DISTINCT *, string_split(lineage, ';') AS pieces FROM feature_taxonomy)
"""

OBSERVED_TREES = f"""
WITH taxa AS (SELECT [seq_type, tax_rank] AS grp, taxon_id FROM run_abundance WHERE taxon_id > 0),
paths AS MATERIALIZED ({TAXON_PATHS}),
observed AS (
    SELECT DISTINCT grp, ids[1:coalesce(list_position(ranks, 'species'), len(ids))] AS ids
    FROM taxa JOIN paths USING (taxon_id)
),
kept AS (
    SELECT grp, taxon_id, bool_or(observed) AS observed
    FROM (
        SELECT grp, ids[-1] AS taxon_id, true AS observed FROM observed
        UNION ALL
        SELECT grp, parent_id, false
        FROM (SELECT DISTINCT grp, unnest(ids[2:]) AS taxon_id FROM observed)
        JOIN taxon_nodes USING (taxon_id) GROUP BY grp, parent_id HAVING count(*) > 1
    )
    GROUP BY ALL
),
tree AS MATERIALIZED (
    SELECT grp, taxon_id, observed, names[-1] AS taxon_name, ranks[-1] AS taxon_rank,
           list_filter(ids, lambda id: list_contains(kept_ids, id))[-2] AS parent_id
    FROM kept JOIN paths USING (taxon_id)
    JOIN (SELECT grp, list(taxon_id) AS kept_ids FROM kept GROUP BY grp) USING (grp)
)
SELECT grp[1] AS seq_type, grp[2] AS tax_rank, taxon_id, parent_id, taxon_name, taxon_rank, observed
FROM tree
"""
