"""Jobs that build and profile the repository of sequencing runs.

Jobs that accept ``out_dir`` write a new output run there, defaulting to the shared workspace.
"""

from __future__ import annotations

from functools import partial
from pathlib import PurePath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxaforge.functions.arrays import to_dense_array
from taxaforge.operators import abundance, metadata, taxonomy
from taxaforge.operators.abundance import CELL_KEY, RUN_KEY, TABLE_KEY
from taxaforge.operators.joins import LookupTable
from taxaforge.sources import payloads
from taxaforge.sources.matrix_files import wide_csv_lines, estimate_wide_line_bytes
from taxaforge.sources.sinks import OutputFolder, open_job_output, to_text_lines
from taxaforge.sources.tables import read_table
from taxaforge.sources.text_files import (
    ABUNDANCE_FORMAT,
    CATALOGUE_FORMAT,
    RUN_LIST_FORMAT,
    read_catalogue,
    read_taxonomy_file,
)
from taxaforge.sources.text_tables import TextFormat
from taxaforge.workspace import (
    checkpoint,
    checkpoint_and_measure,
    run_concurrently,
    store,
)


def repository_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the repository from the latest valid response for each run in ``run_metadata``.

    Writes the quarantine table and, per sequencing type and rank, the long-format records,
    abundance table, taxon dictionary, lineages and tree. Returns the abundance cells with their
    lineages.
    """
    run_keys = read_table(spark, data_dir, "run_metadata").select(*RUN_KEY).distinct()
    responses = read_table(spark, data_dir, "run_payloads")
    parsed, ancestor_paths = run_concurrently(
        spark,
        [
            lambda: checkpoint(payloads.parse_payloads(responses)),
            lambda: taxonomy.ancestor_paths(read_table(spark, data_dir, "taxon_nodes")),
        ],
    )
    latest_fetches = checkpoint(
        abundance.get_latest_fetches(payloads.valid_fetches(parsed)).join(
            run_keys, RUN_KEY, "left_semi"
        )
    )
    records = payloads.unnest_fetches(latest_fetches)
    cells = abundance.extract_fetched_cells(latest_fetches).select(
        *CELL_KEY, "relative_abundance"
    )
    taxa = checkpoint(abundance.get_reported_taxa(records))
    lineages = LookupTable(
        taxa.join(taxonomy.lineages(ancestor_paths).drop("depth"), "taxon_id"),
        [*TABLE_KEY, "taxon_id"],
    )
    with open_job_output(spark, out_dir, "repository") as out:
        stored_cells, *_ = out.write_all(
            lambda: out.write_table("abundance", cells, TABLE_KEY),
            lambda: _write_trees(out, taxa, ancestor_paths),
            lambda: out.write_table("quarantine", payloads.invalid_fetches(parsed)),
            lambda: out.write_csv("records", records, TABLE_KEY),
            lambda: out.write_csv(
                "dictionary", abundance.get_taxon_names(records), TABLE_KEY
            ),
            lambda: out.write_csv("lineages", lineages.frame, TABLE_KEY, "\t"),
            lambda: out.write_csv(
                "lineages_no_header", lineages.frame, TABLE_KEY, "\t", header=False
            ),
        )
    return lineages.onto(stored_cells, "left").select(
        *CELL_KEY, "relative_abundance", "lineage"
    )


def _write_trees(out: OutputFolder, taxa: DataFrame, ancestor_paths: DataFrame) -> None:
    trees = out.write_table(
        "tree_nodes", taxonomy.pruned_trees(taxa, ancestor_paths, TABLE_KEY), TABLE_KEY
    )
    newick = taxonomy.newick_texts(trees, TABLE_KEY)
    out.write_lines(
        "trees", to_text_lines(newick, TABLE_KEY, F.col("newick")), TABLE_KEY
    )


def _read_input(
    out: OutputFolder, data_dir: str | None, source: str | None, form: TextFormat
) -> DataFrame:
    """Read the text files at ``source``, or the stored table if ``source`` is None.

    Malformed lines and unreadable files are reported in ``out``.
    """
    if source is None:
        return read_table(out.spark, data_dir, form.table)
    parsed = form.read(out.spark, str(source))
    out.write_all(
        lambda: out.write_table(f"unreadable_lines/{form.table}", parsed.bad_lines),
        lambda: out.write_csv(f"unreadable_files/{form.table}", parsed.bad_files),
    )
    return parsed.rows


def ingest_downloads(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Build the labelled repository from a folder of downloaded text files.

    Expects the catalogue in ``phenotypes/``, run lists in ``runs/seq_type=.../`` and abundance
    files in ``abundance/seq_type=.../tax_rank=.../``. Each file is parsed using its own header.
    Writes the cleaned tables and reports of unreadable input, and returns the cells of runs with
    valid metadata.
    """
    formats = {
        "phenotypes": CATALOGUE_FORMAT,
        "runs": RUN_LIST_FORMAT,
        "abundance": ABUNDANCE_FORMAT,
    }
    with open_job_output(spark, out_dir, "downloads") as out:
        phenotypes, raw_runs, records = out.write_all(
            *[
                partial(_read_input, out, None, f"{folder}/{subdir}", formats[subdir])
                for subdir in formats
            ]
        )
        runs = checkpoint(metadata.clean_runs(raw_runs))
        cells, *_ = out.write_all(
            lambda: out.write_table(
                "abundance",
                abundance.aggregate_abundance_cells(records, True),
                TABLE_KEY,
            ),
            lambda: out.write_csv("phenotypes", metadata.clean_catalogue(phenotypes)),
            lambda: out.write_csv("metadata", runs, ["seq_type"], "\t"),
            lambda: out.write_table("quarantine", metadata.rejected_metadata(raw_runs)),
        )
    terms = LookupTable(
        phenotypes.groupBy("disease").agg(F.min("term").alias("term")), ["disease"]
    )
    return cells.join(terms.onto(runs, "left"), RUN_KEY).select(
        *cells.drop("n_names").columns,
        "project_id",
        "country",
        "host_age",
        "disease",
        "term",
    )


def phenotype_catalogue_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Normalise the catalogue terms, derive a folder name per phenotype and write the result as CSV.

    ``source`` is an optional JSON or CSV catalogue to read instead of the stored table.
    """
    phenotypes = (
        read_catalogue(spark, source)
        if source
        else read_table(spark, data_dir, "phenotypes")
    )
    catalogue = metadata.clean_catalogue(phenotypes)
    with open_job_output(spark, out_dir, "catalogue") as out:
        out.write_csv("phenotypes", catalogue)
    return catalogue


def run_metadata_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Deduplicate metadata to one row per run; quarantine conflicting rows and rows with no disease.

    ``source`` is an optional path to tab-separated run lists to read instead of the stored table.
    """
    with open_job_output(spark, out_dir, "metadata") as out:
        raw_runs = _read_input(out, data_dir, source, RUN_LIST_FORMAT)
        valid_runs = checkpoint(metadata.clean_runs(raw_runs))
        out.write_all(
            lambda: out.write_csv("metadata", valid_runs, ["seq_type"], "\t"),
            lambda: out.write_table("quarantine", metadata.rejected_metadata(raw_runs)),
        )
    return valid_runs


def run_payload_unnest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Explode valid responses into one row per array element, and quarantine invalid responses."""
    responses = read_table(spark, data_dir, "run_payloads").dropDuplicates(["fetch_id"])
    parsed = checkpoint(payloads.parse_payloads(responses))
    records = payloads.unnest_fetches(payloads.valid_fetches(parsed)).select(
        "fetch_id",
        "tax_rank",
        "entry_no",
        "run_id",
        "seq_type",
        "taxon_id",
        "scientific_name",
        "relative_abundance",
    )
    with open_job_output(spark, out_dir, "records") as out:
        out.write_all(
            lambda: out.write_csv("records", records, TABLE_KEY),
            lambda: out.write_table("quarantine", payloads.invalid_fetches(parsed)),
        )
    return records


def abundance_tables_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Clean and aggregate abundance records into cells, and report conflicting taxon names.

    ``source`` is an optional path to long-format CSV files to read instead of the stored table.
    """
    with open_job_output(spark, out_dir, "abundance") as out:
        records = _read_input(out, data_dir, source, ABUNDANCE_FORMAT)
        cells = abundance.aggregate_abundance_cells(records, with_counts=True).drop(
            "scientific_name"
        )
        stored_cells = out.write_table("abundance", cells, TABLE_KEY)
        out.write_csv("name_conflicts", stored_cells.where(F.col("n_names") > 1))
    return stored_cells


def abundance_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert responses into the abundance table in ``out_dir``, fully replacing refetched runs.

    The first call initialises the table from the stored records. Each upsert rewrites only the
    buckets that contain the fetched runs. The result is independent of how responses are batched
    or ordered, and an interrupted upsert can be rerun.
    """
    out = OutputFolder.for_job(spark, out_dir, "abundance")
    table = abundance.open_run_table(spark, out.path("abundance"))
    if not table.exists:
        initial_cells = abundance.aggregate_abundance_cells(
            read_table(spark, data_dir, "run_abundance")
        )
        table.upsert(abundance.group_cells_by_run(initial_cells))
    parsed = checkpoint(
        payloads.parse_payloads(read_table(spark, data_dir, "run_payloads"))
    )
    latest_fetches = checkpoint(
        abundance.get_latest_fetches(payloads.valid_fetches(parsed))
    )
    cells_by_run = abundance.group_cells_by_run(
        abundance.extract_fetched_cells(latest_fetches)
    )
    quarantine = payloads.quarantine_table(spark, out.path("quarantine"))
    out.write_all(
        lambda: table.upsert(
            latest_fetches.drop(*payloads.TAX_RANKS).join(cells_by_run, RUN_KEY, "left")
        ),
        lambda: quarantine.upsert(payloads.invalid_fetches(parsed)),
    )
    cells = table.read().select(*RUN_KEY, "fetch_id", F.inline("cells"))
    return cells.select(*CELL_KEY, "relative_abundance", "fetch_id")


def abundance_wide_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pivot each abundance table into a dense matrix with runs as rows, and write it as CSV."""
    records = read_table(spark, data_dir, "run_abundance").where(
        abundance.is_observation()
    )
    column_lookup = LookupTable(
        abundance.build_matrix_columns(records), [*TABLE_KEY, "taxon_id"]
    )
    cells = abundance.aggregate_abundance_cells(records, by_run=True)
    rows, metrics = checkpoint_and_measure(
        abundance.build_matrix_rows(cells, column_lookup),
        n_bytes=F.sum(estimate_wide_line_bytes()),
    )
    lines = wide_csv_lines(rows, column_lookup.frame, TABLE_KEY, "run_id", "taxon_id")
    with open_job_output(spark, out_dir, "matrices") as out:
        out.write_lines(
            "matrices", lines, [*TABLE_KEY, "shard"], metrics["n_bytes"] or 0
        )
    abundances = to_dense_array(F.col("row"), F.col("width"))
    return rows.select(*TABLE_KEY, "run_id", abundances.alias("abundances"))


def taxon_dictionary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the distinct names of each taxon per table, and flag taxa with conflicting names."""
    names = checkpoint(
        abundance.get_taxon_names(read_table(spark, data_dir, "run_abundance"))
    )
    with open_job_output(spark, out_dir, "dictionary") as out:
        out.write_csv("dictionary", names, TABLE_KEY)
    return names


def run_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metadata status and taxon counts of each run."""
    return metadata.coverage(
        read_table(spark, data_dir, "run_metadata"),
        read_table(spark, data_dir, "run_abundance"),
    )


def repository_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each abundance table's size and density, and how many rows cleaning removes."""
    return abundance.compute_table_shapes(read_table(spark, data_dir, "run_abundance"))


def taxon_lineages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the lineage string of each reported taxon, and list taxa missing from the taxonomy."""
    records = read_table(spark, data_dir, "run_abundance")
    taxa = records.where(abundance.is_taxon()).select("taxon_id").distinct()
    ancestor_paths = taxonomy.ancestor_paths(read_table(spark, data_dir, "taxon_nodes"))
    lineages = checkpoint(
        taxa.join(taxonomy.lineages(ancestor_paths), "taxon_id", "left")
    )
    missing_taxa = lineages.where(F.col("depth").isNull()).select("taxon_id")
    with open_job_output(spark, out_dir, "lineages") as out:
        out.write_csv("missing_taxa", missing_taxa)
    return lineages


def taxon_lineages_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each taxon's ancestor names at the seven standard ranks, skipping intermediate ranks."""
    nodes = read_table(spark, data_dir, "taxon_nodes")
    return taxonomy.levels_by_rank(taxonomy.ancestor_paths(nodes))


def lineage_split(
    spark: SparkSession, data_dir: str, source: str | None = None, header: bool = True
) -> DataFrame:
    """Split the lineage strings supplied with the studies into seven rank columns.

    ``source`` is an optional taxonomy file for a single study to read instead of the stored table.
    The study name is derived from the file name.
    """
    if source is None:
        features = read_table(spark, data_dir, "feature_taxonomy")
    else:
        study = PurePath(source).stem.removesuffix(".tax")
        features = read_taxonomy_file(spark, source, study, header)
    return taxonomy.split_lineages(features.distinct())


def observed_taxon_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune the taxonomy to the smallest tree that contains each abundance table's taxa."""
    taxa = abundance.get_reported_taxa(read_table(spark, data_dir, "run_abundance"))
    ancestor_paths = taxonomy.ancestor_paths(read_table(spark, data_dir, "taxon_nodes"))
    return taxonomy.pruned_trees(taxa, ancestor_paths, TABLE_KEY).drop("trail")
