"""Aggregate long-format abundance records into one taxon-by-run table per sequencing type and rank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxaforge.functions.arrays import collect_sparse_row
from taxaforge.operators.joins import LookupTable
from taxaforge.sources.payloads import FETCH_SCHEMA, TAX_RANKS, unnest_fetches
from taxaforge.sources.upsert_table import UpsertTable, get_latest_per_key

RUN_KEY = ["seq_type", "run_id"]
TABLE_KEY = ["seq_type", "tax_rank"]
CELL_KEY = [*TABLE_KEY, "run_id", "taxon_id"]
FETCH_ORDER = ["fetched_at", "fetch_id"]


def is_taxon() -> Column:
    """Return a predicate that excludes the sentinel ids -1 ("unknown") and 0 ("others")."""
    return F.col("taxon_id") > 0


def is_observation() -> Column:
    """Return a predicate for records with a non-sentinel taxon and a positive abundance."""
    return is_taxon() & (F.col("relative_abundance") > 0)


def aggregate_abundance_cells(
    records: DataFrame, with_counts: bool = False, by_run: bool = False
) -> DataFrame:
    """Sum each run's distinct observations of a taxon into one cell, in percent.

    ``with_counts`` adds each cell's record count, distinct name count and lexicographically
    smallest name. ``by_run`` partitions the cells by run, which avoids a shuffle in downstream
    joins and aggregations on the run key.
    """
    name = F.col("scientific_name")
    aggregations = [F.sum("relative_abundance").alias("relative_abundance")]
    if with_counts:
        aggregations.append(F.count("*").alias("n_records"))
        aggregations.append(F.count_distinct(name).alias("n_names"))
        aggregations.append(F.min(name).alias("scientific_name"))
    observations = records.where(is_observation()).select(
        *CELL_KEY, name, "relative_abundance"
    )
    # Repartition once so that deduplication and all aggregations share a single shuffle.
    deduplicated = observations.repartition(
        *(RUN_KEY if by_run else CELL_KEY)
    ).distinct()
    # Put high-cardinality keys first, since aggregating names makes Spark sort by the grouping keys.
    cells = deduplicated.groupBy("taxon_id", "run_id", *TABLE_KEY).agg(*aggregations)
    return cells.select(*CELL_KEY, *cells.drop(*CELL_KEY).columns)


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch for each run."""
    return get_latest_per_key(fetches, RUN_KEY, FETCH_ORDER)


def open_fetch_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the table of each run's latest fetch. A fetch with empty lists still replaces older ones."""
    return UpsertTable(spark, path, FETCH_SCHEMA, RUN_KEY, FETCH_ORDER)


def extract_fetched_cells(latest_fetches: DataFrame) -> DataFrame:
    """Extract the cells from one fetch per run, keeping ``fetch_id`` and ``fetched_at``."""
    deduplicated = latest_fetches.withColumns(
        {rank: F.array_distinct(rank) for rank in TAX_RANKS}
    )
    return (
        unnest_fetches(deduplicated)
        .where(is_observation())
        .groupBy(*CELL_KEY, "fetch_id", "fetched_at")
        .agg(F.sum("relative_abundance").alias("relative_abundance"))
        .select(*CELL_KEY, "relative_abundance", "fetch_id", "fetched_at")
    )


def overlay_fetches(stored_cells: DataFrame, latest_fetches: DataFrame) -> DataFrame:
    """Replace all stored cells of each fetched run; ``fetch_id`` is null for the other runs."""
    unchanged_cells = stored_cells.join(
        latest_fetches.select(*RUN_KEY), RUN_KEY, "left_anti"
    )
    fetched_cells = extract_fetched_cells(latest_fetches).drop("fetched_at")
    return fetched_cells.unionByName(unchanged_cells, allowMissingColumns=True)


def open_run_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the table of each run's ``cells``. Fetched cells replace those stored without a fetch."""
    cell_type = "struct<tax_rank: string, taxon_id: bigint, relative_abundance: double>"
    fetch_fields = "fetch_id bigint, fetched_at timestamp"
    schema = f"seq_type string, run_id string, cells array<{cell_type}>, {fetch_fields}"
    return UpsertTable(spark, path, schema, RUN_KEY, FETCH_ORDER)


def group_cells_by_run(cells: DataFrame) -> DataFrame:
    """Collect each run's ``cells`` into an array, whose size is bounded by the number of taxa."""
    cell = F.struct("tax_rank", "taxon_id", "relative_abundance")
    return cells.groupBy(*RUN_KEY).agg(F.collect_list(cell).alias("cells"))


def get_taxon_names(records: DataFrame) -> DataFrame:
    """Return each taxon's distinct names per table, flagged ``conflicting`` if there are several."""
    named_records = records.where(is_taxon() & F.col("scientific_name").isNotNull())
    names = named_records.select(*TABLE_KEY, "taxon_id", "scientific_name").distinct()
    conflicts = names.groupBy(*TABLE_KEY, "taxon_id").agg(
        (F.count("*") > 1).alias("conflicting")
    )
    return names.join(conflicts, [*TABLE_KEY, "taxon_id"])


def get_reported_taxa(records: DataFrame) -> DataFrame:
    """Return the distinct non-sentinel taxa in each table, regardless of abundance."""
    return records.where(is_taxon()).select(*TABLE_KEY, "taxon_id").distinct()


def compute_table_shapes(records: DataFrame) -> DataFrame:
    """Compute each table's row counts before and after cleaning, plus runs, taxa, cells and density."""
    record_counts = records.groupBy(
        *CELL_KEY, "scientific_name", "relative_abundance"
    ).count()
    cell_counts = record_counts.groupBy(*CELL_KEY).agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_distinct_rows"),
        F.count_if(is_observation()).alias("n_kept_rows"),
    )
    has_observations = F.col("n_kept_rows") > 0
    shapes = cell_counts.groupBy(*TABLE_KEY).agg(
        *[
            F.sum(name).alias(name)
            for name in ("n_rows", "n_distinct_rows", "n_kept_rows")
        ],
        F.count_distinct(F.when(has_observations, F.col("run_id"))).alias("n_runs"),
        F.count_distinct(F.when(has_observations, F.col("taxon_id"))).alias("n_taxa"),
        F.count_if(has_observations).alias("n_cells"),
    )
    matrix_size = F.col("n_runs").cast("double") * F.col("n_taxa")
    return shapes.withColumn("density", F.try_divide("n_cells", matrix_size))


def build_matrix_columns(cells: DataFrame) -> DataFrame:
    """Assign each table's taxa a ``column_no`` by ascending id, and add the table's ``width``."""
    table_window = Window.partitionBy(*TABLE_KEY)
    column_no = F.row_number().over(table_window.orderBy("taxon_id")) - 1
    taxa = cells.select(*TABLE_KEY, "taxon_id").distinct()
    return taxa.withColumns(
        {"column_no": column_no, "width": F.count("*").over(table_window)}
    )


def build_matrix_rows(cells: DataFrame, column_lookup: LookupTable) -> DataFrame:
    """Build a sparse ``row`` and its ``width`` per table and run, indexed by ``build_matrix_columns``."""
    by_run = column_lookup.onto(cells).groupBy(*TABLE_KEY, "run_id", "width")
    return by_run.agg(
        collect_sparse_row("column_no", "relative_abundance").alias("row")
    )
