"""Text exports for external tools: wide matrices and cohort bundles.

Tables with many runs are sharded by run. Each shard is a complete file with its own header, so
file size and line length stay bounded as the number of runs grows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxaforge.functions.arrays import collect_sorted, count_at_most, to_dense_text
from taxaforge.functions.delimited import join_fields
from taxaforge.functions.lineage import LEVEL_COLUMNS
from taxaforge.functions.numeric import ceil_div, explode_range, hash_bucket
from taxaforge.operators.joins import LookupTable
from taxaforge.operators.metadata import RUN_ATTRIBUTES
from taxaforge.operators.ordering import number_rows
from taxaforge.sources.named_files import encode_folder_name, write_files
from taxaforge.sources.sinks import to_text_lines
from taxaforge.workspace import checkpoint

RUNS_PER_FILE = 50_000
SAMPLES_PER_FILE = 1_000_000
_NUMBER_BYTES = 20

# Column headers expected by microbiome analysis tools.
SAMPLE_HEADING = "#SampleID"
FEATURE_HEADING = "featureid"
LEVEL_HEADINGS = ["Domain", "Phylum", "Class", "Order", "Family", "Genus", "Species"]


def assign_shards(rows: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    """Hash each run or sample to a ``shard`` of about ``RUNS_PER_FILE`` rows within its group."""
    n_shards = ceil_div(F.count("*"), RUNS_PER_FILE).alias("n_shards")
    joined = LookupTable(rows.groupBy(*keys).agg(n_shards), keys).onto(rows)
    return joined.withColumn("shard", hash_bucket(F.col("n_shards"), row_id)).drop(
        "n_shards"
    )


def wide_csv_lines(
    rows: DataFrame,
    columns: DataFrame,
    keys: Sequence[str],
    row_id: str,
    column_id: str,
) -> DataFrame:
    """Build CSV lines per group and ``shard`` from sparse ``rows`` and indexed ``columns``."""
    file_keys = [*keys, "shard"]
    sharded = assign_shards(checkpoint(rows), keys, row_id)
    column_names = columns.groupBy(*keys).agg(
        collect_sorted(join_fields(",", column_id), "column_no").alias("headings")
    )
    headers = sharded.select(*file_keys).distinct().join(column_names, list(keys))
    body = F.concat(
        join_fields(",", row_id), to_dense_text(F.col("row"), F.col("width"), ",")
    )
    return to_text_lines(
        headers, file_keys, F.concat_ws(",", F.lit(row_id), "headings")
    ).unionByName(to_text_lines(sharded, file_keys, body, F.col(row_id)))


def estimate_wide_line_bytes() -> Column:
    """Estimate the maximum line size in bytes for a sparse ``row`` of the given ``width``."""
    return 2 * F.col("width") + _NUMBER_BYTES * F.size("row")


def shard_file_path(folder: Column, name: str, shard: Column) -> Column:
    """Build a shard's ``file`` path: ``<name>.csv``, then ``<name>.1.csv`` and so on."""
    stem = F.concat(folder, F.lit(f"/{name}"))
    return F.concat_ws(".", stem, F.nullif(shard, F.lit(0)), F.lit("csv")).alias("file")


def sample_csv_lines(name: str, rows: DataFrame, features: DataFrame) -> DataFrame:
    """Build wide CSV lines for each dataset from sparse ``rows``, ordered by ``place``.

    Shard boundaries depend only on ``place`` and headers are separate rows, so the values are
    shuffled only for the final write.
    """
    column_names = collect_sorted(join_fields(",", "feature_id"), "column_no")
    header = F.concat_ws(",", F.lit(SAMPLE_HEADING), column_names).alias("text")
    body = F.concat(
        join_fields(",", "sample_id"), to_dense_text(F.col("row"), F.col("width"), ",")
    )
    n_shards = ceil_div(F.count("*"), SAMPLES_PER_FILE).alias("n_shards")
    shard_counts = checkpoint(rows.groupBy("dataset").agg(n_shards))
    header_lines = (
        features.groupBy("dataset")
        .agg(header)
        .join(shard_counts.hint("shuffle_hash"), "dataset")
        .select("dataset", explode_range(F.col("n_shards")).alias("shard"), "text")
    )
    body_lines = _assign_shards_by_position(rows, shard_counts).select(
        "dataset", "shard", body.alias("text"), F.lit(True).alias("is_body"), "place"
    )
    return header_lines.unionByName(body_lines, allowMissingColumns=True).select(
        shard_file_path(encode_folder_name("dataset"), name, F.col("shard")),
        F.struct("is_body", "place").alias("line_order"),
        "text",
    )


def _assign_shards_by_position(rows: DataFrame, shard_counts: DataFrame) -> DataFrame:
    """Assign each row a ``shard`` by ``place``. Only multi-shard datasets need row numbering."""
    multi_shard = LookupTable(
        shard_counts.where(F.col("n_shards") > 1), ["dataset"], most=F.max("n_shards")
    )
    if not multi_shard.n_rows:
        return rows.withColumn("shard", F.lit(0))
    positions = multi_shard.onto(rows.select("dataset", "place"), "left_semi")
    boundaries = (
        number_rows(positions, ["dataset"], "place", "number", "n_rows")
        .where((F.col("number") > 0) & (F.col("number") % SAMPLES_PER_FILE == 0))
        .groupBy("dataset")
        .agg(collect_sorted("place", "number").alias("starts"))
    )
    shard = count_at_most(F.col("starts"), F.col("place"), multi_shard.measured["most"])
    return (
        LookupTable(boundaries, ["dataset"])
        .onto(rows, "left")
        .withColumn("shard", shard)
    )


def _file_key(name: str) -> list[Column]:
    return [F.concat("folder", F.lit(f"/{name}")).alias("file")]


def _shard_file_key(stem: str) -> list[Column]:
    return [F.format_string(f"%s/{stem}-%05d.tsv", "folder", "shard").alias("file")]


def _taxon_sort_key() -> Column:
    return F.format_string("%019d", "taxon_id")


def bundle_metadata_lines(runs: DataFrame) -> DataFrame:
    """Build metadata file lines from runs with ``folder``, ``shard`` and attribute columns."""
    file_key = _shard_file_key("metadata")
    header = F.lit("\t".join([SAMPLE_HEADING, *RUN_ATTRIBUTES]))
    return to_text_lines(
        runs.select("folder", "shard").distinct(), file_key, header
    ).unionByName(
        to_text_lines(
            runs,
            file_key,
            join_fields("\t", "run_id", *RUN_ATTRIBUTES),
            F.col("run_id"),
        )
    )


def write_bundle_matrices(root: str, runs: DataFrame) -> None:
    """Write ``taxa`` and ``fractions`` as matrices with one row per taxon and one column per run.

    Runs are shuffled in sparse form. Zeros are filled in as each shard's file is written.
    """
    columns = runs.select(
        *_shard_file_key("matrix"),
        F.col("run_id").alias("line_order"),
        join_fields("\t", "run_id").alias("heading"),
        "taxa",
        F.array_join(F.col("fractions").cast("array<string>"), " ").alias("fractions"),
    )
    write_files(root, columns, _write_taxon_lines)


def _write_taxon_lines(
    stream: pa.NativeFile, batches: Iterator[pa.RecordBatch]
) -> None:
    runs = pa.Table.from_batches(batches)
    stream.write(
        ("\t".join([FEATURE_HEADING, *runs["heading"].to_pylist()]) + "\n").encode()
    )
    taxa = pc.list_flatten(runs["taxa"]).to_numpy()
    run_indices = np.arange(len(runs)).repeat(
        pc.list_value_length(runs["taxa"]).to_numpy()
    )
    fractions = pc.list_flatten(
        pc.split_pattern(runs["fractions"].cast(pa.large_string()), " ")
    )
    fractions = fractions.combine_chunks()
    order = np.argsort(taxa, stable=True)
    for cell_indices in np.split(order, np.flatnonzero(np.diff(taxa[order])) + 1):
        *gaps, trailing_zeros = (
            np.diff(run_indices[cell_indices], prepend=-1, append=len(runs)) - 1
        ).tolist()
        values = fractions.take(cell_indices).to_numpy(zero_copy_only=False)
        cells = ["\t0" * gap + "\t" + value for gap, value in zip(gaps, values)]
        stream.write(
            "".join(
                [str(taxa[cell_indices[0]]), *cells, "\t0" * trailing_zeros, "\n"]
            ).encode()
        )


def bundle_taxonomy_lines(folders: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Build taxonomy lines for each of ``folders`` from taxa with a ``folder`` and seven levels."""
    file_key = _file_key("taxonomy.tsv")
    header = F.lit("\t".join([FEATURE_HEADING, *LEVEL_HEADINGS]))
    return to_text_lines(folders, file_key, header).unionByName(
        to_text_lines(
            taxonomy,
            file_key,
            join_fields("\t", "taxon_id", *LEVEL_COLUMNS),
            _taxon_sort_key(),
        )
    )


def bundle_tree_lines(trees: DataFrame) -> DataFrame:
    """Build tree file lines from rows with ``folder`` and ``newick`` columns."""
    return to_text_lines(trees, _file_key("tree.nwk"), F.col("newick"))
