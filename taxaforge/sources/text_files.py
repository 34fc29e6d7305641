"""Readers for catalogues, run lists and reports in text interchange formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxaforge.functions.delimited import infer_separator, split_fields
from taxaforge.operators.joins import LookupTable
from taxaforge.sources.study_folder import numbered_lines
from taxaforge.sources.tables import SCHEMAS
from taxaforge.sources.text_tables import CSV_OPTIONS, TextFormat

# Map the headers of downloaded run lists and abundance records to table column names.
RUN_LIST_COLUMN_MAPPING = {
    "Run ID": "run_id",
    "Project ID": "project_id",
    "Country": "country",
    "Sex": "sex",
    "Host age": "host_age",
    "BMI": "bmi",
    "Recent antibiotics use": "recent_antibiotics",
    "Disease MESH ID": "disease",
}
ABUNDANCE_COLUMN_MAPPING = {"RunID": "run_id", "ncbi_taxon_id": "taxon_id"}

RUN_LIST_FORMAT = TextFormat("run_metadata", "\t", "#", RUN_LIST_COLUMN_MAPPING)
ABUNDANCE_FORMAT = TextFormat(
    "run_abundance", headings=ABUNDANCE_COLUMN_MAPPING, max_fields=16
)
CATALOGUE_FORMAT = TextFormat(
    "phenotypes", ",", "#", {"clean_term": "term"}, max_fields=16
)


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read the phenotype catalogue as JSON if the path ends in ``.json``, otherwise as CSV."""
    if path.endswith(".json"):
        return read_phenotypes_json(spark, path)
    return CATALOGUE_FORMAT.read(spark, path).strictly()


def read_phenotypes_json(spark: SparkSession, path: str) -> DataFrame:
    """Read the phenotype catalogue from a JSON object with a ``phenotypes`` array."""
    schema = f"phenotypes array<struct<{SCHEMAS['phenotypes']}>>"
    document = spark.read.json(path, schema=schema, multiLine=True, mode="FAILFAST")
    return document.select(F.inline("phenotypes"))


def read_id_list(spark: SparkSession, path: str) -> DataFrame:
    """Parse headerless ``<number> <disease id>`` lines into ``list_no`` and ``disease``."""
    fields = F.regexp_extract_all("value", F.lit(r"\S+"), 0)
    return (
        spark.read.text(path)
        .where(F.size(fields) > 0)
        .withColumns(
            {"list_no": F.get(fields, 0).cast("int"), "disease": F.get(fields, 1)}
        )
        .drop("value")
    )


def read_taxonomy_file(
    spark: SparkSession,
    path: str,
    study: str,
    header: bool = True,
    separator: str | None = None,
) -> DataFrame:
    """Read a file of feature ids and lineages as ``feature_taxonomy`` rows for ``study``.

    A lineage is either one semicolon-separated field or one field per level.
    """
    raw_df = spark.read.options(**CSV_OPTIONS).csv(
        path, sep=separator or infer_separator(path), header=header
    )
    levels = [f"level_{index}" for index in range(1, len(raw_df.columns))]
    lineage = (
        F.col(levels[0])
        if len(levels) == 1
        else F.array_join(F.array(*levels), ";", "")
    )
    return raw_df.toDF("feature_id", *levels).select(
        F.lit(study).alias("study"), "feature_id", lineage.alias("lineage")
    )


def read_confusion_matrices(spark: SparkSession, path: str) -> DataFrame:
    """Read one confusion matrix per ``file``, with true classes as rows, into long format.

    Each row has the ``actual`` and ``predicted`` classes, their header indices and the count ``n``.
    """
    lines = numbered_lines(spark.read.text(path))
    fields = split_fields(F.col("line_text"), ",")
    value_fields = F.slice(fields, 2, F.size(fields))
    headers = LookupTable(
        lines.where("line_no = 0").select("file", value_fields.alias("classes")),
        ["file"],
    )
    cells = headers.onto(lines.where("line_no > 0")).select(
        "file",
        "classes",
        fields[0].alias("actual"),
        F.posexplode(value_fields).alias("predicted_code", "n"),
    )
    return cells.withColumns(
        {
            "actual_code": (F.array_position("classes", F.col("actual")) - 1).cast(
                "int"
            ),
            "predicted": F.get("classes", "predicted_code"),
            "n": F.col("n").cast("bigint"),
        }
    ).drop("classes")


def read_confusion_csv(
    spark: SparkSession, path: str, model_id: int | str
) -> DataFrame:
    """Read a square confusion matrix as confusion counts for ``model_id``."""
    cells = read_confusion_matrices(spark, path).where(F.col("n") > 0)
    return cells.select(F.lit(model_id).alias("model_id"), "actual", "predicted", "n")
