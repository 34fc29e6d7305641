"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and
``benchmark`` tables. All stages but the last preserve the input columns, regardless of their
names, and all return an empty result for empty input. Texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxaforge.llm.corpus import read_corpus_table, drop_rejected
from taxaforge.llm.decontamination import find_benchmark_passages
from taxaforge.llm.jobs import packing_layout
from taxaforge.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from taxaforge.llm.near_dedup import one_per_group
from taxaforge.llm.quality import classify_quality
from taxaforge.workspace import store


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules. Null and empty texts always fail.

    Rows are filtered on their text, so ids may be duplicated or null.
    """
    quality_df = classify_quality(docs, read_corpus_table(spark, sf_dir, "labels"))
    return drop_rejected(docs, quality_df.where(~F.col("kept")))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, keeping them only in the last one.

    ``n_chars`` is updated to match. No rows are dropped, even if their text becomes empty. Rows
    with a null text or id are unchanged.
    """
    deduped_df = apply_bitmaps(docs, build_keep_bitmaps(docs))
    document = F.col("document")
    if "n_chars" in docs.columns:
        length = F.length("document.text").cast(docs.schema["n_chars"].dataType)
        updated_document = document.withField("n_chars", length)
        document = F.when(F.col("n_dropped") > 0, updated_document).otherwise(document)
    return deduped_df.select(document.alias("document")).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates.

    Rows with no words or a null id never match another row and are always kept.
    """
    return one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage. Null and empty texts are kept.

    Rows are filtered on their text, so ids may be duplicated or null.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    flagged_df = find_benchmark_passages(
        docs, benchmark, carry=F.struct("*").alias("document")
    )
    return flagged_df.where(~F.col("contaminated")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences. A null or empty text counts as one token."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
