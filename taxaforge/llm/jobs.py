"""Jobs that run each corpus operator on the stored tables, reporting hashes in place of long texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxaforge.llm.archive_reader import read_pages
from taxaforge.llm.archive_writer import write_archives
from taxaforge.llm.corpus import read_corpus_table, text_or_empty
from taxaforge.llm.decontamination import find_benchmark_passages
from taxaforge.llm.html_extraction import extract_main_text, train_extractor
from taxaforge.llm.licenses import find_licenses
from taxaforge.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from taxaforge.llm.near_dedup import find_near_duplicate_groups
from taxaforge.llm.packing import pack_pieces
from taxaforge.llm.quality import classify_quality
from taxaforge.llm.secret_scan import BASE_RULES, find_secrets
from taxaforge.llm.substring_dedup import remove_repeated_spans
from taxaforge.llm.tokens import tokenize_into_pieces
from taxaforge.workspace import new_scratch_path


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality rule statistics, anomaly score and keep flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return classify_quality(docs, read_corpus_table(spark, data_dir, "labels")).drop(
        "text_hash"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's dropped boilerplate line count and the SHA-256 of the remaining text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return apply_bitmaps(docs, build_keep_bitmaps(docs)).select(
        "document.doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty("document.text"), 256).alias("kept_sha256"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an extractor on a sample of the pages, then extract the main text of every page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages, train_extractor(pages))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans duplicated from earlier documents; return word counts and the result's SHA-256."""
    deduped_df = remove_repeated_spans(read_corpus_table(spark, data_dir, "documents"))
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to the new directory ``out_dir`` and read back the metadata."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archives = write_archives(pages, out_dir or new_scratch_path(spark, "archives"))
    return read_pages(archives, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return the position of each piece."""
    return packing_layout(read_corpus_table(spark, data_dir, "documents"))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token ids with their CRC-32."""
    return pack_pieces(
        tokenize_into_pieces(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence and all matches as ``license:start:end``."""
    licenses_df = find_licenses(read_corpus_table(spark, data_dir, "documents"))
    return licenses_df.withColumns(
        {
            "n_matches": F.size("matches").cast("long"),
            "matches": _format_spans("matches", "license"),
        }
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, plus base-rule counts and a hash."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(_format_spans(filter_spans(*base_kinds), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans("spans", "kind").alias("spans"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the retained copy."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap: word counts, matched item count and hash, and spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_benchmark_passages(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        _format_spans("spans").alias("spans"),
    )


def _format_spans(spans: Column | str, *label_fields: str) -> Column:
    """Format spans as a comma-separated string of ``label:start:end`` entries."""
    fields = [*label_fields, "start", "end"]
    return F.array_join(
        F.transform(spans, lambda span: F.concat_ws(":", *map(span.getField, fields))),
        ",",
    )
