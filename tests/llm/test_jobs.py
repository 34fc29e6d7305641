"""Test the corpus jobs against reference SQL and verify each pipeline stage."""

import hashlib
import zlib

import duckdb
import pytest

import corpus_pipeline
from taxaforge.llm import jobs, jobs_sql
from taxaforge.llm.corpus import SCHEMAS, read_corpus_table
from taxaforge.workspace import create_literal_df, store
from tests.llm.texts import EDGE_CASE_TEXTS, random_text, table, collect_sorted_tuples
from tests.tables import SMALL_DATA_DIR, assert_same_rows

# Fake credential used only for testing.
LEAKED_SECRET = f"token={'ab' * 16}"


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    """Return a directory containing the smallest corpus plus edge-case documents."""
    data_dir = tmp_path_factory.mktemp("corpus")
    for name in SCHEMAS:
        read_corpus_table(spark, SMALL_DATA_DIR, name).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    edge_case_rows = [
        (-i, text) for i, text in enumerate([LEAKED_SECRET, *EDGE_CASE_TEXTS], 1)
    ]
    edge_case_df = create_literal_df(spark, edge_case_rows, SCHEMAS["documents"])
    edge_case_df.write.parquet(f"{data_dir}/documents.parquet", mode="append")
    return str(data_dir)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.quality_rules, jobs_sql.RULE_STATISTICS),
        (jobs.line_dedup, jobs_sql.LINE_DEDUP),
        (jobs.substring_dedup, jobs_sql.SUBSTRING_DEDUP),
        (jobs.near_dedup, jobs_sql.SIMILARITY_COMPONENTS),
        (jobs.decontamination, jobs_sql.BENCHMARK_OVERLAP),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, corpus_dir, job, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet/*.parquet'"
            )
        result = connection.sql(sql)
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_same_rows(job(spark, corpus_dir).select(*expected[0]), expected)


def test_secret_report_includes_spans_and_their_hash(spark, corpus_dir):
    report_by_doc_id = {
        row.doc_id: row[1:] for row in jobs.secret_scan(spark, corpus_dir).collect()
    }
    spans = "assign:0:38,hex:6:38"
    assert report_by_doc_id[-1] == (
        1,
        0,
        1,
        hashlib.sha256(spans.encode()).hexdigest(),
        spans,
    )
    assert report_by_doc_id[-2] == (0, 0, 0, hashlib.sha256().hexdigest(), "")


def test_license_report_finds_exactly_the_documents_with_a_notice(spark, corpus_dir):
    docs_df = read_corpus_table(spark, corpus_dir, "documents")
    expected_df = docs_df.where(
        "text RLIKE '(?i)(licensed|released) under|all rights reserved'"
    )
    result_df = jobs.license_scan(spark, corpus_dir).where("n_matches > 0")
    assert (
        collect_sorted_tuples(result_df, "doc_id")
        == collect_sorted_tuples(expected_df, "doc_id")
        != []
    )


@pytest.mark.parametrize("job", [jobs.html_extraction, jobs.warc_round_trip])
def test_page_jobs_return_every_page(spark, corpus_dir, job):
    pages_df = read_corpus_table(spark, corpus_dir, "pages")
    assert collect_sorted_tuples(
        job(spark, corpus_dir), "page_id", "url"
    ) == collect_sorted_tuples(pages_df, "page_id", "url")


def test_each_stage_applies_expected_changes_and_preserves_clean_documents(
    spark, corpus_dir
):
    benchmark_text = read_corpus_table(spark, corpus_dir, "benchmark").first().text
    footer = "Please do not reply to this message"
    duplicate_text = random_text(200, 1)
    texts = {
        1001: f"{random_text(60, 2)}\n{footer}",
        1002: f"{random_text(60, 3)}\n{footer}",
        1003: f"{random_text(60, 4)}\n{footer}",
        1004: "spam and eggs and ham " * 20,
        1005: duplicate_text,
        1006: f"{duplicate_text} again",
        1007: f"{random_text(60, 5)} {benchmark_text}",
        1008: None,
        1009: random_text(30_000, 6, 20),
        None: random_text(60, 7),
    }
    rows = [
        (doc_id, text, None, "web", text and len(text))
        for doc_id, text in texts.items()
    ]
    docs_df = input_df = table(spark, rows + rows[:1], SCHEMAS["documents"])
    remaining_ids = set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{1004, 1008}, set(), {1006}, {1007}]
    ):
        docs_df, remaining_ids = (
            store(stage(spark, docs_df, corpus_dir)),
            remaining_ids - dropped_ids,
        )
        assert (
            docs_df.dtypes == input_df.dtypes
            and {i for (i,) in collect_sorted_tuples(docs_df, "doc_id")}
            == remaining_ids
        )
    expected_texts = {**texts, 1001: random_text(60, 2), 1002: random_text(60, 3)}
    actual = collect_sorted_tuples(docs_df, "doc_id", "text", "n_chars")
    assert len(actual) == len(remaining_ids) and set(actual) == {
        (i, expected_texts[i], len(expected_texts[i])) for i in remaining_ids
    }
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir)
    assert {
        doc_id for (doc_id,) in collect_sorted_tuples(packed_df, "doc_id")
    } == remaining_ids


def test_later_stages_pass_null_and_empty_texts_through(spark, corpus_dir):
    docs_df = table(
        spark, [(1, None), (2, ""), (3, ""), (None, None)], SCHEMAS["documents"]
    )
    for _, stage in corpus_pipeline.STAGES[1:]:
        docs_df = store(stage(spark, docs_df, corpus_dir))
    assert (
        collect_sorted_tuples(docs_df, "length", "ids_crc32", "sequence_id")
        == [(1, zlib.crc32(bytes(4)), 0)] * 4
    )


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        create_literal_df(spark, [], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
