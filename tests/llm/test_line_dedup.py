from collections import defaultdict

import pytest

from taxaforge.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from taxaforge.operators import joins
from tests.llm.texts import (
    create_documents_df,
    fold,
    random_text,
    collect_sorted_tuples,
    sort_rows,
    with_edge_case_rows,
)

BANNER = "Subscribe to our weekly letter"
TWENTY, NINETEEN = "é" * 20, "ü" * 19


def reference_line_dedup(rows):
    def normalize(line):
        return fold(line).strip(" \t\n\x0b\x0c\r")

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(normalize(line)) >= 20 and doc_id is not None:
                doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_doc_ids = {
        line: max(ids) for line, ids in doc_ids_by_line.items() if len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id in (None, canonical_doc_ids.get(normalize(line), doc_id))
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_matches_brute_force_with_skewed_lines(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    infrequent_line = "This line is in two documents only"
    texts = [
        f"{BANNER}\nown text\n{TWENTY}\n{NINETEEN}\n",
        f"\t{BANNER.upper()} \r\n{TWENTY}\n{NINETEEN}\n{infrequent_line}\n{infrequent_line}",
        f"{TWENTY}\n{TWENTY.upper()}\n{NINETEEN}\n{infrequent_line}\n{TWENTY}",
        BANNER,
        random_text(60_000, 1, 6).replace("\n", f"\n{BANNER}\n"),
        *[f"{random_text(8, seed)}\n{BANNER}\n\n{BANNER}" for seed in range(2, 400)],
    ]
    docs_df = create_documents_df(spark, rows := with_edge_case_rows(texts))
    deduplicated_df = apply_bitmaps(docs_df, build_keep_bitmaps(docs_df))
    actual = collect_sorted_tuples(
        deduplicated_df, "document.doc_id", "document.text", "n_lines", "n_dropped"
    )
    assert actual == sort_rows(reference_line_dedup(rows))
    assert deduplicated_df.select("document.*").columns == docs_df.columns


def test_bitmaps_are_run_length_encoded_without_python_udfs(spark):
    docs_df = create_documents_df(
        spark, enumerate([f"a\nb\n{BANNER}\n{BANNER}\nc", BANNER, BANNER])
    )
    bitmaps_df = build_keep_bitmaps(docs_df)
    runs_by_doc_id = {
        row.doc_id: list(map(tuple, row.keep)) for row in bitmaps_df.collect()
    }
    assert runs_by_doc_id == {0: [(0, 2), (4, 1)], 1: []}
    plan = bitmaps_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "rangepartitioning(hash_high" in plan
        and "hashpartitioning(hash_high" not in plan
    )
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_table(spark):
    docs_df = create_documents_df(spark, [])
    assert apply_bitmaps(docs_df, build_keep_bitmaps(docs_df)).isEmpty()
