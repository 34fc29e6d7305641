"""Tests for the repository jobs' file I/O and their behaviour across multiple runs."""

import json
from collections import Counter
from pathlib import Path

import pytest
from taxaforge.plans import repository, repository_sql
from taxaforge.sources import text_files
from taxaforge.sources.sinks import OutputFolder
from tests import odd_rows
from tests.runs import FIRST_RUN
from tests.tables import (
    append_rows,
    assert_same_rows,
    timestamp_at,
    query,
    read_csv_parts,
    read_lines,
    collect_rows,
)


@pytest.fixture
def data_dir(spark, tmp_path):
    return odd_rows.write_edge_case_tables(tmp_path / "data")


def test_catalogue_csv_round_trip_preserves_notes(spark, data_dir, tmp_path):
    repository.phenotype_catalogue_build(spark, data_dir, tmp_path)
    reloaded_df = text_files.read_catalogue(
        spark, str(tmp_path / FIRST_RUN / "phenotypes")
    )
    expected_notes = {disease: note for disease, _, note in odd_rows.PHENOTYPES}
    assert {row.disease: row.note for row in reloaded_df.collect()} == expected_notes


def test_reads_catalogue_from_json_and_commented_csv(spark, tmp_path):
    entry = {"disease": "D1", "term": "A, B", "note": "two\n# lines"}
    document = {"phenotypes": [{**entry, "more": 1}]}
    (tmp_path / "list.json").write_text(json.dumps(document, indent=1))
    (tmp_path / "list.csv").write_text(
        '# source\n,disease,term,note\n0,D1,"A, B","two\n# lines"\n'
    )
    assert collect_rows(
        text_files.read_phenotypes_json(spark, str(tmp_path / "list.json"))
    ) == [entry]
    assert collect_rows(
        text_files.read_catalogue(spark, str(tmp_path / "list.csv"))
    ) == [entry]
    catalogue_df = repository.phenotype_catalogue_build(
        spark, "", source=str(tmp_path / "list.json")
    )
    assert catalogue_df.collect() == [("D1", "A_B", entry["note"], "D1_A_B")]


def test_every_metadata_row_is_ingested_or_quarantined(spark, data_dir, tmp_path):
    valid_rows = collect_rows(repository.run_metadata_ingest(spark, data_dir, tmp_path))
    quarantined_rows = spark.read.parquet(
        str(tmp_path / FIRST_RUN / "quarantine")
    ).collect()
    assert Counter(row.reason for row in quarantined_rows) == {
        "no_disease": 2,
        "ambiguous": 2,
    }
    assert len(valid_rows) + len(quarantined_rows) == len(set(odd_rows.RUN_METADATA))
    reingested_df = repository.run_metadata_ingest(
        spark, "", source=tmp_path / FIRST_RUN / "metadata"
    )
    assert_same_rows(reingested_df, valid_rows)


def test_run_list_columns_are_mapped_by_header(spark, tmp_path):
    header = "\t".join(["Reads", *text_files.RUN_LIST_COLUMN_MAPPING])
    (tmp_path / "runs.xls").write_text(
        f"# list\n{header}\n9\t007\tP\t\tmale\tNA\t21.5\tN\tD1\n"
    )
    parsed = text_files.RUN_LIST_FORMAT.read(
        spark, str(tmp_path / "runs.xls"), seq_type="amplicon"
    )
    (run,) = parsed.strictly().collect()
    assert run == ("007", "amplicon", "P", None, "male", None, 21.5, "N", "D1")


def test_unnested_records_round_trip(spark, data_dir, tmp_path):
    records_df = repository.run_payload_unnest(spark, data_dir, tmp_path)
    reloaded_df = text_files.ABUNDANCE_FORMAT.read(
        spark, str(tmp_path / FIRST_RUN / "records")
    ).rows
    assert_same_rows(reloaded_df, collect_rows(records_df.drop("fetch_id", "entry_no")))
    quarantined_rows = spark.read.parquet(
        str(tmp_path / FIRST_RUN / "quarantine")
    ).collect()
    assert Counter(row.body for row in quarantined_rows) == Counter(
        odd_rows.INVALID_BODIES
    )


def test_uses_per_file_headers_and_quarantines_malformed_input(spark, tmp_path):
    partition_dir = tmp_path / "in/seq_type=a%2Fb c/tax_rank=genus"
    partition_dir.mkdir(parents=True)
    # The malformed lines and file are synthetic test data.
    files = {
        "one.csv": 'ncbi_taxon_id,relative_abundance,scientific_name,RunID\n6,40,"",r1\n7,x,n,r1\n',
        "two.csv": "relative_abundance,ncbi_taxon_id,RunID,scientific_name\n40,6,r2,\n1,2,r,n,3\n",
        "three.csv": "ncbi_taxon_id,scientific_name,RunID\n6,n,r3\n",
    }
    for name, text in files.items():
        (partition_dir / name).write_text(text)
    cells_df = repository.abundance_tables_build(
        spark, "", tmp_path, source=tmp_path / "in"
    )
    assert sorted(cells_df.collect()) == [
        ("a/b c", "genus", "r1", 6, 40, 1, 1),
        ("a/b c", "genus", "r2", 6, 40, 1, 0),
    ]
    malformed_df = spark.read.parquet(
        str(tmp_path / FIRST_RUN / "unreadable_lines/run_abundance")
    )
    assert {(Path(line.file).name, line.reason) for line in malformed_df.collect()} == {
        ("one.csv", "unreadable relative_abundance"),
        ("two.csv", "too many fields"),
    }
    (file_error,) = read_csv_parts(tmp_path / FIRST_RUN / "unreadable_files")
    assert (Path(file_error["file"]).name, file_error["reason"]) == (
        "three.csv",
        "lacks relative_abundance",
    )


def test_payload_must_be_single_json_object(spark, tmp_path):
    valid_body = '{"genus":[{"taxon_id":5,"relative_abundance":1}]}'
    # These corrupt payloads are synthetic test data.
    suffixes = [',"x":1', f",{valid_body}", "]", ',{"_seal":"x"}]', "}", " x"]
    bodies = [
        f" {valid_body}\n",
        f"[{valid_body}]",
        *[valid_body + suffix for suffix in suffixes],
    ]
    payloads = [
        (fetch_id, "run", "amplicon", timestamp_at(0), body)
        for fetch_id, body in enumerate(bodies)
    ]
    records_df = repository.run_payload_unnest(
        spark, append_rows(tmp_path, run_payloads=payloads)
    )
    assert [row.fetch_id for row in records_df.collect()] == [0]


def test_name_conflicts_are_reported(spark, data_dir, tmp_path):
    repository.abundance_tables_build(spark, data_dir, tmp_path)
    (conflict,) = read_csv_parts(tmp_path / FIRST_RUN / "name_conflicts")
    assert (conflict["run_id"], conflict["n_records"], conflict["n_names"]) == (
        "case",
        "3",
        "2",
    )
    assert (
        tmp_path / FIRST_RUN / "abundance/seq_type=amplicon/tax_rank=species"
    ).is_dir()


def test_out_of_order_batch_upserts_match_full_merge(spark, data_dir, tmp_path):
    latest = odd_rows.RUN_PAYLOADS[:1]
    remaining = odd_rows.RUN_PAYLOADS[1:]
    for name, batch in {"first": latest + remaining[-3:], "second": remaining}.items():
        batch_dir = append_rows(
            tmp_path / name, run_abundance=odd_rows.RUN_ABUNDANCE, run_payloads=batch
        )
        merged_df = repository.abundance_upsert(spark, batch_dir, tmp_path / "out")
    assert_same_rows(merged_df, query(repository_sql.MERGED_ABUNDANCES, data_dir))


def test_wide_matrix_shards_are_self_contained(spark, data_dir, tmp_path, as_if_large):
    matrix_df = repository.abundance_wide_export(spark, data_dir, tmp_path).where(
        "tax_rank = 'genus'"
    )
    partition_dir = tmp_path / FIRST_RUN / "matrices/seq_type=amplicon/tax_rank=genus"
    assert len(list(partition_dir.glob("shard=*"))) == 2
    rows = read_csv_parts(partition_dir)
    actual = {row.pop("run_id"): list(map(float, row.values())) for row in rows}
    assert actual == {row.run_id: row.abundances for row in matrix_df.collect()}
    assert list(rows[0]) == ["90000001", "90000006", "90000007", "99999999"]


def test_run_is_published_only_on_success(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    assert output.latest_run() is None
    with output.new_run() as first_run:
        assert output.latest_run() is None
    with pytest.raises(RuntimeError), output.new_run():
        raise RuntimeError("stopped halfway")
    assert (
        output.latest_run() == first_run
        and (tmp_path / "CURRENT").read_text() == first_run.name
    )
    with output.new_run() as third_run:
        assert output.latest_run() == first_run
    assert (
        output.latest_run() == third_run
        and (tmp_path / "CURRENT").read_text() == third_run.name
    )


def test_repository_build_writes_trees_lineages_and_dictionaries(
    spark, data_dir, tmp_path
):
    repository.repository_build(spark, data_dir, tmp_path)
    run_dir = Path(OutputFolder(spark, str(tmp_path)).latest_run().root)
    partition = "seq_type=amplicon/tax_rank=genus"
    assert read_lines(run_dir / "trees" / partition) == [
        "((90000008)90000007)90000000;"
    ]
    with_header = read_csv_parts(run_dir / "lineages" / partition, "\t")
    assert (
        len(with_header)
        == len(read_lines(run_dir / "lineages_no_header" / partition))
        == 3
    )
    assert [
        row["scientific_name"]
        for row in read_csv_parts(run_dir / "dictionary" / partition)
    ] == ["é"]


@pytest.mark.parametrize(
    ("name", "text", "header"),
    [
        ("taxa.csv", "id,lineage\n007,k__A;p__B\n", True),
        ("taxa.xls", "007\tk__A;p__B\n", False),
        ("levels.tsv", "007\tk__A\tp__B\n", False),
    ],
)
def test_reads_all_taxonomy_file_formats(spark, tmp_path, name, text, header):
    (tmp_path / name).write_text(text)
    features_df = text_files.read_taxonomy_file(
        spark, str(tmp_path / name), "study", header
    )
    assert features_df.collect() == [("study", "007", "k__A;p__B")]
    (levels,) = repository.lineage_split(
        spark, "", str(tmp_path / name), header
    ).collect()
    assert (levels.study, levels.phylum_name) == (Path(name).stem, "p__B")
