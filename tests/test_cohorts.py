"""Tests for cohort bundles, trees and classifiers."""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException
from taxaforge.sources.sinks import OutputFolder
from tests.tables import append_rows, timestamp_at, query, read_csv_parts


def test_write_named_files_rejects_path_traversal(spark, tmp_path):
    lines_df = spark.createDataFrame(
        [("../escape.txt", "1", "text")], ["file", "line_order", "text"]
    )
    with pytest.raises(PythonException, match="outside the output folder"):
        OutputFolder(spark, str(tmp_path)).write_named_files("bundles", lines_df)


def write_genus_repository(
    data_dir: Path, runs_by_id: dict[str, tuple], fetched_taxa: dict | None = None
) -> str:
    """Write runs given as ``(project, disease, taxa)`` and later fetches given as taxa per run."""
    runs = runs_by_id.items()

    def build_payload(taxa: list[int]) -> str:
        return json.dumps(
            {
                "genus": [
                    {"taxon_id": taxon_id, "relative_abundance": 5} for taxon_id in taxa
                ]
            }
        )

    return append_rows(
        data_dir,
        phenotypes=[
            (disease, "term", None)
            for disease in {run[1] for run in runs_by_id.values()}
        ],
        taxon_nodes=[
            (taxon_id, 1, "genus", f"taxon {taxon_id}") for taxon_id in range(1, 5)
        ],
        run_metadata=[
            (run_id, "amplicon", run[0], *[None] * 5, run[1]) for run_id, run in runs
        ],
        run_abundance=[
            (run_id, "amplicon", "genus", taxon_id, None, 5.0)
            for run_id, run in runs
            for taxon_id in run[2]
        ],
        run_payloads=[
            (fetch_id, run_id, "amplicon", timestamp_at(0), build_payload(taxa))
            for fetch_id, (run_id, taxa) in enumerate((fetched_taxa or {}).items())
        ],
    )


def read_published_files(out_dir: Path) -> dict[str, str]:
    """Read the bundle files listed in the current manifest, as an external consumer would."""
    manifest = read_csv_parts(out_dir / (out_dir / "CURRENT").read_text() / "manifest")
    return {
        f"{entry['folder']}/{path.name}": path.read_text()
        for entry in manifest
        for path in (out_dir / entry["run"] / "bundles" / entry["folder"]).iterdir()
    }
