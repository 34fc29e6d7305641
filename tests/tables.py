"""Helpers for building small input tables and comparing results regardless of row order."""

from __future__ import annotations

import csv
import math
import os
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from taxaforge.sources.named_files import folder_name_of
from taxaforge.sources.tables import SCHEMAS

DATA_ROOT = Path(os.environ["TEST_DATA_DIR"])
SMALL_DATA_DIR = str(DATA_ROOT / "sf0.001")
MEDIUM_DATA_DIR = str(DATA_ROOT / "sf0.01")


def timestamp_at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after 2024-01-01 00:00 UTC."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def append_rows(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Append a Parquet file to each named table in ``folder``. Requires an active SparkSession."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(folder)


def write_matrix(folder: Path, values: np.ndarray, labels: Sequence[str | None]) -> str:
    """Write labels and shuffled cells, numbering samples from ``s000``, features from ``f00``."""
    cells = [
        (f"s{i:03}", f"f{j:02}", float(x), timestamp_at(0))
        for (i, j), x in np.ndenumerate(values)
    ]
    random.Random(0).shuffle(cells)
    label_rows = [(f"s{i:03}", label) for i, label in enumerate(labels)]
    return append_rows(folder, matrix_cells=cells, sample_labels=label_rows)


def query(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB SQL query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_csv_parts(folder: Path, separator: str = ",") -> list[dict]:
    """Read the rows of all CSV part files under ``folder``. Each file must have a header."""
    rows = []
    for part in sorted(folder.rglob("part-*")):
        with part.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file, delimiter=separator)
    return rows


def read_report(run_folder: Path, name: str, dataset: str = "matrix") -> list[dict]:
    """Read the rows of a dataset's CSV report."""
    path = run_folder / "reports" / folder_name_of(dataset) / f"{name}.csv"
    with path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.DictReader(csv_file))


def read_lines(folder: Path) -> list[str]:
    parts = sorted(folder.rglob("part-*"))
    return [
        line for part in parts for line in part.read_text(encoding="utf-8").splitlines()
    ]


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _values_match(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, dict) and isinstance(right, dict):
        return _values_match(
            [*left, *left.values()], [*right, *right.values()], tolerance
        )
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_same_rows(
    actual: DataFrame | Sequence[Mapping],
    expected: Sequence[Mapping],
    tolerance: float = 1e-9,
) -> None:
    """Pair rows by non-float, non-list columns and assert equality, with a tolerance for floats."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)
    approx_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float | list)
    }

    def sort_key(row: Mapping) -> list[str]:
        return [str(row[name]) for name in sorted(row) if name not in approx_columns]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        mismatched_columns = [
            name
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ between {actual_row} and {expected_row}"
