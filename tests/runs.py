"""Helpers for testing the results of end-to-end job runs.

On small tables, scheduling overhead dominates job runtime. The jobs for all selected tests
therefore run once, concurrently, and each test then checks its job's result.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

FIRST_RUN = "run-00001"


@dataclass(frozen=True)
class Run:
    """A job's result table and output ``folder`` for the input in ``data_dir``."""

    job: Callable
    data_dir: str
    table: pa.Table
    folder: Path

    @classmethod
    def of(
        cls, spark: SparkSession, job: Callable, data_dir: str, out_dir: Path
    ) -> Run:
        options = (
            {"out_dir": out_dir}
            if "out_dir" in inspect.signature(job).parameters
            else {}
        )
        return cls(
            job,
            data_dir,
            job(spark, data_dir, **options).toArrow(),
            out_dir / FIRST_RUN,
        )

    @property
    def rows(self) -> list[dict]:
        return self.table.to_pylist()

    @property
    def frame(self) -> pd.DataFrame:
        return self.table.to_pandas()

    @property
    def by_sample(self) -> pd.DataFrame:
        return self.frame.sort_values("sample_id", kind="stable")


def parametrize_jobs(*jobs: Callable, on: str | None = None):
    """Parametrize the ``run`` fixture by job, using the tables with edge-case rows by default."""
    cases = [pytest.param((job, on), id=job.__name__) for job in jobs]
    return pytest.mark.parametrize("run", cases, indirect=True)
