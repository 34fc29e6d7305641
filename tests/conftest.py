from concurrent.futures import ThreadPoolExecutor

import pytest

from taxaforge.learning import blocks, scans
from taxaforge.operators import joins, neighbours
from taxaforge.session import build_session
from taxaforge.sources import matrix_files
from tests.odd_rows import write_small_tables_with_edge_cases
from tests.runs import Run

MAX_CONCURRENT_JOBS = 6


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Return a directory of the smallest shared tables, with edge-case rows added to each."""
    return write_small_tables_with_edge_cases(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def all_runs(request, spark, odd_dir, tmp_path_factory):
    tests = [item for item in request.session.items if "run" in item.fixturenames]
    out_dirs = {
        test.callspec.params["run"]: tmp_path_factory.mktemp("out") for test in tests
    }
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        return {
            (job, data_dir): pool.submit(
                Run.of, spark, job, data_dir or odd_dir, out_dir
            )
            for (job, data_dir), out_dir in out_dirs.items()
        }


@pytest.fixture
def run(request, all_runs):
    """Return the completed run for a ``parametrize_jobs`` test. A failed job fails only its tests."""
    return all_runs[request.param].result()


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Lower all size thresholds so that small inputs exercise the large-input code paths."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(neighbours, "MIN_CELL_POINTS", 8)
    monkeypatch.setattr(neighbours, "TILE_ROWS", 16)
    monkeypatch.setattr(blocks, "MIN_BLOCK_ROWS", 8)
    monkeypatch.setattr(scans, "FAN_IN", 2)
    monkeypatch.setattr(matrix_files, "RUNS_PER_FILE", 4)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
