"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sirenlake.lake.store import Lake
from sirenlake.lake.table import POINTER_FILE
from sirenlake.plans.cold_start import build_lake
from sirenlake.session import build_session
from sirenlake.sources.folders import HadoopFolder
from sirenlake.sources.inputs import INPUT_SCHEMAS, InputReader
from tests.compare import DuckDbRunner
from tests.odd_rows import with_edge_case_rows
from tests.records import read_table, write_inputs


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create an input directory containing the sample tables plus edge-case rows."""
    source = data_root / "sf0.01"
    tables = {
        table: with_edge_case_rows(table, read_table(source, table))
        for table in INPUT_SCHEMAS
    }
    return write_inputs(tmp_path_factory.mktemp("sample"), **tables)


@pytest.fixture(scope="session")
def sample_sql(sample_dir: str) -> DuckDbRunner:
    return DuckDbRunner(sample_dir)


@pytest.fixture(scope="session")
def sample_lake(spark: SparkSession, sample_dir: str) -> Lake:
    """Build a shared lake from the sample data. Tests must treat it as read-only."""
    scratch_lake = Lake.scratch(spark)
    build_lake(scratch_lake, InputReader(spark, sample_dir))
    return scratch_lake


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def fail_next_commit(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Simulate a job crash by failing the next commit of each named table or marker.

    Table commits fail at the worst point: after the pointer update, but before the load is visible.
    """
    pending: list[str] = []
    publish = HadoopFolder.publish
    put_text = HadoopFolder.put_text

    def fail_if_pending(folder: HadoopFolder, name: str) -> None:
        for target in pending:
            if target in [*folder.location.split("/"), name.removesuffix(".json")]:
                pending.remove(target)
                raise InterruptedError(f"stopped before committing {target}")

    def publish_or_fail(folder: HadoopFolder, staging_name: str, name: str) -> None:
        fail_if_pending(folder, name)
        publish(folder, staging_name, name)

    def put_or_fail(folder: HadoopFolder, name: str, text: str) -> None:
        if name != POINTER_FILE:
            fail_if_pending(folder, name)
        put_text(folder, name, text)

    monkeypatch.setattr(HadoopFolder, "publish", publish_or_fail)
    monkeypatch.setattr(HadoopFolder, "put_text", put_or_fail)
    return lambda *targets: pending.extend(targets)
