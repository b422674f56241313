from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from citeshelf.jobs.workspace import Workspace
from citeshelf.operators import joins
from citeshelf.session import local_session
from citeshelf.sources import schemas
from tests.building import make_arrow_table, write_data_folder
from tests.odd_tables import make_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = local_session(memory="6g")
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_data_folder(
        tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["odd_folder", "sample_folder"])
def any_folder(request: pytest.FixtureRequest) -> Path:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Build a DataFrame from dicts or tuples, given a schema, a DDL string or an input table name."""

    def create_df(schema: StructType | str, rows: list) -> DataFrame:
        if isinstance(schema, str):
            schema = schemas.INPUT_SCHEMAS.get(schema) or StructType.fromDDL(schema)
        return spark.createDataFrame(make_arrow_table(schema, rows), schema)

    return create_df


@pytest.fixture
def workspace(spark: SparkSession, tmp_path: Path) -> Workspace:
    return Workspace(spark, str(tmp_path / "out"))


@pytest.fixture
def configure(spark: SparkSession):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def salt_everything(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force hot-key detection on tables that are too small to need salting."""
    monkeypatch.setattr(joins, "PROBE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "MIN_PROBE_HITS", 1)


@pytest.fixture
def watch(monkeypatch):
    """Spy on an operator, collecting the distinct values of one column of its first argument across calls."""

    def install_spy(module, operator_name: str, column: str) -> set:
        seen = set()
        operator = getattr(module, operator_name)

        def spy(df, *args, **kwargs):
            seen.update(value for (value,) in df.select(column).collect())
            return operator(df, *args, **kwargs)

        monkeypatch.setattr(module, operator_name, spy)
        return seen

    return install_spy
