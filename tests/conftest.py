import os
from pathlib import Path

import pytest

from scorebook.plans.workspace import Workspace
from scorebook.session import build_session
from tests.awkward_tables import generate_dirty_tables
from tests.building import make_arrow_table, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "6g",
        # Thousands of tiny stages run faster with small memory pages and the optimising (C2) JIT compiler disabled.
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> Path:
    """Write a small dirty dataset of all input tables, with nulls, whitespace padding, duplicates and ties."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_dirty_tables(seed=7)
    )


@pytest.fixture(params=["ordinary", "awkward"])
def any_folder(request, data_folder, awkward_folder) -> Path:
    """Parametrize a test over the standard and dirty datasets."""
    return awkward_folder if request.param == "awkward" else data_folder / "sf0.01"


@pytest.fixture
def frame(spark):
    """Return a factory that builds an input DataFrame from dicts; omitted columns are null."""
    return lambda table, rows: spark.createDataFrame(make_arrow_table(table, rows))


@pytest.fixture
def workspace(spark, tmp_path):
    """Return a factory that writes input tables and creates a workspace over them. All calls share one store."""
    return lambda **tables: Workspace(
        spark, str(write_tables(tmp_path / "in", **tables)), str(tmp_path / "out")
    )


@pytest.fixture
def watching(spark, tmp_path) -> Workspace:
    """Return a workspace whose inbox is an empty folder."""
    (tmp_path / "in" / "landing_files").mkdir(parents=True)
    return Workspace(spark, str(tmp_path / "in"), str(tmp_path / "out"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
