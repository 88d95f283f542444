"""Shared fixtures for the Spark session and input data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from martworks.operators.ordered import LARGE_KEY_ROWS_SETTING
from martworks.session import build_session
from martworks.sources.files import Location
from tests.building import Stopped, generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session with a negative UTC offset and DST, since results must not depend on the time zone.

    The other settings reduce startup overhead for the many small jobs that the tests run.
    """
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def tables_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return tables_folder("sf0.01")


@pytest.fixture(scope="session")
def larger_tables() -> str:
    return tables_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_tables", "odd_tables", "empty_tables"])
def any_tables(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def small_slices(configure: Callable[[dict[str, str]], None]) -> None:
    """Lower the skew threshold to 12 rows and disable partition coalescing, so skewed keys split into many slices."""
    configure(
        {
            LARGE_KEY_ROWS_SETTING: "12",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def stop_before_commit(monkeypatch: pytest.MonkeyPatch) -> Callable[[str], None]:
    """Make the next write to the named table fail after its files are written but before they are committed."""
    tables_to_fail = set()
    write_json = Location.write_json

    def failing_write_json(
        location: Location, content: object, overwrite: bool
    ) -> None:
        for name in list(tables_to_fail):
            if (
                f"/{name}/_commits/" in location.uri
                and "/change_logs/" not in location.uri
            ):
                tables_to_fail.remove(name)
                raise Stopped(name)
        write_json(location, content, overwrite)

    monkeypatch.setattr(Location, "write_json", failing_write_json)
    return tables_to_fail.add
