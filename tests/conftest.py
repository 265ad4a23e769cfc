import os
from collections import defaultdict
from pathlib import Path

import pytest

from barhouse.session import build_session
from barhouse.sources.tables import Table
from barhouse.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with DST to catch time-zone-dependent results. Failed tasks are retried once."""
    session = build_session(
        "tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def snapshots() -> Path:
    """The folder that holds the sample snapshots sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder of the sample snapshots")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "the team's warehouse"), "day")


@pytest.fixture
def files_read(monkeypatch) -> dict[str, set[str]]:
    """Track the input files scanned for each table."""
    original_scan = Table._scan
    files_by_table = defaultdict(set)

    def record_scan(table: Table, paths):
        df = original_scan(table, paths)
        files_by_table[table.layout.name].update(
            "/".join(path.split("/")[-2:]) for path in df.inputFiles()
        )
        return df

    monkeypatch.setattr(Table, "_scan", record_scan)
    return files_by_table


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session configs for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
