"""Tests that each query matches its reference SQL definition, where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from barhouse.operators import chunks
from barhouse.queries.catalog import QUERIES
from barhouse.queries.definitions import get_definition
from barhouse.sources.warehouse import GRAIN_SETTING
from tests.awkward import write_empty_snapshot, write_snapshot


@pytest.fixture(scope="module")
def snapshot(snapshots, tmp_path_factory):
    """Write the smallest sample snapshot with edge-case rows added and return its path."""
    snapshot_dir = tmp_path_factory.mktemp("snapshot")
    write_snapshot(snapshot_dir, base=snapshots / "sf0.001")
    return snapshot_dir


def test_all_queries_run_concurrently_on_empty_tables(spark, tmp_path):
    write_empty_snapshot(tmp_path)
    with ThreadPoolExecutor(6) as pool:
        counts = dict(
            pool.map(
                lambda name: (name, QUERIES[name](spark, str(tmp_path)).count()),
                QUERIES,
            )
        )
    assert {name: count for name, count in counts.items() if count} == {
        "init_layers": 6
    }
