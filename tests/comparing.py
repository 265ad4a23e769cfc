"""Test helpers for comparing results and inspecting query plans and data files."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from barhouse.queries.snapshot import TABLES
from barhouse.sources.layout import Layout
from barhouse.sources.warehouse import Warehouse

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def assert_matches_sql(result: DataFrame, sql: str, snapshot_dir: str | Path) -> None:
    """Assert that the schema and rows match a DuckDB query, ignoring row order. Only doubles use a tolerance."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(snapshot_dir, f"{table}.parquet")
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    duckdb_schema = [
        (name, dtype.lower())
        for name, dtype, *_ in connection.sql(f"DESCRIBE {sql}").fetchall()
    ]
    assert result.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in duckdb_schema
    ]
    assert_same_rows(result.collect(), connection.sql(sql).fetchall())


def assert_same_rows(actual, expected) -> None:
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def list_data_files(warehouse: Warehouse, layout: Layout) -> dict[str, list[str]]:
    """Return the Parquet file names in each partition directory of a table."""
    table_dir = warehouse.root.child(layout.name)
    return {
        partition: table_dir.child(partition).names("*.parquet")
        for partition in table_dir.names()
    }


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error does not affect row order."""
    return [repr(value) for value in row if not isinstance(value, float)], [
        v for v in row if isinstance(v, float)
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
