"""Tests for publishing to and importing from a relational database, using an embedded instance."""

import pytest
from barhouse.operators.frames import SchemaError
from barhouse.plans import importing, loading
from tests.building import (
    make_timestamp,
    bar,
    make_day_summary,
    days,
    make_history,
    values,
)


def test_import_without_series_raises_schema_error(warehouse):
    with pytest.raises(SchemaError, match="Name a series"):
        importing.import_days(
            warehouse, days(make_day_summary("coin", "01-01", 1)).drop("series")
        )
