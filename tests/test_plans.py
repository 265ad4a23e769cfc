"""Check the physical plan properties that the reports rely on to scale."""

import re

import pytest

from barhouse.queries.catalog import QUERIES
from tests.comparing import get_query_plan

BAR_QUERIES = [
    "archive_forward_fill",
    "archive_tail_preview",
    "daily_weighted_prices",
    "exponential_trend",
    "feed_availability",
    "quote_vs_stored_price",
    "reload_preview",
    "stale_price_runs",
    "trailing_24h_stats",
]


@pytest.fixture
def result(spark, snapshots):
    return lambda name: QUERIES[name](spark, str(snapshots / "sf0.001"))


@pytest.mark.parametrize("name", BAR_QUERIES)
def test_bar_queries_avoid_full_series_windows_and_python_udfs(result, settings, name):
    settings({"spark.sql.debug.maxToStringFields": "1000"})
    plan = get_query_plan(result(name))
    windows = [
        set(re.findall(r"(\w+)#", spec))
        for spec in re.findall(r"windowspecdefinition\((.*?)specified", plan)
    ]
    row_level_windows = [
        columns
        for columns in windows
        if columns & {"ts", "time", "clock", "line_no", "received_at", "k"}
    ]
    assert row_level_windows and all(
        columns & {"_chunk", "hour", "block"} for columns in row_level_windows
    )
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|Arrow", plan)


@pytest.mark.parametrize(
    "name", ["ohlcv_candles", "trailing_24h_stats", "exponential_trend"]
)
def test_plan_branches_reuse_single_file_scan(result, name):
    df = result(name)
    df.collect()
    assert get_query_plan(df).partition("== Initial Plan ==")[0].count("FileScan") == 1


@pytest.mark.parametrize(
    "name",
    [
        "dashboard_kpis",
        "dashboard_oldest_days",
        "gold_audit_latest_days",
        "daily_top_movers",
    ],
)
def test_window_group_limit_is_applied_before_shuffle(result, name):
    assert re.search(r"WindowGroupLimit .*Partial", get_query_plan(result(name)))


def test_null_close_gate_prunes_unused_columns(result):
    assert "ReadSchema: struct<series:string,close:decimal(18,8)>" in get_query_plan(
        result("null_close_gate")
    )


@pytest.mark.parametrize("name", ["quote_vs_stored_price"])
def test_timestamp_filters_are_pushed_down(result, settings, name):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThanOrEqual\(ts,2024",
        get_query_plan(result(name)),
    )
