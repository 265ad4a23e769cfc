"""Small query tests with hand-computed expected results, covering ties, nulls and boundaries."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from barhouse.queries.catalog import QUERIES
from barhouse.queries.snapshot import TABLES
from tests.building import (
    make_archive,
    make_arrow_table,
    make_timestamp,
    bar,
    make_day_summary,
    make_history,
    make_date,
    payload,
    quote_body,
)
from tests.comparing import assert_same_rows

LAST_MICROSECOND = ":59.999999"


@pytest.fixture
def check(spark, tmp_path):
    """``check(query, columns, expected, **tables)`` asserts a query's result. Omitted tables are empty."""

    def assert_query_result(
        query: str, columns: str, expected: list[tuple], **tables: list[dict]
    ) -> None:
        for name, schema in TABLES.items():
            pq.write_table(
                make_arrow_table(schema, tables.get(name, [])),
                tmp_path / f"{name}.parquet",
            )
        assert_same_rows(
            QUERIES[query](spark, str(tmp_path)).select(columns.split()).collect(),
            expected,
        )

    return assert_query_result


def prices_from_returns(returns: list[float]) -> list[float]:
    prices = [1.0]
    for period_return in returns:
        prices.append(prices[-1] * (1 + period_return))
    return prices


def test_candles(check):
    rows = [
        bar("a", "01-01", 4),
        bar("a", "01-01", 2),
        bar("a", f"01-01 00:04{LAST_MICROSECOND}", None, volume=None),
    ]
    rows += [bar("a", "01-01 00:05", 9), bar("a", "01-01 00:05", 5), bar("a", None, 99)]
    combined_candle = (make_timestamp("01-01"), 2, 9, 2, 9, 5.0, 4, 5)
    expected = [
        ("5m", make_timestamp("01-01"), 2, 4, 2, 4, 3.0, 2, 3),
        ("5m", make_timestamp("01-01 00:05"), 5, 9, 5, 9, 7.0, 2, 2),
    ]
    columns = "grain bucket_start open high low close avg_price volume bars"
    check(
        "ohlcv_candles",
        columns,
        [*expected, ("1h", *combined_candle), ("1d", *combined_candle)],
        bronze_bars=rows,
    )


def test_weighted_prices(check):
    rows = [
        bar("a", "01-01 12:00", 10),
        bar("a", "01-01 12:00", 20, volume=3, weighted_price=None),
    ]
    rows += [
        bar("a", "01-01 15:00", None),
        bar("a", "01-01 21:00", 30, volume=0),
        bar("a", "01-02", None),
    ]
    expected = [
        (make_date("01-01"), 20.0, 70 / 4, (15 * 9 + 30 * 3) / 12),
        (make_date("01-02"), None, None, None),
    ]
    check(
        "daily_weighted_prices",
        "trade_date avg_price vwap twap",
        expected,
        bronze_bars=rows,
    )


def test_trailing_24h_stats(check):
    in_window_ts = f"01-02 11:59{LAST_MICROSECOND}"
    rows = [*[bar("a", "01-01 12:00", 9)] * 2, bar("a", in_window_ts, 3)]
    rows += [bar("a", "01-02 12:00", None), bar("a", "01-04", None)]
    expected = [
        (make_timestamp("01-01 12:00"), 9, 9, 2, 2),
        (make_timestamp(in_window_ts), 9, 3, 3, 3),
        (make_timestamp("01-02 12:00"), 3, 3, 2, 2),
        (make_timestamp("01-04"), None, None, 1, 1),
    ]
    check(
        "trailing_24h_stats",
        "ts high_24h low_24h volume_24h bars_24h",
        expected,
        bronze_bars=rows,
    )


def test_realized_volatility(check):
    closes = [
        ("00:00", 7),
        ("00:04", 1),
        ("00:04", 2),
        ("00:05", 4),
        ("00:06", 0),
        ("00:07", None),
        ("23:59", 1),
    ]
    rows = [
        *(bar("a", f"01-01 {time}", close) for time, close in closes),
        bar("a", "01-02", 5),
    ]
    expected = [
        (make_date("01-01"), 2, 100 * math.sqrt(5) * math.log(2)),
        (make_date("01-02"), 0, None),
    ]
    check(
        "realized_volatility",
        "trade_date moves realized_pct",
        expected,
        bronze_bars=rows,
    )


def test_downsampling(check):
    t = [make_timestamp("01-01") + timedelta(microseconds=n) for n in range(601)]
    rows = [
        bar("a", t[n], close)
        for n, close in [
            (0, 5),
            (1, 1),
            (2, 5),
            (3, 2),
            (599, 8),
            (599, 8),
            (600, None),
        ]
    ]
    expected = [
        (0, t[1], 1, t[0], 5, 3),
        (1, t[3], 2, t[3], 2, 1),
        (199, t[599], 8, t[599], 8, 2),
    ]
    check(
        "chart_downsample",
        "bucket min_ts min_close max_ts max_close bars",
        expected,
        bronze_bars=rows,
    )


def test_calendar_trend(check):
    rows = [
        make_day_summary("a", "01-01", None),
        make_day_summary("a", "01-02", 6),
        make_day_summary("a", "01-03", 0),
        make_day_summary("a", "01-10", None),
    ]
    expected = [
        (make_date("01-01"), False, None, None, None),
        (make_date("01-02"), False, 6.0, 0, 6.0),
    ]
    expected += [
        (make_date(f"01-0{n}"), n > 3, 0.0, n - 3, 3.0 if n < 9 else 0.0)
        for n in range(3, 10)
    ]
    expected += [(make_date("01-10"), False, 0.0, 7, None)]
    check(
        "calendar_filled_trend",
        "trade_date is_gap price price_age calendar_7d_avg",
        expected,
        silver_days=rows,
    )


def test_period_summaries(check):
    new_year = date(2025, 1, 1)
    rows = [
        make_day_summary("a", "12-29", 0),
        make_day_summary("a", "12-30", 10),
        make_day_summary("a", new_year, None),
    ]
    expected = [
        ("week", make_date("12-23"), 2, -2, 0.0, 1, 1, None),
        ("week", make_date("12-30"), 12, 8, 10.0, 2, 2, 40.0),
        ("month", make_date("12-01"), 12, -2, 5.0, 2, 2, 280.0),
        ("year", make_date("01-01"), 12, -2, 5.0, 2, 2, 280.0),
        *(
            (grain, new_year, None, None, None, 1, 1, None)
            for grain in ("month", "year")
        ),
    ]
    columns = "grain period_start period_high period_low avg_price total_volume days volatility_pct"
    check("period_summaries", columns, expected, silver_days=rows)


def test_return_volatility(check):
    # With one log return of ln 2 and n - 1 zero returns, the sample standard deviation is ln 2 / sqrt(n).
    rows = make_history("a", [1, None, 0, *[2] * 31])
    log_return = math.log(2)
    expected = [
        (make_date("01-01"), None, 0, None),
        (make_date("01-04"), log_return, 1, None),
        (make_date("02-03"), 0.0, 30, 0.0),
    ]
    expected += [
        (
            make_date("01-03") + timedelta(n),
            0.0,
            n,
            100 * log_return * math.sqrt(365 / n),
        )
        for n in range(2, 31)
    ]
    columns = "trade_date log_return returns_used annual_volatility_pct"
    check("rolling_return_volatility", columns, expected, silver_days=rows)


def test_crossovers(check):
    expected = [
        (make_date("01-05"), "down", make_date("01-02"), 2.5),
        (make_date("01-06"), "up", make_date("01-05"), 3.0),
    ]
    rows = make_history("a", [2, 4, 3, None, 1, 5, 9])
    check(
        "trend_crossovers",
        "trade_date direction previous_date rolling_7d_avg",
        expected,
        silver_days=rows,
    )


def test_backtest(check):
    # In series 'a', prices 4, 8 and 16 exceed the moving average, so the strategy is long for 1->8, 16->2 and 2->3.
    rows = (
        make_history("a", [2, 4, None, 1, 0, 8, 16, 2, 3])
        + make_history("flat", [0.1] * 9)
        + make_history("single", [5, -1])
    )
    expected = [
        ("a", 6, 3, 2, 1.5, 1.5),
        ("flat", 8, 0, 0, 1.0, 1.0),
        ("rising", 3, 1, 1, 4 / 3, 4.0),
    ]
    columns = "series steps held_steps entries strategy_growth hold_growth"
    check(
        "trend_backtest",
        columns,
        expected,
        silver_days=rows + make_history("rising", [1, 2, 3, 4]),
    )


def test_drawdown(check):
    rows = (
        make_history("tied", [8, 8, 4, None, 0, 8, 16, 8])
        + make_history("sunk", [4, 1, 3])
        + make_history("rising", [1, 1, 2])
    )
    expected = [
        ("tied", 50.0, make_date("01-01"), make_date("01-03"), make_date("01-06")),
        ("sunk", 75.0, make_date("01-01"), make_date("01-02"), None),
        ("rising", 0.0, None, None, None),
    ]
    check(
        "max_drawdown",
        "series drawdown_pct peak_date trough_date recovery_date",
        expected,
        silver_days=rows,
    )


def test_top_movers(check):
    end_prices = {
        "b": 8,
        "B": 8,
        "é": 8,
        "c": 12,
        "d": 8,
        "sixth": 5,
        "flat": 4,
        "down": 1,
        "zero": 0,
    }
    rows = [
        row
        for name, end_price in end_prices.items()
        for row in make_history(name, [4, end_price])
    ] + make_history("gap", [1, None, 9])
    gainers = [("c", 200.0), ("B", 100.0), ("b", 100.0), ("d", 100.0), ("é", 100.0)]
    expected = [
        *(("gainer", n, *gainer) for n, gainer in enumerate(gainers, 1)),
        ("loser", 1, "down", -75.0),
    ]
    check(
        "daily_top_movers",
        "side position series return_pct",
        expected,
        silver_days=rows,
    )


def test_market_index(check):
    rows = (
        make_history("a", [1, 2, None, 4, 2])
        + make_history("b", [4, 3, 0])
        + make_history("c", [7, 7])
    )
    expected = [
        (make_date("01-02"), 3, 1, 1, 0.25, 125.0),
        (make_date("01-05"), 1, 0, 1, -0.5, 62.5),
    ]
    check(
        "market_index",
        "trade_date members rising falling mean_return index_level",
        expected,
        silver_days=rows,
    )


def test_market_beta(check):
    # The market return is half that of 'wild'. 'short' and 'alone' are each the only constituent on their dates.
    rows = make_history("wild", prices_from_returns([1, -0.5] * 15)) + make_history(
        "flat", [3] * 31
    )
    rows += make_history(
        "short", prices_from_returns([1, -0.5] * 15)[1:], make_date("03-01")
    ) + make_history("alone", [3] * 31, make_date("06-01"))
    expected = [
        ("wild", 30, 2.0, 0.0, 1.0),
        ("flat", 30, 0.0, 0.0, None),
        ("alone", 30, None, None, None),
    ]
    check(
        "market_beta", "series days beta alpha correlation", expected, silver_days=rows
    )


def test_comovement(check):
    prices = prices_from_returns([1, -0.5] * 30)
    rows = (
        make_history("bridge", prices)
        + make_history("early", prices[:31])
        + make_history("Late", prices[30:], make_date("01-31"))
    )
    rows += (
        make_history("short", prices[:30])
        + make_history("contrary", prices[1:])
        + make_history("steady", prices_from_returns([1] * 30))
    )
    expected = [
        ("bridge", "Late", 3, 2),
        ("early", "Late", 3, 1),
        ("Late", "Late", 3, 1),
    ]
    expected += [(name, name, 1, 0) for name in ("short", "contrary", "steady")]
    check(
        "comovement_groups",
        "series group_name group_size links",
        expected,
        silver_days=rows,
    )


def test_gaps(check):
    times = [
        "01-01",
        "01-01 01:00",
        "01-01 01:00",
        "01-01 02:00:00.000001",
        "01-02 02:00",
        None,
    ]
    expected = [
        (make_timestamp(times[1]), make_timestamp(times[3]), 3600),
        (make_timestamp(times[3]), make_timestamp(times[4]), 86_399),
    ]
    rows = [*(bar("a", ts, None) for ts in times), bar("b", "01-01 12:00", 1)]
    check("bar_gaps", "gap_start gap_end gap_seconds", expected, bronze_bars=rows)


def test_stale_price_runs(check):
    rows = [
        bar("a", f"01-{n:02}", close)
        for n, close in enumerate([3, 3, None, 3, 3, 3, 4, 4, 4, 4, 4], 1)
    ]
    rows += [
        bar("a", "01-02", 1),
        bar("a", "01-08", 4),
        bar("a", "01-11", 5),
        bar("a", None, 4),
    ]
    check(
        "stale_price_runs",
        "run_start run_end close times",
        [(make_timestamp("01-01"), make_timestamp("01-06"), 3, 5)],
        bronze_bars=rows,
    )


def test_null_profile(check):
    rows = [
        *[bar("a", "01-05", 0, close=None)] * 2,
        bar("a", "01-09", 1, close=None),
        bar("a", None, 1),
    ]
    expected = [
        ("close", 4, 3, 75.0, make_timestamp("01-05"), make_timestamp("01-09")),
        ("ts", 4, 1, 25.0, make_timestamp("01-01"), make_timestamp("01-01")),
    ]
    expected += [
        (name, 4, 0, 0.0, None, None)
        for name in ("open", "high", "low", "volume", "weighted_price")
    ]
    columns = "column_name bars null_count null_pct first_loaded_at last_loaded_at"
    check("bronze_null_profile", columns, expected, bronze_bars=rows)


def test_key_violations(check):
    keys = [
        ("a", "01-01", 1),
        ("a", "01-01", 1),
        ("a", "01-01", 2),
        ("A", "01-01", 3),
        ("a", None, 4),
    ]
    rows = [
        make_day_summary(series, trade_date, 1, revision_id=revision)
        for series, trade_date, revision in keys
    ]
    expected = [
        ("a", make_date("01-01"), "repeated_key", 3, 2),
        ("a", None, "null_key", 1, 1),
    ]
    check(
        "day_key_violations",
        "series trade_date violation row_count revisions",
        expected,
        day_restatements=rows,
    )


WATERMARK_BOUNDARY_TABLES = {
    "bronze_bars": [
        *(
            bar("a", ts, 2)
            for ts in [
                "01-01",
                "01-01",
                f"01-02 23:59{LAST_MICROSECOND}",
                "01-03",
                None,
            ]
        ),
        bar("a", "01-01 12:00", 5),
        bar("new", "01-01", 1),
    ],
    "silver_days": [
        make_day_summary("a", "01-02", 1),
        make_day_summary("gone", "01-01", 1),
    ],
}


def test_backlog(check):
    expected = [
        ("a", make_date("01-02"), 1, 1, 3, 1, 1),
        ("new", date(1900, 1, 1), 1, 1, 0, 0, 0),
        ("gone", make_date("01-01"), 0, 0, 0, 0, 0),
    ]
    columns = (
        "series mark pending_bars pending_days skipped_bars skipped_days undated_bars"
    )
    check("high_water_backlog", columns, expected, **WATERMARK_BOUNDARY_TABLES)


def test_skipped_days(check):
    check(
        "silver_skipped_days",
        "*",
        [("a", make_date("01-01"), 5, 2, 3.0, 3, 3)],
        **WATERMARK_BOUNDARY_TABLES,
    )


LATE_ARRIVING_BARS = [
    bar("a", "01-02", 2, loaded_at=make_timestamp("01-01")),
    bar("a", "01-02", 4, loaded_at=make_timestamp(f"01-01 23:59{LAST_MICROSECOND}")),
    bar("a", "01-02", None, loaded_at=make_timestamp("01-02")),
    bar("a", "01-02", 9, loaded_at=make_timestamp("01-05")),
    bar("a", "01-01", 1, loaded_at=make_timestamp("01-05")),
    bar("a", "01-03", 7, loaded_at=make_timestamp("01-05")),
    bar("a", None, 1),
]


def test_summary_versions(check):
    expected = [
        (make_date("01-01"), 1, make_date("01-05"), None, 1, 1.0),
        (make_date("01-02"), 1, make_date("01-01"), make_date("01-02"), 2, 3.0),
        (make_date("01-02"), 2, make_date("01-02"), make_date("01-05"), 3, 3.0),
        (make_date("01-02"), 3, make_date("01-05"), None, 4, 5.0),
        (make_date("01-03"), 1, make_date("01-05"), None, 1, 7.0),
    ]
    columns = "trade_date version known_from known_until bars avg_price"
    check("day_summary_versions", columns, expected, bronze_bars=LATE_ARRIVING_BARS)


def test_nightly_replay(check):
    expected = [
        (make_date("01-02"), 3.0, make_date("01-01"), 2, 2),
        (make_date("01-03"), 7.0, make_date("01-05"), 1, 0),
    ]
    check(
        "nightly_replay",
        "trade_date avg_price run_date bars_seen bars_missed",
        expected,
        bronze_bars=LATE_ARRIVING_BARS,
    )


def test_reload_preview(check):
    stored_bars = [
        bar("a", f"01-0{n}", close)
        for n, close in [(1, 1), (2, None), (2, None), (3, 3), (5, 5), (6, 6)]
    ]
    incoming_bars = [
        bar("a", f"01-0{n}", close, batch_id=1)
        for n, close in [(2, None), (4, 4), (5, 5), (5, 6)]
    ]
    incoming_bars += [bar("a", None, 1, batch_id=1), bar("new", "01-01", 1, batch_id=2)]
    expected = [
        (1, "a", make_timestamp("01-02"), make_timestamp("01-05"), 4, 4, 1, 1, 1),
        (2, "new", make_timestamp("01-01"), make_timestamp("01-01"), 1, 0, 1, 0, 0),
    ]
    check(
        "reload_preview",
        "*",
        expected,
        bronze_bars=stored_bars,
        reload_bars=incoming_bars,
    )


def test_quotes_against_stored_prices(check):
    stored_bars = [
        bar("a", "01-01", 2),
        bar("a", "01-01", 4),
        bar("a", "01-01 12:00", None),
        bar("a", "01-05", 0),
    ]
    quotes = [
        ("01-01", 5),
        ("01-02", 5),
        ("01-02 00:00:00.000001", 5),
        ("01-01 13:00", None),
        ("01-05 01:00", 5),
    ]
    payloads = [
        payload(n, time, quote_body(a=price)) for n, (time, price) in enumerate(quotes)
    ]
    unmatched = (None, None, None)
    expected = [
        unmatched,
        (make_timestamp("01-01"), 4, 25.0),
        unmatched,
        (make_timestamp("01-01"), 4, None),
        (make_timestamp("01-05"), 0, None),
    ]
    expected_with_ids = [(n, *row) for n, row in enumerate(expected)]
    columns = "payload_id bar_ts bar_close deviation_pct"
    check(
        "quote_vs_stored_price",
        columns,
        expected_with_ids,
        bronze_bars=stored_bars,
        quote_payloads=payloads * 2,
    )


def test_volume_overcount(check):
    def make_quote_payload(payload_id: int, time: str, volume: str) -> dict:
        return payload(payload_id, time, quote_body(a=1).replace(": 7", f": {volume}"))

    payloads = [
        make_quote_payload(2, "01-01 09:00", "4"),
        make_quote_payload(1, "01-01 09:00", "6"),
        make_quote_payload(3, "01-01 10:00", "null"),
    ]
    expected = [
        ("a", make_date("01-01"), 2, 10, 4, 2.5),
        ("a", make_date("01-02"), 1, 0, 0, None),
    ]
    check(
        "quote_volume_overcount",
        "*",
        expected,
        quote_payloads=[*payloads, payloads[0], make_quote_payload(4, "01-02", "0")],
    )


def test_volume_inflation(check):
    lines = make_archive(
        "a", ["Timestamp,Volume", "1,", "2,4", "3,NaN", ",1", "86400,"]
    ) + make_archive("b", ["Timestamp", "1"])
    first_day = date(1970, 1, 1)
    second_day = date(1970, 1, 2)
    expected = [
        ("a", first_day, 3, 1, 5, 4, 80.0),
        ("a", second_day, 1, 1, 0, 1, None),
        ("b", first_day, 1, 0, 0, 0, None),
    ]
    check("fill_volume_inflation", "*", expected, archive_lines=lines)


def test_combined_sources(check):
    lines = make_archive("a", ["Close,Timestamp", "1,", "2.5,1704067200", ","], step=10)
    payloads = [
        *[payload(7, "01-01", quote_body(a=3, b=None))] * 2,
        payload(8, "01-01", quote_body(a=9), 400),
    ]
    expected = [
        ("archive", line_no, "a", make_timestamp("01-01"), Decimal("2.5"), None)
        for line_no in (21, 31)
    ]
    expected += [
        ("live", 7, "a", make_timestamp("01-01"), 3, 7),
        ("live", 7, "b", make_timestamp("01-01"), None, 7),
    ]
    columns = "source source_ref series ts close volume"
    check(
        "combine_sources",
        columns,
        expected,
        archive_lines=lines,
        quote_payloads=payloads,
    )


def test_headcounts(check):
    roster_body = '{"number": 3, "people": [{"craft": "A"}, {"craft": "\\u0041"}, {"craft": "a"}, {"craft": 1}]}'
    bodies = [
        roster_body,
        '{"number": 0, "people": []}',
        '{"number": 2147483648, "people": []}',
        None,
    ]
    payloads = [
        *(payload(n, "01-01", body, 399) for n, body in enumerate(bodies)),
        payload(4, "01-01", roster_body, 400),
    ]
    expected = [
        (0, 3, 4, 2, False, False),
        (1, 0, 0, 0, False, True),
        *((n, 12, 12, 2, True, True) for n in (2, 3, 4)),
    ]
    columns = "payload_id stated_number listed_people crafts used_fallback agrees"
    check("roster_headcounts", columns, expected, roster_payloads=payloads * 2)


def test_chart_series(check):
    points = {"avg_price": [None, 0.0, 8.0], "daily_volatility_pct": [None, None, 50.0]}
    expected = [
        (metric, make_date(f"01-0{n}"), value)
        for metric, metric_values in points.items()
        for n, value in enumerate(metric_values, 1)
    ]
    expected += [
        ("rolling_7d_avg", make_date("01-02"), 0.0),
        ("rolling_7d_avg", make_date("01-03"), 4.0),
    ]
    check(
        "dashboard_chart_series",
        "metric trade_date value",
        expected,
        silver_days=make_history("a", [None, 0, 8]),
    )


def test_snapshot_labels(check):
    rows = make_history("a", [None, 2000, -0.996, *[None] * 8])
    expected = [(10, None, None), (9, "2000.00", "2000.00"), (8, "-1.00", "999.50")]
    expected += [
        *((position, None, "999.50") for position in range(3, 8)),
        (2, None, "-1.00"),
        (1, None, None),
    ]
    check(
        "dashboard_snapshot_labels",
        "position price_label trend_label",
        expected,
        silver_days=rows,
    )


def test_compaction(check):
    rows = [
        *LATE_ARRIVING_BARS,
        bar("b", None, 1, volume=None, loaded_at=make_timestamp("01-09")),
        bar("b", "01-04", 1, volume=None),
    ]
    expected = [
        (make_date("01-01"), 1, 1, 1, 1, 1),
        (make_date("01-02"), 4, 1, 4, 3, 1),
        (make_date("01-03"), 1, 1, 1, 1, 1),
    ]
    expected += [(make_date("01-04"), 1, 1, None, 1, 1), (None, 2, 2, 1, 2, 1)]
    check("bronze_compaction", "*", expected, bronze_bars=rows)
