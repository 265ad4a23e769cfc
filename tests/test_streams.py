"""Test streaming behavior across micro-batches and when Spark replays a batch."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from barhouse.operators.metrics import gold_metrics
from barhouse.plans.loading import MALFORMED_LINES
from barhouse.schemas import ARCHIVE_LINE, RELOAD_BAR
from barhouse.sources import landing
from barhouse.sources.archives import stream_bundles, write_bundles
from barhouse.sources.tables import Table
from barhouse.sources.warehouse import BRONZE, GOLD, SILVER
from barhouse.streaming import archives as archive_streams
from barhouse.streaming import bars as bar_streams
from barhouse.streaming import quotes as quote_streams
from barhouse.streaming.arrivals import Progress
from tests.building import (
    make_archive,
    make_timestamp,
    bar,
    make_bars,
    make_day_summary,
    days,
    make_df,
    make_date,
    payload,
    make_payloads,
    quote_body,
    values,
)

PAYLOAD_IO = landing.write_payloads, landing.stream_payloads
BAR_IO = landing.write_bars, landing.stream_bars


@pytest.fixture
def feed(spark, warehouse, tmp_path: Path, monkeypatch):
    """``feed(source_io, start_stream)`` returns a function that writes one input batch and resumes the stream.

    With ``crash_after``, the stream fails right after committing to that table, then restarts and replays the batch.
    """

    def make_feed(source_io, start_stream):
        write_batch, read_stream = source_io
        landing_dir = str(tmp_path / "landing")
        options = Progress(str(tmp_path / "progress"))
        original_swap = Table._swap

        def run_stream():
            query = start_stream(read_stream(spark, landing_dir), warehouse, options)
            query.awaitTermination()
            return query

        def process_batch(batch_df, crash_after=None):
            def swap_and_crash(table, staged):
                original_swap(table, staged)
                if table.layout.name == crash_after.name:
                    raise OSError("lost the machine")

            write_batch(batch_df, landing_dir)
            if crash_after:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="lost the machine"
                ):
                    patch.setattr(Table, "_swap", swap_and_crash)
                    run_stream()
            return run_stream()

        return process_batch

    return make_feed


def build_quote_payload(payload_id, received_at, **prices):
    return payload(payload_id, received_at, quote_body(**prices))


def test_ingest_deduplicates_payloads_regardless_of_lateness(feed, warehouse):
    process_batch = feed(PAYLOAD_IO, quote_streams.start_ingest)
    process_batch(
        make_payloads(
            build_quote_payload(1, "01-01", a=1, b=2),
            build_quote_payload(2, "12-31", a=3),
            payload(3, "01-01", "oops"),
        ),
        crash_after=BRONZE,
    )
    process_batch(
        make_payloads(
            build_quote_payload(1, "01-01", a=1, b=2),
            build_quote_payload(4, "01-01", a=4),
        )
    )
    assert values(warehouse.read(BRONZE), "close") == [1, 2, 3, 4]


def test_late_quote_updates_previous_price_but_not_latest_price(feed, warehouse):
    process_batch = feed(PAYLOAD_IO, quote_streams.start_board)
    process_batch(
        make_payloads(build_quote_payload(5, "01-05", a=50)),
        crash_after=quote_streams.LATEST_QUOTES,
    )
    assert values(
        quote_streams.get_latest_prices(warehouse),
        "price",
        "previous_price",
        "price_change",
    ) == [(50, None, 0)]
    process_batch(
        make_payloads(
            build_quote_payload(9, "01-01", a=10),
            build_quote_payload(4, "01-05", a=40),
            build_quote_payload(6, "01-06", a=None),
        )
    )
    assert values(
        quote_streams.get_latest_prices(warehouse),
        "price",
        "previous_price",
        "price_change",
    ) == [(50, 40, 10)]


def test_sliding_windows_deduplicate_payloads(feed, warehouse):
    process_batch = feed(PAYLOAD_IO, quote_streams.start_sliding_windows)
    process_batch(
        make_payloads(build_quote_payload(1, "01-01 23:30", a=1)),
        crash_after=quote_streams.QUOTE_WINDOWS,
    )
    process_batch(
        make_payloads(
            build_quote_payload(1, "01-01 23:30", a=1),
            build_quote_payload(2, "01-01 23:30", a=3),
        )
    )
    assert (
        values(warehouse.read(quote_streams.QUOTE_WINDOWS), "quotes", "avg_price")
        == [(2, 2)] * 24
    )


def test_sliding_windows_include_quotes_regardless_of_lateness(feed, warehouse):
    process_batch = feed(PAYLOAD_IO, quote_streams.start_sliding_windows)
    process_batch(
        make_payloads(
            build_quote_payload(1, "01-02 00:00", a=1),
            build_quote_payload(2, "02-01", a=9),
        )
    )
    process_batch(make_payloads(build_quote_payload(3, "01-01 22:59:59.999999", a=3)))
    windows = values(
        warehouse.read(quote_streams.QUOTE_WINDOWS), "window_start", "avg_price"
    )
    assert windows[0][0] == make_timestamp("01-01") - timedelta(hours=1)
    assert [avg_price for _, avg_price in windows] == [3] * 2 + [2] * 22 + [1] * 2 + [
        9
    ] * 24


@pytest.mark.parametrize(
    ("start", "table"),
    [
        (quote_streams.start_ingest, BRONZE),
        (quote_streams.start_board, quote_streams.LATEST_QUOTES),
    ],
)
def test_quarantines_truncated_line_and_splits_backlog_into_micro_batches(
    spark, warehouse, tmp_path, start, table
):
    # The second file is deliberately truncated.
    landing.write_payloads(
        make_payloads(build_quote_payload(1, "01-01", a=1)), str(tmp_path / "landing")
    )
    (tmp_path / "landing" / "cut.json").write_text('{"payload_id": 2, "recei')
    payloads_df = landing.stream_payloads(
        spark, str(tmp_path / "landing"), arrival_bytes=1
    )
    query = start(payloads_df, warehouse, Progress(str(tmp_path / "progress")))
    query.awaitTermination()
    assert len(query.recentProgress) == 2 and values(
        warehouse.read(table), "payload_id"
    ) == [1]
    assert values(warehouse.read(MALFORMED_LINES), "broken_line") == [
        '{"payload_id": 2, "recei'
    ]


def test_feed_gap_is_recorded_before_series_resumes(feed, warehouse):
    process_batch = feed(PAYLOAD_IO, quote_streams.start_silence_watch)
    process_batch(
        make_payloads(
            build_quote_payload(1, "01-01", a=1, b=1),
            build_quote_payload(2, "01-01 06:00", b=1),
            build_quote_payload(3, "01-01 06:00:00.000001", a=None, b=1),
        )
    )
    assert values(warehouse.read(quote_streams.SILENCES), "series", "resumed_at") == [
        ("a", None)
    ]
    process_batch(
        make_payloads(build_quote_payload(4, "01-01 07:00", a=1)),
        crash_after=quote_streams.LAST_SEEN,
    )
    assert values(warehouse.read(quote_streams.SILENCES), "series", "resumed_at") == [
        ("a", make_timestamp("01-01 07:00"))
    ]


def test_trend_alert_is_not_duplicated_on_replay(feed, warehouse):
    warehouse.open(SILVER).append(days(make_day_summary("a", "01-01", 100)))
    process_batch = feed(PAYLOAD_IO, quote_streams.start_trend_alerts)
    process_batch(
        make_payloads(
            build_quote_payload(1, "01-02", a=89, unknown=1),
            build_quote_payload(2, "01-02", a=109),
        ),
        crash_after=quote_streams.TREND_ALERTS,
    )
    assert values(
        warehouse.read(quote_streams.TREND_ALERTS), "payload_id", "deviation_pct"
    ) == [(1, -11)]


def test_daily_summary_finalizes_one_hour_after_midnight_and_evicts_state(
    feed, warehouse
):
    process_batch = feed(BAR_IO, bar_streams.start_daily_summary)
    process_batch(
        make_bars(
            bar("a", "03-10 02:30", 1),
            bar("b", "03-11 00:59:59.999999", 1),
            bar("b", "12-31", 1, loaded_at=make_timestamp("03-11")),
        )
    )
    assert warehouse.read(bar_streams.CLOSED_DAYS).isEmpty()
    on_time_bar = bar(
        "a", "03-10", 3, loaded_at=make_timestamp("03-11 00:59:59.999999")
    )
    query = process_batch(
        make_bars(
            on_time_bar,
            bar("a", "03-10", 50, loaded_at=make_timestamp("03-11 01:00")),
            bar("b", "03-11 01:00", 1),
        )
    )
    assert values(
        warehouse.read(bar_streams.CLOSED_DAYS), "trade_date", "avg_price"
    ) == [(make_date("03-10"), 2)]
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1


def test_layers_keep_duplicates_block_series_on_null_close_and_replay_idempotently(
    feed, warehouse
):
    process_batch = feed(BAR_IO, bar_streams.start_layers)
    process_batch(
        make_bars(bar("a", "01-01", 1), bar("a", "01-02", 5), bar("b", "01-02", 7))
    )
    late_bar = bar("a", "01-01", 4, loaded_at=make_timestamp("01-03"))
    process_batch(
        make_bars(late_bar, late_bar, bar("b", "01-03", None), bar("b", "01-04", 9)),
        crash_after=SILVER,
    )
    assert warehouse.read(BRONZE).count() == 7
    assert values(warehouse.read(GOLD), "series", "avg_price", "rolling_7d_avg") == [
        ("a", 3, 3),
        ("a", 5, 4),
        ("b", 7, 7),
    ]
    assert values(
        warehouse.read(bar_streams.BLOCKED_SERIES), "series", "blocked_since"
    ) == [("b", make_timestamp("01-03"))]


def test_reload_deletes_emptied_day_from_silver_even_after_crash(feed, warehouse):
    warehouse.open(BRONZE).append(make_bars(bar("a", "01-02", 2), bar("b", "01-02", 9)))
    warehouse.open(SILVER).append(
        days(make_day_summary("a", "01-02", 2), make_day_summary("b", "01-02", 9))
    )
    process_batch = feed(
        (landing.write_bars, landing.stream_reloads), bar_streams.start_reloads
    )
    process_batch(
        make_df(
            RELOAD_BAR,
            [bar("a", "01-01", 10, batch_id=1), bar("a", "01-03", 30, batch_id=1)],
        ),
        crash_after=BRONZE,
    )
    assert values(warehouse.read(SILVER), "series", "avg_price") == [
        ("a", 10),
        ("a", 30),
        ("b", 9),
    ]


def test_forward_fill_keeps_state_across_batches_and_replays(feed, warehouse):
    process_batch = feed((write_bundles, stream_bundles), archive_streams.start_fill)
    lines = make_archive(
        "a", ["Timestamp,Close,Volume", "1,5,", "2,,7", "Timestamp,Close,Volume", "3,,"]
    )
    process_batch(
        make_df(ARCHIVE_LINE, lines[:3]), crash_after=archive_streams.FILL_STATE
    )
    process_batch(
        make_df(ARCHIVE_LINE, lines[3:]), crash_after=archive_streams.CLEANED_ROWS
    )
    assert values(
        warehouse.read(archive_streams.CLEANED_ROWS), "line_no", "close", "volume"
    ) == [(3, 5, 7), (5, 5, 7)]
