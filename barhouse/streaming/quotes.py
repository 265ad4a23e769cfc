"""Streaming jobs for response payloads from the live price service."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barhouse.functions.prices import percent, volatility_pct
from barhouse.functions.times import (
    HOUR,
    from_micros,
    timestamp_literal,
    epoch_micros,
    time_bucket,
    utc_now,
    in_time_range,
)
from barhouse.operators.frames import union_all
from barhouse.operators.lookup import Lookup
from barhouse.operators.metrics import current_trends
from barhouse.operators.ordering import preceding_window
from barhouse.operators.quotes import (
    get_valid_quotes,
    parse_payloads,
    parse_quotes,
    get_priced_quotes,
)
from barhouse.plans.loading import validate_payloads, quarantine_malformed_lines
from barhouse.schemas import PRICE, TIME
from barhouse.scratch import materialize, materialize_with_metrics
from barhouse.sources.layout import Layout, Partitioning
from barhouse.sources.warehouse import BRONZE, SILVER, Warehouse
from barhouse.streaming.arrivals import Progress, for_each_batch

SILENCE_THRESHOLD = 6 * HOUR
ALERT_THRESHOLD_PCT = 10.0
WINDOW_HOURS = 24

_QUOTE_SCHEMA = {
    "payload_id": "bigint",
    "series": "string",
    "received_at": TIME,
    "price": PRICE,
}

LATEST_QUOTES = Layout("latest_quotes", {**_QUOTE_SCHEMA, "position": "int"})
WINDOWED_QUOTES = Layout(
    "windowed_quotes", _QUOTE_SCHEMA, Partitioning("received_at", "day")
)
QUOTE_HOURS = Layout(
    "quote_hours",
    {
        "series": "string",
        "hour": TIME,
        "quotes": "bigint",
        "high": PRICE,
        "low": PRICE,
        "price_sum": "decimal(38,8)",
    },
    Partitioning("hour", "day"),
    key=("series", "hour"),
)
QUOTE_WINDOWS = Layout(
    "quote_windows",
    {
        "series": "string",
        "window_start": TIME,
        "quotes": "bigint",
        "high": PRICE,
        "low": PRICE,
        "avg_price": "double",
        "volatility_pct": "double",
    },
    Partitioning("window_start", "day"),
    key=("series", "window_start"),
)
LAST_SEEN = Layout("last_heard", {"series": "string", "last_seen": TIME})
SILENCES = Layout(
    "silences",
    {"series": "string", "last_seen": TIME, "resumed_at": TIME},
    Partitioning("last_seen", "month"),
    key=("series", "last_seen"),
)
TREND_ALERTS = Layout(
    "trend_alerts",
    {**_QUOTE_SCHEMA, "trend": "double", "deviation_pct": "double"},
    Partitioning("received_at", "day"),
)


def start_ingest(
    payloads: DataFrame, warehouse: Warehouse, progress: Progress
) -> StreamingQuery:
    """Append each quote to bronze exactly once, even if its payload is late or duplicated."""
    return for_each_batch(payloads, progress, partial(ingest, warehouse))


def ingest(warehouse: Warehouse, payloads: DataFrame, arrival_id: int) -> None:
    """Process one micro-batch for ``start_ingest``.

    Tracking every payload would require unbounded streaming state. A duplicate has the same timestamp
    as the original, so quotes are deduplicated against that day's bronze rows instead.
    """
    provenance = {
        "loaded_at": timestamp_literal(utc_now()),
        "arrival_id": F.lit(arrival_id),
    }
    bars = validate_payloads(warehouse, payloads).withColumns(provenance)
    warehouse.open(BRONZE).append_missing(bars, ["payload_id", "series"])


def start_board(
    payloads: DataFrame, warehouse: Warehouse, progress: Progress
) -> StreamingQuery:
    """Maintain the two latest priced quotes per series in ``latest_quotes``. Quotes may arrive out of order."""
    return _for_each_payload_batch(
        payloads, warehouse, progress, partial(update_board, warehouse)
    )


def update_board(warehouse: Warehouse, payloads: DataFrame) -> None:
    table = warehouse.open(LATEST_QUOTES)
    recency_window = Window.partitionBy("series").orderBy(
        F.desc("received_at"), F.desc("payload_id")
    )
    all_quotes = union_all([table.read(), get_priced_quotes(parse_quotes(payloads))])
    # A duplicate gets the same rank as the stored quote. Spark applies the rank limit before the shuffle.
    ranked_quotes = all_quotes.withColumn(
        "position", F.dense_rank().over(recency_window)
    )
    table.replace(ranked_quotes.filter("position <= 2").distinct())


def get_latest_prices(warehouse: Warehouse) -> DataFrame:
    """Return the latest quote per series with its price change, which is 0 if there is no previous quote."""
    previous_price = F.lead("price").over(
        Window.partitionBy("series").orderBy("position")
    )
    latest_quotes = (
        warehouse.read(LATEST_QUOTES)
        .withColumn("previous_price", previous_price)
        .filter("position = 1")
    )
    change_expr = "price - coalesce(previous_price, price) AS price_change"
    return latest_quotes.selectExpr(
        "series", "payload_id", "received_at", "price", "previous_price", change_expr
    )


def start_sliding_windows(
    payloads: DataFrame, warehouse: Warehouse, progress: Progress
) -> StreamingQuery:
    """Maintain price statistics in ``quote_windows`` for 24-hour windows that slide hourly, including open windows.

    Quotes may arrive out of order. A watermark would drop late quotes, so the state is stored in tables instead.
    """
    return _for_each_payload_batch(
        payloads, warehouse, progress, partial(update_windows, warehouse)
    )


def update_windows(warehouse: Warehouse, payloads: DataFrame) -> None:
    """Process one micro-batch for ``start_sliding_windows``.

    Recompute the affected hours from stored quotes, then the windows containing them from stored hourly
    totals. Only the hourly totals are exploded into 24 windows each, and replays are idempotent.
    """
    quotes_table, hours_table, windows_table = map(
        warehouse.open, (WINDOWED_QUOTES, QUOTE_HOURS, QUOTE_WINDOWS)
    )
    batch_quotes = materialize(get_priced_quotes(parse_quotes(payloads)))
    quotes_table.append_missing(batch_quotes, ["payload_id", "series"])

    hour = from_micros(time_bucket("received_at", HOUR) * HOUR).alias("hour")
    max_offset = (WINDOW_HOURS - 1) * HOUR
    bounds = {"first": F.min(epoch_micros("hour")), "last": F.max(epoch_micros("hour"))}
    affected_hours, partitions = quotes_table.locate(
        batch_quotes.select("series", hour).distinct(),
        QUOTE_HOURS.key,
        "hour",
        **bounds
    )
    if not affected_hours.count:
        return
    first_hour = affected_hours.figures["first"]
    last_hour = affected_hours.figures["last"]
    by_hour = (
        quotes_table.read(partitions)
        .filter(in_time_range("received_at", first_hour, last_hour + HOUR))
        .groupBy("series", hour)
    )
    hourly_totals = by_hour.agg(
        F.count("*"), F.max("price"), F.min("price"), F.sum("price")
    ).toDF(*QUOTE_HOURS.columns)
    hours_table.upsert(affected_hours.join(hourly_totals, "left_semi"))

    def explode_hours(lookback: int, lookahead: int) -> Column:
        starts = F.sequence(
            epoch_micros("hour") - lookback,
            epoch_micros("hour") + lookahead,
            F.lit(HOUR),
        )
        return F.explode(F.transform(starts, from_micros))

    required_hours = (
        affected_hours.facts.select("hour")
        .distinct()
        .select(explode_hours(max_offset, max_offset).alias("hour"))
    )
    window_inputs = hours_table.read(hours_table.partitions_of(required_hours)).filter(
        in_time_range("hour", first_hour - max_offset, last_hour + max_offset)
    )
    windows = (
        window_inputs.join(
            affected_hours.facts.withColumn("touched", F.lit(True)),
            list(QUOTE_HOURS.key),
            "left",
        )
        .withColumn("window_start", explode_hours(max_offset, 0))
        .groupBy(*QUOTE_WINDOWS.key)
        .agg(
            F.sum("quotes").alias("quotes"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.expr("double(sum(price_sum)) / sum(quotes) AS avg_price"),
            F.bool_or("touched").alias("touched"),
        )
    )
    affected_windows = windows.filter("touched").drop("touched")
    windows_table.upsert(
        affected_windows.withColumn("volatility_pct", volatility_pct("high", "low"))
    )


def start_silence_watch(
    payloads: DataFrame,
    warehouse: Warehouse,
    progress: Progress,
    limit: int = SILENCE_THRESHOLD,
) -> StreamingQuery:
    """Record a gap in ``silences`` when a series receives no price for more than ``limit`` microseconds.

    Micro-batches must arrive in event-time order. The current time is that of the latest quote across all series,
    so a gap is recorded as soon as it exceeds the threshold, and its ``resumed_at`` is set once it ends.
    """
    return _for_each_payload_batch(
        payloads, warehouse, progress, partial(update_silences, warehouse, limit=limit)
    )


def update_silences(
    warehouse: Warehouse, payloads: DataFrame, limit: int = SILENCE_THRESHOLD
) -> None:
    """Process one micro-batch for ``start_silence_watch``.

    A gap longer than ``limit`` cannot fit in a time bucket of that width, so only each bucket's first and last
    timestamps are sorted. State from earlier batches sorts first, as an interval with a null start.
    """
    last_seen_table = warehouse.open(LAST_SEEN)
    by_bucket = get_priced_quotes(get_valid_quotes(parse_payloads(payloads))).groupBy(
        "series", time_bucket("received_at", limit).alias("slot")
    )
    batch_intervals = by_bucket.agg(
        F.min("received_at").alias("resumed_at"), F.max("received_at").alias("until")
    )
    intervals, max_event_times = materialize_with_metrics(
        union_all(
            [
                batch_intervals,
                last_seen_table.read().withColumnRenamed("last_seen", "until"),
            ]
        ),
        now=F.max(epoch_micros("until")),
        before=F.max(F.when(F.isnull("resumed_at"), epoch_micros("until"))),
    )

    def is_stale(as_of: str) -> Column:
        return (
            F.lit(max_event_times[as_of]).cast("bigint") - epoch_micros("last_seen")
            > limit
        ).eqNullSafe(True)

    lookback_window = preceding_window(
        Window.partitionBy("series").orderBy(F.asc_nulls_first("resumed_at"))
    )
    gaps = intervals.select(
        "series", F.max("until").over(lookback_window).alias("last_seen"), "resumed_at"
    )
    new_state = intervals.groupBy("series").agg(F.max("until").alias("last_seen"))
    closed_gaps = gaps.filter(
        epoch_micros("resumed_at") - epoch_micros("last_seen") > limit
    )
    # Skip open gaps recorded by earlier batches. Upserting them again would rewrite increasingly old partitions.
    new_open_gaps = new_state.filter(is_stale("now") & ~is_stale("before"))
    # Write gaps first: once ``last_heard`` is updated, a replay can no longer detect the closed ones.
    warehouse.open(SILENCES).upsert(union_all([closed_gaps, new_open_gaps]))
    last_seen_table.replace(new_state)


def start_trend_alerts(
    payloads: DataFrame,
    warehouse: Warehouse,
    progress: Progress,
    silver: DataFrame | None = None,
    limit_pct: float = ALERT_THRESHOLD_PCT,
) -> StreamingQuery:
    """Append each quote that deviates from its series' trend by more than ``limit_pct`` to ``trend_alerts`` once.

    Trends are computed once at stream start, from ``silver`` if given or else the warehouse's silver table.
    """
    trends = Lookup(
        current_trends(warehouse.read(SILVER) if silver is None else silver).filter(
            "trend > 0"
        )
    )

    def write_alerts(batch_df: DataFrame) -> None:
        quotes = trends.join(
            get_priced_quotes(get_valid_quotes(parse_payloads(batch_df)))
        )
        deviations = quotes.withColumn(
            "deviation_pct", percent(F.expr("double(price) - trend"), F.col("trend"))
        )
        alerts = deviations.filter(F.abs("deviation_pct") > limit_pct).distinct()
        warehouse.open(TREND_ALERTS).append_missing(alerts, ["payload_id", "series"])

    return _for_each_payload_batch(payloads, warehouse, progress, write_alerts)


def _for_each_payload_batch(
    raw_payloads: DataFrame,
    warehouse: Warehouse,
    progress: Progress,
    process_batch: Callable[[DataFrame], None],
) -> StreamingQuery:
    return for_each_batch(
        raw_payloads,
        progress,
        lambda batch_df, _: process_batch(
            quarantine_malformed_lines(warehouse, batch_df)
        ),
    )
