"""Queries that replay input through the streaming jobs in micro-batches, restarting between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.functions.times import epoch_micros
from barhouse.operators.summaries import day_totals
from barhouse.plans import gold
from barhouse.queries.snapshot import Snapshot
from barhouse.schemas import ARCHIVE_ROW, BAR, COUNTED_DAY, DAY_KEY, DAY_SUMMARY
from barhouse.sources.warehouse import BRONZE, GOLD, SILVER
from barhouse.streaming import archives, bars, quotes


def stream_quote_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest a stream of out-of-order quote payloads and return bronze."""
    warehouse = Snapshot(spark, folder).replay(
        "quote_payloads", F.hash("payload_id"), quotes.start_ingest
    )
    return warehouse.read(BRONZE).select("payload_id", *BAR)


def stream_latest_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each series' latest quote and its change from the previous quote."""
    warehouse = Snapshot(spark, folder).replay(
        "quote_payloads", F.hash("payload_id"), quotes.start_board
    )
    return quotes.get_latest_prices(warehouse)


def stream_sliding_24h(spark: SparkSession, folder: str) -> DataFrame:
    """Compute live price range and volatility over 24-hour windows that slide hourly."""
    warehouse = Snapshot(spark, folder).replay(
        "quote_payloads", epoch_micros("received_at"), quotes.start_sliding_windows
    )
    return warehouse.read(quotes.QUOTE_WINDOWS)


def stream_feed_silence(spark: SparkSession, folder: str) -> DataFrame:
    """Detect gaps of more than six hours in each series' live quotes and report when the feed resumed."""
    warehouse = Snapshot(spark, folder).replay(
        "quote_payloads", epoch_micros("received_at"), quotes.start_silence_watch
    )
    return warehouse.read(quotes.SILENCES)


def stream_trend_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return live quotes that deviate by more than 10% from their series' stored trend."""
    snapshot = Snapshot(spark, folder)
    start_stream = partial(quotes.start_trend_alerts, silver=snapshot["silver_days"])
    return snapshot.replay("quote_payloads", F.hash("payload_id"), start_stream).read(
        quotes.TREND_ALERTS
    )


def stream_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily summaries, each emitted once, an hour after its day ends."""
    warehouse = Snapshot(spark, folder).replay(
        "bronze_bars", epoch_micros("loaded_at"), bars.start_daily_summary
    )
    return warehouse.read(bars.CLOSED_DAYS)


def stream_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Stream bars through the data quality gate into empty layers and return silver joined with gold."""
    warehouse = Snapshot(spark, folder).replay(
        "bronze_bars", epoch_micros("loaded_at"), bars.start_layers
    )
    return (
        warehouse.read(SILVER)
        .select(*DAY_SUMMARY)
        .join(warehouse.read(GOLD).drop("avg_price"), DAY_KEY)
    )


def stream_range_reloads(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver from all of bronze, stream in the reload batches and return the updated summaries."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.restore(BRONZE)
    warehouse.open(SILVER).append(day_totals(snapshot["bronze_bars"]))
    gold.refresh(warehouse)
    snapshot.replay("reload_bars", F.col("batch_id"), bars.start_reloads, warehouse)
    return warehouse.read(SILVER).select(*COUNTED_DAY)


def stream_archive_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill archives that arrive in chunks and return the cleaned rows."""
    warehouse = Snapshot(spark, folder).replay(
        "archive_lines", F.col("line_no"), archives.start_fill
    )
    return warehouse.read(archives.CLEANED_ROWS).select(*ARCHIVE_ROW)
