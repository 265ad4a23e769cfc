"""Queries that load and validate live quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.operators import quotes
from barhouse.plans import loading
from barhouse.queries.archives import archive_forward_fill
from barhouse.queries.snapshot import RUN_TIME, Snapshot
from barhouse.schemas import BAR
from barhouse.sources.landing import read_payloads
from barhouse.sources.warehouse import BRONZE


def live_quote_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append new quotes from the landed payloads and return bronze."""
    warehouse, landing_path = Snapshot(spark, folder).prepare(
        [BRONZE], "quote_payloads"
    )
    loading.load_quotes(warehouse, read_payloads(spark, landing_path), RUN_TIME)
    return warehouse.read(BRONZE).select(*BAR)


def quote_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the payloads and payload entries that produce no bar, with the rejection reason."""
    snapshot = Snapshot(spark, folder)
    payloads = snapshot["quote_payloads"]
    rejects_table = snapshot.restore().open(loading.REJECTED_PAYLOADS)
    rejects_table.append(
        quotes.get_rejected_payloads(
            quotes.parse_payloads(payloads.distinct()), payloads
        )
    )
    return (
        rejects_table.read()
        .select("*", F.inline("rejects"))
        .select("payload_id", "series", "received_at", "status", "reason")
    )


def combine_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Combine cleaned archives and live quotes into one bar history, tagging each bar with its source."""
    live_quotes = quotes.parse_quotes(Snapshot(spark, folder)["quote_payloads"])
    return quotes.combine_sources(archive_forward_fill(spark, folder), live_quotes)


def quote_volume_overcount(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the factor by which daily volume is overcounted because each quote reports a full 24-hour volume."""
    return quotes.volume_overcount(
        quotes.parse_quotes(Snapshot(spark, folder)["quote_payloads"])
    )


def feed_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Report the price feed's daily availability against its SLO, with the longest run of consecutive failures."""
    return quotes.feed_availability(Snapshot(spark, folder)["quote_payloads"])


def quote_vs_stored_price(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each quote's deviation from the latest stored close in the preceding 24 hours."""
    snapshot = Snapshot(spark, folder)
    return quotes.compare_with_bars(
        quotes.parse_quotes(snapshot["quote_payloads"]), snapshot["bronze_bars"]
    )
