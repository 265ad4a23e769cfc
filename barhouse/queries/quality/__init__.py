"""Data quality reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.operators import quality
from barhouse.operators.frames import find_key_violations
from barhouse.queries.snapshot import Snapshot
from barhouse.schemas import BAR, DAY_KEY


def null_close_gate(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Report null closes and silver eligibility per series. If ``strict``, raise on any nulls, with the total count."""
    report = quality.null_close_report(Snapshot(spark, folder)["bronze_bars"])
    if strict:
        quality.require_no_null_closes(report)
    return report


def day_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find restatements that would violate silver's primary key through a null date or duplicate key."""
    revision_count = F.count_distinct("revision_id").alias("revisions")
    return find_key_violations(
        Snapshot(spark, folder)["day_restatements"], DAY_KEY, revision_count
    )


def bronze_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls per series and bar column, with their first and last load times."""
    return quality.null_profile(Snapshot(spark, folder)["bronze_bars"])


def late_bar_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each series' ingestion latency and the number of bars timestamped after their load time."""
    return quality.delivery_delays(Snapshot(spark, folder)["bronze_bars"])


def bar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of more than one hour between consecutive bars in a series."""
    return quality.gaps(Snapshot(spark, folder)["bronze_bars"])


def stale_price_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of at least five consecutive timestamps with an unchanged close."""
    return quality.stale_runs(Snapshot(spark, folder)["bronze_bars"])


def price_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find outlier closes far enough from the daily median to distort the daily mean."""
    return quality.spikes(Snapshot(spark, folder)["bronze_bars"])
