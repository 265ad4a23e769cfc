"""Queries that build, audit and publish the daily metrics."""

from pyspark.sql import DataFrame, SparkSession

from barhouse.operators.dashboard import get_latest_days
from barhouse.operators.frames import conform_to_schema
from barhouse.operators.metrics import gold_metrics, with_metrics
from barhouse.operators.summaries import daily_summary
from barhouse.plans import gold
from barhouse.plans.silver import restate_days
from barhouse.queries.snapshot import Snapshot
from barhouse.scratch import create_scratch_folder
from barhouse.sources.warehouse import GOLD, SILVER


def daily_price_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily summaries, trend and volatility directly from the bars, without persisting any layers."""
    return with_metrics(daily_summary(Snapshot(spark, folder)["bronze_bars"]))


def gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full refresh of gold from silver and return the result."""
    warehouse = Snapshot(spark, folder).restore(SILVER)
    gold.refresh(warehouse)
    return warehouse.read(GOLD)


def gold_incremental_update(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the restatements, update gold incrementally and return the rewritten rows."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.restore(SILVER)
    gold.refresh(warehouse)
    return gold.update(warehouse, restate_days(warehouse, snapshot["day_restatements"]))


def gold_audit_latest_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date and mean price of each series' five latest days in gold."""
    return get_latest_days(gold_metrics(Snapshot(spark, folder)["silver_days"]))


def gold_history_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the full gold history with row-over-row changes, then read the export back."""
    path = f"{create_scratch_folder(spark, 'export')}/history"
    gold.export_history(gold_metrics(Snapshot(spark, folder)["silver_days"]), path)
    return spark.read.parquet(path)
