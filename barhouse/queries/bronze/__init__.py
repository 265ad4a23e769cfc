"""Maintenance queries for the bronze table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.operators.reloads import preview_reloads
from barhouse.operators.summaries import find_purge_losses
from barhouse.plans.loading import apply_reloads
from barhouse.queries.snapshot import RUN_TIME, Snapshot
from barhouse.schemas import BAR, DELIVERED_BAR
from barhouse.scratch import materialize
from barhouse.sources.tables import TARGET_FILE_BYTES
from barhouse.sources.warehouse import BRONZE


def range_replace_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Apply reload batches in order, each overwriting the time range it covers, and return bronze."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.restore(BRONZE)
    apply_reloads(warehouse, snapshot["reload_bars"], RUN_TIME)
    return warehouse.read(BRONZE).select(*BAR)


def reload_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run each reload batch and report what it would delete, insert and update in bronze."""
    snapshot = Snapshot(spark, folder)
    return preview_reloads(snapshot["bronze_bars"], snapshot["reload_bars"])


def bronze_compaction(
    spark: SparkSession, folder: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact small bronze files and return daily totals, with file counts before and after compaction."""
    table = Snapshot(spark, folder).restore_as_delivered().open(BRONZE)
    trade_date = F.to_date("ts").alias("trade_date")
    file_count = F.count_distinct("_file")
    stats_before = materialize(
        table.read_files()
        .groupBy(trade_date)
        .agg(file_count)
        .toDF("same_date", "files_before")
    )
    table.compact(target_bytes)
    count_exprs = F.count("*").alias("bars"), F.count_distinct("series").alias(
        "series_count"
    )
    stats_after = (
        table.read_files()
        .groupBy(trade_date)
        .agg(
            *count_exprs,
            F.sum("volume").alias("total_volume"),
            file_count.alias("files")
        )
    )
    return stats_after.join(
        stats_before, F.expr("trade_date <=> same_date")
    ).selectExpr(
        "trade_date",
        "bars",
        "series_count",
        "total_volume",
        "files_before",
        "files AS files_after",
    )
