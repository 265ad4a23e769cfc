"""Queries that update the daily summaries and report missing or stale ones."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.operators import summaries
from barhouse.plans import silver
from barhouse.queries.snapshot import RUN_TIME, Snapshot
from barhouse.schemas import COUNTED_DAY, DAY_KEY, DAY_SUMMARY
from barhouse.sources.warehouse import BRONZE, SILVER

# Default incremental cutoff: bars loaded since this time are treated as new.
LAST_RUN_TIME = datetime(2024, 3, 25)


def silver_new_days(spark: SparkSession, folder: str) -> DataFrame:
    """Append summaries for bronze days after each series' high-water mark and return silver."""
    warehouse = Snapshot(spark, folder).restore(BRONZE, SILVER)
    silver.summarise_new_days(warehouse)
    return warehouse.read(SILVER).select(*DAY_SUMMARY)


def silver_skipped_days(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill days skipped by the high-water mark and return the summaries added to silver."""
    warehouse = Snapshot(spark, folder).restore(BRONZE, SILVER)
    backfilled_days = silver.summarise_skipped_days(warehouse)
    return (
        warehouse.read(SILVER)
        .select(*COUNTED_DAY)
        .join(backfilled_days, DAY_KEY, "left_semi")
    )


def silver_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the restatements and return silver with the action taken for each day."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.restore(SILVER)
    actions = silver.restate_days(warehouse, snapshot["day_restatements"])
    return (
        warehouse.read(SILVER)
        .select(*DAY_SUMMARY)
        .join(actions, DAY_KEY, "left")
        .fillna("kept", "action")
    )


def high_water_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Report each series' backlog for the next run and the data its high-water mark permanently skips."""
    snapshot = Snapshot(spark, folder)
    return summaries.backlog(snapshot["bronze_bars"], snapshot["silver_days"])


def day_summary_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct the version history of each daily summary as its bars arrived."""
    return summaries.summary_versions(Snapshot(spark, folder)["bronze_bars"])


def nightly_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the nightly high-water mark loads and report the resulting summaries and missed bars."""
    return summaries.replay_nightly_runs(Snapshot(spark, folder)["bronze_bars"])
