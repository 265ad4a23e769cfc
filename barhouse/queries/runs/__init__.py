"""End-to-end pipeline runs, from raw files to gold."""

from contextlib import suppress
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.concurrency import run_concurrently
from barhouse.operators.frames import union_all
from barhouse.plans import gold
from barhouse.plans.corrections import apply_corrections
from barhouse.plans.nightly import RunOptions, run_backfill, run_nightly
from barhouse.queries.snapshot import RUN_TIME, Snapshot
from barhouse.schemas import BAR, DAY_KEY, DAY_SUMMARY
from barhouse.scratch import materialize
from barhouse.sources.warehouse import BRONZE, GOLD, LAYERS, SILVER, Warehouse

_BUNDLE_RUN_OPTIONS = RunOptions(bundles=True)


class InjectedFailure(RuntimeError):
    """Raised deliberately to test recovery from a failed run."""


def nightly_run(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the nightly pipeline to load archives and quotes into the existing layers, and return gold."""
    warehouse, *input_paths = Snapshot(spark, folder).prepare(
        [BRONZE, SILVER], "archive_lines", "quote_payloads"
    )
    return run_nightly(
        spark, *input_paths, warehouse.root.path, run_time, _BUNDLE_RUN_OPTIONS
    ).read(GOLD)


def nightly_run_restart(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Fail the nightly run before the gold task, restart it, rerun it, and return the warehouse inventory."""
    warehouse, *input_paths = Snapshot(spark, folder).prepare(
        [BRONZE, SILVER], "archive_lines", "quote_payloads"
    )
    run = partial(run_nightly, spark, *input_paths, warehouse.root.path, run_time)
    with suppress(InjectedFailure):
        run(replace(_BUNDLE_RUN_OPTIONS, before_task=_fail_before_gold))
    run(_BUNDLE_RUN_OPTIONS)
    run(_BUNDLE_RUN_OPTIONS)
    return warehouse.inventory()


def _fail_before_gold(task: str) -> None:
    if task == "gold":
        raise InjectedFailure("Stopped between the silver and gold writes")


def archive_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill an empty warehouse from the full archives and return the daily summaries and metrics."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.restore()
    warehouse.init_layers()
    run_backfill(
        spark,
        snapshot.land("archive_lines"),
        warehouse.root.path,
        RUN_TIME,
        _BUNDLE_RUN_OPTIONS,
    )
    return _days_with_metrics(warehouse)


def _days_with_metrics(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.read(SILVER)
        .select(*DAY_SUMMARY)
        .join(warehouse.read(GOLD).drop("avg_price"), DAY_KEY)
    )


def init_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Initialise a silver-only warehouse, load bronze and reinitialise to show that existing rows are preserved."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.restore(SILVER)
    first_report = materialize(_initialise(warehouse, run=1))
    warehouse.open(BRONZE).append(snapshot["bronze_bars"].select(*BAR))
    return first_report.unionByName(_initialise(warehouse, run=2))


def _initialise(warehouse: Warehouse, run: int) -> DataFrame:
    created = warehouse.init_layers()
    return union_all(
        warehouse.read(layout).agg(
            F.lit(run).alias("run"),
            F.lit(layout.name).alias("layer"),
            F.lit(created[layout.name]).alias("created"),
            F.count("*").alias("row_count"),
        )
        for layout in LAYERS
    )
