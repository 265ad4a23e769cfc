"""Jobs that propagate reload batches and restatements through bronze, silver and gold."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.operators.frames import union_all
from barhouse.operators.reloads import ReloadRanges
from barhouse.operators.summaries import days_with_bars
from barhouse.plans import gold, loading
from barhouse.plans.silver import validate_restatements, summarise_days
from barhouse.schemas import DAY_KEY
from barhouse.scratch import materialize
from barhouse.sources.layout import Layout
from barhouse.sources.warehouse import BRONZE, SILVER, Warehouse

_DAY_KEY_SCHEMA = {"series": "string", "trade_date": "date"}
# Days with bronze changes that may not have been propagated to silver and gold yet.
PENDING_DAYS = Layout("pending_days", _DAY_KEY_SCHEMA)
# Days affected by a reload whose summaries were preserved because bars had already been purged.
PROTECTED_DAYS = Layout("protected_days", _DAY_KEY_SCHEMA)


def apply_corrections(
    warehouse: Warehouse,
    batches: DataFrame,
    run_time: datetime,
    restatements: DataFrame | None = None,
) -> DataFrame:
    """Reload bronze, recompute the affected daily summaries, apply restatements on top, and update gold.

    A day is affected if a batch deletes or adds any of its bars. Days left with no bars are deleted from silver and
    gold. Summarised days in the purged range are not recomputed, since only silver still reflects all their bars.

    Returns the upserted or deleted days, each with its ``source``: 'reloaded' or 'restated'.
    After a failure, retry with the same input.
    """
    bronze = warehouse.open(BRONZE)
    pending_table = warehouse.open(PENDING_DAYS)
    reload_ranges = loading.validate_reloads(warehouse, batches)
    affected_partitions = loading.get_affected_partitions(bronze, reload_ranges.ranges)
    # Record the affected days first: they cannot be identified once their bars are deleted.
    pending_table.append(
        _get_affected_days(reload_ranges, bronze.read(affected_partitions))
    )
    loading.overwrite_reload_ranges(
        bronze, reload_ranges, affected_partitions, run_time
    )

    summaries, days = summarise_days(
        bronze, _exclude_protected_days(warehouse, pending_table.read().distinct())
    )
    changed_days = days.facts.withColumn("source", F.lit("reloaded"))
    if restatements is not None:
        restated = materialize(validate_restatements(warehouse, restatements))
        summaries = union_all(
            [summaries.join(restated, DAY_KEY, "left_anti"), restated]
        )
        changed_days = changed_days.join(restated, DAY_KEY, "left_anti").union(
            restated.select(*DAY_KEY, F.lit("restated"))
        )
    warehouse.open(SILVER).upsert(summaries, also_delete=days.facts)
    gold.update(warehouse, changed_days)
    with pending_table.change() as change:
        change.clear(pending_table.partitions())
    return changed_days


def _get_affected_days(
    reload_ranges: ReloadRanges, existing_bars: DataFrame
) -> DataFrame:
    return days_with_bars(
        reload_ranges.claimed(existing_bars.select("series", "ts")).union(
            reload_ranges.batches.select("series", "ts")
        )
    )


def _exclude_protected_days(warehouse: Warehouse, days: DataFrame) -> DataFrame:
    silver = warehouse.open(SILVER)
    purged_through = warehouse.purged_through()
    if purged_through is None:
        return days
    purged_days, partitions = silver.locate(
        days.filter(F.col("trade_date") <= F.lit(purged_through)), DAY_KEY, unique=True
    )
    protected_days = materialize(
        purged_days.join(
            silver.read(partitions).filter(silver.span(purged_days)).select(*DAY_KEY),
            "left_semi",
        )
    )
    warehouse.open(PROTECTED_DAYS).set_aside(protected_days)
    return days.join(protected_days, DAY_KEY, "left_anti")
