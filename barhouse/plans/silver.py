"""Jobs that write to the silver table.

Bronze is purged, so silver is the only durable history. It is always updated incrementally, never rebuilt.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.operators import summaries
from barhouse.operators.lookup import Lookup
from barhouse.plans.bronze import day_index
from barhouse.schemas import DAY_KEY, RESTATEMENT
from barhouse.scratch import materialize
from barhouse.sources.layout import Layout
from barhouse.sources.tables import Table
from barhouse.sources.warehouse import BRONZE, SILVER, Warehouse

UNDATED_RESTATEMENTS = Layout("undated_restatements", RESTATEMENT)


def compute_totals_for_days(bars: DataFrame, day_lookup: Lookup) -> DataFrame:
    """Compute daily totals for the given (series, day) keys. ``bars`` must include every bar for those keys.

    Raw bars are never shuffled: if the keys are too large to broadcast, the semi join runs after the
    aggregation instead of before it.
    """
    if day_lookup.fits_in_memory:
        return summaries.day_totals(
            day_lookup.join(summaries.with_trade_date(bars), "left_semi")
        )
    return summaries.day_totals(bars).join(day_lookup.facts, DAY_KEY, "left_semi")


def summarise_days(bronze: Table, day_keys: DataFrame) -> tuple[DataFrame, Lookup]:
    """Return daily totals and a lookup for the given (series, day) keys, reading only bars in their date range."""
    day_lookup, partitions = bronze.locate(day_keys, DAY_KEY, "trade_date")
    return (
        compute_totals_for_days(
            bronze.read(partitions).filter(bronze.span(day_lookup)), day_lookup
        ),
        day_lookup,
    )


def summarise_new_days(
    warehouse: Warehouse,
    blocked_series: DataFrame | None = None,
    index: DataFrame | None = None,
) -> DataFrame:
    """Summarise days after each series' high-water mark, excluding ``blocked_series``, and return their keys.

    Each day is summarised only once, from the bars available at the time. See ``summarise_updated_days``.
    The bronze ``day_index`` identifies the new days and limits the scan to the files that contain them.
    """
    day_files = (day_index(warehouse) if index is None else index).select(
        *DAY_KEY, "file"
    )
    if blocked_series is not None:
        day_files = day_files.join(blocked_series, "series", "left_anti")
    new_days = Lookup(
        summaries.filter_after_high_water_mark(
            day_files, warehouse.open(SILVER).read()
        ),
        DAY_KEY,
        files=F.collect_set("file"),
    )
    if new_days.count:
        # Days after the high-water mark cannot already exist in silver, so an append is enough.
        warehouse.open(SILVER).append(
            compute_totals_for_days(
                warehouse.open(BRONZE).read_files(new_days.figures["files"]), new_days
            )
        )
    return new_days.facts.select(*DAY_KEY).distinct()


def summarise_updated_days(
    warehouse: Warehouse, since: datetime, purged_through: date
) -> DataFrame:
    """Recompute summaries for days that received bars at or after ``since``, and return their keys.

    Existing summaries dated on or before ``purged_through`` are skipped, since bronze no longer has all their bars.
    The warehouse's recorded purge date is used instead if it is later.
    """
    purged_through = max(purged_through, warehouse.purged_through() or purged_through)
    updated_days = summaries.get_updated_days(warehouse.open(BRONZE).read(), since)
    return _upsert_summaries(
        warehouse,
        summaries.exclude_purged_days(
            updated_days, warehouse.open(SILVER).read(), purged_through
        ),
    )


def summarise_skipped_days(warehouse: Warehouse) -> DataFrame:
    """Backfill days skipped by the high-water mark and return their keys. Existing summaries are unchanged."""
    day_keys = (
        day_index(warehouse)
        .filter("trade_date IS NOT NULL")
        .select(*DAY_KEY)
        .distinct()
    )
    return _upsert_summaries(
        warehouse, summaries.skipped_days(day_keys, warehouse.open(SILVER).read())
    )


def _upsert_summaries(warehouse: Warehouse, day_keys: DataFrame) -> DataFrame:
    daily_totals, day_lookup = summarise_days(warehouse.open(BRONZE), day_keys)
    if day_lookup.count:
        warehouse.open(SILVER).upsert(daily_totals)
    return day_lookup.facts


def validate_restatements(warehouse: Warehouse, restatements: DataFrame) -> DataFrame:
    """Quarantine restatements with a null date and return the latest revision of each day."""
    warehouse.open(UNDATED_RESTATEMENTS).set_aside(
        restatements.filter("trade_date IS NULL")
    )
    return summaries.latest_revisions(restatements)


def restate_days(warehouse: Warehouse, restatements: DataFrame) -> DataFrame:
    """Upsert each day's latest revision into silver. Return the affected keys and the ``action`` taken for each."""
    silver = warehouse.open(SILVER)
    latest_revisions, partitions = silver.locate(
        validate_restatements(warehouse, restatements), DAY_KEY
    )
    existing_days = (
        silver.read(partitions)
        .filter(silver.span(latest_revisions))
        .select(*DAY_KEY, F.lit("updated").alias("action"))
    )
    changes = materialize(
        latest_revisions.facts.join(existing_days, DAY_KEY, "left").fillna(
            "inserted", "action"
        )
    )
    silver.upsert(changes.drop("action"))
    return changes.select(*DAY_KEY, "action")
