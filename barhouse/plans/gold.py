"""Jobs that build the gold table from silver and publish it."""

from bisect import bisect_right
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.operators import dashboard, metrics
from barhouse.operators.lookup import Lookup
from barhouse.schemas import DAY_KEY
from barhouse.scratch import materialize
from barhouse.sources.layout import Layout
from barhouse.sources.tables import Table
from barhouse.sources.warehouse import GOLD, SILVER, Warehouse

# Enough calendar days to fill the trend window for a series that trades on most days.
CONTEXT_DAYS = 21

GOLD_AUDIT = Layout(
    "gold_audit",
    {
        "series": "string",
        "trade_date": "date",
        "position": "int",
        "avg_price": "double",
    },
)


def refresh(warehouse: Warehouse) -> None:
    """Fully refresh gold from silver, overwriting the partitions that differ. On failure, gold is unchanged."""
    warehouse.open(GOLD).synchronise(
        metrics.gold_metrics(warehouse.open(SILVER).read())
    )


def update(warehouse: Warehouse, changed_days: DataFrame) -> DataFrame:
    """Incrementally update the gold rows affected by inserted, restated or deleted silver days, and return them."""
    silver = warehouse.open(SILVER)
    changes = Lookup(
        metrics.changes_by_series(changed_days),
        unique=True,
        first_day=F.unix_date(F.min("first_change")) - CONTEXT_DAYS,
        last_day=F.unix_date(F.max("last_change")) + CONTEXT_DAYS,
    )
    affected_rows = materialize(
        metrics.affected_metrics(_read_surrounding_days(silver, changes), changes)
    )
    delete_keys = changes.facts.select(
        "series", F.explode("changed").alias("trade_date")
    )
    warehouse.open(GOLD).upsert(affected_rows.drop("restated"), also_delete=delete_keys)
    return affected_rows


def _read_surrounding_days(silver: Table, changes: Lookup) -> DataFrame:
    """Read enough silver rows to fill the trend window before and after each series' changes.

    Dates near the changes are read first. Other dates are scanned only for series with too few rows in that range.
    """
    partitions = sorted(silver.partitions())
    if not changes.count or not partitions:
        return silver.read([])
    partition_starts = [
        (date.fromisoformat(name) - date(1970, 1, 1)).days for name in partitions
    ]
    start_idx, end_idx = (
        bisect_right(partition_starts, changes.figures[bound])
        for bound in ("first_day", "last_day")
    )
    nearby_rows = silver.read(partitions[max(start_idx - 1, 0) : end_idx]).filter(
        silver.span(changes)
    )
    coverage = changes.facts.join(nearby_rows, "series", "left").groupBy("series")
    coverage = coverage.agg(
        F.expr(
            f"count_if(trade_date < first_change) < {metrics.TREND_WINDOW_ROWS - 1} AS lacks_earlier"
        ),
        F.expr(
            f"count_if(trade_date > last_change) < {metrics.TREND_WINDOW_ROWS - 1} AS lacks_later"
        ),
    )
    aggs_by_side = {side: F.bool_or(f"lacks_{side}") for side in ("earlier", "later")}
    incomplete_series = Lookup(
        coverage.filter("lacks_earlier OR lacks_later"), unique=True, **aggs_by_side
    )
    fallback_partitions = {
        "earlier": partitions[:start_idx],
        "later": partitions[max(end_idx - 1, 0) :],
    }
    fallback_rows = silver.read(
        {
            name
            for side in aggs_by_side
            if incomplete_series.figures[side]
            for name in fallback_partitions[side]
        }
    )
    return nearby_rows.union(
        incomplete_series.join(fallback_rows.filter(~silver.span(changes)), "left_semi")
    )


def create_view(warehouse: Warehouse, name: str = "gold") -> None:
    """Register gold as a temporary view over silver, without materialising it."""
    metrics.gold_metrics(warehouse.read(SILVER)).createOrReplaceTempView(name)


def write_audit(warehouse: Warehouse) -> None:
    """Write the latest gold rows for each series to the ``gold_audit`` table."""
    warehouse.open(GOLD_AUDIT).replace(
        dashboard.get_latest_days(warehouse.open(GOLD).read())
    )


def export_history(gold: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Export the history to a new folder. In filename order, rows are sorted by series, then date descending."""
    sorted_df = dashboard.with_daily_changes(
        gold.repartitionByRange("series")
    ).sortWithinPartitions("series", F.desc("trade_date"))
    sorted_df.write.option("header", True).save(path, file_format)
