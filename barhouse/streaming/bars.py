"""Streaming jobs for incoming price bars."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barhouse.concurrency import run_concurrently
from barhouse.functions.times import DAY, HOUR, epoch_micros, time_bucket, utc_now
from barhouse.operators.frames import union_all
from barhouse.operators.lookup import Lookup
from barhouse.operators.summaries import day_totals, merge_totals, summary_aggregates
from barhouse.plans import gold
from barhouse.plans.corrections import apply_corrections
from barhouse.schemas import COUNTED_DAY, DAY_KEY, TIME
from barhouse.sources.layout import Layout
from barhouse.sources.tables import Table
from barhouse.sources.warehouse import BRONZE, SILVER, Warehouse
from barhouse.streaming.arrivals import Progress, for_each_batch

CLOSED_DAYS = Layout("closed_days", COUNTED_DAY)
BLOCKED_SERIES = Layout("blocked_series", {"series": "string", "blocked_since": TIME})


def start_daily_summary(
    bars: DataFrame, warehouse: Warehouse, progress: Progress, grace: int = HOUR
) -> StreamingQuery:
    """Append each day's summary to ``closed_days`` once, ``grace`` microseconds after the day ends.

    Late bars are identified by their ``loaded_at`` rather than the watermark, so the result does
    not depend on micro-batch boundaries. Future-dated bars (``ts > loaded_at``) are also dropped,
    because they would advance the watermark and close daily windows early.
    """
    deadline = (time_bucket("ts", DAY) + 1) * DAY + grace
    daily_summaries = (
        bars.filter(F.expr("ts <= loaded_at") & (epoch_micros("loaded_at") < deadline))
        .withColumn("event_time", F.timestamp_micros(epoch_micros("ts")))
        .withWatermark("event_time", f"{grace} microseconds")
        .groupBy("series", F.window("event_time", "24 hours"))
        .agg(*summary_aggregates())
        .withColumn(
            "trade_date",
            F.expr(f"date_from_unix_date(int(unix_micros(window.start) div {DAY}))"),
        )
        .select(*CLOSED_DAYS.columns)
    )
    return progress.writer(daily_summaries).start(
        warehouse.root.child(CLOSED_DAYS.name).path, "parquet", "append"
    )


def start_layers(
    bars: DataFrame, warehouse: Warehouse, progress: Progress
) -> StreamingQuery:
    """Incrementally update bronze, silver and gold as bars arrive in ``loaded_at`` order.

    A series is added to ``blocked_series`` when its first null close arrives, and from then on its bars are
    written to bronze only. Other bars are merged into the stored daily totals. Earlier bars are never reread,
    so a late bar may arrive even after its day was purged. Imported and restated days are left unchanged.
    """
    warehouse.init_layers()
    return for_each_batch(bars, progress, partial(update_layers, warehouse))


def update_layers(warehouse: Warehouse, bars: DataFrame, arrival_id: int) -> None:
    """Process one micro-batch for ``start_layers``. Each table handles replays independently."""

    def update_silver_and_gold() -> None:
        unblocked_bars = _update_blocked_series(warehouse, bars).join(
            bars, "left_anti", F.expr("loaded_at >= blocked_since")
        )
        gold.update(
            warehouse,
            _merge_idempotently(warehouse.open(SILVER), unblocked_bars, arrival_id),
        )

    run_concurrently(
        warehouse.spark,
        lambda: _append_idempotently(warehouse.open(BRONZE), bars, arrival_id),
        update_silver_and_gold,
    )


def _merge_idempotently(silver: Table, bars: DataFrame, arrival_id: int) -> DataFrame:
    """Merge bars into silver, skipping days that already have this ``arrival_id``. Return the batch's daily totals."""
    batch_totals, partitions = silver.locate(day_totals(bars), DAY_KEY)
    partial_totals = union_all(
        [
            batch_totals.facts,
            batch_totals.join(
                silver.read(partitions).filter(silver.span(batch_totals)), "left_semi"
            ),
        ]
    )
    skip_update = F.bool_or(
        F.isnull("bars") | F.col("arrival_id").eqNullSafe(arrival_id)
    ).alias("settled")
    merged_totals = (
        merge_totals(partial_totals, skip_update).filter("NOT settled").drop("settled")
    )
    silver.upsert(merged_totals.withColumn("arrival_id", F.lit(arrival_id)))
    return batch_totals.facts


def _update_blocked_series(warehouse: Warehouse, bars: DataFrame) -> Lookup:
    """Add series with a null close to ``blocked_series`` and return a lookup of all blocked series."""
    blocked_table = warehouse.open(BLOCKED_SERIES)
    violations = union_all(
        [
            blocked_table.read(),
            bars.filter("close IS NULL").selectExpr(
                "series", "loaded_at AS blocked_since"
            ),
        ]
    )
    blocked_series = Lookup(
        violations.groupBy("series").agg(F.min("blocked_since").alias("blocked_since"))
    )
    blocked_table.replace(blocked_series.facts)
    return blocked_series


def _append_idempotently(bronze: Table, bars: DataFrame, arrival_id: int) -> None:
    """Append bars unless this ``arrival_id`` is already stored. Bars may repeat, so there is no key to deduplicate on.

    Appends are atomic, so one matching row proves the whole batch was written. The ID filter is
    pushed down to the Parquet scan, which reads little more than file statistics.
    """
    existing_bars = bronze.read(bronze.partitions_of(bars))
    if existing_bars.filter(F.col("arrival_id") == arrival_id).count() == 0:
        bronze.append(bars.withColumn("arrival_id", F.lit(arrival_id)))


def start_reloads(
    batches: DataFrame, warehouse: Warehouse, progress: Progress
) -> StreamingQuery:
    """Apply reload batches to all layers with ``apply_corrections``. They must arrive whole and in ``batch_id`` order."""
    return for_each_batch(
        batches,
        progress,
        lambda batch_df, _: apply_corrections(warehouse, batch_df, utc_now()),
    )
