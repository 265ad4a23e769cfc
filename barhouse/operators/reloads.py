"""Reloads: a batch overwrites the stored bars of its series between its first and last timestamp.

Both bounds are inclusive, and a stored bar in the range is deleted even if the batch has no
replacement for it. This makes loads idempotent. Bars with a null timestamp never match a range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barhouse.functions.times import floor_div, epoch_micros
from barhouse.operators.frames import union_all
from barhouse.operators.lookup import Lookup
from barhouse.operators.ordering import order_by_time
from barhouse.schemas import MEASURES
from barhouse.scratch import materialize


def time_bounds(batch: DataFrame, keys: Sequence[str] = ("series",)) -> DataFrame:
    """Return the time range and row count for each key, ignoring rows with a null timestamp."""
    return (
        batch.filter("ts IS NOT NULL")
        .groupBy(*keys)
        .agg(
            F.min("ts").alias("range_start"),
            F.max("ts").alias("range_end"),
            F.count("*").alias("batch_rows"),
        )
    )


def get_covered_days(ranges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the distinct dates per key that overlap at least one range."""
    date_ranges = ranges.selectExpr(
        *keys, "date(range_start) AS first_day", "date(range_end) AS last_day"
    ).distinct()
    return date_ranges.selectExpr(
        *keys, "explode(sequence(first_day, last_day)) AS trade_date"
    ).distinct()


def in_range() -> Column:
    """Return the join condition that a bar's timestamp falls within a range."""
    return F.expr("ts BETWEEN range_start AND range_end")


class ReloadRanges:
    """The time ranges per series that a backlog of batches overwrites.

    Joining on series alone would pair each bar with every range of its series, so this uses a binned
    range join. Each series is divided into bins (``cell``) of half its mean range length, and ranges
    are split at bin boundaries. Regardless of range length, this averages at most four segments per
    range, and a bar is compared only with the segments in its own bin. A segment covering a whole
    bin supersedes those of all earlier batches in that bin.
    """

    def __init__(self, batches: DataFrame):
        self.batches = batches.filter("ts IS NOT NULL")
        self.ranges = materialize(time_bounds(batches, ["batch_id", "series"]))
        epoch_ranges = self.ranges.select(
            "batch_id",
            "series",
            epoch_micros("range_start").alias("start"),
            epoch_micros("range_end").alias("end"),
        )
        self._widths = Lookup(
            epoch_ranges.groupBy("series").agg(
                F.expr("ceil(avg(end - start + 1) / 2) AS width")
            )
        )
        bin_ids = F.sequence(
            *(floor_div(F.col(bound), F.col("width")) for bound in ("start", "end"))
        )
        segments = (
            self._widths.join(epoch_ranges)
            .withColumn("cell", F.explode(bin_ids))
            .groupBy(
                "series",
                "cell",
                F.expr("greatest(start - cell * width, 0) AS claim_start"),
                F.expr("least(end - cell * width, width - 1) AS claim_end"),
            )
            .agg(F.max("batch_id").alias("claimed_by"), F.max("width").alias("width"))
        )
        full_bin_batch_id = F.expr(
            "if(claim_end - claim_start + 1 = width, claimed_by, NULL)"
        )
        is_superseded = F.col("claimed_by") < F.max(full_bin_batch_id).over(
            Window.partitionBy("series", "cell")
        )
        active_segments = (
            segments.withColumn("void", is_superseded)
            .filter("void IS NOT TRUE")
            .drop("void", "width")
        )
        self._claims = Lookup(active_segments, ["series", "cell"])
        self.fits_in_memory = self._claims.fits_in_memory

    def claimed(self, stored: DataFrame) -> DataFrame:
        """Return the stored bars that fall within any batch's range."""
        return self._join(stored, "left_semi")

    def unclaimed(self, stored: DataFrame) -> DataFrame:
        """Return the stored bars that fall outside every batch's range."""
        return self._join(stored, "left_anti")

    def surviving_rows(self) -> DataFrame:
        """Return the batch rows not overwritten by a later batch, as if the batches were applied sequentially."""
        return self._join(
            self.batches, "left_anti", F.expr("batch_id < claimed_by")
        ).drop("batch_id")

    def _join(
        self, bars: DataFrame, how: str, extra_condition: Column | None = None
    ) -> DataFrame:
        ts_micros = F.col("time")
        bin_width = F.col("width")
        binned = self._widths.join(bars, "left").withColumn("time", epoch_micros("ts"))
        binned = binned.withColumns(
            {
                "cell": floor_div(ts_micros, bin_width),
                "offset": F.pmod(ts_micros, bin_width),
            }
        )
        in_segment = F.expr("offset BETWEEN claim_start AND claim_end")
        return self._claims.join(
            binned,
            how,
            in_segment if extra_condition is None else in_segment & extra_condition,
        ).select(*bars.columns)


def preview_reloads(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """Report what each batch would delete, add and change per series if applied in isolation."""
    reload_ranges = ReloadRanges(batches)
    stored_variants = materialize(
        _distinct_measures(reload_ranges.claimed(stored), "series")
    )
    stored_counts = stored_variants.groupBy("series", "ts").agg(
        F.sum("copies").alias("stored_bars"), F.count("*").alias("stored_variants")
    )
    batch_counts = (
        _distinct_measures(batches, "batch_id", "series")
        .join(
            stored_variants.withColumnRenamed("copies", "stored_copies"),
            ["series", "ts", "variant"],
            "left",
        )
        .groupBy("batch_id", "series", "ts")
        .agg(
            F.sum("copies").alias("rows"),
            F.count("*").alias("variants"),
            F.count("stored_copies").alias("shared"),
        )
        .join(stored_counts, ["series", "ts"], "left")
    )
    batch_stats = batch_counts.groupBy("batch_id", "series").agg(
        F.min("ts").alias("range_start"),
        F.max("ts").alias("range_end"),
        F.sum("rows").alias("batch_rows"),
        F.count("stored_bars").alias("kept_times"),
        F.expr("count_if(stored_bars IS NULL) AS added_times"),
        F.expr("count_if(2 * shared < variants + stored_variants) AS changed_times"),
    )
    deleted_counts = _count_bars_in_ranges(reload_ranges.ranges, stored_counts)
    return batch_stats.join(deleted_counts, ["batch_id", "series"]).selectExpr(
        "batch_id",
        "series",
        "range_start",
        "range_end",
        "batch_rows",
        "deleted_rows",
        "added_times",
        "deleted_times - kept_times AS lost_times",
        "changed_times",
    )


def _distinct_measures(bars: DataFrame, *keys: str) -> DataFrame:
    """Count rows per distinct set of measures at each timestamp. Using a struct makes comparisons null-safe."""
    variant = F.struct(*MEASURES).alias("variant")
    return (
        bars.filter("ts IS NOT NULL")
        .groupBy(*keys, "ts", variant)
        .agg(F.count("*").alias("copies"))
    )


def _count_bars_in_ranges(ranges: DataFrame, stored_counts: DataFrame) -> DataFrame:
    """Count the stored bars and timestamps in each range as the difference of running totals at its endpoints.

    Each range adds only two rows, rather than one per bar it covers, even when ranges overlap.
    """
    endpoints = ranges.selectExpr(
        "batch_id", "series", "stack(2, range_start, -1, range_end, 1) AS (ts, side)"
    )
    timeline = union_all(
        [
            endpoints,
            stored_counts.selectExpr("series", "ts", "0 AS side", "stored_bars"),
        ]
    )
    amounts = {
        "bars": F.expr("coalesce(stored_bars, 0)"),
        "times": F.expr("bigint(side = 0)"),
    }
    return (
        order_by_time(timeline, "side", "batch_id")
        .running_totals(timeline, amounts)
        .filter("side != 0")
        .groupBy("batch_id", "series")
        .agg(
            F.expr("sum(side * bars) AS deleted_rows"),
            F.expr("sum(side * times) AS deleted_times"),
        )
    )
