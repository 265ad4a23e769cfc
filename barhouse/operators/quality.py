"""Data quality checks on stored bars: the quality gate for the silver layer, and diagnostic reports."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barhouse.functions.prices import percent
from barhouse.functions.times import HOUR, SECOND, floor_div, epoch_micros, time_bucket
from barhouse.operators.ordering import order_by_time
from barhouse.operators.quantiles import (
    MAX_SORTED_GROUP_ROWS,
    MEDIAN,
    AddQuantiles,
    with_group_quantiles,
)
from barhouse.operators.summaries import with_trade_date
from barhouse.schemas import BAR_FIELDS, DAY_KEY, PRICE_COLUMNS

# Quality gate failure message, formatted with the number of null closes.
NULL_CLOSE_MESSAGE = "QUALITY ALERT: Found %d null prices!"


class QualityError(ValueError):
    """Raised when the bronze layer contains bars with a null closing price."""

    def __init__(self, null_closes: int):
        super().__init__(NULL_CLOSE_MESSAGE % null_closes)
        self.null_closes = null_closes


def null_close_report(bars: DataFrame) -> DataFrame:
    """Build the quality gate report. A series passes only if it has no null closes."""
    return null_close_report_from_counts(
        bars.selectExpr("series", "1 AS bars", "int(close IS NULL) AS null_closes")
    )


def null_close_report_from_counts(counts: DataFrame) -> DataFrame:
    """Build the ``null_close_report`` from partial ``bars`` and ``null_closes`` counts per series."""
    null_count = F.sum("null_closes")
    return counts.groupBy("series").agg(
        F.sum("bars").alias("bars"),
        null_count.alias("null_closes"),
        (null_count == 0).alias("passed"),
        F.when(null_count > 0, F.format_string(NULL_CLOSE_MESSAGE, null_count)).alias(
            "message"
        ),
    )


def require_no_null_closes(report: DataFrame) -> None:
    """Raise ``QualityError`` with the total number of null closes if any series in the report failed."""
    if null_count := report.agg(F.sum("null_closes")).first()[0]:
        raise QualityError(null_count)


def null_profile(bars: DataFrame) -> DataFrame:
    """Count nulls per series and bar column, and report when the first and last were loaded."""
    profile_exprs = []
    for name in BAR_FIELDS:
        null_loaded_at = f"if({name} IS NULL, loaded_at, NULL)"
        profile_exprs.append(
            f"""struct('{name}' AS column_name, count_if({name} IS NULL) AS null_count,
                       min({null_loaded_at}) AS first_loaded_at, max({null_loaded_at}) AS last_loaded_at)"""
        )
    return (
        bars.groupBy("series")
        .agg(
            F.count("*").alias("bars"),
            F.array(*map(F.expr, profile_exprs)).alias("profiles"),
        )
        .select("series", "bars", F.inline("profiles"))
        .withColumn("null_pct", percent(F.col("null_count"), F.col("bars")))
        .select(
            "series",
            "column_name",
            "bars",
            "null_count",
            "null_pct",
            "first_loaded_at",
            "last_loaded_at",
        )
    )


def with_invalid_reason(bars: DataFrame) -> DataFrame:
    """Add ``reason``: the first validation rule the bar fails, or null if it passes them all."""
    reason = (
        F.when(F.isnull("ts"), "null_time")
        .when(F.isnull("close"), "null_close")
        .when(F.least(*PRICE_COLUMNS) <= 0, "price_not_positive")
        .when(F.expr("high < low"), "high_below_low")
        .when(
            F.expr("greatest(open, close) > high OR least(open, close) < low"),
            "outside_range",
        )
        .when(F.expr("volume < 0"), "negative_volume")
    )
    return bars.withColumn("reason", reason)


def delivery_delays(
    bars: DataFrame, largest_sorted: int = MAX_SORTED_GROUP_ROWS
) -> DataFrame:
    """Report ingestion latency (load time minus event time) per series in seconds, with exact quantiles."""
    delays = bars.filter("ts IS NOT NULL AND loaded_at IS NOT NULL").select(
        "series",
        (epoch_micros("loaded_at") - epoch_micros("ts")).alias("delay"),
        F.expr("date(loaded_at) > date(ts) AS is_late"),
    )

    def summarize_delays(df: DataFrame, add_quantiles: AddQuantiles) -> DataFrame:
        with_quantiles = add_quantiles(
            df, "delay", {"median": MEDIAN, "p99": Fraction(99, 100)}
        )
        return with_quantiles.groupBy("series").agg(
            F.count("*").alias("bars"),
            F.count_if(F.col("delay") < 0).alias("ahead_bars"),
            F.count_if("is_late").alias("late_bars"),
            (F.max("median") / SECOND).alias("median_delay"),
            (F.max("p99") / SECOND).alias("p99_delay"),
            (F.max("delay") / SECOND).alias("max_delay"),
        )

    return with_group_quantiles(delays, ["series"], summarize_delays, largest_sorted)


def gaps(bars: DataFrame, longer_than: int = HOUR) -> DataFrame:
    """Find gaps between consecutive bars that exceed ``longer_than`` microseconds.

    Such a gap cannot fit within a time bucket of that width, so each bucket is aggregated to its
    first and last timestamp before sorting.
    """
    buckets = bars.filter("ts IS NOT NULL").groupBy(
        "series", time_bucket("ts", longer_than)
    )
    bucket_bounds = buckets.agg(
        F.min("ts").alias("gap_end"), F.max("ts").alias("last_ts")
    )
    gap_micros = epoch_micros("gap_end") - epoch_micros("gap_start")
    return (
        bucket_bounds.withColumn(
            "gap_start",
            F.lag("last_ts").over(Window.partitionBy("series").orderBy("gap_end")),
        )
        .filter(gap_micros > longer_than)
        .select(
            "series",
            "gap_start",
            "gap_end",
            floor_div(gap_micros, SECOND).alias("gap_seconds"),
        )
    )


def stale_runs(bars: DataFrame, min_times: int = 5) -> DataFrame:
    """Find runs of consecutive timestamps with an unchanged close, a sign of forward filling or a stale feed."""
    closes = bars.filter("ts IS NOT NULL AND close IS NOT NULL")
    ordering = order_by_time(closes)
    runs = ordering.runs(
        ordering.one_per_place(closes, F.max("close").alias("close")),
        "close",
        min_times,
    )
    return runs.selectExpr("series", "run_start", "run_end", "close", "length AS times")


def spikes(bars: DataFrame, largest_sorted: int = MAX_SORTED_GROUP_ROWS) -> DataFrame:
    """Find closes that differ from the daily median by over 10 median absolute deviations and by over 10%."""
    closes = (
        with_trade_date(bars)
        .filter("close IS NOT NULL")
        .select(*DAY_KEY, "ts", "close")
    )

    def find_outliers(df: DataFrame, add_quantiles: AddQuantiles) -> DataFrame:
        with_median = add_quantiles(df, "close", {"median_close": MEDIAN})
        deviations = with_median.withColumn(
            "deviation", F.expr("abs(close - median_close)")
        )
        return (
            add_quantiles(deviations, "deviation", {"median_deviation": MEDIAN})
            .filter(
                "deviation > 10 * median_deviation AND 10 * deviation > abs(median_close)"
            )
            .select("series", "ts", "close", "median_close", "median_deviation")
        )

    return with_group_quantiles(closes, DAY_KEY, find_outliers, largest_sorted)
