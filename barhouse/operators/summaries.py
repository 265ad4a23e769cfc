"""Silver layer transformations: daily summaries per series and their incremental maintenance.

A daily summary holds the maximum high, minimum low, unweighted mean close and total volume. Each
aggregate ignores nulls. Bars are not deduplicated, and bars with a null timestamp are excluded.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barhouse.functions.prices import exact_mean
from barhouse.functions.times import timestamp_literal
from barhouse.operators.ordering import cumulative_window
from barhouse.schemas import DAY_KEY, DAY_SUMMARY

# The high-water mark of a series that has no summary yet.
DEFAULT_HIGH_WATER_MARK = date(1900, 1, 1)

MEAN_TOLERANCE = 1e-9


def with_trade_date(bars: DataFrame) -> DataFrame:
    """Drop bars with a null timestamp and add a ``trade_date`` column."""
    return bars.filter("ts IS NOT NULL").withColumn("trade_date", F.to_date("ts"))


def summary_aggregates() -> list[Column]:
    return [
        F.max("high").alias("daily_high"),
        F.min("low").alias("daily_low"),
        exact_mean("close").alias("avg_price"),
        F.sum("volume").alias("total_volume"),
        F.count("*").alias("bars"),
    ]


def daily_summary(bars: DataFrame) -> DataFrame:
    """Aggregate bars into one summary per series and day, including the bar count."""
    return with_trade_date(bars).groupBy(*DAY_KEY).agg(*summary_aggregates())


def day_totals(bars: DataFrame, *extra_keys: Column) -> DataFrame:
    """Compute daily summaries as partial aggregates that ``merge_totals`` can combine."""
    close_aggs = [F.sum("close").alias("close_sum"), F.count("close").alias("closes")]
    return (
        with_trade_date(bars)
        .groupBy(*DAY_KEY, *extra_keys)
        .agg(*summary_aggregates(), *close_aggs)
    )


def merge_totals(partial_totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge partial aggregates over disjoint sets of bars into exact daily totals, plus any ``extra_aggs``."""
    return partial_totals.groupBy(*DAY_KEY).agg(
        F.max("daily_high").alias("daily_high"),
        F.min("daily_low").alias("daily_low"),
        F.expr("try_divide(double(sum(close_sum)), sum(closes)) AS avg_price"),
        *(
            F.sum(name).alias(name)
            for name in ("total_volume", "bars", "close_sum", "closes")
        ),
        *extra_aggs,
    )


def days_with_bars(bars: DataFrame) -> DataFrame:
    return with_trade_date(bars).select(*DAY_KEY).distinct()


def high_water_marks(silver: DataFrame) -> DataFrame:
    """Return the latest summarised date for each series."""
    return silver.groupBy("series").agg(F.max("trade_date").alias("mark"))


def filter_after_high_water_mark(days: DataFrame, silver: DataFrame) -> DataFrame:
    """Keep days strictly after their series' high-water mark. The rest are dropped, even if missing from silver."""
    with_marks = days.join(high_water_marks(silver), "series", "left")
    return with_marks.filter(
        F.col("trade_date") > F.coalesce("mark", F.lit(DEFAULT_HIGH_WATER_MARK))
    ).drop("mark")


def get_updated_days(bars: DataFrame, since: datetime) -> DataFrame:
    """Return the days with a bar loaded at or after ``since``."""
    return days_with_bars(bars.filter(F.col("loaded_at") >= timestamp_literal(since)))


def exclude_purged_days(
    days: DataFrame, silver: DataFrame, purged_through: date
) -> DataFrame:
    """Exclude summarised days affected by the retention purge, since recomputing them would give partial results."""
    return days.join(
        silver.filter(F.col("trade_date") <= F.lit(purged_through)),
        DAY_KEY,
        "left_anti",
    )


def latest_revisions(restatements: DataFrame) -> DataFrame:
    """Return the restatement with the highest ``revision_id`` per series and day, ignoring null dates."""
    latest_values = [
        F.max_by(name, "revision_id").alias(name)
        for name in DAY_SUMMARY
        if name not in DAY_KEY
    ]
    return (
        restatements.filter("trade_date IS NOT NULL")
        .groupBy(*DAY_KEY)
        .agg(*latest_values)
    )


def backlog(bars: DataFrame, silver: DataFrame) -> DataFrame:
    """Count each series' days and bars pending for the next run or permanently skipped by its high-water mark."""
    daily_counts = bars.groupBy("series", F.to_date("ts").alias("trade_date")).agg(
        F.count("*").alias("bars")
    )
    days = daily_counts.join(
        silver.selectExpr(*DAY_KEY, "trade_date AS stored_date"), DAY_KEY, "full"
    )
    high_water_mark = F.coalesce(
        F.max("stored_date").over(Window.partitionBy("series")),
        F.lit(DEFAULT_HIGH_WATER_MARK),
    )
    pending_bars = F.expr("if(trade_date > mark, bars, NULL)")
    skipped_bars = F.expr("if(trade_date <= mark AND stored_date IS NULL, bars, NULL)")
    return (
        days.withColumn("mark", high_water_mark)
        .groupBy("series", "mark")
        .agg(
            F.sum(pending_bars).alias("pending_bars"),
            F.count(pending_bars).alias("pending_days"),
            F.sum(skipped_bars).alias("skipped_bars"),
            F.count(skipped_bars).alias("skipped_days"),
            F.expr("sum(if(trade_date IS NULL, bars, NULL)) AS undated_bars"),
        )
        .fillna(0)
    )


def skipped_days(days: DataFrame, silver: DataFrame) -> DataFrame:
    """Return days missing from silver at or before their series' high-water mark. Incremental runs never add them."""
    missing_days = days.join(silver, DAY_KEY, "left_anti").join(
        high_water_marks(silver), "series", "left"
    )
    return missing_days.filter(
        F.col("trade_date") <= F.coalesce("mark", F.lit(DEFAULT_HIGH_WATER_MARK))
    ).drop("mark")


def reconcile(bars: DataFrame, silver: DataFrame, purged_through: date) -> DataFrame:
    """Compare stored summaries with those recomputed from bars, for days after ``purged_through``."""
    is_unpurged = F.col("trade_date") > F.lit(purged_through)
    return _compare(silver.filter(is_unpurged), daily_summary(bars).filter(is_unpurged))


def find_purge_losses(
    bars: DataFrame, silver: DataFrame, cutoff: datetime
) -> DataFrame:
    """Find days that would lose bars in a purge while their silver summary is missing or mismatched.

    After the purge, these summaries can no longer be recomputed from complete data.
    """
    expiring_count = F.count_if(F.col("ts") < timestamp_literal(cutoff)).alias(
        "expiring_bars"
    )
    in_purge_range = F.col("trade_date") <= F.lit(cutoff.date())
    recomputed = (
        with_trade_date(bars)
        .filter(in_purge_range)
        .groupBy(*DAY_KEY)
        .agg(*summary_aggregates(), expiring_count)
    )
    return (
        _compare(silver.filter(in_purge_range), recomputed, "expiring_bars")
        .filter("expiring_bars > 0 AND status != 'match'")
        .select(*DAY_KEY, "status", "bars", "expiring_bars", "stored_avg", "bronze_avg")
    )


def _compare(silver: DataFrame, recomputed: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each day's reconciliation ``status``, metrics from both sides and ``extra_cols`` from ``recomputed``."""
    summary = F.struct(*(name for name in DAY_SUMMARY if name not in DAY_KEY))
    stored = silver.select(*DAY_KEY, summary.alias("stored"))
    fresh = recomputed.select(*DAY_KEY, summary.alias("fresh"), "bars", *extra_cols)
    exact_match_sql = " AND ".join(
        f"stored.{name} <=> fresh.{name}"
        for name in ("daily_high", "daily_low", "total_volume")
    )
    old_avg = F.col("stored.avg_price")
    new_avg = F.col("fresh.avg_price")
    avg_matches = old_avg.eqNullSafe(new_avg) | (
        F.abs(old_avg - new_avg)
        <= MEAN_TOLERANCE * F.greatest(F.abs(old_avg), F.abs(new_avg))
    )
    status = (
        F.when(F.isnull("stored"), "not_in_silver")
        .when(F.isnull("fresh"), "not_in_bronze")
        .when(F.expr(exact_match_sql) & avg_matches, "match")
        .otherwise("differs")
    )
    return stored.join(fresh, DAY_KEY, "full").select(
        *DAY_KEY,
        status.alias("status"),
        F.coalesce("bars", F.lit(0)).alias("bars"),
        old_avg.alias("stored_avg"),
        new_avg.alias("bronze_avg"),
        F.col("stored.total_volume").alias("stored_volume"),
        F.col("fresh.total_volume").alias("bronze_volume"),
        *extra_cols,
    )


def summary_versions(bars: DataFrame) -> DataFrame:
    """Return the version history of each daily summary, with one cumulative version per load date."""
    totals_by_load_date = day_totals(bars, F.to_date("loaded_at").alias("known_from"))
    version_window = Window.partitionBy(*DAY_KEY).orderBy("known_from")
    running_window = cumulative_window(version_window)
    return totals_by_load_date.select(
        *DAY_KEY,
        F.row_number().over(version_window).alias("version"),
        "known_from",
        F.lead("known_from").over(version_window).alias("known_until"),
        F.sum("bars").over(running_window).alias("bars"),
        F.max("daily_high").over(running_window).alias("daily_high"),
        F.min("daily_low").over(running_window).alias("daily_low"),
        F.try_divide(
            F.sum("close_sum").over(running_window).cast("double"),
            F.sum("closes").over(running_window),
        ).alias("avg_price"),
        F.sum("total_volume").over(running_window).alias("total_volume"),
    )


def replay_nightly_runs(bars: DataFrame) -> DataFrame:
    """Simulate one incremental run per load date, returning the resulting silver rows and missed bar counts.

    The runs need not be executed. After any run, a series' high-water mark is the latest day seen so far,
    so a day is written by the first run that sees it, provided that no earlier run saw a later day.
    """
    summaries_by_run = (
        with_trade_date(bars)
        .filter(F.col("trade_date") > F.lit(DEFAULT_HIGH_WATER_MARK))
        .groupBy(*DAY_KEY, F.to_date("loaded_at").alias("run_date"))
        .agg(*summary_aggregates())
    )
    first_seen = summaries_by_run.groupBy(*DAY_KEY).agg(
        *(
            F.min_by(name, "run_date").alias(name)
            for name in DAY_SUMMARY
            if name not in DAY_KEY
        ),
        F.min("run_date").alias("run_date"),
        F.min_by("bars", "run_date").alias("bars_seen"),
        (F.sum("bars") - F.min_by("bars", "run_date")).alias("bars_missed"),
    )
    run_window = Window.partitionBy("series").orderBy(F.unix_date("run_date"))
    prior_runs_window = run_window.rangeBetween(Window.unboundedPreceding, -1)
    with_marks = first_seen.withColumn(
        "mark", F.max("trade_date").over(prior_runs_window)
    )
    return with_marks.filter("mark IS NULL OR trade_date > mark").drop("mark")
