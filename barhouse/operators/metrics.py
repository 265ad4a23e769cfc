"""Gold layer: trend and volatility metrics for each daily summary.

Daily rows are unique per series and date, so a series has at most one row per calendar day.
Windows over daily rows, unlike those over bars, can therefore be partitioned by series alone.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barhouse.functions.prices import volatility_pct
from barhouse.operators.frames import top_n_per_group
from barhouse.operators.lookup import Lookup
from barhouse.schemas import DAY_METRICS

TREND_WINDOW_ROWS = 7


def daily_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by ascending trade date."""
    return Window.partitionBy("series").orderBy("trade_date")


def trailing_window(num_rows: int) -> WindowSpec:
    """Return a window over the current row and up to ``num_rows - 1`` preceding rows, regardless of date gaps."""
    return daily_window().rowsBetween(1 - num_rows, Window.currentRow)


def rolling_mean(
    column: str = "avg_price", num_rows: int = TREND_WINDOW_ROWS
) -> Column:
    """Average the non-null values in the last ``num_rows`` rows. Partial windows use the rows available."""
    return F.avg(column).over(trailing_window(num_rows))


def with_metrics(silver: DataFrame) -> DataFrame:
    """Add ``rolling_7d_avg`` and ``daily_volatility_pct`` to daily summaries."""
    return silver.withColumns(
        {"rolling_7d_avg": rolling_mean(), "daily_volatility_pct": volatility_pct()}
    )


def gold_metrics(silver: DataFrame) -> DataFrame:
    return with_metrics(silver).select(*DAY_METRICS)


def changes_by_series(changed_days_df: DataFrame) -> DataFrame:
    """Collect each series' ``changed`` dates, along with its ``first_change`` and ``last_change``."""
    return changed_days_df.groupBy("series").agg(
        F.collect_set("trade_date").alias("changed"),
        F.min("trade_date").alias("first_change"),
        F.max("trade_date").alias("last_change"),
    )


def affected_metrics(silver: DataFrame, changes: Lookup) -> DataFrame:
    """Recompute gold rows whose trend window includes or included a changed day; ``restated`` flags the changed days.

    Changes come from ``changes_by_series``. History more than one trend window before a series' first change
    is pruned before the shuffle.
    """
    lookback_window = Window.partitionBy("series").orderBy(
        F.least("trade_date", "first_change").desc()
    )
    return (
        changes.join(silver)
        .withColumn(
            "latest_change",
            F.expr("array_max(filter(changed, day -> day <= trade_date))"),
        )
        .withColumn("depth", F.dense_rank().over(lookback_window))
        .filter(F.col("depth") <= TREND_WINDOW_ROWS)
        .transform(with_metrics)
        .withColumn(
            "frame_start",
            F.lag("trade_date", TREND_WINDOW_ROWS - 1).over(daily_window()),
        )
        .filter("latest_change >= coalesce(frame_start, latest_change)")
        .selectExpr(*DAY_METRICS, "latest_change = trade_date AS restated")
    )


def newest_rows(daily_df: DataFrame, num_rows: int) -> DataFrame:
    """Return the latest ``num_rows`` daily rows per series; ``position`` 1 is the most recent."""
    return top_n_per_group(daily_df, num_rows, ["series"], F.desc("trade_date"))


def current_trends(silver: DataFrame) -> DataFrame:
    """Return each series' rolling mean as of its latest trade date."""
    return (
        newest_rows(silver, TREND_WINDOW_ROWS)
        .groupBy("series")
        .agg(F.avg("avg_price").alias("trend"))
    )
