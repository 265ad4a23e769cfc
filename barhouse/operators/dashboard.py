"""Compute the price dashboard's KPIs, chart data and tables for each series from the gold layer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barhouse.functions.labels import (
    format_thousands,
    format_currency,
    format_percent,
    format_decimal,
)
from barhouse.operators.frames import top_n_per_group
from barhouse.operators.metrics import daily_window, newest_rows
from barhouse.schemas import DAY_KEY

AUDIT_DAYS = 5
SNAPSHOT_DAYS = 10

# Display text: the placeholder for a missing trend and the suffix for the day count.
NO_TREND_LABEL = "Calculating..."
DAYS_SUFFIX = " Days"

_METRICS = ["avg_price", "rolling_7d_avg", "daily_volatility_pct"]
_CHANGES = {"price_change": "avg_price", "volatility_change": "daily_volatility_pct"}


def with_daily_changes(gold: DataFrame) -> DataFrame:
    """Return each gold row with its ``position`` (1 is the latest) and its changes from the previous row.

    Changes default to 0 only on a series' earliest row. Elsewhere, a null in either row gives a null change.
    """
    window = daily_window()
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_number = F.row_number().over(window)
    changes = [
        F.when(row_number == 1, 0.0)
        .otherwise(F.col(metric) - F.lag(metric).over(window))
        .alias(name)
        for name, metric in _CHANGES.items()
    ]
    position = (F.count("*").over(full_window) - row_number + 1).cast("int")
    return gold.select(*DAY_KEY, position.alias("position"), *_METRICS, *changes)


def kpi_snapshot(gold: DataFrame, all_days: DataFrame | None = None) -> DataFrame:
    """Return the KPIs for each series' latest day. The current price is that day's mean.

    Only two rows per series are needed. If ``gold`` is a partial history, pass ``all_days`` for the day count.
    """
    day_counts = (
        (gold if all_days is None else all_days)
        .groupBy("series")
        .agg(F.count("*").alias("total_days"))
    )
    latest_df = with_daily_changes(newest_rows(gold, 2)).filter("position = 1")
    return latest_df.join(day_counts, "series").selectExpr(
        *DAY_KEY,
        "avg_price AS current_price",
        "price_change",
        "rolling_7d_avg",
        "daily_volatility_pct",
        "volatility_change",
        "total_days",
    )


def kpi_labels(kpis: DataFrame) -> DataFrame:
    """Format the KPIs for display."""
    return kpis.select(
        "series",
        format_currency("current_price").alias("price_label"),
        format_thousands("price_change").alias("price_change_label"),
        F.coalesce(format_currency("rolling_7d_avg"), F.lit(NO_TREND_LABEL)).alias(
            "trend_label"
        ),
        format_percent("daily_volatility_pct").alias("volatility_label"),
        format_percent("volatility_change").alias("volatility_change_label"),
        F.concat(F.col("total_days").cast("string"), F.lit(DAYS_SUFFIX)).alias(
            "days_label"
        ),
    )


def chart_series(gold: DataFrame) -> DataFrame:
    """Unpivot the three chart metrics to long format, dropping nulls only for the trend line."""
    long_df = gold.unpivot(DAY_KEY, _METRICS, "metric", "value")
    filtered_df = long_df.filter("metric != 'rolling_7d_avg' OR value IS NOT NULL")
    return filtered_df.select("series", "metric", "trade_date", "value")


def get_latest_days(gold: DataFrame, days: int = AUDIT_DAYS) -> DataFrame:
    """Return the mean price for each series' latest days; ``position`` 1 is the most recent."""
    return newest_rows(gold, days).select(*DAY_KEY, "position", "avg_price")


def oldest_days(gold: DataFrame, days: int = SNAPSHOT_DAYS) -> DataFrame:
    """Return the price and trend for each series' earliest days; ``position`` 1 is the most recent of them."""
    position = F.row_number().over(
        Window.partitionBy("series").orderBy(F.desc("trade_date"))
    )
    earliest_df = top_n_per_group(gold, days, ["series"], "trade_date")
    return earliest_df.select(
        *DAY_KEY, position.alias("position"), "avg_price", "rolling_7d_avg"
    )


def snapshot_labels(snapshot: DataFrame) -> DataFrame:
    """Format the output of ``oldest_days`` for display."""
    return snapshot.select(
        *DAY_KEY,
        "position",
        format_decimal("avg_price").alias("price_label"),
        format_decimal("rolling_7d_avg").alias("trend_label"),
    )
