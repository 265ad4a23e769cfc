"""Queries for the price dashboard."""

from pyspark.sql import DataFrame, SparkSession

from barhouse.operators import dashboard
from barhouse.operators.frames import top_n_per_group
from barhouse.operators.metrics import TREND_WINDOW_ROWS, gold_metrics, newest_rows
from barhouse.queries.snapshot import Snapshot


def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return each series' latest price, trend and volatility, their changes, and its day count."""
    silver = Snapshot(spark, folder)["silver_days"]
    return dashboard.kpi_snapshot(
        gold_metrics(newest_rows(silver, TREND_WINDOW_ROWS)), all_days=silver
    )


def dashboard_kpi_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Format the KPIs for display."""
    return dashboard.kpi_labels(dashboard_kpis(spark, folder))


def dashboard_chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data points for the price, trend and volatility charts."""
    return dashboard.chart_series(gold_metrics(Snapshot(spark, folder)["silver_days"]))


def dashboard_oldest_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the historical snapshot: price and trend for each series' ten oldest days."""
    # The trend depends only on preceding rows, so later days can be filtered out before the shuffle.
    first_days = top_n_per_group(
        Snapshot(spark, folder)["silver_days"],
        dashboard.SNAPSHOT_DAYS,
        ["series"],
        "trade_date",
    )
    return dashboard.oldest_days(gold_metrics(first_days))


def dashboard_snapshot_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Format the historical snapshot for display."""
    return dashboard.snapshot_labels(dashboard_oldest_days(spark, folder))
