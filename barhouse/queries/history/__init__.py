"""Analytics on each series' daily history."""

from pyspark.sql import DataFrame, SparkSession

from barhouse.operators import history
from barhouse.queries.snapshot import Snapshot


def calendar_filled_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled daily prices with a moving average over seven calendar days."""
    return history.calendar_trend(Snapshot(spark, folder)["silver_days"])


def period_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly, monthly and yearly price summaries."""
    return history.period_summaries(Snapshot(spark, folder)["silver_days"])


def rolling_return_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily log returns and their annualised standard deviation over a 30-row rolling window."""
    return history.return_volatility(Snapshot(spark, folder)["silver_days"])


def trend_crossovers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the days on which the price crosses its seven-row moving average."""
    return history.trend_crossovers(Snapshot(spark, folder)["silver_days"])


def trend_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest holding each series only while it is above its trend, compared with buy-and-hold."""
    return history.trend_backtest(Snapshot(spark, folder)["silver_days"])


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return each series' maximum drawdown and recovery date."""
    return history.max_drawdown(Snapshot(spark, folder)["silver_days"])
