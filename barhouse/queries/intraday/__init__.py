"""Analytics on intraday bars."""

from pyspark.sql import DataFrame, SparkSession

from barhouse.operators import intraday, sketches
from barhouse.queries.snapshot import Snapshot
from barhouse.sources.warehouse import Warehouse


def ohlcv_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Resample bars into five-minute, hourly and daily OHLCV candles."""
    return intraday.candles(Snapshot(spark, folder)["bronze_bars"])


def daily_weighted_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each day's volume-weighted (VWAP), time-weighted (TWAP) and unweighted average price."""
    return intraday.weighted_prices(Snapshot(spark, folder)["bronze_bars"])


def trailing_24h_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the trailing 24-hour high, low and volume at each bar timestamp."""
    return intraday.trailing_stats(Snapshot(spark, folder)["bronze_bars"])


def realized_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily realized volatility from five-minute returns."""
    return intraday.realized_volatility(Snapshot(spark, folder)["bronze_bars"])


def chart_downsample(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample each series to at most 200 chart buckets, preserving peaks and troughs."""
    return intraday.downsample(Snapshot(spark, folder)["bronze_bars"])


def exponential_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fast and slow exponential moving averages over each series' full bar history."""
    return intraday.exponential_averages(Snapshot(spark, folder)["bronze_bars"])


def approx_close_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate lower, median and upper close price quantiles per series, by month and overall."""
    return sketches.close_quantiles(Snapshot(spark, folder)["bronze_bars"])
