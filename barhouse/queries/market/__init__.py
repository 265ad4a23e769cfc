"""Analytics across all series."""

from pyspark.sql import DataFrame, SparkSession

from barhouse.models import factor
from barhouse.operators import comovement, market, neighbours
from barhouse.queries.snapshot import Snapshot


def daily_top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five gainers and losers for each day."""
    return market.top_movers(_read_daily_returns(spark, folder))


def market_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an equal-weighted index of all series, with advance and decline counts."""
    return market.market_index(_read_daily_returns(spark, folder))


def market_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each series' beta relative to the market."""
    return market.market_beta(_read_daily_returns(spark, folder))


def market_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each series' loading on the dominant common factor of daily returns."""
    return factor.market_factor(_read_daily_returns(spark, folder))


def correlated_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of series with highly correlated daily returns."""
    return comovement.correlated_pairs(_read_daily_returns(spark, folder))


def comovement_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group series into connected components, using highly correlated pairs as edges."""
    series = Snapshot(spark, folder)["silver_days"].select("series").distinct()
    return comovement.comovement_groups(series, _read_daily_returns(spark, folder))


def similar_series(spark: SparkSession, folder: str) -> DataFrame:
    """Find each series' five nearest neighbours by similarity of daily returns."""
    return neighbours.similar_series(_read_daily_returns(spark, folder))


def _read_daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    return market.daily_returns(Snapshot(spark, folder)["silver_days"])
