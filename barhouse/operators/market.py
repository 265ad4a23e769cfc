"""Market-wide analytics computed from the daily returns of all series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barhouse.operators.frames import top_n_per_group
from barhouse.operators.lookup import Lookup
from barhouse.operators.metrics import daily_window
from barhouse.operators.ordering import cumulative_window
from barhouse.schemas import DAY_KEY

# Minimum sample size for a series' return statistics to be meaningful.
MIN_RETURNS = 30


def daily_returns(silver: DataFrame) -> DataFrame:
    """Compute simple returns between consecutive calendar days that both have a positive price."""
    window = daily_window()
    is_consecutive_day = F.datediff("trade_date", F.lag("trade_date").over(window)) == 1
    daily_return = F.when(
        is_consecutive_day, F.col("avg_price") / F.lag("avg_price").over(window) - 1
    )
    return (
        silver.filter("avg_price > 0")
        .select(*DAY_KEY, daily_return.alias("daily_return"))
        .filter("daily_return IS NOT NULL")
    )


def top_movers(returns: DataFrame, count: int = 5) -> DataFrame:
    """Return the top gainers and losers for each date, breaking ties by series name."""
    movers_df = returns.filter("daily_return != 0").withColumn(
        "side", F.expr("if(daily_return > 0, 'gainer', 'loser')")
    )
    ranked_df = top_n_per_group(
        movers_df, count, ["trade_date", "side"], F.abs("daily_return").desc(), "series"
    )
    return ranked_df.selectExpr(
        "trade_date", "side", "position", "series", "100 * daily_return AS return_pct"
    )


def market_returns(returns: DataFrame) -> DataFrame:
    """Compute each date's equal-weighted mean return and the number of rising and falling series."""
    return returns.groupBy("trade_date").agg(
        F.count("*").alias("members"),
        F.expr("count_if(daily_return > 0) AS rising"),
        F.expr("count_if(daily_return < 0) AS falling"),
        F.avg("daily_return").alias("mean_return"),
    )


def market_index(returns: DataFrame, base: float = 100.0) -> DataFrame:
    """Compound the market returns into an index level.

    The unpartitioned window processes only one row per calendar date, regardless of the number of series.
    """
    growth = F.product(1 + F.col("mean_return")).over(
        cumulative_window(Window.orderBy("trade_date"))
    )
    return market_returns(returns).withColumn("index_level", base * growth)


def market_beta(returns: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Compute each series' least-squares beta and alpha against market returns, and its correlation with them."""
    market_lookup = Lookup(
        market_returns(returns).select("trade_date", "mean_return"), ["trade_date"]
    )
    market_varies = F.min("mean_return") < F.max("mean_return")
    series_varies = F.min("daily_return") < F.max("daily_return")
    stddev_product = F.stddev_pop("daily_return") * F.stddev_pop("mean_return")
    correlation = F.try_divide(
        F.covar_pop("daily_return", "mean_return"), stddev_product
    )
    return (
        market_lookup.join(returns)
        .groupBy("series")
        .agg(
            F.count("*").alias("days"),
            F.when(market_varies, F.regr_slope("daily_return", "mean_return")).alias(
                "beta"
            ),
            F.when(
                market_varies, F.regr_intercept("daily_return", "mean_return")
            ).alias("alpha"),
            F.when(market_varies & series_varies, correlation).alias("correlation"),
        )
        .filter(F.col("days") >= min_returns)
    )
