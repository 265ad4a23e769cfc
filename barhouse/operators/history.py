"""Per-series analytics on daily price history."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barhouse.functions.prices import percent, volatility_pct
from barhouse.operators.metrics import (
    TREND_WINDOW_ROWS,
    daily_window,
    trailing_window,
    rolling_mean,
)
from barhouse.operators.ordering import cumulative_window
from barhouse.schemas import DAY_KEY

TRADING_DAYS_PER_YEAR = 365
# A price within this relative tolerance of its trend counts as neither above nor below it.
TREND_TOLERANCE = 1e-9


def calendar_trend(silver: DataFrame, days: int = TREND_WINDOW_ROWS) -> DataFrame:
    """Return one row per date in each series' range, with a forward-filled price and a calendar-day rolling mean.

    Forward-filled prices cover the gaps, but only observed prices contribute to the mean.
    """
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("trade_date").over(daily_window()), 1), "trade_date"
    )
    calendar_df = (
        silver.withColumn("dates", F.sequence("trade_date", fill_end_date))
        .select(
            "series", "avg_price", F.posexplode("dates").alias("offset", "trade_date")
        )
        .selectExpr(
            *DAY_KEY,
            "offset > 0 AS is_gap",
            "if(offset = 0, avg_price, NULL) AS stored",
        )
    )
    last_price_date = F.max(F.when(F.isnotnull("stored"), F.col("trade_date"))).over(
        cumulative_window(daily_window())
    )
    return calendar_df.select(
        *DAY_KEY,
        "is_gap",
        F.last("stored", ignorenulls=True)
        .over(cumulative_window(daily_window()))
        .alias("price"),
        F.datediff("trade_date", last_price_date).alias("price_age"),
        rolling_mean("stored", days).alias(f"calendar_{days}d_avg"),
    )


def period_summaries(
    silver: DataFrame, grains: Sequence[str] = ("week", "month", "year")
) -> DataFrame:
    """Aggregate daily rows by calendar period. Weeks start on Monday, and days are equally weighted in the mean."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            F.trunc("trade_date", grain).alias("period_start"),
        )
        for grain in grains
    ]
    return (
        silver.select("*", F.inline(F.array(*periods)))
        .groupBy("series", "grain", "period_start")
        .agg(
            F.max("daily_high").alias("period_high"),
            F.min("daily_low").alias("period_low"),
            F.avg("avg_price").alias("avg_price"),
            F.sum("total_volume").alias("total_volume"),
            F.count("*").alias("days"),
        )
        .withColumn("volatility_pct", volatility_pct("period_high", "period_low"))
    )


def log_returns(silver: DataFrame) -> DataFrame:
    """Return the days with a positive price, along with their ``previous_price`` and ``log_return``."""
    return (
        silver.filter("avg_price > 0")
        .select(
            *DAY_KEY,
            "avg_price",
            F.lag("avg_price").over(daily_window()).alias("previous_price"),
        )
        .withColumn("log_return", F.expr("ln(avg_price / previous_price)"))
    )


def return_volatility(silver: DataFrame, rows: int = 30) -> DataFrame:
    """Compute daily log returns and their annualised sample standard deviation over the last ``rows`` rows."""
    window = trailing_window(rows)
    annual_volatility = (
        F.stddev_samp("log_return").over(window)
        * 100
        * math.sqrt(TRADING_DAYS_PER_YEAR)
    )
    return log_returns(silver).select(
        *DAY_KEY,
        "log_return",
        F.count("log_return").over(window).cast("int").alias("returns_used"),
        annual_volatility.alias("annual_volatility_pct"),
    )


def trend_crossovers(silver: DataFrame) -> DataFrame:
    """Return the days on which the price crosses its rolling mean."""
    deviation = F.expr("avg_price - rolling_7d_avg")
    tolerance = TREND_TOLERANCE * F.abs("rolling_7d_avg")
    return (
        silver.withColumn("rolling_7d_avg", rolling_mean())
        .withColumn(
            "direction",
            F.when(deviation > tolerance, "up").when(-deviation > tolerance, "down"),
        )
        .filter("direction IS NOT NULL")
        .withColumns(
            {
                "previous": F.lag("direction").over(daily_window()),
                "previous_date": F.lag("trade_date").over(daily_window()),
            }
        )
        .filter("direction != previous")
        .select(*DAY_KEY, "direction", "previous_date", "avg_price", "rolling_7d_avg")
    )


def trend_backtest(silver: DataFrame) -> DataFrame:
    """Backtest holding each series only after its price was above its trend, compared with buy-and-hold.

    A step runs from one day with a positive price to the next. A day's mean price is known only once the day
    is over, so its signal applies to the step that starts on the following day to avoid look-ahead bias.
    """
    is_above_trend = F.expr("avg_price - trend") > TREND_TOLERANCE * F.abs("trend")
    is_held, was_held = (
        F.lag(is_above_trend, offset, False).over(daily_window()) for offset in (2, 3)
    )
    return (
        silver.withColumn("trend", rolling_mean())
        .filter("avg_price > 0")
        .withColumns(
            {
                "previous_price": F.lag("avg_price").over(daily_window()),
                "held": is_held,
                "was_held": was_held,
            }
        )
        .filter("previous_price IS NOT NULL")
        .groupBy("series")
        .agg(
            F.count("*").alias("steps"),
            F.count_if("held").alias("held_steps"),
            F.expr("count_if(held AND NOT was_held) AS entries"),
            F.product(F.expr("if(held, avg_price / previous_price, 1)")).alias(
                "strategy_growth"
            ),
            F.expr(
                "max_by(avg_price, trade_date) / min_by(previous_price, trade_date) AS hold_growth"
            ),
        )
    )


def max_drawdown(silver: DataFrame) -> DataFrame:
    """Return each series' maximum drawdown with its peak, trough and recovery dates. Ties go to the earliest."""
    drawdown_pct = percent(F.expr("peak - avg_price"), F.col("peak"))
    worst_drawdown = F.min(
        F.struct((-drawdown_pct).alias("change"), "trade_date", "peak")
    ).over(Window.partitionBy("series"))
    return (
        silver.filter("avg_price > 0")
        .withColumn("peak", F.max("avg_price").over(cumulative_window(daily_window())))
        .withColumn("worst", worst_drawdown)
        .withColumn("day", F.expr("if(worst.change < 0, trade_date, NULL)"))
        .groupBy("series")
        .agg(
            F.max(drawdown_pct).alias("drawdown_pct"),
            F.expr("min(if(avg_price = worst.peak, day, NULL)) AS peak_date"),
            F.expr("min(if(day = worst.trade_date, day, NULL)) AS trough_date"),
            F.expr(
                "min(if(day > worst.trade_date AND avg_price >= worst.peak, day, NULL)) AS recovery_date"
            ),
        )
    )
