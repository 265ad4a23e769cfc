"""Intraday analytics on bar-level data.

Every operator aggregates first, which also collapses duplicate bars, and sorts at most one
chunk of a series per task (see ``ordering``). Bars with a null timestamp are ignored.
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barhouse.functions.prices import close_price, exact_mean, open_price
from barhouse.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    from_micros,
    epoch_micros,
    time_bucket,
)
from barhouse.operators.frames import union_all
from barhouse.operators.lookup import Lookup
from barhouse.operators.ordering import Ordering, order_by_time, cumulative_window
from barhouse.operators.summaries import with_trade_date
from barhouse.schemas import DAY_KEY

CANDLE_INTERVALS = {"5m": 5 * MINUTE, "1h": HOUR, "1d": DAY}
EMA_SPANS = {"ema_fast": 12, "ema_slow": 26}


def candles(bars: DataFrame, grains: Mapping[str, int] = CANDLE_INTERVALS) -> DataFrame:
    """Build OHLCV candles at several grains. Each is rolled up from the previous grain and must be a multiple of it."""
    rollup_df = bars.filter("ts IS NOT NULL").selectExpr(
        "*", "close AS close_sum", "int(close IS NOT NULL) AS closes", "1 AS bars"
    )
    candle_dfs = []
    for grain, width in grains.items():
        rollup_df = (
            rollup_df.groupBy(time_bucket("ts", width).alias("slot"), "series")
            .agg(
                open_price("open").alias("open"),
                F.max("high").alias("high"),
                F.min("low").alias("low"),
                close_price("close").alias("close"),
                *(
                    F.sum(name).alias(name)
                    for name in ("close_sum", "closes", "volume", "bars")
                ),
            )
            .withColumns(
                {"ts": from_micros(F.col("slot") * width), "grain": F.lit(grain)}
            )
        )
        candle_dfs.append(rollup_df)
    return union_all(candle_dfs).selectExpr(
        "series",
        "grain",
        "ts AS bucket_start",
        "open",
        "high",
        "low",
        "close",
        "try_divide(double(close_sum), closes) AS avg_price",
        "volume",
        "bars",
    )


def weighted_prices(bars: DataFrame) -> DataFrame:
    """Compute each day's mean close and its volume-weighted and time-weighted average prices.

    ``vwap`` uses bars with positive volume, taking the weighted price and falling back to the close. For ``twap``,
    each timestamp's mean close applies until the next timestamp with a close, or until midnight if there is none.
    """
    timestamped_df = with_trade_date(bars).withColumn(
        "clock", F.pmod(epoch_micros("ts"), F.lit(DAY))
    )
    ordering = Ordering(timestamped_df, ["clock"], DAY_KEY)
    traded_price = F.coalesce("weighted_price", "close").cast("double")
    weight = F.when(
        (F.col("volume") > 0) & traded_price.isNotNull(), F.col("volume").cast("double")
    )
    per_timestamp_df = ordering.one_per_place(
        timestamped_df,
        exact_mean("close").alias("price"),
        F.sum("close").alias("close_sum"),
        F.count("close").alias("closes"),
        F.sum(traded_price * weight).alias("turnover"),
        F.sum(weight).alias("weight"),
    ).withColumn("priced_at", F.expr("if(price IS NULL, NULL, clock)"))
    time_weighted_sum = F.expr(
        "coalesce(sum(last_price * (priced_at - last_priced_at)), 0)"
    )
    final_interval_term = F.max_by("price", "priced_at") * (DAY - F.max("priced_at"))
    return (
        ordering.last_known(per_timestamp_df, ["price", "priced_at"])
        .groupBy(*DAY_KEY)
        .agg(
            F.expr("try_divide(double(sum(close_sum)), sum(closes)) AS avg_price"),
            F.expr("sum(turnover) / sum(weight) AS vwap"),
            (
                (time_weighted_sum + final_interval_term) / (DAY - F.min("priced_at"))
            ).alias("twap"),
        )
    )


_TRAILING_AGGREGATES = {"high": F.max, "low": F.min, "volume": F.sum, "bars": F.sum}


def trailing_stats(bars: DataFrame, hours: int = 24) -> DataFrame:
    """Compute the high, low, volume and bar count over the ``hours`` up to and including each bar timestamp.

    A sliding window would re-aggregate a day of bars for every row. Instead, time is bucketed into
    periods as long as the window. Each window is then the current period up to the row, plus the previous
    period from the same ``clock`` offset onward: one forward and one backward running aggregate.
    """
    window_micros = hours * HOUR
    is_current_period = F.col("is_own")

    def replicate_to_next_period(df: DataFrame) -> DataFrame:
        bucketed_df = df.withColumns(
            {
                "period": time_bucket("ts", window_micros),
                "clock": F.pmod(epoch_micros("ts"), F.lit(window_micros)),
            }
        )
        replicated_df = bucketed_df.withColumn(
            "is_own", F.explode(F.lit([True, False]))
        )
        return replicated_df.withColumn(
            "period", F.expr("if(is_own, period, period + 1)")
        )

    timestamped_df = bars.filter("ts IS NOT NULL").withColumn("bars", F.lit(1))
    ordering = Ordering(
        replicate_to_next_period(timestamped_df),
        ["clock", "is_own"],
        ["series", "period"],
    )
    per_timestamp_df = timestamped_df.groupBy("series", "ts").agg(
        *(agg_fn(name).alias(name) for name, agg_fn in _TRAILING_AGGREGATES.items())
    )
    period_values_df = replicate_to_next_period(per_timestamp_df).select(
        *ordering.keys,
        *ordering.order,
        *(
            F.when(is_current_period, F.col(name)).alias(f"own_{name}")
            for name in _TRAILING_AGGREGATES
        ),
        *(
            F.when(~is_current_period, F.col(name)).alias(f"previous_{name}")
            for name in _TRAILING_AGGREGATES
        ),
    )
    running_df = ordering.running(
        period_values_df,
        forward={
            f"own_{name}": agg_fn for name, agg_fn in _TRAILING_AGGREGATES.items()
        },
        backward={
            f"previous_{name}": agg_fn for name, agg_fn in _TRAILING_AGGREGATES.items()
        },
    )
    # Adding precision-38 decimals would lose a digit of scale; casting to precision 37 keeps the sum exact.
    current_volume, previous_volume = (
        F.col(name).cast("decimal(37,10)") for name in ("own_volume", "previous_volume")
    )
    return running_df.filter(is_current_period).select(
        "series",
        from_micros(F.col("period") * window_micros + F.col("clock")).alias("ts"),
        F.greatest("own_high", "previous_high").alias(f"high_{hours}h"),
        F.least("own_low", "previous_low").alias(f"low_{hours}h"),
        F.coalesce(
            current_volume + previous_volume, current_volume, previous_volume
        ).alias(f"volume_{hours}h"),
        F.expr("own_bars + coalesce(previous_bars, 0)").alias(f"bars_{hours}h"),
    )


def realized_volatility(bars: DataFrame, width: int = 5 * MINUTE) -> DataFrame:
    """Compute daily realized volatility: the root sum of squared log returns between consecutive bucket closes."""
    grouped_bars = (
        with_trade_date(bars)
        .filter("close > 0")
        .groupBy(time_bucket("ts", width).alias("slot"), *DAY_KEY)
    )
    prices_df = grouped_bars.agg(close_price("close").cast("double").alias("price"))
    previous_price = F.lag("price").over(Window.partitionBy(*DAY_KEY).orderBy("slot"))
    return (
        prices_df.withColumn("move", F.ln(F.col("price") / previous_price))
        .groupBy(*DAY_KEY)
        .agg(
            F.count("move").alias("moves"),
            F.expr("100 * sqrt(sum(move * move)) AS realized_pct"),
        )
    )


def downsample(bars: DataFrame, buckets: int = 200) -> DataFrame:
    """Downsample each series for charting, keeping the minimum and maximum close per equal-width time bucket."""
    closes_df = bars.filter("ts IS NOT NULL AND close IS NOT NULL").select(
        "series", "ts", "close"
    )
    bounds_df = closes_df.groupBy("series").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    spans_df = bounds_df.select(
        "series",
        epoch_micros("first_ts").alias("origin"),
        (epoch_micros("last_ts") - epoch_micros("first_ts") + 1).alias("span"),
    )
    elapsed_micros = (epoch_micros("ts") - F.col("origin")).cast("decimal(20,0)")
    return (
        Lookup(spans_df)
        .join(closes_df)
        .groupBy(
            "series",
            F.call_function("div", elapsed_micros * buckets, F.col("span"))
            .cast("int")
            .alias("bucket"),
        )
        .agg(
            F.expr("min(struct(close, ts)) AS trough"),
            F.expr("min(struct(-close AS negated, ts)) AS peak"),
            F.count("*").alias("bars"),
        )
        .selectExpr(
            "series",
            "bucket",
            "trough.ts AS min_ts",
            "trough.close AS min_close",
            "peak.ts AS max_ts",
            "-peak.negated AS max_close",
            "bars",
        )
    )


# Absolute natural logs of the largest weight used below and of the smallest ratio a double can represent.
_LOG_LARGEST_WEIGHT, _LOG_UNDERFLOW = 300, 745
_MAX_BLOCK_SIZE = 65_536


def exponential_averages(
    bars: DataFrame, spans: Mapping[str, int] = EMA_SPANS
) -> DataFrame:
    """Compute exponential moving averages of the mean close over each full series, one step per distinct timestamp.

    With decay d, the recurrence unrolls to ``average[j] = d**j * sum(gain * price[k] / d**k for k <= j)``,
    a running sum. Rows are numbered and split into blocks small enough that ``1 / d**k`` does not
    overflow. Each block's decayed total is carried over to all later blocks in which it does not underflow.
    """
    if min(spans.values()) < 2:
        raise ValueError("A span must be at least 2")
    decays = {name: (span - 1) / (span + 1) for name, span in spans.items()}
    block_size = min(
        _MAX_BLOCK_SIZE, int(_LOG_LARGEST_WEIGHT / -math.log(min(decays.values())))
    )
    max_carryover_blocks = math.ceil(
        _LOG_UNDERFLOW / (block_size * -math.log(max(decays.values())))
    )

    closes_df = bars.filter("ts IS NOT NULL AND close IS NOT NULL")
    ordering = order_by_time(closes_df)
    prices_df = ordering.one_per_place(closes_df, exact_mean("close").alias("price"))
    terms_df = (
        ordering.running_totals(
            prices_df, {"step": F.expr("bigint(price IS NOT NULL)")}
        )
        .selectExpr(
            "*",
            f"(step - 1) div {block_size} AS block",
            f"(step - 1) % {block_size} AS k",
        )
        .withColumns(
            {
                name: F.when(F.col("step") == 1, 1.0).otherwise(1 - decay)
                * F.col("price")
                / F.pow(decay, "k")
                for name, decay in decays.items()
            }
        )
    )
    carryover_df = (
        terms_df.groupBy("series", "block")
        .agg(F.count("*").alias("rows"), *(F.sum(name).alias(name) for name in decays))
        .filter(F.col("rows") == block_size)
        .withColumn(
            "ahead", F.explode(F.sequence(F.lit(1), F.lit(max_carryover_blocks)))
        )
        .select(
            "series",
            F.expr("block + ahead AS block"),
            *(
                (F.col(name) * F.pow(decay, F.col("ahead") * block_size)).alias(name)
                for name, decay in decays.items()
            ),
        )
    )
    block_window = cumulative_window(
        Window.partitionBy("series", "block").orderBy(F.asc_nulls_first("k"))
    )
    ema_columns = [
        (F.sum(name).over(block_window) * F.pow(decay, "k")).alias(name)
        for name, decay in decays.items()
    ]
    return (
        union_all([terms_df, carryover_df])
        .select("series", "ts", "price", *ema_columns)
        .filter("ts IS NOT NULL")
    )
