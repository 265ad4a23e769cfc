"""Mergeable sketches and bitmaps for computing monthly and overall statistics without rescanning bars."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.functions.times import DAY, MINUTE, floor_div, epoch_micros
from barhouse.operators.summaries import with_trade_date
from barhouse.schemas import DAY_KEY, PRICE

CLOSE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# A KLL sketch of this size has a rank error below 0.3% with 99% confidence.
SKETCH_SIZE = 1024

_PRICE_UNIT = Decimal("0.00000001")
_HOURS = range(24)


def _explode_periods(date_col: str) -> Column:
    """Explode each row into two periods: its month and 'all'."""
    month_label = F.format_string("%04d-%02d", F.year(date_col), F.month(date_col))
    return F.explode(F.array(month_label, F.lit("all")))


def close_quantiles(
    bars: DataFrame, quantiles: Mapping[str, float] = CLOSE_QUANTILES
) -> DataFrame:
    """Compute approximate quantiles of the close per series, by month and overall, in one pass.

    The sketches store prices as integer multiples of the smallest price unit, so every quantile
    is an observed closing price.
    """
    scaled_close = (F.col("close") * int(1 / _PRICE_UNIT)).cast("bigint")
    monthly_sketches = (
        with_trade_date(bars)
        .filter("close IS NOT NULL")
        .select(
            "series",
            F.trunc("trade_date", "month").alias("month"),
            scaled_close.alias("units"),
        )
        .groupBy("series", "month")
        .agg(
            F.count("*").alias("bars"),
            F.kll_sketch_agg_bigint("units", SKETCH_SIZE).alias("sketch"),
        )
    )
    period_sketches = (
        monthly_sketches.withColumn("period", _explode_periods("month"))
        .groupBy("series", "period")
        .agg(
            F.sum("bars").alias("bars"),
            F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"),
        )
    )
    quantile_cols = [
        (
            F.kll_sketch_get_quantile_bigint("sketch", F.lit(quantile))
            * F.lit(_PRICE_UNIT)
        )
        .cast(PRICE)
        .alias(name)
        for name, quantile in quantiles.items()
    ]
    return period_sketches.select("series", "period", "bars", *quantile_cols)


def build_minute_bitmaps(
    bars: DataFrame, existing_masks: DataFrame | None = None
) -> DataFrame:
    """Count the bars with positive volume per series and day, and build a bitmap of their minutes.

    A day has only 1,440 minutes, so a 24-word bitmap is exact and smaller than a cardinality sketch.
    Bars in minutes already set in ``existing_masks`` are excluded.
    """
    traded = (
        with_trade_date(bars)
        .filter("volume > 0")
        .withColumn("minute", floor_div(F.pmod(epoch_micros("ts"), F.lit(DAY)), MINUTE))
    )
    bits = traded.selectExpr(
        *DAY_KEY,
        "minute div 60 AS hour",
        "shiftleft(1L, int(minute % 60)) AS bit",
        "1L AS bars",
    )
    if existing_masks is not None:
        bits = bits.groupBy(*DAY_KEY, "hour", "bit").agg(F.sum("bars").alias("bars"))
        bits = bits.join(merge_bitmaps(existing_masks).drop("bars"), DAY_KEY, "left")
        bits = bits.filter("minutes IS NULL OR minutes[int(hour)] & bit = 0")
    hourly_masks_sql = ", ".join(
        f"bit_or(if(hour = {hour}, bit, 0))" for hour in _HOURS
    )
    return bits.groupBy(*DAY_KEY).agg(
        F.sum("bars").alias("bars"), F.expr(f"array({hourly_masks_sql}) AS minutes")
    )


def merge_bitmaps(masks: DataFrame) -> DataFrame:
    """Merge the bitmaps and bar counts from separate batches into one row per series and day."""
    hourly_masks_sql = ", ".join(f"bit_or(minutes[{hour}])" for hour in _HOURS)
    return masks.groupBy(*DAY_KEY).agg(
        F.sum("bars").alias("bars"), F.expr(f"array({hourly_masks_sql}) AS minutes")
    )


def active_minutes(masks: DataFrame) -> DataFrame:
    """Count distinct traded minutes per series, by month and overall."""
    return (
        merge_bitmaps(masks)
        .withColumn(
            "active",
            F.expr("aggregate(minutes, 0, (total, word) -> total + bit_count(word))"),
        )
        .withColumn("period", _explode_periods("trade_date"))
        .groupBy("series", "period")
        .agg(F.sum("bars").alias("bars"), F.sum("active").alias("active_minutes"))
    )
