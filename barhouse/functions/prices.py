"""Price calculations shared by all aggregation levels."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(column: str) -> Column:
    """Average a decimal column using its exact sum, so the result does not depend on row order."""
    return F.try_divide(F.sum(column).cast("double"), F.count(column))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is zero."""
    return F.try_divide((numerator * 100).cast("double"), denominator.cast("double"))


def volatility_pct(
    high_col: str = "daily_high",
    low_col: str = "daily_low",
    mean_col: str = "avg_price",
) -> Column:
    """Return the high-low range as a percentage of the mean price. This is not a standard deviation."""
    return percent(F.col(high_col) - F.col(low_col), F.col(mean_col))


def open_price(price_col: str) -> Column:
    """Return the earliest non-null price in a group, breaking timestamp ties by lowest price."""
    return F.min(F.when(F.isnotnull(price_col), F.struct("ts", price_col)))[price_col]


def close_price(price_col: str) -> Column:
    """Return the latest non-null price in a group, breaking timestamp ties by highest price."""
    return F.max(F.when(F.isnotnull(price_col), F.struct("ts", price_col)))[price_col]
