"""Forecast each series' next daily mean price with a prediction interval.

A daily mean lags the price, so consecutive log returns are autocorrelated. The model fits this
AR(1) coefficient per series as ``momentum``. It also fits the interval ``width`` in units of the
recent mean absolute return, so the interval widens when volatility is high.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barhouse.operators.history import log_returns
from barhouse.operators.metrics import daily_window
from barhouse.schemas import DAY_KEY

MIN_DAYS = 20
COVERAGE = 0.9
RECENT_ROWS = 20
# Shrink momentum towards 0 with a prior equivalent to this many days of zero momentum.
PRIOR_DAYS = 20
# Clip returns to this multiple of the mean absolute return so that one bad price cannot dominate.
OUTLIER_MOVES = 4

_SMALLEST_MOVE, _LARGEST_MOVE = 1e-6, 10.0


def examples(silver: DataFrame) -> DataFrame:
    """Build one example per day with a positive price, with return features from earlier days only."""
    mean_abs_return = F.avg(F.abs("log_return")).over(
        daily_window().rowsBetween(-RECENT_ROWS, -1)
    )
    return (
        log_returns(silver)
        .withColumns(
            {
                "typical_move": F.greatest(mean_abs_return, F.lit(_SMALLEST_MOVE)),
                "last_move": F.lag("log_return").over(daily_window()),
            }
        )
        .withColumn("last_move", _clip_outliers("last_move"))
    )


def fit(training: DataFrame) -> DataFrame:
    """Fit parameters for each series with enough ``examples``. Window partitions are bounded at one row per day."""
    series_window = Window.partitionBy("series")
    day_count = F.count("*").over(series_window)
    slope = F.try_divide(
        F.sum(F.col("last_move") * _clip_outliers("log_return")).over(series_window),
        F.sum(F.pow("last_move", 2)).over(series_window),
    )
    momentum = (
        F.coalesce(_clip(slope, F.lit(1.0)), F.lit(0.0))
        * day_count
        / (day_count + PRIOR_DAYS)
    )
    scaled_error = F.expr("abs(log_return - momentum * last_move) / typical_move")
    return (
        training.withColumn("momentum", momentum)
        .groupBy("series")
        .agg(
            F.count("*").alias("days"),
            F.max("momentum").alias("momentum"),
            F.percentile(scaled_error, COVERAGE).alias("width"),
        )
        .filter(F.col("days") >= MIN_DAYS)
    )


def forecast(days: DataFrame, parameters: DataFrame) -> DataFrame:
    """Return the forecast and prediction interval for the ``examples`` of every fitted series."""
    limit = F.lit(_LARGEST_MOVE)
    prediction = F.col("previous_price") * F.exp(
        _clip(F.expr("momentum * last_move"), limit)
    )
    margin = F.exp(_clip(F.expr("width * typical_move"), limit))
    return days.join(parameters, "series").select(
        *DAY_KEY,
        F.col("avg_price").alias("actual"),
        "previous_price",
        prediction.alias("forecast"),
        (prediction / margin).alias("lower_bound"),
        (prediction * margin).alias("upper_bound"),
    )


def _clip_outliers(return_col: str) -> Column:
    return _clip(F.col(return_col), OUTLIER_MOVES * F.col("typical_move"))


def _clip(value: Column, limit: Column) -> Column:
    return F.sign(value) * F.least(F.abs(value), limit)
