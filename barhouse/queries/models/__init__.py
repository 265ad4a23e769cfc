"""Machine learning queries. Models are trained, saved to a scratch warehouse and reloaded for inference."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barhouse.models import regimes, volatility
from barhouse.plans import models
from barhouse.queries.snapshot import Snapshot
from barhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Forecast models train on days before this date and predict days on or after it.
HOLDOUT_START = date(2024, 3, 1)


def volatility_forecast(
    spark: SparkSession, folder: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Return actual and forecast volatility for each holdout day, using one linear model across all series."""
    return models.VOLATILITY_MODEL.backtest(
        Warehouse.scratch(spark), Snapshot(spark, folder)["silver_days"], holdout_start
    )


def volatile_day_classifier(
    spark: SparkSession, folder: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Predict the probability that each holdout day's range exceeds 5% of its price.

    Holdout evaluation metrics are logged and saved alongside the model in the ``warning_quality`` table.
    """
    warehouse = Warehouse.scratch(spark)
    predictions = models.WARNING_MODEL.backtest(
        warehouse, Snapshot(spark, folder)["silver_days"], holdout_start
    )
    metrics_table = warehouse.open(models.WARNING_QUALITY)
    metrics_table.replace(volatility.evaluate_warnings(predictions))
    logger.info(
        "Quality of the volatile day warnings: %s",
        metrics_table.read().first().asDict(),
    )
    return predictions


def price_forecast(
    spark: SparkSession, folder: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Return each holdout day's actual price with its per-series forecast and 90% prediction interval."""
    return models.PRICE_MODEL.backtest(
        Warehouse.scratch(spark), Snapshot(spark, folder)["silver_days"], holdout_start
    )


def series_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the series into four segments by volatility and traded value."""
    return _train_and_predict(
        models.SEGMENT_MODEL, Snapshot(spark, folder)["silver_days"]
    )


def volatility_regimes(spark: SparkSession, folder: str) -> DataFrame:
    """Label each day's volatility regime as calm or turbulent relative to its series."""
    return regimes.label_regimes(Snapshot(spark, folder)["silver_days"])


def bar_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an anomaly score for each bar relative to its series."""
    return _train_and_predict(
        models.ANOMALY_MODEL, Snapshot(spark, folder)["bronze_bars"]
    )


def _train_and_predict(model: models.Model, df: DataFrame) -> DataFrame:
    warehouse = Warehouse.scratch(df.sparkSession)
    features = model.prepare(df)
    model.train(warehouse, features)
    return model.predict(warehouse, features)
