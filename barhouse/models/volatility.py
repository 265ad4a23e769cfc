"""Predict daily volatility from the previous day, week and month, with models pooled across all series."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.functions.prices import volatility_pct
from barhouse.operators.frames import one_row
from barhouse.operators.metrics import daily_window
from barhouse.schemas import DAY_KEY

# Each feature is the mean volatility over this many preceding rows.
FEATURE_WINDOWS = {"last_day": 1, "last_week": 7, "last_month": 30}
# Columns of the single-row DataFrame that stores a fitted model.
WEIGHT_COLUMNS = ["intercept", *FEATURE_WINDOWS]
MIN_HISTORY = 7
VOLATILE_PCT = 5.0

# Tolerance for treating a feature as constant or as a linear combination of the others.
_COLLINEARITY_TOLERANCE = 1e-12


def examples(silver: DataFrame) -> DataFrame:
    """Return each day's ``actual_pct`` volatility with features computed from earlier days only."""
    features = {
        name: F.avg("actual_pct").over(daily_window().rowsBetween(-lookback, -1))
        for name, lookback in FEATURE_WINDOWS.items()
    }
    return (
        silver.filter(
            "avg_price > 0 AND daily_high IS NOT NULL AND daily_low IS NOT NULL"
        )
        .select(*DAY_KEY, volatility_pct().alias("actual_pct"))
        .withColumns({**features, "number": F.row_number().over(daily_window())})
        .filter(F.col("number") > MIN_HISTORY)
        .drop("number")
    )


def fit_forecast(training: DataFrame) -> DataFrame:
    """Return one row with the least-squares ``intercept`` and feature weights, all null if the fit is not unique.

    The fit is solved from means and covariances computed in a single aggregation. Spark's built-in
    regression would silently return one of many solutions when the features are collinear.
    """
    columns = [*FEATURE_WINDOWS, "actual_pct"]
    covariances = F.array(
        *(
            F.array(*(F.covar_pop(feature, column) for column in columns))
            for feature in FEATURE_WINDOWS
        )
    )
    moments = training.agg(
        F.array(*map(F.avg, columns)).alias("means"), covariances.alias("covariances")
    ).first()
    means = np.array(moments.means, float)
    cov_matrix = np.array(moments.covariances, float)
    feature_cov = cov_matrix[:, :-1]
    target_cov = cov_matrix[:, -1]
    if not _is_full_rank(means[:-1], feature_cov):
        return _weights_to_df(training.sparkSession, [None] * len(WEIGHT_COLUMNS))
    coefficients = np.linalg.solve(feature_cov, target_cov)
    return _weights_to_df(
        training.sparkSession,
        [float(means[-1] - coefficients @ means[:-1]), *coefficients.tolist()],
    )


def _is_full_rank(means: np.ndarray, covariance: np.ndarray) -> bool:
    stddevs = np.sqrt(np.diag(covariance))
    all_nonconstant = (stddevs > _COLLINEARITY_TOLERANCE * np.abs(means)).all()
    return (
        all_nonconstant
        and np.linalg.eigvalsh(covariance / np.outer(stddevs, stddevs))[0]
        > _COLLINEARITY_TOLERANCE
    )


def forecast(days: DataFrame, model: DataFrame) -> DataFrame:
    """Predict the volatility of ``examples`` using the model from ``fit_forecast``."""
    prediction = _linear_predictor(model, [F.col(name) for name in FEATURE_WINDOWS])
    return days.select(*DAY_KEY, "actual_pct", prediction.alias("forecast_pct"))


def fit_warning(training: DataFrame) -> DataFrame:
    """Return one row of logistic regression weights for predicting volatile days. Empty input gives probability 0.5."""
    if training.isEmpty():
        return _weights_to_df(training.sparkSession, [0.0] * len(WEIGHT_COLUMNS))
    labelled_df = training.select(
        _is_volatile().cast("double").alias("label"),
        array_to_vector(F.array(*_warning_features())).alias("features"),
    )
    model = LogisticRegression(family="binomial", regParam=1e-4, tol=1e-4).fit(
        labelled_df
    )
    return _weights_to_df(
        training.sparkSession, [model.intercept, *model.coefficients.toArray().tolist()]
    )


def warn(days: DataFrame, model: DataFrame) -> DataFrame:
    """Score ``examples`` with the ``fit_warning`` model, returning the actual label and predicted ``probability``."""
    probability = 1 / (1 + F.exp(-_linear_predictor(model, _warning_features())))
    return days.select(
        *DAY_KEY, _is_volatile().alias("is_volatile"), probability.alias("probability")
    )


def evaluate_warnings(predictions: DataFrame) -> DataFrame:
    """Return one row with the area under the ROC curve and the mean squared error of the probabilities."""
    labelled_df = predictions.withColumn("label", F.col("is_volatile").cast("double"))
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="probability", numBins=0
    ).evaluate(labelled_df)
    return labelled_df.agg(
        F.count("*").alias("days"),
        F.when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
        F.expr("avg(pow(probability - label, 2)) AS mean_squared_error"),
    )


def _is_volatile() -> Column:
    return F.col("actual_pct") > VOLATILE_PCT


def _warning_features() -> list[Column]:
    """Return asinh-transformed features, since volatility is long-tailed and may be zero."""
    return [F.asinh(name) for name in FEATURE_WINDOWS]


def _weights_to_df(spark: SparkSession, weights: Sequence[float | None]) -> DataFrame:
    return one_row(
        spark,
        **{
            name: F.lit(weight).cast("double")
            for name, weight in zip(WEIGHT_COLUMNS, weights, strict=True)
        }
    )


def _linear_predictor(model: DataFrame, features: Sequence[Column]) -> Column:
    intercept, *coefficients = (
        F.lit(weight).cast("double") for weight in model.select(*WEIGHT_COLUMNS).first()
    )
    return sum(
        (
            coefficient * feature
            for coefficient, feature in zip(coefficients, features, strict=True)
        ),
        intercept,
    )
