"""Cluster series into segments by volatility and traded value using k-means."""

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.functions.prices import volatility_pct
from barhouse.operators.frames import one_row
from barhouse.schemas import to_ddl

FEATURE_COLUMNS = ["mean_volatility", "mean_log_value"]
CENTROID_SCHEMA = {
    "segment": "int",
    "centre": "array<double>",
    "scale": "array<double>",
}
MIN_DAYS = 7
SEGMENTS = 4
# K-means can converge to a poor local optimum. Restart with a new seed while a cluster is empty or
# the within-cluster share of the total variance exceeds this threshold.
ACCEPTED_VARIANCE = 0.5
MOST_STARTS = 10


def compute_series_features(silver: DataFrame) -> DataFrame:
    """Compute each series' mean volatility and mean log daily traded value."""
    return (
        silver.filter(
            "avg_price > 0 AND total_volume > 0 AND daily_high IS NOT NULL AND daily_low IS NOT NULL"
        )
        .groupBy("series")
        .agg(
            F.avg(volatility_pct()).alias("mean_volatility"),
            F.expr("avg(ln(avg_price * double(total_volume))) AS mean_log_value"),
            F.count("*").alias("days"),
        )
        .filter(F.col("days") >= MIN_DAYS)
        .drop("days")
    )


def fit(series: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """Fit k-means and return each ``segment`` with its ``centre`` and feature ``scale``, lowest volatility first."""
    spark = series.sparkSession
    count, distinct_count, *stddevs = series.agg(
        F.count("*"),
        F.count_distinct(*FEATURE_COLUMNS),
        *map(F.stddev_pop, FEATURE_COLUMNS),
    ).first()
    if count == 0:
        return spark.createDataFrame([], to_ddl(CENTROID_SCHEMA))
    scale = [stddev or 1.0 for stddev in stddevs]
    total_sum_squares = count * sum(map(bool, stddevs))
    features_df = series.select(
        array_to_vector(F.array(*_scale_features(scale))).alias("features")
    )

    runs = []
    for seed in range(MOST_STARTS):
        model = KMeans(k=segments, seed=seed, tol=1e-3, maxIter=300, solver="row").fit(
            features_df
        )
        empty_clusters = min(segments, distinct_count) - sum(
            map(bool, model.summary.clusterSizes)
        )
        runs.append(
            (
                empty_clusters,
                model.summary.trainingCost,
                sorted(centre.tolist() for centre in model.clusterCenters()),
            )
        )
        if (
            empty_clusters == 0
            and model.summary.trainingCost <= ACCEPTED_VARIANCE * total_sum_squares
        ):
            break
    else:
        empty_clusters, cost, _ = min(runs)
        warnings.warn(
            f"The best of {MOST_STARTS} starts leaves {empty_clusters} segments empty and {cost / (total_sum_squares or 1):.0%} of the "
            f"variance within segments, where at most {ACCEPTED_VARIANCE:.0%} was wanted",
            stacklevel=2,
        )
    _, _, centres = min(runs)
    return (
        one_row(spark, centres=F.lit(centres), scale=F.lit(scale))
        .select(F.posexplode("centres").alias("index", "centre"), "scale")
        .selectExpr("index + 1 AS segment", "centre", "scale")
    )


def assign(series: DataFrame, centres: DataFrame) -> DataFrame:
    """Assign each series to the ``segment`` with the nearest centroid."""
    candidates = []
    for segment, centre, scale in centres.collect():
        distance = sum(
            (feature - value) ** 2
            for feature, value in zip(_scale_features(scale), centre, strict=True)
        )
        candidates.append(
            F.struct(distance.alias("distance"), F.lit(segment).alias("segment"))
        )
    nearest = (
        F.array_min(F.array(*candidates))["segment"]
        if candidates
        else F.lit(None).cast("int")
    )
    return series.withColumn("segment", nearest)


def _scale_features(scale: list[float]) -> list[Column]:
    return [
        F.col(name) / stddev
        for name, stddev in zip(FEATURE_COLUMNS, scale, strict=True)
    ]
