"""Per-series anomaly scoring for bars.

The fixed validation rules catch invalid bars; this model catches valid but unlikely ones. A profile
holds the median and tail quantiles of a few scale-free features, and a bar's score is its largest
deviation from the median, divided by the median-to-tail distance on that side. Quantiles are used because
the training data contains the anomalies. Each profile is shrunk towards the pooled profile of all
bars, so sparse or unseen series are scored mostly against the pooled profile.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.operators.lookup import Lookup
from barhouse.schemas import BAR, DAY_KEY, PRICE_COLUMNS

# ``level`` is the median close of the bar's day. ``close_vs_day`` falls back to another price if close is null.
FEATURES = {
    "close_vs_day": "try_divide(double(coalesce(close, weighted_price, open, high, low)), level) - 1",
    "range": "try_divide(double(high - low), level)",
    "body": "try_divide(double(close - open), level)",
    "weighted_vs_close": "try_divide(double(weighted_price - close), level)",
    "volume": "asinh(double(volume))",
}
PROFILE_SCHEMA = {
    "series": "string",
    "bars": "bigint",
    **{f"band_{name}": "array<double>" for name in FEATURES},
}
TAIL_QUANTILE = 0.02
# A bar is flagged beyond this many tail distances, about six standard deviations for a normal distribution.
ANOMALY_THRESHOLD = 3.0
# Shrinkage weight of the pooled profile, as a pseudo-count of bars per series.
POOLED_BARS = 10

# Minimum tail distance, for near-constant features.
_RESOLUTION = 1e-4
_SKETCH_ACCURACY = 500


def features(bars: DataFrame) -> DataFrame:
    """Add feature columns to every bar. Bars with no daily median close are normalized by their own prices."""
    bars = bars.select(*BAR, F.to_date("ts").alias("trade_date"))
    median = F.percentile_approx(F.col("close").cast("double"), 0.5, _SKETCH_ACCURACY)
    levels = Lookup(
        bars.filter("ts IS NOT NULL AND close > 0")
        .groupBy(*DAY_KEY)
        .agg(median.alias("level")),
        DAY_KEY,
    )
    fallback_levels = (
        F.nullif(F.abs(F.col(name).cast("double")), F.lit(0.0))
        for name in ["close", *PRICE_COLUMNS]
    )
    bars_with_level = levels.join(bars, "left").withColumn(
        "level", F.coalesce("level", *fallback_levels, F.lit(1.0))
    )
    return bars_with_level.selectExpr(
        *BAR, *(f"{formula} AS f_{name}" for name, formula in FEATURES.items())
    )


def fit(featured: DataFrame) -> DataFrame:
    """Fit a profile per series: each feature's lower tail, median and upper tail, from mergeable quantile sketches.

    The row with a null series is the pooled profile.
    """
    bands = [
        F.percentile_approx(
            f"f_{name}", [TAIL_QUANTILE, 0.5, 1 - TAIL_QUANTILE], _SKETCH_ACCURACY
        ).alias(f"band_{name}")
        for name in FEATURES
    ]
    return featured.rollup("series").agg(F.count("*").alias("bars"), *bands)


def score(featured: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return every bar with its anomaly ``score``, highest-scoring ``feature`` and whether it is ``flagged``.

    The score is null only if all of a bar's features are null, in which case the bar is not flagged.
    """
    pooled = profiles.filter("series IS NULL").first()
    weight = F.col("bars") / (F.col("bars") + POOLED_BARS)
    shrunk, defaults, distances = {}, {}, {}
    for name in FEATURES:
        band = f"band_{name}"
        pooled_band = F.lit(pooled and pooled[band]).cast("array<double>")
        # Typical volume differs between series, so shrink only its spread and not its median.
        shift = F.col(band)[1] - pooled_band[1] if name == "volume" else F.lit(0)
        shrunk[band] = F.array(
            *(
                weight * F.col(band)[i] + (1 - weight) * (pooled_band[i] + shift)
                for i in range(3)
            )
        )
        defaults[band] = F.when(F.col(band)[1].isNull(), pooled_band).otherwise(
            F.col(band)
        )
        value, low, median, high = f"f_{name}", *(
            f"band_{name}[{index}]" for index in range(3)
        )
        tail_distance = f"greatest(if({value} > {median}, {high} - {median}, {median} - {low}), {_RESOLUTION}d)"
        distances[f"d_{name}"] = F.expr(f"abs({value} - {median}) / {tail_distance}")
    cases = " ".join(f"WHEN d_{name} THEN '{name}'" for name in FEATURES)
    return (
        Lookup(profiles.withColumns(shrunk))
        .join(featured, "left")
        .withColumns(defaults)
        .withColumns(distances)
        .withColumn("score", F.greatest(*distances))
        .selectExpr(
            *BAR,
            "score",
            f"CASE score {cases} END AS feature",
            f"(score > {ANOMALY_THRESHOLD}) IS TRUE AS flagged",
        )
    )
