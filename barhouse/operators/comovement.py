"""Find co-moving series from the pairwise correlation of their returns on overlapping dates.

The results are exact. Pairs that cannot have enough common dates are never compared. Each remaining
pair has its own set of dates, so no index can prune further, and the cost is quadratic in the number
of series with overlapping date ranges.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.operators import matrices
from barhouse.operators.components import connected_components
from barhouse.operators.lookup import Lookup
from barhouse.operators.market import MIN_RETURNS
from barhouse.operators.vectors import ReturnVectors
from barhouse.scratch import materialize

MIN_CORRELATION = 0.8


def correlated_pairs(
    returns: DataFrame, threshold: float = MIN_CORRELATION, min_days: int = MIN_RETURNS
) -> DataFrame:
    """Return all pairs with at least ``min_days`` common dates whose correlation meets ``threshold``."""
    pairs = ReturnVectors(returns, min_days, scaled=False).compare_all(
        partial(matrices.correlated, min_days, threshold),
        "one string, other string, common_days bigint, correlation double",
    )
    pair_exprs = ["least(one, other) AS series_a", "greatest(one, other) AS series_b"]
    return pairs.selectExpr(*pair_exprs, "common_days", "correlation")


def comovement_groups(
    series: DataFrame,
    returns: DataFrame,
    threshold: float = MIN_CORRELATION,
    min_days: int = MIN_RETURNS,
) -> DataFrame:
    """Group series into connected components of correlated pairs, each labelled with its minimum series name."""
    find_links = partial(matrices.linked, min_days, threshold)
    vectors = ReturnVectors(returns, min_days, scaled=False)
    edges = materialize(
        vectors.compare_all(find_links, "series string, hub string, links bigint")
    )
    components = connected_components(edges.select("series", "hub")).toDF(
        "series", "group_name"
    )
    group_sizes = Lookup(
        components.groupBy("group_name").agg((F.count("*") + 1).alias("group_size")),
        ["group_name"],
    )
    members = (
        series.join(components, "series", "left")
        .join(
            edges.groupBy("series").agg(F.sum("links").alias("links")), "series", "left"
        )
        .withColumn("group_name", F.coalesce("group_name", "series"))
    )
    members_with_size = group_sizes.join(members, "left").fillna(
        {"group_size": 1, "links": 0}
    )
    return members_with_size.select("series", "group_name", "group_size", "links")
