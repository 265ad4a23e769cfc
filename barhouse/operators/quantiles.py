"""Exact quantiles for groups of any size.

The quantile q of n values is the value at ascending rank ``ceil(q * n)``, with no interpolation.
Small groups are sorted. A group too large for one task is never shuffled to a single partition:
iterative histogram refinement narrows the search to the bucket containing the target rank.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barhouse.operators.lookup import Lookup
from barhouse.operators.ordering import cumulative_window
from barhouse.scratch import spill

MEDIAN = Fraction(1, 2)
MAX_SORTED_GROUP_ROWS = 100_000
# Every pass narrows the range by this factor, so five passes isolate any 20-digit value.
NUM_BUCKETS = 16_384

Quantiles = Mapping[str, Fraction]
AddQuantiles = Callable[[DataFrame, str, Quantiles], DataFrame]


def with_group_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, AddQuantiles], DataFrame],
    largest_sorted: int = MAX_SORTED_GROUP_ROWS,
) -> DataFrame:
    """Run ``transform(rows, add_quantiles)`` separately on small and large groups, and union the results.

    ``add_quantiles(rows, value, {name: q})`` adds the per-group quantiles of a non-null numeric
    column to each row, using sorting for small groups and histograms for large ones.
    """
    large_keys = Lookup(
        rows.groupBy(*keys)
        .count()
        .filter(F.col("count") > largest_sorted)
        .drop("count"),
        keys,
    )
    if large_keys.count == 0:
        return transform(rows, partial(_add_quantiles_by_sorting, keys))
    small_groups = transform(
        large_keys.join(rows, "left_anti"), partial(_add_quantiles_by_sorting, keys)
    )
    large_groups = transform(
        spill(large_keys.join(rows, "left_semi")),
        partial(_add_quantiles_by_histogram, keys),
    )
    return small_groups.unionByName(large_groups)


def _quantile_rank(count: Column, quantile: Fraction) -> Column:
    return F.call_function(
        "div",
        count * quantile.numerator + (quantile.denominator - 1),
        F.lit(quantile.denominator),
    )


def _add_quantiles_by_sorting(
    keys: Sequence[str], rows: DataFrame, value: str, quantiles: Quantiles
) -> DataFrame:
    rank_window = Window.partitionBy(*keys).orderBy(value)
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = rows.withColumns(
        {
            "_rank": F.row_number().over(rank_window),
            "_count": F.count("*").over(group_window),
        }
    )
    quantile_cols = {
        name: F.max(
            F.when(
                F.col("_rank") == _quantile_rank(F.col("_count"), quantile),
                F.col(value),
            )
        ).over(group_window)
        for name, quantile in quantiles.items()
    }
    return ranked.withColumns(quantile_cols).drop("_rank", "_count")


def _add_quantiles_by_histogram(
    keys: Sequence[str], rows: DataFrame, value: str, quantiles: Quantiles
) -> DataFrame:
    values = rows.select(*keys, F.col(value).alias("value"))
    target_ranks = [
        F.struct(
            F.lit(name).alias("name"), _quantile_rank(F.col("count"), q).alias("rank")
        )
        for name, q in quantiles.items()
    ]
    group_bounds = values.groupBy(*keys).agg(*_range_aggregates())
    not_converged = F.expr("any(low < high)")
    search_ranges = Lookup(
        group_bounds.select(*keys, "low", "high", F.inline(F.array(*target_ranks))),
        keys,
        unsettled=not_converged,
    )
    while search_ranges.figures["unsettled"]:
        search_ranges = Lookup(
            _narrow_to_bucket(search_ranges.join(values), keys),
            keys,
            unsettled=not_converged,
        )
    group_quantiles = (
        search_ranges.facts.groupBy(*keys)
        .pivot("name", list(quantiles))
        .agg(F.max("low"))
    )
    return Lookup(group_quantiles, keys).join(rows)


def _narrow_to_bucket(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Narrow each search range to the bucket containing its target rank, and make the rank relative to that bucket."""
    bucket = F.expr(
        f"floor({NUM_BUCKETS} * try_divide(double(value - low), double(high - low)))"
    )
    bucket_window = cumulative_window(
        Window.partitionBy(*keys, "name").orderBy("bucket")
    )
    return (
        candidates.filter("value BETWEEN low AND high")
        .groupBy(*keys, "name", "rank", bucket.alias("bucket"))
        .agg(*_range_aggregates())
        .withColumn(
            "rank", F.col("rank") - F.sum("count").over(bucket_window) + F.col("count")
        )
        .filter("rank BETWEEN 1 AND count")
        .select(*keys, "low", "high", "name", "rank")
    )


def _range_aggregates() -> list[Column]:
    return [
        F.count("*").alias("count"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]
