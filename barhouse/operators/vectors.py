"""Blocked pairwise comparison of daily return vectors.

A self-join on date would produce a row for every pair of series on every day. Instead, each series
becomes one vector, the vectors are partitioned into blocks of bounded size, and each *tile* (a pair of
blocks) is compared by matrix multiplication within one task. The task emits only the matches.
"""

import json
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.operators import matrices
from barhouse.operators.market import MIN_RETURNS
from barhouse.scratch import materialize_with_metrics

# Approximate limit on cells (series x days) per block: 96 MB of arrays if no day is missing.
BLOCK_CELLS = 8_000_000
LARGEST_BLOCK = 8_192
MIN_BLOCKS = 5
# Maximum task count. If there are more tiles, a task processes several sequentially.
MOST_TASKS = 100_000


class ReturnVectors:
    """Return vectors for series with at least ``min_returns`` returns, not all zero. L2-normalised if ``scaled``.

    ``rows`` holds ``series`` and the parallel arrays ``days`` and ``returns``, which have at most one
    entry per calendar date. The ``days`` attribute holds the sorted epoch days on which any series has a return.
    """

    def __init__(
        self, returns: DataFrame, min_returns: int = MIN_RETURNS, scaled: bool = True
    ):
        self.min_returns = min_returns
        returns_sql = (
            "transform(points.daily_return, r -> r / norm)"
            if scaled
            else "points.daily_return"
        )
        points = F.sort_array(
            F.collect_list(
                F.struct(F.unix_date("trade_date").alias("day"), "daily_return")
            )
        )
        self.rows, metrics = materialize_with_metrics(
            returns.groupBy("series")
            .agg(
                points.alias("points"),
                F.expr("sqrt(sum(daily_return * daily_return)) AS norm"),
            )
            .filter((F.size("points") >= min_returns) & (F.col("norm") > 0))
            .selectExpr("series", "points.day AS days", f"{returns_sql} AS returns"),
            count=F.count("*"),
        )
        self.count: int = metrics["count"]
        day_counts = (
            self.rows.select(F.explode("days").alias("day"))
            .groupBy("day")
            .count()
            .toArrow()
            .sort_by("day")
        )
        self.days: np.ndarray = day_counts["day"].to_numpy()
        # Days with only one series are never compared. Exclude them so one long history does not shrink the blocks.
        num_shared_days = int((day_counts["count"].to_numpy() > 1).sum())
        self.block_limit = max(
            1, min(LARGEST_BLOCK, BLOCK_CELLS // max(num_shared_days, 1))
        )
        self.blocks = max(MIN_BLOCKS, math.ceil(self.count / self.block_limit))

    def tiles(self) -> DataFrame:
        """Replicate each vector to every tile where it could share ``min_returns`` days with another vector.

        Series are range-partitioned into blocks by end quarter, then start day. Blocks that cannot sufficiently
        overlap a vector's date range are pruned, which avoids comparing series from disjoint periods.
        """
        # The fractional hash breaks ties between series that start on the same day.
        sort_key = F.expr(
            "element_at(days, -1) div 91 * 1e7 + days[0] + hash(series) / pow(2, 32)"
        )
        vectors = self.rows.withColumn("era", sort_key)
        bounds = vectors.approxQuantile(
            "era", [n / self.blocks for n in range(1, self.blocks)], 0.05 / self.blocks
        )
        vectors = vectors.withColumn(
            "block", F.size(F.filter(F.lit(bounds), lambda bound: bound < F.col("era")))
        )
        # An overlap of n days must end on or after a vector's nth day, and start on or before its nth-last day.
        min_overlap = self.min_returns
        first_day, nth_day, nth_last_day, last_day = (
            F.element_at("days", pos) for pos in (1, min_overlap, -min_overlap, -1)
        )
        block_spans = (
            vectors.groupBy("block")
            .agg(F.min(first_day), F.min(nth_day), F.max(nth_last_day), F.max(last_day))
            .collect()
        )
        block_spans = F.from_json(F.lit(json.dumps(block_spans)), "array<array<int>>")

        def may_overlap(span: Column) -> Column:
            return (
                (span[1] <= nth_last_day)
                & (span[2] <= last_day)
                & (span[3] >= first_day)
                & (span[4] >= nth_day)
            )

        candidate_blocks = F.transform(
            F.filter(block_spans, may_overlap), lambda span: span[0]
        )
        tile_keys = (
            "least(block, partner) AS left_block",
            "greatest(block, partner) AS right_block",
        )
        return vectors.withColumn("partner", F.explode(candidate_blocks)).selectExpr(
            *self.rows.columns, "block", *tile_keys
        )

    def compare_all(
        self, comparator: matrices.BlockComparator, schema: str
    ) -> DataFrame:
        """Apply ``comparator`` to each tile's two blocks. Each vector pair with enough shared days is compared once."""
        return (
            self.tiles()
            .withColumn(
                "tile",
                F.expr("bigint(right_block) * (right_block + 1) div 2 + left_block"),
            )
            .withColumn("task", (F.col("tile") % MOST_TASKS).cast("int"))
            .repartitionById(
                min(self.blocks * (self.blocks + 1) // 2, MOST_TASKS), "task"
            )
            # Sorting does not affect results. It keeps blocks contiguous and start dates similar within a matrix strip.
            .sortWithinPartitions(
                "left_block", "right_block", "task", "block", F.get("days", 0), "series"
            )
            .groupBy("left_block", "right_block", "task")
            .applyInArrow(matrices.make_tile_udf(comparator), schema)
        )
