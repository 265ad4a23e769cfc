"""Approximate nearest neighbour search by cosine similarity of returns. Missing returns are treated as 0.

A sample of series serves as *pivots*. Each series is assigned to the cell of its nearest pivot and
probes only the cells of its nearest few. The number of probes needed depends on the data, so it is
calibrated by first finding the exact neighbours of a sample of query series.

The pivot and query samples are each capped at one block, which bounds the data sent to every task.
All series are still indexed and queried, and an oversized cell is compared in full, tile by tile.
"""

import math
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.operators import matrices
from barhouse.operators.frames import top_n_per_group
from barhouse.operators.lookup import Lookup
from barhouse.operators.vectors import ReturnVectors
from barhouse.scratch import materialize

# The fraction of the sampled queries' exact neighbours that the probed cells must contain.
TARGET_RECALL = 0.97
RECALL_SAMPLE_SIZE = 400
MIN_BUNDLES = 64

_CANDIDATE_SCHEMA = "series string, neighbour string, similarity double"
_RESULT_COLUMNS = ["series", "position", "neighbour", "similarity"]
_ASKERS, _MEMBERS = 0, 1


def similar_series(returns: DataFrame, count: int = 5) -> DataFrame:
    """Return each series' ``count`` approximate nearest neighbours with exact similarities, breaking ties by name."""
    return IvfSearch(ReturnVectors(returns), count).neighbours()


class IvfSearch:
    """Approximate inverted file (IVF) search in which each series probes its ``depth`` nearest cells.

    ``depth`` is calibrated to reach ``TARGET_RECALL`` on a query sample and to cover at least ``count`` other series.
    """

    def __init__(self, vectors: ReturnVectors, count: int):
        self._vectors = vectors
        self._count = count
        self._pivots = self._draw(2 * math.isqrt(vectors.count), "pivot")
        search_sample = partial(
            matrices.trial_search,
            count,
            self._draw(RECALL_SAMPLE_SIZE, "trial"),
            self._pivots,
        )
        exact_neighbours_df = _top_neighbours(
            vectors.rows.mapInArrow(
                search_sample, f"{_CANDIDATE_SCHEMA}, depth bigint"
            ),
            count,
        )
        required_depth = exact_neighbours_df.agg(
            F.percentile("depth", TARGET_RECALL)
        ).first()[0]
        self.depth: int = max(count + 1, math.ceil(required_depth or 0))

    def neighbours(self) -> DataFrame:
        """Find nearest neighbours by comparing each cell's members with the queries that probe it.

        In an oversized cell both sides are hash-partitioned, and each pair of partitions forms a separate tile.
        """
        assignments_df = self._visits()
        count = self._count
        side_counts = (
            F.count_if(F.col("block") == side) for side in (_ASKERS, _MEMBERS)
        )
        partition_counts = F.array(
            *(F.ceil(size / self._vectors.block_limit) for size in side_counts)
        )
        cell_lookup = Lookup(
            assignments_df.groupBy("cell")
            .agg(partition_counts.alias("parts"))
            .filter("array_min(parts) > 0"),
            ["cell"],
        )
        candidates_df = (
            cell_lookup.join(assignments_df)
            .withColumn("own", F.expr("pmod(xxhash64(series), parts[block])"))
            .withColumn("other", F.expr("explode(sequence(0, parts[1 - block] - 1))"))
            .withColumn(
                "tile",
                F.expr(
                    f"if(block = {_ASKERS}, own * parts[1] + other, other * parts[1] + own)"
                ),
            )
            .select(*assignments_df.columns, "tile")
            .groupBy("cell", "tile")
            .applyInArrow(
                lambda tile: matrices.find_nearest_neighbours(
                    count, *matrices.split_tile(tile, (_ASKERS, _MEMBERS))
                ),
                _CANDIDATE_SCHEMA,
            )
        )
        return _top_neighbours(candidates_df, count).select(*_RESULT_COLUMNS)

    def _visits(self) -> DataFrame:
        """Emit each vector once as a member of its assigned cell and once as a query for every cell it probes.

        Small cells are merged into buckets, so even a vector that probes most of them is shuffled
        no more times than there are blocks (or ``MIN_BUNDLES``, if larger).
        """
        vectors_df = self._vectors.rows
        assign_cells = partial(matrices.with_cells, self.depth, self._pivots)
        assigned_df = materialize(
            vectors_df.mapInArrow(
                assign_cells, f"{vectors_df.schema.toDDL()}, cells array<bigint>"
            )
        )
        num_buckets = max(self._vectors.blocks, MIN_BUNDLES)
        assigned_df = assigned_df.withColumn(
            "cells",
            F.array_distinct(F.transform("cells", lambda cell: cell % num_buckets)),
        )
        queries_df = assigned_df.selectExpr(
            *vectors_df.columns, f"{_ASKERS} AS block", "explode(cells) AS cell"
        )
        return queries_df.unionByName(
            assigned_df.selectExpr(
                *vectors_df.columns, f"{_MEMBERS} AS block", "cells[0] AS cell"
            )
        )

    def _draw(self, size: int, seed: str) -> pa.Table:
        """Return a deterministic, hash-based sample of at most one block of vectors."""
        size = min(max(size, 1), self._vectors.block_limit)
        sample_hash = F.xxhash64(F.lit(seed), "series")
        # Without this prefilter, every partition would send ``size`` vectors to the single task that applies the limit.
        prefiltered_df = self._vectors.rows.filter(
            sample_hash % max(1, self._vectors.count // (4 * size)) == 0
        )
        return prefiltered_df.orderBy(sample_hash).limit(size).toArrow()


def _top_neighbours(candidates_df: DataFrame, count: int) -> DataFrame:
    return top_n_per_group(
        candidates_df, count, ["series"], F.desc("similarity"), "neighbour"
    )
