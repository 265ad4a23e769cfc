"""Split long series into consecutive chunks of roughly equal size.

Fixed time boundaries would skew chunk sizes for bursty data, so boundaries are sampled from the
rows, as in range partitioning. They only affect how work is distributed, never the results.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barhouse.functions.times import epoch_micros
from barhouse.schemas import TIME

CHUNK_ROWS = 100_000
# Caps the boundary list, which is embedded in the query plan. Chunks grow if more would be needed.
MOST_CUTS = 50_000
SAMPLES_PER_CHUNK = 16

# Row counts precomputed by the caller: (total rows, maximum rows per key). None for empty input.
Sizes = tuple[int | None, int | None]


class Chunks:
    """Range partitioning of each key's rows by ``order``, whose columns are timestamps, integers or booleans.

    needed: whether any key exceeds the target chunk size.
    is_cut: whether a row's key is split into multiple chunks.
    number: a row's chunk ID, non-decreasing in sort order within a key.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        chunk_rows: int | None = None,
        sizes: Sizes | None = None,
    ):
        key_hash_sql = f"xxhash64({', '.join(keys)}) div 2"
        key_hash = F.expr(key_hash_sql)
        total_rows, max_key_rows = (
            sizes
            or df.groupBy(key_hash)
            .count()
            .selectExpr("sum(count)", "max(count)")
            .first()
        )
        chunk_rows = max(chunk_rows or CHUNK_ROWS, (total_rows or 0) // MOST_CUTS)
        self.needed: bool = (max_key_rows or 0) > chunk_rows
        self.is_cut: Column = F.lit(False)
        self.number: Column = key_hash
        if self.needed:
            dtypes = dict(df.dtypes)
            sort_key = F.array(
                key_hash,
                *(
                    epoch_micros(c) if dtypes[c] == TIME else F.col(c).cast("bigint")
                    for c in order
                ),
            )
            if boundaries := _sample_boundaries(
                df.select(sort_key.alias("place")), chunk_rows
            ):
                self.is_cut = F.expr(
                    f"{key_hash_sql} IN ({', '.join(sorted({str(boundary[0]) for boundary in boundaries}))})"
                )
                self.number = key_hash + F.when(
                    self.is_cut, _search_boundaries(sort_key, boundaries)
                ).otherwise(0)


def _sample_boundaries(sort_keys: DataFrame, chunk_rows: int) -> list[list[int]]:
    """Return roughly every ``chunk_rows``-th distinct sort key per key, in order. Each starts with the key hash.

    The caller chooses ``chunk_rows`` so that there are at most about ``MOST_CUTS`` boundaries.
    """
    sample_interval = max(1, chunk_rows // SAMPLES_PER_CHUNK)
    sample_df = sort_keys.filter(F.xxhash64("place") % sample_interval == 0).distinct()
    row_number = F.row_number().over(
        Window.partitionBy(F.get("place", 0)).orderBy("place")
    )
    boundaries = sample_df.withColumn("number", row_number).filter(
        F.col("number") % (chunk_rows // sample_interval) == 0
    )
    return boundaries.agg(F.sort_array(F.collect_list("place"))).first()[0]


def _search_boundaries(place: Column, boundaries: list[list[int]]) -> Column:
    """Count the sorted boundaries at or before the sort key ``place`` using binary search."""
    # Passing the list as JSON takes a single JVM call, and it is parsed once during plan optimisation.
    boundary_array = F.from_json(F.lit(json.dumps(boundaries)), "array<array<bigint>>")
    steps = F.lit([2**power for power in reversed(range(len(boundaries).bit_length()))])

    def search(target: Column) -> Column:
        def advance(offset: Column, step: Column) -> Column:
            return F.when(
                F.get(boundary_array, offset + step - 1) <= target, offset + step
            ).otherwise(offset)

        return F.aggregate(steps, F.lit(0), advance)

    # The one-element array binds the sort key to a lambda variable so it is not recomputed at every step.
    return F.get(F.transform(F.array(place), search), 0)
