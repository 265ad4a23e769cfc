"""Order-dependent operations on series that may be too large for a single task.

A window partitioned only by series would sort the whole series in one task. Instead, large series
are split into ``Chunks``. The window runs within each chunk, and state is propagated across chunks
through a summary of one or two rows per chunk. If no series is split, this reduces to a plain window.
"""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barhouse.operators.chunks import Chunks, Sizes
from barhouse.operators.frames import union_all
from barhouse.operators.lookup import Lookup
from barhouse.scratch import materialize

# An aggregate that can also be applied to its own partial results, such as F.sum, F.min or F.max.
AggregateFunction = Callable[[str], Column]


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_window(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows strictly before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


class Ordering:
    """Ordered window operations per key, with large keys split into chunks.

    Chunk boundaries are computed from the key and order columns of ``source``. Pass the cheapest
    DataFrame with the same distribution as the data to be ordered, such as unparsed lines.

    In the DataFrames passed to the operations, ``order`` must be unique within a key and start with
    a non-null column. Use ``one_per_place`` to deduplicate on the key and order columns.
    """

    def __init__(
        self,
        source: DataFrame,
        order: Sequence[str],
        keys: Sequence[str] = ("series",),
        chunk_rows: int | None = None,
        sizes: Sizes | None = None,
    ):
        self.order = list(order)
        self.keys = list(keys)
        self.chunks = Chunks(source, keys, order, chunk_rows, sizes)

    def gather(self, source: DataFrame) -> DataFrame:
        """Repartition ``source`` by key if no key needs chunking, so later per-key steps share one shuffle."""
        return source if self.chunks.needed else source.repartition(*self.keys)

    def one_per_place(self, source: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate by the key and order columns. Heavily duplicated rows are combined before the shuffle."""
        return self.gather(source).groupBy(*self.keys, *self.order).agg(*aggregates)

    def last_known(self, df: DataFrame, columns: Collection[str]) -> DataFrame:
        """Add ``last_<column>``: the column's latest non-null value in a strictly earlier row."""
        return self._last_known(
            df, columns, self._summaries(df, self._closing_values(columns))
        )

    def forward_fill(self, df: DataFrame, columns: Collection[str]) -> DataFrame:
        """Forward fill nulls in ``columns`` and count the values filled per row in ``filled_fields``."""
        return _apply_forward_fill(self.last_known(df, columns), columns)

    def running(
        self,
        df: DataFrame,
        forward: Mapping[str, AggregateFunction],
        backward: Mapping[str, AggregateFunction] | None = None,
    ) -> DataFrame:
        """Replace columns with cumulative aggregates: ``forward`` ones in order, ``backward`` ones in reverse."""
        scans = [
            (name, agg_func, name not in forward)
            for name, agg_func in {**forward, **(backward or {})}.items()
        ]
        seeds = self._summaries(
            df, {name: agg_func(name) for name, agg_func, _ in scans}
        )
        if seeds is not None:
            seeds = seeds.withColumns(
                {
                    name: agg_func(name).over(
                        preceding_window(self._across_chunks(reverse))
                    )
                    for name, agg_func, reverse in scans
                }
            )
        running_cols = {
            name: agg_func(name).over(cumulative_window(self._inside_chunk(reverse)))
            for name, agg_func, reverse in scans
        }
        return self._seeded(df, seeds, running_cols)

    def running_totals(self, df: DataFrame, amounts: Mapping[str, Column]) -> DataFrame:
        """Add a cumulative sum column for each expression in ``amounts``."""
        return self.running(
            df.withColumns(dict(amounts)), dict.fromkeys(amounts, F.sum)
        )

    def tail(
        self, df: DataFrame, num_rows: int, fill: Collection[str] = ()
    ) -> DataFrame:
        """Return the last ``num_rows`` rows of each key, numbered from the end in ``from_end``.

        The ``fill`` columns are forward filled from all earlier rows. Only chunks that overlap
        the tail are shuffled; the others contribute only their summaries.
        """
        summaries = self._summaries(
            df, {**self._closing_values(fill), "_size": F.count("*")}
        )
        tail_df = df.withColumn("_later", F.lit(0))
        if summaries is not None:
            summaries = materialize(summaries)
            chunk_key = [*self.keys, "_chunk"]
            later_row_count = (
                F.sum("_size")
                .over(preceding_window(self._across_chunks(backward=True)))
                .alias("_later")
            )
            joined = Lookup(
                summaries.select(*chunk_key, later_row_count), chunk_key
            ).join(self._chunked(df), "left")
            tail_df = joined.fillna(0, "_later").filter(F.col("_later") < num_rows)
        tail_df = self._chunked(tail_df)
        if fill:
            tail_df = _apply_forward_fill(
                self._last_known(tail_df, fill, summaries), fill
            )
        chunk_window = self._inside_chunk()
        chunk_size = F.count("*").over(
            chunk_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        numbered = tail_df.withColumn(
            "from_end",
            (F.col("_later") + chunk_size - F.row_number().over(chunk_window) + 1).cast(
                "int"
            ),
        )
        return numbered.filter(F.col("from_end") <= num_rows).drop("_chunk", "_later")

    def runs(self, df: DataFrame, value_col: str, min_length: int = 1) -> DataFrame:
        """Return ``run_start``, ``run_end`` and ``length`` for each run of consecutive equal values in ``value_col``."""
        chunk_window = self._inside_chunk()
        segments = (
            self._chunked(df)
            .withColumn("_starts", _differs_from_previous(value_col, chunk_window))
            .withColumn(
                "_piece", F.count_if("_starts").over(cumulative_window(chunk_window))
            )
            .groupBy(*self.keys, "_chunk", "_piece", value_col)
            .agg(
                F.min(self.order[0]).alias("run_start"),
                F.max(self.order[0]).alias("run_end"),
                F.count("*").alias("length"),
            )
        )
        runs = (
            self._join_pieces(segments, value_col, min_length)
            if self.chunks.needed
            else segments.drop("_chunk", "_piece")
        )
        return runs.filter(F.col("length") >= min_length)

    def _join_pieces(
        self, segments: DataFrame, value_col: str, min_length: int
    ) -> DataFrame:
        """Merge run segments that were split at chunk boundaries.

        A chunk's interior segments are already complete runs and get their own window partition
        (``_lane``). Only its first and last segments are compared with those of the key's other chunks.
        """
        segment_id = F.col("_piece")
        chunk_window = self._whole_chunk()
        is_interior = (segment_id > F.min(segment_id).over(chunk_window)) & (
            segment_id < F.max(segment_id).over(chunk_window)
        )
        merge_window = Window.partitionBy(*self.keys, "_lane").orderBy(
            "_chunk", "_piece"
        )
        return (
            segments.withColumn("_lane", F.when(is_interior, F.col("_chunk")))
            .filter(F.isnull("_lane") | (F.col("length") >= min_length))
            .withColumn(
                "_starts",
                _differs_from_previous(value_col, merge_window)
                | ~_differs_from_previous("_chunk", merge_window),
            )
            .withColumn(
                "_run", F.count_if("_starts").over(cumulative_window(merge_window))
            )
            .groupBy(*self.keys, "_lane", "_run", value_col)
            .agg(
                F.min("run_start").alias("run_start"),
                F.max("run_end").alias("run_end"),
                F.sum("length").alias("length"),
            )
            .drop("_lane", "_run")
        )

    def _last_known(
        self, df: DataFrame, columns: Collection[str], summaries: DataFrame | None
    ) -> DataFrame:
        seeds = None
        if summaries is not None:
            summary_window = preceding_window(self._across_chunks())
            seed_cols = (
                F.last(name, ignorenulls=True).over(summary_window).alias(name)
                for name in columns
            )
            seeds = summaries.select(*self.keys, "_chunk", *seed_cols)
        chunk_window = preceding_window(self._inside_chunk())
        last_values = {
            f"last_{name}": F.last(name, ignorenulls=True).over(chunk_window)
            for name in columns
        }
        return self._seeded(df, seeds, last_values)

    def _closing_values(self, columns: Collection[str]) -> dict[str, Column]:
        sort_key = (
            f"struct({', '.join(self.order)})" if len(self.order) > 1 else self.order[0]
        )
        return {
            name: F.expr(f"max_by(`{name}`, if(`{name}` IS NULL, NULL, {sort_key}))")
            for name in columns
        }

    def _chunked(self, df: DataFrame) -> DataFrame:
        return (
            df
            if "_chunk" in df.columns
            else df.withColumn("_chunk", self.chunks.number)
        )

    def _summaries(
        self, df: DataFrame, aggregates: Mapping[str, Column]
    ) -> DataFrame | None:
        """Aggregate the split keys to one row per chunk. Return None if no key is split."""
        if not self.chunks.needed:
            return None
        grouped = self._chunked(df.filter(self.chunks.is_cut)).groupBy(
            *self.keys, "_chunk"
        )
        return grouped.agg(
            *(aggregate.alias(name) for name, aggregate in aggregates.items())
        )

    def _seeded(
        self, df: DataFrame, seeds: DataFrame | None, window_cols: dict[str, Column]
    ) -> DataFrame:
        """Evaluate window expressions, starting each chunk with a seed row that summarizes the key's other chunks."""
        if seeds is None:
            result = self._chunked(df).withColumns(window_cols)
        else:
            result = (
                union_all([self._chunked(df), seeds])
                .withColumns(window_cols)
                .filter(F.isnotnull(self.order[0]))
            )
        return result if "_chunk" in df.columns else result.drop("_chunk")

    def _whole_chunk(self) -> WindowSpec:
        # Partition by chunk first: sorting is fastest when the leading column has high cardinality.
        return Window.partitionBy("_chunk", *self.keys)

    def _inside_chunk(self, backward: bool = False) -> WindowSpec:
        """Return the ordered window for a chunk. The seed row has a null sort key and sorts first in either direction."""
        first_col, *other_cols = self.order
        order = (
            [F.desc_nulls_first(first_col), *map(F.desc, other_cols)]
            if backward
            else self.order
        )
        return self._whole_chunk().orderBy(*order)

    def _across_chunks(self, backward: bool = False) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(
            F.desc("_chunk") if backward else "_chunk"
        )


def order_by_time(bars: DataFrame, *tie_breakers: str) -> Ordering:
    """Return an ``Ordering`` that sorts each series by ``ts``."""
    return Ordering(bars, ("ts", *tie_breakers))


def order_by_line(
    lines: DataFrame, chunk_rows: int | None = None, sizes: Sizes | None = None
) -> Ordering:
    """Return an ``Ordering`` that sorts each archive by line number."""
    return Ordering(lines, ("line_no",), chunk_rows=chunk_rows, sizes=sizes)


def _apply_forward_fill(df: DataFrame, columns: Collection[str]) -> DataFrame:
    last_cols = {name: f"last_{name}" for name in columns}
    fill_count_sql = " + ".join(
        f"int(`{name}` IS NULL AND `{last_col}` IS NOT NULL)"
        for name, last_col in last_cols.items()
    )
    filled_cols = {
        name: F.expr(f"coalesce(`{name}`, `{last_col}`)")
        for name, last_col in last_cols.items()
    }
    return df.withColumns(
        {**filled_cols, "filled_fields": F.expr(fill_count_sql)}
    ).drop(*last_cols.values())


def _differs_from_previous(column: str, window: WindowSpec) -> Column:
    return ~F.col(column).eqNullSafe(F.lag(column).over(window))
