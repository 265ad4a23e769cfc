"""Executor-side matrix operations on blocks of return vectors.

A block is an Arrow table with ``series`` and the parallel lists ``days`` and ``returns``. Spark
assigns pairs of blocks (tiles) to tasks; see ``vectors``.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Serialize this module with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Blocks are multiplied one row slice at a time to keep intermediate matrices small regardless of block size.
STRIP_ROWS = 256
STRIP_CELLS = 1_000_000
# A variance below this fraction of the mean square has lost too much precision to catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-3
# The last digits of a product depend on the tile shape. Rounding them off makes identical vectors tie.
_DECIMALS = 13
_NEIGHBOUR_SCHEMA = pa.schema(
    {"series": pa.string(), "neighbour": pa.string(), "similarity": pa.float64()}
)

BlockComparator = Callable[[pa.Table, pa.Table], Iterable[pa.RecordBatch]]


class _RowSlice(NamedTuple):
    """A slice of a block's vectors beginning at row ``start``, with their relevant days and median returns."""

    start: int
    vectors: pa.Table
    days: np.ndarray
    middles: np.ndarray


def split_tile(tile: pa.Table, block_ids: Sequence) -> list[pa.Table]:
    """Split a tile into the given blocks, each sorted by series. Repeated IDs return the same object."""
    blocks = {
        block_id: tile.filter(pc.equal(tile["block"], block_id)).sort_by("series")
        for block_id in set(block_ids)
    }
    return [blocks[block_id] for block_id in block_ids]


def make_tile_udf(comparator: BlockComparator) -> Callable:
    """Build an ``applyInArrow`` function that compares the blocks identified by the first two grouping keys.

    The blocks are zero-copy views of the input batches, and results are streamed as they are produced.
    """

    def process_tile(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        slices_by_block = {block_id.as_py(): [] for block_id in key[:2]}
        for batch in batches:
            block_ids = batch["block"].to_numpy()
            for start, end in pairwise(
                [*np.flatnonzero(np.diff(block_ids, prepend=-1)), len(batch)]
            ):
                slices_by_block[block_ids[start]].append(
                    batch.slice(start, end - start)
                )
        if all(slices_by_block.values()):
            blocks = [
                pa.Table.from_batches(slices) for slices in slices_by_block.values()
            ]
            yield from comparator(blocks[0], blocks[-1])

    return process_tile


def correlated(
    min_days: int, threshold: float, left: pa.Table, right: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield a tile's pairs with a correlation of at least ``threshold``, in batches of bounded size."""
    left_names, right_names = (
        block["series"].combine_chunks() for block in (left, right)
    )
    for rows, columns, day_counts, correlation in _correlations(
        left, right, min_days, threshold
    ):
        pair_names = {"one": left_names.take(rows), "other": right_names.take(columns)}
        yield pa.record_batch(
            {**pair_names, "common_days": day_counts, "correlation": correlation}
        )


def linked(
    min_days: int, threshold: float, left: pa.Table, right: pa.Table
) -> list[pa.RecordBatch]:
    """Return the degree (``links``) and connected component root (``hub``) of each correlated series in a tile.

    This is all that clustering needs, and takes one row per series instead of potentially millions of pairs.
    """
    names = (
        left["series"] if left is right else pa.concat_tables([left, right])["series"]
    )
    degrees = np.zeros(len(names), np.int64)
    roots = np.arange(len(names))
    for rows, columns, _, _ in _correlations(left, right, min_days, threshold):
        edges = np.stack([rows, columns + len(names) - len(right)])
        degrees += np.bincount(edges.ravel(), minlength=len(names))
        roots = _merge_components(roots, edges)
    components = pa.table({"series": names, "hub": names.take(roots), "links": degrees})
    return components.filter(degrees > 0).combine_chunks().to_batches()


def _merge_components(hub: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge components until both endpoints of every edge share a root, the smallest index in their component."""
    while (hub[edges[0]] != hub[edges[1]]).any():
        np.minimum.at(hub, hub[edges].max(axis=0), hub[edges].min(axis=0))
        while (hub != hub[hub]).any():
            hub = hub[hub]
    return hub


def find_nearest_neighbours(
    count: int, queries: pa.Table, candidates: pa.Table
) -> pa.Table:
    """Return the ``count`` most similar candidates for each query vector, excluding self-matches."""
    results = [_NEIGHBOUR_SCHEMA.empty_table()]
    for row_slice, similarity in _cosine_similarities(queries, candidates):
        rows = np.arange(len(row_slice))
        self_indices = np.asarray(
            pc.index_in(row_slice["series"], candidates["series"]).fill_null(-1)
        )
        similarity[rows[self_indices >= 0], self_indices[self_indices >= 0]] = -np.inf
        for _ in range(min(count, len(candidates))):
            best_indices = similarity.argmax(axis=1)
            matches = pa.table(
                [
                    row_slice["series"],
                    candidates["series"].take(best_indices),
                    similarity[rows, best_indices],
                ],
                _NEIGHBOUR_SCHEMA,
            )
            results.append(matches.filter(pc.is_finite(matches["similarity"])))
            similarity[rows, best_indices] = -np.inf
    return pa.concat_tables(results).combine_chunks()


def with_cells(
    count: int, pivots: pa.Table, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add ``cells``: the indices of each vector's ``count`` nearest pivots, nearest first."""
    for block in blocks:
        for row_slice, similarity in _cosine_similarities(block, pivots):
            yield row_slice.append_column(
                "cells",
                pa.array(list(np.argsort(-similarity, kind="stable")[:, :count])),
            )


def trial_search(
    count: int, trial: pa.Table, pivots: pa.Table, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each ``trial`` query's exact neighbours per block, with the probe count (``depth``) needed to find them."""
    cell_ranks = np.vstack(
        [
            np.argsort(-similarity, kind="stable").argsort() + 1
            for _, similarity in _cosine_similarities(trial, pivots)
        ]
    )
    for block in blocks:
        assigned_cells = np.concatenate(
            [
                similarity.argmax(axis=1)
                for _, similarity in _cosine_similarities(block, pivots)
            ]
        )
        neighbours = find_nearest_neighbours(count, trial, block)
        query_indices = pc.index_in(neighbours["series"], trial["series"])
        neighbour_indices = pc.index_in(neighbours["neighbour"], block["series"])
        yield from neighbours.append_column(
            "depth", [cell_ranks[query_indices, assigned_cells[neighbour_indices]]]
        ).to_batches()


def gram_product(
    days: np.ndarray, basis: np.ndarray, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial sum of ``A.T @ A @ basis``, one row per element. The rows of A are the vectors."""
    partial_sum = np.zeros_like(basis)
    rows_per_slice = max(1, min(STRIP_ROWS, STRIP_CELLS // len(days)))
    for block in blocks:
        for start in range(0, len(block), rows_per_slice):
            vectors = _to_dense(block.slice(start, rows_per_slice), days)[0]
            partial_sum += vectors.T @ (vectors @ basis)
    yield pa.record_batch(
        {"cell": np.arange(partial_sum.size), "share": partial_sum.ravel()}
    )


def projections(
    days: np.ndarray, weights: np.ndarray, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each vector's number of returns and its dot product with the per-day weights."""
    for block in blocks:
        lengths = np.asarray(pc.list_value_length(block["days"]), np.int64)
        return_days, returns = (
            np.asarray(pc.list_flatten(block[name])) for name in ("days", "returns")
        )
        weighted_returns = weights[np.searchsorted(days, return_days)] * returns
        loadings = np.bincount(
            np.repeat(np.arange(len(block)), lengths), weighted_returns, len(block)
        )
        yield pa.record_batch(
            {"series": block["series"], "days": lengths, "loading": loadings}
        )


def _common_days(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Return the sorted days on which two distinct series, one from each block, both have a return."""
    if left is right:
        days, series_counts = map(
            np.asarray, pc.value_counts(pc.list_flatten(left["days"])).flatten()
        )
        return np.sort(days[series_counts > 1])
    return np.intersect1d(
        *(pc.unique(pc.list_flatten(block["days"])) for block in (left, right))
    )


def _to_dense(block: pa.Table, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a dense, zero-filled matrix of returns on the given sorted days, and a 0/1 mask of observed values."""
    # Returns on any other day go into an extra last column, which is then dropped.
    columns = np.asarray(
        pc.index_in(pc.list_flatten(block["days"]), pa.array(days)).fill_null(len(days))
    )
    lengths = np.asarray(pc.list_value_length(block["days"]))
    width = len(days) + 1
    flat_indices = np.repeat(np.arange(len(block)) * width, lengths) + columns
    values, mask = np.zeros((2, len(block), width))
    values.ravel()[flat_indices], mask.ravel()[flat_indices] = (
        np.asarray(pc.list_flatten(block["returns"])),
        1,
    )
    return values[:, :-1], mask[:, :-1]


def _cosine_similarities(
    left: pa.Table, right: pa.Table
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield each row slice of ``left`` with its cosine similarities to all of ``right``. Assumes unit vectors."""
    days = _common_days(left, right)
    right_transposed = _to_dense(right, days)[0].T
    for start in range(0, len(left), STRIP_ROWS):
        row_slice = left.slice(start, STRIP_ROWS)
        yield row_slice, (_to_dense(row_slice, days)[0] @ right_transposed).round(
            _DECIMALS
        )


def _correlations(
    left: pa.Table, right: pa.Table, min_days: int, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row, column, common day count and Pearson correlation of qualifying pairs, two slices at a time.

    Both blocks are split into equally small row slices, so working memory does not depend on the size of either.
    """
    days = _common_days(left, right)
    left_slices = list(_slice_block(left, days))
    for right_slice in left_slices if left is right else _slice_block(right, days):
        slices_to_compare = [
            left_slice
            for left_slice in left_slices
            if left is not right or left_slice.start <= right_slice.start
        ]
        yield from _slice_correlations(
            slices_to_compare, right_slice, min_days, threshold
        )


def _slice_block(block: pa.Table, days: np.ndarray) -> Iterator[_RowSlice]:
    """Yield the row slices of a block that have a return on any of the given sorted days."""
    rows_per_slice = max(1, min(STRIP_ROWS, STRIP_CELLS // max(len(days), 1)))
    for start in range(0, len(block), rows_per_slice):
        vectors = block.slice(start, rows_per_slice)
        slice_days = np.intersect1d(days, pc.unique(pc.list_flatten(vectors["days"])))
        if len(slice_days):
            yield _RowSlice(
                start,
                vectors,
                slice_days,
                _row_medians(*_to_dense(vectors, slice_days)),
            )


def _slice_correlations(
    left_slices: list[_RowSlice], other: _RowSlice, min_days: int, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield qualifying pairs between each left slice and ``other``. Self-comparisons use only the upper triangle."""
    right_terms = _correlation_terms(other, other.days)
    for left_slice in left_slices:
        overlap = slice(
            *np.searchsorted(other.days, [left_slice.days[0], left_slice.days[-1] + 1])
        )
        days = other.days[overlap]
        overlap_terms = [term[:, overlap] for term in right_terms]
        if len(days) >= min_days:
            rows, columns, *stats = _find_correlated_pairs(
                _correlation_terms(left_slice, days),
                overlap_terms,
                left_slice is other,
                min_days,
                threshold,
            )
            if len(rows):
                yield rows + left_slice.start, columns + other.start, *stats


def _correlation_terms(row_slice: _RowSlice, days: np.ndarray) -> list[np.ndarray]:
    """Compute a slice's dense returns on the given days, their mask, the median-centred returns and their squares."""
    returns, mask = _to_dense(row_slice.vectors, days)
    centred = (returns - row_slice.middles) * mask
    return [returns, mask, centred, centred * centred]


def _find_correlated_pairs(
    left: list[np.ndarray],
    right: list[np.ndarray],
    upper_triangle_only: bool,
    min_days: int,
    threshold: float,
) -> tuple[np.ndarray, ...]:
    """Return the row, column, common day count and correlation of qualifying pairs, given two slices' terms.

    Multiplying by the other side's 0/1 mask restricts every sum to the pair's common days. Centring the vectors
    keeps those sums numerically stable. If the returns on the common days are far from that centre relative to
    their spread, the pair's correlation is recomputed directly.
    """
    (returns_x, mask_x, x, x_squared), (returns_y, mask_y, y, y_squared) = left, right
    count = mask_x @ mask_y.T
    sum_x = x @ mask_y.T
    sum_y = mask_x @ y.T
    scaled_sq_x = count * (x_squared @ mask_y.T)
    scaled_sq_y = count * (mask_x @ y_squared.T)
    scaled_var_x = scaled_sq_x - sum_x**2
    scaled_var_y = scaled_sq_y - sum_y**2
    with np.errstate(divide="ignore", invalid="ignore"):
        correlation = (count * (x @ y.T) - sum_x * sum_y) / np.sqrt(
            scaled_var_x * scaled_var_y
        )
    is_candidate = (count >= min_days) & (scaled_sq_x > 0) & (scaled_sq_y > 0)
    is_candidate = np.triu(is_candidate, 1) if upper_triangle_only else is_candidate
    is_unstable = is_candidate & (
        (scaled_var_x < _CANCELLATION_THRESHOLD * scaled_sq_x)
        | (scaled_var_y < _CANCELLATION_THRESHOLD * scaled_sq_y)
    )
    for row in np.flatnonzero(is_unstable.any(axis=1)):
        columns = np.flatnonzero(is_unstable[row])
        correlation[row, columns] = _pearson(
            returns_x[row], returns_y[columns], mask_x[row] * mask_y[columns]
        )
    pairs = np.nonzero(is_candidate & (correlation >= threshold))
    return *pairs, count[pairs].astype(np.int64), np.minimum(correlation[pairs], 1)


def _row_medians(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return each row's upper median as a column, or 0 if empty. Subtracting it makes a constant row exactly 0."""
    counts = mask.sum(axis=1, keepdims=True).astype(int)
    sorted_values = np.sort(np.where(mask > 0, values, np.inf), axis=1)
    return np.where(
        counts > 0, np.take_along_axis(sorted_values, counts // 2, axis=1), 0
    )


def _pearson(
    one: np.ndarray, others: np.ndarray, common_mask: np.ndarray
) -> np.ndarray:
    """Correlate one vector with each row of ``others`` over their common days; NaN if either is constant."""

    def demean(values: np.ndarray) -> np.ndarray:
        shifted = np.where(
            common_mask > 0, values - _row_medians(values, common_mask), 0
        )
        return (
            shifted
            - shifted.sum(axis=1, keepdims=True)
            / common_mask.sum(axis=1, keepdims=True)
        ) * common_mask

    x, y = demean(one), demean(others)
    with np.errstate(divide="ignore", invalid="ignore"):
        return (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
