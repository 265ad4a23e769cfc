"""Improved consistent weighted sampling (Ioffe, 2010), and the weighted Jaccard similarity that it estimates."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from barhouse.llm.words import GOLDEN_RATIO, deterministic_random, mix64

# Floating-point sums depend on summation order, so a pair within this tolerance of a threshold counts as a match.
ROUNDING_TOLERANCE = 1e-9
_ELEMENT_BATCH_SIZE = 512


class WeightedSampler:
    """Weighted MinHash sampler whose collision probability for two sets equals their weighted Jaccard similarity."""

    def __init__(self, num_samples: int, seed: int = 0):
        constants = deterministic_random(10 * num_samples, seed).astype(np.uint32) | 1
        self._multipliers, self._offsets = constants.reshape(2, 5, num_samples, 1)

    def sample(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the signature: for each sample, a hash of the selected element and its quantized weight."""
        sample_ids = np.arange(self._multipliers.shape[1])
        min_costs = np.full(len(sample_ids), np.inf)
        signature = np.zeros(len(sample_ids), np.uint64)
        for offset in range(0, len(elements), _ELEMENT_BATCH_SIZE):
            batch = slice(offset, offset + _ELEMENT_BATCH_SIZE)
            # An element gets the same random values (r, c and beta in the paper) in every set, so sampling is consistent.
            bits = (
                elements[batch].astype(np.uint32) * self._multipliers + self._offsets
            ) >> 9
            uniform = (bits.view(np.int32).astype(np.float32) + 0.5) * 2.0**-23
            r = -np.log(uniform[0] * uniform[1])
            c = -np.log(uniform[2] * uniform[3])
            beta = uniform[4]
            levels = np.floor(np.log(weights[batch]).astype(np.float32) / r + beta)
            costs = np.log(c) - r * (levels - beta + 1)
            best = costs.argmin(axis=1)
            hashes = (
                elements[batch][best]
                + levels[sample_ids, best].astype(np.int64).view(np.uint64)
                * GOLDEN_RATIO
            )
            signature = np.where(costs[sample_ids, best] < min_costs, hashes, signature)
            min_costs = np.minimum(min_costs, costs[sample_ids, best])
        return mix64(signature + mix64(sample_ids.view(np.uint64)))


def link_tile(tile: pa.Table, threshold: float) -> Iterator[tuple[int, int]]:
    """Yield class id pairs forming a spanning forest of probe-member matches with similarity >= ``threshold``.

    Each row of ``tile`` is a vector from ``weighted_shingles`` with a ``class_id``, and is either a ``probe`` or a
    member. There are fewer pairs than rows, as classes that are already connected are not compared again.
    """
    totals, shared, class_ids = (
        tile[name].to_numpy().copy() for name in ("total", "shared", "class_id")
    )
    is_probe = tile["probe"].to_numpy()
    shingles = tile["shingles"].combine_chunks()
    offsets = np.append(0, np.cumsum(shingles.value_lengths()))
    shingle_ids = shingles.flatten().dictionary_encode().indices.to_numpy()
    weights = tile["weights"].combine_chunks().flatten().to_numpy()
    probe_weights = np.zeros(len(shingle_ids))
    for probe in np.flatnonzero(is_probe):
        min_overlap = (totals + totals[probe]) * (
            threshold / (1 + threshold) - ROUNDING_TOLERANCE
        )
        is_candidate = (
            ~is_probe
            & (class_ids != class_ids[probe])
            & (np.minimum(shared, shared[probe]) >= min_overlap)
        )
        if is_candidate.any():
            probe_slice = slice(offsets[probe], offsets[probe + 1])
            probe_weights[shingle_ids[probe_slice]] = weights[probe_slice]
            overlaps = np.add.reduceat(
                np.minimum(probe_weights[shingle_ids], weights), offsets[:-1]
            )
            probe_weights[shingle_ids[probe_slice]] = 0
            matched_ids = np.unique(class_ids[is_candidate & (overlaps >= min_overlap)])
            yield from (
                (int(class_ids[probe]), matched_id)
                for matched_id in matched_ids.tolist()
            )
            class_ids[np.isin(class_ids, matched_ids)] = class_ids[probe]
