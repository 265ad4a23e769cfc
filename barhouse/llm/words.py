"""Vectorised access to the bytes and words of a block of texts, for use inside tasks."""

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays take some tens of times the text they describe. Blocks of this size keep them near the CPU caches.
BLOCK_BYTES = 512 * 1024
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# Lower-cases A-Z and turns every other ASCII byte that is no letter or digit into zero.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 else ord(chr(byte).lower()) * chr(byte).isalnum()
    for byte in range(256)
)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def block_ranges(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Consecutive row ranges that hold about ``block_bytes`` of text each. No text is ever cut."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    firsts = run_starts((np.cumsum(sizes) - sizes) // block_bytes).tolist()
    return map(slice, firsts, [*firsts[1:], len(texts)])


def blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows of batches with a ``text`` column, in blocks of bounded size."""
    return (
        batch[rows]
        for batch in batches
        for rows in block_ranges(batch["text"], block_bytes)
    )


def concat_text_bytes(
    texts: pa.Array, ending: bytes = b"\n"
) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of texts, each followed by ``ending``, and where each text begins, plus the end."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    ended = pc.binary_join_element_wise(
        texts, *(pa.scalar(part, pa.large_binary()) for part in (b"", ending))
    )
    bounds = np.frombuffer(ended.buffers()[1], np.int64, len(texts) + 1)
    return np.frombuffer(ended.buffers()[2], np.uint8, bounds[-1]), bounds


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def deterministic_random(count: int, seed: int) -> np.ndarray:
    """Unsigned 64-bit values that look random, and are the same on every machine and NumPy version."""
    return mix64(
        (np.arange(1, count + 1, dtype=np.uint64) + mix64(np.array([seed], np.uint64)))
        * GOLDEN_RATIO
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which a new run of equal rows begins."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(differs)


def true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of true flags starts, and where it has ended."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def ranks_within_groups(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... counted afresh within consecutive groups of the given sizes."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty span of bytes, taken eight bytes at a time."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    eights = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(7, np.uint8)), strides=(1,)
    )
    counts = (ends - starts + 7) >> 3
    ranks = ranks_within_groups(counts)
    positions = np.repeat(starts, counts) + 8 * ranks
    pieces = (
        eights[positions]
        & _LOW_BYTE_MASKS[np.minimum(np.repeat(ends, counts) - positions, 8)]
    )
    return np.add.reduceat(
        mix64(pieces + (ranks + 1).view(np.uint64) * GOLDEN_RATIO),
        np.cumsum(counts) - counts,
    )


def rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The polynomial hash of every ``size`` consecutive values."""
    count = max(len(hashes) - size + 1, 0)
    rolled = np.zeros(count, np.uint64)
    for offset in range(size):
        rolled = rolled * GOLDEN_RATIO + hashes[offset : offset + count]
    return mix64(rolled)


class HashSet:
    """Sorted 64-bit hashes behind a bitmap, which turns most absent ones away without a search."""

    _SHIFT = np.uint64(64 - 22)

    def __init__(self, hashes: np.ndarray):
        self.sorted = np.sort(hashes)

    @cached_property
    def _occupied(self) -> np.ndarray:
        occupied = np.zeros(2 ** (64 - int(self._SHIFT)), bool)
        occupied[self.sorted >> self._SHIFT] = True
        return occupied

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        found = self._occupied[(hashes >> self._SHIFT).view(np.int64)]
        likely = hashes[found]
        found[found.copy()] = (
            self.sorted.take(np.searchsorted(self.sorted, likely), mode="clip")
            == likely
        )
        return found


class Words:
    """The lower-cased words of a block of texts, in one sequence.

    A word is a run of ASCII letters, digits and any characters beyond ASCII. Null texts have none.
    """

    def __init__(self, texts: pa.Array, ascii_case_only: bool = False):
        data, text_bounds = concat_text_bytes(
            texts if ascii_case_only else pc.utf8_lower(texts)
        )
        self._data = np.frombuffer(data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8)
        self._starts, self._ends = true_runs(self._data != 0)
        # The words of text i are those from bounds[i] up to bounds[i + 1].
        self.bounds: np.ndarray = np.searchsorted(self._starts, text_bounds)
        self.counts: np.ndarray = np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        return span_hashes(self._data, self._starts, self._ends)

    def strings(self) -> pa.Array:
        offsets = np.append(0, np.cumsum(self._ends - self._starts))
        letters = self._data.tobytes().translate(None, b"\0")
        return pa.LargeStringArray.from_buffers(
            len(self._starts), pa.py_buffer(offsets), pa.py_buffer(letters)
        )

    def spelled(self, row: int, first: int = 0, end: int | None = None) -> list[bytes]:
        """The words of one text, or those of them from ``first`` up to ``end``."""
        whole = slice(self.bounds[row], self.bounds[row + 1])
        starts = self._starts[whole][first:end]
        ends = self._ends[whole][first:end]
        return (
            self._data[starts[0] : ends[-1]].tobytes().replace(b"\0", b" ").split()
            if len(starts)
            else []
        )

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all runs of ``size`` words within a text, in order, and how many each text has."""
        rolled = rolling_hashes(self.hashes(), size)
        rows = self.rows()
        return rolled[rows[: len(rolled)] == rows[size - 1 :]], np.maximum(
            self.counts - size + 1, 0
        )
