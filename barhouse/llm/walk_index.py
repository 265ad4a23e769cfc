"""Locality-sensitive hashing for edit distance, by the random-walk embedding of Chakraborty, Goldenberg and Koucký.

At each step a walk emits the current word, then advances or stays according to a random bit derived from the word
and the step. Walks over similar sequences diverge at an edit but tend to realign, so a small edit distance maps to a
small Hamming distance between their outputs. A few sampled coordinates of a walk form a hash key, and the process is
repeated with independent random bits and samples (Zhang and Zhang, "EmbedJoin", 2017).
"""

from collections.abc import Iterator, Sequence

import numpy as np

from barhouse.llm.words import (
    GOLDEN_RATIO,
    HashSet,
    deterministic_random,
    mix64,
    ranks_within_groups,
    rolling_hashes,
)

SAMPLED_COORDINATES = 3
MAX_REPETITIONS = 512
CALIBRATION_TRIALS = 1_000
# Maximum walks per batch, which bounds the size of the positions array.
_WALK_BATCH_SIZE = 16_384


class Embedding:
    """Hash multipliers and sampled coordinates for each repetition, for windows of up to ``longest`` words."""

    def __init__(self, repetitions: int, longest: int, seed: int):
        # A walk takes two steps per word on average.
        self.repetitions = repetitions
        self.steps = 2 * longest + SAMPLED_COORDINATES
        multipliers, priorities = (
            deterministic_random(repetitions * self.steps, 2 * seed + i) for i in (0, 1)
        )
        self._coins = (
            (multipliers | np.uint64(1)).reshape(repetitions, -1).T[:, :, None].copy()
        )
        # Sample each window at the highest-priority steps for which its walk is still in bounds. Windows of
        # similar size then share a sample, and one walk per start position covers all window sizes.
        steps_by_priority = np.argsort(
            priorities.reshape(repetitions, -1), axis=1
        ).tolist()
        samples: dict[tuple[int, ...], int] = {}
        self._sample_for = np.zeros((repetitions, self.steps + 1), np.int64)
        for repetition, steps in enumerate(steps_by_priority):
            limit = self.steps
            while limit:
                steps = [step for step in steps if step < limit]
                selected = (steps * SAMPLED_COORDINATES)[:SAMPLED_COORDINATES]
                self._sample_for[repetition, : limit + 1] = samples.setdefault(
                    (repetition, *selected), len(samples)
                )
                limit = max(selected)
        self._samples = np.array(list(samples))

    def walk(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each batch's slice of ``starts`` and the positions visited, indexed by [step, repetition, start]."""
        batch_size = _WALK_BATCH_SIZE // self.repetitions
        for offset in range(0, len(starts), batch_size):
            batch = slice(offset, offset + batch_size)
            positions = np.empty(
                (self.steps, self.repetitions, len(starts[batch])), np.int64
            )
            positions[0] = starts[batch]
            for step in range(1, self.steps):
                hashes = (
                    symbols.take(positions[step - 1], mode="clip") * self._coins[step]
                )
                np.add(
                    positions[step - 1],
                    (hashes >> np.uint64(63)).view(np.int64),
                    out=positions[step],
                )
            yield batch, positions

    def keys(
        self, symbols: np.ndarray, positions: np.ndarray, sample_ids: np.ndarray
    ) -> np.ndarray:
        """Return each walk's hash key for each row of ``sample_ids``, which has one column or one per start."""
        repetitions, *steps = np.moveaxis(self._samples[sample_ids], -1, 0)
        keys = sample_ids.astype(np.uint64)
        walk_ids = np.arange(positions.shape[2])
        for step in steps:
            keys = keys * GOLDEN_RATIO + symbols.take(
                positions[step, repetitions, walk_ids], mode="clip"
            )
        return mix64(keys)

    def embed(
        self, windows: Sequence[np.ndarray], sample_ids: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sample ids and keys, indexed by [repetition, window]. Samples are chosen per window unless given."""
        sizes = np.array([len(window) for window in windows])
        symbols = np.concatenate(windows)
        ends = np.cumsum(sizes)
        selected_ids, keys = [], []
        for batch, positions in self.walk(symbols, ends - sizes):
            default_ids = np.take_along_axis(
                self._sample_for, (positions < ends[batch]).sum(axis=0), axis=1
            )
            selected_ids.append(
                default_ids if sample_ids is None else sample_ids[:, batch]
            )
            keys.append(self.keys(symbols, positions, selected_ids[-1]))
        return np.hstack(selected_ids), np.hstack(keys)


class WalkIndex:
    """LSH index that finds candidate matches of ``windows`` in word hashes, up to an edit ratio of ``edit_share``."""

    def __init__(
        self,
        windows: Sequence[np.ndarray],
        edit_share: float,
        recall: float,
        seed: int = 0,
    ):
        sizes = sorted({len(window) for window in windows})
        self.embedding = Embedding(
            calibrate_repetitions(recall, windows, edit_share, seed), sizes[-1], seed
        )
        sample_ids, keys = self.embedding.embed(windows)
        self._samples = np.unique(sample_ids)[:, None]
        self._keys = HashSet(keys.ravel())
        self._window_of_key = np.argsort(keys.ravel()) % len(windows)
        self._edits = {size: int(edit_share * size) for size in sizes}
        self._pairs = HashSet(
            np.concatenate([rolling_hashes(window, 2) for window in windows])
        )
        self._lone_words = HashSet(
            np.array([window[0] for window in windows if len(window) == 1], np.uint64)
        )

    def candidates(self, symbols: np.ndarray) -> np.ndarray:
        """Return distinct (start, window index) rows where a walk from the start shares a key with the window."""
        starts = self._possible_starts(symbols)
        matches = [np.zeros(0, np.int64)]
        for batch, positions in self.embedding.walk(symbols, starts):
            keys = self.embedding.keys(symbols, positions, self._samples)
            hit = self._keys.holds(keys)
            low, high = (
                np.searchsorted(self._keys.sorted, keys[hit], side)
                for side in ("left", "right")
            )
            window_ids = self._window_of_key[
                np.repeat(low, high - low) + ranks_within_groups(high - low)
            ]
            matches.append(
                np.unique(
                    np.repeat(starts[batch][np.nonzero(hit)[1]], high - low) << 32
                    | window_ids
                )
            )
        return np.column_stack(np.divmod(np.concatenate(matches), 1 << 32))

    def _possible_starts(self, symbols: np.ndarray) -> np.ndarray:
        """Prune start positions followed by too few indexed bigrams, with no false negatives.

        An edit changes at most two bigrams. This count filter skips the walks for nearly all of a typical text.
        """
        is_indexed = np.append(self._pairs.holds(rolling_hashes(symbols, 2)), False)[
            : len(symbols)
        ]
        if 1 in self._edits:
            is_indexed |= self._lone_words.holds(symbols)
        prefix_sums = np.cumsum(
            np.pad(is_indexed, (1, 2 * max(self._edits))), dtype=np.uint16
        )
        is_candidate = np.zeros(len(symbols), bool)
        for size, max_edits in self._edits.items():
            match_counts = (
                prefix_sums[size + max_edits :][: len(symbols)]
                - prefix_sums[: len(symbols)]
            )
            is_candidate |= match_counts >= max(size - 1 - 2 * max_edits, 1)
        return np.flatnonzero(is_candidate)


def calibrate_repetitions(
    recall: float, windows: Sequence[np.ndarray], edit_share: float, seed: int
) -> int:
    """Estimate the repetitions needed to reach ``recall`` on window copies with the maximum allowed random edits."""
    rng = np.random.default_rng(seed)
    longest = max(map(len, windows))
    originals = [
        windows[index] for index in rng.integers(len(windows), size=CALIBRATION_TRIALS)
    ]
    edited = [
        _apply_random_edits(window, int(edit_share * len(window)), longest, rng)
        for window in originals
    ]
    repetitions = 32
    while repetitions <= MAX_REPETITIONS:
        embedding = Embedding(repetitions, longest, seed)
        sample_ids, keys = embedding.embed(originals)
        cumulative_recall = np.logical_or.accumulate(
            keys == embedding.embed(edited, sample_ids)[1]
        ).mean(axis=1)
        if cumulative_recall[-1] >= recall:
            return int(np.argmax(cumulative_recall >= recall)) + 1
        repetitions *= 2
    raise ValueError(
        f"{MAX_REPETITIONS} repetitions do not reach a recall of {recall}: allow fewer edits"
    )


def _apply_random_edits(
    window: np.ndarray, num_edits: int, padding: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random substitutions, insertions and deletions to a window, then pad it with random words."""
    words = window.tolist()
    random_words = rng.integers(
        2**64, size=num_edits + padding, dtype=np.uint64
    ).tolist()
    for edit_type in rng.integers(3, size=num_edits):
        index = rng.integers(len(words))
        words[index : index + 1] = (
            [random_words.pop()],
            [random_words[0], words[index]],
            [],
        )[edit_type]
    return np.array(words + random_words, np.uint64)
