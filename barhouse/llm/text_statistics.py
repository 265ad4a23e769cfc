"""Document-level statistics that distinguish prose from low-quality text in any language with space-delimited words."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from barhouse.llm.words import (
    block_ranges,
    concat_text_bytes,
    rolling_hashes,
    run_starts,
    span_hashes,
    true_runs,
)

# Each character class is measured as a fraction of the text's visible bytes.
_CHARACTER_CLASSES = {
    "capital_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "pause_share": ".,;:",
    "exclamation_share": "!?",
    "symbol_share": "#$%&*+/<=>@[\\]^_`{|}~",
}
_SENTENCE_ENDS = list(b".!?\"')")
_SHORT_WORD_BYTES = 3
_ROW_BITS = np.uint64(20)

STATISTICS = (
    "words",
    "mean_word_bytes",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "distinct_trigram_share",
    "words_per_line",
    "ended_line_share",
    "distinct_line_share",
    *_CHARACTER_CLASSES,
)


def text_statistics(text: Column) -> Column:
    """Return a struct column of all ``STATISTICS``. Every field is zero for null, empty or blank text."""

    @F.arrow_udf(", ".join(f"{name} double" for name in STATISTICS))
    def statistics(texts: pa.Array) -> pa.Array:
        block_stats = [
            compute_text_statistics(texts[rows]) for rows in block_ranges(texts)
        ]
        columns = [
            np.concatenate([np.zeros(0), *(stats[name] for stats in block_stats)])
            for name in STATISTICS
        ]
        return pa.StructArray.from_arrays(columns, STATISTICS)

    return statistics(text)


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute ``STATISTICS`` for a block of texts. Words are split on ASCII whitespace, and blank lines are ignored."""
    data, offsets = concat_text_bytes(texts)

    def sum_per_text(rows: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(rows, weights, len(texts))

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    starts, ends = true_runs(data > ord(" "))
    word_counts = np.diff(np.searchsorted(starts, offsets))
    rows = np.repeat(np.arange(len(texts)), word_counts)
    hashes = span_hashes(data, starts, ends)
    visible_bytes = sum_per_text(rows, ends - starts)
    distinct_word_rows, word_freqs = _count_hashes_per_text(rows, hashes)
    max_word_freqs = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_freqs, distinct_word_rows, word_freqs)
    repeats_previous = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    is_valid_trigram = rows[2:] == rows[:-2]
    trigram_rows, _ = _count_hashes_per_text(
        rows[2:][is_valid_trigram], rolling_hashes(hashes, 3)[is_valid_trigram]
    )

    line_bounds = np.unique(
        np.searchsorted(starts, np.append(0, np.flatnonzero(data == ord("\n"))))
    )
    line_rows = rows[line_bounds[:-1]]
    line_starts = starts[line_bounds[:-1]]
    line_ends = ends[line_bounds[1:] - 1]
    line_counts = sum_per_text(line_rows)
    distinct_line_rows, _ = _count_hashes_per_text(
        line_rows, span_hashes(data, line_starts, line_ends)
    )

    stats = {
        "words": word_counts.astype(float),
        "mean_word_bytes": safe_divide(visible_bytes, word_counts),
        "short_word_share": safe_divide(
            sum_per_text(rows[ends - starts <= _SHORT_WORD_BYTES]), word_counts
        ),
        "distinct_word_share": safe_divide(
            sum_per_text(distinct_word_rows), word_counts
        ),
        "top_word_share": safe_divide(max_word_freqs, word_counts),
        "doubled_word_share": safe_divide(
            sum_per_text(rows[1:][repeats_previous]), word_counts
        ),
        "distinct_trigram_share": safe_divide(
            sum_per_text(trigram_rows), word_counts - 2
        ),
        "words_per_line": safe_divide(word_counts, line_counts),
        "ended_line_share": safe_divide(
            sum_per_text(line_rows[np.isin(data[line_ends - 1], _SENTENCE_ENDS)]),
            line_counts,
        ),
        "distinct_line_share": safe_divide(
            sum_per_text(distinct_line_rows), line_counts
        ),
    }
    content = data.tobytes()
    for name, characters in _CHARACTER_CLASSES.items():
        in_class = np.frombuffer(
            content.translate(bytes(chr(byte) in characters for byte in range(256))),
            bool,
        )
        stats[name] = safe_divide(
            np.diff(np.searchsorted(np.flatnonzero(in_class), offsets)), visible_bytes
        )
    return stats


def _count_hashes_per_text(
    rows: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct hash in each text."""
    keys = np.sort(rows.astype(np.uint64) << (64 - _ROW_BITS) | hashes >> _ROW_BITS)
    group_starts = run_starts(keys)
    return (keys[group_starts] >> (64 - _ROW_BITS)).astype(np.int64), np.diff(
        group_starts, append=len(keys)
    )
