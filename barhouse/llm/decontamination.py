"""Detect benchmark contamination in a corpus, including near matches with word-level edits.

The benchmark is indexed with ``walk_index`` and broadcast to executors, so the corpus is never shuffled. Each
candidate from the index is then verified by exact edit distance, so there are no false positives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from barhouse.llm.alignment import find_matches, merge_ranges
from barhouse.llm.frames import (
    TEXT_KEY,
    null_safe_join,
    select_keyed_texts,
    materialize,
    text_version,
    sanitize_text,
    exclude_by_text_key,
)
from barhouse.llm.walk_index import WalkIndex
from barhouse.llm.words import Words, blocks

# Walks lose alignment over long sequences, so longer items are indexed as multiple windows. At least one window has
# no more than its proportional share of the edits, and matching it triggers verification of the whole item.
MAX_WINDOW_WORDS = 64
_LEAK_SCHEMA = pa.schema(
    dict.fromkeys([*TEXT_KEY, "item_id", "first_word", "end_word", "edits"], pa.int64())
)


@dataclass(frozen=True)
class LeakSettings:
    # Maximum word-level edit distance for a span to count as a leak, as a fraction of the item's word count.
    edit_share: float = 0.2
    # Target recall for leaks at the maximum edit distance. Exact matches are always found.
    recall: float = 0.99
    # Limits the data collected and broadcast at once. Larger benchmarks are searched one slice at a time.
    slice_bytes: int = 4 * 1024**2
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.edit_share <= 0.3 or not 0 < self.recall < 1:
            raise ValueError(
                "edit_share must be from 0 to 0.3, and recall between 0 and 1"
            )


def find_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return one row per benchmark match: ``doc_id``, ``item_id``, ``first_word``, ``end_word`` and ``edits``.

    ``benchmark_df`` must have ``item_id`` and ``text``. Matching ignores case and punctuation; word offsets are 0-based.

    Null and empty texts never match, and long texts are not truncated. Null ids are preserved. Duplicate documents
    or items produce duplicate rows; among overlapping matches of an item, the one with the fewest edits is kept.
    Extra columns are ignored, and the result is empty if either input is empty.
    """
    return _find_leaks_by_text_key(docs_df, benchmark_df, settings).drop("version")


def flag_documents(
    docs_df: DataFrame, benchmark_df: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and a ``leaks`` array of its ``find_leaks`` matches.

    Each row is evaluated on its own text, even if its id is null or shared with other texts.
    """
    spans = F.sort_array(
        F.collect_set(F.struct("first_word", "end_word", "item_id", "edits"))
    )
    leaks_df = materialize(
        _find_leaks_by_text_key(docs_df, benchmark_df, settings)
        .groupBy(TEXT_KEY)
        .agg(spans.alias("leaks"))
    )
    flagged_df = null_safe_join(
        select_keyed_texts(docs_df).select(TEXT_KEY), leaks_df, TEXT_KEY, "left"
    )
    return flagged_df.selectExpr(
        "doc_id",
        "leaks IS NOT NULL AS contaminated",
        "coalesce(leaks, array()) AS leaks",
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop the rows that ``flag_documents`` marks as contaminated, preserving all columns."""
    return exclude_by_text_key(
        docs_df,
        _find_leaks_by_text_key(docs_df, benchmark_df, settings),
        text_version(),
    )


def _find_leaks_by_text_key(
    docs_df: DataFrame, benchmark_df: DataFrame, settings: LeakSettings
) -> DataFrame:
    texts_df = select_keyed_texts(docs_df)
    items_df = benchmark_df.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    )
    total_bytes = items_df.agg(F.zeroifnull(F.sum(F.octet_length("text") + 8))).first()[
        0
    ]
    num_slices = max(math.ceil(total_bytes / settings.slice_bytes), 1)
    slices = (
        items_df.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(num_slices)) == i)
        for i in range(num_slices)
    )
    return reduce(
        DataFrame.union,
        (
            _search_benchmark(texts_df, _BenchmarkIndex(slice_df.toArrow(), settings))
            for slice_df in slices
        ),
    )


class _BenchmarkIndex:
    """Search index over one slice of the benchmark."""

    def __init__(self, items: pa.Table, settings: LeakSettings):
        items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
        self._ids = items["item_id"].to_pylist()
        self._edit_share = settings.edit_share
        self._words = Words(items["text"].combine_chunks())
        windows, self._origins = [], []
        for item, hashes in enumerate(
            np.split(self._words.hashes(), self._words.bounds[1:-1])
        ):
            num_windows = math.ceil(len(hashes) / MAX_WINDOW_WORDS)
            for window in range(num_windows):
                offset = len(hashes) * window // num_windows
                end = len(hashes) * (window + 1) // num_windows
                windows.append(hashes[offset:end])
                self._origins.append((item, offset, len(hashes)))
        self._index = (
            WalkIndex(windows, settings.edit_share, settings.recall, settings.seed)
            if windows
            else None
        )

    def leaks(self, block: pa.RecordBatch) -> Iterator[tuple]:
        if self._index is None:
            return
        words = Words(block["text"])
        for (row, item), start, end in merge_ranges(self._suspected_ranges(words)):
            pattern = self._words.spelled(item)
            key = [block[name][row].as_py() for name in TEXT_KEY]
            for match in find_matches(
                pattern,
                words.spelled(row, start, end),
                int(self._edit_share * len(pattern)),
            ):
                yield *key, self._ids[
                    item
                ], start + match.first, start + match.end, match.edits

    def _suspected_ranges(
        self, words: Words
    ) -> Iterator[tuple[tuple[int, int], int, int]]:
        starts, windows = self._index.candidates(words.hashes()).T
        rows = np.searchsorted(words.bounds, starts, "right") - 1
        for row, start, window in zip(
            rows.tolist(), (starts - words.bounds[rows]).tolist(), windows.tolist()
        ):
            item, offset, item_length = self._origins[window]
            padding = 2 * int(self._edit_share * item_length)
            if start - offset + padding >= 0:
                yield (row, item), max(
                    start - offset - padding, 0
                ), start - offset + item_length + padding


def _search_benchmark(texts_df: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield pa.RecordBatch.from_struct_array(
                pa.array(list(index.leaks(block)), pa.struct(_LEAK_SCHEMA))
            )

    return materialize(
        texts_df.mapInArrow(search_partition, from_arrow_schema(_LEAK_SCHEMA))
    )
