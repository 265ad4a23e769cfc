"""Substring deduplication by content-defined chunking.

A rolling gear hash (Xia et al., "FastCDC", 2016) is computed over each text, with a chunk boundary wherever the hash
is the minimum of a sliding window. Boundaries depend only on nearby bytes: an insertion shifts only the adjacent
boundaries, and a repeated passage produces the same chunks at any offset. Splitting at minima, rather than where
the hash matches a mask, also bounds how much of a passage goes undetected at either end.

Chunking misses those ends, and misses passages of short words entirely, so word n-grams (51 words by default) are
matched too. Consecutive n-grams that share a seed, the minimum hash of their shorter word sequences (Schleimer et al.,
"Winnowing", 2003), are shuffled as one group. Individual n-grams are compared only when groups have the same seed but
different content.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from barhouse.llm.frames import null_safe_join, materialize, sanitize_text
from barhouse.llm.words import (
    blocks,
    deterministic_random,
    concat_text_bytes,
    rolling_hashes,
    run_starts,
    span_hashes,
    true_runs,
)

GEAR = deterministic_random(256, seed=2).astype(np.uint32)
# Each byte shifts the 32-bit hash by this many bits, so the hash depends only on the last 16 bytes.
GEAR_SHIFT = 2

# Key texts by id and content hash, so that spans are never applied to a different text with the same id.
_TEXT_KEY = ["doc_id", "version"]
_CHUNK_SCHEMA = (
    "doc_id long, version int, start int, end int, high long, low long, echo boolean"
)
_CLEANED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "removed_bytes": pa.int64(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "text": pa.string(),
    }
)
_WHOLE_WORDS = re.compile(rb"(?<!\S).*\s", re.DOTALL)
_WORD_BYTE_MASK = bytes(not bytes([byte]).isspace() for byte in range(256))


@dataclass(frozen=True)
class Chunker:
    """Content-defined chunker with at least one candidate cut point in every ``window`` bytes.

    Candidates less than ``least_bytes`` after the last accepted cut point are skipped. With the defaults, chunks
    average about 40 bytes.
    """

    window: int = 64
    least_bytes: int = 12

    def chunk(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each chunk's text index, start and end byte offsets, and digest as two 64-bit halves."""
        # Pad with newlines so that hashes and windows never cross into an adjacent text.
        padding = max(self.window, 32 // GEAR_SHIFT)
        data, offsets = concat_text_bytes(
            pa.concat_arrays([pa.array([""], texts.type), texts]), b"\n" * padding
        )
        text_starts = offsets[1:-1]
        text_ends = offsets[2:] - padding
        hashes = gear_hashes(data) | 1
        hashes[:-1][data[1:] & 0xC0 == 0x80] = np.iinfo(np.uint32).max
        hashes[(offsets[1:, None] - np.arange(1, padding + 1)).ravel()] = 0
        cut_points = (
            np.flatnonzero(_window_minima(hashes, self.window) & (hashes > 0)) + 1
        )
        cut_points = _enforce_min_spacing(cut_points, self.least_bytes)
        boundaries = np.sort(np.concatenate([text_starts, cut_points, text_ends]))
        within_text = (hashes[boundaries[:-1]] > 0) & (boundaries[:-1] < boundaries[1:])
        starts = boundaries[:-1][within_text]
        ends = boundaries[1:][within_text]
        content = data.tobytes()
        digests = b"".join(
            xxhash.xxh3_128_digest(content[a:b])
            for a, b in zip(starts.tolist(), ends.tolist())
        )
        rows = np.searchsorted(text_starts, starts, "right") - 1
        digest_halves = np.frombuffer(digests, np.int64).reshape(-1, 2)
        return rows, starts - text_starts[rows], ends - text_starts[rows], digest_halves


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << GEAR_SHIFT) + GEAR[byte]`` at every byte, doubling the covered span on each pass."""
    hashes, span = GEAR[data], 1
    while span * GEAR_SHIFT < 32:
        hashes[span:] += hashes[:-span] << span * GEAR_SHIFT
        span *= 2
    return hashes


def chunk_documents(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return one row per chunk with its byte range and digest (``high``, ``low``).

    ``echo`` flags chunks that already occurred earlier in the same text.
    """
    return _select_keyed_texts(docs).mapInArrow(
        partial(_chunk_batches, chunker=chunker), _CHUNK_SCHEMA
    )


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 128, chunker: Chunker = Chunker()
) -> DataFrame:
    """Return byte ranges (``start``, ``end``) of at least ``min_bytes`` that consist entirely of duplicate chunks.

    A chunk is a duplicate if it occurs in a document with a smaller id, or earlier in the same document.
    """
    spans = _merge_ranges(
        _with_owners(chunk_documents(docs, chunker)).where(_occurred_before())
    )
    return spans.where(F.col("end") - F.col("start") >= min_bytes)


def find_repeated_word_ranges(docs: DataFrame, min_words: int = 51) -> DataFrame:
    """Return word ranges (``start``, ``end``) covered by duplicate n-grams of ``min_words`` words.

    ``owner`` is the id of the document where they first occur. Words are split on any run of ASCII whitespace.
    """
    texts = _select_keyed_texts(docs)
    seed_groups = texts.mapInArrow(
        partial(_seed_group_batches, size=min_words), _CHUNK_SCHEMA
    )
    all_identical = (F.min("low") == F.max("low")).alias("alike")
    seeds = seed_groups.groupBy("high").agg(
        F.min("doc_id").alias("owner"), F.count("*").alias("copies"), all_identical
    )
    candidates = materialize(
        seed_groups.join(
            materialize(seeds.where("copies > 1").drop("copies")), "high"
        ).drop("high", "low")
    )

    ambiguous = _merge_ranges(candidates.where("NOT alike")).groupBy(_TEXT_KEY)
    ambiguous = materialize(
        ambiguous.agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    )
    ngrams = materialize(
        null_safe_join(texts, ambiguous, _TEXT_KEY).mapInArrow(
            partial(_ngram_batches, size=min_words), _CHUNK_SCHEMA
        )
    )
    matches = (
        candidates.where("alike")
        .drop("alike")
        .unionByName(_with_owners(ngrams).drop("high", "low"))
    )
    return _merge_ranges(matches.where(_occurred_before()), "owner")


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 128,
    chunker: Chunker = Chunker(),
    min_words: int = 51,
) -> DataFrame:
    """Return ``doc_id``, ``removed_bytes``, ``removed_spans`` and the deduplicated ``text`` for every row.

    Removes the ranges from ``find_repeated_spans``, trimmed to whole words where they contain whitespace, and those
    from ``find_repeated_word_ranges``. First occurrences are always kept. A single word next to a passage is also
    kept if the passage's first owner lacks it: among many copies, some share an adjacent word by chance.

    Null texts become empty strings, and long texts are chunked without truncation. Rows with the same id are never
    deduplicated against each other, so duplicate rows get identical results. Null ids sort last. Extra columns are
    ignored, and empty input returns no rows.
    """
    spans = materialize(find_repeated_spans(docs, min_bytes, chunker)).select(
        *_TEXT_KEY, F.struct("start", "end").alias("span")
    )
    passage = F.struct(F.isnull("owner").alias("last"), "owner", "start", "end")
    passages = find_repeated_word_ranges(docs, min_words).select(
        *_TEXT_KEY, passage.alias("passage")
    )
    agg_exprs = F.collect_list("span").alias("spans"), F.sort_array(
        F.collect_list("passage")
    ).alias("passages")
    duplicates = materialize(
        spans.unionByName(passages, allowMissingColumns=True)
        .groupBy(_TEXT_KEY)
        .agg(*agg_exprs)
    )
    return null_safe_join(
        _select_keyed_texts(docs), duplicates, _TEXT_KEY, "left"
    ).mapInArrow(_clean_batches, from_arrow_schema(_CLEANED_SCHEMA))


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"),
        F.hash("text").alias("version"),
        sanitize_text().alias("text"),
    )


def _with_owners(chunks: DataFrame) -> DataFrame:
    """Keep chunks that occur more than once, adding the smallest ``doc_id`` that contains each as ``owner``."""
    owners = chunks.groupBy("high", "low").agg(
        F.min("doc_id").alias("owner"), F.count("*").alias("copies")
    )
    # The owners table grows with the corpus, so it needs a shuffle join. Materializing it lets AQE split skewed keys.
    return chunks.join(
        materialize(owners.where("copies > 1").drop("copies")), ["high", "low"]
    )


def _occurred_before() -> Column:
    return F.expr("echo OR NOT doc_id <=> owner")


def _merge_ranges(ranges: DataFrame, *group_cols: str) -> DataFrame:
    """Merge adjacent or overlapping ranges that have the same text key and ``group_cols`` values."""
    window = Window.partitionBy(*_TEXT_KEY, *group_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    islands = ranges.withColumn("breaks", F.col("start") > prev_max_end).withColumn(
        "run", F.count_if("breaks").over(window)
    )
    bounds = F.min("start").alias("start"), F.max("end").alias("end")
    return islands.groupBy(*_TEXT_KEY, *group_cols, "run").agg(*bounds).drop("run")


def _sliding_reduce(reducer: np.ufunc, values: np.ndarray, window: int) -> np.ndarray:
    span = 1
    while step := min(span, window - span):
        values = reducer(values[:-step], values[step:])
        span = span + step
    return values


def _window_minima(values: np.ndarray, window: int) -> np.ndarray:
    """Return a mask of the values that are the minimum of at least one sliding window of length ``window``."""
    return (
        _sliding_reduce(
            np.maximum,
            np.pad(_sliding_reduce(np.minimum, values, window), window - 1),
            window,
        )
        == values
    )


def _enforce_min_spacing(cut_points: np.ndarray, min_spacing: int) -> np.ndarray:
    """Keep cut points that are at least ``min_spacing`` after the last accepted one.

    This way, a short phrase repeated many times produces identical chunks.
    """
    accepted, last_accepted = [], 0
    for cut_point in cut_points.tolist():
        if cut_point - last_accepted >= min_spacing:
            accepted.append(last_accepted := cut_point)
    return np.array(accepted, cut_points.dtype)


def _word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    return true_runs(np.frombuffer(text.translate(_WORD_BYTE_MASK), bool))


def _word_ngrams(texts: pa.Array, size: int) -> tuple[np.ndarray, ...]:
    """Return each ``size``-word n-gram's text index, word offset, seed, hash, and whether it starts with its seed."""
    data, offsets = concat_text_bytes(texts)
    starts, ends = _word_bounds(data.tobytes())
    word_offsets = np.searchsorted(starts, offsets)
    seed_size = size // 2 + 1
    rows = np.repeat(np.arange(len(texts)), np.diff(word_offsets))
    half_hashes = rolling_hashes(span_hashes(data, starts, ends), seed_size)
    seeds = _sliding_reduce(np.minimum, half_hashes, size - seed_size + 1)
    positions = np.flatnonzero(rows[: len(seeds)] == rows[size - 1 :])
    rows = rows[positions]
    seeds = seeds[positions]
    hashes = 3 * half_hashes[positions] + half_hashes[positions + size - seed_size]
    return (
        rows,
        positions - word_offsets[rows],
        seeds.view(np.int64),
        hashes.view(np.int64),
        half_hashes[positions] == seeds,
    )


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], chunker: Chunker
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        rows, starts, ends, digests = chunker.chunk(block["text"])
        yield _build_chunk_batch(
            block, rows, starts, ends, *np.ascontiguousarray(digests.T)
        )


def _seed_group_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per group of consecutive n-grams with the same seed (``high``), summing their hashes as ``low``."""
    for block in blocks(batches):
        rows, starts, seeds, hashes, starts_with_seed = _word_ngrams(
            block["text"], size
        )
        if len(rows):
            # End a group once the window moves past its seed, so identical n-grams in a text fall in different groups.
            group_starts = run_starts(
                rows, seeds, np.cumsum(starts_with_seed) - starts_with_seed
            )
            ends = np.maximum.reduceat(starts, group_starts) + size
            yield _build_chunk_batch(
                block,
                rows[group_starts],
                starts[group_starts],
                ends,
                seeds[group_starts],
                np.add.reduceat(hashes, group_starts),
            )


def _ngram_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per n-gram within each text's word ``ranges``."""
    for block in blocks(batches):
        rows, starts, seeds, hashes, _ = _word_ngrams(block["text"], size)
        in_range = np.zeros(len(rows), bool)
        for offset, ranges in zip(
            np.searchsorted(rows, np.arange(len(block))), block["ranges"].to_pylist()
        ):
            for word_range in ranges:
                in_range[
                    offset + word_range["start"] : offset + word_range["end"] - size + 1
                ] = True
        yield _build_chunk_batch(
            block,
            rows[in_range],
            starts[in_range],
            starts[in_range] + size,
            seeds[in_range],
            hashes[in_range],
        )


def _build_chunk_batch(
    block: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    high: np.ndarray,
    low: np.ndarray,
) -> pa.RecordBatch:
    order = np.argsort(low, kind="stable")
    is_repeat = np.ones(len(rows), bool)
    is_repeat[order[run_starts(high[order], low[order], rows[order])]] = False
    keys = {name: block[name].take(rows) for name in _TEXT_KEY}
    spans = {"start": starts.astype(np.int32), "end": ends.astype(np.int32)}
    return pa.record_batch(
        {**keys, **spans, "high": high, "low": low, "echo": is_repeat}
    )


def _clean_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        texts = block["text"].cast(pa.large_binary()).to_pylist()
        rows = zip(
            block["doc_id"].to_pylist(),
            texts,
            block["spans"].to_pylist(),
            block["passages"].to_pylist(),
        )
        yield pa.RecordBatch.from_pylist(
            [_clean_document(*row) for row in rows], _CLEANED_SCHEMA
        )


def _span_byte_ranges(
    text: bytes, spans: list[dict] | None
) -> Iterator[tuple[int, int]]:
    for span in spans or ():
        start, end = span["start"], span["end"]
        if (match := _WHOLE_WORDS.search(text, start, end)) and 2 * len(
            match[0]
        ) > end - start:
            start = match.start()
            end = end if end == len(text) else match.end()
        yield start, end


def _passage_byte_ranges(
    text: bytes, passages: list[dict] | None
) -> Iterator[tuple[int, int]]:
    """Convert word ranges, which must be sorted by owner, to byte ranges that include trailing whitespace."""
    if not passages:
        return
    word_offsets = np.append(_word_bounds(text)[0], len(text))
    removal_mask = np.zeros(len(word_offsets) - 1, bool)
    for passage in passages:
        passage_mask = removal_mask[passage["start"] : passage["end"]]
        if len(passage_mask) <= 2 or not passage_mask[1:-1].all():
            passage_mask[:] = True
    yield from zip(
        *(word_offsets[bounds].tolist() for bounds in true_runs(removal_mask))
    )


def _clean_document(
    doc_id: int | None,
    text: bytes,
    spans: list[dict] | None,
    passages: list[dict] | None,
) -> dict:
    retained_parts = []
    removed_spans = []
    position = 0
    for start, end in sorted(
        [*_span_byte_ranges(text, spans), *_passage_byte_ranges(text, passages)]
    ):
        if start > position or not removed_spans:
            retained_parts.append(text[position:start])
            removed_spans.append({"start": start})
        position = removed_spans[-1]["end"] = max(position, end)
    cleaned = b"".join([*retained_parts, text[position:]])
    return {
        "doc_id": doc_id,
        "removed_bytes": len(text) - len(cleaned),
        "removed_spans": removed_spans,
        "text": cleaned,
    }
