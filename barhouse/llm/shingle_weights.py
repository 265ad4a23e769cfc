"""TF-IDF weights of word shingles, with exact document frequencies over the whole corpus.

There are about as many shingles as words, and most occur in only one document. They are therefore shuffled as packed
arrays rather than rows, and only shared shingles are returned. A document's unique shingles all have the same known
IDF and cannot match another document, so only their total weight is kept.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.llm.frames import materialize
from barhouse.llm.words import (
    BLOCK_BYTES,
    HashSet,
    Words,
    blocks,
    mix64,
    rolling_hashes,
    run_starts,
)

POSTINGS_PER_BUCKET = 500_000
# Caps the number of hot (very frequent) shingles that are salted across all buckets. Does not affect results.
MAX_HOT_SHINGLES = 250_000
_HOT_SHARE_OF_BUCKET = 0.05
_HOT_SAMPLE_HITS = 8
_POSTING_COLUMNS = ["doc_id", "shingle", "count"]
_POSTING_SCHEMA = "doc_id long, shingle long, count int"


def shingle_counts(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and occurrence count of each distinct shingle in each text.

    A text with at least one word but fewer than ``size`` is treated as a single shingle.
    """
    words = Words(texts)
    word_hashes = words.hashes()
    window_hashes = rolling_hashes(word_hashes, size)
    shingle_arrays = [np.zeros(0, np.uint64)]
    for offset, num_words in zip(words.bounds.tolist(), words.counts.tolist()):
        if num_words >= size:
            shingle_arrays.append(
                np.sort(window_hashes[offset : offset + num_words - size + 1])
            )
        elif num_words:
            shingle_arrays.append(
                rolling_hashes(word_hashes[offset : offset + num_words], num_words)
            )
    shingles = np.concatenate(shingle_arrays)
    rows = np.repeat(np.arange(len(texts)), num_shingles(words.counts, size))
    group_starts = run_starts(rows, shingles)
    return (
        rows[group_starts],
        shingles[group_starts],
        np.diff(group_starts, append=len(rows)),
    )


def num_shingles(word_counts: np.ndarray, size: int) -> np.ndarray:
    return np.maximum(word_counts - size + 1, word_counts > 0)


def weighted_shingles(
    texts: DataFrame,
    lengths: DataFrame,
    size: int,
    postings_per_bucket: int = POSTINGS_PER_BUCKET,
) -> DataFrame:
    """Return the TF-IDF vector of each text that shares a shingle with another text.

    ``texts`` has ``doc_id`` and ``text``; ``lengths`` has the shingle count (``length``) of each ``doc_id``. A
    shingle's weight is its count times ``1 + ln((1 + num_docs) / (1 + document_frequency))``. The result has
    ``doc_id``, the shared ``shingles`` with their document ``frequencies`` and ``weights``, the sum of those weights
    (``shared``), and the ``total`` weight of all shingles.
    """
    num_docs, num_postings = lengths.agg(
        F.count("*"), F.zeroifnull(F.sum("length"))
    ).first()
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = num_partitions * (
        1 + num_postings // (num_partitions * postings_per_bucket)
    )
    hot_shingles = _find_hot_shingles(
        texts, size, _HOT_SHARE_OF_BUCKET * postings_per_bucket
    )
    pack_postings = partial(
        _bucket_postings, size=size, buckets=num_buckets, hot=hot_shingles
    )
    packed = texts.mapInArrow(
        pack_postings,
        "bucket long, doc_id array<long>, shingle array<long>, count array<int>",
    )

    def filter_shared_postings(bucket: pa.Table) -> pa.Table:
        return _shared_postings(bucket, hot_shingles)

    # Buckets are equally sized, so round-robin assignment balances tasks better than hash partitioning.
    partitioned = packed.withColumn(
        "task", (F.col("bucket") % num_partitions).cast("int")
    ).repartitionById(num_partitions, "task")
    postings = materialize(
        partitioned.groupBy("task", "bucket").applyInArrow(
            filter_shared_postings, f"{_POSTING_SCHEMA}, texts long"
        )
    )
    hot_doc_freqs = (
        postings.filter("texts IS NULL")
        .groupBy("shingle")
        .agg(F.count("*").alias("hot_texts"))
    )
    postings = postings.join(F.broadcast(hot_doc_freqs), "shingle", "left")
    postings = postings.select(
        *_POSTING_COLUMNS, F.coalesce("texts", "hot_texts").alias("texts")
    ).filter("texts > 1")
    weight = F.col("count") * (1 + F.ln((1 + num_docs) / (1 + F.col("texts"))))
    # Partial aggregation before this shuffle would not help, since a text's shingles are in different buckets.
    vectors = postings.repartition("doc_id").groupBy("doc_id")
    vectors = vectors.agg(
        F.sort_array(
            F.collect_list(F.struct("shingle", "texts", weight.alias("weight")))
        ).alias("entries"),
        F.sum(weight).alias("shared"),
        F.sum("count").alias("shared_length"),
    )
    unshared_weight = (F.col("length") - F.col("shared_length")) * (
        1 + math.log((1 + num_docs) / 2)
    )
    return vectors.join(lengths, "doc_id").select(
        "doc_id",
        F.col("entries.shingle").alias("shingles"),
        F.col("entries.texts").alias("frequencies"),
        F.col("entries.weight").alias("weights"),
        "shared",
        (F.col("shared") + unshared_weight).alias("total"),
    )


def _posting_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        rows, shingles, counts = shingle_counts(block["text"], size)
        yield pa.record_batch(
            [
                block["doc_id"].take(rows),
                shingles.view(np.int64),
                counts.astype(np.int32),
            ],
            _POSTING_COLUMNS,
        )


def _find_hot_shingles(texts: DataFrame, size: int, min_doc_freq: float) -> HashSet:
    """Estimate from a sample which shingles occur in at least ``min_doc_freq`` texts."""
    sample_modulus = max(int(min_doc_freq / (2 * _HOT_SAMPLE_HITS)), 1)
    sample = texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(sample_modulus)) == 0)
    by_shingle = sample.mapInArrow(
        partial(_posting_batches, size=size), _POSTING_SCHEMA
    ).groupBy("shingle")
    hot_shingles = (
        by_shingle.count()
        .filter(F.col("count") >= _HOT_SAMPLE_HITS)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_SHINGLES)
    )
    return HashSet(hot_shingles.toArrow()["shingle"].to_numpy().view(np.uint64))


def _bucket_postings(
    batches: Iterator[pa.RecordBatch], size: int, buckets: int, hot: HashSet
) -> Iterator[pa.RecordBatch]:
    """Bucket postings by shingle and pack them into one row of arrays per bucket.

    Hot shingles are salted with ``doc_id`` to avoid skew.
    """
    for block in blocks(batches, 8 * BLOCK_BYTES):
        postings = pa.concat_batches(_posting_batches([block], size))
        doc_ids, shingles = (
            postings[name].to_numpy().view(np.uint64) for name in ("doc_id", "shingle")
        )
        bucket_ids = (
            mix64(shingles + doc_ids * hot.holds(shingles)) % np.uint64(buckets)
        ).astype(np.min_scalar_type(buckets))
        order = np.argsort(bucket_ids, kind="stable")
        bucket_starts = run_starts(bucket_ids[order])
        offsets = pa.array(np.append(bucket_starts, len(order)), pa.int32())
        arrays = [
            pa.ListArray.from_arrays(offsets, column)
            for column in postings.take(order).columns
        ]
        yield pa.record_batch(
            [bucket_ids[order[bucket_starts]].astype(np.int64), *arrays],
            ["bucket", *_POSTING_COLUMNS],
        )


def _shared_postings(bucket: pa.Table, hot: HashSet) -> pa.Table:
    """Return the postings of shared or hot shingles with their document frequency (``texts``), which is null if hot."""
    doc_ids, shingles, counts = (
        bucket[name].combine_chunks().flatten().to_numpy() for name in _POSTING_COLUMNS
    )
    hashes = shingles.view(np.uint64)
    sorted_hashes = np.sort(hashes)
    indices = np.flatnonzero(
        HashSet(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]).holds(
            hashes
        )
        | hot.holds(hashes)
    )
    indices = indices[np.lexsort((doc_ids[indices], shingles[indices]))]
    indices = indices[run_starts(shingles[indices], doc_ids[indices])]
    run_lengths = np.diff(run_starts(shingles[indices]), append=len(indices))
    doc_freqs = pa.array(
        np.repeat(run_lengths, run_lengths), mask=hot.holds(hashes[indices])
    )
    return pa.table(
        [doc_ids[indices], shingles[indices], counts[indices], doc_freqs],
        [*_POSTING_COLUMNS, "texts"],
    )
