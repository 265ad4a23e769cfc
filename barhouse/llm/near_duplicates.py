"""Near-duplicate detection using weighted MinHash over TF-IDF shingles.

IDF downweights boilerplate, so pages that share only a template are not clustered. Texts that agree on a signature
band share an LSH bucket. Every pair in a bucket is verified by exact weighted Jaccard similarity, connected
transitively, or pruned by weight bounds, without ever materializing the candidate pairs:

1. Each bucket member is compared with the bucket's most representative text, its hub. This resolves most of a large
   group of near duplicates in linear time.
2. An unmatched member (one outside the hub's cluster) is compared with the few texts sharing one of its rare shingles.
3. Any other match must reach the threshold without those shingles, which the weight bounds usually rule out.
   Otherwise, the member is compared with the rest of its bucket, in tiles of bounded size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barhouse.llm.frames import (
    broadcast_if_small,
    null_safe_join,
    materialize,
    sanitize_text,
    exclude_by_id,
)
from barhouse.llm.shingle_weights import (
    POSTINGS_PER_BUCKET,
    num_shingles,
    weighted_shingles,
)
from barhouse.llm.weighted_minhash import ROUNDING_TOLERANCE, WeightedSampler, link_tile
from barhouse.llm.words import Words, blocks, mix64
from barhouse.operators.components import connected_components
from barhouse.operators.ordering import cumulative_window

_TEXT_COLUMNS = ["doc_id", "class_id", "size", "total"]


@dataclass(frozen=True)
class NearDuplicateSettings:
    shingle_words: int = 5
    threshold: float = 0.8
    # A pair at the threshold shares a bucket with probability 1 - (1 - 0.8 ** 5) ** 24, or 0.9999.
    bands: int = 24
    samples_per_band: int = 5
    seed: int = 0
    # These limit memory use per task and do not affect results.
    postings_per_bucket: int = POSTINGS_PER_BUCKET
    shingles_per_block: int = 100_000
    texts_per_block: int = 64

    @property
    def overlap_share(self) -> float:
        """Strict lower bound on the overlap of two matching texts, as a fraction of their combined weight."""
        return self.threshold / (1 + self.threshold) - 2 * ROUNDING_TOLERANCE


def find_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the smallest id in its cluster) and a ``kept`` flag for each input row.

    Case and punctuation are ignored. Texts with the same word sequence are clustered up front and count once
    towards document frequencies, so that heavy duplication does not lower the IDF of their shingles.

    Texts without words match only if identical, and null is treated as empty. Long texts are not truncated, and
    the similarity threshold is inclusive. Duplicate rows count once and get the same result. Rows whose id is null
    or maps to conflicting texts cannot be identified, so they are kept and never matched. Extra columns are
    ignored, and empty input returns no rows.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    ).filter("doc_id IS NOT NULL")
    compute_digests = partial(_digest_batches, size=settings.shingle_words)
    digests = texts.mapInArrow(
        compute_digests, "doc_id long, digest binary, length long"
    )
    unique_digest = F.when(F.min("digest") == F.max("digest"), F.min("digest"))
    digests = materialize(
        digests.groupBy("doc_id").agg(
            unique_digest.alias("digest"), F.min("length").alias("length")
        )
    )
    originals = digests.filter("digest IS NOT NULL").groupBy("digest", "length")
    originals = materialize(
        originals.agg(F.min("doc_id").alias("original"), F.count("*").alias("copies"))
    )
    duplicate_digests = broadcast_if_small(
        originals.filter("copies > 1").select("digest", "original")
    )
    exact_duplicates = materialize(
        digests.join(duplicate_digests, "digest")
        .filter("doc_id != original")
        .select("doc_id", "original")
    )

    distinct_texts = exclude_by_id(
        texts,
        exact_duplicates.select("doc_id").union(
            digests.filter("digest IS NULL").select("doc_id")
        ),
    )
    lengths = originals.selectExpr("original AS doc_id", "length")
    vectors = weighted_shingles(
        distinct_texts, lengths, settings.shingle_words, settings.postings_per_bucket
    )
    roots = _cluster_texts(vectors, settings)

    duplicates = exact_duplicates.join(
        broadcast_if_small(roots), F.col("original") == F.col("node"), "left"
    )
    duplicates = materialize(
        duplicates.selectExpr("doc_id", "coalesce(root, original) AS root").union(roots)
    )
    clusters = null_safe_join(docs.select("doc_id"), duplicates, ["doc_id"], "left")
    return clusters.selectExpr(
        "doc_id", "coalesce(root, doc_id) AS class_id", "root IS NULL AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each ``find_near_duplicates`` cluster, preserving all columns."""
    return exclude_by_id(docs, find_near_duplicates(docs, settings).filter("NOT kept"))


def _digest_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        words = Words(block["text"])
        digests = [
            xxhash.xxh3_128_digest(hashes.tobytes() or block["text"][row].as_buffer())
            for row, hashes in enumerate(np.split(words.hashes(), words.bounds[1:-1]))
        ]
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "digest": digests,
                "length": num_shingles(words.counts, size),
            }
        )


def _cluster_texts(vectors: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Map each matched text (``node``) to the smallest id in its cluster (``root``). Roots have no row."""
    # Overlap cannot exceed either text's shared weight, so ``reach`` is an upper bound on the weight of a match.
    vectors = vectors.withColumn(
        "reach", F.col("shared") / settings.overlap_share - F.col("total")
    )
    vectors = materialize(
        vectors.filter(F.col("reach") >= settings.threshold * F.col("total"))
    )
    members = _bucket_members(vectors, settings)

    hub_groups = members.selectExpr(
        "hub AS group", "doc_id", "doc_id AS class_id", "size", "doc_id = hub AS probes"
    )
    hub_edges = _compare(
        hub_groups.distinct().withColumn("is_probed", ~F.col("probes")),
        vectors,
        settings,
    )
    roots = connected_components(hub_edges)
    extra_edges = _compare(
        _find_unresolved_groups(members, roots, vectors, settings), vectors, settings
    )
    return (
        roots
        if extra_edges.isEmpty()
        else connected_components(roots.union(extra_edges))
    )


def _bucket_members(vectors: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Return one row per member of each non-singleton bucket, with the bucket's ``hub`` and its weight, ``hub_total``.

    Buckets with identical members are deduplicated. The hub is the member whose buckets have the largest combined
    size, with ties broken by lowest weight.
    """
    compute_signatures = partial(_compute_signatures, settings=settings)
    signatures = vectors.mapInArrow(
        compute_signatures,
        "doc_id long, total double, reach double, size int, buckets array<long>",
    )
    members = materialize(
        signatures.withColumn("bucket", F.explode("buckets")).drop("buckets")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("first"),
        F.count("*").alias("members"),
        F.bit_xor(F.xxhash64("doc_id")).alias("roll_call"),
    )
    buckets = (
        buckets.filter("members > 1")
        .groupBy("first", "members", "roll_call")
        .agg(F.min("bucket").alias("bucket"))
    )
    members = members.join(
        broadcast_if_small(materialize(buckets.select("bucket", "members"))), "bucket"
    )
    scored_members = members.withColumn(
        "company", F.sum("members").over(Window.partitionBy("doc_id"))
    )
    hubs = scored_members.groupBy("bucket").agg(
        F.min(F.struct(-F.col("company"), "total", "doc_id")).alias("best")
    )
    hubs = materialize(
        hubs.selectExpr("bucket", "best.doc_id AS hub", "best.total AS hub_total")
    )
    return materialize(members.join(broadcast_if_small(hubs), "bucket"))


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], settings: NearDuplicateSettings
) -> Iterator[pa.RecordBatch]:
    sampler = WeightedSampler(settings.bands * settings.samples_per_band, settings.seed)
    for batch in batches:
        # Merge a text's unshared shingles into one element with their total weight. Collision probabilities are unchanged.
        unshared_elements = mix64(~batch["doc_id"].to_numpy().view(np.uint64))
        unshared_weights = np.maximum(
            batch["total"].to_numpy() - batch["shared"].to_numpy(), ROUNDING_TOLERANCE
        )
        buckets = []
        for shingles, weights, element, weight in zip(
            batch["shingles"], batch["weights"], unshared_elements, unshared_weights
        ):
            elements = np.append(shingles.values.to_numpy().view(np.uint64), element)
            samples = sampler.sample(
                elements, np.append(weights.values.to_numpy(), weight)
            )
            buckets.append(
                samples.reshape(settings.bands, -1).sum(axis=1).view(np.int64)
            )
        doc_stats = batch.select(["doc_id", "total", "reach"]).append_column(
            "size", batch["shingles"].value_lengths()
        )
        yield doc_stats.append_column(
            "buckets", pa.array(buckets, pa.list_(pa.int64()))
        )


def _find_unresolved_groups(
    members: DataFrame,
    roots: DataFrame,
    vectors: DataFrame,
    settings: NearDuplicateSettings,
) -> DataFrame:
    """Build comparison groups pairing each member outside its hub's cluster with all possible matches in its bucket."""
    roots = broadcast_if_small(roots)

    def with_cluster_id(df: DataFrame, id_col: str, output_col: str) -> DataFrame:
        cluster_ids = roots.selectExpr(f"node AS {id_col}", f"root AS {output_col}")
        return df.join(cluster_ids, id_col, "left").withColumn(
            output_col, F.coalesce(output_col, id_col)
        )

    non_hubs = with_cluster_id(
        with_cluster_id(members.filter("members > 2 AND doc_id != hub"), "hub", "home"),
        "doc_id",
        "class_id",
    )
    non_hubs = materialize(
        non_hubs.withColumn("outside", F.col("class_id") != F.col("home"))
    )
    max_bucket_size = F.max(F.when(F.col("outside"), F.col("members"))).alias("crowd")
    texts = (
        non_hubs.groupBy("doc_id", "class_id", "size")
        .agg(max_bucket_size)
        .join(vectors, "doc_id")
    )
    postings_expr = "inline(arrays_zip(shingles, frequencies, weights)) AS (shingle, frequency, weight)"
    postings = texts.selectExpr(*_TEXT_COLUMNS, "reach", "crowd", postings_expr)
    rare_postings = materialize(_rare_shingles(postings, settings))
    candidate_postings = postings.join(
        broadcast_if_small(rare_postings.select("shingle")), "shingle", "left_semi"
    )

    residual_bounds = broadcast_if_small(
        rare_postings.groupBy("doc_id").agg(
            F.min("reach_without").alias("reach_without")
        )
    )
    unmatched = non_hubs.filter("outside").join(residual_bounds, "doc_id", "left")
    # Texts weighing less than the hub pass the weight bounds of many unmatched members, while the rest pass few.
    # Group them separately to avoid an all-pairs comparison.
    unmatched = unmatched.withColumn("light", F.explode(F.lit([True, False])))
    probes = rare_postings.selectExpr(
        "shingle AS group", *_TEXT_COLUMNS, "reach"
    ).union(
        unmatched.selectExpr(
            "xxhash64(bucket, light)", *_TEXT_COLUMNS, "coalesce(reach_without, reach)"
        )
    )
    candidates = candidate_postings.selectExpr(
        "shingle AS group", *_TEXT_COLUMNS, "reach"
    ).union(
        non_hubs.selectExpr(
            "xxhash64(bucket, total < hub_total)", *_TEXT_COLUMNS, "reach"
        )
    )
    return _filter_by_weight_bounds(probes, candidates)


def _rare_shingles(postings: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Select each unmatched text's rarest shingles, capping cumulative frequency at its largest bucket size (``crowd``).

    ``reach`` is the maximum weight of a match that has none of the rarer shingles, and ``reach_without`` is the
    maximum if it also lacks the current one.
    """
    frequency_window = cumulative_window(
        Window.partitionBy("doc_id").orderBy("frequency", "shingle")
    )
    bound_delta = F.col("weight") / settings.overlap_share
    rare_postings = postings.filter("frequency <= crowd").withColumn(
        "met", F.sum("frequency").over(frequency_window)
    )
    rare_postings = rare_postings.withColumn(
        "reach_without", F.col("reach") - F.sum(bound_delta).over(frequency_window)
    )
    max_match_weight = (F.col("reach_without") + bound_delta).alias("reach")
    return rare_postings.filter("met <= crowd").select(
        "shingle", *_TEXT_COLUMNS, max_match_weight, "reach_without"
    )


def _filter_by_weight_bounds(probes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return both sides of each multi-cluster group, pruning texts whose weights rule out a match on the other side."""
    combined = materialize(
        probes.withColumn("probes", F.lit(True)).union(
            candidates.withColumn("probes", F.lit(False))
        )
    )
    bounds = combined.groupBy("group").agg(
        F.expr("min(total) FILTER (WHERE probes) AS lightest_probe"),
        F.expr("max(reach) FILTER (WHERE probes) AS widest_probe"),
        F.expr("min(total) FILTER (WHERE NOT probes) AS lightest"),
        F.expr("max(reach) FILTER (WHERE NOT probes) AS widest"),
        F.expr("min(class_id) < max(class_id) AS mixed"),
    )
    eligible = combined.join(
        broadcast_if_small(
            materialize(bounds.filter("mixed AND widest_probe >= lightest"))
        ),
        "group",
    ).filter(
        "if(probes, reach >= lightest AND total <= widest, reach >= lightest_probe AND total <= widest_probe)"
    )
    return eligible.selectExpr(
        "group", "doc_id", "class_id", "size", "probes", "NOT probes AS is_probed"
    )


def _compare(
    groups: DataFrame, vectors: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Compare each ``probes`` text with each ``is_probed`` text in its group and return edges between matching clusters.

    Both sides of a group are hash-partitioned into blocks of bounded size, and each pair of blocks forms one tile.
    """
    groups = materialize(groups)

    def count_blocks(side_col: str) -> Column:
        blocks_by_shingles = (
            F.sum(F.when(F.col(side_col), F.col("size"))) / settings.shingles_per_block
        )
        return F.ceil(
            F.greatest(
                blocks_by_shingles, F.count_if(side_col) / settings.texts_per_block
            )
        )

    grids = groups.groupBy("group").agg(
        count_blocks("probes").alias("rows"), count_blocks("is_probed").alias("columns")
    )
    groups_with_grid = groups.join(
        broadcast_if_small(materialize(grids.filter("rows > 0 AND columns > 0"))),
        "group",
    )
    tiles = groups_with_grid.join(vectors, "doc_id").selectExpr(
        "group",
        "class_id",
        "shingles",
        "weights",
        "shared",
        "total",
        """inline(concat(
            if(probes, transform(sequence(1, columns), n -> (pmod(hash(doc_id), rows), n - 1, true)), array()),
            if(is_probed, transform(sequence(1, rows), n -> (n - 1, pmod(hash(doc_id), columns), false)), array())
        )) AS (row, column, probe)""",
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        edges = np.array(list(link_tile(tile, settings.threshold)), np.int64).reshape(
            -1, 2
        )
        return pa.table({"node": edges[:, 0], "root": edges[:, 1]})

    return materialize(
        tiles.groupBy("group", "row", "column").applyInArrow(
            find_edges, "node long, root long"
        )
    )
