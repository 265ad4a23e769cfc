"""Exact deduplication using a tree merge of sorted digest runs.

Each input partition is reduced to a sorted run with one entry per digest. In round r, partitions form groups of
``fan_in ** r`` and shuffle their runs within the group, so that each partition receives and merges one digest range.
Each tree node is therefore distributed over as many tasks as it has leaves, which avoids a bottleneck at the root.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.llm.frames import null_safe_join, materialize, exclude_by_text_key

# Entries with the same digest are merged only if their length and a second, independent hash also match.
_FINGERPRINT_COLUMNS = ["digest", "length", "checksum"]


class DigestCollisionError(RuntimeError):
    """Raised when different texts have the same fingerprint."""


def find_exact_duplicates(
    docs_df: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    fan_in: int = 8,
    lanes: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Each group of identical texts keeps its smallest or largest id, according to ``keep``. ``lanes`` is the number of
    partitions in the merge tree and defaults to ``spark.sql.shuffle.partitions``. Merged texts are verified byte for
    byte, and a collision raises ``DigestCollisionError`` instead of dropping a distinct text.

    Null text is treated as empty, and there is no length limit. Duplicate rows are each counted and returned with
    the same result. A null id is kept only if its group has no non-null id. Extra columns are ignored, and empty
    input produces an empty result.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    lanes = lanes or int(docs_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts_df = docs_df.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    fingerprints_df = materialize(
        texts_df.select(
            "doc_id", *_fingerprint(), (F.spark_partition_id() % lanes).alias("lane")
        )
    )
    merged_df = merge_runs(_build_sorted_runs(fingerprints_df, keep), lanes, fan_in)
    groups_df = materialize(
        merged_df.filter("group_size > 1").selectExpr(
            *_FINGERPRINT_COLUMNS, "winner.doc_id AS keep_id", "group_size"
        )
    )
    _check_digest_collisions(texts_df, groups_df)
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(
        F.col("keep_id")
    )
    return null_safe_join(
        fingerprints_df, groups_df, _FINGERPRINT_COLUMNS, "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs_df: DataFrame, keep: Literal["smallest", "largest"] = "smallest"
) -> DataFrame:
    """Return the full rows kept by ``find_exact_duplicates``, including any that share an id with a dropped row."""
    duplicates_df = (
        find_exact_duplicates(docs_df, keep)
        .filter("NOT kept")
        .withColumnRenamed("text_sha256", "version")
    )
    return exclude_by_text_key(
        docs_df, duplicates_df, F.sha2(F.coalesce("text", F.lit("")), 256)
    )


def merge_runs(runs_df: DataFrame, lanes: int, fan_in: int) -> DataFrame:
    """Merge per-partition runs into a single run in which partition (``lane``) i holds the i-th digest range."""
    # Normalized position of the entry in the digest space, in [0, 1).
    position = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long") / 2**32
    lanes_per_group = 1
    while lanes_per_group < lanes:
        lanes_per_group *= fan_in
        first_lane = F.col("lane") - F.col("lane") % lanes_per_group
        target_lane = first_lane + F.floor(
            position * F.least(F.lit(lanes_per_group), lanes - first_lane)
        )
        shuffled_df = runs_df.withColumn(
            "lane", target_lane.cast("int")
        ).repartitionById(lanes, "lane")
        runs_df = _merge_by_fingerprint(
            shuffled_df.sortWithinPartitions("lane", *_FINGERPRINT_COLUMNS)
        )
    return runs_df


def _fingerprint() -> list[Column]:
    return [F.unhex(F.sha2("text", 256)).alias("digest"), *_witnesses()]


def _witnesses() -> list[Column]:
    return [
        F.octet_length("text").alias("length"),
        F.xxhash64("text").alias("checksum"),
    ]


def _build_sorted_runs(fingerprints_df: DataFrame, keep: str) -> DataFrame:
    """Build the leaves of the merge tree, combining duplicates within each partition before any shuffle."""
    rank = F.col("doc_id") if keep == "smallest" else F.bitwise_not("doc_id")
    sort_key = F.struct(
        F.isnull("doc_id").alias("unnamed"), rank.alias("rank"), "doc_id"
    )
    return _merge_by_fingerprint(
        fingerprints_df.withColumns({"winner": sort_key, "group_size": F.lit(1)})
    )


def _merge_by_fingerprint(runs_df: DataFrame) -> DataFrame:
    return runs_df.groupBy("lane", *_FINGERPRINT_COLUMNS).agg(
        F.min("winner").alias("winner"), F.sum("group_size").alias("group_size")
    )


def _check_digest_collisions(texts: DataFrame, groups: DataFrame) -> None:
    join_keys = ["length", "checksum"]
    candidates_df = null_safe_join(
        texts.select("text", *_witnesses()),
        groups.select(join_keys),
        join_keys,
        "left_semi",
    )
    if (
        not candidates_df.select("text")
        .distinct()
        .groupBy(*_fingerprint())
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        raise DigestCollisionError(
            "Different texts have the same SHA-256, length and checksum"
        )
