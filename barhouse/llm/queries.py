"""Queries that run each corpus operator with production settings on a folder of Parquet tables.

The folder contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html).
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.llm import (
    decontamination,
    exact_duplicates,
    licenses,
    mixing,
    near_duplicates,
    quality,
    repeated_passages,
    sharding,
    toxicity,
    warc,
)
from barhouse.llm.license_templates import BASE_PHRASES, STANDARD_TEMPLATES
from barhouse.llm.training import held_out, predict_labels
from barhouse.scratch import create_scratch_folder

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
SHARDS = sharding.ShardTable(sharding.numbered_shards(64))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training labels, excluding the held-out fold."""
    return read_table(spark, folder, "labels").filter(~held_out())


def training_mix(docs: DataFrame) -> mixing.MixResult:
    """Build a mix of 1.5 times the corpus size, with round-robin source weights 3, 1, 2 and at most two epochs."""
    return mixing.mix_sources(
        docs, mixing.round_robin_weights([3, 1, 2]), share=1.5, max_epochs=2
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's record metadata."""
    archive_dir = f"{create_scratch_folder(spark, 'warc')}/pages"
    warc.write_archives(
        read_table(spark, folder, "pages"), archive_dir, datetime.now(UTC)
    )
    records = warc.resolve_revisits(
        warc.read_archives(spark, archive_dir, payloads=False)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen passages and return each document's remaining text and removed byte spans."""
    return repeated_passages.remove_repeated_passages(
        read_table(spark, folder, "documents")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of good quality using a rule ensemble fitted on the training fold."""
    docs = read_table(spark, folder, "documents")
    model = quality.fit_rule_ensemble(docs, training_labels(spark, folder))
    return predict_labels(docs, model.score(), QUALITY_THRESHOLD)


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a slot and shard."""
    return sharding.assign_shards(read_table(spark, folder, "documents"), SHARDS)


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, marking the smallest id in each as kept."""
    return near_duplicates.find_near_duplicates(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report where it occurs."""
    docs = read_table(spark, folder, "documents")
    return decontamination.flag_documents(docs, read_table(spark, folder, "benchmark"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to an exact-duplicate group, marking the largest id in each as kept."""
    return exact_duplicates.find_exact_duplicates(
        read_table(spark, folder, "documents"), keep="largest"
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses each document names or quotes, along with the positions of base phrase matches.

    ``score`` is the similarity of the best match, or 0 if there is none.
    """
    scanned = licenses.scan_licenses(
        read_table(spark, folder, "documents"), STANDARD_TEMPLATES
    )
    base_matches = F.filter(
        "matches",
        lambda match: match.template.isin(*map(STANDARD_TEMPLATES.index, BASE_PHRASES)),
    )

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.zeroifnull(F.array_max("matches.similarity")).alias("score"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    return training_mix(read_table(spark, folder, "documents")).documents


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability using weak supervision guided by the training fold's labels."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, training_labels(spark, folder))
    return predict_labels(docs, model.score(), TOXICITY_THRESHOLD)
