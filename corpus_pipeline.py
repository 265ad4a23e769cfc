"""Pipeline that turns raw documents into a sharded training mix.

Quality filtering runs first so that deduplication never keeps a low-quality copy. Decontamination runs before mixing
so that source proportions reflect the actual training data. Each stage's output is materialized as Parquet.
"""

from pyspark.sql import DataFrame, SparkSession

from barhouse.llm import decontamination, near_duplicates, quality, sharding
from barhouse.llm.frames import materialize
from barhouse.llm.queries import (
    QUALITY_THRESHOLD,
    SHARDS,
    read_table,
    training_labels,
    training_mix,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a rule ensemble fitted on the training labels."""
    model = quality.fit_rule_ensemble(docs, training_labels(spark, sf_dir))
    return quality.filter_by_quality(docs, model, QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target proportion. A document sampled twice produces two rows."""
    return training_mix(docs).apply(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ``slot`` and ``shard`` columns to each document."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which must also contain ``labels`` and ``benchmark``.

    Each stage handles nulls, empty and long texts, duplicate rows and empty tables as documented by its
    operator. Extra columns pass through, but ``slot`` and ``shard`` are overwritten.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
