"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of its documents in shuffled order, repeated once per epoch. A document's virtual finish time
is ``cumulative source word count / source target``. Sorting all documents by finish time keeps every prefix of the
stream close to the target proportions, so the stream can simply be truncated at the word budget.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.llm.frames import (
    null_safe_join,
    running_total,
    materialize,
    unique_column_name,
)

# A transform that adds a ``weight`` column to a DataFrame with one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Return a transform that assigns weights by source name, using ``default`` for unlisted sources."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("Weights cannot be negative")

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(default))))

    return assign_weights


def round_robin_weights(pattern: Sequence[float]) -> Weights:
    """Return a transform that assigns weights round-robin to sources in code point order, nulls last."""
    if not pattern or min(pattern) < 0:
        raise ValueError("There must be weights, and none can be negative")

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = running_total(sources, [F.asc_nulls_last("source")], F.lit(1), "rank")
        weight_index = ((F.col("rank") - 1) % len(pattern)).cast("int")
        return ranked.withColumn(
            "weight", F.lit([float(weight) for weight in pattern])[weight_index]
        ).drop("rank")

    return assign_weights


@dataclass(frozen=True)
class MixResult:
    """The result of ``mix_sources``.

    ``documents`` has one row per input row: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``,
    ``source`` and ``copies``. ``stream`` has one row per sampled copy: ``doc_id``, ``source``, ``size``, ``epoch``,
    the virtual ``finish`` time, and ``served``, the inclusive cumulative word count that defines the training order.
    """

    documents: DataFrame
    stream: DataFrame
    seed: int

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return one row per sampled copy of each document, preserving all columns.

        The budget gives each source queue a single cutoff, and documents after it get one fewer copy. The join
        therefore needs only one row per source, which avoids shuffling the texts at any corpus size. Documents that
        contain words and share a source and id (including null) all get the highest of their copy counts.
        """
        temp_col = unique_column_name(docs, "cut")
        cutoff = F.col(temp_col)
        sort_key = F.struct(
            _shuffle_key(self.seed).alias("key"), F.col("doc_id").alias("id")
        )
        last_sampled = F.max(F.struct("copies", sort_key.alias("place"))).alias(
            temp_col
        )
        cutoffs = materialize(
            self.documents.filter("copies > 0").groupBy("source").agg(last_sampled)
        )
        num_copies = cutoff["copies"] - (sort_key > cutoff["place"]).cast("int")
        docs_with_cutoff = null_safe_join(
            docs.filter(F.col("text").rlike(_WORD_PATTERN)), cutoffs, ["source"]
        )
        return docs_with_cutoff.withColumn(
            temp_col, F.explode(F.array_repeat(F.lit(0), num_copies))
        ).drop(temp_col)


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(_WORD_PATTERN))).cast("long")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixResult:
    """Sample whole documents from each ``source`` by weight, up to ``share`` times the corpus word count in total.

    No document is sampled more than ``max_epochs`` times. An exhausted source's shortfall is redistributed to the
    other sources by weight. The result is deterministic for a given ``seed`` and input, regardless of partitioning.

    Null sources and ids are treated as ordinary values. Null and empty texts have size 0 and are never sampled;
    long texts are never truncated. Duplicate rows are queued consecutively, and ties in finish time are broken
    by source order. Extra columns are ignored, and empty input returns no rows.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "The share cannot be negative, and there must be at least one epoch"
        )
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    # Concatenate all queues in one global sort, so a skewed source spans many range partitions.
    sort_keys = ["source", _shuffle_key(seed), "doc_id", "size"]
    queued = running_total(doc_sizes, sort_keys, F.col("size"), "queued")
    sources = queued.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.min(F.col("queued") - F.col("size")).alias("queue_start"),
    )
    sources = materialize(weights(materialize(sources)))
    budget = share * sources.agg(F.zeroifnull(F.sum("source_size"))).first()[0]
    queued = null_safe_join(
        queued, with_targets(sources, budget, max_epochs), ["source"]
    )

    def build_schedule_key(epoch: Column) -> Column:
        cumulative_words = (
            epoch * F.col("source_size") + F.col("queued") - F.col("queue_start")
        )
        return F.struct(
            F.try_divide(cumulative_words, "target").alias("finish"),
            "queued",
            epoch.alias("epoch"),
        )

    epochs = F.filter(
        F.sequence(F.lit(0), F.lit(max_epochs - 1)),
        lambda _: F.expr("size > 0 AND target > 0"),
    )
    schedule_keys = F.transform(epochs, build_schedule_key)
    candidates = queued.select("doc_id", "source", "size", F.inline(schedule_keys))
    stream = running_total(
        candidates, ["finish", "queued"], F.col("size"), "served"
    ).filter(F.col("served") <= budget)

    # Derive each row's copy count from the last schedule key in the stream to avoid joining the stream back.
    last_key = stream.agg(F.max(F.struct("finish", "queued", "epoch"))).first()[0] or (
        0.0,
        0,
        0,
    )
    cutoff = F.struct(*map(F.lit, last_key)).cast(
        "struct<finish: double, queued: long, epoch: int>"
    )
    num_copies = F.size(F.filter(schedule_keys, lambda key: key <= cutoff))
    sampled_words = (num_copies * F.col("size")).alias("taken")
    documents = queued.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        num_copies.alias("copies"),
    )
    return MixResult(documents, stream.drop("queued"), seed)


def with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target``: its share of the budget by ``weight``, capped at ``max_epochs`` times its size."""
    capacity = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (capacity <= words_per_weight * weight)
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, capacity)), F.sum(F.when(~is_capped, weight))
        ).first()
        new_words_per_weight = (
            (budget - (capped_words or 0)) / uncapped_weight if uncapped_weight else 0
        )
        if new_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(capacity, words_per_weight * weight)
            )
        words_per_weight = new_words_per_weight


def _shuffle_key(seed: int) -> Column:
    return F.xxhash64("doc_id", F.lit(seed))
