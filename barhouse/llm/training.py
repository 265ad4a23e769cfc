"""Shared classifier utilities: the held-out fold, labelled sampling and the prediction output schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.llm.frames import bounded_sample, sanitize_text

FOLDS = 5


def held_out() -> Column:
    """Return whether ``doc_id`` is in the held-out evaluation fold. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` ids by hash from those whose ``label_col`` is 0 or 1.

    The result has ``doc_id``, ``text`` and ``label``.
    """
    valid_labels = labels.filter(F.col(label_col).isin(0, 1)).select(
        "doc_id", F.col(label_col).cast("double").alias("label")
    )
    sampled_labels = bounded_sample(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"),
        "doc_id",
        sample_size,
    )
    return docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )


def predict_labels(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    """Return ``doc_id``, ``held_out``, ``score`` and ``predicted``, which is 1 when ``score >= threshold``."""
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
