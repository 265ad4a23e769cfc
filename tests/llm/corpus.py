"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
SOURCED_DOCUMENT_SCHEMA = DOCUMENT_SCHEMA.append(pa.field("source", pa.string()))
ITEM_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
LABEL_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = "score label size digest version spans copies kept class_id lane weight count fact_doc_id _range".split()

_SYLLABLES = [consonant + vowel for consonant in "bdgklmnprstvz" for vowel in "aeioué"]


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(table(rows, schema))


def table(rows: Iterable[Sequence], schema: pa.Schema = DOCUMENT_SCHEMA) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("the caller's")))


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int) -> str:
    words = generate_words(rng, num_words)
    sentences = (
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        new_word = f"new{rng.randrange(10**9)}"
        words[index : index + 1] = rng.choice(
            [[new_word], [new_word, words[index]], []]
        )
    return words


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())


def edit_distance(pattern: Sequence, text: Sequence, anywhere: bool = False) -> int:
    """Compute the full-table Levenshtein distance to `text`, or to its best-matching span if `anywhere` is set."""
    row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for pattern_word in pattern:
        prev_row, row = row, [row[0] + 1]
        for column, word in enumerate(text):
            row.append(
                min(
                    prev_row[column] + (word != pattern_word),
                    prev_row[column + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def collect_by_id(rows: DataFrame) -> dict:
    return {row[0]: row for row in rows.collect()}


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
