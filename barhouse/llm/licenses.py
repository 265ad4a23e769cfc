"""License detection using n-gram matching and diagonal voting.

Each word n-gram in a document is hashed and joined to an index of template n-grams. Each hit votes for a diagonal:
its position in the document minus its position in the template. An exact copy of a template puts all its votes on
one diagonal, while an edited copy spreads them over a few neighbouring ones. Only candidate spans with enough votes
are verified against their template word by word.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from barhouse.llm.alignment import find_matches, merge_ranges
from barhouse.llm.frames import (
    TEXT_KEY,
    broadcast_if_small,
    null_safe_join,
    select_keyed_texts,
    materialize,
)
from barhouse.llm.license_templates import STANDARD_TEMPLATES, Template
from barhouse.llm.words import Words, blocks, ranks_within_groups

_MATCH_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "end_word": pa.int64(),
        "template": pa.int32(),
        "label": pa.string(),
        "similarity": pa.float64(),
    }
)
_SCAN_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)}
)


class _TokenizedTemplate(NamedTuple):
    label: str
    words: list[bytes]
    max_edits: int


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = STANDARD_TEMPLATES, gram: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the license ``matches``, sorted by position, for each input row.

    Each match has zero-based ``first_word`` and ``end_word`` offsets, the ``template`` index and ``label``, and a
    ``similarity`` of one minus edits per template word. Only A-Z are lowercased. There are no false negatives within
    a template's edit limit: one edit removes at most ``gram`` votes, and the vote threshold accounts for that.

    Null and empty texts have no words and no matches, and long texts are not truncated. Each row's result depends
    only on its text, even if its id is null or duplicated. Matches of different templates may overlap.
    Extra columns are ignored, and empty input returns no rows.
    """
    template_words = Words(
        pa.array([template.text for template in templates], pa.string()),
        ascii_case_only=True,
    )
    wordings = []
    for template_id, template in enumerate(templates):
        words = template_words.spelled(template_id)
        wordings.append(
            _TokenizedTemplate(
                template.label, words, int(template.edit_share * len(words))
            )
        )
        if len(words) < gram * (wordings[-1].max_edits + 1):
            raise ValueError(
                f"Edits could leave no {gram} words in a row of: {template.text}"
            )

    texts = select_keyed_texts(docs)
    ngrams = texts.mapInArrow(
        partial(_ngram_batches, gram=gram),
        "doc_id long, version long, grams array<long>",
    )
    ngrams = ngrams.select(*TEXT_KEY, F.posexplode("grams").alias("position", "gram"))
    template_index = docs.sparkSession.createDataFrame(
        _build_template_index(template_words, wordings, gram)
    )
    spans = _find_candidate_spans(
        ngrams.join(broadcast_if_small(template_index), "gram"), gram
    ).groupBy(TEXT_KEY)
    spans = materialize(
        spans.agg(F.collect_list(F.struct("template", "first", "end")).alias("spans"))
    )
    verify = partial(_verify_batches, wordings=wordings)
    return null_safe_join(texts, spans, TEXT_KEY, "left").mapInArrow(
        verify, from_arrow_schema(_SCAN_SCHEMA)
    )


def _ngram_batches(
    batches: Iterator[pa.RecordBatch], gram: int
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        hashes, counts = Words(block["text"], ascii_case_only=True).grams(gram)
        offsets = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
        yield block.select(TEXT_KEY).append_column(
            "grams", pa.ListArray.from_arrays(offsets, hashes.view(np.int64))
        )


def _build_template_index(
    template_words: Words, wordings: Sequence[_TokenizedTemplate], gram: int
) -> pa.Table:
    hashes, counts = template_words.grams(gram)
    return pa.table(
        {
            "gram": hashes.view(np.int64),
            "offset": ranks_within_groups(counts),
            "template": np.repeat(np.arange(len(wordings)), counts),
            "length": np.repeat(template_words.counts, counts),
            "max_edits": np.repeat(
                np.array([template.max_edits for template in wordings], int), counts
            ),
        }
    )


def _find_candidate_spans(hits: DataFrame, gram: int) -> DataFrame:
    """Return the word range (``first`` to ``end``) of each band of neighbouring diagonals with enough votes."""
    group_cols = [*TEXT_KEY, "template", "length", "max_edits"]
    votes = hits.groupBy(
        *group_cols, (F.col("position") - F.col("offset")).alias("diagonal")
    ).count()
    diagonal_window = Window.partitionBy(group_cols).orderBy("diagonal")
    # Each inserted or deleted word shifts the rest of a match by one diagonal.
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(diagonal_window) > F.col(
        "max_edits"
    )
    votes = votes.repartition(*TEXT_KEY).withColumn("apart", is_new_band)
    bands = votes.withColumn("band", F.count_if("apart").over(diagonal_window)).groupBy(
        *group_cols, "band"
    )
    bands = bands.agg(
        F.sum("count").alias("votes"),
        F.min("diagonal").alias("low"),
        F.max("diagonal").alias("high"),
    )
    return bands.where(
        F.col("votes") > F.col("length") - gram * (F.col("max_edits") + 1)
    ).selectExpr(
        *TEXT_KEY,
        "template",
        "greatest(low - max_edits, 0) AS first",
        "high + length + max_edits AS end",
    )


def _verify_batches(
    batches: Iterator[pa.RecordBatch], wordings: Sequence[_TokenizedTemplate]
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        words = Words(block["text"], ascii_case_only=True)
        matches = [
            sorted(_verify_spans(words, row, spans or [], wordings))
            for row, spans in enumerate(block["spans"].to_pylist())
        ]
        yield pa.record_batch(
            [block["doc_id"], words.counts, pa.array(matches, pa.list_(_MATCH_TYPE))],
            _SCAN_SCHEMA,
        )


def _verify_spans(
    words: Words, row: int, spans: list[dict], wordings: Sequence[_TokenizedTemplate]
) -> Iterator[tuple]:
    for template_id, start, end in merge_ranges(
        (span["template"], span["first"], span["end"]) for span in spans
    ):
        label, template_words, max_edits = wordings[template_id]
        for match in find_matches(
            template_words, words.spelled(row, start, end), max_edits
        ):
            yield start + match.first, start + match.end, template_id, label, 1 - match.edits / len(
                template_words
            )
