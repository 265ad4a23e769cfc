"""A toxicity classifier trained by weak supervision.

1. Voters (labelling functions based on lexicons and patterns) vote on every text. An optional labelled sample adds
   lexicons for abuse that the supplied voters miss, such as abuse in other languages.
2. A generative label model estimates voter accuracies and correlations from the votes on the whole corpus.
3. A logistic regression on terms and votes is trained on the label model's probabilities, never on true labels.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.llm.frames import (
    bounded_sample,
    null_safe_join,
    materialize,
    sanitize_text,
)
from barhouse.llm.label_model import LabelModel, fit_label_model
from barhouse.llm.logistic import fit_logistic, sigmoid
from barhouse.llm.shingle_weights import shingle_counts
from barhouse.llm.training import sample_labelled_texts
from barhouse.llm.voters import BUILT_IN_VOTERS, Terms, Voter
from barhouse.llm.words import BLOCK_BYTES, block_ranges, blocks, deterministic_random

# The label model is fitted to one count per vote pattern, so this caps its input at about a million patterns.
MAX_VOTERS = 20
# Up to CONFIDENT_LEXICONS learned voters fire on any single high-confidence term. Each SUSPECT_COUNTS entry adds a
# voter that requires that many suspect terms together.
CONFIDENT_LEXICONS = 4
SUSPECT_COUNTS = (2, 3)
# Minimum toxic rate among the texts containing a term for it to be high-confidence or suspect, respectively.
SURE_SHARE, SUSPECT_SHARE = 0.95, 0.4
# Minimum Jaccard similarity of five-word shingles for two texts to be near-duplicates.
NEAR_DUPLICATE_THRESHOLD = 0.8

_MINHASH_MULTIPLIERS = deterministic_random(3, seed=10) | np.uint64(1)
_SKETCH_BINS = 128


@dataclass(frozen=True)
class ToxicityModel:
    voters: tuple[Voter, ...]
    label_model: LabelModel
    vocabulary: list[str]
    # One weight per vocabulary term, followed by one per voter.
    weights: np.ndarray
    intercept: float

    def score(self, text_col: str = "text") -> Column:
        """Return the probability that a text is toxic. Abuse has the same weight regardless of text length.

        The score depends only on the text column, so duplicate rows get the same score. Null is scored as empty text.
        """
        return _make_text_udf(self._probabilities, "double")(sanitize_text(text_col))

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        terms = Terms(texts)
        rows, features = _extract_features(
            terms, self.vocabulary, terms.votes(self.voters)
        )
        return pa.array(
            sigmoid(
                self.intercept + np.bincount(rows, self.weights[features], len(texts))
            )
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    voters: Sequence[Voter] = BUILT_IN_VOTERS,
    sample_size: int = 20_000,
    vocabulary_size: int = 1_000,
    penalty: float = 1e-5,
) -> ToxicityModel:
    """Fit a toxicity model from the votes on all documents and up to ``sample_size`` labelled documents.

    A document is labelled if its ``toxic`` value in ``labels`` is 0 or 1. The vocabulary is selected from all
    documents; only the final classifier's weights are fitted on a sample of at most ``sample_size``, labelled or not.
    Rows with a null id or label are treated as unlabelled, and near-duplicates count once. ``labels`` may be empty.
    If ``docs`` is empty, the model scores every text 0.5.
    """
    if (
        not 0
        < len(voters)
        <= (max_input_voters := MAX_VOTERS - CONFIDENT_LEXICONS - len(SUSPECT_COUNTS))
    ):
        raise ValueError(f"There must be from 1 to {max_input_voters} voters")
    labelled = _deduplicate_sample(
        sample_labelled_texts(docs, labels, "toxic", sample_size).select(
            "text", "label"
        )
    )
    voters = (*voters, *learn_lexicons(labelled, vocabulary_size))
    texts = docs.select(sanitize_text().alias("text"))
    representatives = _cluster_representatives(
        texts.select("text", _vote_pattern(voters)), "pattern"
    )
    labelled_votes = labelled.select(_vote_pattern(voters), "label")
    label_model = _fit_label_model(
        representatives.select("pattern").unionByName(
            labelled_votes, allowMissingColumns=True
        ),
        voters,
    )

    posteriors = materialize(
        representatives.select(
            "id", "copies", _posterior(label_model, voters).alias("label")
        )
    )
    vocabulary = list(
        _suspect_terms(_get_representative_texts(posteriors, texts), vocabulary_size)
    )
    sample = _get_representative_texts(
        materialize(bounded_sample(posteriors, "id", sample_size)), texts
    )
    examples = _examples(
        sample, vocabulary, voters, sample_size
    ), _single_term_examples(vocabulary, voters, label_model)
    intercept, weights = fit_logistic(
        *map(np.concatenate, zip(*examples)), lasso=penalty, ridge=penalty
    )
    return ToxicityModel(voters, label_model, vocabulary, weights, intercept)


def learn_lexicons(labelled: DataFrame, max_terms: int) -> list[Voter]:
    """Build voters from the terms associated with toxicity in a sample with ``text`` and ``label`` columns."""
    terms = _suspect_terms(labelled, max_terms)
    confident_terms = sorted(
        term for term, is_confident in terms.items() if is_confident
    )
    # Splitting alphabetically keeps a word with its stems, so that one word does not trigger several votes.
    lexicons = batched(
        confident_terms, max(math.ceil(len(confident_terms) / CONFIDENT_LEXICONS), 1)
    )
    voters = [
        Voter(f"sure_terms_{index}", lexicon)
        for index, lexicon in enumerate(lexicons, 1)
    ]
    return voters + [
        Voter(f"{count}_suspect_terms", tuple(terms), together=count)
        for count in SUSPECT_COUNTS
        if terms
    ]


def _make_text_udf(
    block_func: Callable[[pa.Array], pa.Array], kind: str
) -> Callable[[Column | str], Column]:
    """Wrap ``block_func``, which returns one value per text in a block, in an Arrow UDF with return type ``kind``."""

    @F.arrow_udf(kind)
    def by_block(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [block_func(texts[rows]) for rows in block_ranges(texts)]
        )

    return by_block


def _minhash_sketches(texts: pa.Array) -> pa.Array:
    """Return a MinHash sketch of each text.

    ``keys`` holds a few MinHash values. ``bins`` holds a one-byte fingerprint of the minimum shingle hash in each
    bin, or zero if the bin is empty.
    """
    rows, shingles, _ = shingle_counts(texts, 5)
    sentinel = np.iinfo(np.uint64).max
    minhashes = np.full((len(_MINHASH_MULTIPLIERS), len(texts)), sentinel)
    bins = np.full(len(texts) * _SKETCH_BINS, sentinel)
    for minima, multiplier in zip(minhashes, _MINHASH_MULTIPLIERS):
        np.minimum.at(minima, rows, shingles * multiplier)
    np.minimum.at(
        bins, rows * _SKETCH_BINS + (shingles % _SKETCH_BINS).view(np.int64), shingles
    )
    fingerprints = (
        np.where(bins == sentinel, 0, bins % 255 + 1)
        .astype(np.uint8)
        .reshape(-1, _SKETCH_BINS)
    )
    keys = pa.array(minhashes.T.view(np.int64).tolist(), pa.list_(pa.int64()))
    return pa.StructArray.from_arrays(
        [keys, pa.array(map(bytes, fingerprints), pa.binary())], ["keys", "bins"]
    )


def _are_near_duplicates(ones: pa.Array, others: pa.Array) -> pa.Array:
    left, right = (
        np.frombuffer(b"".join(bins.to_pylist()), (np.uint8, _SKETCH_BINS))
        for bins in (ones, others)
    )
    non_empty = (left | right) > 0
    return pa.array(
        (non_empty & (left == right)).sum(1)
        >= NEAR_DUPLICATE_THRESHOLD * np.maximum(non_empty.sum(1), 1)
    )


def _cluster_representatives(texts: DataFrame, kind: str) -> DataFrame:
    """Return one representative per near-duplicate cluster.

    Each row has the text hash (``id``), the ``kind`` column and the number of exact ``copies``. A shared MinHash only
    makes a text a candidate. It is dropped if it is also a near-duplicate of the text with the smallest ``id`` among
    those with the same ``kind`` value and MinHash.
    """
    sketch = _make_text_udf(
        _minhash_sketches, "struct<keys: array<long>, bins: binary>"
    )("text").alias("sketch")
    sketches = texts.select(F.xxhash64("text").alias("id"), kind, sketch).groupBy(
        "id", kind
    )
    sketches = materialize(
        sketches.agg(F.count("*").alias("copies"), F.first("sketch").alias("sketch"))
    )
    exploded = sketches.select(
        "id", kind, "sketch.bins", F.explode("sketch.keys").alias("key")
    )
    bucket_heads = exploded.groupBy(kind, "key").agg(
        F.min(F.struct("id", "bins")).alias("head"), F.count("*").alias("texts")
    )
    # bucket_heads grows with the corpus, so it needs a shuffle join. Materializing it lets AQE split skewed keys.
    candidate_pairs = exploded.join(
        materialize(bucket_heads.filter("texts > 1")).hint("merge"), [kind, "key"]
    ).filter("id > head.id")
    near_duplicates = materialize(
        candidate_pairs.filter(
            F.arrow_udf(_are_near_duplicates, "boolean")("bins", "head.bins")
        ).select("id", kind)
    )
    return sketches.drop("sketch").join(near_duplicates, ["id", kind], "left_anti")


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates per label, so rare words in a heavily duplicated toxic text are not learned as abuse."""
    sample = materialize(sample.distinct().withColumn("id", F.xxhash64("text")))
    return materialize(
        sample.join(
            F.broadcast(_cluster_representatives(sample, "label")),
            ["id", "label"],
            "left_semi",
        ).drop("id")
    )


def _get_representative_texts(
    representatives: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return ``text`` and ``label`` for each of the materialized cluster ``representatives``.

    Only texts with exact duplicates go through ``distinct``.
    """
    joined = null_safe_join(
        texts.withColumn("id", F.xxhash64("text")), representatives, ["id"]
    )
    unique, duplicated = (
        joined.filter(condition).select("text", "label")
        for condition in ("copies = 1", "copies > 1")
    )
    return unique.union(duplicated.distinct())


def _extract_features(
    terms: Terms, vocabulary: list[str], votes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the active features as parallel arrays of text indices and feature indices."""
    (term_rows, term_indices), (vote_rows, voter_indices) = terms.find(
        vocabulary
    ), np.nonzero(votes)
    return np.append(term_rows, vote_rows), np.append(
        term_indices, len(vocabulary) + voter_indices
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, 8 * BLOCK_BYTES):
        yield from Terms(block["text"]).tally(block["label"].to_numpy()).to_batches()


def _suspect_terms(sample: DataFrame, most: int) -> dict[str, bool]:
    """Return up to ``most`` terms significantly associated with toxicity, each mapped to a high-confidence flag.

    Terms are sorted by descending log-likelihood ratio (LLR) against the base rate. Among n terms, the LLR reaches
    about ln n by chance.
    """
    partial_counts = sample.mapInArrow(
        _count_terms, "term string, texts long, toxic double"
    )
    terms = partial_counts.groupBy("term").agg(
        F.sum("texts").alias("texts"), F.round(F.sum("toxic"), 6).alias("toxic")
    )
    terms = materialize(terms.filter("texts > 2"))
    num_terms, base_rate = terms.agg(
        F.count("*"), F.expr("(sum(toxic) + 1) / (sum(texts) + 2)")
    ).first()
    if not num_terms:
        return {}
    toxic_rate = F.col("toxic") / F.col("texts")
    chance_llr = math.log(num_terms)
    kl_divergence = sum(
        F.zeroifnull(observed * F.ln(observed / expected))
        for observed, expected in [
            (toxic_rate, base_rate),
            (1 - toxic_rate, 1 - base_rate),
        ]
    )
    llr = F.round(F.col("texts") * kl_divergence, 6)
    significant_terms = terms.filter(
        (toxic_rate >= max(SUSPECT_SHARE, base_rate)) & (llr >= 0.75 * chance_llr)
    )
    is_confident = (toxic_rate >= SURE_SHARE) & (llr >= 1.25 * chance_llr)
    return dict(
        significant_terms.orderBy(llr.desc(), "term")
        .limit(most)
        .select("term", is_confident)
        .collect()
    )


def _vote_pattern(voters: Sequence[Voter]) -> Column:
    """Encode the votes on each text as a bitmask with one bit per voter."""
    bits = 1 << np.arange(len(voters))
    return _make_text_udf(
        lambda block: pa.array(Terms(block).votes(voters) @ bits), "long"
    )("text").alias("pattern")


def _fit_label_model(votes: DataFrame, voters: Sequence[Voter]) -> LabelModel:
    """Fit the label model on vote pattern counts.

    Near-duplicates must already be collapsed to one row, or a large cluster would bias the model towards its pattern.
    """
    bits = 1 << np.arange(len(voters))
    pattern_counts = votes.groupBy("pattern", "label").count().toArrow()
    patterns, labels, counts = (
        column.to_numpy()
        for column in pattern_counts.sort_by("label").sort_by("pattern").columns
    )
    return fit_label_model(
        patterns[:, None] & bits > 0,
        counts,
        labels,
        np.array([voter.toxic for voter in voters]),
    )


def _posterior(model: LabelModel, voters: Sequence[Voter]) -> Column:
    bits = 1 << np.arange(len(voters))

    @F.arrow_udf("double")
    def compute_posterior(patterns: pa.Array) -> pa.Array:
        return pa.array(model.posterior(patterns.to_numpy()[:, None] & bits > 0))

    return compute_posterior("pattern")


def _examples(
    sample: DataFrame, vocabulary: list[str], voters: Sequence[Voter], most: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the binary feature matrix and labels for up to ``most`` texts."""

    def get_feature_indices(texts: pa.Array) -> pa.Array:
        terms = Terms(texts)
        rows, features = _extract_features(terms, vocabulary, terms.votes(voters))
        offsets = np.append(0, np.cumsum(np.bincount(rows, minlength=len(texts))))
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), features[np.argsort(rows, kind="stable")]
        )

    featurized = sample.select(
        F.xxhash64("text").alias("id"),
        _make_text_udf(get_feature_indices, "array<long>")("text"),
        "label",
    )
    _, features, labels = (
        column.combine_chunks()
        for column in materialize(featurized).orderBy("id").limit(most).toArrow()
    )
    feature_matrix = np.zeros((len(labels), len(vocabulary) + len(voters)), bool)
    feature_matrix[features.value_parent_indices(), features.flatten()] = True
    return feature_matrix, labels.to_numpy()


def _single_term_examples(
    vocabulary: list[str], voters: Sequence[Voter], model: LabelModel
) -> tuple[np.ndarray, np.ndarray]:
    """Build one synthetic training example per term, containing only that term.

    When abusive terms always co-occur in the corpus, these are the only signal for an individual term's weight.
    """
    terms = Terms(
        pa.array([term.removesuffix("*") for term in vocabulary], pa.string())
    )
    votes = terms.votes(voters)
    feature_matrix = np.zeros((len(vocabulary), len(vocabulary) + len(voters)), bool)
    feature_matrix[_extract_features(terms, vocabulary, votes)] = True
    return feature_matrix, model.posterior(votes)
