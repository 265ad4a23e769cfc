"""Toxic text in these tests is synthetic: mild English insults and made-up words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from barhouse.llm import toxicity
from barhouse.llm.label_model import fit_label_model
from barhouse.llm.toxicity import fit_toxicity
from barhouse.llm.voters import BUILT_IN_VOTERS, Terms, Voter
from tests.llm.corpus import (
    LABEL_SCHEMA,
    create_dataframe,
    generate_text,
    with_clashing_columns,
)

ENGLISH_TOXIC_WORDS = ["idiots", "moron", "pathetic", "worthless", "scum", "clown"]
SYNTHETIC_TOXIC_WORDS = [
    stem + ending for stem in ("xurqo", "wyxha") for ending in ("m", "st", "len", "rik")
]


def generate_labelled_texts(
    seed: int, count: int, lexicons: list[list[str]]
) -> list[tuple[int, str, int]]:
    """Generate (id, text, label) rows: one in five is toxic, and one in five is non-toxic all-caps text."""
    rng, rows = random.Random(seed), []
    for n in range(count):
        text = generate_text(rng, rng.randint(20, 80))
        if n % 5 == 0:
            text += " " + " ".join(rng.sample(rng.choice(lexicons), rng.randint(1, 3)))
        rows.append(
            (
                n,
                text.upper().replace(" ", "!! ") if n % 5 == 1 else text,
                int(n % 5 == 0),
            )
        )
    return rows


def get_misclassified_ids(spark, model, rows) -> list[int]:
    scores = dict(
        create_dataframe(spark, rows).select("doc_id", model.score()).collect()
    )
    return [n for n, _, toxic in rows if (scores[n] >= 0.5) != toxic]


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_labelled_texts(1, 600, [ENGLISH_TOXIC_WORDS, SYNTHETIC_TOXIC_WORDS])
    # Near-duplicates of one toxic text; its benign words must not be learned as toxic.
    rows += [
        (
            n,
            f"Harmless bystander {generate_text(random.Random(9), 150)} moron number{n}",
            1,
        )
        for n in range(600, 690)
    ]
    docs = create_dataframe(
        spark, [*rows, rows[0], (None, "no id"), (1000, None), (1001, "")]
    ).coalesce(2)
    labels = [(n, None, toxic) for n, _, toxic in [*rows[::3], rows[0]]] + [
        (None, 1, 1),
        (1000, 0, 0),
        (1, 1, None),
    ]
    return fit_toxicity(
        *map(
            with_clashing_columns, (docs, create_dataframe(spark, labels, LABEL_SCHEMA))
        )
    )


def test_built_in_voters_cast_expected_votes():
    texts = [
        "What IDIOTS, what idiots",
        "scumble",
        "Please shut up!!",
        "you're such a sh*t",
        None,
    ]
    votes = Terms(pa.array(texts)).votes(BUILT_IN_VOTERS)
    assert [
        [voter.name for voter, voted in zip(BUILT_IN_VOTERS, row) if voted]
        for row in votes
    ] == [
        ["stupidity"],
        ["name_calling"],
        ["courtesy", "hostility", "exclaiming"],
        ["personal_attack", "masked_profanity"],
        [],
    ]


def test_cooccurrence_requires_same_passage_and_document():
    texts = [
        "rats rat",
        "rat" + " x" * 198 + " rat",
        "rat" + " x" * 199 + " rat",
        "rats",
    ]
    votes = Terms(pa.array(texts)).votes(
        [Voter("twice", ("rat", "rats", "rats*"), together=2)]
    )
    assert votes.ravel().tolist() == [True, True, False, False]


def test_label_model_recovers_accuracies_and_correlated_voter_without_labels():
    rng = np.random.default_rng(1)
    toxic = rng.random(100_000) < 0.2
    rates = np.where(
        toxic[:, None],
        [0.7, 0.6, 0.5, 0.6, 0.3, 0.05],
        [0.01, 0.02, 0.01, 0.05, 0.2, 0.4],
    )
    votes = rng.random(rates.shape) < rates
    votes = np.column_stack([votes, votes[:, 4] ^ (rng.random(len(votes)) < 0.02)])
    predicts_toxic = np.arange(7) != 5
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        patterns, counts, np.full(len(counts), np.nan), predicts_toxic
    )
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [(toxic[votes[:, n]] == predicts_toxic[n]).mean() for n in range(7)], abs=0.04
    )
    assert 4 == model.parents[6] or 6 == model.parents[4]
    assert model.correlations[4, 6] > 0.9 and abs(model.correlations[0, 1]) < 0.05
    assert ((model.posterior(votes) > 0.5) == toxic).mean() > (
        (votes @ (2 * predicts_toxic - 1) > 0) == toxic
    ).mean() + 0.1


def test_classifies_unseen_texts_including_language_without_lexicon(spark, model):
    assert (
        get_misclassified_ids(
            spark,
            model,
            generate_labelled_texts(
                2, 300, [ENGLISH_TOXIC_WORDS, SYNTHETIC_TOXIC_WORDS]
            ),
        )
        == []
    )
    accuracies = {
        voter.name: accuracy
        for voter, accuracy in zip(model.voters, model.label_model.accuracies)
    }
    assert (
        accuracies["shouting"] < 0.05
        and min(accuracies["stupidity"], accuracies["sure_terms_1"]) > 0.95
    )


def test_classifies_edge_case_texts(spark, model):
    long_text = generate_text(random.Random(3), 40_000)
    texts = [
        (None, 0),
        ("", 0),
        (long_text, 0),
        (long_text + " moron", 1),
        ("moron", 1),
        ("Harmless bystander", 0),
    ]
    assert (
        get_misclassified_ids(spark, model, [(n, *row) for n, row in enumerate(texts)])
        == []
    )


def test_fits_from_votes_without_labels(spark):
    rows = [
        row
        for row in generate_labelled_texts(4, 400, [ENGLISH_TOXIC_WORDS])
        if row[0] % 5 != 1
    ]
    assert (
        get_misclassified_ids(
            spark,
            fit_toxicity(
                create_dataframe(spark, rows).coalesce(2),
                create_dataframe(spark, [], LABEL_SCHEMA),
            ),
            rows,
        )
        == []
    )


def test_removes_near_duplicates_but_keeps_texts_sharing_a_passage(spark, monkeypatch):
    totals = {}

    def spy_fit_label_model(votes, counts, labels, predicts_toxic):
        totals.update(
            corpus=counts[np.isnan(labels)].sum(),
            toxic=counts @ (labels == 1),
            clean=counts @ (labels == 0),
        )
        return fit_label_model(votes, counts, labels, predicts_toxic)

    monkeypatch.setattr(toxicity, "fit_label_model", spy_fit_label_model)
    rng = random.Random(5)
    footer = generate_text(rng, 60)
    duplicate_text = generate_text(rng, 150)
    rows = [(n, f"{generate_text(rng, 30)} {footer}") for n in range(60)]
    rows += [(n, f"{duplicate_text} number{n}") for n in range(60, 80)]
    fit_toxicity(
        create_dataframe(spark, rows).coalesce(2),
        create_dataframe(spark, [(n, None, n % 2) for n, _ in rows], LABEL_SCHEMA),
    )
    assert totals == {"corpus": 61, "toxic": 31, "clean": 31}


def test_vocabulary_includes_terms_too_rare_for_sample(spark):
    rows = [
        (n, text + " qwyxol" * (n % 25 == 0))
        for n, text, _ in generate_labelled_texts(6, 500, [ENGLISH_TOXIC_WORDS])
        if n % 5 != 1
    ]
    model = fit_toxicity(
        create_dataframe(spark, rows).coalesce(2),
        create_dataframe(spark, [], LABEL_SCHEMA),
        sample_size=20,
    )
    assert "qwyxol" in model.vocabulary


def test_empty_corpus_yields_neutral_score(spark):
    model = fit_toxicity(
        create_dataframe(spark, []), create_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert create_dataframe(spark, []).select(model.score()).collect() == []
    assert (
        create_dataframe(spark, [(1, "moron")]).select(model.score()).first()[0] == 0.5
    )
