import math
import random

import numpy as np
import pyarrow as pa
import pytest

from barhouse.llm import quality
from barhouse.llm.logistic import fit_logistic, sigmoid
from barhouse.llm.quality import Rule
from barhouse.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.corpus import (
    LABEL_SCHEMA,
    collect_by_id,
    create_dataframe,
    get_executed_plan,
    generate_text,
    generate_words,
    with_clashing_columns,
)


def generate_labelled_texts(seed: int, count: int) -> list[tuple[int, str, int]]:
    """Generate (doc_id, text, label) rows of prose, with one of three kinds of synthetic noise in every fourth row."""
    rng = random.Random(seed)
    noise_generators = [
        " | ".join,
        lambda words: " ".join(words[:2] * len(words)),
        lambda words: "!! ".join(words).upper(),
    ]
    sizes = [rng.randint(30, 200) for _ in range(count)]
    return [
        (
            (n, generate_text(rng, size), 1)
            if n % 4
            else (n, noise_generators[n % 3](generate_words(rng, size)), 0)
        )
        for n, size in enumerate(sizes)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_labelled_texts(1, 400)
    docs = create_dataframe(
        spark, [*rows, rows[0], (None, "no id"), (1000, None), (1001, "no label")]
    )
    labels = [(n, label) for n, _, label in [*rows, rows[1]]] + [
        (None, 1),
        (1000, 0),
        (1001, None),
    ]
    return quality.fit_rule_ensemble(
        *map(
            with_clashing_columns, (docs, create_dataframe(spark, labels, LABEL_SCHEMA))
        ),
        trees=12,
    )


def test_statistics_match_hand_computed_values():
    stats = compute_text_statistics(
        pa.array(["Go go go!\n\nGo go go!\nA1 #éé,", None, " \n", "x"])
    )
    assert {name: values[0] for name, values in stats.items()} == pytest.approx(
        {
            "words": 8,
            "mean_word_bytes": 22 / 8,
            "short_word_share": 7 / 8,
            "distinct_word_share": 5 / 8,
            "top_word_share": 2 / 8,
            "doubled_word_share": 0,
            "distinct_trigram_share": 5 / 6,
            "words_per_line": 8 / 3,
            "ended_line_share": 2 / 3,
            "distinct_line_share": 2 / 3,
            "capital_share": 3 / 22,
            "digit_share": 1 / 22,
            "pause_share": 1 / 22,
            "exclamation_share": 2 / 22,
            "symbol_share": 1 / 22,
        }
    )
    assert all(values[1] == values[2] == 0 for values in stats.values())
    assert compute_text_statistics(pa.array([""]))["words"].tolist() == [0]


def test_extracts_one_rule_per_tree_node():
    debug_string = """DecisionTreeClassificationModel: depth=2
  If (feature 0 <= 9.5)
   If (feature 0 <= 1.0E-4)
    Predict: 0.0
   Else (feature 0 > 1.0E-4)
    Predict: 1.0
  Else (feature 0 > 9.5)
   Predict: 0.0
"""
    assert list(quality.extract_tree_rules(debug_string)) == [
        Rule((("words", "<=", 9.5),)),
        Rule((("words", "<=", 1e-4),)),
        Rule((("words", "<=", 9.5), ("words", ">", 1e-4))),
        Rule((("words", ">", 9.5),)),
    ]


def test_lasso_satisfies_optimality_conditions_and_selects_informative_features():
    rng = np.random.default_rng(1)
    features = rng.random((5000, 12)) < 0.4
    labels = rng.random(5000) < sigmoid(3 * features[:, 0] - 2 * features[:, 1] - 1)
    intercept, weights = fit_logistic(features, labels, lasso=0.01)
    residuals = sigmoid(intercept + features @ weights) - labels
    gradient = residuals @ features / len(labels)
    assert (
        np.sign(weights).tolist() == [1, -1, *[0] * 10]
        and np.abs(gradient[2:]).max() < 0.01
    )
    assert [residuals.mean(), *gradient[:2]] == pytest.approx(
        [0, -0.01, 0.01], abs=1e-4
    )


def test_sparse_model_classifies_unseen_texts_without_shuffle(spark, model):
    rows = generate_labelled_texts(2, 200)
    docs = with_clashing_columns(create_dataframe(spark, rows))
    filtered_df = quality.filter_by_quality(docs, model, 0.3)
    assert (
        len(set(collect_by_id(filtered_df)) ^ {n for n, _, label in rows if label}) <= 2
    )
    assert filtered_df.columns == docs.columns and 0 < len(model.weights) < 40
    assert (
        "Exchange" not in get_executed_plan(filtered_df)
        and get_executed_plan(filtered_df).count("statistics(") == 1
    )


def test_compiled_expression_matches_rules_on_edge_case_texts(spark, model):
    texts = [
        None,
        "",
        "one",
        generate_text(random.Random(3), 50_000),
        *(text for _, text, _ in generate_labelled_texts(4, 12)),
    ]
    scores = dict(
        create_dataframe(spark, enumerate(texts))
        .select("doc_id", model.score())
        .collect()
    )
    stats = compute_text_statistics(pa.array(texts))
    assert set(stats) == set(STATISTICS) and scores[0] == scores[1] and scores[3] > 0.3
    for doc_id, score in scores.items():
        matched_weights = [
            weight
            for rule, weight in model.weights.items()
            if all(
                (stats[name][doc_id] > threshold) == (op == ">")
                for name, op, threshold in rule.bounds
            )
        ]
        assert score == pytest.approx(
            1 / (1 + math.exp(-model.intercept - sum(matched_weights)))
        )


@pytest.mark.parametrize(("count", "expected"), [(0, 1 / 2), (3, 3.1 / 3.2)])
def test_score_is_constant_when_training_data_lacks_a_class(spark, count, expected):
    docs = create_dataframe(spark, [(n, "fine") for n in range(count)])
    model = quality.fit_rule_ensemble(
        docs, create_dataframe(spark, [(n, 1) for n in range(count)], LABEL_SCHEMA)
    )
    assert create_dataframe(spark, [(9, "$$$")]).select(model.score()).first()[
        0
    ] == pytest.approx(expected, abs=1e-5)
    assert quality.filter_by_quality(docs, model, 0.3).count() == count
