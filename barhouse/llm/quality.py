"""Quality classification with a sparse rule ensemble (Friedman and Popescu, "RuleFit", 2008).

Shallow trees are trained on text statistics. The path to each node becomes a rule: a conjunction of threshold
conditions. Lasso regression selects and weights a few of the rules, which are compiled into one column expression.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_, gt, le

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.llm.frames import materialize, sanitize_text
from barhouse.llm.logistic import fit_logistic
from barhouse.llm.text_statistics import STATISTICS, text_statistics
from barhouse.llm.training import sample_labelled_texts

# Matches a branch in a Spark tree's ``toDebugString`` output, where indentation encodes depth.
_BRANCH_PATTERN = re.compile(
    r"^  ( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)
_COMPARISONS = {"<=": le, ">": gt}


@dataclass(frozen=True, order=True)
class Rule:
    """A conjunction of ``(statistic, operator, threshold)`` conditions, where the operator is ``<=`` or ``>``."""

    bounds: tuple[tuple[str, str, float], ...]

    def holds(
        self, statistics: Column | Mapping[str, np.ndarray]
    ) -> Column | np.ndarray:
        return reduce(
            and_,
            (
                _COMPARISONS[op](statistics[name], threshold)
                for name, op, threshold in self.bounds
            ),
        )

    def __str__(self) -> str:
        return " and ".join(
            f"{name} {op} {threshold:.4g}" for name, op, threshold in self.bounds
        )


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log-odds of good quality are the ``intercept`` plus the ``weights`` of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def compile(self, statistics: Column) -> Column:
        """Return the probability of good quality from a struct of ``STATISTICS``, using only built-in expressions."""
        terms = (
            F.when(rule.holds(statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def score(self, column: str = "text") -> Column:
        """Return the probability that a text is of good quality. Long texts are not truncated.

        The score depends only on the text column, so duplicate rows get the same score. Null is treated as empty.
        """
        return self.compile(text_statistics(sanitize_text(column)))


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 20_000,
    trees: int = 40,
    max_depth: int = 3,
    l1_penalty: float = 0.001,
    seed: int = 0,
) -> RuleEnsemble:
    """Train on at most ``sample_size`` documents whose ``quality`` in ``labels`` is 0 or 1.

    Rows with a null id or label are ignored. If either class has no examples (for instance, with empty input),
    the model has no rules and predicts the smoothed positive rate for every text.
    """
    examples = sample_labelled_texts(docs, labels, "quality", sample_size)
    features = materialize(
        examples.select(
            "doc_id", "label", text_statistics(F.col("text")).alias("statistics")
        )
    )
    # The sample is small enough for one sorted partition, which makes the fit independent of input partitioning.
    sample = materialize(
        features.orderBy(features.columns)
        .limit(sample_size)
        .select("label", "statistics.*")
    )
    columns = {
        name: np.array(values) for name, values in sample.toArrow().to_pydict().items()
    }
    rules = (
        _generate_candidate_rules(sample, trees, max_depth, seed)
        if len(set(columns["label"])) == 2
        else []
    )
    rule_matrix = np.array([rule.holds(columns) for rule in rules], bool).reshape(
        len(rules), len(columns["label"])
    )
    intercept, weights = fit_logistic(rule_matrix.T, columns["label"], lasso=l1_penalty)
    return RuleEnsemble(
        intercept,
        {rule: weight for rule, weight in zip(rules, weights.tolist()) if weight},
    )


def filter_by_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float
) -> DataFrame:
    """Keep documents that score at least ``threshold``, preserving all columns. Requires no shuffle."""
    return docs.filter(model.score() >= threshold)


def extract_tree_rules(debug_string: str) -> Iterator[Rule]:
    """Yield the path to each tree node as a rule, keeping only the deepest (tightest) bound per statistic and operator."""
    path: list[tuple[tuple[str, str], float]] = []
    for indentation, feature, op, threshold in _BRANCH_PATTERN.findall(debug_string):
        path[len(indentation) :] = [((STATISTICS[int(feature)], op), float(threshold))]
        yield Rule(
            tuple(
                sorted(
                    (*comparison, threshold)
                    for comparison, threshold in dict(path).items()
                )
            )
        )


def _generate_candidate_rules(
    sample: DataFrame, trees: int, max_depth: int, seed: int
) -> list[Rule]:
    # Each type of low-quality text is rare, so split thresholds need fine-grained bins.
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=max_depth, maxBins=256, seed=seed
    )
    model = forest.fit(
        sample.select("label", array_to_vector(F.array(*STATISTICS)).alias("features"))
    )
    return sorted(
        {
            rule
            for tree in model.trees
            for rule in extract_tree_rules(tree.toDebugString)
        }
    )
