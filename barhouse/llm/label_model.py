"""A generative label model for weak supervision, based on Ratner et al., "Data Programming" (2016).

Each text has a latent class. Whether a labeling function (LF) votes depends on that class and on at most one other
LF. These dependencies form the forest that maximizes conditional mutual information (Chow and Liu, 1968), so
correlated LFs are not double-counted. The model is fitted to vote pattern counts by expectation-maximization.
"""

from dataclasses import dataclass

import numpy as np

from barhouse.llm.logistic import sigmoid

# LFs whose class-conditional mutual information is below this threshold, in nats, are treated as independent.
MIN_DEPENDENCE = 1e-3
TOLERANCE = 1e-6
# Total weight of unlabeled rows relative to that of labeled rows (Nigam et al., 2000).
UNKNOWN_WEIGHT = 0.1
# Estimates are smoothed with one pseudo-observation, where an LF is this many times more likely to vote if correct.
PRIOR_ODDS = 20
_EPSILON = 1e-12


@dataclass(frozen=True)
class LabelModel:
    # Prior probability that a text is toxic.
    prior: float
    # Index of each LF's parent in the dependency forest, or -1 if it has none.
    parents: np.ndarray
    # rates[lf, class, parent_voted] is the probability that the LF votes.
    rates: np.ndarray
    # Fraction of each LF's votes that are correct.
    accuracies: np.ndarray
    # Pairwise correlations between LFs, conditional on the class.
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of toxicity for each row of a boolean vote matrix."""
        rates = self.rates[
            np.arange(len(self.parents)),
            :,
            _parent_votes(votes, self.parents).astype(int),
        ]
        clean_loglik, toxic_loglik = (
            np.log(np.where(votes[:, :, None], rates, 1 - rates)).sum(axis=1).T
        )
        return sigmoid(
            np.log(self.prior / (1 - self.prior)) + toxic_loglik - clean_loglik
        )


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    predicts_toxic: np.ndarray,
) -> LabelModel:
    """Fit the model to distinct vote patterns and their ``counts``, initializing with the majority vote.

    ``labels`` holds each row's true class, or NaN if unlabeled. All rows may be unlabeled. Labeled rows receive a
    fixed fraction of the total weight, so their influence does not depend on the corpus size.
    """
    unlabeled = np.isnan(labels)
    counts = counts.astype(float)
    if unlabeled.any() and not unlabeled.all():
        counts[unlabeled] *= (
            UNKNOWN_WEIGHT * counts[~unlabeled].sum() / counts[unlabeled].sum()
        )
    toxic_probs = np.where(
        unlabeled, votes @ np.where(predicts_toxic, 1, -1) > 0, labels
    )
    parents = _dependence_forest(votes, _class_weights(counts, toxic_probs))
    while True:
        model = _estimate_parameters(
            votes, _class_weights(counts, toxic_probs), parents, predicts_toxic
        )
        toxic_probs, previous_probs = (
            np.where(unlabeled, model.posterior(votes), labels),
            toxic_probs,
        )
        if counts @ np.abs(toxic_probs - previous_probs) <= TOLERANCE * counts.sum():
            return model


def _class_weights(counts: np.ndarray, toxic_probs: np.ndarray) -> np.ndarray:
    return np.stack([counts * (1 - toxic_probs), counts * toxic_probs])


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] & (parents >= 0)


def _estimate_parameters(
    votes: np.ndarray,
    weights: np.ndarray,
    parents: np.ndarray,
    predicts_toxic: np.ndarray,
) -> LabelModel:
    class_totals = weights.sum(axis=1) + 1
    vote_counts = weights @ votes
    marginal_rates = (vote_counts.sum(axis=0) + 1) / class_totals.sum()
    pseudocounts = np.where(
        [~predicts_toxic, predicts_toxic], marginal_rates, marginal_rates / PRIOR_ODDS
    )
    parent_votes = _parent_votes(votes, parents)
    rates = [
        (weights @ (votes & mask) + pseudocounts) / (weights @ mask + 1)
        for mask in (~parent_votes, parent_votes)
    ]
    correct_counts = np.where(predicts_toxic, vote_counts[1], vote_counts[0])
    residuals = [votes - mean for mean in vote_counts / class_totals[:, None]]
    covariance = sum(
        residual.T * weight @ residual for residual, weight in zip(residuals, weights)
    )
    std = np.sqrt(np.diag(covariance) + _EPSILON)
    return LabelModel(
        prior=float(class_totals[1] / class_totals.sum()),
        parents=parents,
        rates=np.transpose(rates).clip(_EPSILON, 1 - _EPSILON),
        accuracies=(correct_counts + _EPSILON)
        / (vote_counts.sum(axis=0) + 2 * _EPSILON),
        correlations=covariance / np.outer(std, std),
    )


def _dependence_forest(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    mutual_info = np.zeros((votes.shape[1],) * 2)
    for weight in weights:
        joint = (
            np.array(
                [[a.T * weight @ b for b in (~votes, votes)] for a in (~votes, votes)]
            )
            + _EPSILON
        )
        expected = (
            joint.sum(axis=0, keepdims=True)
            * joint.sum(axis=1, keepdims=True)
            / joint.sum(axis=(0, 1))
        )
        # Count only positive correlation. Negative correlation is an artifact of inferring classes from the votes.
        positively_correlated = joint[1, 1] > expected[1, 1]
        mutual_info += (
            positively_correlated
            * (joint * np.log(joint / expected)).sum(axis=(0, 1))
            / max(weights.sum(), 1)
        )
    parents = np.full(len(mutual_info), -1)
    visited = np.arange(len(mutual_info)) == 0
    while not visited.all():
        edge_weights = np.where(np.outer(visited, ~visited), mutual_info, -np.inf)
        parent, child = np.unravel_index(edge_weights.argmax(), edge_weights.shape)
        parents[child], visited[child] = (
            parent if mutual_info[parent, child] >= MIN_DEPENDENCE else -1
        ), True
    return parents
