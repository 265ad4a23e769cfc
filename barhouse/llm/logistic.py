"""Regularised logistic regression for the classifiers' size-limited training samples.

A sample deduplicates to a few thousand distinct rows of boolean features. Fitting these on the driver is faster
than just launching the hundred or so Spark jobs of an iterative distributed fit. The solver follows Friedman, Hastie
and Tibshirani (2010): coordinate descent on successive quadratic approximations.
"""

import numpy as np

# The fit has converged when a step reduces the loss by less than this, in nats per example.
TOLERANCE = 1e-7
_BATCH_ROWS = 1024


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, lasso: float, ridge: float = 0.0
) -> tuple[float, np.ndarray]:
    """Fit an intercept and one weight per column of a boolean feature matrix. Soft labels in [0, 1] are supported.

    A pseudo-count of 0.1 per class, with all features false, keeps the fit finite even with no examples.
    """
    features, counts, positives = _distinct_rows(features, labels)
    batches = [
        slice(start, start + _BATCH_ROWS)
        for start in range(0, len(features), _BATCH_ROWS)
    ]

    def compute_logits(params: np.ndarray) -> np.ndarray:
        return params[0] + np.concatenate(
            [features[batch] @ params[1:] for batch in batches]
        )

    def compute_loss(params: np.ndarray) -> float:
        logits = compute_logits(params)
        weights = params[1:]
        penalty = lasso * np.abs(weights).sum() + ridge / 2 * weights @ weights
        return counts @ np.logaddexp(0, logits) - positives @ logits + penalty

    params = np.zeros(1 + features.shape[1])
    while True:
        probs = sigmoid(compute_logits(params))
        residuals, curvatures = counts * probs - positives, counts * np.maximum(
            probs * (1 - probs), 1e-9
        )
        # Centre the features to decouple the intercept from the weights.
        means = (
            sum(curvatures[batch] @ features[batch] for batch in batches)
            / curvatures.sum()
        )
        gradient = ridge * params[1:]
        hessian = (ridge + 1e-12) * np.eye(len(means))
        for batch in batches:
            centred = features[batch] - means
            gradient += residuals[batch] @ centred
            hessian += centred.T * curvatures[batch] @ centred
        step = _coordinate_descent(params[1:], gradient, hessian, lasso) - params[1:]
        step = np.append(-residuals.sum() / curvatures.sum() - means @ step, step)
        prev_loss = compute_loss(params)
        while (new_loss := compute_loss(params + step)) > prev_loss + TOLERANCE:
            step /= 2
        params += step
        if prev_loss - new_loss < TOLERANCE:
            return float(params[0]), params[1:]


def _distinct_rows(
    features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct feature rows with their example and positive counts, both as fractions of all examples."""
    row_ids: dict[bytes, int] = {}
    groups = np.array(
        [
            row_ids.setdefault(row.tobytes(), len(row_ids))
            for row in np.packbits(features, axis=1)
        ],
        int,
    )
    counts = np.append(np.bincount(groups), 0.2)
    positives = np.append(np.bincount(groups, labels), 0.1)
    distinct = np.vstack(
        [
            features[np.unique(groups, return_index=True)[1]],
            np.zeros(features.shape[1], bool),
        ]
    )
    return distinct, counts / counts.sum(), positives / counts.sum()


def _coordinate_descent(
    weights: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, lasso: float
) -> np.ndarray:
    """Minimise a quadratic plus the lasso penalty, greedily updating the coordinate with the largest gain."""
    weights = weights.copy()
    curvatures = np.diag(hessian)
    while len(weights):
        unpenalised = weights - gradient / curvatures
        deltas = (
            np.sign(unpenalised)
            * np.maximum(np.abs(unpenalised) - lasso / curvatures, 0)
            - weights
        )
        gains = curvatures * deltas**2
        if gains[best := gains.argmax()] < TOLERANCE / 100:
            break
        weights[best] += deltas[best]
        gradient = gradient + deltas[best] * hessian[best]
    return weights
