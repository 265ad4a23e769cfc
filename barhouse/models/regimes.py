"""Detect calm and turbulent regimes with a two-state hidden Markov model of each series' volatility.

Unlike a threshold, the model learns how persistent the regimes are: a single outlier does not end a
calm regime, and a day with missing volatility is labelled from the surrounding days. Spark collects
each series into an array, bounded at one element per day, and each task fits many series at once.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barhouse.functions.prices import volatility_pct

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A series has converged when no parameter changes by more than this in one iteration.
TOLERANCE = 1e-8
# Transition pseudo-counts, which keep regimes persistent when the history is short.
PRIOR_STAYS, PRIOR_SWITCHES = 18.0, 1.0
# Emission prior (pseudo-count, state means and variance), which limits overfitting to a few days.
PRIOR_DAYS = 2.0
PRIOR_LOW = 0.25
PRIOR_HIGH = 0.75
PRIOR_VARIANCE = 0.1
SERIES_PER_FIT = 1_024

_LOG_EVIDENCE_LIMIT = 30


def label_regimes(silver: DataFrame) -> DataFrame:
    """Return each day's ``regime`` and ``turbulent_probability``, smoothed over both earlier and later days.

    A series with constant or entirely missing volatility is labelled calm throughout.
    """
    series_window = Window.partitionBy("series")
    log_volatility = F.when(
        F.expr("avg_price > 0 AND daily_high >= daily_low"), F.log1p("volatility_pct")
    )
    # Scale each series' log volatility so its 5th and 95th percentiles map to 0 and 1, then clip to
    # that range so that a few days of stale or bad prices cannot form their own regime.
    scaled = F.expr(
        "coalesce(try_divide(level - band[0], band[1] - band[0]), double(level > band[1]))"
    )
    signal = F.when(
        scaled.isNotNull(), F.least(F.greatest(scaled, F.lit(0.0)), F.lit(1.0))
    )
    histories = (
        silver.withColumn("volatility_pct", volatility_pct())
        .withColumn("level", log_volatility)
        .withColumn("band", F.percentile("level", [0.05, 0.95]).over(series_window))
        .groupBy("series")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("trade_date", "volatility_pct", signal.alias("signal"))
                )
            ).alias("days")
        )
        .selectExpr("series", "days.trade_date", "days.volatility_pct", "days.signal")
    )
    return (
        histories.mapInArrow(
            _infer_regimes,
            "series string, trade_date array<date>, volatility_pct array<double>, chance array<double>",
        )
        .selectExpr("series", "inline(arrays_zip(trade_date, volatility_pct, chance))")
        .withColumn("regime", F.expr("if(chance > 0.5, 'turbulent', 'calm')"))
        .selectExpr(
            "series",
            "trade_date",
            "volatility_pct",
            "regime",
            "chance AS turbulent_probability",
        )
    )


def _infer_regimes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each series' ``signal`` with its turbulence probabilities. Series of similar length are fitted together."""
    for batch in batches:
        sorted_batch = batch.take(
            pc.sort_indices(pc.list_value_length(batch["signal"]))
        )
        for start in range(0, len(batch), SERIES_PER_FIT):
            group = sorted_batch.slice(start, SERIES_PER_FIT)
            lengths = np.asarray(pc.list_value_length(group["signal"]))
            sequence_mask = np.arange(lengths.max()) < lengths[:, None]
            signal = np.full(sequence_mask.shape, np.nan)
            signal[sequence_mask] = np.asarray(pc.list_flatten(group["signal"]))
            posterior = _fit_hmm(signal.T.copy(), sequence_mask.T.copy()).T[
                sequence_mask
            ]
            has_variation = np.repeat((signal > 0).any(axis=1), lengths)
            probabilities = pa.ListArray.from_arrays(
                np.append(0, lengths.cumsum()), posterior * has_variation
            )
            yield group.drop_columns("signal").append_column("chance", probabilities)


def _fit_hmm(signal: np.ndarray, sequence_mask: np.ndarray) -> np.ndarray:
    """Run Baum-Welch on a day-by-series matrix and return the posterior of the state with the higher mean.

    Each series stops updating once it converges, so its result does not depend on the others.
    """
    parameters = np.tile(
        [[PRIOR_LOW], [PRIOR_HIGH], [0.05], [0.05], [0.95]], signal.shape[1]
    )
    posterior = np.zeros_like(signal)
    lengths = sequence_mask.sum(axis=0)
    active = np.arange(signal.shape[1])
    while len(active):
        index = slice(lengths[active].max()), active
        posterior[index], updated = _em_step(
            signal[index], sequence_mask[index], *parameters[:, active]
        )
        max_delta = np.abs(updated - parameters[:, active]).max(axis=0)
        parameters[:, active] = updated
        active = active[max_delta > TOLERANCE]
    return np.where(parameters[1] >= parameters[0], posterior, 1 - posterior)


def _em_step(
    signal: np.ndarray, sequence_mask: np.ndarray, *parameters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one EM iteration and return each day's high-state posterior and the updated parameters.

    Each series has the state means ``mu_low`` and ``mu_high``, a shared ``variance``, and the
    transition probabilities from low to high (``p_onset``) and from high to high (``p_stay``).
    """
    mu_low, mu_high, variance, p_onset, p_stay = parameters
    observed = ~np.isnan(signal)
    values = np.nan_to_num(signal)
    has_next = sequence_mask[1:]
    prior_transitions = PRIOR_STAYS + PRIOR_SWITCHES
    log_ratio = (
        observed * (mu_high - mu_low) * (values - (mu_high + mu_low) / 2) / variance
    )
    posterior, joint_high = _forward_backward(
        np.exp(np.clip(log_ratio, -_LOG_EVIDENCE_LIMIT, _LOG_EVIDENCE_LIMIT)),
        p_onset,
        p_stay,
    )
    high_days = (posterior[:-1] * has_next).sum(0)
    low_days = ((1 - posterior[:-1]) * has_next).sum(0)
    p_stay = ((joint_high * has_next).sum(0) + PRIOR_STAYS) / (
        high_days + prior_transitions
    )
    p_onset = (((posterior[1:] - joint_high) * has_next).sum(0) + PRIOR_SWITCHES) / (
        low_days + prior_transitions
    )
    mu_low = _mean_with_prior(values, observed * (1 - posterior), PRIOR_LOW)
    mu_high = _mean_with_prior(values, observed * posterior, PRIOR_HIGH)
    variance = _mean_with_prior(
        posterior * (values - mu_high) ** 2 + (1 - posterior) * (values - mu_low) ** 2,
        observed,
        PRIOR_VARIANCE,
    )
    return posterior, np.stack([mu_low, mu_high, variance, p_onset, p_stay])


def _forward_backward(
    likelihood_ratio: np.ndarray, p_onset: np.ndarray, p_stay: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the posterior probability that each day is in the high state, and that both it and the next day are.

    ``likelihood_ratio`` is the likelihood of a day's signal in the high state relative to the low state.
    """
    predicted, filtered, posterior = np.empty((3, *likelihood_ratio.shape))
    for day in range(len(likelihood_ratio)):
        predicted[day] = (
            p_onset + (p_stay - p_onset) * filtered[day - 1] if day else 0.5
        )
        high_weight = predicted[day] * likelihood_ratio[day]
        filtered[day] = high_weight / (high_weight + 1 - predicted[day])
    # Probability of the high state, conditional on the next day's state.
    given_next_high = filtered[:-1] * p_stay / predicted[1:]
    given_next_low = filtered[:-1] * (1 - p_stay) / (1 - predicted[1:])
    posterior[-1] = filtered[-1]
    for day in reversed(range(len(likelihood_ratio) - 1)):
        posterior[day] = (
            given_next_low[day]
            + (given_next_high[day] - given_next_low[day]) * posterior[day + 1]
        )
    return posterior, given_next_high * posterior[1:]


def _mean_with_prior(
    values: np.ndarray, weights: np.ndarray, prior: float
) -> np.ndarray:
    return ((values * weights).sum(0) + PRIOR_DAYS * prior) / (
        weights.sum(0) + PRIOR_DAYS
    )
