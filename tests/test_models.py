"""Test queries that have no SQL definition against brute-force results, synthetic ground truth or holdout data."""

import math
import statistics
import tracemalloc
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from barhouse.models import anomalies, factor, regimes, segments, volatility
from barhouse.operators import comovement, matrices, neighbours, sketches, vectors
from barhouse.operators.market import daily_returns
from barhouse.plans.models import PRICE_MODEL
from barhouse.queries import market, models
from barhouse.sources.warehouse import SILVER
from tests.building import (
    make_timestamp,
    bar,
    make_bars,
    make_day_summary,
    days,
    make_df,
    make_history,
    make_date,
    values,
)
from tests.comparing import assert_same_rows

RETURNS_SCHEMA = {"series": "string", "trade_date": "date", "daily_return": "double"}


@pytest.fixture(scope="module")
def folder(snapshots) -> str:
    return str(snapshots / "sf0.01")


@pytest.fixture(scope="module")
def silver(folder) -> pd.DataFrame:
    """Return silver rows with a positive price, sorted by series and date, with a volatility column."""
    days_pdf = (
        pd.read_parquet(f"{folder}/silver_days.parquet")
        .query("avg_price > 0")
        .sort_values(["series", "trade_date"])
    )
    return days_pdf.assign(
        volatility=100
        * (days_pdf.daily_high.astype(float) - days_pdf.daily_low.astype(float))
        / days_pdf.avg_price
    )


@pytest.fixture(scope="module")
def unit_returns(silver) -> pd.DataFrame:
    prices = silver.assign(date=pd.to_datetime(silver.trade_date)).pivot(
        index="date", columns="series", values="avg_price"
    )
    returns = (
        prices.asfreq("D")
        .pct_change(fill_method=None)
        .dropna(axis=1, thresh=30)
        .fillna(0)
    )
    return (returns / np.linalg.norm(returns, axis=0)).dropna(axis=1)


def test_market_factor_matches_leading_singular_vector(spark, folder, unit_returns):
    _, singular_values, singular_vectors = np.linalg.svd(
        unit_returns, full_matrices=False
    )
    actual = (
        market.market_factor(spark, folder)
        .toPandas()
        .set_index("series")
        .loc[unit_returns.columns]
    )
    assert list(actual.loading) == pytest.approx(
        singular_vectors[0] * np.sign(singular_vectors[0].sum()), abs=1e-8
    )
    assert list(actual.explained_share.unique()) == pytest.approx(
        [singular_values[0] ** 2 / len(actual)]
    )


@pytest.fixture(scope="module")
def noise(spark):
    """Generate returns with gaps for 90 series in nine noisy clusters, as a DataFrame and a date-by-series matrix."""
    rng = np.random.default_rng(0)
    matrix = np.tile(rng.normal(size=(70, 9)), 10) + rng.normal(size=(70, 90)) * 0.55
    matrix[rng.random(matrix.shape) < 0.3] = np.nan
    wide_pdf = pd.DataFrame(
        matrix,
        [make_date("01-01") + timedelta(n) for n in range(70)],
        [f"s{n:02}" for n in range(90)],
    )
    rows = [
        {"trade_date": trade_date, "series": series, "daily_return": value}
        for (trade_date, series), value in wide_pdf.stack().dropna().items()
    ]
    return make_df(RETURNS_SCHEMA, rows), wide_pdf


def test_market_factor_converges_without_dominant_component(noise):
    returns_df, wide_pdf = noise
    leading_vector = np.linalg.svd(
        wide_pdf.fillna(0) / np.linalg.norm(wide_pdf.fillna(0), axis=0)
    )[2][0]
    actual = [
        loading
        for _, loading in values(factor.market_factor(returns_df), "series", "loading")
    ]
    assert actual == pytest.approx(
        leading_vector * np.sign(leading_vector.sum()), abs=1e-7
    )


def test_tiled_correlation_finds_all_pairs(noise, monkeypatch):
    monkeypatch.setattr(matrices, "STRIP_ROWS", 5)
    returns_df, wide_pdf = noise
    expected = {
        pair: value
        for pair, value in wide_pdf.corr(min_periods=30).stack().items()
        if pair[0] < pair[1] and value >= 0.8
    }
    actual = values(
        comovement.correlated_pairs(returns_df), "series_a", "series_b", "correlation"
    )
    assert len(actual) == len(expected) > 50
    assert {
        (series_a, series_b): value for series_a, series_b, value in actual
    } == pytest.approx(expected)


def build_returns_block(returns: np.ndarray) -> pa.Table:
    days = [np.arange(returns.shape[1], dtype=np.int32)] * len(returns)
    return pa.table(
        {
            "series": [f"s{n:04}" for n in range(len(returns))],
            "days": days,
            "returns": list(returns),
        }
    )


def test_correlated_pairs_are_emitted_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(matrices, "STRIP_ROWS", 7)
    monkeypatch.setattr(matrices, "STRIP_CELLS", 1000)
    rng = np.random.default_rng(6)
    block = build_returns_block(rng.normal(size=40) + 0.1 * rng.normal(size=(90, 40)))
    batches = list(matrices.correlated(30, 0.8, block, block))
    assert max(map(len, batches)) <= 1000
    actual = [
        (row["one"], row["other"]) for batch in batches for row in batch.to_pylist()
    ]
    assert sorted(actual) == list(combinations(block["series"].to_pylist(), 2))


def test_linking_peak_memory_is_bounded_as_block_size_grows(monkeypatch):
    monkeypatch.setattr(matrices, "STRIP_CELLS", 60_000)
    rng, peak_bytes = np.random.default_rng(7), []
    for size in (300, 1500):
        block = build_returns_block(
            np.tile(rng.normal(size=(100, 400)), (size // 100, 1))
        )
        tracemalloc.start()
        try:
            hub_batches = matrices.linked(30, 0.8, block, block)
            peak_bytes.append(tracemalloc.get_traced_memory()[1])
        finally:
            tracemalloc.stop()
    assert peak_bytes[1] < 1.5 * peak_bytes[0]
    expected = [
        {"series": f"s{n:04}", "hub": f"s{n % 100:04}", "links": 14}
        for n in range(1500)
    ]
    assert pa.Table.from_batches(hub_batches).to_pylist() == expected


@pytest.mark.parametrize("length", [40, 400], ids=["short histories", "long histories"])
def test_linking_peak_memory_is_bounded_for_thousands_of_series(length):
    base_returns = np.random.default_rng(8).normal(size=(100, length))
    peak_bytes = []
    for size in (300, 3000):
        block = build_returns_block(np.tile(base_returns, (size // 100, 1)))
        tracemalloc.start()
        try:
            hub_batches = matrices.linked(30, 0.8, block, block)
            peak_bytes.append(tracemalloc.get_traced_memory()[1])
        finally:
            tracemalloc.stop()
    assert peak_bytes[1] < 1.2 * peak_bytes[0]
    expected = [
        {"series": f"s{n:04}", "hub": f"s{n % 100:04}", "links": 29}
        for n in range(3000)
    ]
    assert pa.Table.from_batches(hub_batches).to_pylist() == expected


def test_finds_pairs_across_strips_with_minimal_date_overlap(monkeypatch):
    monkeypatch.setattr(matrices, "STRIP_ROWS", 2)
    base_returns = np.random.default_rng(9).normal(size=400)
    starts = dict(zip("abcdefghi", [0, 1, 6, 7, 100, 200, 300, 12, 2], strict=True))
    spans = [np.arange(start, start + 35, dtype=np.int32) for start in starts.values()]
    block = pa.table(
        {
            "series": list(starts),
            "days": spans,
            "returns": [base_returns[span] for span in spans],
        }
    )
    actual = [
        tuple(row.values())
        for batch in matrices.correlated(30, 0.8, block, block)
        for row in batch.to_pylist()
    ]
    overlaps = [
        (a, b, 35 - abs(starts[a] - starts[b]), 1.0) for a, b in combinations(starts, 2)
    ]
    assert_same_rows(actual, [pair for pair in overlaps if pair[2] >= 30])


def test_outlier_dates_in_one_series_do_not_affect_block_limit(noise, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_CELLS", 700)
    returns_df, _ = noise
    outlier_rows = [
        {"series": "s00", "trade_date": date(year, 1, 1), "daily_return": 0.5}
        for year in (1600, 9999)
    ]
    return_vectors = vectors.ReturnVectors(
        returns_df.unionByName(make_df(RETURNS_SCHEMA, outlier_rows))
    )
    assert (len(return_vectors.days), return_vectors.block_limit) == (72, 10)


def test_tiles_in_same_task_are_processed_independently(noise, monkeypatch):
    returns_df, _ = noise
    expected = comovement.correlated_pairs(returns_df).collect()
    monkeypatch.setattr(vectors, "MOST_TASKS", 2)
    assert_same_rows(comovement.correlated_pairs(returns_df).collect(), expected)


def build_daily_returns(**series_returns: tuple[int, np.ndarray]):
    """Build a DataFrame of consecutive daily returns from a (start day offset, returns) pair per series."""
    rows = [
        {
            "series": series,
            "trade_date": make_date("01-01") + timedelta(offset),
            "daily_return": value,
        }
        for series, (start, returns) in series_returns.items()
        for offset, value in enumerate(returns, start)
    ]
    return make_df(RETURNS_SCHEMA, rows)


@pytest.mark.parametrize("spread", [1e-8, 1e-13])
def test_nearly_constant_returns_match_two_pass_correlation(spark, spread):
    signal, *noise_terms = np.random.default_rng(4).normal(size=(3, 60))
    returns_a, returns_b = (
        0.01 + spread * (signal + 0.3 * noise) for noise in noise_terms
    )
    # On the overlapping days 'shifted' equals 'b' and 'stuck' is constant, but both are centred far from those values.
    shifted = np.append(returns_b, [5.0] * 70)
    stuck = np.append([0.1] * 60, [7.0] * 70)
    returns_df = build_daily_returns(
        a=(0, returns_a),
        b=(0, returns_b),
        shifted=(0, shifted),
        stuck=(-70, stuck[::-1]),
    )
    expected = statistics.correlation(list(returns_a - 0.01), list(returns_b - 0.01))
    actual = values(
        comovement.correlated_pairs(returns_df), "series_a", "series_b", "correlation"
    )
    assert_same_rows(
        actual,
        [("a", "b", expected), ("a", "shifted", expected), ("b", "shifted", 1.0)],
    )


def test_tiling_prunes_disjoint_date_ranges_without_losing_pairs(spark):
    base_returns = np.random.default_rng(5).normal(size=2500)
    starts = {
        f"s{period}{n}": 500 * period + n for period in range(5) for n in range(10)
    }
    returns_df = build_daily_returns(
        **{
            series: (start, base_returns[start : start + 35])
            for series, start in starts.items()
        }
    )
    assert vectors.ReturnVectors(returns_df).tiles().count() < 1.5 * len(starts)
    expected = [
        (a, b) for a, b in combinations(starts, 2) if starts[b] - starts[a] <= 5
    ]
    assert (
        values(comovement.correlated_pairs(returns_df), "series_a", "series_b")
        == expected
    )


def test_similar_series_meets_target_recall(spark, folder, unit_returns, monkeypatch):
    monkeypatch.setattr(matrices, "STRIP_ROWS", 5)
    similarities = unit_returns.T @ unit_returns
    hits = []
    actual = (
        market.similar_series(spark, folder)
        .toPandas()
        .sort_values("position")
        .groupby("series")
    )
    assert set(actual.groups) == set(similarities)
    for series, nearest in actual:
        hits += list(
            nearest.similarity
            >= similarities[series].drop(series).nlargest(5).min() - 1e-12
        )
        assert list(nearest.similarity) == pytest.approx(
            sorted(similarities[series][nearest.neighbour], reverse=True)
        )
    assert (
        len(hits) == 5 * len(similarities) and np.mean(hits) >= neighbours.TARGET_RECALL
    )


@pytest.mark.parametrize("family_weight", [0, 1], ids=["noise", "families"])
def test_ivf_search_has_high_recall(spark, monkeypatch, family_weight):
    monkeypatch.setattr(vectors, "LARGEST_BLOCK", 150)
    rng = np.random.default_rng(3)
    matrix = family_weight * np.tile(rng.normal(size=(30, 40)), (20, 1)) + rng.normal(
        size=(600, 40)
    )
    matrix[400:] = matrix[0]
    rows = [
        {
            "series": str(series),
            "trade_date": make_date("01-01") + timedelta(offset),
            "daily_return": value,
        }
        for (series, offset), value in np.ndenumerate(matrix)
    ]
    search = neighbours.IvfSearch(
        vectors.ReturnVectors(make_df(RETURNS_SCHEMA, rows)), count=5
    )
    actual = search.neighbours().toPandas().astype({"series": int, "neighbour": int})
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - 3 * np.eye(600)
    assert (
        len(actual.drop_duplicates(["series", "neighbour"])) == len(actual) == 5 * 600
    )
    assert list(actual.similarity) == pytest.approx(
        similarities[actual.series, actual.neighbour]
    )
    assert (
        actual.similarity >= np.sort(similarities)[actual.series, -5] - 1e-12
    ).mean() > 0.93


def test_similar_series_breaks_ties_by_name_and_handles_fewer_than_k_candidates(spark):
    identical_histories = [
        row for name in ("b", "B", "é") for row in make_history(name, [1, 2] * 20)
    ]
    actual_df = neighbours.similar_series(
        daily_returns(
            days(
                *identical_histories,
                *make_history("flat", [3] * 40),
                *make_history("short", [1, 2]),
            )
        )
    )
    assert (
        "".join(row[2] for row in values(actual_df, "series", "position", "neighbour"))
        == "béBéBb"
    )


def test_volatility_forecast_matches_least_squares_fit(spark, folder, silver):
    days_pdf = silver.dropna(subset="volatility")
    volatility_by_series = days_pdf.groupby("series").volatility
    design_matrix = np.column_stack(
        [
            np.ones(len(days_pdf)),
            *(
                volatility_by_series.transform(
                    lambda v, n=n: v.shift().rolling(n, min_periods=1).mean()
                )
                for n in (1, 7, 30)
            ),
        ]
    )
    has_history = volatility_by_series.cumcount() >= 7
    is_held_out = days_pdf.trade_date >= models.HOLDOUT_START
    weights = np.linalg.lstsq(
        design_matrix[has_history & ~is_held_out],
        days_pdf.volatility[has_history & ~is_held_out],
    )[0]
    actual = (
        models.volatility_forecast(spark, folder)
        .toPandas()
        .sort_values(["series", "trade_date"])
    )
    assert list(actual.forecast_pct) == pytest.approx(
        design_matrix[has_history & is_held_out] @ weights, rel=1e-9
    )


@pytest.mark.parametrize(
    "spreads", [[1] * 60, [1, 2] * 5, []], ids=["constant", "three examples", "none"]
)
def test_rank_deficient_fit_returns_null_forecast(spark, spreads):
    train_df = volatility.examples(
        days(
            *(
                make_day_summary("a", make_date("01-01") + timedelta(n), 7, spread)
                for n, spread in enumerate(spreads)
            )
        )
    )
    test_df = volatility.examples(days(*make_history("b", range(1, 9))))
    assert values(
        volatility.forecast(test_df, volatility.fit_forecast(train_df)), "forecast_pct"
    ) == [None]


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_volatility_classifier_beats_previous_day_and_base_rate_baselines(
    spark, folder, silver
):
    days_pdf = silver.dropna(subset="volatility")
    predictions_df = models.volatile_day_classifier(spark, folder)
    scored_pdf = predictions_df.toPandas().merge(
        days_pdf.assign(previous=days_pdf.groupby("series").volatility.shift())
    )
    base_rate = (
        days_pdf.volatility[days_pdf.trade_date < models.HOLDOUT_START] > 5
    ).mean()
    auc = area_under_roc(scored_pdf.probability, scored_pdf.is_volatile)
    brier_score = ((scored_pdf.probability - scored_pdf.is_volatile) ** 2).mean()
    assert auc > area_under_roc(scored_pdf.previous, scored_pdf.is_volatile)
    assert brier_score < ((base_rate - scored_pdf.is_volatile) ** 2).mean()
    assert tuple(volatility.evaluate_warnings(predictions_df).first()) == pytest.approx(
        (len(scored_pdf), auc, brier_score), abs=1e-9
    )


@pytest.mark.parametrize(
    ("training_prices", "probability"), [([], 0.5), ([1000] * 20, 0), ([10] * 20, 1)]
)
def test_volatility_classifier_handles_empty_or_single_class_training_data(
    spark, training_prices, probability
):
    model = volatility.fit_warning(
        volatility.examples(days(*make_history("a", training_prices)))
    )
    test_df = volatility.examples(days(*make_history("b", range(1, 9))))
    assert values(volatility.warn(test_df, model), "probability") == [probability]


def test_saved_model_scores_days_added_after_training(warehouse):
    warehouse.open(SILVER).append(days(*make_history("a", [100, 103, 101] * 10)))
    with pytest.raises(ValueError, match="train the model first"):
        PRICE_MODEL.predict(warehouse)
    PRICE_MODEL.train(warehouse)
    warehouse.open(SILVER).append(
        days(make_day_summary("a", "02-01", 500), make_day_summary("new", "02-01", 1))
    )
    (prediction,) = (
        PRICE_MODEL.predict(warehouse).where("trade_date = '2024-02-01'").collect()
    )
    assert (
        95 < prediction.lower_bound < prediction.forecast < prediction.upper_bound < 107
    )
    assert values(warehouse.read(PRICE_MODEL.parameters), "days") == [30]


def test_price_forecast_beats_naive_baseline_with_calibrated_intervals(
    spark, folder, silver
):
    forecasts = models.price_forecast(spark, folder).toPandas()
    is_held_out = silver.trade_date >= models.HOLDOUT_START
    assert (
        len(forecasts)
        == (
            is_held_out & ((~is_held_out).groupby(silver.series).transform("sum") >= 20)
        ).sum()
    )
    assert (
        (0 < forecasts.lower_bound)
        & forecasts.forecast.between(forecasts.lower_bound, forecasts.upper_bound)
    ).all()
    assert (
        np.log(forecasts.forecast / forecasts.actual).abs().mean()
        < np.log(forecasts.previous_price / forecasts.actual).abs().mean()
    )
    assert (
        0.85
        < forecasts.actual.between(forecasts.lower_bound, forecasts.upper_bound).mean()
        < 0.95
    )


@pytest.mark.parametrize(
    ("query", "outputs"),
    [
        (models.price_forecast, ["forecast", "lower_bound", "upper_bound"]),
        (models.volatile_day_classifier, ["probability"]),
    ],
)
def test_predictions_are_finite_and_free_of_target_leakage(
    spark, tmp_path, query, outputs
):
    predictions = []
    for last_price in (1, 900):
        price_history = {"wild": [1e-8, 9e9, None, 0, 50, 100] * 10, "flat": [5] * 60}
        rows = [
            row
            for series, prices in price_history.items()
            for row in make_history(series, [*prices, last_price])
        ]
        days(*rows).write.parquet(str(tmp_path / f"{last_price}/silver_days.parquet"))
        predictions.append(
            np.array(values(query(spark, str(tmp_path / str(last_price))), *outputs))
        )
    assert len(predictions[0]) == 2 and np.isfinite(predictions[0]).all()
    assert predictions[0] == pytest.approx(predictions[1])


def test_segments_are_compact_ordered_and_converged(spark, folder):
    actual = models.series_segments(spark, folder).toPandas()
    points = (
        actual[segments.FEATURE_COLUMNS] - actual[segments.FEATURE_COLUMNS].mean()
    ) / actual[segments.FEATURE_COLUMNS].std(ddof=0)
    centroids = points.groupby(actual.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids.mean_volatility.is_monotonic_increasing
    )
    assert list(distances.argmin(axis=1) + 1) == list(actual.segment)
    assert distances.min(axis=1).sum() <= (points**2).sum().sum() / 2


@pytest.mark.parametrize("volatilities", [[1], [1, 1, 2], [1] * 50 + [2, 3, 4]])
def test_up_to_four_distinct_points_get_separate_segments(spark, volatilities):
    features_df = make_df(
        dict.fromkeys(segments.FEATURE_COLUMNS, "double"),
        [{"mean_volatility": v, "mean_log_value": 5} for v in volatilities],
    )
    assert values(
        segments.assign(features_df, segments.fit(features_df)),
        "mean_volatility",
        "segment",
    ) == [(v, v) for v in volatilities]


def test_high_within_segment_variance_emits_warning(spark, monkeypatch):
    monkeypatch.setattr(segments, "MOST_STARTS", 1)
    grid = [
        {"mean_volatility": x, "mean_log_value": y} for x in range(5) for y in range(5)
    ]
    with pytest.warns(UserWarning, match="variance within segments"):
        segments.fit(
            make_df(dict.fromkeys(segments.FEATURE_COLUMNS, "double"), grid), segments=2
        )


def test_regime_model_beats_threshold_baseline_on_synthetic_data(spark):
    rng = np.random.default_rng(1)
    true_labels = np.repeat([False, True, False, True, False], [90, 30, 120, 50, 60])
    spreads = np.exp(true_labels * 0.8 + rng.normal(0, 0.4, len(true_labels)))
    rows = [
        make_day_summary(
            "a", make_date("01-01") + timedelta(n), None if n == 100 else 100, spread
        )
        for n, spread in enumerate(spreads)
    ]
    shorter_history = [
        {**row, "series": "b", "avg_price": row["avg_price"] and 1000.0}
        for row in rows[:200]
    ]
    labelled_df = regimes.label_regimes(
        days(
            *rows,
            *shorter_history,
            *make_history("new", [1, 2, 3]),
            *make_history("flat", [5] * 40),
        )
    )
    actual = (
        labelled_df.toPandas()
        .sort_values("trade_date")
        .groupby("series")
        .regime.agg(list)
    )
    for series in "ab":
        is_turbulent = np.array(actual[series]) == "turbulent"
        assert (
            (is_turbulent == true_labels[: len(is_turbulent)]).mean()
            > 0.95
            > ((np.log(spreads) > 0.4) == true_labels).mean()
        )
    assert actual["a"][100] == "turbulent"
    assert (
        actual["flat"] == ["calm"] * 40
        and len(actual["new"]) == 3
        and set(actual["new"]) <= {"calm", "turbulent"}
    )


def test_regime_model_labels_short_histories(spark):
    rows = [
        make_day_summary("a", make_date("01-01") + timedelta(n), 100, spread)
        for n, spread in enumerate([1, 1.1, 1, 1, 9, 8, 9])
    ]
    labelled_df = regimes.label_regimes(
        days(
            *rows,
            make_day_summary("single", "01-01", 5),
            make_day_summary("void", "01-01", None),
        )
    )
    actual = [
        regime for *_, regime in values(labelled_df, "series", "trade_date", "regime")
    ]
    assert actual == ["calm"] * 4 + ["turbulent"] * 3 + ["calm"] * 2


def test_regime_labels_are_stable_under_tighter_tolerance(spark, folder, monkeypatch):
    labels = values(
        models.volatility_regimes(spark, folder), "series", "trade_date", "regime"
    )
    monkeypatch.setattr(regimes, "TOLERANCE", regimes.TOLERANCE / 100)
    assert (
        values(
            models.volatility_regimes(spark, folder), "series", "trade_date", "regime"
        )
        == labels
    )


def test_injected_anomalies_are_flagged_with_responsible_feature(spark):
    rng = np.random.default_rng(2)
    rows = []
    for n in range(600):
        close = round(100 + rng.normal(0, 0.3), 2)
        half_range = round(rng.uniform(0.1, 0.4), 2)
        volume = round(rng.lognormal(3, 0.4), 2)
        rows.append(
            bar(
                "a",
                make_timestamp("01-01") + timedelta(minutes=5 * n),
                close,
                high=close + half_range,
                low=close - half_range,
                volume=volume,
            )
        )
    rows = [
        {
            name: round(value, 4) if isinstance(value, float) else value
            for name, value in row.items()
        }
        for row in rows
    ]
    rows[10] = bar("a", rows[10]["ts"], 110, high=110.2, low=109.8, volume=20)
    rows[20]["high"], rows[30]["volume"] = 108, 90_000
    features_df = anomalies.features(
        make_bars(*rows, bar("rare", "01-01", 1), bar("a", None, None, volume=None))
    )
    scores_df = anomalies.score(features_df, anomalies.fit(features_df))
    expected = [
        (rows[10]["ts"], "close_vs_day"),
        (rows[20]["ts"], "range"),
        (rows[30]["ts"], "volume"),
    ]
    assert values(scores_df.where("flagged"), "ts", "feature") == expected
    assert (scores_df.count(), scores_df.where("score IS NULL").count()) == (602, 1)

    unseen_df = make_bars(
        bar("new", "01-01", 5, volume=20),
        bar("new", "01-02", 5, high=9, volume=20),
        bar("zero", None, 0),
    )
    scores_df = anomalies.score(
        anomalies.features(unseen_df), anomalies.fit(features_df)
    )
    assert scores_df.where("score IS NULL").isEmpty()
    assert values(scores_df.where("flagged AND series = 'new'"), "ts", "feature") == [
        (make_timestamp("01-02"), "range")
    ]


def test_close_quantiles_are_observed_values_within_one_percent_rank_error(spark):
    closes_df = spark.range(60_000).selectExpr(
        "if(id = 0, 'single', 'many') AS series",
        "if(id % 3 = 0, timestamp_ntz '2024-01-31', timestamp_ntz '2024-02-01') AS ts",
        "CAST(9999999000 + pmod(hash(id), 50000) * 0.00000001 AS decimal(18,8)) AS close",
    )
    rows = closes_df.collect()
    actual = sketches.close_quantiles(closes_df).collect()
    assert len(actual) == 5
    for series, period, count, *estimates in actual:
        group = sorted(
            row.close
            for row in rows
            if row.series == series and period in ("all", f"{row.ts:%Y-%m}")
        )
        assert count == len(group)
        for quantile, estimate in zip([0.05, 0.5, 0.95], estimates, strict=True):
            assert (
                estimate
                in group[
                    math.floor((quantile - 0.01) * count) : math.ceil(
                        (quantile + 0.01) * count
                    )
                ]
            )
