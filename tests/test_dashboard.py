import pytest

from barhouse.operators import dashboard
from barhouse.operators.metrics import gold_metrics
from tests.building import make_day_summary, days, make_date, values
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def gold(spark):
    """Return gold metrics for nine days, including a calendar gap and a zero average price."""
    prices = {
        "01-01": 10,
        "01-02": 20,
        "01-03": 30,
        "01-04": 40,
        "01-05": 50,
        "01-08": 60,
        "01-09": 70,
        "01-10": 0,
        "01-11": 80,
    }
    return gold_metrics(
        days(*(make_day_summary("coin", date, price) for date, price in prices.items()))
    )


def test_rolling_average_is_row_based_and_allows_partial_windows(gold):
    rolling_averages = [
        value for _, value in values(gold, "trade_date", "rolling_7d_avg")
    ]
    assert rolling_averages == pytest.approx(
        [10, 15, 20, 25, 30, 35, 40, 270 / 7, 330 / 7]
    )


def test_kpi_change_is_null_when_previous_value_is_null(gold):
    assert_same_rows(
        dashboard.kpi_snapshot(gold).collect(),
        [("coin", make_date("01-11"), 80.0, 80.0, 330 / 7, 5.0, None, 9)],
    )


def test_single_day_has_zero_change_and_empty_input_has_no_kpis(spark):
    single_day_df = dashboard.kpi_snapshot(
        gold_metrics(days(make_day_summary("a", "01-01", None)))
    )
    assert values(single_day_df, "price_change", "volatility_change") == [(0, 0)]
    assert dashboard.kpi_snapshot(gold_metrics(days())).isEmpty()


def test_latest_and_oldest_days_are_ranked_by_date_descending(gold):
    assert values(dashboard.get_latest_days(gold, 2), "position", "trade_date") == [
        (1, make_date("01-11")),
        (2, make_date("01-10")),
    ]
    assert values(dashboard.oldest_days(gold, 2), "position", "trade_date") == [
        (1, make_date("01-02")),
        (2, make_date("01-01")),
    ]


def test_labels_round_exact_double_value_half_to_even(spark):
    prices = [
        0.125,
        0.375,
        2.675,
        0.005,
        0.015,
        1234567.005,
        999.995,
        -0.001,
        -1234.5,
        0.0,
    ]
    labels = dashboard.kpi_labels(
        dashboard.kpi_snapshot(
            gold_metrics(
                days(*(make_day_summary(repr(p), "01-01", p) for p in [*prices, None]))
            )
        )
    )
    expected = {repr(price): f"${price:,.2f}" for price in prices} | {
        "None": "Calculating..."
    }
    assert dict(values(labels, "series", "trend_label")) == expected
