"""Registry of named reports. They are read-only, so they can run against a live warehouse at any time, from anywhere."""

from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from barhouse.models import factor, regimes
from barhouse.operators import (
    comovement,
    dashboard,
    history,
    intraday,
    market,
    neighbours,
    quality,
    sketches,
    summaries,
)
from barhouse.plans import bronze, corrections, gold, loading, nightly
from barhouse.sources.layout import Layout
from barhouse.sources.warehouse import BRONZE, GOLD, SILVER, Warehouse

# A report takes the warehouse and its retention cutoff.
Report = Callable[[Warehouse, datetime], DataFrame]


def _make_report(
    layout: Layout, *transforms: Callable[[DataFrame], DataFrame]
) -> Report:
    """Create a report that reads a table and applies ``transforms`` in order."""
    return lambda warehouse, _: reduce(
        lambda df, transform: transform(df), transforms, warehouse.read(layout)
    )


def _backlog_report(warehouse: Warehouse, _: datetime) -> DataFrame:
    return summaries.backlog(warehouse.read(BRONZE), warehouse.read(SILVER))


def _reconciliation_report(warehouse: Warehouse, cutoff: datetime) -> DataFrame:
    return summaries.reconcile(
        warehouse.read(BRONZE), warehouse.read(SILVER), cutoff.date()
    )


def _purge_losses_report(warehouse: Warehouse, cutoff: datetime) -> DataFrame:
    return summaries.find_purge_losses(
        warehouse.read(BRONZE), warehouse.read(SILVER), cutoff
    )


def _comovement_report(silver: DataFrame) -> DataFrame:
    return comovement.comovement_groups(
        silver.select("series").distinct(), market.daily_returns(silver)
    )


REPORTS: dict[str, Report] = {
    # Dashboard.
    "kpis": _make_report(GOLD, dashboard.kpi_snapshot, dashboard.kpi_labels),
    "charts": _make_report(GOLD, dashboard.chart_series),
    "snapshot": _make_report(GOLD, dashboard.oldest_days, dashboard.snapshot_labels),
    # Pipeline audit and quarantine tables.
    "inventory": lambda warehouse, _: warehouse.inventory(),
    "audit": _make_report(gold.GOLD_AUDIT),
    "gate": _make_report(bronze.GATE_REPORT),
    "manifest": _make_report(loading.LOAD_MANIFEST),
    "refused-archives": _make_report(loading.REJECTED_ARCHIVES),
    "bad-lines": _make_report(loading.BAD_LINES),
    "rejected-payloads": _make_report(loading.REJECTED_PAYLOADS),
    "broken-lines": _make_report(loading.MALFORMED_LINES),
    "protected-days": _make_report(corrections.PROTECTED_DAYS),
    "failures": _make_report(nightly.FAILURES),
    # Data quality.
    "backlog": _backlog_report,
    "reconciliation": _reconciliation_report,
    "purge-losses": _purge_losses_report,
    "nulls": _make_report(BRONZE, quality.null_profile),
    "delays": _make_report(BRONZE, quality.delivery_delays),
    "gaps": _make_report(BRONZE, quality.gaps),
    "stale-runs": _make_report(BRONZE, quality.stale_runs),
    "spikes": _make_report(BRONZE, quality.spikes),
    "day-versions": _make_report(BRONZE, summaries.summary_versions),
    # Intraday analytics.
    "candles": _make_report(BRONZE, intraday.candles),
    "weighted-prices": _make_report(BRONZE, intraday.weighted_prices),
    "trailing": _make_report(BRONZE, intraday.trailing_stats),
    "realized-volatility": _make_report(BRONZE, intraday.realized_volatility),
    "downsampled": _make_report(BRONZE, intraday.downsample),
    "exponential-trend": _make_report(BRONZE, intraday.exponential_averages),
    "close-quantiles": _make_report(BRONZE, sketches.close_quantiles),
    # Per-series historical analytics.
    "traded-minutes": _make_report(bronze.TRADED_MINUTES, sketches.active_minutes),
    "calendar-trend": _make_report(SILVER, history.calendar_trend),
    "periods": _make_report(SILVER, history.period_summaries),
    "return-volatility": _make_report(SILVER, history.return_volatility),
    "crossovers": _make_report(SILVER, history.trend_crossovers),
    "backtest": _make_report(SILVER, history.trend_backtest),
    "drawdowns": _make_report(SILVER, history.max_drawdown),
    "regimes": _make_report(SILVER, regimes.label_regimes),
    # Market-wide analytics.
    "movers": _make_report(SILVER, market.daily_returns, market.top_movers),
    "index": _make_report(SILVER, market.daily_returns, market.market_index),
    "beta": _make_report(SILVER, market.daily_returns, market.market_beta),
    "factor": _make_report(SILVER, market.daily_returns, factor.market_factor),
    "pairs": _make_report(SILVER, market.daily_returns, comovement.correlated_pairs),
    "groups": _make_report(SILVER, _comovement_report),
    "similar": _make_report(SILVER, market.daily_returns, neighbours.similar_series),
}
