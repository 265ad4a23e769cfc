"""Factory helpers for small synthetic test datasets."""

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barhouse.schemas import DAY_SUMMARY, DELIVERED_BAR, PAYLOAD, PRICE_COLUMNS, Columns

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,8)": pa.decimal128(18, 8),
    "decimal(28,10)": pa.decimal128(28, 10),
    "decimal(38,10)": pa.decimal128(38, 10),
}


def make_timestamp(text: str) -> datetime:
    """Parse a string such as '01-02 12:00' as a timestamp in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def make_date(text: str) -> date:
    return make_timestamp(text).date()


def make_arrow_table(columns: Columns, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table. Missing values become null, and decimals are converted via ``str`` to avoid float error."""
    decimal_columns = {
        name for name, dtype in columns.items() if dtype.startswith("decimal")
    }
    rows = [
        {
            k: Decimal(str(v)) if k in decimal_columns and v is not None else v
            for k, v in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(
        rows, pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    )


def make_df(columns: Columns, rows: Iterable[dict]) -> DataFrame:
    schema = ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
    return SparkSession.active().createDataFrame(
        make_arrow_table(columns, rows), schema
    )


def bar(series: str, ts: str | datetime | None, price, **overrides) -> dict:
    """Build a bar with every price column set to ``price`` and a volume of 1, then apply ``overrides``."""
    ts = make_timestamp(ts) if isinstance(ts, str) else ts
    return {
        "series": series,
        "ts": ts,
        **dict.fromkeys(PRICE_COLUMNS, price),
        "volume": 1,
        "loaded_at": ts or make_timestamp("01-01"),
        **overrides,
    }


def make_bars(*rows: dict) -> DataFrame:
    return make_df(DELIVERED_BAR, rows)


def make_day_summary(
    series: str, trade_date: str | date | None, price, spread=2, **overrides
) -> dict:
    """Build a daily summary whose high and low are ``spread`` above and below its average price."""
    high, low = (
        None if price is None else round(price + offset, 8)
        for offset in (spread, -spread)
    )
    return {
        "series": series,
        "trade_date": (
            make_date(trade_date) if isinstance(trade_date, str) else trade_date
        ),
        "daily_high": high,
        "daily_low": low,
        "avg_price": None if price is None else float(price),
        "total_volume": 1,
        **overrides,
    }


def days(*rows: dict) -> DataFrame:
    return make_df(DAY_SUMMARY, rows)


def make_history(
    series: str, prices: Iterable, start: date = date(2024, 1, 1)
) -> list[dict]:
    """Build one daily summary per price on consecutive dates."""
    return [
        make_day_summary(series, start + timedelta(offset), price)
        for offset, price in enumerate(prices)
    ]


def quote_body(**prices) -> str:
    stats_24h = {"usd_24h_high": 110, "usd_24h_low": 90, "usd_24h_vol": 7}
    return json.dumps(
        {series: {"usd": price, **stats_24h} for series, price in prices.items()}
    )


def payload(
    payload_id: int,
    received_at: str | datetime,
    body: str | None,
    status: int | None = 200,
) -> dict:
    received_at = (
        make_timestamp(received_at) if isinstance(received_at, str) else received_at
    )
    return {
        "payload_id": payload_id,
        "received_at": received_at,
        "status": status,
        "body": body,
    }


def make_payloads(*rows: dict) -> DataFrame:
    return make_df(PAYLOAD, rows)


def make_archive(series: str, lines: Iterable[str], step: int = 1) -> list[dict]:
    return [
        {"series": series, "line_no": 1 + index * step, "line": line}
        for index, line in enumerate(lines)
    ]


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns, sorted with nulls first. Return tuples, or scalars for a single column."""
    sorted_rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows
