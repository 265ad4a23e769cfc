"""Column names and SQL types for the warehouse's datasets.

Timestamps are UTC and stored without a time zone. Prices and volumes are decimals so that sums
are exact; averages and ratios are doubles.
"""

from collections.abc import Mapping

Columns = Mapping[str, str]

TIME = "timestamp_ntz"
PRICE = "decimal(18,8)"
VOLUME = "decimal(28,10)"
TOTAL_VOLUME = "decimal(38,10)"

MEASURES = {
    "open": PRICE,
    "high": PRICE,
    "low": PRICE,
    "close": PRICE,
    "volume": VOLUME,
    "weighted_price": PRICE,
}
PRICE_COLUMNS = [name for name, data_type in MEASURES.items() if data_type == PRICE]
BAR_FIELDS = {"ts": TIME, **MEASURES}
BAR = {"series": "string", **BAR_FIELDS}

DAY_KEY = ["series", "trade_date"]
DAY_SUMMARY = {
    "series": "string",
    "trade_date": "date",
    "daily_high": PRICE,
    "daily_low": PRICE,
    "avg_price": "double",
    "total_volume": TOTAL_VOLUME,
}
COUNTED_DAY = {**DAY_SUMMARY, "bars": "bigint"}
# Storing the sum and count of close prices allows incremental updates without rereading earlier bars.
DAY_TOTALS = {**COUNTED_DAY, "close_sum": "decimal(38,8)", "closes": "bigint"}
DAY_METRICS = {
    "series": "string",
    "trade_date": "date",
    "avg_price": "double",
    "rolling_7d_avg": "double",
    "daily_volatility_pct": "double",
}

DELIVERED_BAR = {**BAR, "loaded_at": TIME}
RELOAD_BAR = {"batch_id": "bigint", **BAR}
RESTATEMENT = {"revision_id": "bigint", **DAY_SUMMARY}
ARCHIVE_LINE = {"series": "string", "line_no": "bigint", "line": "string"}
ARCHIVE_ROW = {"series": "string", "line_no": "bigint", **BAR_FIELDS}
PAYLOAD = {
    "payload_id": "bigint",
    "received_at": TIME,
    "status": "int",
    "body": "string",
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers and CREATE TABLE."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
