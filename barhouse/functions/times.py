"""Timestamp arithmetic in integer microseconds.

Spark's ``date_trunc`` and ``unix_micros`` convert through the session time zone. These functions do not,
so results are consistent across sessions and daylight saving transitions.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from barhouse.schemas import TIME

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def epoch_micros(ts_col: str) -> Column:
    """Convert a timestamp column to microseconds since the Unix epoch."""
    return F.expr(f"(`{ts_col}` - {_EPOCH}) div {_MICROSECOND}")


def from_micros(count: Column) -> Column:
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * count


def in_time_range(ts_col: str, first: int | None, last: int | None) -> Column:
    """Build an inclusive time range filter that supports predicate pushdown. Bounds are epoch microseconds."""
    return F.col(ts_col).between(
        *(from_micros(F.lit(bound).cast("bigint")) for bound in (first, last))
    )


def epoch_to_ts(seconds: Column) -> Column:
    """Convert decimal epoch seconds to a UTC timestamp."""
    return from_micros((seconds * SECOND).cast("bigint"))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer floor division, including for negative values."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def time_bucket(ts_col: str, width_micros: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return floor_div(epoch_micros(ts_col), width_micros)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    return as_utc(datetime.now(UTC))


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal that is independent of the system and session time zones."""
    return F.lit(as_utc(dt).isoformat(" ")).cast(TIME)
