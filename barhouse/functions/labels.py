"""Format numbers for display with two decimal places and half-even rounding. Nulls are preserved."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_thousands(column: str) -> Column:
    """Format a number with thousands separators, e.g. ``-1,234.50``."""
    return F.format_number(column, 2)


def format_decimal(column: str) -> Column:
    """Format a number without thousands separators, e.g. ``1234.50``."""
    return F.replace(format_thousands(column), F.lit(","))


def format_currency(column: str) -> Column:
    """Format a number as a dollar amount, e.g. ``$1,234.50``."""
    return F.concat(F.lit("$"), format_thousands(column))


def format_percent(column: str) -> Column:
    """Format a number with a percent sign, e.g. ``1234.50%``."""
    return F.concat(format_decimal(column), F.lit("%"))
