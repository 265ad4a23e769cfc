"""Parse numeric strings without floating-point precision loss."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Underflow and overflow thresholds, well outside the range of any decimal type.
_NEGLIGIBLE, _ENORMOUS = 1e-40, 1e40


def parse_decimal(text: Column, decimal_type: str) -> Column:
    """Cast a well-formed numeric string to ``decimal_type``, rounding half away from zero; null on overflow.

    Extreme exponents are handled by checking the magnitude first. A direct cast would reject ``0e99`` and
    spend minutes rescaling ``1e-99999999``.
    """
    magnitude = F.abs(text.try_cast("double"))
    has_no_exponent = ~(text.contains("e") | text.contains("E"))
    return (
        F.when(has_no_exponent, text)
        .when(magnitude < _NEGLIGIBLE, "0")
        .when(magnitude < _ENORMOUS, text)
        .try_cast(decimal_type)
    )
