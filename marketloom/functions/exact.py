"""Decimal arithmetic that avoids double rounding."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(28,2)"
AVERAGE_TYPE = "decimal(18,2)"
PERCENT_TYPE = "decimal(5,2)"

_OPERAND_TYPE = "decimal(32,6)"


def ratio(
    numerator: Column, denominator: Column, data_type: str = AVERAGE_TYPE
) -> Column:
    """Divide and round half away from zero to two decimal places; null if the denominator is zero or null.

    Spark's decimal division already rounds, so rounding again can be off by a cent for values just below
    a midpoint. Subtracting the remainder first makes the division exact, and truncating the quotient
    to three decimal places never changes how it rounds to two.
    """
    scaled = numerator.cast(_OPERAND_TYPE) * 1000
    divisor = denominator.cast(_OPERAND_TYPE)
    thousandths = F.try_divide(scaled - F.try_mod(scaled, divisor), divisor)
    return F.round(thousandths / 1000, 2).cast(data_type)


def whole_ratio(numerator: Column, denominator: Column) -> Column:
    """Compute ``ratio`` for an integer and a count using integer division, which is cheap enough to run per row."""
    divisor = F.nullifzero(denominator)
    integer_part = F.call_function("div", numerator, divisor)
    thousandths = integer_part * 1000 + F.call_function(
        "div", numerator % divisor * 1000, divisor
    )
    return (thousandths * Decimal("0.001")).cast(AVERAGE_TYPE)


def percentage(part: Column, total: Column, data_type: str = PERCENT_TYPE) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimal places."""
    return ratio(part * 100, total, data_type)


def exact_mean(value: Column | str) -> Column:
    """Aggregate non-null values into a mean rounded to two decimal places; null if there are none."""
    return ratio(F.sum(value), F.count(value))


def money_sum(amount: Column | str) -> Column:
    """Sum non-null amounts, casting to a fixed decimal type so repeated aggregation does not widen it."""
    return F.sum(amount).cast(TOTAL_TYPE)
