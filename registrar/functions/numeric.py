"""Exact rounded ratios and grade parsing.

Report ratios are rounded half away from zero to two places.  Averaging in
floating point or at six decimals and then rounding again gives wrong
hundredths (23 passes of 160 is 14.375, which a double holds as 14.37499...),
so ratios are computed in integers: for an integer numerator ``n`` and a
positive count ``d``, the nearest integer to ``n / d`` rounding halves away
from zero is ``sign(n) * ((2 * |n| + d) div (2 * d))``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A typed grade: optional sign, digits, and an optional point with digits.
GRADE_TEXT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# The same text cut after three decimals, which is enough to round it to two
# places exactly: half away from zero depends on the third decimal only.
GRADE_TEXT_PREFIX = r"^([+-]?[0-9]+(\.[0-9]{1,3})?)"
GRADE_LIMIT = "999.99"


def rounded_div(numerator: Column, denominator: Column) -> Column:
    """Integer nearest to numerator / denominator, halves away from zero.

    Both arguments are integer columns and the denominator is positive.
    """
    n = numerator.cast("long")
    d = denominator.cast("long")
    magnitude = F.call_function("div", F.abs(n) * 2 + d, d * 2)
    return F.signum(n).cast("long") * magnitude


def hundredths_to_decimal(hundredths: Column) -> Column:
    """An integer count of hundredths as DECIMAL(5,2)."""
    return (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(5,2)")


def grade_hundredths(grade: Column) -> Column:
    """A DECIMAL(5,2) grade as an exact integer number of hundredths."""
    return (grade * 100).cast("long")


def mean_2dp(sum_hundredths: Column, count: Column) -> Column:
    """Exact mean of two-decimal values, given the sum of their hundredths."""
    return hundredths_to_decimal(rounded_div(sum_hundredths, count))


def percent_2dp(hits: Column, count: Column) -> Column:
    """100 * hits / count, exactly rounded to two places."""
    return hundredths_to_decimal(rounded_div(hits.cast("long") * 10000, count))


def parse_grade_text(text: Column) -> Column:
    """A typed grade as DECIMAL(5,2); NULL when NULL or not a fitting number.

    The text, trimmed, must be a plain decimal number whose value rounded half
    away from zero to two places lies within -999.99 to 999.99.
    """
    trimmed = F.trim(text)
    cut = F.regexp_extract(trimmed, GRADE_TEXT_PREFIX, 1)
    value = F.round(cut.try_cast("decimal(38,3)"), 2)
    fits = (
        trimmed.rlike(GRADE_TEXT_PATTERN)
        & value.isNotNull()
        & (F.abs(value) <= F.lit(GRADE_LIMIT).cast("decimal(5,2)"))
    )
    return F.when(fits, value.cast("decimal(5,2)"))


def grade_text_fits(text: Column) -> Column:
    """True when a typed grade is NULL or fits DECIMAL(5,2)."""
    return text.isNull() | parse_grade_text(text).isNotNull()
