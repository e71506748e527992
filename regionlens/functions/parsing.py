"""Parse raw text into numbers. Invalid input becomes null, with ANSI mode on or off."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regionlens.schemas import INT, LONG, MONEY

# Sign, digits, decimal point and exponent. A plain cast would also accept "NaN", "inf" and "8d".
NUMBER_PATTERN = (
    r"\A[ \t\r\n]*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?[ \t\r\n]*+\z"
)
NUMBER_LIMIT = 1e13

# The code points with the Unicode property White_Space.
WHITE_SPACE_CODE_POINTS = [
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
]
WHITE_SPACE = "".join(map(chr, WHITE_SPACE_CODE_POINTS))


def trimmed(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def number(text: Column) -> Column:
    """Parse plain or scientific notation as a double; null unless the magnitude is below 10^13."""
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    # Use multiplication so the text is parsed only once. A branch or ``abs`` would parse it again.
    return value * F.when(value * value < NUMBER_LIMIT * NUMBER_LIMIT, 1.0)


def code(text: Column) -> Column:
    """Parse a territory code, truncating toward zero, so "064" and "64.9" are both 64."""
    return number(text).cast(LONG)


def amount(text: Column, thousands: str = ".", decimal: str = ",") -> Column:
    """Parse a locale-formatted number. By default "4.210,75" is 4210.75, and "4210.5" is 42105."""
    return number(_normalize_separators(text, thousands, decimal))


def amount_in_cents(text: Column, thousands: str = ".", decimal: str = ",") -> Column:
    """Parse an amount directly to a decimal, rounding to cents with ties away from zero."""
    normalized = _normalize_separators(text, thousands, decimal)
    # A zero may have an exponent that no decimal type can represent, as in "0e99".
    is_negligible = (F.abs(number(normalized)) < 0.001).cast(INT)
    return F.elt(is_negligible + 1, normalized, F.lit("0")).try_cast(MONEY)


def is_whole(value: Column) -> Column:
    """Return whether a double has no fractional part."""
    return value == F.rint(value)


def _normalize_separators(text: Column, thousands: str, decimal: str) -> Column:
    return F.replace(F.replace(text, F.lit(thousands)), F.lit(decimal), F.lit("."))
