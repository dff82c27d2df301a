"""Strict parsing of the numeric text fields of an order line.

The landing files carry amounts as text. A value counts as a number only when it
is a plain decimal: an optional minus, digits, and optionally a dot followed by
digits. Thousands separators (``1,204.50``), spaces and words (``two``) are not
numbers. Rounding to cents is half away from zero, which is what Spark's cast
from text to a decimal does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.columns import as_col

# A plain decimal number and a plain non-negative integer.
PLAIN_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
DIGITS_PATTERN = r"^[0-9]+$"


def is_plain_decimal(text) -> Column:
    return as_col(text).rlike(PLAIN_DECIMAL_PATTERN)


def is_digits(text) -> Column:
    return as_col(text).rlike(DIGITS_PATTERN)


def to_decimal(text, precision: int, scale: int) -> Column:
    """Plain decimal text rounded half away from zero to ``scale`` places.

    Null when the text is null, not a plain decimal, or too large for the type.
    """
    c = as_col(text)
    return F.when(is_plain_decimal(c), c.try_cast(f"decimal({precision},{scale})"))


def to_integer(text, type_name: str = "int") -> Column:
    """Digits-only text as an integer; null when not digits or out of range."""
    c = as_col(text)
    return F.when(is_digits(c), c.try_cast(type_name))


def round_half_away_cents(sum_cents, n) -> Column:
    """Mean of ``n`` values whose total is ``sum_cents`` (in cents), rounded to whole cents.

    Integer arithmetic only, so no intermediate rounding can move a value across
    the half-cent boundary: ``sign(s) * ((2|s| + n) div 2n)``. Null when ``n`` is 0.
    """
    s = as_col(sum_cents).cast("long")
    cnt = as_col(n).cast("long")
    numerator = F.abs(s) * 2 + cnt
    denominator = cnt * 2
    # numerator - pmod(numerator, denominator) is an exact multiple of the
    # denominator, so the decimal quotient is an exact integer.
    quotient = (
        (numerator - F.pmod(numerator, denominator)).cast("decimal(38,0)")
        / denominator.cast("decimal(38,0)")
    ).cast("long")
    magnitude = F.when(cnt > 0, quotient)
    return F.when(s < 0, -magnitude).otherwise(magnitude)
