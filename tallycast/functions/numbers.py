"""Numeric parsing for untrusted strings, and aggregate helpers such as a null-safe sum."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# Stricter than Spark's casts, which also accept "1d", "0x1p3", "NaN" and non-ASCII digits.
_NUMBER = r"\A\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d{1,4})?\s*\z"


def _parse(text: Column, data_type: str) -> Column:
    return F.when(text.rlike(_NUMBER), text.try_cast(data_type))


def parse_whole(text: Column, data_type: str = "bigint") -> Column:
    """Parse an integer such as ``7``, ``007`` or ``7.0``. Returns null for fractional values and on overflow."""
    number = _parse(text, "decimal(38,19)")
    return F.when(
        text.rlike(r"\A\d{1,9}(?:\.0)?\z"),
        F.substring_index(text, ".", 1).try_cast(data_type),
    ).when(number % 1 == 0, number.try_cast(data_type))


def parse_money(text: Column) -> Column:
    """Parse a monetary amount, rounding to cents with ties away from zero."""
    return _parse(text, MONEY)


def parse_finite(text: Column) -> Column:
    """Parse a double. NaN and infinities become null, and ``-0.0`` is normalized to ``0.0``."""
    number = _parse(text, "double")
    return F.when(F.abs(number) < float("inf"), number + 0.0)


def total(column: Column | str) -> Column:
    """Sum a column over a group, returning 0 if all values are null."""
    return F.coalesce(F.sum(column), F.lit(0))


def has_multiple_values(column: Column | str) -> Column:
    """Check whether a group has more than one distinct value. Avoids the rounding error of a variance check."""
    return F.min(column) < F.max(column)
