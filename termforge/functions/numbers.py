"""Strict integer parsing and number formatting as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of ASCII digits and nothing else.
SIGNED_INTEGER = "^[+-]?[0-9]+\\z"
# A run of ASCII digits, optionally led by a minus sign.
MINUS_INTEGER = "^-?[0-9]+\\z"
UNSIGNED_INTEGER = "^[0-9]+\\z"


def strict_long(text: Column, pattern: str = SIGNED_INTEGER) -> Column:
    """``text`` as a bigint when it matches ``pattern`` and fits 64 bits, else NULL.

    The pattern is checked first because Spark's cast trims white space and
    would accept ``"7\\t"``; ``try_cast`` then turns overflow into NULL.
    """
    return F.when(text.rlike(pattern), text.try_cast("bigint"))


def decimal_text(number: Column) -> Column:
    """A bigint in plain decimal: no '+', no leading zeros, '-' when negative."""
    return number.cast("string")


def double_text(number: Column) -> Column:
    """A double as Java prints it: ``0.0``, ``0.5108256237659907``, ``9.0E-4``.

    Plain notation with at least one fractional digit for 1e-3 <= |x| < 1e7
    and for zero, otherwise mantissa, 'E' and exponent.
    """
    return number.cast("string")
