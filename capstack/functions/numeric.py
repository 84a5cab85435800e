"""Parsing numbers out of player-list text cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a
# fraction alone) and an optional exponent. Anything else is not a number, so
# '$5000', '5d', 'NaN', 'inf' and '1,5' all parse to null.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_spaces(col: Column) -> Column:
    """Remove surrounding whitespace (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def parse_number(col: Column) -> Column:
    """Text to double, or null when the trimmed text is not a plain number.

    ``try_cast`` alone would also accept Java literals such as ``5d`` or
    ``0x1p3``, hence the pattern guard. Values too large for a double are null.
    """
    text = strip_spaces(col)
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def parse_salary(col: Column) -> Column:
    """Salary text to dollars: thousands commas are removed before parsing."""
    return parse_number(F.regexp_replace(col, ",", ""))


def parse_points(col: Column) -> Column:
    """Average points text to a number; commas are not decimal marks here."""
    return parse_number(col)
