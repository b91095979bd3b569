"""Numeric parsing and guarded arithmetic.

Spark runs with ANSI mode, where a bad cast or a division by zero raises.
These helpers state the NULL rules explicitly instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number in macro text: optional sign, digits, then optionally a point and digits.
NUMBER_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def nan_to_null(col: Column) -> Column:
    """NaN is a value in Spark but a missing cell in the releases."""
    return F.nanvl(col, F.lit(None).cast("double"))


def parse_number(text: Column) -> Column:
    """Value text to double; '.', '' and any other junk become NULL."""
    return F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when either is NULL or the divisor is 0."""
    return F.when(denominator != 0, numerator / denominator)


def growth(current: Column, previous: Column) -> Column:
    """current / previous - 1, NULL when either is NULL or previous is 0."""
    return safe_ratio(current, previous) - 1
