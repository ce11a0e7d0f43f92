"""Numeric cleaning expressions.

NaN compares greater than every number in Spark, so every comparison on a
possibly-NaN column checks ``isnan`` first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_number(col: Column | str) -> Column:
    """Not null and not NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c)


def is_finite(col: Column | str) -> Column:
    """Not null, not NaN and not infinite."""
    c = F.col(col) if isinstance(col, str) else col
    return is_number(c) & (F.abs(c) != F.lit(float("inf")))


def positive(col: Column | str) -> Column:
    """A real number strictly greater than zero."""
    c = F.col(col) if isinstance(col, str) else col
    return is_number(c) & (c > 0)


def non_negative_or_zero(col: Column | str) -> Column:
    """The value when it is a number >= 0; null, NaN and negatives become 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(is_number(c) & (c >= 0), c).otherwise(F.lit(0.0)).cast("double")


def number_or_zero(col: Column | str) -> Column:
    """The value when it is a number (negatives kept); null and NaN become 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(is_number(c), c).otherwise(F.lit(0.0)).cast("double")


def finite_or_zero(col: Column | str) -> Column:
    """The value when finite; null, NaN and infinities become 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(is_finite(c), c).otherwise(F.lit(0.0)).cast("double")


def number_from_text(text: Column) -> Column:
    """Trimmed text as a number; anything but plain or scientific decimal notation is null."""
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("double"))


def round_half_away(col: Column | str, scale: int = 1) -> Column:
    """Round to ``scale`` decimals with halves away from zero (Spark's ``round``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, scale)
