"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Customer ids that mean "no customer" in the shipment data (exact, case-sensitive).
MISSING_CUSTOMER_TOKENS = ("", "nan", "None", "NaN")

# Leading and trailing white space, Unicode included (tabs, full-width spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def utrim(col: Column | str) -> Column:
    """Trim leading and trailing Unicode white space (``trim`` only removes ASCII spaces)."""
    return F.regexp_replace(_col(col), _EDGE_SPACE, "")


def is_blank(col: Column | str) -> Column:
    """True when the value is null, empty or only white space."""
    c = _col(col)
    return c.isNull() | (utrim(c) == F.lit(""))


def known_customer(col: Column | str) -> Column:
    """The customer id, or null when it is one of the missing-value tokens."""
    c = _col(col)
    return F.when(c.isNull() | c.isin(*MISSING_CUSTOMER_TOKENS), F.lit(None).cast("string")).otherwise(c)


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
