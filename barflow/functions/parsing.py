"""Strict parsing of landed CSV text into typed values.

Spark's casts are lenient (``'Infinity'``, ``'1d'``), so every parse first
checks the exact textual form with a regular expression and then casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(c: str | Column) -> Column:
    """Remove one trailing carriage return."""
    c = _col(c)
    return F.when(c.contains("\r"), F.regexp_replace(c, "\r$", "")).otherwise(c)


def parse_decimal(c: str | Column) -> Column:
    """Decimal text to double; anything else (empty, ``null``, ``1.234,56``) is NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def parse_whole(c: str | Column) -> Column:
    """A whole number to bigint: ``123400`` and ``123400.0`` give 123400; fractions give NULL."""
    c = _col(c)
    d = F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))
    whole = F.when(d == F.floor(d), d)
    return (F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))
            .otherwise(F.when(F.abs(whole) < F.lit(9.2e18), whole.cast("bigint"))))


def parse_iso_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text that names a real calendar date; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN) & ~c.startswith("0000"), c.try_cast("date"))
