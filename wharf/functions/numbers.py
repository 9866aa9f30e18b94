"""Tests and conversions of numeric text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def is_decimal_text(col: Column) -> Column:
    """True when ``col`` is a decimal number as written text; NULL gives False."""
    return F.coalesce(col.rlike(DECIMAL_PATTERN), F.lit(False))


def decimal_or_null(col: Column) -> Column:
    """The double written in ``col`` when it is a decimal number, else NULL."""
    return F.when(is_decimal_text(col), col.try_cast("double"))


def integer_or_null(col: Column) -> Column:
    """A bigint from integral text; other decimal numbers are truncated; anything else NULL."""
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast("bigint")).when(
        is_decimal_text(col), col.try_cast("double").try_cast("bigint")
    )


def unquote(col: Column) -> Column:
    """Remove one pair of surrounding single quotes, if present."""
    return F.regexp_replace(col, r"(?s)^'(.*)'\z", "$1")
