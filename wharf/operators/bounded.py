"""Size checks for dimension tables before they are broadcast or inlined.

A dimension is only broadcast (or turned into a literal list) after a bounded
count proves it small; callers pick a shuffle-based plan otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows above which a dimension is no longer broadcast: the dictionaries here
# hold a few thousand short rows at any event volume, so half a million rows
# (tens of MB) is a generous ceiling that still fits every executor.
BROADCAST_MAX_ROWS = 500_000
# Values above which a word list is no longer inlined into an expression.
INLINE_MAX_VALUES = 100_000


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its size is proven small, else ``df`` unchanged."""
    return F.broadcast(df) if fits(df, max_rows) else df


class TooLarge(ValueError):
    """A dimension exceeded the bound for being inlined into an expression."""


def small_values(df: DataFrame, column: str, max_values: int | None = None) -> list:
    """Distinct values of ``column``, refusing more than ``max_values`` (the inline bound) of them."""
    max_values = INLINE_MAX_VALUES if max_values is None else max_values
    rows = df.select(column).distinct().limit(max_values + 1).collect()
    if len(rows) > max_values:
        raise TooLarge(f"{column}: more than {max_values} distinct values")
    return sorted(r[0] for r in rows if r[0] is not None)
