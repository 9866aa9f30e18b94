"""String predicates used by the validation and export steps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character that is not white space in the Java sense: tab and U+3000 are
# white space, U+00A0 (no-break space) is not.
_NON_WHITESPACE = r"\P{javaWhitespace}"


def has_visible_char(col: Column) -> Column:
    """True when ``col`` holds a character that is not white space; NULL counts as empty."""
    return F.coalesce(col, F.lit("")).rlike(_NON_WHITESPACE)


def is_blank(col: Column) -> Column:
    """True for NULL, "" and strings made only of white space."""
    return ~has_visible_char(col)


def identity_text(cols: list[Column]) -> Column:
    """Concatenate identifiers with NULL written as ``null``, then delete every ``null``.

    One left-to-right, case-sensitive pass, so ``"NULL"`` survives and
    ``"nnullull"`` leaves ``"null"`` behind.
    """
    joined = F.concat(*[F.coalesce(c, F.lit("null")) for c in cols])
    return F.replace(joined, F.lit("null"), F.lit(""))


def is_usable(name: str) -> Column:
    """True when column ``name`` identifies someone: not NULL, blank or the text ``null``."""
    return F.col(name).isNotNull() & has_visible_char(F.col(name)) & (F.col(name) != "null")
