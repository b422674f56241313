"""String expressions."""

from __future__ import annotations

from collections.abc import Container
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeshelf.functions.columns import ColumnOrName, as_column

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Letters and digits of any script, for use inside a regex character class.
WORD_CHARACTERS = r"\p{L}\p{N}"

_END_OF_CASED_SCRIPTS = 0x20000


def has_text(text: ColumnOrName) -> Column:
    """Return true if the string is neither null nor empty, otherwise false. Supports Parquet predicate pushdown."""
    return as_column(text).isNotNull() & (as_column(text) != "")


def non_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return F.when(as_column(text) != "", as_column(text))


def first_non_empty(*columns: ColumnOrName, default: str) -> Column:
    return F.coalesce(*map(non_empty, columns), F.lit(default))


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's `trim` removes only ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


@cache
def _build_casefold_map() -> dict[str, str]:
    """Map each character that changes under case folding to its folded form."""
    cased_chars = (
        char
        for char in map(chr, range(_END_OF_CASED_SCRIPTS))
        if char.upper() != char.lower()
    )
    casefold_map = {
        char: (char.upper() if len(char.upper()) == 1 else char).lower()[0]
        for char in cased_chars
    }
    return {char: folded for char, folded in casefold_map.items() if folded != char}


def fold_case(text: ColumnOrName, into: Container[str] | None = None) -> Column:
    """Case-fold a string, optionally changing only characters whose folded form is in `into`.

    Unlike `lower`, this maps each character to exactly one character regardless of its position, which preserves
    words and word boundaries.
    """
    casefold_map = {
        char: folded
        for char, folded in _build_casefold_map().items()
        if into is None or folded in into
    }
    return F.translate(text, "".join(casefold_map), "".join(casefold_map.values()))


def words(text: ColumnOrName) -> Column:
    """Tokenize a string into distinct case-folded words."""
    return F.array_distinct(
        F.regexp_extract_all(fold_case(text), F.lit(f"[{WORD_CHARACTERS}]+"), 0)
    )


def last_segment(path: ColumnOrName) -> Column:
    """Return the substring after the last slash, or the whole string if there is no slash."""
    return F.substring_index(path, "/", -1)


def truncate_text(text: Column, longest: int, keep: int) -> Column:
    """Truncate strings longer than `longest` to their first `keep` characters plus an ellipsis, for display."""
    return F.when(
        F.length(text) > longest, F.concat(F.substring(text, 1, keep), F.lit("…"))
    ).otherwise(text)
