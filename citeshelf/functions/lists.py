"""Array expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeshelf.functions.columns import ColumnOrName, typed_literal
from citeshelf.functions.text import non_empty

LIST_SEPARATOR = "; "


def string_array_literal(values: Iterable[str] = ()) -> Column:
    return typed_literal(list(values), "array<string>")


def or_empty(items: ColumnOrName) -> Column:
    return F.coalesce(items, F.array())


def size_or_zero(items: ColumnOrName) -> Column:
    """Return the array size, or 0 for a null array."""
    return F.coalesce(F.array_size(items), F.lit(0))


def sorted_union(arrays: ColumnOrName) -> Column:
    """Flatten an array of arrays and return its distinct elements in ascending order."""
    return F.sort_array(F.array_distinct(F.flatten(arrays)))


def format_list(items: ColumnOrName) -> Column:
    """Join an array into a delimited string for reports, or return null if the result is empty."""
    return non_empty(F.array_join(items, LIST_SEPARATOR))
