"""Helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def named(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword name, for use in `select` and `agg`."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def struct_of(**fields: ColumnOrName) -> Column:
    return F.struct(*named(**fields))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it.

    Spark eliminates common subexpressions in a plain projection, but not in filters, generators or lambdas.
    """
    return F.transform(F.array(value), body)[0]


def typed_literal(value: object, data_type: DataType | str) -> Column:
    """Convert a nested Python value to a single literal of the given type."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
