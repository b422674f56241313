"""Sums and ratios.

Rounded ratios use decimal division. In binary floating point 107 / 40 is slightly less than 2.675, so the rounding
direction of a tie would depend on representation error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeshelf.functions.columns import ColumnOrName, as_column


def coalesce_zero(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: ColumnOrName, condition: Column | None = None) -> Column:
    """Sum `value`, optionally only over rows matching `condition`. Return 0 if there are no non-null values."""
    return coalesce_zero(
        F.sum(value if condition is None else F.when(condition, as_column(value)))
    )


def _safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return F.try_divide(
        as_column(numerator).cast("decimal(19,0)"),
        as_column(denominator).cast("decimal(19,0)"),
    )


def ratio_half_even(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int
) -> Column:
    """Return the ratio of two counts with HALF_EVEN rounding, or null if the denominator is zero."""
    return F.bround(_safe_divide(numerator, denominator), scale).cast("double")


def ratio_half_up(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int
) -> Column:
    """Return the ratio of two counts with HALF_UP rounding, or null if the denominator is zero."""
    return F.round(_safe_divide(numerator, denominator), scale).cast("double")


def nullify_zero_year(year: ColumnOrName) -> Column:
    """Return the year if positive, otherwise null. The catalog uses 0 as a placeholder."""
    return F.when(as_column(year) > 0, as_column(year))
