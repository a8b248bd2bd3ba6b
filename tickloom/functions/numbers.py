"""Price arithmetic that safely handles nulls, NaN, infinities and zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnLike, as_column

# Relative difference up to which computed averages are considered equal, to absorb rounding error.
ROUNDING_TOLERANCE = 1e-9

_DECIMAL_PATTERN = r"^\s*[+-]?(\d++\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def is_finite(value: ColumnLike) -> Column:
    """Check whether a value is finite, using a range to allow Parquet predicate pushdown."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def is_positive(value: ColumnLike) -> Column:
    """Check whether a value is finite and greater than zero."""
    value = as_column(value)
    return (value > 0.0) & (value < math.inf)


def finite_or_null(value: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def number_from_text(text: ColumnLike) -> Column:
    """Parse a finite decimal number, allowing surrounding whitespace; return null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def price_gain(change: ColumnLike) -> Column:
    """Return the change if it is positive, otherwise 0 (including for null)."""
    change = as_column(change)
    return F.when(change > 0, change).otherwise(0.0)


def price_loss(change: ColumnLike) -> Column:
    """Return the absolute value of a negative change, otherwise 0 (including for null)."""
    return price_gain(-as_column(change))


def is_up_move(change: ColumnLike) -> Column:
    """Return true for a non-negative or null change, so the first price counts as an up move."""
    return F.coalesce(as_column(change) >= 0, F.lit(True))


def percent_of(change: ColumnLike, base: ColumnLike) -> Column:
    """Return `change` as a percentage of `base`, or null if `base` is zero."""
    return F.try_divide(change, base) * 100


def compute_rsi(gains: ColumnLike, losses: ColumnLike) -> Column:
    """Compute the RSI from summed or averaged gains and losses.

    The result is 100 when there are no losses, even in a flat market.
    """
    gains = as_column(gains)
    losses = as_column(losses)
    return F.when(losses == 0, 100.0).otherwise(
        100 * F.try_divide(gains, gains + losses)
    )


def exceeds(left: Column, right: Column, tolerance: float = 0.0) -> Column:
    """Check whether `left` exceeds `right` by more than `tolerance` times the larger magnitude."""
    if not tolerance:
        return left > right
    return left - right > tolerance * F.greatest(F.abs(left), F.abs(right))
