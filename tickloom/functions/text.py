"""Number formatting for the dashboard."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnLike, as_column
from tickloom.functions.labels import MISSING
from tickloom.functions.numbers import is_finite, percent_of


def fill_missing_text(text: Column) -> Column:
    return F.coalesce(text, F.lit(MISSING))


def _format_finite_number(value: ColumnLike, decimals: int = 2) -> Column:
    """Format with thousands separators, rounding half away from zero; return null if not finite."""
    value = as_column(value)
    # Add the sign separately so that a small loss still renders as -0.00.
    magnitude = F.format_number(F.round(F.abs(value), decimals), decimals)
    return F.when(
        is_finite(value), F.concat(F.when(value < 0, "-").otherwise(""), magnitude)
    )


def _plus_prefix(value: ColumnLike) -> Column:
    return F.when(as_column(value) >= 0, "+").otherwise("")


def format_decimal(value: ColumnLike, decimals: int = 2) -> Column:
    """Format a number as `1,234.50`, or `--` if it is null or non-finite."""
    return fill_missing_text(_format_finite_number(value, decimals))


def format_price(value: ColumnLike) -> Column:
    """Format a price as `$1,234.50`, or `$--` if it is null or non-finite."""
    return F.concat(F.lit("$"), format_decimal(value))


def format_percent(value: ColumnLike) -> Column:
    """Format a percentage as `2.50%`, or `--` (no percent sign) if it is null or non-finite."""
    return fill_missing_text(F.concat(_format_finite_number(value), F.lit("%")))


def format_signed(value: ColumnLike) -> Column:
    """Format a number as `+2.00` or `-2.00` (`+0.00` for zero), or `--` if null or non-finite."""
    return fill_missing_text(
        F.concat(_plus_prefix(value), _format_finite_number(value))
    )


def format_change(change: ColumnLike, previous: ColumnLike) -> Column:
    """`+2.00 (+2.00%)`, where the percentage takes its plus from the change; or `--`."""
    prefix = _plus_prefix(change)
    percent = format_percent(percent_of(change, previous))
    text = F.concat(
        prefix, format_decimal(change), F.lit(" ("), prefix, percent, F.lit(")")
    )
    return F.when(as_column(previous).isNull(), MISSING).otherwise(text)
