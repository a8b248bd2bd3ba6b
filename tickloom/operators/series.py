"""Running aggregates over ordered series of any length.

A window partitioned by symbol puts the busiest symbol's whole history into one task.
`with_running_aggregates` avoids this skew by computing the same results over slices of bounded
size. Each slice of a series is aggregated to one row, these partial aggregates are accumulated,
and the result is prepended to the next slice as a seed row for an ordinary window to include.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnLike, as_column
from tickloom.operators.slices import SLICE_COL, choose_cuts, with_slice

_IS_ROW = "_is_row"


@dataclass(frozen=True)
class RunningAggregate:
    """The definition of an aggregate computed over an ordered series."""

    value: Column
    # Computes the partial aggregate of one slice from (value, sort key).
    summarise: Callable[[Column, Column], Column]
    # Accumulates the value over an ordered window, with (0) or without (-1) the current row.
    accumulate: Callable[[Column, WindowSpec, int], Column]
    offset: int = 0


def _make_running_aggregate(
    value: ColumnLike, agg_func: Callable[[Column], Column]
) -> RunningAggregate:
    def accumulate(column: Column, window: WindowSpec, end: int) -> Column:
        return agg_func(column).over(window.rowsBetween(Window.unboundedPreceding, end))

    return RunningAggregate(
        as_column(value), lambda column, _: agg_func(column), accumulate
    )


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: ColumnLike) -> RunningAggregate:
    return _make_running_aggregate(value, F.sum)


def running_product(value: ColumnLike) -> RunningAggregate:
    return _make_running_aggregate(value, F.product)


def running_max(value: ColumnLike) -> RunningAggregate:
    return _make_running_aggregate(value, F.max)


def running_count(condition: Column | None = None) -> RunningAggregate:
    """Return the running count of matching rows, or the 1-based row number without a condition."""
    increment = F.lit(1) if condition is None else F.when(condition, 1).otherwise(0)
    return running_sum(increment.cast("long"))


def series_sum(value: ColumnLike) -> RunningAggregate:
    """Return the sum of a non-null integer column over the entire series, including later rows."""

    def accumulate(column: Column, window: WindowSpec, offset: int) -> Column:
        return F.sum(column).over(_unbounded_window(window)) + offset * column

    return replace(running_sum(value), accumulate=accumulate)


def series_size() -> RunningAggregate:
    """Return the row count of the entire series."""
    return series_sum(F.lit(1).cast("long"))


def series_max(value: ColumnLike) -> RunningAggregate:
    """Return the maximum over the entire series, including later rows."""

    def accumulate(column: Column, window: WindowSpec, _: int) -> Column:
        return F.max(column).over(_unbounded_window(window))

    return replace(running_max(value), accumulate=accumulate)


def latest(value: ColumnLike) -> RunningAggregate:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return replace(
        _make_running_aggregate(value, lambda column: F.last(column, ignorenulls=True)),
        summarise=lambda column, sort_key: F.max_by(
            column, F.when(column.isNotNull(), sort_key)
        ),
    )


def previous(value: ColumnLike) -> RunningAggregate:
    """Return the previous row's value (lag), even if it is null."""
    return RunningAggregate(
        as_column(value),
        F.max_by,
        lambda column, window, _: F.lag(column).over(window),
        offset=-1,
    )


def before(aggregate: RunningAggregate) -> RunningAggregate:
    """Exclude the current row from a running aggregate. The result is null on the first row."""
    return replace(aggregate, offset=-1)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: RunningAggregate
) -> DataFrame:
    """Add one column per measure, accumulated over each key's rows in ascending `order`.

    `order` must name non-null numeric, boolean or timestamp columns that uniquely identify a row
    within its key. If most series are short, start `order` with a numeric key column, so that
    only series with a skewed value of that key are sliced.

    The input is sampled eagerly and read again when the result is evaluated, twice if it needs
    slicing. Materialise it first if it is expensive to compute.
    """
    return make_scanner(rows, keys, order)(rows, **measures)


def make_scanner(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    apart: Sequence[str] = (),
) -> Callable[..., DataFrame]:
    """Return `with_running_aggregates` as a function of (rows, **measures), sampling only once.

    The sampled rows may have a finer grain than the aggregated rows, provided that the `apart`
    columns distinguish them.
    """
    return partial(_scan_slices, keys, order, choose_cuts(rows, [*keys, *apart], order))


def _scan_slices(
    keys: Sequence[str],
    order: Sequence[str],
    cuts: list,
    rows: DataFrame,
    **measures: RunningAggregate
) -> DataFrame:
    rows = rows.withColumns({name: measure.value for name, measure in measures.items()})
    if not cuts:
        return _accumulate(rows, keys, order, measures)

    rows = sliced_rows = with_slice(rows, order, cuts)
    if order[0] in keys:
        sliced_rows = rows.filter(F.col(order[0]).isin({cut[0] for cut in cuts}))
    # A seed row has null ordering columns, so it sorts first in its slice.
    seeded = rows.withColumn(_IS_ROW, F.lit(True)).unionByName(
        _compute_slice_seeds(sliced_rows, keys, order, measures),
        allowMissingColumns=True,
    )
    return (
        _accumulate(seeded, [SLICE_COL, *keys], order, measures)
        .filter(_IS_ROW)
        .drop(_IS_ROW, SLICE_COL)
    )


def _accumulate(
    rows: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    return rows.withColumns(
        {
            name: measure.accumulate(F.col(name), window, measure.offset)
            for name, measure in measures.items()
        }
    )


def _compute_slice_seeds(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Return one seed row per series and slice, with measures accumulated over the other slices."""
    # Aggregating by a struct forces a sort-based aggregation, so avoid wrapping a single column.
    sort_key = F.struct(*order) if len(order) > 1 else F.col(order[0])
    partial_aggs = rows.groupBy(SLICE_COL, *keys).agg(
        *(
            measure.summarise(F.col(name), sort_key).alias(name)
            for name, measure in measures.items()
        )
    )
    # A series has at most one partial aggregate row per slice, so this window is bounded too.
    exclusive_measures = {name: before(measure) for name, measure in measures.items()}
    return _accumulate(partial_aggs, keys, [SLICE_COL], exclusive_measures)
