"""Time bars, and the moving averages and RSI computed from their closing prices."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnLike
from tickloom.functions.numbers import price_loss, compute_rsi, price_gain
from tickloom.functions.times import MINUTE, floor_time
from tickloom.operators.frames import FrameFactory, with_rolling_aggregates
from tickloom.operators.series import (
    RunningAggregate,
    previous,
    running_count,
    running_sum,
    with_running_aggregates,
    series_sum,
)
from tickloom.operators.smoothing import DecayingSum, ema_gap, with_decaying_sums
from tickloom.operators.ticks import trade_struct
from tickloom.sources.scratch import materialise


@dataclass(frozen=True)
class Spans:
    """Lookback periods, in bars, for the SMAs and EMAs (shortest first) and for the RSI."""

    averages: tuple[int, ...] = (5, 10, 30)
    rsi: int = 14

    def __post_init__(self) -> None:
        if min(self.averages, default=0) < 2 or self.rsi < 1:
            raise ValueError(
                f"averages must cover at least two bars, and the RSI one: {self}"
            )

    @property
    def longest(self) -> int:
        return max(*self.averages, self.rsi)


DEFAULT_SPANS = Spans()


def get_closing_ticks(
    ticks: DataFrame,
    interval: int = MINUTE,
    extra_keys: Sequence[ColumnLike] = (),
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Return the closing tick and `tick_count` for each symbol and bar.

    An existing `tick_count` column is summed, so the result can be re-aggregated with more data.
    `extra_keys` are added to the grouping keys.
    """
    tick_count = F.sum("tick_count") if "tick_count" in ticks.columns else F.count("*")
    return (
        ticks.groupBy(
            floor_time("timestamp", interval).alias("_start"), "symbol", *extra_keys
        )
        .agg(
            F.max(trade_struct()).alias("_closing"),
            tick_count.alias("tick_count"),
            *aggregates,
        )
        .select("*", "_closing.*")
        .drop("_start", "_closing")
    )


def closing_ticks_to_bars(
    closing_ticks: DataFrame, interval: int = MINUTE
) -> DataFrame:
    """Floor `timestamp` to the bar start and keep the closing tick's time as `closed_at`."""
    return closing_ticks.withColumns(
        {
            "timestamp": floor_time("timestamp", interval),
            "closed_at": F.col("timestamp"),
        }
    )


def build_close_bars(ticks: DataFrame, interval: int = MINUTE) -> DataFrame:
    """Return one row per symbol and non-empty bar, with `tick_count` and closing tick fields."""
    return closing_ticks_to_bars(get_closing_ticks(ticks, interval), interval)


def build_close_series(ticks: DataFrame, interval: int = MINUTE) -> DataFrame:
    """Return each bar's start time and closing price, materialised for reuse downstream."""
    return materialise(
        build_close_bars(ticks, interval).select("symbol", "timestamp", "last")
    )


def with_bar_changes(bars: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
    """Add `updates` (the 1-based bar number), the `previous` close and the `change` from it."""
    aggregates = {
        "updates": running_count(),
        "previous": previous("last"),
        **aggregates,
    }
    bars = with_running_aggregates(bars, ["symbol"], ["timestamp"], **aggregates)
    return bars.withColumn("change", F.col("last") - F.col("previous"))


def simple_rsi(frame: FrameFactory, span: int) -> Column:
    """Compute the RSI from the price changes of up to `span` most recent bars."""
    window = frame(1 - span, 0)
    return compute_rsi(
        F.sum(price_gain("change")).over(window),
        F.sum(price_loss("change")).over(window),
    )


def with_bar_indicators(
    bars: DataFrame, spans: Spans = DEFAULT_SPANS, ahead: int = 0
) -> DataFrame:
    """Number the bars and add `rsi`, plus `maN`, `emaN` and `emaN_gap` for each span.

    If `ahead` is set, also add `later`: the `timestamp` and `last` from that many bars ahead.
    """
    return _with_averages(with_bar_changes(bars), spans, _build_ema_gaps(spans), ahead)


def update_bar_indicators(
    previous_result: DataFrame | None, bars: DataFrame, spans: Spans, overlap: int = 0
) -> DataFrame:
    """Compute indicators for `bars` incrementally, resuming from `previous_result` if given.

    Each bar has a `final` flag. A symbol's open bars follow its final ones and must be passed
    again in the next call. The result flags the input bars as `new`. They are preceded by the
    symbol's latest `overlap` final bars, and by warm-up bars whose indicators are incomplete.
    """
    gaps = _build_ema_gaps(spans)
    # These columns hold the cumulative state, so a series can be resumed from any bar.
    state_types = {"updates": "long", **dict.fromkeys(gaps, "double")}
    df = bars.withColumns(
        {
            "new": F.lit(True),
            **{name: F.lit(None).cast(dtype) for name, dtype in state_types.items()},
        }
    )
    if previous_result is not None:
        age = F.col("final_bars") - F.col("updates")
        lookback = overlap + spans.longest
        lookback_bars = previous_result.filter(age.between(0, lookback)).select(
            "symbol",
            "timestamp",
            "last",
            "final",
            F.lit(False).alias("new"),
            *(F.when(age == lookback, F.col(name)).alias(name) for name in state_types),
        )
        df = df.unionByName(lookback_bars, allowMissingColumns=True)

    increment = F.coalesce("updates", F.lit(1))
    final_bars = series_sum(F.when(F.col("final"), increment).otherwise(0))
    df = with_bar_changes(df, updates=running_sum(increment), final_bars=final_bars)
    gaps = {
        name: DecayingSum(F.coalesce(name, gap.impulse), gap.decay)
        for name, gap in gaps.items()
    }
    return _with_averages(df, spans, gaps)


def _build_ema_gaps(spans: Spans) -> dict[str, DecayingSum]:
    return {f"ema{span}_gap": ema_gap(F.col("change"), span) for span in spans.averages}


def _with_averages(
    bars: DataFrame, spans: Spans, gaps: Mapping[str, DecayingSum], ahead: int = 0
) -> DataFrame:
    def build_window_columns(frame: FrameFactory) -> dict[str, Column]:
        columns = {
            f"ma{span}": F.avg("last").over(frame(1 - span, 0))
            for span in spans.averages
        }
        columns["rsi"] = simple_rsi(frame, spans.rsi)
        if ahead:
            columns["later"] = F.first(F.struct("timestamp", "last")).over(
                frame(ahead, ahead)
            )
        return columns

    bars = with_decaying_sums(bars, ["symbol"], "updates", gaps)
    bars = with_rolling_aggregates(
        bars, ["symbol"], "updates", build_window_columns, spans.longest - 1, ahead
    )
    return bars.withColumns(
        {
            f"ema{span}": F.col("last") - F.col(f"ema{span}_gap")
            for span in spans.averages
        }
    )
