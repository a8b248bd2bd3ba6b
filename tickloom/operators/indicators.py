"""Moving averages and RSI at tick resolution.

Window bounds are inclusive whole epoch seconds, so all ticks with the same symbol and second share
their indicators. Windows therefore run over per-second aggregates, which have at most one row per
symbol and second regardless of tick volume, and the results are joined back to the ticks.
"""

from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import price_loss, compute_rsi, price_gain
from tickloom.operators.frames import FrameFactory, with_rolling_aggregates
from tickloom.operators.keyed import max_row_per_key, null_safe_join
from tickloom.operators.series import (
    RunningAggregate,
    previous,
    with_running_aggregates,
    make_scanner,
)
from tickloom.operators.ticks import filter_timestamped
from tickloom.schemas import EVENT_ORDER, INDICATOR_FIELDS, TRADE_FIELDS

SECOND_COL = "timestamp_seconds"


@dataclass(frozen=True)
class WindowLengths:
    """Lookback of each indicator, in seconds. Despite its name, `ma3m` covers two minutes."""

    ma30s: int = 30
    ma1m: int = 60
    ma3m: int = 120
    rsi1m: int = 60

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0:
            raise ValueError(f"frame lengths cannot be negative: {self}")

    @property
    def longest(self) -> int:
        return max(astuple(self))


DEFAULT_WINDOW_LENGTHS = WindowLengths()


def get_latest_prices(ticks: DataFrame) -> DataFrame:
    """Return each symbol's latest tick time and price, all that later windows need of old ticks."""
    return max_row_per_key(ticks.select(*TRADE_FIELDS), ["symbol"], EVENT_ORDER)


def with_price_changes(ticks: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
    """Add `delta_last` (the change from the previous tick, however old) and any `aggregates`."""
    ticks = with_running_aggregates(
        ticks, ["symbol"], EVENT_ORDER, previous=previous("last"), **aggregates
    )
    return ticks.withColumn("delta_last", F.col("last") - F.col("previous")).drop(
        "previous"
    )


def aggregate_per_second(ticks: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute `price_sum`, `price_count` and any extra `aggregates` per symbol and second."""
    return ticks.groupBy("symbol", F.unix_seconds("timestamp").alias(SECOND_COL)).agg(
        F.sum("last").alias("price_sum"),
        F.count("last").alias("price_count"),
        *aggregates,
    )


def gain_loss_aggregates() -> list[Column]:
    """Return the `gains` and `losses` aggregates over `delta_last`."""
    return [
        F.sum(price_gain("delta_last")).alias("gains"),
        F.sum(price_loss("delta_last")).alias("losses"),
    ]


def mean_price(frame: FrameFactory, seconds: int) -> Column:
    """Return the mean tick price over a window of per-second totals, or null if it has no price."""
    window = frame(-seconds, 0)
    return F.try_divide(
        F.sum("price_sum").over(window), F.sum("price_count").over(window)
    )


def indicator_columns(frame: FrameFactory, lengths: WindowLengths) -> dict[str, Column]:
    """Build the four indicators over per-second totals that include `gain_loss_aggregates`."""
    rsi_window = frame(-lengths.rsi1m, 0)
    return {
        "ma30s": mean_price(frame, lengths.ma30s),
        "ma1m": mean_price(frame, lengths.ma1m),
        "ma3m": mean_price(frame, lengths.ma3m),
        "rsi1m": compute_rsi(
            F.sum("gains").over(rsi_window), F.sum("losses").over(rsi_window)
        ),
    }


def with_window_indicators(totals: DataFrame, lengths: WindowLengths) -> DataFrame:
    """Add the four indicators to per-second totals that include `gain_loss_aggregates`."""
    return with_rolling_aggregates(
        totals,
        ["symbol"],
        SECOND_COL,
        lambda frame: indicator_columns(frame, lengths),
        lengths.longest,
    )


def compute_per_second_indicators(
    ticks: DataFrame, lengths: WindowLengths = DEFAULT_WINDOW_LENGTHS
) -> DataFrame:
    """Compute indicators per symbol and non-empty second. Expects `filter_timestamped` output."""
    totals = aggregate_per_second(
        with_price_changes(ticks.select(*TRADE_FIELDS)), *gain_loss_aggregates()
    )
    return with_window_indicators(totals, lengths).select(
        "symbol", SECOND_COL, *INDICATOR_FIELDS
    )


def summarise_per_second(ticks: DataFrame) -> DataFrame:
    """Return the closing tick per symbol and `SECOND_COL`, with totals for that second only.

    A late tick therefore affects only one row. `add_prior_close_changes` adds changes between rows.
    """
    keys = [SECOND_COL, "symbol"]
    lagged_ticks = with_running_aggregates(
        ticks, keys, [SECOND_COL, *EVENT_ORDER], delta_last=previous("last")
    )
    return max_row_per_key(
        lagged_ticks.withColumn("delta_last", F.col("last") - F.col("delta_last")),
        keys,
        EVENT_ORDER,
        F.min_by("last", F.struct(*EVENT_ORDER)).alias("opening"),
        F.sum("last").alias("price_sum"),
        F.count("last").alias("price_count"),
        *gain_loss_aggregates(),
    ).drop("delta_last")


def with_prior_close(
    summaries: DataFrame, ticks: DataFrame, **aggregates: RunningAggregate
) -> DataFrame:
    """Add `prior_close` (the previous summary's closing price) and any extra `aggregates`.

    Slice boundaries are sampled from the source `ticks`, so sampling doesn't compute the summaries.
    """
    sample_source = ticks.withColumn(SECOND_COL, F.unix_seconds("timestamp"))
    scan = make_scanner(sample_source, ["symbol"], [SECOND_COL], apart=EVENT_ORDER)
    return scan(summaries, prior_close=previous("last"), **aggregates)


def add_prior_close_changes(summaries: DataFrame) -> DataFrame:
    """Add the change between `prior_close` and `opening` to each summary's `gains` and `losses`."""
    change = F.col("opening") - F.col("prior_close")
    totals = {
        "gains": F.col("gains") + price_gain(change),
        "losses": F.col("losses") + price_loss(change),
    }
    return summaries.withColumns(totals).drop("prior_close")


def join_seconds(ticks: DataFrame, seconds: DataFrame) -> DataFrame:
    """Join ticks to per-second rows on symbol and second, dropping unmatched ticks."""
    ticks = ticks.withColumn(SECOND_COL, F.unix_seconds("timestamp"))
    # Avoid a broadcast: both sides grow with the data, but well-compressed ticks can look small.
    return null_safe_join(ticks, seconds.hint("merge"), [SECOND_COL, "symbol"])


def with_indicators(
    ticks: DataFrame, lengths: WindowLengths = DEFAULT_WINDOW_LENGTHS
) -> DataFrame:
    """Return the timestamped ticks with their three moving averages and RSI."""
    ticks = filter_timestamped(ticks)
    return join_seconds(ticks, compute_per_second_indicators(ticks, lengths)).drop(
        SECOND_COL
    )
