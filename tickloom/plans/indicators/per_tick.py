"""Tick-level indicators. Each symbol's ticks are ordered by event time, then by `seq`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.numbers import (
    ROUNDING_TOLERANCE,
    exceeds,
    price_loss,
    price_gain,
)
from tickloom.functions.times import DAY
from tickloom.operators.bars import DEFAULT_SPANS
from tickloom.operators.frames import (
    FrameFactory,
    with_rolling_aggregates,
    with_long_rolling_aggregates,
)
from tickloom.operators.indicators import (
    DEFAULT_WINDOW_LENGTHS,
    SECOND_COL,
    WindowLengths,
    join_seconds,
    mean_price,
    gain_loss_aggregates,
    aggregate_per_second,
    with_indicators,
    with_price_changes,
)
from tickloom.operators.series import previous, running_count, with_running_aggregates
from tickloom.operators.smoothing import ema_gap, with_decaying_sums
from tickloom.operators.ticks import filter_timestamped, filter_priced
from tickloom.schemas import TICK_FIELDS, TRADE_FIELDS
from tickloom.sources.recordings import read_recording
from tickloom.sources.scratch import materialise


def tick_indicators(
    spark: SparkSession, data_dir: str, lengths: WindowLengths = DEFAULT_WINDOW_LENGTHS
) -> DataFrame:
    """Return timestamped ticks with 30, 60 and 120-second moving averages and one-minute RSI."""
    ticks = read_recording(spark, data_dir, "ticks").select("seq", *TICK_FIELDS)
    return with_indicators(ticks, lengths)


def explain_rsi(
    ticks: DataFrame, window_seconds: int = DEFAULT_WINDOW_LENGTHS.rsi1m
) -> DataFrame:
    """Return the intermediate RSI values for each timestamped tick, for debugging.

    A change to or from a missing price is null and counts as neither gain nor loss. The averages
    include every tick in the window, even those with no price change.
    """
    changes = with_price_changes(
        filter_timestamped(ticks.select(*TRADE_FIELDS)), position=running_count()
    )

    def build_averages(frame: FrameFactory) -> dict[str, Column]:
        window = frame(-window_seconds, 0)
        tick_count = F.sum("tick_count").over(window)
        return {
            "avg_gain_1m": F.sum("gains").over(window) / tick_count,
            "avg_loss_1m": F.sum("losses").over(window) / tick_count,
        }

    # Count `position` so both uses of `changes` need the same columns and can share one shuffle.
    totals = aggregate_per_second(
        changes, *gain_loss_aggregates(), F.count("position").alias("tick_count")
    )
    return join_seconds(
        changes,
        with_rolling_aggregates(
            totals, ["symbol"], SECOND_COL, build_averages, window_seconds
        ),
    ).select(
        "seq",
        "symbol",
        SECOND_COL,
        "position",
        "delta_last",
        price_gain("delta_last").alias("gain"),
        price_loss("delta_last").alias("loss"),
        "avg_gain_1m",
        "avg_loss_1m",
    )


def price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick's RSI inputs: change, gain, loss and one-minute average gain and loss."""
    return explain_rsi(read_recording(spark, data_dir, "ticks"))


def find_crossovers(
    ticks: DataFrame, lengths: WindowLengths = DEFAULT_WINDOW_LENGTHS
) -> DataFrame:
    """Find the seconds in which the fast moving average crosses the slow one, a reversal signal.

    Seconds in which the averages are equal within the rounding tolerance are skipped.
    """

    def build_averages(frame: FrameFactory) -> dict[str, Column]:
        return {
            "ma30s": mean_price(frame, lengths.ma30s),
            "ma3m": mean_price(frame, lengths.ma3m),
        }

    fast_ma, slow_ma = F.col("ma30s"), F.col("ma3m")
    direction = F.when(exceeds(fast_ma, slow_ma, ROUNDING_TOLERANCE), "up").when(
        exceeds(slow_ma, fast_ma, ROUNDING_TOLERANCE), "down"
    )
    directions = materialise(
        with_rolling_aggregates(
            aggregate_per_second(filter_priced(ticks)),
            ["symbol"],
            SECOND_COL,
            build_averages,
            lengths.longest,
        )
        .withColumns(
            {"timestamp": F.timestamp_seconds(SECOND_COL), "direction": direction}
        )
        .select("symbol", "timestamp", "direction", "ma30s", "ma3m")
        .filter(F.isnotnull("direction"))
    )
    lagged = with_running_aggregates(
        directions, ["symbol"], ["timestamp"], earlier=previous("direction")
    )
    return lagged.filter(F.col("direction") != F.col("earlier")).drop("earlier")


def ma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's crossovers of the 30 and 120-second moving averages, up or down."""
    return find_crossovers(read_recording(spark, data_dir, "ticks"))


def compute_tick_emas(
    ticks: DataFrame, spans: Sequence[int] = DEFAULT_SPANS.averages
) -> DataFrame:
    """Compute `emaN` for each priced tick, with spans in ticks. Time gaps never reset an EMA."""
    changes = with_price_changes(
        filter_priced(ticks).select(*TRADE_FIELDS), position=running_count()
    )
    ema_gaps = {f"ema{span}": ema_gap(F.col("delta_last"), span) for span in spans}
    return with_decaying_sums(changes, ["symbol"], "position", ema_gaps).select(
        "seq",
        "symbol",
        *((F.col("last") - F.col(name)).alias(name) for name in ema_gaps),
    )


def tick_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5, 10 and 30-tick EMAs, computed over each symbol's full history."""
    return compute_tick_emas(read_recording(spark, data_dir, "ticks"))


def compute_rolling_24h_stats(ticks: DataFrame) -> DataFrame:
    """Compute each priced tick's 24-hour stats from recorded prices, not the exchange's figures.

    Like the other windows, this one has one-second granularity and inclusive bounds.
    """
    ticks = filter_priced(ticks)
    totals = aggregate_per_second(
        ticks, F.min("last").alias("low_24h"), F.max("last").alias("high_24h")
    )
    rolling_stats = with_long_rolling_aggregates(
        totals,
        ["symbol"],
        SECOND_COL,
        DAY,
        sums=["price_sum", "price_count"],
        lows=["low_24h"],
        highs=["high_24h"],
    )
    return join_seconds(ticks, rolling_stats).select(
        "seq",
        "symbol",
        "low_24h",
        "high_24h",
        (F.col("price_sum") / F.col("price_count")).alias("mean_24h"),
        F.col("price_count").alias("ticks_24h"),
    )


def rolling_day_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbol's trailing 24-hour low, high, mean price and tick count at each tick."""
    return compute_rolling_24h_stats(read_recording(spark, data_dir, "ticks"))
