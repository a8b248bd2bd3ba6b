"""Bars and indicators computed from their close prices. Periods without ticks produce no bar."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.labels import TOLERANT_THRESHOLDS, LabelThresholds
from tickloom.functions.numbers import (
    price_loss,
    is_up_move,
    percent_of,
    compute_rsi,
    price_gain,
)
from tickloom.functions.times import DAY, HOUR, MINUTE, floor_time
from tickloom.operators.bars import (
    DEFAULT_SPANS,
    Spans,
    build_close_series,
    with_bar_changes,
    simple_rsi,
    with_bar_indicators,
)
from tickloom.operators.frames import with_rolling_aggregates
from tickloom.operators.panels import with_labels
from tickloom.operators.smoothing import DecayingSum, with_decaying_sums
from tickloom.operators.ticks import filter_priced, trade_struct
from tickloom.schemas import SNAPSHOT_NUMERIC_FIELDS, TRADE
from tickloom.sources.recordings import read_recording, recording_path
from tickloom.sources.scratch import scratch_path
from tickloom.sources.tables import Table, read_table

BAR_WIDTHS = (MINUTE, 5 * MINUTE, HOUR, DAY)


def roll_up_candles(ticks: DataFrame, widths: Sequence[int] = BAR_WIDTHS) -> DataFrame:
    """Aggregate priced ticks into epoch-aligned OHLC bars for each of the given widths.

    The ticks are scanned once: they are pre-aggregated at the GCD of the widths, then rolled up.
    """
    bar_start = floor_time("timestamp", math.gcd(*widths)).alias("start")
    rollup_keys = (
        F.struct(
            F.lit(width).alias("width_seconds"),
            floor_time("start", width).alias("timestamp"),
        )
        for width in widths
    )
    return (
        filter_priced(ticks)
        .groupBy(bar_start, "symbol")
        .agg(
            F.min(trade_struct()).alias("opening"),
            F.max(trade_struct()).alias("closing"),
            F.max("last").alias("high"),
            F.min("last").alias("low"),
            F.count("*").alias("tick_count"),
        )
        .select("*", F.inline(F.array(*rollup_keys)))
        .groupBy("symbol", "width_seconds", "timestamp")
        .agg(
            F.min("opening")["last"].alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max("closing")["last"].alias("close"),
            F.sum("tick_count").alias("tick_count"),
        )
    )


def ohlc_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-minute, five-minute, hourly and daily OHLC bars for each symbol."""
    return roll_up_candles(read_recording(spark, data_dir, "ticks"))


def build_bar_snapshots(
    ticks: DataFrame,
    width: int = MINUTE,
    spans: Spans = DEFAULT_SPANS,
    limits: LabelThresholds = TOLERANT_THRESHOLDS,
) -> DataFrame:
    """Build each symbol's bars with moving averages, EMA gaps, RSI, price change and labels."""
    bars = with_bar_indicators(build_close_series(filter_priced(ticks), width), spans)
    change_cols = {
        "change_pct": percent_of("change", "previous"),
        "up": is_up_move("change"),
    }
    return (
        with_labels(bars, limits, spans.averages)
        .withColumns(change_cols)
        .drop("previous")
    )


def build_snapshot_table(
    spark: SparkSession,
    ticks: str,
    output: str,
    width: int = MINUTE,
    spans: Spans = DEFAULT_SPANS,
    limits: LabelThresholds = TOLERANT_THRESHOLDS,
) -> DataFrame:
    """Read the table at `ticks` and write one dashboard snapshot per symbol and bar to `output`."""
    snapshots = build_bar_snapshots(
        read_table(spark, ticks, TRADE), width, spans, limits
    )
    return Table(spark, output).replace(snapshots)


def signal_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's minute closes with moving averages, RSI, trend and trading signal."""
    snapshots = build_snapshot_table(
        spark, recording_path(data_dir, "ticks"), scratch_path(spark, "snapshots")
    )
    return snapshots.select(
        "symbol",
        "timestamp",
        *SNAPSHOT_NUMERIC_FIELDS,
        "change",
        "up",
        "rsi_state",
        "trend",
        "signal"
    )


def compare_rsi_methods(ticks: DataFrame, period: int = DEFAULT_SPANS.rsi) -> DataFrame:
    """Return each minute close with this project's simple RSI and Wilder's, used by most charts.

    Wilder's RSI is seeded with the mean gain and loss of the first `period` price changes, and is
    null until then.
    """
    bars = with_bar_changes(build_close_series(filter_priced(ticks)))
    decay = (period - 1) / period
    warmup_remaining = F.greatest(period + 1 - F.col("updates"), F.lit(0))

    def wilder_average(value: Column) -> DecayingSum:
        # Scale up warm-up values to offset their remaining decay, so the seed is their simple mean.
        return DecayingSum(value / period / F.pow(decay, warmup_remaining), decay)

    averages = {
        "gains": wilder_average(price_gain("change")),
        "losses": wilder_average(price_loss("change")),
    }
    bars = with_decaying_sums(bars, ["symbol"], "updates", averages)
    bars = with_rolling_aggregates(
        bars,
        ["symbol"],
        "updates",
        lambda frame: {"simple_rsi": simple_rsi(frame, period)},
        period,
    )
    rsi = F.when(F.col("updates") > period, compute_rsi("gains", "losses"))
    return bars.select(
        "symbol", "timestamp", "last", "simple_rsi", rsi.alias("smoothed_rsi")
    )


def smoothed_bar_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Wilder's recursively smoothed RSI and the simple RSI for each minute close."""
    return compare_rsi_methods(read_recording(spark, data_dir, "ticks"))
