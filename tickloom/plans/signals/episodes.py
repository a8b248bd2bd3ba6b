"""Episodes of consecutive snapshots: RSI zone runs and buy-to-sell round trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions import labels
from tickloom.functions.numbers import is_finite
from tickloom.operators.panels import compute_signals
from tickloom.operators.series import (
    running_count,
    running_product,
    with_running_aggregates,
    series_size,
)
from tickloom.operators.ticks import filter_priced, filter_tradable, trade_struct
from tickloom.schemas import EVENT_ORDER, TRADE_FIELDS
from tickloom.sources.recordings import read_recording
from tickloom.sources.scratch import materialise


def find_rsi_zone_runs(
    snapshots: DataFrame, thresholds: labels.LabelThresholds = labels.EXACT_THRESHOLDS
) -> DataFrame:
    """Find each symbol's runs of overbought or oversold snapshots, to show how long they persist.

    Only a snapshot in another RSI zone ends a run. Time gaps and snapshots without an RSI do not.
    """
    zone = labels.rsi_state("rsi", thresholds).alias("rsi_state")
    snapshots = (
        filter_priced(snapshots)
        .filter(is_finite("rsi"))
        .select(*TRADE_FIELDS, "rsi", zone)
    )
    state = F.col("rsi_state")
    is_overbought = state == labels.OVERBOUGHT
    snapshots = with_running_aggregates(
        snapshots,
        ["symbol"],
        EVENT_ORDER,
        number=running_count(),
        size=series_size(),
        highs=running_count(is_overbought),
        lows=running_count(state == labels.OVERSOLD),
    )
    # Gaps and islands: the count of earlier snapshots outside the zone is constant within a run.
    run_id = F.col("number") - F.when(is_overbought, F.col("highs")).otherwise(
        F.col("lows")
    )
    return (
        snapshots.filter(state != labels.NEUTRAL)
        .groupBy("symbol", "rsi_state", run_id.alias("spell"))
        .agg(
            F.min(trade_struct()).alias("start"),
            F.max(trade_struct()).alias("end"),
            F.count("*").alias("snapshot_count"),
            F.when(is_overbought, F.max("rsi"))
            .otherwise(F.min("rsi"))
            .alias("extreme_rsi"),
            F.bool_or(F.col("number") == F.col("size")).alias("ongoing"),
        )
        .select(
            "symbol",
            F.col("start.seq").alias("first_seq"),
            "rsi_state",
            F.col("start.timestamp").alias("start_time"),
            F.col("end.timestamp").alias("end_time"),
            F.col("start.last").alias("start_last"),
            F.col("end.last").alias("end_last"),
            "snapshot_count",
            "extreme_rsi",
            "ongoing",
        )
    )


def rsi_zone_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's overbought and oversold episodes, with their prices and extreme RSI."""
    return find_rsi_zone_runs(read_recording(spark, data_dir, "snapshots"))


def build_round_trips(
    snapshots: DataFrame, thresholds: labels.LabelThresholds = labels.EXACT_THRESHOLDS
) -> DataFrame:
    """Simulate long-only trades that enter on a buy signal when flat and exit on a sell signal.

    `growth` is the exit price divided by the entry price, excluding costs, and `total_growth` is
    its cumulative product per symbol. Both are null for an open position.
    """
    signals = compute_signals(filter_tradable(snapshots), thresholds).select(
        *TRADE_FIELDS, "signal"
    )
    signals = signals.filter(F.col("signal") != labels.HOLD)
    is_sell = F.col("signal") == labels.SELL

    # Each sell ends a leg. A leg that contains a buy is a round trip, entered at its first buy.
    legs = (
        with_running_aggregates(
            signals, ["symbol"], EVENT_ORDER, sold=running_count(is_sell)
        )
        .groupBy("symbol", (F.col("sold") - is_sell.cast("int")).alias("leg"))
        .agg(
            F.min(F.when(~is_sell, trade_struct())).alias("entry"),
            F.min(F.when(is_sell, trade_struct())).alias("exit"),
        )
    )
    growth = F.col("exit.last") / F.col("entry.last")
    round_trips = with_running_aggregates(
        materialise(legs.filter(F.col("entry").isNotNull())),
        ["symbol"],
        ["leg"],
        trip=running_count(),
        compounded=running_product(growth),
    )
    field_mapping = {"seq": "seq", "time": "timestamp", "price": "last"}
    return round_trips.select(
        "symbol",
        "trip",
        *(
            F.col("entry")[field].alias(f"entry_{name}")
            for name, field in field_mapping.items()
        ),
        *(
            F.col("exit")[field].alias(f"exit_{name}")
            for name, field in field_mapping.items()
        ),
        growth.alias("growth"),
        F.when(growth.isNotNull(), F.col("compounded")).alias("total_growth"),
    )


def signal_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the returns from following the signal, pairing each entry with the next sell."""
    return build_round_trips(read_recording(spark, data_dir, "snapshots"))
