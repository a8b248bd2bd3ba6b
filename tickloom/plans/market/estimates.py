"""Approximate percentiles and distinct counts using mergeable, bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.labels import EXACT_THRESHOLDS, LabelThresholds
from tickloom.functions.numbers import is_finite
from tickloom.functions.times import DAY, HOUR, floor_time, micros_between
from tickloom.operators.ticks import filter_priced
from tickloom.sources.recordings import read_recording

# A percentile's rank error is at most the group size divided by the accuracy.
_DELAY_ACCURACY = 4_000
_RSI_ACCURACY = 1_000
# 2**14 registers give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def _percentiles(
    value_col: str, percents: Sequence[int], accuracy: int, alias_template: str
) -> list[Column]:
    """Return one aggregate column per percentile, all computed from the same sketch."""
    quantiles = F.percentile_approx(
        value_col, [percent / 100 for percent in percents], accuracy
    )
    return [
        quantiles[index].alias(alias_template.format(percent))
        for index, percent in enumerate(percents)
    ]


def estimate_delays(ticks: DataFrame) -> DataFrame:
    """Estimate arrival delay percentiles of timestamped ticks, in microseconds, to show feed lag.

    The result has one row per arrival hour, plus a grand total row with a null `hour_start`.
    """
    delay = micros_between("timestamp", "received_at")
    return (
        ticks.filter(F.isnotnull("timestamp"))
        .select(
            floor_time("received_at", HOUR).alias("hour_start"), delay.alias("delay")
        )
        .rollup("hour_start")
        .agg(
            F.count("*").alias("tick_count"),
            F.max("delay").alias("max_us"),
            *_percentiles("delay", (50, 95, 99), _DELAY_ACCURACY, "p{}_us"),
        )
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of event-to-arrival delay, per arrival hour and overall."""
    return estimate_delays(read_recording(spark, data_dir, "ticks"))


def estimate_rsi_bands(
    snapshots: DataFrame, thresholds: LabelThresholds = EXACT_THRESHOLDS
) -> DataFrame:
    """Estimate each symbol's typical RSI range. Thresholds well inside it trigger too often."""
    rsi = F.col("rsi")
    return (
        snapshots.filter(F.isnotnull("symbol") & is_finite("last") & is_finite(rsi))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("snapshot_count"),
            F.count_if(rsi <= thresholds.oversold).alias("oversold"),
            F.count_if(rsi >= thresholds.overbought).alias("overbought"),
            *_percentiles("rsi", (10, 50, 90), _RSI_ACCURACY, "rsi_p{}"),
        )
    )


def approx_rsi_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's RSI percentiles and how often its RSI reaches the fixed thresholds."""
    return estimate_rsi_bands(read_recording(spark, data_dir, "snapshots"))


def estimate_activity(ticks: DataFrame) -> DataFrame:
    """Estimate distinct symbols and (symbol, price) pairs at each `grain`: hour, day and all.

    HyperLogLog sketches are built once at the hourly grain, then merged for the coarser grains.
    """
    # Hash the values because sketches ignore empty strings. Adding zero normalises -0.0 to 0.0.
    sketch_inputs = {
        "symbols": F.xxhash64("symbol"),
        "price_levels": F.xxhash64("symbol", F.col("last") + 0.0),
    }
    period_starts = {
        "hour": F.col("hour"),
        "day": floor_time("hour", DAY),
        "all": F.lit(None).cast("timestamp"),
    }
    rollup_keys = (
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    return (
        filter_priced(ticks)
        .groupBy(floor_time("timestamp", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("tick_count"),
            *(
                F.hll_sketch_agg(expr, _HLL_LG_CONFIG_K).alias(name)
                for name, expr in sketch_inputs.items()
            ),
        )
        .select("*", F.inline(F.array(*rollup_keys)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("tick_count").alias("tick_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
    )


def approx_distinct_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts of distinct symbols and price levels by hour, day and overall."""
    return estimate_activity(read_recording(spark, data_dir, "ticks"))
