"""Backtests of the trading signal against subsequent price moves."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.labels import TOLERANT_THRESHOLDS, price_side, rsi_side
from tickloom.functions.times import HOUR, MICROS_PER_SECOND, MINUTE
from tickloom.operators.asof import asof_join_ticks
from tickloom.operators.bars import (
    DEFAULT_SPANS,
    Spans,
    build_close_series,
    with_bar_indicators,
)
from tickloom.operators.frames import FrameFactory, with_rolling_aggregates
from tickloom.operators.keyed import top_n_per_key
from tickloom.operators.panels import compute_signals
from tickloom.operators.ticks import filter_priced, filter_tradable
from tickloom.sources.recordings import read_recording

HORIZON_MINUTES = (5, 10, 30)
# RSI thresholds: buy below the threshold and sell above 100 minus the threshold.
THRESHOLDS = (30, 35, 40, 48)
HOLDING_BARS = 5


def evaluate_signals(
    snapshots: DataFrame, ticks: DataFrame, horizons: Sequence[int] = HORIZON_MINUTES
) -> DataFrame:
    """Aggregate forward price moves from each snapshot by symbol, signal and horizon in minutes.

    The end price comes from the latest tick within the horizon; snapshots with no later tick in
    that interval are excluded. The `HOLD` rows are the baseline for the other two signals.
    """
    horizon_us = F.col("horizon_minutes").cast("long") * MINUTE * MICROS_PER_SECOND
    signal_horizons = (
        compute_signals(filter_tradable(snapshots))
        .select("seq", "symbol", "timestamp", "last", "signal")
        .withColumn("horizon_minutes", F.explode(F.lit(list(horizons))))
        .withColumn(
            "deadline", F.timestamp_micros(F.unix_micros("timestamp") + horizon_us)
        )
    )
    start_price = F.col("last")
    end_price = F.col("tick.last")
    return (
        asof_join_ticks(signal_horizons, filter_tradable(ticks), "deadline")
        .filter(F.col("tick.timestamp") > F.col("timestamp"))
        .groupBy("symbol", "signal", "horizon_minutes")
        .agg(
            F.count("*").alias("samples"),
            F.count_if(end_price > start_price).alias("rises"),
            F.count_if(end_price < start_price).alias("falls"),
            F.avg(end_price / start_price).alias("mean_ratio"),
        )
    )


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the 5, 10 and 30 minute forward returns of snapshots by symbol and signal."""
    return evaluate_signals(
        read_recording(spark, data_dir, "snapshots"),
        read_recording(spark, data_dir, "ticks"),
    )


def _build_trials(
    bars: DataFrame, spans: Spans, thresholds: Sequence[int], holding_bars: int
) -> DataFrame:
    """Expand each bar into one row per `span` and `threshold` combination.

    `side` is 1 for buy, -1 for sell and 0 for hold. `later` is the bar `holding_bars` ahead, and
    `hit` is true if its close moved in the predicted direction.
    """

    def build_span_struct(span: int) -> Column:
        side = price_side(
            "last", f"ma{span}", f"ema{span}", TOLERANT_THRESHOLDS.tolerance
        )
        return F.struct(F.lit(span).alias("span"), side.alias("price_side"))

    def build_threshold_struct(level: int) -> Column:
        side = rsi_side(
            "rsi", replace(TOLERANT_THRESHOLDS, buy_below=level, sell_above=100 - level)
        )
        return F.struct(F.lit(level).alias("threshold"), side.alias("rsi_side"))

    if max(thresholds) > 50:
        raise ValueError(f"above 50, a threshold would both buy and sell: {thresholds}")
    side = F.when(
        F.col("price_side") == F.col("rsi_side"), F.col("rsi_side")
    ).otherwise(0)
    return (
        with_bar_indicators(bars, spans, ahead=holding_bars)
        .select("*", F.inline(F.array(*map(build_span_struct, spans.averages))))
        .select("*", F.inline(F.array(*map(build_threshold_struct, thresholds))))
        .withColumns(
            {"side": side, "hit": side * (F.col("later.last") - F.col("last")) > 0}
        )
    )


def sweep_parameters(
    ticks: DataFrame,
    spans: Spans = DEFAULT_SPANS,
    thresholds: Sequence[int] = THRESHOLDS,
    holding_bars: int = HOLDING_BARS,
) -> DataFrame:
    """Count the signals and hits on minute bars for each span, threshold and side.

    Indicators are computed once, and all parameter combinations are evaluated in a single pass.
    """
    bars = build_close_series(filter_priced(ticks))
    signals = _build_trials(bars, spans, thresholds, holding_bars).filter(
        F.col("side") != 0
    )
    # Add a placeholder row per combination so those with no signals still appear in the output.
    param_grid = (
        ticks.sparkSession.range(1, numPartitions=1)
        .select(F.explode(F.lit(list(spans.averages))).alias("span"))
        .withColumn("threshold", F.explode(F.lit(list(thresholds))))
        .withColumn("side", F.explode(F.lit([1, -1])))
    )
    side = F.when(F.col("side") > 0, "buy").otherwise("sell")
    return (
        signals.unionByName(param_grid, allowMissingColumns=True)
        .groupBy("span", "threshold", side.alias("side"))
        .agg(F.count("last").alias("signals"), F.count_if("hit").alias("hits"))
    )


def signal_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count signals and hits over a five-bar holding period for each span and RSI threshold."""
    return sweep_parameters(read_recording(spark, data_dir, "ticks"))


def tune_walk_forward(
    ticks: DataFrame,
    spans: Spans = DEFAULT_SPANS,
    thresholds: Sequence[int] = THRESHOLDS,
    holding_bars: int = HOLDING_BARS,
    period_seconds: int = HOUR,
    training_periods: int = 24,
    min_signals: int = 3,
) -> DataFrame:
    """For each symbol and period, select parameters on prior periods and test them out of sample.

    Unlike a sweep over the full history, this shows what tuning would have achieved in practice.
    A parameter combination needs at least `min_signals` training signals and is ranked by its
    Laplace-smoothed hit rate, so a small lucky sample doesn't win. To avoid look-ahead bias, a
    signal counts for training only from the period in which its outcome became known.
    """
    bars = build_close_series(filter_tradable(ticks))
    keys = ["symbol", "span", "threshold"]
    periods = _score_periods(
        _build_trials(bars, spans, thresholds, holding_bars), keys, period_seconds
    )

    def build_train_aggs(frame: FrameFactory) -> dict[str, Column]:
        window = frame(-training_periods, -1)
        return {
            "train_signals": F.sum("settled_signals").over(window),
            "train_hits": F.sum("settled_hits").over(window),
        }

    candidates = with_rolling_aggregates(
        periods, keys, "period", build_train_aggs, training_periods
    )
    candidates = candidates.filter(F.col("train_signals") >= min_signals)
    smoothed_hit_rate = (F.col("train_hits") + 1) / (F.col("train_signals") + 2)
    order_by = [smoothed_hit_rate.desc(), F.desc("train_signals"), "span", "threshold"]
    return top_n_per_key(candidates, ["symbol", "period"], order_by, 1, "place").select(
        "symbol",
        F.timestamp_seconds(F.col("period") * period_seconds).alias("period_start"),
        "span",
        F.col("threshold").alias("buy_below"),
        (100 - F.col("threshold")).alias("sell_above"),
        "train_signals",
        "train_hits",
        "test_signals",
        "test_hits",
        F.try_divide("test_return", "test_signals").alias("test_mean_log_return"),
    )


def _score_periods(
    trials: DataFrame, keys: list[str], period_seconds: int
) -> DataFrame:
    """Aggregate the signals issued and the signals settled in each non-empty period, per key."""

    def to_period(time_col: str) -> Column:
        return F.floor(F.unix_seconds(time_col) / period_seconds)

    is_settled_signal = (F.col("side") != 0) & F.col("later").isNotNull()
    scores = trials.groupBy(
        *keys,
        to_period("timestamp").alias("given"),
        to_period("later.timestamp").alias("settled"),
    ).agg(
        F.count_if(is_settled_signal).alias("signals"),
        F.count_if("hit").alias("hits"),
        F.sum(F.col("side") * F.log(F.col("later.last") / F.col("last"))).alias(
            "return"
        ),
    )

    def sum_metric(metric: str, period_col: str) -> Column:
        return F.sum(F.when(F.col("period") == F.col(period_col), F.col(metric)))

    return (
        scores.withColumn(
            "period", F.explode(F.array_distinct(F.array("given", "settled")))
        )
        .filter(F.col("period").isNotNull())
        .groupBy(*keys, "period")
        .agg(
            *(
                sum_metric(name, "given").alias(f"test_{name}")
                for name in ("signals", "hits", "return")
            ),
            *(
                sum_metric(name, "settled").alias(f"settled_{name}")
                for name in ("signals", "hits")
            ),
        )
    )


def walk_forward_signal_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each symbol and hour, test the parameters that performed best in the prior 24 hours."""
    return tune_walk_forward(read_recording(spark, data_dir, "ticks"))
