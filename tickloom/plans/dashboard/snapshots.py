"""Dashboard panel data for recorded snapshots. Snapshots without a finite price are rejected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.labels import health_status, is_bullish
from tickloom.functions.numbers import finite_or_null, is_up_move, percent_of
from tickloom.operators.panels import (
    PANEL_SPANS,
    gap_to_ema,
    panel_text_columns,
    filter_valid_snapshots,
    with_labels,
    with_reasons,
)
from tickloom.operators.series import previous, running_count, with_running_aggregates
from tickloom.schemas import ARRIVAL_ORDER
from tickloom.sources.recordings import read_recording


def _read_valid_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_snapshots(read_recording(spark, data_dir, "snapshots"))


def snapshot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid snapshot's RSI state, trend alignment and trading signal."""
    labelled = with_labels(_read_valid_snapshots(spark, data_dir)).withColumn(
        "trend_up", is_bullish("trend")
    )
    return labelled.select(
        "seq", "symbol", "rsi_state", "rsi_fill", "trend", "trend_up", "signal"
    )


def snapshot_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid snapshot's trend and signal with their displayed explanations."""
    snapshots = with_reasons(with_labels(_read_valid_snapshots(spark, data_dir)))
    return snapshots.select(
        "seq", "symbol", "trend", "trend_reason", "signal", "signal_reason"
    )


def with_changes(snapshots: DataFrame) -> DataFrame:
    """Add `updates`, the `previous` price and the `change` from it to valid snapshots.

    Rows are ordered by arrival rather than event time, matching how the dashboard displays them.
    """
    snapshots = with_running_aggregates(
        snapshots,
        ["symbol"],
        ARRIVAL_ORDER,
        updates=running_count(),
        previous=previous("last"),
    )
    return snapshots.withColumn("change", F.col("last") - F.col("previous"))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid snapshot's price change in arrival order and its gap to each EMA."""
    gaps = {span: gap_to_ema(span) for span in PANEL_SPANS}
    return with_changes(_read_valid_snapshots(spark, data_dir)).select(
        "seq",
        "symbol",
        "last",
        "updates",
        "change",
        percent_of("change", "previous").alias("change_pct"),
        is_up_move("change").alias("up"),
        *(gap.alias(f"ema{span}_gap") for span, gap in gaps.items()),
        *((gap >= 0).alias(f"ema{span}_up") for span, gap in gaps.items()),
    )


def snapshot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each valid snapshot's prices, change, gaps, RSI and date as shown on the dashboard."""
    return with_changes(_read_valid_snapshots(spark, data_dir)).select(
        "seq", *panel_text_columns()
    )


def summarise_snapshot_health(snapshots: DataFrame) -> DataFrame:
    """Count accepted and rejected snapshots per symbol, taking `health` from the latest arrival."""
    is_valid = finite_or_null("last").isNotNull()
    return snapshots.groupBy("symbol").agg(
        F.count_if(is_valid).alias("updates"),
        F.count_if(~is_valid).alias("rejected"),
        F.max(F.when(is_valid, F.col("timestamp"))).alias("last_update"),
        health_status(F.max_by(is_valid, "seq")).alias("health"),
    )


def update_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's status bar: accepted and rejected counts, last update time and health."""
    return summarise_snapshot_health(read_recording(spark, data_dir, "snapshots"))
