"""Dashboard chart data for every symbol."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.charts import (
    HISTORY_LENGTH,
    compute_axes,
    normalise_points,
    get_trailing_history,
)
from tickloom.operators.panels import filter_valid_snapshots
from tickloom.operators.series import (
    running_count,
    with_running_aggregates,
    series_size,
)
from tickloom.operators.ticks import filter_priced
from tickloom.schemas import EVENT_ORDER, TRADE_FIELDS
from tickloom.sources.recordings import read_recording


def chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four chart series for each symbol's latest 120 snapshots, normalised to 0..1."""
    snapshots = filter_valid_snapshots(read_recording(spark, data_dir, "snapshots"))
    return normalise_points(get_trailing_history(snapshots))


def chart_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's shared axis range and which chart series have enough points to plot."""
    snapshots = filter_valid_snapshots(read_recording(spark, data_dir, "snapshots"))
    return compute_axes(get_trailing_history(snapshots))


def downsample(ticks: DataFrame, max_points: int = HISTORY_LENGTH) -> DataFrame:
    """Aggregate each symbol's priced ticks, in time order, into at most `max_points` equal-count buckets.

    Each bucket keeps its minimum and maximum price, so peaks are preserved at any history length.
    """
    ticks = filter_priced(ticks).select(*TRADE_FIELDS)
    ticks = with_running_aggregates(
        ticks, ["symbol"], EVENT_ORDER, number=running_count(), size=series_size()
    )
    bucket = F.expr(f"(number - 1) * least(size, {max_points:d}) DIV size").cast("int")
    return ticks.groupBy("symbol", bucket.alias("point")).agg(
        F.count("*").alias("tick_count"),
        F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("end_time"),
        F.min("last").alias("min_last"),
        F.max("last").alias("max_last"),
        F.max_by("last", "number").alias("close"),
    )


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each symbol's full history to 120 equal-count buckets with low, high and close."""
    return downsample(read_recording(spark, data_dir, "ticks"))
