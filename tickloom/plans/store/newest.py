"""Queries for the latest stored tick per symbol and per publishing interval.

Ticks are ordered by event time and then `seq`. Null timestamps sort before all others.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import floor_time
from tickloom.operators.keyed import max_row_per_key
from tickloom.operators.records import PUBLISH_SECONDS
from tickloom.schemas import EVENT_ORDER, TICK_FIELDS
from tickloom.sources.recordings import read_recording


def get_latest_ticks(ticks: DataFrame) -> DataFrame:
    """Return the latest row for each symbol. Nulls are not filled from older rows."""
    return max_row_per_key(ticks, ["symbol"], EVENT_ORDER).select(*ticks.columns)


def latest_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest tick, which can be used to rebuild a lost latest-value table."""
    return get_latest_ticks(
        read_recording(spark, data_dir, "ticks").select("seq", *TICK_FIELDS)
    )


def get_latest_per_interval(
    ticks: DataFrame, seconds: int = PUBLISH_SECONDS
) -> DataFrame:
    """Simulate publishing only each batch's latest row, with the batch size in `batch_rows`."""
    tick_cols = ("seq", "symbol", "last", "timestamp")
    ticks = ticks.select(
        floor_time("received_at", seconds).alias("batch_start"), *tick_cols
    )
    latest = max_row_per_key(
        ticks, ["batch_start"], EVENT_ORDER, F.count("*").alias("batch_rows")
    )
    return latest.select("batch_start", "batch_rows", *tick_cols)


def batch_last_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest tick across all symbols for each five-second arrival window."""
    return get_latest_per_interval(read_recording(spark, data_dir, "ticks"))
