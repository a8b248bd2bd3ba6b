"""Ingestion of raw feed frames into a table of typed ticks."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.feed import extract_ticks, filter_subscribed
from tickloom.schemas import FEED_FRAMES, SUBSCRIPTIONS, TICK_FIELDS
from tickloom.sources.recordings import recording_path
from tickloom.sources.scratch import scratch_path
from tickloom.sources.tables import read_table
from tickloom.sources.tick_store import TICK_DATE_COL, store_ticks, with_tick_date


def ingest_frames(
    spark: SparkSession, frames: str, subscriptions: str, output: str
) -> DataFrame:
    """Overwrite a date-partitioned tick store with the subscribed ticks parsed from stored frames.

    Malformed and non-ticker frames are skipped, and frames are deduplicated by `seq`. Ticks are
    typed but not cleaned: an unparseable field becomes null and the tick is kept.
    """
    ticks = extract_ticks(read_table(spark, frames, FEED_FRAMES))
    ticks = filter_subscribed(ticks, read_table(spark, subscriptions, SUBSCRIPTIONS))
    ticks = with_tick_date(ticks.dropDuplicates(["seq"]))
    return store_ticks(ticks.hint("rebalance", TICK_DATE_COL), output)


def ingest_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a typed tick from every ticker frame whose connection subscribed to its symbol."""
    stored = ingest_frames(
        spark,
        recording_path(data_dir, "feed_frames"),
        recording_path(data_dir, "subscriptions"),
        scratch_path(spark, "ticks"),
    )
    return stored.select("seq", "connection_id", *TICK_FIELDS)
