"""Data quality reports on the feed, including data that ingestion silently drops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import MINUTE
from tickloom.operators.feed import TICKER_CHANNEL, extract_ticks, get_requested_symbols
from tickloom.operators.parsing import is_json, explode_field_types, with_payload_text
from tickloom.operators.silences import find_time_gaps
from tickloom.schemas import TICK, TICK_FIELDS, select_fields
from tickloom.sources.recordings import read_recording


def classify_frames(frames: DataFrame) -> DataFrame:
    """Count each connection's frames by outcome: `relayed` or the reason they were dropped.

    Only the first payload of a frame is relayed; `discarded_payloads` counts the rest.
    """
    channel = F.col("channel")
    is_relayed = (channel == TICKER_CHANNEL) & F.isnotnull("line")
    outcome = (
        F.when(is_relayed, "relayed")
        .when(~(F.col("is_object") & is_json("value")), "malformed")
        .when(channel.isNull(), "no_channel")
        .when(channel != TICKER_CHANNEL, "other_channel")
        .otherwise("no_payload")
    )
    discarded_count = F.when(is_relayed, F.col("payload_count") - 1).otherwise(0)
    return (
        with_payload_text(frames)
        .select(
            "seq",
            "connection_id",
            "received_at",
            outcome.alias("kind"),
            discarded_count.alias("lost"),
        )
        .distinct()
        .groupBy("connection_id", "kind")
        .agg(
            F.count("*").alias("frames"),
            F.sum("lost").alias("discarded_payloads"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )


def frame_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report frame and discarded payload counts by connection and outcome."""
    return classify_frames(read_recording(spark, data_dir, "feed_frames"))


def reconcile_subscriptions(frames: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Reconcile the symbols each connection requested with those it delivered.

    A `silent` symbol suggests a misspelt or delisted pair; `unrequested` suggests a lost request.
    """
    delivered = (
        extract_ticks(frames, select_fields(TICK, "symbol"))
        .filter(F.isnotnull("symbol"))
        .distinct()
    )
    frame_count = F.count("seq")
    status = (
        F.when(frame_count == 0, "silent")
        .when(frame_count == F.count("*"), "unrequested")
        .otherwise("served")
    )
    return (
        delivered.unionByName(
            get_requested_symbols(subscriptions), allowMissingColumns=True
        )
        .groupBy("connection_id", "symbol")
        .agg(
            status.alias("status"),
            frame_count.alias("frames"),
            F.max("received_at").alias("last_received"),
        )
    )


def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each connection's symbols as served, silent (never delivered) or unrequested."""
    return reconcile_subscriptions(
        read_recording(spark, data_dir, "feed_frames"),
        read_recording(spark, data_dir, "subscriptions"),
    )


def find_stalls(frames: DataFrame, threshold_seconds: int = MINUTE) -> DataFrame:
    """Find gaps longer than `threshold_seconds` between a connection's frames, including heartbeats.

    Unlike a gap in one symbol's ticks, a stall means that the connection itself was unresponsive.
    """
    arrivals = frames.select(
        "connection_id", F.col("received_at").alias("timestamp"), "seq"
    )
    return find_time_gaps(arrivals, "connection_id", threshold_seconds).select(
        "connection_id",
        F.col("before.timestamp").alias("stalled_at"),
        F.col("after.timestamp").alias("resumed_at"),
        F.col("seconds").alias("stall_seconds"),
        F.col("after.seq").alias("resumed_seq"),
    )


def connection_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each period of over a minute in which a connection delivered no frames."""
    return find_stalls(read_recording(spark, data_dir, "feed_frames"))


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Count lines by top-level field name and JSON type.

    Parsing silently ignores fields that are not `declared` and sets values of the wrong type to
    null. `first_seq` shows when the exchange started sending each field and type.
    """
    return (
        explode_field_types(lines, "value")
        .groupBy("field", "json_type")
        .agg(
            F.count("*").alias("line_count"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .withColumn("declared", F.col("field").isin(*TICK_FIELDS))
    )


def tick_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each field and JSON type in the raw lines, and whether the tick schema has the field."""
    return profile_json_fields(read_recording(spark, data_dir, "tick_lines"))
