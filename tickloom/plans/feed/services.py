"""Audits of the batch-number and latest-value stores that other services write to.

Duplicate log entries are counted once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tickloom.functions.times import time_from_clock
from tickloom.operators.parsing import with_json_fields
from tickloom.operators.series import (
    previous,
    running_count,
    with_running_aggregates,
    make_scanner,
)
from tickloom.schemas import ARRIVAL_ORDER, make_schema
from tickloom.sources.recordings import read_recording
from tickloom.sources.scratch import materialise


def split_runs(posts: DataFrame) -> DataFrame:
    """Group each streaming query's posted batch numbers into runs, one per query start.

    A new run starts whenever the batch number decreases. Within a run, `replayed` counts batches
    that ran again and `skipped` counts batches that were never reported.
    """
    batch_number = F.col("batch_number")
    prev_batch = F.col("earlier")
    posts = materialise(posts.filter(batch_number.isNotNull()).distinct())
    with_aggregates = make_scanner(posts, ["query_name"], ARRIVAL_ORDER)
    posts = with_aggregates(posts, earlier=previous(batch_number))
    is_run_start = prev_batch.isNull() | (batch_number < prev_batch)
    posts = with_aggregates(posts, run_number=running_count(is_run_start))
    return posts.groupBy("query_name", "run_number").agg(
        F.count("*").alias("posts"),
        F.min(batch_number).alias("first_batch"),
        F.max(batch_number).alias("last_batch"),
        F.min_by("received_at", "seq").alias("started_at"),
        F.max_by("received_at", "seq").alias("ended_at"),
        F.count_if(batch_number == prev_batch).alias("replayed"),
        F.sum(
            F.when(batch_number > prev_batch, batch_number - prev_batch - 1).otherwise(
                0
            )
        ).alias("skipped"),
    )


def batch_restart_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each streaming query's runs, with counts of replayed and skipped batches."""
    return split_runs(read_recording(spark, data_dir, "batch_posts"))


def find_stale_posts(posts: DataFrame) -> DataFrame:
    """Find out-of-order posts that overwrote a newer record for the same symbol.

    The latest-value store is last-write-wins, so it served stale data after each of these posts.
    """
    body_schema = make_schema(symbol=StringType(), timestamp=StringType())
    posts = materialise(
        with_json_fields(posts, "body", body_schema)
        .filter("is_object")
        .select("seq", "symbol", time_from_clock("timestamp").alias("record_time"))
        .distinct()
    )
    posts = with_running_aggregates(
        posts,
        ["symbol"],
        ARRIVAL_ORDER,
        replaced_seq=previous("seq"),
        replaced_time=previous("record_time"),
    )
    staleness_seconds = F.unix_seconds("replaced_time") - F.unix_seconds("record_time")
    return posts.withColumn("seconds_back", staleness_seconds).filter(
        F.col("seconds_back") > 0
    )


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stale writes to the latest-value store, with their staleness in seconds."""
    return find_stale_posts(read_recording(spark, data_dir, "record_posts"))
