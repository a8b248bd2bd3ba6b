"""Jobs that maintain a table of the current value per key.

Partial aggregation reduces a hot key to one row per task before the shuffle, and each batch
writes only the keys it contains.
"""

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from tickloom.operators.keyed import max_row_per_key
from tickloom.operators.panels import with_labels
from tickloom.operators.parsing import with_json_fields
from tickloom.operators.polls import with_snapshot_fields
from tickloom.schemas import (
    BATCH_POSTS,
    EVENT_ORDER,
    NUMBERED_TICK,
    POLLS,
    RECORD_POSTS,
    select_fields,
    make_schema,
)
from tickloom.sources.recordings import recording_path
from tickloom.sources.tables import KeyedTable
from tickloom.streaming.job import AggregatingJob, SeqDeduplicatingJob
from tickloom.streaming.replay import create_scratch_job, replay


class LatestTicks(AggregatingJob):
    """Maintain each symbol's latest full tick by event time, along with its tick count.

    There is no watermark: an older tick is counted but never overwrites a newer one.
    """

    input_schema = NUMBERED_TICK
    order = None
    keys = ("symbol",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        ticks = stream.select(*NUMBERED_TICK.names)
        latest = max_row_per_key(
            ticks, self.keys, EVENT_ORDER, F.count("*").alias("tick_count")
        )
        return latest.select(*NUMBERED_TICK.names, "tick_count")


def stream_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded ticks and return each symbol's latest tick by event time."""
    return replay(
        create_scratch_job(LatestTicks, spark), recording_path(data_dir, "ticks")
    )


class _LastWriteWinsJob(SeqDeduplicatingJob):
    """Base class for jobs that maintain each key's last written entry and a running count."""

    keys: ClassVar[tuple[str, ...]]
    # `written` is the ordering column (the highest value wins); `counter` is the column to sum.
    written: ClassVar[str] = "seq"
    counter: ClassVar[str]

    def __init__(self, spark: SparkSession, output: str, checkpoint: str) -> None:
        super().__init__(spark, output, checkpoint)
        self.table = KeyedTable(spark, output, self.keys)

    @abstractmethod
    def entries(self, batch: DataFrame) -> DataFrame:
        """Map each row to the entry that would be stored if it were the only row for its key."""

    def take(self, batch: DataFrame, epoch_id: int) -> None:
        entries = self.entries(batch)
        stored = self.table.before(epoch_id, batch)
        if stored is not None:
            entries = entries.unionByName(stored)
        total = F.sum(self.counter).alias("total")
        merged = max_row_per_key(entries, self.keys, [self.written], total)
        updated = merged.withColumn(self.counter, F.col("total"))
        self.table.upsert(updated.select(*entries.columns), epoch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class PostedRecords(_LastWriteWinsJob):
    """Store the full JSON record last posted for each symbol, even if its timestamp is older.

    Bodies that are not complete JSON objects are ignored. Records with no symbol share a null key.
    """

    input_schema = select_fields(RECORD_POSTS, "seq", "body")
    keys, counter = ("symbol",), "posts"
    _MEMBERS = make_schema(
        symbol=StringType(),
        last=DoubleType(),
        rsi1m=DoubleType(),
        timestamp=StringType(),
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        posts = with_json_fields(stream.select("seq", "body"), "body", self._MEMBERS)
        return posts.filter("is_object").drop("is_object")

    def entries(self, batch: DataFrame) -> DataFrame:
        return batch.select(
            "symbol", *batch.drop("symbol").columns, F.lit(1).alias("posts")
        )


def upsert_posted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded posts and return the last record posted for each symbol."""
    return replay(
        create_scratch_job(PostedRecords, spark),
        recording_path(data_dir, "record_posts"),
    )


class BatchRegister(_LastWriteWinsJob):
    """Track the last batch number written by each streaming query, defaulting to zero.

    The last write wins even if its number is lower, which indicates a restart. A post without a
    batch number leaves the value unchanged.
    """

    input_schema = select_fields(BATCH_POSTS, "seq", "query_name", "batch_number")
    keys, written, counter = ("query_name",), "written_seq", "writes"

    def entries(self, batch: DataFrame) -> DataFrame:
        has_batch_number = F.isnotnull("batch_number")
        return batch.select(
            *self.keys,
            F.zeroifnull("batch_number").alias("batch_number"),
            F.when(has_batch_number, F.col("seq")).alias("written_seq"),
            has_batch_number.cast("long").alias("writes"),
        )


def batch_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded posts and return each streaming query's last batch number."""
    return replay(
        create_scratch_job(BatchRegister, spark),
        recording_path(data_dir, "batch_posts"),
    )


class DashboardSessions(_LastWriteWinsJob):
    """Maintain each dashboard session's state: its update count, last valid price and labels.

    A failed or invalid poll leaves the state unchanged. Before its first valid poll, a session
    has no price and no labels.
    """

    input_schema = select_fields(POLLS, "seq", "session_id", "http_status", "body")
    keys, counter = ("session_id",), "updates"
    _INPUTS = ("last", "ma5", "ma10", "ema5", "ema10", "rsi")
    _SHOWN = ("seq", "last", "rsi_state", "trend", "signal")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_snapshot_fields(stream, *self._INPUTS).select(
            "seq", *self.keys, *self._INPUTS
        )

    def entries(self, batch: DataFrame) -> DataFrame:
        has_price = F.isnotnull("last")
        display_cols = (
            F.when(has_price, F.col(name)).alias(name) for name in self._SHOWN
        )
        return with_labels(batch).select(
            *self.keys, has_price.cast("long").alias("updates"), *display_cols
        )


def stream_dashboard_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded polls and return each dashboard session's final state."""
    return replay(
        create_scratch_job(DashboardSessions, spark), recording_path(data_dir, "polls")
    )
