"""Publishing of JSON records to an external endpoint."""

import urllib.request
from collections.abc import Callable, Iterator
from itertools import chain

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import floor_time
from tickloom.operators.keyed import max_row_per_key, null_safe_join, lookup_by_keys
from tickloom.operators.records import PUBLISH_SECONDS, to_json_records
from tickloom.schemas import EVENT_ORDER, TICK_FIELDS, TICKS
from tickloom.sources.recordings import recording_path
from tickloom.sources.scratch import cached
from tickloom.sources.tables import EPOCH_COL, EpochLog
from tickloom.streaming.job import ForeachBatchJob
from tickloom.streaming.replay import create_scratch_job, replay

# Runs on executors, once for each non-empty partition of rows with `delivery_id` and `body`.
Sender = Callable[[Iterator[Row]], None]


def http_sender(url: str, timeout_seconds: float = 10) -> Sender:
    """Return a sender that POSTs each body with its `delivery_id` as the `Idempotency-Key` header.

    A rejected request fails the task, which Spark then retries.
    """

    def send(deliveries: Iterator[Row]) -> None:
        for delivery in deliveries:
            headers = {
                "Content-Type": "application/json",
                "Idempotency-Key": delivery.delivery_id,
            }
            request = urllib.request.Request(url, delivery.body.encode(), headers)
            urllib.request.urlopen(request, timeout=timeout_seconds).close()

    return send


class Outbox:
    """A persistent log of all published records, which feeds an optional sender.

    A retried task or batch resends its records with the same `delivery_id`.
    """

    def __init__(
        self, spark: SparkSession, path: str, sender: Sender | None = None
    ) -> None:
        self.log = EpochLog(spark, path)
        self._sender = sender

    def publish(self, records: DataFrame, epoch_id: int) -> DataFrame:
        """Store and send records with a `delivery_id` and a `body`, and return the stored copy."""
        stored = self.log.append(records, epoch_id)
        sender = self._sender

        def send_partition(deliveries: Iterator[Row]) -> None:
            first = next(deliveries, None)
            if first is not None:
                sender(chain([first], deliveries))

        if sender is not None:
            stored.select("delivery_id", "body").foreachPartition(send_partition)
        return stored


class TickPublisher(ForeachBatchJob):
    """Publish each symbol's latest tick per five-second window of arrival time.

    The latest tick so far in a window is published immediately. Another is published only if it
    is newer than the one already sent, so within a window a consumer gets ticks in event order.
    """

    input_schema = TICKS
    order = "received_at"
    _KEYS = ("round_start", "symbol")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        sender: Sender | None = None,
        seconds: int = PUBLISH_SECONDS,
    ) -> None:
        super().__init__(spark, output, checkpoint)
        self.seconds = seconds
        self.outbox = Outbox(spark, output, sender)

    def prepare(self, stream: DataFrame) -> DataFrame:
        window_start = floor_time("received_at", self.seconds).alias("round_start")
        return stream.filter(F.isnotnull("timestamp")).select(
            window_start, "seq", *TICK_FIELDS
        )

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        latest = max_row_per_key(batch, self._KEYS, EVENT_ORDER)
        if (sent := self.outbox.log.before(epoch_id)) is None:
            self._publish(latest, epoch_id)
            return
        with cached(latest) as candidates:
            sent = sent.select(*self._KEYS, F.struct("event_time", "seq").alias("sent"))
            latest_sent = max_row_per_key(
                lookup_by_keys(sent, candidates, self._KEYS), self._KEYS, ["sent"]
            )
            sort_key = F.struct(F.col("timestamp").alias("event_time"), "seq")
            joined = null_safe_join(candidates, latest_sent, self._KEYS, "left")
            self._publish(
                joined.filter(F.isnull("sent") | (sort_key > F.col("sent"))), epoch_id
            )

    def _publish(self, ticks: DataFrame, epoch_id: int) -> None:
        ticks = ticks.withColumn("event_time", F.col("timestamp"))
        records = to_json_records(ticks, TICK_FIELDS).withColumnRenamed(
            "timestamp", "timestamp_text"
        )
        columns = (*self._KEYS, "seq", "event_time", "last", "timestamp_text", "body")
        delivery_id = F.col("seq").cast("string").alias("delivery_id")
        self.outbox.publish(records.select(*columns, delivery_id), epoch_id)

    def result(self) -> DataFrame:
        deliveries = self.outbox.log.read().drop(EPOCH_COL, "delivery_id")
        return max_row_per_key(deliveries, self._KEYS, ["event_time", "seq"]).drop(
            "event_time"
        )


def publish_batch_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON body published per symbol and five-second window of arrival time."""
    return replay(
        create_scratch_job(TickPublisher, spark), recording_path(data_dir, "ticks")
    )
