"""Base classes for streaming jobs, covering output paths, triggers, checkpoints and state."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tickloom.operators.keyed import lookup_by_keys
from tickloom.operators.records import PUBLISH_SECONDS
from tickloom.sources.arrival import is_unnumbered, numbered, with_parsed_seq
from tickloom.sources.folders import Folder
from tickloom.sources.scratch import cached
from tickloom.sources.streams import stream_parquet
from tickloom.sources.tables import EpochLog, KeyedTable, RollingTable

FRESH_COL = "fresh"
# Sort columns that put the rows from `union_with_state` in arrival order.
STATE_FIRST_ORDER = (FRESH_COL, "seq")


def union_with_state(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Union a batch with any state from earlier batches, flagging batch rows in `FRESH_COL`."""
    new_rows = batch.withColumn(FRESH_COL, F.lit(True))
    if state is None:
        return new_rows
    return new_rows.unionByName(
        state.withColumn(FRESH_COL, F.lit(False)), allowMissingColumns=True
    )


class StreamJob(ABC):
    """A streaming query with output and checkpoint locations that must be used as a pair.

    A new instance with the same two locations resumes where the previous one stopped.
    """

    # Required input columns.
    input_schema: ClassVar[StructType]
    # The column that should increase across batches, or None if order does not matter.
    order: ClassVar[str | None] = "seq"

    def __init__(self, spark: SparkSession, output: str, checkpoint: str) -> None:
        self.spark = spark
        self.output = output
        self.checkpoint = checkpoint

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the job's query over the input stream, including its sink and output mode."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far. It can be read while the job is running."""

    def follow(self, folder: str) -> DataFrame:
        """Stream the files that land in a folder, reading them as Parquet by default."""
        return stream_parquet(self.spark, folder, self.input_schema)

    def has_started(self) -> bool:
        """Return whether a query has ever run from this checkpoint."""
        return bool(Folder(self.spark, self.checkpoint).find("query"))

    def start(
        self,
        source: DataFrame | str,
        live: bool = False,
        interval: int = PUBLISH_SECONDS,
    ) -> StreamingQuery:
        """Start the query on a streaming DataFrame or an input folder.

        With `live`, a batch is triggered every `interval` seconds until the query is stopped.
        Otherwise the query processes the available input and terminates.
        """
        if not self.has_started() and Folder(self.spark, self.output).find("*"):
            # Epoch IDs would restart at zero and overwrite the stored batches.
            raise ValueError(
                f"{self.output} holds rows that {self.checkpoint} knows nothing of"
            )
        if isinstance(source, str):
            source = self.follow(source)
        writer = self.writer(source).option(
            "checkpointLocation", f"{self.checkpoint}/query"
        )
        if live:
            return writer.trigger(processingTime=f"{interval} seconds").start()
        return writer.trigger(availableNow=True).start()

    def finish(self) -> DataFrame:
        """Signal the end of the input and return the complete result.

        A job that buffers rows flushes them as a draft. If more input arrives, the next batch
        overwrites the draft, and its rows are emitted again once they are final.
        """
        return self.result()

    def run(self, source: DataFrame | str) -> DataFrame:
        """Process all of a bounded input and return the complete result."""
        self.start(source).awaitTermination()
        return self.finish()


class ForeachBatchJob(StreamJob):
    """A job that processes each micro-batch as a static DataFrame."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's row-level transformations."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, epoch_id: int) -> None:
        """Process one batch. After a failure, Spark retries with the same batch and epoch ID."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        if not is_unnumbered(stream):
            return self.prepare(stream).writeStream.foreachBatch(self.process)
        progress = RollingTable(self.spark, self.state_path("lines"), retain=0)

        def process_lines(batch: DataFrame, epoch_id: int) -> None:
            with numbered(batch, epoch_id, progress) as lines:
                self.process(self.prepare(lines), epoch_id)

        return stream.writeStream.foreachBatch(process_lines)

    def state_path(self, name: str) -> str:
        """Return a path under the checkpoint for state persisted between batches."""
        return f"{self.checkpoint}/carried/{name}"

    def state(self, name: str) -> KeyedTable:
        """Return a state table of a few rows per symbol. A batch rewrites only its own symbols."""
        return KeyedTable(self.spark, self.state_path(name), ["symbol"], retain=0)


class SeqDeduplicatingJob(ForeachBatchJob):
    """A job that deduplicates its input by `seq`, however late a duplicate arrives."""

    def __init__(self, spark: SparkSession, output: str, checkpoint: str) -> None:
        super().__init__(spark, output, checkpoint)
        self._seen = EpochLog(spark, self.state_path("seen"), retain=0)

    @abstractmethod
    def take(self, batch: DataFrame, epoch_id: int) -> None:
        """Process a deduplicated batch, which holds only rows not seen before."""

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        seen = self._seen.before(epoch_id)
        with cached(batch.dropDuplicates(["seq"])) as deduped:
            if seen is not None:
                deduped = deduped.join(
                    lookup_by_keys(seen, deduped, ["seq"]), "seq", "left_anti"
                )
            self.take(deduped, epoch_id)
            self._seen.append(deduped.select("seq"), epoch_id)


class AggregatingJob(ForeachBatchJob):
    """A streaming aggregation, defined by `prepare`, whose changed rows are upserted into a table.

    The aggregation runs before `foreachBatch`, so text lines must already include a `seq`.
    """

    keys: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, output: str, checkpoint: str) -> None:
        super().__init__(spark, output, checkpoint)
        self.table = KeyedTable(spark, output, self.keys)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        changes = self.prepare(with_parsed_seq(stream))
        return changes.writeStream.outputMode("update").foreachBatch(self.process)

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        self.table.upsert(batch, epoch_id)

    def result(self) -> DataFrame:
        return self.table.read()
