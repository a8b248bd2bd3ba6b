"""Jobs that add batch metadata to each micro-batch and write its time columns as strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.records import format_time_columns
from tickloom.schemas import RATE_ROWS, STAMPED_ROW, TICKS
from tickloom.sources.recordings import recording_path
from tickloom.sources.tables import EPOCH_COL, EpochLog, RollingTable
from tickloom.streaming.job import ForeachBatchJob
from tickloom.streaming.replay import create_scratch_job, replay

# These jobs record epoch IDs, so even a small recording is replayed in multiple batches.
_SEVERAL_BATCHES = 3


class EpochArchive(ForeachBatchJob):
    """Archive each full batch of any stream exactly once by epoch ID, with times as strings.

    The archive is an audit trail of exactly what each batch contained.
    """

    input_schema = TICKS

    def __init__(self, spark: SparkSession, output: str, checkpoint: str) -> None:
        super().__init__(spark, output, checkpoint)
        self.log = EpochLog(spark, output)

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        self.log.append(format_time_columns(batch), epoch_id)

    def result(self) -> DataFrame:
        return self.log.read()


def stream_epoch_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the recorded ticks and return them with their epoch IDs and times as strings."""
    job = create_scratch_job(EpochArchive, spark)
    archive = replay(job, recording_path(data_dir, "ticks"), _SEVERAL_BATCHES)
    return archive.select(
        "seq", "symbol", "last", "timestamp", "received_at", EPOCH_COL
    )


def with_batch_metadata(batch: DataFrame, epoch_id: int) -> DataFrame:
    """Set `timestamp` to the processing time, add the epoch ID, and format times as strings."""
    metadata_cols = {
        "timestamp": F.current_timestamp(),
        EPOCH_COL: F.lit(epoch_id).cast("long"),
    }
    return format_time_columns(batch.withColumns(metadata_cols))


class NewestRowSlot(ForeachBatchJob):
    """Store the latest row of a rate stream with its processing time and epoch ID.

    The row serves as a deployment liveness check. Run it on `sources.streams.stream_rate`.
    """

    input_schema = RATE_ROWS
    order = "value"

    def __init__(self, spark: SparkSession, output: str, checkpoint: str) -> None:
        super().__init__(spark, output, checkpoint)
        self.slot = RollingTable(spark, output, STAMPED_ROW)

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        if not batch.isEmpty():
            self.slot.save(
                epoch_id,
                with_batch_metadata(batch, epoch_id).orderBy(F.desc("value")).limit(1),
            )

    def result(self) -> DataFrame:
        return self.slot.read()


def stamped_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row of the recorded rate stream with its processing time and epoch ID."""
    job = create_scratch_job(NewestRowSlot, spark)
    return replay(job, recording_path(data_dir, "rate_rows"), _SEVERAL_BATCHES)
