"""Streaming sources. Jobs also accept any other streaming DataFrame with the required columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tickloom.sources.arrival import with_source_position
from tickloom.sources.folders import Folder


def _make_stream_reader(
    spark: SparkSession, batch_bytes: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader
        if batch_bytes is None
        else reader.option("maxBytesPerTrigger", batch_bytes)
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Stream a single Parquet file, or Parquet files as they arrive in a directory.

    Each micro-batch reads all new files, or the oldest ones up to roughly `batch_bytes`.
    """
    reader = _make_stream_reader(spark, batch_bytes).schema(schema)
    if Folder(spark, path).is_file():
        # The file stream source rejects a single file unless its path is written as a glob.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    return reader.parquet(path).select(*schema.names)


def stream_lines(
    spark: SparkSession,
    input_dir: str,
    plain: bool = False,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream the lines of UTF-8 files arriving in a directory, as `seq` and `value`.

    Files are ordered by modification time, then by name. With `plain`, a leading `"seq"` member is
    not treated as an arrival sequence number. Each micro-batch reads all new files, or the oldest
    up to roughly `batch_bytes`; with that limit set, modification times should be unique.
    """
    lines = _make_stream_reader(spark, batch_bytes).text(input_dir)
    order_fields = ("file_modification_time", "file_path", "file_block_start")
    return with_source_position(
        lines, F.struct(*(f"_metadata.{name}" for name in order_fields)), plain
    )


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a TCP relay in arrival order, as `seq` and `value`.

    A socket cannot be replayed after a failure, so lines may be lost; prefer a file source.
    """
    lines = spark.readStream.load(
        format="socket", host=host, port=port, numPartitions=1
    )
    return with_source_position(lines, F.lit(0))


def stream_rate(spark: SparkSession, rows_per_second: int = 10) -> DataFrame:
    """Return a rate stream of `timestamp` and `value`, for testing a deployment without a feed."""
    return (
        spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    )
