"""Spark session setup and the library's configuration settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """A positive integer setting read from the session configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, not {value}")
        return value


# Approximate number of rows of one series that a single task sorts and scans.
SLICE_ROWS = Setting("spark.tickloom.sliceRows", 250_000)
# Minimum number of micro-batches when replaying a recording.
REPLAY_MIN_BATCHES = Setting("spark.tickloom.replay.minBatches", 1)
# Approximate input bytes per cluster core in each replayed micro-batch.
REPLAY_BYTES_PER_CORE = Setting("spark.tickloom.replay.bytesPerCore", 256 * 2**20)
# Retention period for a stream's superseded output files, so that in-flight reads can finish.
RETAIN_SECONDS = Setting("spark.tickloom.retainSeconds", 900)


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the library's session. Without `master`, spark-submit decides where it runs."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        # The default INT96 encoding has no statistics, so time filters could not skip data.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Without these two settings, a stream recompiles the same generated code for every batch.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        # Recording the Python call site of every column makes plans several times slower to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.streaming.metricsEnabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.appName("tickloom").config(
        map={**defaults, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set SQL options, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
