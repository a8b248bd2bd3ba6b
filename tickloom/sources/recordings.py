"""Recorded input tables, stored as `<name>.parquet` files or directories in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.schemas import RECORDING_SCHEMAS
from tickloom.sources.tables import read_table


def recording_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_recording(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a recorded table using its schema from `schemas.RECORDING_SCHEMAS`."""
    return read_table(spark, recording_path(data_dir, name), RECORDING_SCHEMAS[name])
