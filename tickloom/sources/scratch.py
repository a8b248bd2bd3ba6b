"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import session_options
from tickloom.sources.folders import Folder

_CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
# This process writes all of its scratch data under one unique subdirectory.
_PROCESS_FOLDER_NAME = f"tickloom-{uuid.uuid4().hex}"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# A task falls back to sorting by partition once this many files are open; a split needs only two.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="tickloom-", ignore_cleanup_errors=True)


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(_CHECKPOINT_DIR_CONF, None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if context.master.split("[")[0] != "local":
        raise ValueError(
            f"set {_CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    return _get_process_temp_dir().name


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared scratch directory."""
    return (
        f"{_get_scratch_root(spark)}/{_PROCESS_FOLDER_NAME}/{prefix}-{uuid.uuid4().hex}"
    )


def release_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch storage. DataFrames backed by it can no longer be read."""
    # A cluster with no checkpoint directory configured has no scratch data to delete.
    with suppress(ValueError):
        Folder(spark, _get_scratch_root(spark)).remove(_PROCESS_FOLDER_NAME)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialise(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame so that a plan can reuse it without recomputation.

    Parquet provides compression, column pruning and accurate size statistics, which Spark uses to
    decide whether to broadcast the data.
    """
    return _write_and_reload(rows, scratch_path(rows.sparkSession, "step"))


def materialise_split(rows: DataFrame, flag_col: str) -> tuple[DataFrame, DataFrame]:
    """Materialise rows in one pass, split into (true, false) DataFrames by non-null `flag_col`."""
    spark = rows.sparkSession
    without_flag_df = rows.drop(flag_col)
    folder = Folder(spark, scratch_path(spark, "split"))
    with session_options(spark, _UNSORTED_WRITE_CONF):
        rows.write.partitionBy(flag_col).parquet(folder.path)

    def read_partition(name: str) -> DataFrame:
        if not folder.find(name):
            return without_flag_df.limit(0)
        return spark.read.schema(without_flag_df.schema).parquet(
            f"{folder.path}/{name}"
        )

    return read_partition(f"{flag_col}=true"), read_partition(f"{flag_col}=false")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class Workspace:
    """Scratch space for a long computation's intermediate tables, deleted on context exit.

    Each step also frees its shuffle files, so disk use peaks at the largest step, not their sum.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._path = scratch_path(spark, "work")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        parent, _, name = self._path.rpartition("/")
        Folder(self._spark, parent).remove(name)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialise an intermediate result that is readable until the context exits."""
        with session_options(self._spark, _SHUFFLE_CLEANUP_CONF):
            return _write_and_reload(rows, f"{self._path}/{uuid.uuid4().hex}")

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialise a result that remains readable after the context exits."""
        with session_options(self._spark, _SHUFFLE_CLEANUP_CONF):
            return materialise(rows)
