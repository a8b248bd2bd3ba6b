"""Replay of a recorded table through a streaming job, in batches sized to the cluster.

A file source reads files in arrival order, regardless of the rows they contain. That is enough
when the recording fits in one batch or the job accepts any order, so both cases read the recording
in place. Otherwise it is staged once, partitioned into consecutive ranges, and the job processes
one range at a time, resuming from its checkpoint for each.
"""

import math
from collections.abc import Iterator
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.slices import SLICE_COL, with_slice
from tickloom.session import REPLAY_BYTES_PER_CORE, REPLAY_MIN_BATCHES
from tickloom.sources.folders import Folder
from tickloom.sources.scratch import scratch_path
from tickloom.sources.streams import stream_parquet
from tickloom.sources.tables import Table, open_repairs, open_table, read_table
from tickloom.streaming.job import StreamJob

Job = TypeVar("Job", bound=StreamJob)

_MAX_BATCHES = 1_000


def create_scratch_job(
    job_type: type[Job], spark: SparkSession, **options: object
) -> Job:
    """Create a job with new output and checkpoint folders in the shared scratch space."""
    base_path = scratch_path(spark, job_type.__name__)
    return job_type(spark, f"{base_path}/output", f"{base_path}/checkpoint", **options)


def replay(job: StreamJob, path: str, min_batches: int = 1) -> DataFrame:
    """Stream the entire recording at `path` through a new job and return the result."""
    spark = job.spark
    if job.has_started():
        raise ValueError(
            f"{job.checkpoint} is in use; a replay would count rows a second time"
        )

    table = open_table(spark, path)
    if isinstance(table, Table) and table.exists() and not open_repairs(spark, path):
        path, table = table.current_path(), None
    batch_bytes = (
        REPLAY_BYTES_PER_CORE.get(spark) * spark.sparkContext.defaultParallelism
    )
    batches_by_size = math.ceil(Folder(spark, path).size() / batch_bytes)
    requested_batches = max(min_batches, REPLAY_MIN_BATCHES.get(spark))
    if (
        table is None
        and requested_batches == 1
        and (batches_by_size <= 1 or job.order is None)
    ):
        max_bytes = batch_bytes if batches_by_size > 1 else None
        sources = [stream_parquet(spark, path, job.input_schema, max_bytes)]
    else:
        df = read_table(spark, path, job.input_schema)
        sources = _land_batches(
            df, job.order, max(requested_batches, min(batches_by_size, _MAX_BATCHES))
        )

    for source in sources:
        job.start(source).awaitTermination()
    return job.finish()


def _land_batches(
    df: DataFrame, order_col: str | None, num_batches: int
) -> Iterator[str]:
    """Land the rows in an input folder one range at a time, yielding its glob after each."""
    folder = Folder(df.sparkSession, scratch_path(df.sparkSession, "replay"))
    _with_range_id(df, order_col, num_batches).write.partitionBy("range").parquet(
        f"{folder.path}/staged"
    )
    range_ids = sorted(
        int(name.split("=")[1]) for _, name in folder.find("staged/range=*")
    )
    if not range_ids:
        df.write.parquet(f"{folder.path}/staged/range=0")
    for range_id in range_ids or [0]:
        folder.move(f"staged/range={range_id}", f"inbox/{range_id}")
        yield f"{folder.path}/inbox/*"
    folder.remove("inbox")


def _with_range_id(df: DataFrame, order_col: str | None, num_ranges: int) -> DataFrame:
    """Add a `range` ID that splits rows by `order_col` into about `num_ranges` equal ranges."""
    sort_key = (
        F.xxhash64(*df.columns) if order_col is None else F.col(order_col).cast("long")
    )
    df, quantiles = df.withColumn("_place", sort_key), []
    if num_ranges > 1:
        fractions = [index / num_ranges for index in range(1, num_ranges)]
        quantiles = (
            df.agg(F.percentile_approx("_place", fractions, 20 * num_ranges)).first()[0]
            or []
        )
    boundaries = [(quantile,) for quantile in sorted(set(quantiles))]
    return (
        with_slice(df, ["_place"], boundaries)
        .withColumnRenamed(SLICE_COL, "range")
        .drop("_place")
    )
