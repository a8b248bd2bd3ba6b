"""Helpers for running plain Python functions in Spark tasks, with Arrow-batched input and output."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

T = TypeVar("T")
Batches = Iterator[pa.RecordBatch]

# Number of rows materialised as Python objects at a time.
_ROWS_PER_CHUNK = 1024
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def encode_utf8(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def decode_utf8(data: bytes) -> str:
    """Decode UTF-8, replacing the invalid sequences that Spark strings may contain with U+FFFD."""
    return data.decode("utf-8", "replace")


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size, unless it is already set in the session config.

    A task holds several off-heap copies of a batch, and long texts fill every batch to the limit.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "7m")


def _iter_tuples(columns: Sequence[pa.Array]) -> Iterator[tuple]:
    for start in range(0, len(columns[0]), _ROWS_PER_CHUNK):
        yield from zip(
            *(column.slice(start, _ROWS_PER_CHUNK).to_pylist() for column in columns)
        )


def make_batch_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as a UDF. `return_type` is a DDL type string."""

    def apply(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    _limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it in a pushed-down filter.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def make_row_udf(func: Callable[..., Any], return_type: str) -> Callable[..., Column]:
    """Wrap a function of one row's values as a UDF. Returned tuples become structs."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    return make_batch_udf(
        lambda *columns: pa.array(
            [func(*row) for row in _iter_tuples(columns)], arrow_type
        ),
        return_type,
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Stream each partition's Arrow batches through a generator."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through a generator."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        results = iter(
            func(row for batch in batches for row in _iter_tuples(batch.columns))
        )
        while chunk := list(islice(results, _ROWS_PER_CHUNK)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    return map_batches(df, process_partition, schema)


def map_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    func: Callable[[tuple, list[tuple]], Iterable[tuple]],
    schema: str,
    number: Column | None = None,
) -> DataFrame:
    """Call `func(key, rows)` for each group. The caller must bound the group size.

    Unlike `applyInPandas`, many groups share an Arrow batch, so millions of tiny ones are cheap.
    Groups are hash-partitioned by default. If `number` gives each group's index, they are assigned
    round-robin instead, so that few groups share a task.
    """
    num_keys = len(key_cols)

    def process_groups(sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(sorted_rows, lambda row: row[:num_keys]):
            yield from func(key, [row[num_keys:] for row in group])

    df = df.select(*key_cols, *value_cols)
    if number is None:
        partitioned = df.repartition(*key_cols)
    else:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        partitioned = df.repartitionById(
            num_partitions, F.pmod(number, F.lit(num_partitions)).cast("int")
        )
    return map_rows(partitioned.sortWithinPartitions(*key_cols), process_groups, schema)


def map_sparse_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    func: Callable[[tuple, list[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Like `map_groups`, but for inputs with few groups: empty partitions skip the Python worker."""
    num_keys = len(key_cols)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        group_rows = list(_iter_tuples(group.columns))
        results = func(group_rows[0][:num_keys], [row[num_keys:] for row in group_rows])
        records = [dict(zip(arrow_schema.names, row)) for row in results]
        return pa.Table.from_pylist(records, arrow_schema)

    _limit_arrow_batch_size(df.sparkSession)
    return (
        df.select(*key_cols, *value_cols)
        .groupBy(*key_cols)
        .applyInArrow(process_group, schema)
    )


def broadcast_model(
    spark: SparkSession, build: Callable[[Any], T], model_data: Any
) -> Callable[[], T]:
    """Broadcast `model_data` and return a loader that builds the model once per Python worker.

    Tasks on the same worker share the model instance, including its caches.
    """
    broadcast = spark.sparkContext.broadcast({"source": model_data})

    def get_model() -> T:
        cache = broadcast.value
        if "model" not in cache:
            cache["model"] = build(cache["source"])
        return cache["model"]

    return get_model
