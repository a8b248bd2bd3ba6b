"""Jobs that export, backfill and compact the stored ticks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tickloom.functions.times import parse_iso_timestamp
from tickloom.operators.parsing import with_tick_fields
from tickloom.operators.ticks import filter_priced
from tickloom.schemas import (
    EVENT_ORDER,
    NUMBERED_TICK,
    TICK_LINES,
    TICK_NUMERIC_FIELDS,
    TICKS,
    select_fields,
)
from tickloom.sources.lines import serialise_tick
from tickloom.sources.recordings import recording_path
from tickloom.sources.scratch import scratch_path
from tickloom.sources.tables import EPOCH_COL, EpochLog, Table, read_table
from tickloom.sources.tick_store import (
    TICK_DATE_COL,
    get_manifest_table,
    store_ticks,
    with_tick_date,
)

_TICK_DEDUP_KEY = ["timestamp", "symbol", "last"]


def export_ticks(spark: SparkSession, ticks: str, output: str) -> DataFrame:
    """Overwrite `output` with a lossless JSON Lines export of the table at the `ticks` path.

    The line parser can replay the export. Returns the rows read back from the exported files.
    """
    lines = read_table(spark, ticks, NUMBERED_TICK).select(
        serialise_tick().alias("value")
    )
    export = Table(spark, output, file_format="text")
    export.replace(lines)

    raw_schema = select_fields(
        NUMBERED_TICK, "seq", "symbol", *TICK_NUMERIC_FIELDS
    ).add("timestamp", StringType())
    return (
        spark.read.json(export.current_path(), raw_schema)
        .withColumnRenamed("timestamp", "timestamp_text")
        .withColumn("timestamp", parse_iso_timestamp("timestamp_text"))
        .select(*NUMBERED_TICK.names, "timestamp_text")
    )


def export_tick_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all stored ticks losslessly in the relay's line format and read them back."""
    return export_ticks(
        spark, recording_path(data_dir, "ticks"), scratch_path(spark, "export")
    )


def merge_lines(spark: SparkSession, ticks: str, lines: str, output: str) -> DataFrame:
    """Insert missing recorded lines into a merged table, deduplicating on symbol, time and price.

    This backfills gaps that an outage left in the stored ticks. The first merge initialises the
    table from the stored ticks. Later merges append only new rows, and each commits atomically.
    """
    table = EpochLog(spark, output)
    table_exists = table.exists()
    stored = read_table(spark, ticks, NUMBERED_TICK).select(
        F.lit("stored").alias("origin"), "*"
    )
    existing_keys = (
        filter_priced(table.read() if table_exists else stored)
        .select(*_TICK_DEDUP_KEY)
        .distinct()
    )
    new_ticks = (
        filter_priced(with_tick_fields(read_table(spark, lines, TICK_LINES), "value"))
        .groupBy(*_TICK_DEDUP_KEY)
        .agg(F.min_by(F.struct(*NUMBERED_TICK.names), "seq").alias("tick"))
        .join(existing_keys, _TICK_DEDUP_KEY, "left_anti")
        .select(F.lit("line").alias("origin"), "tick.*")
    )
    table.append(new_ticks if table_exists else stored.unionByName(new_ticks))
    return table.read().drop(EPOCH_COL)


def merge_tick_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stored ticks with those found only in the relay's recording."""
    merged = merge_lines(
        spark,
        recording_path(data_dir, "ticks"),
        recording_path(data_dir, "tick_lines"),
        scratch_path(spark, "ticks"),
    )
    return merged.select("origin", "seq", "symbol", "timestamp", "last")


def compact_ticks(spark: SparkSession, ticks: str, output: str) -> DataFrame:
    """Overwrite a tick store from the `ticks` path, partitioned by date and sorted by symbol.

    Reads filtered by date or symbol can then skip most files. Range partitioning balances file
    sizes, so a high-volume date or symbol spans many files. Null timestamps get a null date.
    """
    sort_cols = [TICK_DATE_COL, "symbol", *EVENT_ORDER]
    df = with_tick_date(read_table(spark, ticks, TICKS))
    return store_ticks(
        df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols), output
    )


def compact_tick_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the tick store and return its manifest, built from the written files."""
    store_path = scratch_path(spark, "store")
    compact_ticks(spark, recording_path(data_dir, "ticks"), store_path)
    return get_manifest_table(spark, store_path).read()
