"""Tick storage partitioned by event date, with a manifest of partition statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import utc_date
from tickloom.sources.tables import Table, get_metadata_path

TICK_DATE_COL = "tick_date"


def with_tick_date(ticks: DataFrame) -> DataFrame:
    """Add `TICK_DATE_COL`, which is null for ticks without a timestamp."""
    return ticks.withColumn(TICK_DATE_COL, utc_date("timestamp"))


def get_manifest_table(spark: SparkSession, store_path: str) -> Table:
    """Return the table of counts and ranges per date and symbol. Only `store_ticks` writes it."""
    return Table(spark, get_metadata_path(spark, store_path, "_manifest"))


def store_ticks(ticks: DataFrame, output: str) -> DataFrame:
    """Replace a store with `ticks`, which must have `TICK_DATE_COL`, and return the stored copy."""
    stored_df = Table(ticks.sparkSession, output).replace(
        ticks, partition_by=[TICK_DATE_COL]
    )
    manifest = stored_df.groupBy(TICK_DATE_COL, "symbol").agg(
        F.count("*").alias("tick_count"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.min("seq").alias("min_seq"),
        F.max("seq").alias("max_seq"),
    )
    get_manifest_table(ticks.sparkSession, output).replace(manifest)
    return stored_df
