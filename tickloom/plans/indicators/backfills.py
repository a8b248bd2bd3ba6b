"""Jobs that backfill indicator tables from recorded history."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import utc_date
from tickloom.operators.indicators import (
    DEFAULT_WINDOW_LENGTHS,
    WindowLengths,
    get_latest_prices,
    with_indicators,
)
from tickloom.operators.keyed import null_safe_join
from tickloom.operators.parsing import with_tick_fields
from tickloom.schemas import INDICATOR_FIELDS, NUMBERED_TICK, TICK_LINES
from tickloom.sources.recordings import read_recording, recording_path
from tickloom.sources.scratch import materialise, scratch_path
from tickloom.sources.tables import PartitionedTable, Table, read_table, read_base_table
from tickloom.sources.tick_store import TICK_DATE_COL, get_manifest_table


def backfill_lines(
    spark: SparkSession,
    lines: str,
    output: str,
    lengths: WindowLengths = DEFAULT_WINDOW_LENGTHS,
) -> DataFrame:
    """Overwrite an indicator table with indicators computed from the JSON lines stored at `lines`.

    Lines that are malformed or have no parseable timestamp are skipped.
    """
    parsed = with_tick_fields(read_table(spark, lines, TICK_LINES), "value")
    ticks = materialise(parsed.select(*NUMBERED_TICK.names))
    return Table(spark, output).replace(with_indicators(ticks, lengths))


def line_indicator_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill indicators for every parseable, timestamped tick line in the relay's recording."""
    return backfill_lines(
        spark, recording_path(data_dir, "tick_lines"), scratch_path(spark, "indicators")
    )


def compute_day_indicators(
    spark: SparkSession,
    ticks: str,
    day: date,
    lengths: WindowLengths = DEFAULT_WINDOW_LENGTHS,
) -> DataFrame:
    """Compute the indicators for one UTC date, matching the result of a full recomputation.

    The only history needed is the longest lookback window before midnight and each symbol's last
    tick before that window. In a date-partitioned store, other partitions are pruned.
    """
    midnight = datetime.combine(day, time(), UTC)
    start = midnight - timedelta(seconds=lengths.longest)
    end = midnight + timedelta(days=1)
    history = read_base_table(spark, ticks, NUMBERED_TICK)
    ticks_in_range = _filter_time_range(history, start, end).select(
        *NUMBERED_TICK.names
    )
    prior_ticks = _get_prior_ticks(
        history, get_manifest_table(spark, ticks), ticks_in_range, start
    )
    input_ticks = ticks_in_range.unionByName(prior_ticks, allowMissingColumns=True)
    return _filter_time_range(with_indicators(input_ticks, lengths), midnight, end)


def backfill_day(
    spark: SparkSession,
    ticks: str,
    output: str,
    day: date,
    lengths: WindowLengths = DEFAULT_WINDOW_LENGTHS,
) -> DataFrame:
    """Overwrite one UTC date partition of an indicator table, matching a full recomputation."""
    indicators = compute_day_indicators(spark, ticks, day, lengths)
    return PartitionedTable(spark, output, TICK_DATE_COL).replace(day, indicators)


def _filter_time_range(ticks: DataFrame, start: datetime, end: datetime) -> DataFrame:
    if TICK_DATE_COL in ticks.columns:
        last_day = (end - timedelta.resolution).date()
        ticks = ticks.filter(F.col(TICK_DATE_COL).between(start.date(), last_day))
    return ticks.filter((F.col("timestamp") >= start) & (F.col("timestamp") < end))


def _get_prior_ticks(
    history: DataFrame, manifest: Table, ticks: DataFrame, start: datetime
) -> DataFrame:
    """Return the latest tick before `start`, regardless of age, for each symbol in `ticks`.

    The manifest is used to prune date partitions. Without one, all earlier history is scanned.
    """
    symbols = materialise(ticks.select("symbol").distinct())
    prior_ticks = history.filter(F.col("timestamp") < start)
    if manifest.exists():
        # Always read the partition containing `start` as well as the latest earlier one, since a
        # symbol's ticks on that date may fall after `start`.
        prior_entries = manifest.read().filter(F.col(TICK_DATE_COL) < start.date())
        last_dates = (
            null_safe_join(prior_entries, symbols, ["symbol"])
            .groupBy("symbol")
            .agg(F.max(TICK_DATE_COL))
        )
        dates = [day for (day,) in last_dates.drop("symbol").distinct().collect()]
        prior_ticks = prior_ticks.filter(
            F.col(TICK_DATE_COL).isin(start.date(), *dates)
        )
    return materialise(
        get_latest_prices(null_safe_join(prior_ticks, symbols, ["symbol"], "left_semi"))
    )


def backfill_indicator_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill indicators for ticks whose event time falls on the latest UTC arrival date."""
    latest_date = (
        read_recording(spark, data_dir, "ticks")
        .agg(utc_date(F.max("received_at")))
        .first()[0]
    )
    stored = backfill_day(
        spark,
        recording_path(data_dir, "ticks"),
        scratch_path(spark, "indicators"),
        latest_date or datetime.now(UTC).date(),
    )
    return stored.select("seq", "symbol", "timestamp", "last", *INDICATOR_FIELDS)
