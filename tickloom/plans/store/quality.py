"""Data quality checks for invalid, anomalous, late or missing ticks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.numbers import finite_or_null, is_positive
from tickloom.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    floor_time,
    seconds_between,
)
from tickloom.operators.asof import asof_join_ticks
from tickloom.operators.indicators import DEFAULT_WINDOW_LENGTHS
from tickloom.operators.lateness import is_late, with_event_time_lag
from tickloom.operators.medians import compute_exact_medians
from tickloom.operators.silences import find_time_gaps
from tickloom.operators.ticks import filter_identified, filter_priced
from tickloom.schemas import EVENT_ORDER, TICK_NUMERIC_FIELDS, TICKS, TRADE_FIELDS
from tickloom.sources.recordings import read_recording, recording_path
from tickloom.sources.scratch import materialise, scratch_path
from tickloom.sources.tables import Table, read_table

OK = "ok"
LATENESS_CHOICES = (0, 5, 30, 120, 600)


def quality_status() -> Column:
    """Return the first row-level check that a tick fails, or `ok`."""
    symbol = F.col("symbol")
    no_timestamp = F.isnull("timestamp")
    last = F.col("last")
    return (
        F.when(
            symbol.isNull() & no_timestamp & F.coalesce(*TICK_NUMERIC_FIELDS).isNull(),
            "unparsed",
        )
        .when(symbol.isNull() | (symbol == ""), "no_symbol")
        .when(no_timestamp, "no_timestamp")
        .when(last.isNull() | ~is_positive(last), "bad_price")
        .when(finite_or_null("bid") > finite_or_null("ask"), "crossed_quote")
        .when(
            (last < finite_or_null("low")) | (last > finite_or_null("high")),
            "out_of_range",
        )
        .otherwise(OK)
    )


def quarantine_ticks(
    spark: SparkSession, ticks: str, clean: str, quarantine: str
) -> DataFrame:
    """Split the table at the `ticks` path into a clean table and a quarantine table.

    Quarantined ticks keep all their columns, plus `verdict`, so they can be fixed and reprocessed.
    Returns the union of both tables.
    """
    validated = read_table(spark, ticks, TICKS).withColumn("verdict", quality_status())
    is_valid = F.col("verdict") == OK
    valid_ticks = Table(spark, clean).replace(
        validated.filter(is_valid).drop("verdict")
    )
    quarantined_ticks = Table(spark, quarantine).replace(validated.filter(~is_valid))
    return valid_ticks.withColumn("verdict", F.lit(OK)).unionByName(quarantined_ticks)


def validate_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored tick's validation result: `ok` or the reason it was quarantined."""
    validated = quarantine_ticks(
        spark,
        recording_path(data_dir, "ticks"),
        scratch_path(spark, "clean"),
        scratch_path(spark, "quarantine"),
    )
    return validated.select("seq", "symbol", "verdict")


def find_spikes(
    ticks: DataFrame,
    mad_multiplier: float = 10,
    price_fraction: float = 0.05,
    min_ticks: int = 5,
) -> DataFrame:
    """Find outliers from each symbol's hourly median price that would distort an average.

    An outlier deviates by more than `mad_multiplier` times `mad`, the hour's median absolute
    deviation, and also by more than `price_fraction` of the median, so that a flat hour doesn't
    flag every move. Both medians are exact.
    """
    keys = ["hour_start", "symbol"]
    ticks = filter_priced(ticks).withColumn("hour_start", floor_time("timestamp", HOUR))
    prices = materialise(ticks.groupBy(*keys, "last").agg(F.count("*").alias("copies")))

    medians = compute_exact_medians(prices, keys, ["last"], "median_last")
    medians = medians.filter(F.col("size") >= min_ticks).drop("size").hint("merge")
    deviation = F.abs(F.col("last") - F.col("median_last"))
    prices = materialise(prices.join(medians, keys).withColumn("distance", deviation))

    hourly_mads = compute_exact_medians(prices, keys, ["distance", "last"], "mad").hint(
        "merge"
    )
    spikes = prices.join(hourly_mads, keys).filter(
        (deviation > mad_multiplier * F.col("mad"))
        & (deviation > price_fraction * F.abs("median_last"))
    )
    return ticks.join(materialise(spikes), [*keys, "last"]).select(
        "seq", "symbol", "timestamp", "last", "median_last", "mad"
    )


def price_spike_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices over ten median absolute deviations and over 5% from their hourly median."""
    return find_spikes(read_recording(spark, data_dir, "ticks"))


def audit_lateness(
    ticks: DataFrame, limits: Sequence[int] = LATENESS_CHOICES
) -> DataFrame:
    """Count the ticks a live stream would drop, per symbol and lateness limit in seconds.

    This shows the trade-off: a longer limit drops fewer ticks but delays every result by as much.
    """
    drop_counts = (
        F.struct(
            F.lit(limit).alias("limit_seconds"),
            F.count_if(is_late(limit)).alias("dropped"),
        )
        for limit in limits
    )
    return (
        with_event_time_lag(filter_identified(ticks).select("symbol", *EVENT_ORDER))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("tick_count"),
            (F.max("lag_us") / MICROS_PER_SECOND).alias("max_lag_seconds"),
            F.array(*drop_counts).alias("outcomes"),
        )
        .select("*", F.inline("outcomes"))
        .select("symbol", "limit_seconds", "tick_count", "dropped", "max_lag_seconds")
    )


def late_tick_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ticks per symbol that each candidate lateness limit would drop."""
    return audit_lateness(read_recording(spark, data_dir, "ticks"))


def find_gaps(
    ticks: DataFrame, seconds: int = DEFAULT_WINDOW_LENGTHS.longest
) -> DataFrame:
    """Find gaps longer than `seconds` between a symbol's consecutive priced ticks.

    After such a gap, the moving averages are based on a single price.
    """
    return find_time_gaps(
        filter_priced(ticks).select(*TRADE_FIELDS), "symbol", seconds
    ).select(
        "symbol",
        F.col("before.timestamp").alias("gap_start"),
        F.col("after.timestamp").alias("gap_end"),
        F.col("seconds").alias("gap_seconds"),
        F.col("before.last").alias("last_before"),
        F.col("after.last").alias("last_after"),
    )


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's gaps that exceed the longest indicator window, with adjacent prices."""
    return find_gaps(read_recording(spark, data_dir, "ticks"))


def reconcile_prices(
    snapshots: DataFrame,
    ticks: DataFrame,
    max_age_seconds: int = DEFAULT_WINDOW_LENGTHS.longest,
) -> DataFrame:
    """As-of join priced snapshots to ticks to detect price drift in a service.

    The tick columns are null if the matched tick is older than `max_age_seconds`.
    """
    joined = asof_join_ticks(
        filter_priced(snapshots).select(*TRADE_FIELDS),
        filter_priced(ticks),
        "timestamp",
    )
    age = seconds_between("tick.timestamp", "timestamp")
    return joined.withColumn(
        "tick", F.when(age <= max_age_seconds, F.col("tick"))
    ).select(
        "seq",
        "symbol",
        F.col("tick.seq").alias("tick_seq"),
        F.col("tick.last").alias("tick_last"),
        age.alias("age_seconds"),
        (F.col("last") - F.col("tick.last")).alias("difference"),
    )


def snapshot_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each snapshot's price with the latest tick as of its time, ignoring stale ticks."""
    return reconcile_prices(
        read_recording(spark, data_dir, "snapshots"),
        read_recording(spark, data_dir, "ticks"),
    )
