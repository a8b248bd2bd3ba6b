"""Dashboard sessions reconstructed from poll logs. Duplicate log entries are counted once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.labels import FAILED, INVALID, LIVE
from tickloom.functions.numbers import is_up_move, percent_of
from tickloom.functions.times import HOUR, floor_time, seconds_between
from tickloom.operators.charts import (
    CHART_SERIES,
    normalise_points,
    get_trailing_history,
)
from tickloom.operators.parsing import is_json
from tickloom.operators.polls import is_successful_poll, with_snapshot_fields
from tickloom.operators.series import (
    before,
    latest,
    previous,
    running_count,
    with_running_aggregates,
)
from tickloom.schemas import ARRIVAL_ORDER, SNAPSHOT_NUMERIC_FIELDS
from tickloom.sources.recordings import read_recording
from tickloom.sources.scratch import materialise


def parse_live_snapshots(polls: DataFrame, *fields: str) -> DataFrame:
    """Parse `fields` from poll responses, keeping only polls with a valid `last` price."""
    return (
        with_snapshot_fields(polls, *fields)
        .filter(F.isnotnull("last"))
        .select("seq", "session_id", "symbol", *fields)
        .dropDuplicates(["seq"])
    )


def parse_poll_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a typed snapshot for every poll response with a valid price."""
    return parse_live_snapshots(
        read_recording(spark, data_dir, "polls"), "timestamp", *SNAPSHOT_NUMERIC_FIELDS
    )


def rebuild_session_charts(polls: DataFrame) -> DataFrame:
    """Reconstruct the final chart displayed in each session.

    A dashboard adds a point for every valid poll, even if it repeats the previous snapshot, so its
    chart covers less time than the symbol's own history and shows flat segments.
    """
    history = get_trailing_history(
        parse_live_snapshots(polls, *CHART_SERIES), key="session_id"
    )
    return normalise_points(history, key="session_id")


def session_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four chart series for each dashboard session's latest 120 valid polls."""
    return rebuild_session_charts(read_recording(spark, data_dir, "polls"))


def replay_sessions(polls: DataFrame) -> DataFrame:
    """Reconstruct the dashboard state after every poll, to show what a user saw and when.

    Only a `LIVE` poll changes the update count and the displayed price. For other polls, `health`
    gives the failure reason: a missing or non-JSON response, an HTTP status, or no valid price.
    """
    status = F.col("http_status")
    is_live = F.isnotnull("last")
    health = (
        F.when(is_live, LIVE)
        .when(status.isNull(), FAILED)
        .when(~is_successful_poll(), F.concat(F.lit("HTTP "), status.cast("string")))
        .when(is_json("body", non_finite=False), INVALID)
        .otherwise(FAILED)
    )
    polls = materialise(
        with_snapshot_fields(polls, "last")
        .select("seq", "session_id", health.alias("health"), "last")
        .distinct()
    )
    polls = with_running_aggregates(
        polls,
        ["session_id"],
        ARRIVAL_ORDER,
        updates=running_count(is_live),
        previous=before(latest("last")),
    )
    change = F.col("last") - F.col("previous")
    return polls.select(
        "seq",
        "session_id",
        "health",
        "updates",
        F.coalesce("last", "previous").alias("shown_last"),
        change.alias("change"),
        percent_of(change, "previous").alias("change_pct"),
        F.when(is_live, is_up_move(change)).alias("up"),
    )


def dashboard_poll_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard health, update count, displayed price and price change after each poll."""
    return replay_sessions(read_recording(spark, data_dir, "polls"))


def find_outages(polls: DataFrame) -> DataFrame:
    """Find each session's runs of polls without a 2xx status. `recovered_at` is null if ongoing."""
    polls = materialise(
        polls.select("seq", "session_id", "polled_at", "http_status").distinct()
    )
    # Gaps and islands: an outage and the poll that ends it share the same count of prior successes.
    polls = with_running_aggregates(
        polls,
        ["session_id"],
        ARRIVAL_ORDER,
        spell=before(running_count(is_successful_poll())),
    )
    return (
        polls.groupBy("session_id", F.zeroifnull("spell").alias("spell"))
        .agg(
            F.min("seq").alias("first_seq"),
            F.min_by("polled_at", "seq").alias("started_at"),
            F.min_by("http_status", "seq").alias("first_status"),
            F.count_if(~is_successful_poll()).alias("failed_polls"),
            F.max(F.when(is_successful_poll(), F.col("polled_at"))).alias(
                "recovered_at"
            ),
        )
        .filter(F.col("failed_polls") > 0)
        .drop("spell")
    )


def poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each period in which a dashboard got no successful response, and its recovery time."""
    return find_outages(read_recording(spark, data_dir, "polls"))


def measure_freshness(polls: DataFrame) -> DataFrame:
    """Aggregate the age of the snapshots returned by successful polls, by symbol and hour.

    A poll is a repeat if its snapshot timestamp matches that of the session's previous poll. Many
    repeats mean that dashboards poll faster than the service updates.
    """
    polls = materialise(
        with_snapshot_fields(polls, "timestamp")
        .filter(F.isnotnull("timestamp"))
        .select("seq", "session_id", "symbol", "polled_at", "timestamp")
        .distinct()
    )
    polls = with_running_aggregates(
        polls, ["session_id"], ARRIVAL_ORDER, shown=previous("timestamp")
    )
    age_seconds = seconds_between("timestamp", "polled_at")
    return polls.groupBy(
        "symbol", floor_time("polled_at", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("poll_count"),
        F.count_if(F.col("timestamp") == F.col("shown")).alias("repeats"),
        F.count_distinct("session_id").alias("sessions"),
        F.avg(age_seconds).alias("mean_age_seconds"),
        F.max(age_seconds).alias("max_age_seconds"),
    )


def poll_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dashboard data freshness and repeated snapshot counts by symbol and hour."""
    return measure_freshness(read_recording(spark, data_dir, "polls"))
