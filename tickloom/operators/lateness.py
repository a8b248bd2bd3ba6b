"""Late tick detection, based on the maximum event time seen so far for each symbol."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import MICROS_PER_SECOND, micros_between
from tickloom.operators.series import (
    RunningAggregate,
    running_max,
    with_running_aggregates,
)
from tickloom.operators.ticks import filter_identified
from tickloom.schemas import ARRIVAL_ORDER

LATENESS_SECONDS = 120


def with_event_time_lag(
    ticks: DataFrame,
    arrival_order: Sequence[str] = ARRIVAL_ORDER,
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add `lag_us` to timestamped ticks: the lag behind the symbol's maximum event time so far.

    Any extra running `aggregates` are computed in the same pass.
    """
    ticks = with_running_aggregates(
        ticks, ["symbol"], arrival_order, _seen=running_max("timestamp"), **aggregates
    )
    return ticks.withColumn("lag_us", micros_between("timestamp", "_seen")).drop(
        "_seen"
    )


def is_late(threshold_seconds: int = LATENESS_SECONDS) -> Column:
    """Check whether `lag_us` exceeds the threshold. A tick exactly at the threshold is on time."""
    return F.col("lag_us") > threshold_seconds * MICROS_PER_SECOND


def flag_late(ticks: DataFrame, threshold_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Return the identified ticks, flagging as `late` those a streaming job would have dropped."""
    return (
        with_event_time_lag(filter_identified(ticks))
        .withColumn("late", is_late(threshold_seconds))
        .drop("lag_us")
    )
