"""Gap detection for time series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import floor_time, seconds_between
from tickloom.operators.series import previous, with_running_aggregates
from tickloom.schemas import EVENT_ORDER
from tickloom.sources.scratch import materialise


def find_time_gaps(rows: DataFrame, key: str, threshold_seconds: int) -> DataFrame:
    """Find gaps longer than `threshold_seconds` between consecutive rows of each key.

    The result has the rows `before` and `after` each gap, and its duration in `seconds`. Input
    rows need a non-null `timestamp` and `seq`. No such gap fits inside a time bucket as wide as
    the threshold, so only the first and last row of each bucket are shuffled.
    """
    row_struct = F.struct(*EVENT_ORDER, *rows.drop(key, *EVENT_ORDER).columns)
    buckets = rows.groupBy(
        floor_time("timestamp", threshold_seconds).alias("slot"), key
    ).agg(F.min(row_struct).alias("after"), F.max(row_struct).alias("final"))
    gap_seconds = seconds_between("before.timestamp", "after.timestamp")
    return (
        with_running_aggregates(
            materialise(buckets), [key], ["slot"], before=previous("final")
        )
        .filter(gap_seconds > threshold_seconds)
        .select(key, "before", "after", gap_seconds.alias("seconds"))
    )
