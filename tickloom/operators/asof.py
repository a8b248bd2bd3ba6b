"""As-of join to the latest tick at or before a given time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.series import latest, with_running_aggregates


def asof_join_ticks(probes: DataFrame, ticks: DataFrame, time_col: str) -> DataFrame:
    """Add `tick` (`timestamp`, `seq`, `last`), the symbol's latest tick at or before `time_col`.

    It is null if there is no such tick. `probes` must have non-null `symbol`, `seq` and `time_col`
    columns. Probes and ticks are unioned into one timeline, which avoids a pairwise range join.
    """
    timeline = ticks.select(
        "symbol",
        F.col("timestamp").alias(time_col),
        F.lit(0).alias("_is_probe"),
        "seq",
        F.col("last").alias("_price"),
    ).unionByName(probes.withColumn("_is_probe", F.lit(1)), allowMissingColumns=True)
    tick = F.struct(
        F.col(time_col).alias("timestamp"), "seq", F.col("_price").alias("last")
    )
    forward_filled = with_running_aggregates(
        timeline,
        ["symbol"],
        [time_col, "_is_probe", "seq"],
        tick=latest(F.when(F.col("_is_probe") == 0, tick)),
    )
    return forward_filled.filter("_is_probe = 1").select(*probes.columns, "tick")
