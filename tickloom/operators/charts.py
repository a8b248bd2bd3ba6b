"""Dashboard chart data: recent history plotted as four series on a shared axis.

There is one chart per value of `key`. Partitioning windows by `key` alone is safe here because
the history length is bounded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.keyed import top_n_per_key

HISTORY_LENGTH = 120
CHART_SERIES = ("last", "ma5", "ma10", "ma30")
_MIN_LINE_POINTS = 2


def get_trailing_history(
    snapshots: DataFrame,
    length: int = HISTORY_LENGTH,
    order: str = "seq",
    key: str = "symbol",
) -> DataFrame:
    """Return each chart's latest `length` snapshots, with 0-based `position` and count `kept`."""
    recent = top_n_per_key(snapshots, [key], [F.desc(order)], length, "_recency")
    return (
        recent.withColumn("kept", F.max("_recency").over(Window.partitionBy(key)))
        .withColumn("position", F.col("kept") - F.col("_recency"))
        .drop("_recency")
    )


def _unpivot_series(**templates: str) -> Column:
    """Unpivot to one row per series, using source column name templates such as `{}_points`."""
    return F.inline(
        F.array(
            *(
                F.struct(
                    F.lit(series).alias("series"),
                    *(
                        F.col(template.format(series)).alias(name)
                        for name, template in templates.items()
                    ),
                )
                for series in CHART_SERIES
            )
        )
    )


def _extent_aggregates() -> dict[str, Column]:
    """Return aggregates for a chart's `lowest` and `highest` value and per-series point counts."""
    return {
        "lowest": F.min(F.least(*CHART_SERIES)),
        "highest": F.max(F.greatest(*CHART_SERIES)),
        **{f"{series}_points": F.count(series) for series in CHART_SERIES},
    }


def compute_axes(history: DataFrame, key: str = "symbol") -> DataFrame:
    """Return the `points` count, `drawn` flag and shared axis range for each chart and series."""
    extents = history.groupBy(key).agg(
        *(aggregate.alias(name) for name, aggregate in _extent_aggregates().items())
    )
    has_range = (
        sum(F.col(f"{series}_points") for series in CHART_SERIES) >= _MIN_LINE_POINTS
    )
    return extents.select("*", _unpivot_series(points="{}_points")).select(
        key,
        "series",
        "points",
        (F.col("points") >= _MIN_LINE_POINTS).alias("drawn"),
        F.when(has_range, F.col("lowest")).alias("axis_min"),
        F.when(has_range, F.col("highest")).alias("axis_max"),
    )


def normalise_points(history: DataFrame, key: str = "symbol") -> DataFrame:
    """Return the points of each drawn series, with `x` and `y` scaled to 0..1. Nulls leave gaps."""
    chart_window = Window.partitionBy(key)
    scaled_value = F.try_divide(
        F.col("value") - F.col("lowest"), F.col("highest") - F.col("lowest")
    )
    return (
        history.withColumns(
            {
                name: aggregate.over(chart_window)
                for name, aggregate in _extent_aggregates().items()
            }
        )
        .select("*", _unpivot_series(value="{}", points="{}_points"))
        .filter(F.col("value").isNotNull() & (F.col("points") >= _MIN_LINE_POINTS))
        .select(
            key,
            "series",
            "position",
            "value",
            (F.col("position") / F.greatest(F.col("kept") - 1, F.lit(1))).alias("x"),
            F.coalesce(scaled_value, F.lit(0.0)).alias("y"),
        )
    )
