"""Exact medians for groups too large to fit in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.series import running_sum, with_running_aggregates, series_sum


def compute_exact_medians(
    value_counts: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Compute each group's median of the first `order_by` column as `output_col`.

    `copies` holds each row's frequency, and any remaining `order_by` columns break ties. For an
    even-sized group, the two middle values are averaged. `size` is the group's total count.
    """
    ranked_df = with_running_aggregates(
        value_counts,
        keys,
        order_by,
        through=running_sum("copies"),
        size=series_sum("copies"),
    )
    cumulative_count = F.col("through")
    size = F.col("size")
    middle_df = ranked_df.filter(
        (2 * cumulative_count >= size)
        & (2 * (cumulative_count - F.col("copies")) <= size)
    )
    median = F.min(order_by[0]) / 2 + F.max(order_by[0]) / 2
    return middle_df.groupBy(*keys, "size").agg(median.alias(output_col))
