"""Null-safe joins and per-key aggregations that treat null as a regular key value."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnLike


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def prune_by_range(df: DataFrame, keys_df: DataFrame, range_col: str) -> DataFrame:
    """Keep rows whose `range_col` (integer or timestamp) is at or near a value in `keys_df`.

    The values are bucketed into at most a few dozen ranges, narrowest near the latest, so Parquet
    predicate pushdown can skip the rest. `keys_df` is evaluated eagerly, so store or cache it.
    """
    is_timestamp = dict(keys_df.dtypes)[range_col] == "timestamp"
    values_df = keys_df.select(
        (F.unix_micros(range_col) if is_timestamp else F.col(range_col)).alias("place")
    )
    age = values_df.agg(F.max("place")).scalar().cast("double") - F.col("place")
    buckets = values_df.withColumn("band", F.floor(F.log2(age + 1))).groupBy("band")
    ranges_df = buckets.agg(F.min("place"), F.max("place"))

    def to_literal(value: int) -> Column:
        return F.timestamp_micros(F.lit(value)) if is_timestamp else F.lit(value)

    predicates = (
        F.col(range_col).between(to_literal(low), to_literal(high))
        for _, low, high in ranges_df.collect()
    )
    return df.filter(reduce(or_, predicates, F.lit(False)))


def lookup_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose keys occur in `keys_df`, applying `prune_by_range` to the first key."""
    return null_safe_join(
        prune_by_range(df, keys_df, keys[0]), keys_df.select(*keys), keys, "left_semi"
    )


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each key's maximum row by `order_by` (nulls sort lowest), plus any `aggregates`.

    Partial aggregation leaves one row per key and task before the shuffle. Supports streaming.
    """
    value_cols = [name for name in df.columns if name not in keys]
    max_row = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_winner")
    aggregated_df = df.groupBy(*keys).agg(max_row, *aggregates)
    return aggregated_df.select(
        *keys, "_winner.*", *aggregated_df.columns[len(keys) + 1 :]
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return each key's first `n` rows by `order_by`, numbered from 1 in `rank_col`.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000 by default), each task
    applies the limit before the shuffle, which reduces skew from hot keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
