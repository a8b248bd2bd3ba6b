"""Salted joins that mitigate data skew caused by hot keys."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.session import Setting

# A key is hot if its row count exceeds both this threshold and 1 / `_PARTS` of all rows.
HOT_KEY_ROWS = Setting("spark.tickloom.hotKeyRows", 4096)
_PARTS = 100_000
_SALT_COLUMN = "_salt"


def salted_join(
    df: DataFrame,
    summary_df: DataFrame,
    join_keys: list[str],
    size: str,
    salt_columns: list[str],
    how: str = "inner",
) -> DataFrame:
    """Join `df` to `summary_df`, salting hot keys. Supports inner, left and semi joins.

    `summary_df` must be materialized and have one row per key. Its `size` column holds the key's
    approximate row count, which must be at least 1. Rows with a hot key are split into buckets by
    hashing `salt_columns`, and the summary row is replicated for each bucket. Fewer than `_PARTS`
    keys can be hot, which bounds the broadcast size.
    """
    total_rows, max_key_rows = (
        value or 0 for value in summary_df.agg(F.sum(size), F.max(size)).head()
    )
    rows_per_bucket = max(
        HOT_KEY_ROWS.get(df.sparkSession), math.ceil(total_rows / _PARTS)
    )
    if max_key_rows <= rows_per_bucket:
        return df.join(summary_df, join_keys, how)

    num_buckets = F.ceil(F.col(size) / rows_per_bucket)
    hot_keys_df = summary_df.filter(num_buckets > 1).select(
        *join_keys, num_buckets.alias("_parts")
    )
    salted_df = df.join(F.broadcast(hot_keys_df), join_keys, "left").withColumn(
        _SALT_COLUMN, F.pmod(F.xxhash64(*salt_columns), F.coalesce("_parts", F.lit(1)))
    )
    replicated_df = summary_df.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, _SALT_COLUMN], how).drop(
        "_parts", _SALT_COLUMN
    )
