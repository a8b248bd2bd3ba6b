"""Tests that salted joins match unsalted joins and distribute hot keys across partitions."""

from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_tuples
from tickloom.llm import hot_keys
from tickloom.llm.hot_keys import HOT_KEY_ROWS, salted_join
from tickloom.session import session_options

UNOPTIMISED_JOIN_CONF = {
    HOT_KEY_ROWS.key: "50",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def rows(spark):
    """Yield a skewed DataFrame in which half the rows have key 0 and a few have a null key."""
    with session_options(spark, UNOPTIMISED_JOIN_CONF):
        yield spark.range(8_000).selectExpr(
            "id", "IF(id % 2 = 0, 0, nullif(id % 500, 1)) AS key"
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_reduces_skew_and_matches_unsalted_join(rows, how):
    key_counts_df = rows.filter("key IS DISTINCT FROM 3").groupBy("key").count()
    unsalted_df = rows.join(key_counts_df, "key", how)
    salted_df = salted_join(rows, key_counts_df, ["key"], "count", ["id"], how)
    assert salted_df.columns == unsalted_df.columns
    assert Counter(collect_tuples(salted_df)) == Counter(collect_tuples(unsalted_df))
    assert (
        max(Counter(collect_tuples(salted_df.select(F.spark_partition_id()))).values())
        < 2_000
    )


def test_number_of_broadcast_hot_keys_is_bounded(spark):
    key_counts_df = spark.range(1, 41).selectExpr(
        "id AS key", "shiftleft(1L, int(id)) AS size"
    )
    with patch.object(hot_keys, "_PARTS", 10):
        with patch.object(hot_keys.F, "broadcast", wraps=F.broadcast) as broadcast_spy:
            salted_join(
                key_counts_df.select("key"), key_counts_df, ["key"], "size", ["key"]
            )
    assert sorted(collect_tuples(broadcast_spy.call_args.args[0], "key")) == [
        (38,),
        (39,),
        (40,),
    ]
