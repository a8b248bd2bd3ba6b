"""Check that physical plans have the properties needed to scale to large inputs."""

import re
from unittest.mock import patch

import pytest

from tests.compare import assert_rows_equal, collect_tuples
from tests.samples import make_subscription, make_tick, write
from tickloom import queries
from tickloom.operators import series, slices
from tickloom.operators.feed import filter_subscribed
from tickloom.operators.indicators import (
    SECOND_COL,
    summarise_per_second,
    with_indicators,
)
from tickloom.plans.store.quality import find_spikes
from tickloom.schemas import SUBSCRIPTIONS
from tickloom.session import SLICE_ROWS, session_options

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    """Return a function that captures a query's physical plan with slicing forced."""

    def capture_plan(query) -> str:
        options = {SLICE_ROWS.key: "50", "spark.sql.maxMetadataStringLength": "1000"}
        with session_options(spark, options):
            query(spark, odd_dir).explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "query",
    [
        queries.tick_indicators,
        queries.tick_ema,
        queries.rolling_day_range,
        queries.chart_downsample,
        queries.late_tick_audit,
        queries.snapshot_price_check,
        queries.smoothed_bar_rsi,
        queries.dashboard_poll_replay,
    ],
)
def test_windows_are_sliced_and_execution_stays_in_jvm(plan_of, query):
    plan = plan_of(query)
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all(re.search("_slice|_block", window) for window in windows)
    assert not re.search(
        "Python|Pandas|Arrow|SinglePartition|Cartesian|NestedLoop", plan
    )


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of(queries.ohlc_bars)
    assert (
        "ReadSchema: struct<seq:bigint,symbol:string,last:double,timestamp:timestamp>"
        in plan
    )
    assert re.search(
        r"PushedFilters: .*IsNotNull\(symbol\).*LessThan\(last,Infinity\)", plan
    )


def test_history_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .*120, Partial", plan_of(queries.chart_points))


def test_poll_body_is_parsed_once(plan_of):
    assert plan_of(queries.parse_poll_snapshots).count("from_json") == 1


def test_small_subscription_file_with_large_arrays_is_not_broadcast(
    spark, tmp_path, capsys
):
    subscriptions_path = write(
        tmp_path / "s.parquet",
        [make_subscription(1, 1, ["A"] * 500_000)],
        SUBSCRIPTIONS,
    )
    ticks = spark.range(10**9).selectExpr("id AS connection_id", "string(id) AS symbol")
    filter_subscribed(ticks, spark.read.parquet(subscriptions_path)).explain()
    assert "Broadcast" not in capsys.readouterr().out


@pytest.mark.parametrize("rows", [20_000, 400_000])
def test_slice_boundary_sample_size_is_bounded(spark, rows):
    with patch.object(slices, "_MAX_SLICES", 100), session_options(
        spark, {SLICE_ROWS.key: "32"}
    ):
        boundaries = slices.choose_cuts(spark.range(rows), [], ["id"])
    assert 90 < len(boundaries) < 110 and boundaries[-1][0] > 0.95 * rows


@pytest.mark.parametrize("crowd", [0, 400])
def test_per_second_summaries_slice_ticks_only_when_skewed(spark, capsys, crowd):
    ticks = spark.range(2_000).selectExpr(
        "id AS seq",
        "IF(id % 7 = 0, NULL, 'A') AS symbol",
        f"IF(id < {crowd}, 300, id DIV 3) AS {SECOND_COL}",
        f"timestamp_seconds({SECOND_COL}) AS timestamp",
        "IF(id % 11 = 0, NULL, double(id * id % 13)) AS last",
    )
    with session_options(spark, {SLICE_ROWS.key: "30"}):
        summaries = summarise_per_second(ticks)
    summaries.explain()
    plan = capsys.readouterr().out
    if crowd:
        assert "windowspecdefinition(_slice" in plan
    else:
        assert (plan.count("Range"), plan.count("Exchange")) == (1, 1)
    assert_rows_equal(
        collect_tuples(summaries), collect_tuples(summarise_per_second(ticks))
    )


def test_indicator_stream_does_not_compute_summaries_for_sampling(spark, tmp_path):
    write(
        tmp_path / "ticks.parquet",
        [make_tick(n, "A", n * 7, n % 5) for n in range(200)],
    )
    with patch.object(
        series, "choose_cuts", wraps=slices.choose_cuts
    ) as choose_cuts_spy:
        with patch("tickloom.streaming.indicators.IndicatorStream.finish"):
            queries.stream_indicators(spark, str(tmp_path))
    sampled_dfs = [call.args[0] for call in choose_cuts_spy.call_args_list]
    assert sampled_dfs and not any("price_sum" in df.columns for df in sampled_dfs)


@pytest.mark.parametrize("join", ["indicators", "subscriptions"])
def test_joins_use_aqe_skew_handling_for_hot_key(spark, capsys, join):
    ticks = spark.range(0, 30_000, 1, 8).selectExpr(
        "xxhash64(id) AS seq",
        "IF(id % 2 = 0, 0, id % 100) AS connection_id",
        "IF(id % 2 = 0, 'HOT', 'A') AS symbol",
        "timestamp_seconds(IF(id % 2 = 0, 0, id % 100)) AS timestamp",
        "double(id) AS last",
    )
    subscriptions = spark.range(100).selectExpr(
        "id AS connection_id",
        "'subscribe' AS method",
        "named_struct('channel', 'ticker', 'symbol', array('HOT', 'A')) AS params",
    )
    with session_options(spark, LARGE_SCALE_CONF):
        result = (
            with_indicators(ticks)
            if join == "indicators"
            else filter_subscribed(ticks, subscriptions)
        )
        assert len(result.collect()) == 30_000
        result.explain()
    assert "skew=true" in capsys.readouterr().out


def test_spike_detection_uses_aqe_skew_handling_for_hot_price(spark, capsys):
    ticks = spark.range(0, 30_000, 1, 8).selectExpr(
        "xxhash64(id) AS seq",
        "'HOT' AS symbol",
        "timestamp_seconds(id % 3600) AS timestamp",
        "CASE WHEN id = 1 THEN 9000 WHEN id % 3 = 0 THEN 900 + id / 1e4 ELSE 900 END AS last",
    )
    with session_options(spark, LARGE_SCALE_CONF):
        spikes = find_spikes(ticks)
        assert [spike["last"] for spike in spikes.collect()] == [9000]
        spikes.explain()
    assert "skew=true" in capsys.readouterr().out
