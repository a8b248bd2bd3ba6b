"""Tests that sliced time-series operators match sequential reference implementations."""

import statistics
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from tests.compare import assert_rows_equal, collect_tuples
from tests.samples import WORKED_EXAMPLE_TICKS, create_df, make_tick
from tickloom.operators import series
from tickloom.operators.frames import (
    with_rolling_aggregates,
    with_long_rolling_aggregates,
)
from tickloom.operators.indicators import WindowLengths, with_indicators
from tickloom.operators.medians import compute_exact_medians
from tickloom.operators.slices import SLICE_COL, choose_cuts, with_slice
from tickloom.operators.smoothing import DecayingSum, with_decaying_sums
from tickloom.plans.indicators.per_tick import compute_tick_emas
from tickloom.schemas import EVENT_ORDER, INDICATOR_FIELDS, make_schema
from tickloom.session import SLICE_ROWS, session_options

POINT_SCHEMA = make_schema(key=StringType(), index=LongType(), x=DoubleType())


def create_points_df(spark, rows):
    return create_df(
        spark, [dict(zip(POINT_SCHEMA.names, row)) for row in rows], POINT_SCHEMA
    )


def test_indicators_match_worked_example(spark, slicing):
    ticks_df = create_df(spark, [row for row, _ in reversed(WORKED_EXAMPLE_TICKS)])
    assert_rows_equal(
        collect_tuples(with_indicators(ticks_df), "seq", *INDICATOR_FIELDS),
        [(row["seq"], *indicators) for row, indicators in WORKED_EXAMPLE_TICKS],
    )


def test_window_lengths_are_configurable(spark):
    ticks_df = create_df(
        spark,
        [
            make_tick(1, "A", 0, 10),
            make_tick(2, "A", 179, 4),
            make_tick(3, "A", 180, 7),
        ],
    )
    result_df = with_indicators(
        ticks_df, WindowLengths(ma30s=0, ma1m=1, ma3m=180, rsi1m=0)
    )
    assert_rows_equal(
        collect_tuples(result_df.filter("seq = 3"), *INDICATOR_FIELDS),
        [(7, 5.5, 7, 100)],
    )
    with pytest.raises(ValueError):
        WindowLengths(ma30s=-1)


def test_outlier_outside_window_causes_no_precision_loss(spark):
    prices = {0: 1e300, 1: 3e-5, 200: 3e-5, 201: 4e-5}
    ticks_df = create_df(
        spark, [make_tick(second, "A", second, last) for second, last in prices.items()]
    )
    result_df = with_indicators(ticks_df).filter("seq = 201")
    assert_rows_equal(
        collect_tuples(result_df, *INDICATOR_FIELDS), [(3.5e-5, 3.5e-5, 3.5e-5, 100)]
    )


def test_running_aggregates_match_reference(spark, slicing):
    rng = Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", None, "rare"]),
            index,
            rng.choice([None, None, 1, 2, -3]),
        )
        for index in range(-40, 40)
    ]
    result_df = series.with_running_aggregates(
        create_points_df(spark, rows),
        ["key"],
        ["index"],
        number=series.running_count(),
        size=series.series_size(),
        total=series.running_sum("x"),
        peak=series.running_max("x"),
        top=series.series_max("index"),
        previous=series.previous("x"),
        known=series.before(series.latest("x")),
    )

    def compute_expected_row(key, index, x):
        key_rows = [row for row in rows if row[0] == key]
        preceding = [row[2] for row in key_rows if row[1] < index]
        non_null = [value for value in preceding if value is not None]
        running_values = non_null + [x] * (x is not None)
        aggregates = sum(running_values) if running_values else None, max(
            running_values, default=None
        )
        counts = len(preceding) + 1, len(key_rows)
        return (
            key,
            index,
            x,
            *counts,
            *aggregates,
            key_rows[-1][1],
            [None, *preceding][-1],
            [None, *non_null][-1],
        )

    assert_rows_equal(
        collect_tuples(result_df), [compute_expected_row(*row) for row in rows]
    )


@pytest.mark.parametrize("hot_time", ["id", "7"], ids=["hot symbol", "hot microsecond"])
def test_slice_sizes_are_bounded_under_skew(spark, hot_time):
    ticks_df = spark.range(90_000).selectExpr(
        "id AS seq",
        "IF(id % 3 = 0, 'HOT', string(id % 50)) AS symbol",
        f"timestamp_micros(IF(id % 3 = 0, {hot_time}, id)) AS timestamp",
    )
    with session_options(spark, {SLICE_ROWS.key: "1000"}):
        boundaries = choose_cuts(ticks_df, ["symbol"], EVENT_ORDER)
    slice_sizes = dict(
        collect_tuples(
            with_slice(ticks_df, EVENT_ORDER, boundaries).groupBy(SLICE_COL).count()
        )
    )
    assert sorted(slice_sizes) == list(range(len(boundaries) + 1))
    assert max(slice_sizes.values()) < 3_000


def test_rolling_windows_span_block_boundaries(spark):
    indexes = [
        boundary + offset
        for boundary in (-4096, 0, 4096)
        for offset in (-9, -4, -3, -1, 0, 1, 2, 6)
    ]
    result_df = with_rolling_aggregates(
        create_points_df(spark, [(None, index, index) for index in indexes]),
        ["key"],
        "index",
        lambda window: {"x": F.sum("x").over(window(-3, 2))},
        behind=3,
        ahead=2,
    )
    expected = [(i, sum(j for j in indexes if i - 3 <= j <= i + 2)) for i in indexes]
    assert_rows_equal(collect_tuples(result_df, "index", "x"), expected)


def test_long_rolling_window_bounds_are_inclusive(spark):
    rng = Random(2)
    values = {index: rng.uniform(-5, 5) for index in rng.sample(range(-40, 40), 35)}
    points_df = create_points_df(
        spark, [("a", index, x) for index, x in values.items()]
    )
    points_df = points_df.withColumns({"low": F.col("x"), "high": F.col("x")})
    result_df = with_long_rolling_aggregates(
        points_df, ["key"], "index", 10, ["x"], ["low"], ["high"]
    )
    windows = {i: [x for j, x in values.items() if i - 10 <= j <= i] for i in values}
    assert_rows_equal(
        collect_tuples(result_df, "index", "x", "low", "high"),
        [(index, sum(xs), min(xs), max(xs)) for index, xs in windows.items()],
    )


def test_impulse_decay_is_accurate_across_blocks(spark):
    impulse_df = spark.range(1, 3_001).selectExpr(
        "'a' AS key", "id", "IF(id = 2, 1D, 0D) AS x"
    )
    result_df = with_decaying_sums(
        impulse_df, ["key"], "id", {"left": DecayingSum(F.col("x"), 0.8)}
    )
    ratio_df = result_df.filter("id > 1").selectExpr("id", "left / pow(0.8D, id - 2)")
    assert_rows_equal(
        collect_tuples(ratio_df), [(index, 1) for index in range(2, 3_001)]
    )


def test_emas_match_recurrence_on_long_series(spark):
    rng = Random(3)
    prices = [rng.choice([rng.uniform(90, 110)] * 50 + [1e5]) for _ in range(2_500)]
    ticks = [make_tick(seq, "A", seq // 4, last) for seq, last in enumerate(prices)]
    flat_ticks = [make_tick(-seq, "FLAT", seq, 0.1) for seq in range(1, 1_500)]
    with session_options(spark, {SLICE_ROWS.key: "300"}):
        actual = collect_tuples(
            compute_tick_emas(create_df(spark, ticks + flat_ticks), (2, 200)),
            "seq",
            "ema2",
            "ema200",
        )

    expected = []
    fast_ema = prices[0]
    slow_ema = prices[0]
    for seq, last in enumerate(prices):
        fast_ema = fast_ema + (last - fast_ema) * 2 / 3
        slow_ema = slow_ema + (last - slow_ema) * 2 / 201
        expected.append((seq, fast_ema, slow_ema))
    assert_rows_equal([row for row in actual if row[0] >= 0], expected)
    assert {row[1:] for row in actual if row[0] < 0} == {(0.1, 0.1)}


def test_medians_are_exact(spark, slicing):
    rng = Random(4)
    groups = {
        str(size): [rng.randint(-6, 6) / 2 for _ in range(size)]
        for size in range(1, 14)
    }
    points_df = create_points_df(
        spark, [(key, 0, x) for key, xs in groups.items() for x in xs]
    )
    value_counts_df = points_df.groupBy("key", "x").agg(F.count("*").alias("copies"))
    assert_rows_equal(
        collect_tuples(
            compute_exact_medians(value_counts_df, ["key"], ["x"], "median")
        ),
        [(key, len(xs), statistics.median(xs)) for key, xs in groups.items()],
    )
