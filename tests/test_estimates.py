"""Check sketch error bounds, including on inputs far larger than the sketch capacity."""

from collections import Counter, defaultdict

import pytest

from tests import brute_force as brute
from tests.compare import collect_dicts, collect_tuples
from tests.samples import read
from tickloom import queries
from tickloom.plans.market.estimates import estimate_activity, estimate_delays
from tickloom.streaming.monitoring import HotSymbols
from tickloom.streaming.replay import create_scratch_job


def assert_quantile(
    estimate: float, values: list[float], quantile: float, rank_error: float
) -> None:
    assert estimate in values
    assert (
        sum(value < estimate for value in values)
        <= (quantile + rank_error) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - rank_error) * len(values) - 1
    )


def test_delay_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for row in read(data_dir, "ticks"):
        if row["timestamp"]:
            delay = row["received_at"] - row["timestamp"]
            for hour in (brute.truncate_to_hour(row["received_at"]), None):
                groups[hour].append(delay // delay.resolution)
    result = collect_dicts(queries.approx_delay_quantiles(spark, data_dir))
    assert len(result) == len(groups)
    for row in result:
        delays = groups[row["hour_start"]]
        assert (row["tick_count"], row["max_us"]) == (len(delays), max(delays))
        for percentile in (50, 95, 99):
            assert_quantile(row[f"p{percentile}_us"], delays, percentile / 100, 0.001)


def test_rsi_bands(spark, data_dir):
    groups = defaultdict(list)
    for row in read(data_dir, "snapshots"):
        if None not in (
            row["symbol"],
            brute.finite_or_none(row["last"]),
            brute.finite_or_none(row["rsi"]),
        ):
            groups[row["symbol"]].append(row["rsi"])
    result = collect_tuples(queries.approx_rsi_bands(spark, data_dir))
    assert len(result) == len(groups)
    for symbol, count, oversold, overbought, *bands in result:
        values = groups[symbol]
        assert count == len(values)
        assert oversold == sum(value <= 30 for value in values)
        assert overbought == sum(value >= 70 for value in values)
        for band, quantile in zip(bands, (0.1, 0.5, 0.9), strict=True):
            assert_quantile(band, values, quantile, 0.01)


def test_distinct_activity(spark, data_dir):
    groups = defaultdict(list)
    for row in brute.filter_priced_ticks(read(data_dir, "ticks")):
        hour = brute.truncate_to_hour(row["timestamp"])
        for period in [("hour", hour), ("day", hour.replace(hour=0)), ("all", None)]:
            groups[period].append((row["symbol"], row["last"]))
    result = collect_tuples(queries.approx_distinct_activity(spark, data_dir))
    assert len(result) == len(groups)
    for grain, start, count, symbol_count, level_count in result:
        pairs = groups[grain, start]
        assert count == len(pairs)
        assert symbol_count == pytest.approx(len(dict(pairs)), rel=0.05, abs=2)
        assert level_count == pytest.approx(len(set(pairs)), rel=0.05, abs=2)


def test_error_bounds_hold_beyond_sketch_capacity(spark):
    num_rows = 300_000
    ticks = spark.range(num_rows).selectExpr(
        "string(id % 40000) AS symbol",
        "double(id) AS last",
        "timestamp_seconds(1000) AS timestamp",
        f"timestamp_micros(1000000000 + id * 7919 % {num_rows}) AS received_at",
    )
    for _, _, _, *quantiles in collect_tuples(estimate_delays(ticks)):
        assert quantiles == pytest.approx(
            [num_rows * q for q in (0.5, 0.95, 0.99)], abs=num_rows / 1000
        )
    for *_, symbol_count, level_count in collect_tuples(estimate_activity(ticks)):
        assert (symbol_count, level_count) == pytest.approx(
            (40_000, num_rows), rel=0.05
        )


def assert_heavy_hitters(reported: list[tuple], counts: Counter) -> None:
    total = counts.total()
    assert {name for name, n in counts.items() if n >= 0.02 * total} <= {
        row[0] for row in reported
    }
    for symbol, estimate, total_ticks in reported:
        assert total_ticks == total and counts[symbol] >= 0.01 * total
        assert 0 <= counts[symbol] - estimate <= 0.005 * total


def test_hot_symbols(spark, data_dir):
    counts = Counter(
        row["symbol"] for row in read(data_dir, "ticks") if row["symbol"] is not None
    )
    assert_heavy_hitters(
        collect_tuples(queries.approx_hot_symbols(spark, data_dir)), counts
    )


def test_hot_symbol_summary_stays_bounded_at_high_cardinality(spark):
    job = create_scratch_job(HotSymbols, spark)
    counts = Counter()
    for epoch in range(3):
        batch = spark.range(epoch * 9_000, (epoch + 1) * 9_000).selectExpr(
            "CASE WHEN id % 50 = 0 THEN 'steady' WHEN id < 600 THEN 'early'"
            " WHEN id % 3 = 0 THEN 'hot' ELSE string(id DIV 4) END AS symbol"
        )
        counts.update(symbol for (symbol,) in collect_tuples(batch))
        job.process(batch, epoch)
    job.process(batch, epoch)
    assert (
        len(counts) > 5_000
        and len(job.summary.read().first()["counters"]) <= job.counters
    )
    assert_heavy_hitters(collect_tuples(job.result()), counts)
