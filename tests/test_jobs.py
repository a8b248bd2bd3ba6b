"""Tests for batch job outputs, job chaining and idempotent reruns."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import assert_rows_equal, assert_tables_equal, collect_tuples
from tests.samples import (
    NAN,
    WORKED_EXAMPLE_TICKS,
    timestamp_at,
    create_df,
    framed,
    read,
    make_tick,
    write,
)
from tickloom.catalogue import JOBS, QUERIES, STREAMS
from tickloom.cli import build_parser, main
from tickloom.operators import slices
from tickloom.operators.bars import build_close_bars
from tickloom.operators.indicators import with_indicators
from tickloom.operators.ticks import filter_priced
from tickloom.plans.indicators.backfills import backfill_day, compute_day_indicators
from tickloom.plans.indicators.repairs import (
    get_recompute_ticks,
    merge_into_bars,
    repair_indicators,
)
from tickloom.plans.store.upkeep import compact_ticks, merge_lines
from tickloom.schemas import FEED_FRAMES, INDICATOR_FIELDS, NUMBERED_TICK, TICKS
from tickloom.sources.arrival import is_unnumbered
from tickloom.sources.streams import stream_lines, stream_socket
from tickloom.sources.tables import PartitionedTable, Table, read_table, read_base_table


def test_backfill_overwrites_only_its_partition_and_looks_back_across_days(
    spark, tmp_path
):
    rows = [
        make_tick(1, "A", -300_000, 20),
        make_tick(2, "A", -10, 10),
        make_tick(3, "A", 10, 15),
    ]
    ticks_path = write(tmp_path / "ticks.parquet", rows)
    output_path = f"{tmp_path}/indicators"
    for day in (date(2024, 1, 1), date(2023, 12, 31), date(2024, 1, 1)):
        backfill_day(spark, ticks_path, output_path, day)
    stored_df = PartitionedTable(spark, output_path, "tick_date").read()
    assert_rows_equal(
        collect_tuples(stored_df, "seq", "tick_date", "ma30s", "rsi1m"),
        [(2, date(2023, 12, 31), 10, 0), (3, date(2024, 1, 1), 12.5, 100 / 3)],
    )


def test_daily_backfill_prunes_unneeded_partitions(spark, tmp_path, capsys):
    daily_ticks = [
        make_tick(day, "A", day * 86_400 + 5, 10 + day) for day in range(-6, 2)
    ]
    rows = [
        *daily_ticks,
        make_tick(10, "dormant", -5 * 86_400, 9),
        make_tick(11, "dormant", 7, 8),
    ]
    ticks_path = write(tmp_path / "ticks.parquet", [*rows, make_tick(12, "new", 7, 1)])
    compact_ticks(spark, ticks_path, str(store_path := tmp_path / "store"))
    # Corrupt the partitions that should be pruned so that reading them fails the test.
    for pruned_date in ("2023-12-26", "2023-12-28", "2023-12-29", "2024-01-02"):
        for file in store_path.glob(f"*/tick_date={pruned_date}/*.parquet"):
            file.write_bytes(b"not Parquet at all")

    indicators = compute_day_indicators(spark, str(store_path), date(2024, 1, 1))
    assert_rows_equal(
        collect_tuples(indicators, "seq", "rsi1m"), [(0, 100), (11, 0), (12, 100)]
    )
    indicators.explain()
    assert "PartitionFilters: [isnotnull(tick_date" in capsys.readouterr().out


def test_repaired_stream_outputs_match_full_recomputation(
    spark, run, odd_dir, tmp_path
):
    ticks_path = f"{odd_dir}/ticks.parquet"
    ticks = read_table(spark, ticks_path, NUMBERED_TICK)
    expected_tables = {
        "bars": build_close_bars(filter_priced(ticks)),
        "indicators": with_indicators(ticks),
    }
    for name, expected in expected_tables.items():
        output_path = f"{tmp_path}/{name}"
        run(
            f"stream {name} --replay {ticks_path} --output {output_path} --checkpoint {output_path}-state"
        )
        assert read_table(spark, output_path).count() < expected.count()
        for _ in range(2):
            run(f"job repair-{name} --ticks {ticks_path} --output {output_path}")
            repaired_df = read_table(spark, output_path).select(*expected.columns)
            assert_tables_equal(repaired_df.toArrow(), expected.toArrow())


def test_late_tick_merge_is_idempotent_and_order_independent(spark, tmp_path):
    on_time_ticks = [make_tick(1, "A", 30, 1), make_tick(2, "B", 90, 2)]
    late_ticks = {
        9: make_tick(9, "A", 40, 4),
        5: make_tick(5, "B", 70, 5),
        7: make_tick(7, "A", 50, 6),
    }
    Table(spark, str(tmp_path)).replace(
        build_close_bars(create_df(spark, on_time_ticks))
    )
    for batch_seqs in ([9], [5, 9], [7]):
        merge_into_bars(
            str(tmp_path), create_df(spark, [late_ticks[seq] for seq in batch_seqs])
        )
    bars = collect_tuples(
        read_table(spark, str(tmp_path)), "symbol", "timestamp", "last", "tick_count"
    )
    assert sorted(bars) == [("A", timestamp_at(0), 6, 3), ("B", timestamp_at(60), 2, 2)]


def test_repaired_indicators_match_full_recomputation(spark, tmp_path):
    prices = {0: 10, 50: 11, 600: 9, 650: 12, 2_000: 8, 20: 30, 300: 5}
    rows = [make_tick(seq, "A", *trade) for seq, trade in enumerate(prices.items())]
    ticks_path = write(tmp_path / "ticks.parquet", rows)
    output_path = f"{tmp_path}/indicators"
    expected = collect_tuples(
        with_indicators(read_table(spark, ticks_path, NUMBERED_TICK))
    )
    for _ in range(2):
        rewritten_df = repair_indicators(spark, ticks_path, output_path)
        assert {seq for (seq,) in collect_tuples(rewritten_df, "seq")} == {
            1,
            2,
            3,
            5,
            6,
        }
        assert_rows_equal(collect_tuples(read_table(spark, output_path)), expected)


def test_initial_repair_samples_and_materializes_ticks_once(spark, tmp_path):
    rows = [
        *(make_tick(n, "A", n * 100, n % 3) for n in range(20)),
        make_tick(20, "A", 50, 9),
    ]
    ticks_path = write(tmp_path / "ticks.parquet", rows)
    write_parquet = DataFrameWriter.parquet
    with (
        patch.object(slices, "cached", wraps=slices.cached) as cache_spy,
        patch.object(
            DataFrameWriter, "parquet", autospec=True, side_effect=write_parquet
        ) as write_spy,
    ):
        repair_indicators(spark, ticks_path, f"{tmp_path}/indicators")
    assert sum("seq" in call.args[0].columns for call in cache_spy.call_args_list) == 1
    written_dfs = [
        spark.read.parquet(call.args[1]) for call in write_spy.call_args_list
    ]
    assert sum("bid" in df.columns for df in written_dfs) == 1


def test_repair_handles_nulls_and_duplicate_sequence_numbers(spark, tmp_path, slicing):
    on_time_ticks = [
        make_tick(1, "A", 0, 4),
        make_tick(2, "A", 500, NAN),
        make_tick(3, None, 500, 1),
    ]
    on_time_ticks += [make_tick(4, "B", 0, 2)] * 2
    late_ticks = [make_tick(5, "A", 10, 9)] * 2 + [make_tick(6, None, 0, 7)]
    duplicate_seq_tick = make_tick(5, "B", 1, 8)
    null_timestamp_tick = make_tick(7, "A", None, 1)
    ticks_path = write(
        tmp_path / "ticks.parquet",
        [*on_time_ticks, *late_ticks, duplicate_seq_tick, null_timestamp_tick],
    )
    rewritten_df = repair_indicators(
        spark, ticks_path, output_path := f"{tmp_path}/indicators"
    )
    assert rewritten_df.columns == [
        *NUMBERED_TICK.names,
        "late",
        *INDICATOR_FIELDS,
        "tick_date",
    ]
    expected = [(2, False, None), *[(5, True, 8)] * 4]
    assert_rows_equal(collect_tuples(rewritten_df, "seq", "late", "ma30s"), expected)
    expected_base_df = with_indicators(create_df(spark, on_time_ticks, NUMBERED_TICK))
    assert_rows_equal(
        collect_tuples(read_base_table(spark, output_path)),
        collect_tuples(expected_base_df),
    )


@pytest.mark.parametrize("count", [0, 3])
def test_repair_without_late_ticks_only_builds_table(spark, tmp_path, count):
    ticks_path = write(
        tmp_path / "ticks.parquet", [make_tick(n, "A", n, 1) for n in range(count)]
    )
    assert repair_indicators(spark, ticks_path, f"{tmp_path}/indicators").count() == 0
    assert read_table(spark, f"{tmp_path}/indicators").count() == count


def test_repair_recomputes_only_range_around_late_tick(spark):
    ticks = create_df(
        spark, [make_tick(n, "AB"[n // 50], n * 1_000, 1) for n in range(100)]
    )
    recompute_ticks = get_recompute_ticks(ticks, ticks.filter("seq = 20"), 120)
    assert sorted(collect_tuples(recompute_ticks, "seq")) == [
        (seq,) for seq in range(18, 23)
    ]


def test_merge_lines_is_idempotent(spark, odd_dir, tmp_path):
    paths = f"{odd_dir}/ticks.parquet", f"{odd_dir}/tick_lines.parquet", str(tmp_path)
    first_result = merge_lines(spark, *paths).toArrow()
    assert first_result.schema.names == ["origin", *NUMBERED_TICK.names]
    assert_tables_equal(merge_lines(spark, *paths).toArrow(), first_result)


def test_every_compacted_file_is_sorted(spark, odd_dir, tmp_path):
    compact_ticks(spark, f"{odd_dir}/ticks.parquet", str(tmp_path))
    recompacted_df = compact_ticks(spark, str(tmp_path), str(tmp_path))
    assert recompacted_df.count() == len(read(odd_dir, "ticks"))

    files = list(
        Path(Table(spark, str(tmp_path)).current_path()).glob("tick_date=*/*.parquet")
    )
    assert len(files) > 3
    for file in files:
        rows = pq.ParquetFile(file).read().to_pylist()
        sort_keys = [
            (r["symbol"] is not None, r["symbol"], r["timestamp"], r["seq"])
            for r in rows
        ]
        assert sort_keys == sorted(sort_keys)


@pytest.fixture
def run(spark):
    return lambda command, *extra_args: main([*command.split(), *extra_args], spark)


def test_commands_can_be_chained_after_rerun(spark, run, odd_dir, tmp_path, capsys):
    feed_args = f"--frames {odd_dir}/feed_frames.parquet --subscriptions {odd_dir}/subscriptions.parquet"
    raw_path, quarantine_path, bars_path = (
        f"{tmp_path}/{name}" for name in ("raw", "bad", "bars")
    )
    clean_path = f"{tmp_path}/ticks.parquet"
    spans = '{"averages": [2, 3]}'
    for _ in range(2):
        run(f"job ingest {feed_args} --output {raw_path}")
    run(
        f"job quarantine --ticks {raw_path} --clean {clean_path} --quarantine {quarantine_path}"
    )
    run(
        f"job snapshots --ticks {clean_path} --output {bars_path} --width 300 --spans",
        spans,
    )
    run(f"query latest_per_symbol --data-dir {tmp_path}")

    classified_seqs = collect_tuples(
        read_table(spark, clean_path), "seq"
    ) + collect_tuples(read_table(spark, quarantine_path), "seq")
    assert sorted(classified_seqs) == sorted(
        set(collect_tuples(read_table(spark, raw_path), "seq"))
    )
    assert read_table(spark, quarantine_path).columns == [*TICKS.names, "verdict"]
    snapshots = read_table(spark, bars_path)
    assert {"ma2", "ema3", "ema3_gap", "change_pct", "rsi_fill"} <= set(
        snapshots.columns
    )
    assert {
        start.minute % 5 for (start,) in collect_tuples(snapshots, "timestamp")
    } == {0}
    assert "HOT" in capsys.readouterr().out


def test_export_round_trips_through_line_parser(spark, run, odd_dir, tmp_path):
    ticks_path = f"{odd_dir}/ticks.parquet"
    export_path = f"{tmp_path}/export"
    run(f"job export --ticks {ticks_path} --output {export_path}")
    lines_path = Table(spark, export_path).current_path()
    run(
        f"stream parse --from-text {lines_path} --output {tmp_path}/out --checkpoint {tmp_path}/state"
    )
    source_df, parsed_df = (
        read_table(spark, path, NUMBERED_TICK)
        for path in (ticks_path, f"{tmp_path}/out")
    )
    assert sorted(map(repr, collect_tuples(parsed_df))) == sorted(
        map(repr, collect_tuples(source_df))
    )


def test_relay_feeds_tick_stream_and_output_table_is_replayable(spark, run, tmp_path):
    def build_sink_args(name: str) -> str:
        return f"--output {tmp_path}/{name} --checkpoint {tmp_path}/state/{name}"

    rows = [framed(row) for row, _ in WORKED_EXAMPLE_TICKS]
    run(
        f"stream relay --replay {write(tmp_path / 'frames', rows, FEED_FRAMES)} {build_sink_args('lines')}"
    )
    run(
        f"stream indicators --from-text {tmp_path}/lines --finish {build_sink_args('indicators')}"
    )
    run(f"stream latest --replay {tmp_path}/indicators {build_sink_args('latest')}")
    assert_rows_equal(
        collect_tuples(
            read_table(spark, f"{tmp_path}/indicators"), "seq", *INDICATOR_FIELDS
        ),
        [(row["seq"], *indicators) for row, indicators in WORKED_EXAMPLE_TICKS],
    )
    assert sorted(collect_tuples(read_table(spark, f"{tmp_path}/latest"), "seq")) == [
        (9,),
        (12,),
    ]


def test_socket_and_file_sources_have_same_columns(spark, tmp_path):
    unstarted_stream = stream_socket(spark, "relay.invalid", 1)
    assert unstarted_stream.columns == stream_lines(spark, str(tmp_path)).columns
    assert is_unnumbered(unstarted_stream)


def test_every_cli_command_has_help_text(capsys):
    parser = build_parser()
    for subcommand, targets in {
        "query": QUERIES,
        "job": JOBS,
        "stream": STREAMS,
    }.items():
        for arguments in [[subcommand], *([subcommand, name] for name in targets)]:
            with pytest.raises(SystemExit, match="0"):
                parser.parse_args([*arguments, "--help"])
            assert len(capsys.readouterr().out) > 200
