"""Tests for streaming job output, state retention and failure recovery across micro-batches."""

import json
import time
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Row

from tests import brute_force as brute
from tests.compare import assert_rows_equal, collect_dicts, collect_tuples
from tests.samples import (
    NAN,
    WORKED_EXAMPLE_TICKS,
    timestamp_at,
    create_df,
    framed,
    make_subscription,
    make_tick,
    write,
)
from tickloom.operators.indicators import join_seconds, with_indicators
from tickloom.schemas import (
    INDICATOR_FIELDS,
    SNAPSHOT_NUMERIC_FIELDS,
    SUBSCRIPTIONS,
    TICK_FIELDS,
)
from tickloom.session import REPLAY_BYTES_PER_CORE, session_options
from tickloom.sources.streams import stream_rate
from tickloom.streaming.archive import EpochArchive, NewestRowSlot
from tickloom.streaming.bars import CloseBarStream, SnapshotStream
from tickloom.streaming.candles import LiveCandles
from tickloom.streaming.dashboard import DashboardFeed
from tickloom.streaming.indicators import IndicatorBoard, IndicatorStream
from tickloom.streaming.monitoring import FEED_OBSERVATION, FeedMetrics
from tickloom.streaming.publishing import TickPublisher, http_sender
from tickloom.streaming.registers import (
    BatchRegister,
    DashboardSessions,
    LatestTicks,
    PostedRecords,
)
from tickloom.streaming.relay import TickerRelay
from tickloom.streaming.repeats import RepeatFilter
from tickloom.streaming.replay import create_scratch_job, replay
from tickloom.streaming.snapshots import SignalAlerts, TrailingHistory


class StreamJobHarness:
    """Runs a streaming job one micro-batch at a time, restarting from its checkpoint each time."""

    def __init__(self, spark, base_dir: Path, job_type, **options) -> None:
        self._inbox, self._files = base_dir / "inbox", 0
        self._new = lambda: job_type(
            spark, f"{base_dir}/output", f"{base_dir}/checkpoint", **options
        )
        self.job = self._new()

    def feed(self, *rows: dict, crash: bool = False):
        """Process `rows` as one batch. With `crash`, fail once after processing, then retry."""
        self._files += 1
        write(self._inbox / f"{self._files}.parquet", rows, self.job.input_schema)
        if crash:
            failing_job = self._new()
            original_process = failing_job.process
            failing_job.process = lambda batch_df, epoch_id: (
                original_process(batch_df, epoch_id),
                1 / 0,
            )
            with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
                failing_job.start(str(self._inbox)).awaitTermination()
        self.job = self._new()
        query = self.job.start(str(self._inbox))
        query.awaitTermination()
        return query

    def stored(self, *columns: str) -> list[tuple]:
        return sorted(collect_tuples(self.job.result(), *columns))


def get_symbols_written_in_batch(table, epoch_id: int) -> set[str]:
    """Return the symbols that the given batch wrote to a keyed table."""
    changes_df = table.changes.read().filter(f"epoch_id = {epoch_id}")
    return {symbol for (symbol,) in collect_tuples(changes_df, "symbol")}


@pytest.fixture
def deploy(spark, tmp_path):
    return lambda job_type, **options: StreamJobHarness(
        spark, tmp_path, job_type, **options
    )


@pytest.fixture
def receiver(tmp_path):
    """Return a sender that saves each body to a file named by delivery ID, and a reader for them."""
    received_dir = tmp_path / "received"
    received_dir.mkdir()

    def send(deliveries):
        for delivery in deliveries:
            (received_dir / delivery.delivery_id).write_text(delivery.body)

    return send, lambda: {
        file.name: json.loads(file.read_text()) for file in received_dir.iterdir()
    }


def test_indicators_are_emitted_when_final_despite_crash_and_early_finish(deploy):
    ticks_by_seq = {row["seq"]: row for row, _ in WORKED_EXAMPLE_TICKS}
    stream = deploy(IndicatorStream)
    stream.feed(*(ticks_by_seq[seq] for seq in (1, 3, 4, 5, 6, 7, 10)))
    assert stream.stored("seq") == [(1,)]
    assert stream.job.finish().count() == 7

    stream.feed(
        *(ticks_by_seq[seq] for seq in (2, 8, 9, 11, 12)),
        make_tick(13, "A", 480, 1),
        crash=True,
    )
    assert stream.stored("seq") == [(seq,) for seq in range(1, 9)]
    stream.feed(make_tick(14, "A", 0, 1))
    state_df = stream.job.held.read().filter("symbol = 'A'")
    assert sorted(collect_tuples(state_df, "seq")) == [(8,), (9,)]

    result_df = stream.job.finish()
    assert result_df.columns == ["seq", *TICK_FIELDS, *INDICATOR_FIELDS]
    expected = [(row["seq"], *indicators) for row, indicators in WORKED_EXAMPLE_TICKS]
    assert_rows_equal(collect_tuples(result_df, "seq", *INDICATOR_FIELDS), expected)


def test_streaming_indicators_match_batch_with_nulls_duplicates_and_gaps(
    spark, deploy, slicing
):
    duplicate_tick = make_tick(3, "A", 1.5, 7)
    late_tick = make_tick(9, None, 100, 1)
    first_batch = [
        make_tick(1, "A", 0, 5),
        make_tick(2, "A", 1, NAN),
        duplicate_tick,
        duplicate_tick,
        make_tick(4, None, 1, 3),
    ]
    first_batch += [
        make_tick(5, "A", None, 1),
        make_tick(6, None, 900, 2),
        make_tick(7, "B", 0, None),
    ]
    second_batch = [
        make_tick(8, "A", 1.2, 9),
        late_tick,
        make_tick(10, "A", 5_000, 6),
        make_tick(11, None, 899, 4),
    ]
    stream = deploy(IndicatorStream)
    for batch in (first_batch, [], second_batch):
        stream.feed(*batch)
    expected_df = with_indicators(
        create_df(
            spark, [row for row in first_batch + second_batch if row != late_tick]
        )
    )
    columns = "seq", "symbol", "last", *INDICATOR_FIELDS
    assert_rows_equal(
        collect_tuples(stream.job.finish(), *columns),
        collect_tuples(expected_df, *columns),
    )


def test_finish_joins_only_ticks_in_unfinalised_seconds(deploy):
    stream = deploy(IndicatorStream)
    stream.feed(
        *(make_tick(n, "A", n * 100, 1) for n in range(10)),
        make_tick(10, "silent", 300, 1),
    )
    with patch(
        "tickloom.streaming.indicators.join_seconds", wraps=join_seconds
    ) as mock_join:
        assert stream.job.finish().count() == 11
    assert sorted(collect_tuples(mock_join.call_args.args[0], "seq")) == [
        (8,),
        (9,),
        (10,),
    ]


def test_board_publishes_only_updated_symbols_and_skips_empty_batches(deploy, receiver):
    send, read_received = receiver
    board = deploy(IndicatorBoard, sender=send, symbols=["A", "B"])
    first_batch = [
        make_tick(1, "A", 0, 12),
        make_tick(2, "A", 500, 10),
        make_tick(3, "B", 0, 5),
        make_tick(4, "C", 0, 5),
    ]
    board.feed(*map(framed, first_batch))
    board.feed({"seq": 5, "value": '{"channel":"heartbeat"}'})
    assert sorted(read_received()) == ["0-2", "0-3"]

    out_of_order_tick = make_tick(6, "A", 480, 4)
    late_tick = make_tick(7, "B", -121, 9)
    board.feed(
        framed(first_batch[1]), framed(out_of_order_tick), framed(late_tick), crash=True
    )
    assert sorted(read_received()) == ["0-2", "0-3", "2-2"]
    record = {"symbol": "A", "last": 10, "timestamp": "2024-01-01 00:08:20"}
    indicators = {"ma30s": 7, "ma1m": 7, "ma3m": 7, "rsi1m": pytest.approx(600 / 14)}
    assert read_received()["2-2"] == dict.fromkeys(TICK_FIELDS) | record | indicators
    assert board.stored("symbol", "seq", "ma30s") == [("A", 2, 7), ("B", 3, 5)]


def test_bar_closes_when_unpriced_tick_advances_per_symbol_watermark(deploy):
    bars = deploy(CloseBarStream)
    bars.feed(
        make_tick(1, "A", 10, 1),
        make_tick(2, "B", 9_000, 1),
        make_tick(3, "A", 179.5, NAN),
    )
    assert bars.stored() == []
    tick_at_watermark = make_tick(4, "A", 59.5, 2)
    late_tick = make_tick(5, "A", 59.499999, 3)
    bars.feed(tick_at_watermark, late_tick, make_tick(6, "A", 180, None), crash=True)
    assert bars.stored("symbol", "timestamp", "last", "tick_count") == [
        ("A", timestamp_at(0), 2, 2)
    ]


def test_dashboard_preserves_averages_beyond_retained_history(deploy, tmp_path):
    subscriptions_dir = tmp_path / "requests"
    write(
        subscriptions_dir / "1.parquet", [make_subscription(1, 1, ["A"])], SUBSCRIPTIONS
    )
    ticks = [
        make_tick(n, "A", n * 60, 1e6 if n == 5 else 100.0 + n * n % 17)
        for n in range(200)
    ]
    dashboard = deploy(DashboardFeed, subscriptions=str(subscriptions_dir))
    dashboard.feed(*map(framed, [*ticks[:190], make_tick(-1, "B", 0, 1)]))
    write(
        subscriptions_dir / "2.parquet", [make_subscription(2, 1, ["B"])], SUBSCRIPTIONS
    )
    dashboard.feed(*map(framed, [*ticks[190:], make_tick(200, "B", 60, 2)]))

    rows_by_symbol = {
        row["symbol"]: row for row in collect_dicts(dashboard.job.result())
    }
    latest_bar = brute.build_minute_bars(ticks)["A"][-1]
    assert_rows_equal(
        *(
            [[row[name] for name in SNAPSHOT_NUMERIC_FIELDS]]
            for row in (rows_by_symbol["A"], latest_bar)
        )
    )
    assert (
        rows_by_symbol["A"]["updates"],
        len(rows_by_symbol["A"]["chart"]),
        rows_by_symbol["B"]["updates"],
    ) == (200, 480, 1)
    assert dashboard.job.state("history").read().count() < 170
    assert (
        rows_by_symbol["A"]["axis_max_label"]
        == f"{rows_by_symbol['A']['axis_max']:,.2f}"
    )

    dashboard.feed(framed(make_tick(201, "B", 61, None)))
    assert dashboard.stored("symbol", "health", "updates") == [
        ("A", "LIVE", 200),
        ("B", "INVALID PAYLOAD", 1),
    ]
    tables = dashboard.job.held, dashboard.job.state("history"), dashboard.job.table
    assert all(get_symbols_written_in_batch(table, 2) == {"B"} for table in tables)


def test_deduplicates_after_restart_with_one_state_row_per_symbol(deploy):
    stream = deploy(RepeatFilter)
    stream.feed(make_tick(1, "A", 0, 1), make_tick(2, "A", 200, NAN))
    duplicates = make_tick(3, "A", 200, NAN), make_tick(5, "A", 0, 1)
    stream.feed(*duplicates, make_tick(4, "A", 200, NAN, bid=1), crash=True)
    assert stream.stored("seq") == [(1,), (2,), (4,)]
    assert collect_tuples(stream.job.held.read(), "seq") == [(4,)]


def test_deduplicator_caches_state_during_batch_then_unpersists(deploy, capsys):
    stream = deploy(RepeatFilter)
    original_admit = RepeatFilter.admit
    stream.feed(make_tick(1, "A", 0, 1))

    def explain_and_admit(job, state_df, batch_df):
        state_df.explain()
        return original_admit(job, state_df, batch_df)

    with patch.object(
        RepeatFilter, "admit", autospec=True, side_effect=explain_and_admit
    ) as mock_admit:
        stream.feed(make_tick(2, "A", 1, 1))
    assert "InMemoryTableScan" in capsys.readouterr().out.partition("Join")[0]
    assert not mock_admit.call_args.args[1].storageLevel.useMemory


def test_deduplicator_handles_nulls_duplicates_and_empty_batches(deploy, slicing):
    stream = deploy(RepeatFilter)
    stream.feed(
        *[make_tick(1, "A", 500, None)] * 2,
        make_tick(2, None, 0, 1),
        make_tick(3, "A", None, 1),
    )
    stream.feed()
    duplicate_tick = make_tick(4, "A", 500, None)
    late_tick = make_tick(5, "A", 379, 1)
    stream.feed(
        duplicate_tick,
        late_tick,
        make_tick(6, "A", 380, 1),
        *[make_tick(7, "B", 0, NAN)] * 2,
    )
    assert stream.stored("seq") == [(1,), (6,), (7,)]


def test_publisher_sends_immediately_then_only_superseding_ticks(deploy, receiver):
    send, read_received = receiver
    publisher = deploy(TickPublisher, sender=send)
    publisher.feed(
        make_tick(1, "A", 1, 1), make_tick(3, "A", 7, 2), make_tick(4, None, 7, 2)
    )
    assert sorted(read_received()) == ["1", "3", "4"]
    publisher.feed()
    stale_ticks = make_tick(2, "A", 6, 9), make_tick(5, None, 6, 9)
    publisher.feed(*stale_ticks, make_tick(6, "A", 2, 3), crash=True)
    assert sorted(read_received()) == ["1", "3", "4", "6"]
    assert publisher.stored("seq") == [(3,), (4,), (6,)]


def test_http_sender_posts_body_with_idempotency_key():
    with patch("urllib.request.urlopen") as mock_urlopen:
        http_sender("http://receiver.invalid/data")(
            iter([Row(delivery_id="7", body='{"a":"é"}')])
        )
    (request,) = mock_urlopen.call_args.args
    assert (request.get_method(), request.full_url) == (
        "POST",
        "http://receiver.invalid/data",
    )
    assert (json.loads(request.data), request.get_header("Idempotency-key")) == (
        {"a": "é"},
        "7",
    )


def test_alerts_retain_previous_signal_across_batch_without_signals(deploy):
    def make_snapshot(seq: int, symbol: str, rsi: float | None) -> dict:
        return make_tick(seq, symbol, -seq, 10, ma5=9, ema5=9, rsi=rsi)

    alerts = deploy(SignalAlerts)
    alerts.feed(make_snapshot(1, "A", 20), make_snapshot(2, "B", 50))
    alerts.feed(make_snapshot(3, "A", None))
    alerts.feed(make_snapshot(4, "A", 21), make_snapshot(5, "A", 50), crash=True)
    assert alerts.stored("seq", "previous_signal", "signal") == [
        (1, "HOLD", "BUY BIAS"),
        (5, "BUY BIAS", "HOLD"),
    ]


def test_history_retains_latest_120_valid_snapshots(deploy):
    history = deploy(TrailingHistory)
    snapshots = [make_tick(seq, None, 0, 1 if seq < 125 else NAN) for seq in range(130)]
    history.feed(*snapshots[:122])
    history.feed(*snapshots[122:], crash=True)
    assert history.stored("position", "updates") == list(enumerate(range(6, 126)))


def test_register_counts_duplicate_and_out_of_order_posts_once(deploy):
    def make_post(seq: int, batch_number: int | None, query_name: str = "q") -> dict:
        return {"seq": seq, "query_name": query_name, "batch_number": batch_number}

    register = deploy(BatchRegister)
    register.feed(make_post(2, 3), make_post(3, None), make_post(4, None, "Q"))
    assert register.stored() == [("Q", 0, None, 0), ("q", 3, 2, 1)]
    register.feed(make_post(1, 7), make_post(2, 3), crash=True)
    assert register.stored() == [("Q", 0, None, 0), ("q", 3, 2, 2)]


@pytest.mark.parametrize(
    "job_type, count",
    [
        (BatchRegister, "sum(writes)"),
        (PostedRecords, "sum(posts)"),
        (DashboardSessions, "sum(updates)"),
        (TickerRelay, "count(*)"),
    ],
)
def test_duplicates_count_once_and_dedup_state_never_expires(deploy, job_type, count):
    def make_log_record(seq: int) -> dict:
        post = {"query_name": "q", "batch_number": 5, "body": '{"last":1}'}
        return (
            framed(make_tick(seq, "A", 0, 1))
            | post
            | {"session_id": 1, "http_status": 200}
        )

    stream = deploy(job_type)
    stream.feed(*[make_log_record(1)] * 3_000, make_log_record(10**15))
    stream.feed(
        make_log_record(1), make_log_record(2), make_log_record(10**15 + 1), crash=True
    )
    assert stream.job.result().selectExpr(count).first()[0] == 4


@pytest.mark.parametrize(
    "job_type",
    [IndicatorStream, IndicatorBoard, RepeatFilter, SnapshotStream, TrailingHistory],
)
def test_state_is_rewritten_only_for_symbols_in_batch(deploy, job_type):
    stream = deploy(job_type)
    stream.feed(*map(framed, [make_tick(1, "A", 0, 1), make_tick(2, "B", 0, 2)]))
    stream.feed(framed(make_tick(3, "A", 1, 3)))
    job = stream.job
    assert get_symbols_written_in_batch(
        job.table if job_type is TrailingHistory else job.held, 1
    ) == {"A"}
    if job_type is SnapshotStream:
        assert get_symbols_written_in_batch(job.state("history"), 1) == {"A"}
    if job_type in (IndicatorStream, IndicatorBoard):
        assert sorted(collect_tuples(job.pending.read(), "seq", "epoch_id")) == [
            (1, 0),
            (2, 0),
            (3, 1),
        ]


def test_pending_ticks_are_evicted_when_final_but_retained_for_idle_symbols(
    spark, tmp_path
):
    job = create_scratch_job(IndicatorStream, spark)
    job.pending._merge_every = job.table._merge_every = (
        job.held.changes._merge_every
    ) = 2
    ticks_by_seq = {row["seq"]: row for row, _ in WORKED_EXAMPLE_TICKS}
    for batch_index, batch_seqs in enumerate(
        [(10, 11, 1, 2), (3, 4, 5), (6, 7), (8,), (9,), (12,)]
    ):
        write(
            tmp_path / f"{batch_index}.parquet",
            [ticks_by_seq[seq] for seq in batch_seqs],
        )
        job.start(str(tmp_path)).awaitTermination()
    assert sorted(collect_tuples(job.pending.read(), "seq")) == [
        (seq,) for seq in range(8, 13)
    ]
    expected = [(row["seq"], *indicators) for row, indicators in WORKED_EXAMPLE_TICKS]
    assert_rows_equal(collect_tuples(job.finish(), "seq", *INDICATOR_FIELDS), expected)


def test_latest_ticks_upserts_only_symbols_in_batch(deploy):
    stream = deploy(LatestTicks)
    stream.feed(make_tick(1, "A", 5, 1), make_tick(2, "B", 5, 2))
    stream.feed(make_tick(3, "A", 4, 9), crash=True)
    assert stream.stored("symbol", "last", "tick_count") == [("A", 1, 2), ("B", 2, 1)]
    assert get_symbols_written_in_batch(stream.job.table, 1) == {"A"}


def test_query_progress_reports_per_batch_metrics(deploy):
    metrics = deploy(FeedMetrics)
    metrics.feed(make_tick(1, "A", 0, 1))
    query = metrics.feed(make_tick(2, "A", 1, 1), make_tick(3, None, None, NAN))
    assert tuple(query.lastProgress.observedMetrics[FEED_OBSERVATION]) == (2, 1)
    assert metrics.stored() == [
        (timestamp_at(0), 3, 1, 1, timestamp_at(1), "INVALID PAYLOAD")
    ]


def test_candles_are_emitted_immediately_and_updated_independently_per_symbol(deploy):
    candles = deploy(LiveCandles)
    candles.feed(make_tick(1, "A", 70, 5), make_tick(2, "B", 99_960, 1))
    assert candles.stored()[0] == ("A", timestamp_at(60), 5, 5, 5, 5, 1)
    candles.feed(
        make_tick(3, "A", -51, 9),
        make_tick(4, "A", 65, 7),
        make_tick(5, "A", 66, NAN),
        crash=True,
    )
    assert candles.stored() == [
        ("A", timestamp_at(60), 7, 7, 5, 5, 2),
        ("B", timestamp_at(99_960), 1, 1, 1, 1, 1),
    ]


def test_archive_is_idempotent_on_batch_retry(deploy):
    archive = deploy(EpochArchive)
    archive.feed(make_tick(1, "A", 0, 1), crash=True)
    archive.feed(make_tick(2, "A", 0, 1))
    assert archive.stored("seq", "epoch_id") == [(1, 0), (2, 1)]


def test_new_checkpoint_with_existing_output_is_rejected(spark, tmp_path):
    (tmp_path / "output" / "epoch_id=0").mkdir(parents=True)
    with pytest.raises(ValueError, match="knows nothing of"):
        EpochArchive(spark, f"{tmp_path}/output", f"{tmp_path}/new").start(
            f"{tmp_path}/inbox"
        )


def test_empty_batch_leaves_heartbeat_unchanged(deploy):
    heartbeat = deploy(NewestRowSlot)
    assert heartbeat.stored() == []
    heartbeat.feed({"value": 1}, {"value": 2})
    rows_before = heartbeat.stored()
    heartbeat.feed()
    assert heartbeat.stored() == rows_before and rows_before[0][1:] == (2, 0)


def test_live_job_consumes_rate_source_until_stopped(spark):
    job = create_scratch_job(NewestRowSlot, spark)
    query = job.start(stream_rate(spark), live=True, interval=1)
    deadline = time.time() + 90
    try:
        while job.slot.newest_epoch() < 0 and time.time() < deadline:
            query.awaitTermination(0.2)
        assert query.isActive
    finally:
        query.stop()
    assert job.result().first()["value"] % 10 == 9


def test_multi_batch_replay_preserves_order_and_rejects_job_reuse(spark, odd_dir):
    recording_path = f"{odd_dir}/ticks.parquet"
    bytes_per_core = (
        Path(recording_path).stat().st_size
        * 2
        // 3
        // spark.sparkContext.defaultParallelism
    )
    job = create_scratch_job(EpochArchive, spark)
    with session_options(spark, {REPLAY_BYTES_PER_CORE.key: str(bytes_per_core)}):
        epochs = [
            epoch
            for _, epoch in sorted(
                collect_tuples(replay(job, recording_path), "seq", "epoch_id")
            )
        ]
    assert epochs == sorted(epochs) and set(epochs) == {0, 1}
    with pytest.raises(ValueError, match="in use"):
        replay(job, recording_path)


def test_order_independent_job_replays_large_recording_without_staging(spark, tmp_path):
    for seq, seconds in enumerate([5, 9, 7]):
        write(
            tmp_path / f"day={seq}" / "part.parquet",
            [make_tick(seq, "A", seconds, seconds)],
        )
    job = create_scratch_job(LatestTicks, spark)
    with session_options(spark, {REPLAY_BYTES_PER_CORE.key: "1"}):
        with patch("tickloom.streaming.replay.scratch_path") as mock_scratch_path:
            assert collect_tuples(replay(job, str(tmp_path)), "last", "tick_count") == [
                (9, 3)
            ]
    assert job.table.changes.next_epoch() == 3 and not mock_scratch_path.called
