"""Streaming moving averages and RSI, matching the batch result over the on-time ticks."""

from abc import abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.operators.feed import extract_ticks, filter_symbols
from tickloom.operators.indicators import (
    DEFAULT_WINDOW_LENGTHS,
    SECOND_COL,
    WindowLengths,
    with_window_indicators,
    indicator_columns,
    join_seconds,
    add_prior_close_changes,
    summarise_per_second,
    with_prior_close,
)
from tickloom.operators.keyed import (
    max_row_per_key,
    null_safe_join,
    lookup_by_keys,
    prune_by_range,
)
from tickloom.operators.lateness import LATENESS_SECONDS
from tickloom.operators.parsing import with_tick_fields
from tickloom.operators.records import to_json_records
from tickloom.operators.series import series_max
from tickloom.operators.slices import series_of_at_most
from tickloom.operators.ticks import filter_timestamped, filter_identified
from tickloom.schemas import (
    FEED_FRAMES,
    INDICATOR_FIELDS,
    INDICATOR_RECORD,
    NUMBERED_TICK,
    TICK_FIELDS,
    TICK_LINES,
    TRADE_FIELDS,
    select_fields,
)
from tickloom.sources.recordings import recording_path
from tickloom.sources.scratch import cached
from tickloom.sources.streams import stream_lines
from tickloom.sources.tables import EPOCH_COL, EpochLog, KeyedTable
from tickloom.streaming.gate import NEWEST_COL, WatermarkedJob
from tickloom.streaming.job import FRESH_COL, union_with_state
from tickloom.streaming.publishing import Outbox, Sender
from tickloom.streaming.replay import create_scratch_job, replay

_RECORD_FIELDS = (*TICK_FIELDS, *INDICATOR_FIELDS)
_SECOND_KEY = (SECOND_COL, "symbol")
_SLOT_KEY = ("slot", "symbol")


class _PerSecondJob(WatermarkedJob):
    """Base class for jobs that keep each symbol's recent per-second summaries as state.

    The state covers the window frame of every open second, plus the last second before those
    frames, which never expires however long the symbol is idle. Each on-time tick is written once
    to a log. Only the affected seconds are read back, and compaction drops finalised seconds.
    """

    # Columns that a summary retains from the closing tick of its second.
    summarised: ClassVar[Sequence[str]] = TRADE_FIELDS

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        lateness: int = LATENESS_SECONDS,
        lengths: WindowLengths = DEFAULT_WINDOW_LENGTHS,
    ) -> None:
        super().__init__(spark, output, checkpoint, lateness)
        self.lengths = lengths
        self.pending = EpochLog(
            spark, self.state_path("ticks"), retain=0, compact=self._still_open
        )

    def _still_open(self, ticks: DataFrame, epoch_id: int) -> DataFrame:
        open_seconds = self.held.before(epoch_id).filter(
            self.is_open(F.col(SECOND_COL))
        )
        return null_safe_join(
            ticks, open_seconds.select(*_SECOND_KEY), _SECOND_KEY, "left_semi"
        )

    def counted(self, ticks: DataFrame) -> DataFrame:
        """Return the ticks to include in the per-second summaries."""
        return ticks

    @abstractmethod
    def emit(self, summaries: DataFrame, epoch_id: int) -> None:
        """Write a batch's output from its symbols' summaries. `FRESH_COL` flags changed ones."""

    def advance(self, state: DataFrame | None, batch: DataFrame, epoch_id: int) -> None:
        watermark_state = None if state is None else state.select(*TRADE_FIELDS)
        on_time = (
            self.admit(watermark_state, batch)
            .filter(FRESH_COL)
            .select(*NUMBERED_TICK.names)
        )
        second = F.unix_seconds("timestamp")
        ticks = self.pending.append(on_time.withColumn(SECOND_COL, second), epoch_id)
        if state is not None:
            prior_ticks = lookup_by_keys(
                self.pending.before(epoch_id).drop(EPOCH_COL), ticks, _SECOND_KEY
            )
            ticks = ticks.unionByName(prior_ticks)
            state = self._carried(state)

        changed = summarise_per_second(
            self.counted(ticks.select(SECOND_COL, *self.summarised))
        )
        changed = changed.withColumns(
            {"slot": F.col(SECOND_COL), "was_open": F.lit(True)}
        )
        current = max_row_per_key(
            union_with_state(state, changed), _SLOT_KEY, [SECOND_COL, FRESH_COL]
        )
        series_aggs = {
            NEWEST_COL: series_max("timestamp"),
            "touched": series_max(FRESH_COL),
        }
        summaries = with_prior_close(current, batch, **series_aggs)
        self.emit(self.held.upsert(summaries, epoch_id), epoch_id)

    def _carried(self, state: DataFrame) -> DataFrame:
        """Add the `slot` deduplication key and the `was_open` flag to the stored summaries.

        Seconds before every window frame share the null slot, so only one of them is retained.
        """
        second = F.col(SECOND_COL)
        in_frame = self.is_open(second + self.lengths.longest)
        state = state.drop("prior_close")
        return state.withColumns(
            {"slot": F.when(in_frame, second), "was_open": self.is_open(second)}
        )


class IndicatorStream(_PerSecondJob):
    """Append each on-time tick with its indicators once its second is finalised.

    A second is finalised when a tick more than `lateness` seconds newer arrives for its symbol.
    """

    input_schema = NUMBERED_TICK

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        lateness: int = LATENESS_SECONDS,
        lengths: WindowLengths = DEFAULT_WINDOW_LENGTHS,
    ) -> None:
        super().__init__(spark, output, checkpoint, lateness, lengths)
        self.table = EpochLog(spark, output)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_timestamped(stream.select(*NUMBERED_TICK.names))

    def _rows(
        self, summaries: DataFrame, should_emit: Column, ticks: DataFrame
    ) -> DataFrame:
        indicators = with_window_indicators(
            add_prior_close_changes(summaries), self.lengths
        ).filter(should_emit)
        indicators = indicators.select(*_SECOND_KEY, *INDICATOR_FIELDS)
        return join_seconds(ticks, indicators).select("seq", *_RECORD_FIELDS)

    def emit(self, summaries: DataFrame, epoch_id: int) -> None:
        just_closed = F.col("was_open") & ~self.is_open(F.col(SECOND_COL))
        ticks = self.pending.read()
        if epoch_id > 0:
            ticks = prune_by_range(ticks, summaries.filter(just_closed), SECOND_COL)
        self.table.append(self._rows(summaries, just_closed, ticks), epoch_id)

    def finish(self) -> DataFrame:
        still_open = self.is_open(F.col(SECOND_COL))
        # A large batch leaves all its seconds in the state, so reduce them before any shuffle.
        changes = self._carried(self.held.changes.read())
        recent = self.held.newest(
            max_row_per_key(changes, ["symbol", EPOCH_COL, "slot"], [SECOND_COL])
        )
        with cached(recent) as summaries, series_of_at_most(
            self.lateness + self.lengths.longest
        ):
            ticks = lookup_by_keys(
                self.pending.read(), summaries.filter(still_open), _SECOND_KEY
            )
            self.table.draft(
                self._rows(with_prior_close(summaries, summaries), still_open, ticks)
            )
        return self.result()

    def result(self) -> DataFrame:
        return self.table.read().drop(EPOCH_COL)


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming indicators for every tick that arrives at most two minutes late."""
    indicators = replay(
        create_scratch_job(IndicatorStream, spark), recording_path(data_dir, "ticks")
    )
    return indicators.select("seq", "symbol", "timestamp", "last", *INDICATOR_FIELDS)


class PlainLineService(IndicatorStream):
    """Stream a folder of plain JSON Lines files into a table of ticks with their indicators.

    A tick's `seq` is its 1-based line number across all files, in the order they were written.
    Lines that are blank, malformed or missing a timestamp are numbered but produce no row.
    """

    input_schema = select_fields(TICK_LINES, "seq", "value")

    def follow(self, folder: str) -> DataFrame:
        return stream_lines(self.spark, folder, plain=True)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return super().prepare(with_tick_fields(stream, "value"))


class IndicatorBoard(_PerSecondJob):
    """The main service: derive each symbol's latest tick and its indicators from raw frames.

    Each batch publishes a JSON record for every symbol it has a tick for, and upserts the same
    records into the board table. Output does not wait for the watermark: if a late tick changes a
    record's indicators, the record is republished. `symbols` is an optional allowlist.
    """

    input_schema = select_fields(FEED_FRAMES, "seq", "value")
    summarised = NUMBERED_TICK.names

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        lateness: int = LATENESS_SECONDS,
        lengths: WindowLengths = DEFAULT_WINDOW_LENGTHS,
        symbols: Sequence[str] | None = None,
        sender: Sender | None = None,
    ) -> None:
        super().__init__(spark, output, checkpoint, lateness, lengths)
        self.symbols = symbols
        self.outbox = Outbox(spark, f"{output}/published", sender)
        self.board = KeyedTable(spark, f"{output}/board", ["symbol"], INDICATOR_RECORD)

    def prepare(self, stream: DataFrame) -> DataFrame:
        ticks = extract_ticks(stream.select(*self.input_schema.names))
        return filter_timestamped(
            filter_identified(filter_symbols(ticks, self.symbols))
        )

    def counted(self, ticks: DataFrame) -> DataFrame:
        return ticks.dropDuplicates(["seq"])

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        super().process(self.counted(batch), epoch_id)

    def emit(self, summaries: DataFrame, epoch_id: int) -> None:
        age = F.unix_seconds(NEWEST_COL) - F.col(SECOND_COL)
        # Each symbol has only one frame of rows here, so the window partitions are bounded.
        frame = Window.partitionBy("symbol").orderBy(SECOND_COL).rangeBetween
        in_frame = add_prior_close_changes(summaries.filter("touched")).filter(
            age <= self.lengths.longest
        )
        latest = in_frame.withColumns(indicator_columns(frame, self.lengths)).filter(
            age == 0
        )
        delivery_id = F.concat_ws("-", F.lit(epoch_id), "seq").alias("delivery_id")
        records = to_json_records(latest, _RECORD_FIELDS).select(
            *INDICATOR_RECORD.names, delivery_id
        )
        published = self.outbox.publish(records, epoch_id)
        self.board.upsert(published.select(*INDICATOR_RECORD.names), epoch_id)

    def result(self) -> DataFrame:
        return self.board.read()


def live_indicator_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded feed and return each symbol's latest tick with its indicators."""
    board = replay(
        create_scratch_job(IndicatorBoard, spark),
        recording_path(data_dir, "feed_frames"),
    )
    return board.select("symbol", "seq", "timestamp", "last", *INDICATOR_FIELDS)
