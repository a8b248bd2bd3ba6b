"""Minute bars built from live ticks, and the dashboard snapshots derived from them."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.labels import TOLERANT_THRESHOLDS, LabelThresholds
from tickloom.functions.times import MINUTE, floor_time
from tickloom.operators.bars import (
    DEFAULT_SPANS,
    Spans,
    closing_ticks_to_bars,
    get_closing_ticks,
    update_bar_indicators,
)
from tickloom.operators.lateness import LATENESS_SECONDS
from tickloom.operators.panels import with_labels
from tickloom.operators.ticks import filter_timestamped, filter_identified
from tickloom.schemas import SNAPSHOT_NUMERIC_FIELDS, TRADE, TRADE_FIELDS
from tickloom.sources.recordings import recording_path
from tickloom.sources.tables import EPOCH_COL, EpochLog
from tickloom.streaming.gate import NEWEST_COL, WatermarkedJob
from tickloom.streaming.job import FRESH_COL
from tickloom.streaming.replay import create_scratch_job, replay


class BarJob(WatermarkedJob):
    """Base job whose state stores each open bar as its current closing tick and tick count."""

    input_schema = TRADE

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        lateness: int = LATENESS_SECONDS,
        width: int = MINUTE,
    ) -> None:
        super().__init__(spark, output, checkpoint, lateness)
        self.width = width

    def _in_open_bar(self) -> Column:
        return self.is_open(
            F.unix_seconds(floor_time("timestamp", self.width)) + self.width - 1
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_timestamped(filter_identified(stream.select(*TRADE_FIELDS)))

    def advance(
        self, state_df: DataFrame | None, batch: DataFrame, epoch_id: int
    ) -> None:
        open_state_df = (
            None if state_df is None else state_df.filter(self._in_open_bar())
        )
        ticks = self.admit(
            open_state_df, batch.withColumn("tick_count", F.lit(1).cast("long"))
        )
        self.emit(self.held.upsert(self._reduce(ticks), epoch_id), epoch_id)

    def aggregates(self) -> list[Column]:
        """Return extra per-bar aggregates, computed from new ticks and the bar's previous state."""
        return []

    @abstractmethod
    def emit(self, state_df: DataFrame, epoch_id: int) -> None:
        """Write a batch's output, given the updated state of the symbols in that batch."""

    def _reduce(self, ticks: DataFrame) -> DataFrame:
        # Null-price ticks belong to no bar but advance the watermark, so group them separately.
        extra_keys = [NEWEST_COL, F.isnull("last").alias("unpriced")]
        aggregates = [F.bool_or(FRESH_COL).alias(FRESH_COL), *self.aggregates()]
        return get_closing_ticks(ticks, self.width, extra_keys, aggregates).drop(
            "unpriced"
        )

    def bars(self, state_df: DataFrame) -> DataFrame:
        """Convert state rows to bars. Bars marked `final` were finalised by this batch."""
        closing_ticks = state_df.filter(F.isnotnull("last")).withColumn(
            "final", ~self._in_open_bar()
        )
        return closing_ticks_to_bars(closing_ticks.drop(NEWEST_COL), self.width)


class CloseBarStream(BarJob):
    """Append each symbol's one-minute closing price once the bar is final."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        lateness: int = LATENESS_SECONDS,
        width: int = MINUTE,
    ) -> None:
        super().__init__(spark, output, checkpoint, lateness, width)
        self.table = EpochLog(spark, output)

    def emit(self, state_df: DataFrame, epoch_id: int) -> None:
        self.table.append(
            self.bars(state_df).filter("final").drop(FRESH_COL, "final"), epoch_id
        )

    def finish(self) -> DataFrame:
        self.table.draft(
            self.bars(self.held.read()).filter("NOT final").drop(FRESH_COL, "final")
        )
        return self.result()

    def result(self) -> DataFrame:
        return self.table.read().drop(EPOCH_COL)


def stream_close_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded ticks into minute bars, dropping ticks more than two minutes late."""
    bars = replay(
        create_scratch_job(CloseBarStream, spark), recording_path(data_dir, "ticks")
    )
    return bars.select("symbol", "timestamp", "last", "seq", "tick_count")


class SnapshotStream(BarJob):
    """Append each finalised minute bar with its averages, RSI, update count and labels.

    Open bars are computed alongside final ones, but stay in the checkpoint until they are
    finalised or the input ends.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        lateness: int = LATENESS_SECONDS,
        width: int = MINUTE,
        spans: Spans = DEFAULT_SPANS,
        thresholds: LabelThresholds = TOLERANT_THRESHOLDS,
    ) -> None:
        super().__init__(spark, output, checkpoint, lateness, width)
        self.spans, self.limits = spans, thresholds
        self.table, self._history = EpochLog(spark, output), self.state("history")

    def _labelled(self, snapshots: DataFrame) -> DataFrame:
        snapshots = snapshots.drop("new", "final", "final_bars")
        return with_labels(snapshots, self.limits, self.spans.averages)

    def emit(self, state_df: DataFrame, epoch_id: int) -> None:
        bars = self.bars(state_df).select("symbol", "timestamp", "last", "final")
        history = update_bar_indicators(
            self._history.before(epoch_id, state_df), bars, self.spans
        )
        finalised_df = self._history.upsert(history, epoch_id).filter("new AND final")
        self.table.append(self._labelled(finalised_df), epoch_id)

    def finish(self) -> DataFrame:
        self.table.draft(self._labelled(self._history.read().filter("NOT final")))
        return self.result()

    def result(self) -> DataFrame:
        return self.table.read().drop(EPOCH_COL)


def stream_signal_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded ticks and return a snapshot and trading signal per symbol and minute."""
    snapshots = replay(
        create_scratch_job(SnapshotStream, spark), recording_path(data_dir, "ticks")
    )
    return snapshots.select(
        "symbol", "timestamp", "updates", *SNAPSHOT_NUMERIC_FIELDS, "signal"
    )
