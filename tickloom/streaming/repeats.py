"""Deduplication of ticks resent by the feed, so the averages do not count them twice."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.indicators import get_latest_prices
from tickloom.operators.keyed import lookup_by_keys, top_n_per_key
from tickloom.operators.lateness import LATENESS_SECONDS
from tickloom.operators.ticks import filter_identified
from tickloom.schemas import NUMBERED_TICK, TICK_NUMERIC_FIELDS
from tickloom.sources.recordings import recording_path
from tickloom.sources.scratch import cached
from tickloom.sources.tables import EPOCH_COL, EpochLog
from tickloom.streaming.gate import WatermarkedJob
from tickloom.streaming.job import STATE_FIRST_ORDER, FRESH_COL, union_with_state
from tickloom.streaming.replay import create_scratch_job, replay

_DEDUP_FIELDS = ("timestamp", "symbol", *TICK_NUMERIC_FIELDS)


class RepeatFilter(WatermarkedJob):
    """Deduplicate ticks on all 13 fields, appending the first occurrence of each.

    The state holds only each symbol's latest tick. Earlier ticks are looked up in the output.
    """

    input_schema = NUMBERED_TICK

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        lateness: int = LATENESS_SECONDS,
    ) -> None:
        super().__init__(spark, output, checkpoint, lateness)
        self.table = EpochLog(spark, output, NUMBERED_TICK)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_identified(stream.select(*NUMBERED_TICK.names))

    def advance(self, state: DataFrame | None, batch: DataFrame, epoch_id: int) -> None:
        # Cache the state (one row per symbol): it is reused and needs a join with the whole batch.
        with nullcontext() if state is None else cached(state):
            ticks = (
                self.admit(state, batch).filter(FRESH_COL).select(*NUMBERED_TICK.names)
            )
            emitted = self.table.before(epoch_id)
            if emitted is not None:
                emitted = lookup_by_keys(
                    emitted.drop(EPOCH_COL), batch, _DEDUP_FIELDS[:2]
                )
            deduped = top_n_per_key(
                union_with_state(emitted, ticks),
                _DEDUP_FIELDS,
                STATE_FIRST_ORDER,
                1,
                "copy",
            )
            self.table.append(
                deduped.filter(FRESH_COL).select(*NUMBERED_TICK.names), epoch_id
            )
            self.held.upsert(
                get_latest_prices(union_with_state(state, batch)), epoch_id
            )

    def result(self) -> DataFrame:
        return self.table.read().drop(EPOCH_COL)


def stream_dedup_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated ticks that arrive at most two minutes late."""
    return replay(
        create_scratch_job(RepeatFilter, spark), recording_path(data_dir, "ticks")
    )
