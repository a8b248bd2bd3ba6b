"""Per-symbol watermarks for jobs that need to know when an event-time window is final.

Spark's watermark is global and advances only between batches, so the rows it drops depend on other
symbols and on batch boundaries. Its stateful operators also process all rows for a symbol in a
single task. These jobs instead measure lateness per symbol and per tick, store bounded per-symbol
state in a table, and use the same distributed operators as the batch plans.
"""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.lateness import LATENESS_SECONDS, is_late, with_event_time_lag
from tickloom.operators.series import series_max
from tickloom.operators.slices import series_of_at_most
from tickloom.sources.scratch import cached
from tickloom.streaming.job import (
    STATE_FIRST_ORDER,
    FRESH_COL,
    ForeachBatchJob,
    union_with_state,
)

# Set on every state row: the maximum event time seen for its symbol, including the current batch.
NEWEST_COL = "newest"


class WatermarkedJob(ForeachBatchJob):
    """Base job for timestamped ticks that drops those behind their symbol's watermark.

    Each batch reads and updates the state table, `held`, only for the symbols in that batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        lateness: int = LATENESS_SECONDS,
    ) -> None:
        if lateness < 0:
            raise ValueError(f"the allowed lateness cannot be negative: {lateness}")
        super().__init__(spark, output, checkpoint)
        self.lateness, self.held = lateness, self.state("held")

    @abstractmethod
    def advance(
        self, state_df: DataFrame | None, batch: DataFrame, epoch_id: int
    ) -> None:
        """Merge a batch into the state of its symbols and write the batch's output.

        State rows have `symbol`, `timestamp` and `seq`, and must include each symbol's latest tick.
        """

    def admit(self, state_df: DataFrame | None, batch: DataFrame) -> DataFrame:
        """Union state rows with on-time ticks (flagged by `FRESH_COL`) and add `NEWEST_COL`."""
        aggregates = {NEWEST_COL: series_max("timestamp")}
        ticks = with_event_time_lag(
            union_with_state(state_df, batch), STATE_FIRST_ORDER, **aggregates
        )
        return ticks.filter(~(F.col(FRESH_COL) & is_late(self.lateness))).drop("lag_us")

    def is_open(self, unix_seconds: Column) -> Column:
        """Return whether a state row's symbol can still accept a tick at the given Unix time."""
        return unix_seconds >= F.unix_seconds(NEWEST_COL) - self.lateness

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        with cached(batch) as ticks:
            tick_count = ticks.count()
            state_df = self.held.before(epoch_id, ticks)
            # Process the first batch even if it is empty, to initialise the table schemas.
            if tick_count or state_df is None:
                with series_of_at_most(tick_count):
                    self.advance(state_df, ticks, epoch_id)
