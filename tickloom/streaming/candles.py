"""Incrementally updated OHLC candles for live charts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import MINUTE
from tickloom.operators.lateness import LATENESS_SECONDS
from tickloom.operators.ticks import trade_struct
from tickloom.sources.recordings import recording_path
from tickloom.sources.tables import KeyedTable
from tickloom.streaming.bars import BarJob
from tickloom.streaming.job import FRESH_COL
from tickloom.streaming.replay import create_scratch_job, replay


class LiveCandles(BarJob):
    """Upsert every minute candle that a batch changes, whether open or final.

    Accepts the same ticks as `CloseBarStream`, regardless of batch boundaries, but emits updates
    immediately instead of waiting until a candle is final.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        lateness: int = LATENESS_SECONDS,
        width: int = MINUTE,
    ) -> None:
        super().__init__(spark, output, checkpoint, lateness, width)
        self.table = KeyedTable(spark, output, ["timestamp", "symbol"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        initial_values = {
            "opening": trade_struct(),
            "high": F.col("last"),
            "low": F.col("last"),
        }
        return super().prepare(stream).withColumns(initial_values)

    def aggregates(self) -> list[Column]:
        agg_funcs = {"opening": F.min, "high": F.max, "low": F.min}
        return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]

    def emit(self, state_df: DataFrame, epoch_id: int) -> None:
        ohlc_exprs = ("opening.last AS open", "high", "low", "last AS close")
        updated_bars = self.bars(state_df).filter(FRESH_COL)
        candles = updated_bars.selectExpr(
            "symbol", "timestamp", *ohlc_exprs, "tick_count"
        )
        self.table.upsert(candles, epoch_id)

    def result(self) -> DataFrame:
        return self.table.read()


def stream_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's minute candles, dropping ticks more than two minutes late."""
    return replay(
        create_scratch_job(LiveCandles, spark), recording_path(data_dir, "ticks")
    )
