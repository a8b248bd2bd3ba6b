"""Streaming jobs over snapshots from external indicator services."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.labels import EXACT_THRESHOLDS, HOLD, LabelThresholds
from tickloom.operators.charts import CHART_SERIES, HISTORY_LENGTH, get_trailing_history
from tickloom.operators.keyed import max_row_per_key, null_safe_join
from tickloom.operators.panels import compute_signals, filter_valid_snapshots
from tickloom.operators.series import previous, with_running_aggregates
from tickloom.schemas import SNAPSHOTS, select_fields
from tickloom.sources.recordings import recording_path
from tickloom.sources.tables import EPOCH_COL, EpochLog, KeyedTable
from tickloom.streaming.job import (
    STATE_FIRST_ORDER,
    FRESH_COL,
    ForeachBatchJob,
    union_with_state,
)
from tickloom.streaming.replay import create_scratch_job, replay


class SignalAlerts(ForeachBatchJob):
    """Append one alert whenever a symbol's trading signal changes.

    Each symbol's initial signal is `HOLD`, and snapshots missing a signal input are ignored.
    The state holds only each symbol's latest alert.
    """

    input_schema = select_fields(
        SNAPSHOTS, "seq", "symbol", "timestamp", "last", "ma5", "ema5", "rsi"
    )

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        thresholds: LabelThresholds = EXACT_THRESHOLDS,
    ) -> None:
        super().__init__(spark, output, checkpoint)
        self.limits = thresholds
        self.log, self._standing = EpochLog(spark, output), self.state("standing")

    def prepare(self, stream: DataFrame) -> DataFrame:
        snapshots = compute_signals(stream.filter(F.isnotnull("symbol")), self.limits)
        return snapshots.select("seq", "symbol", "timestamp", "last", "rsi", "signal")

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        snapshots = union_with_state(self._standing.before(epoch_id, batch), batch)
        alerts = self.log.append(
            with_running_aggregates(
                snapshots,
                ["symbol"],
                STATE_FIRST_ORDER,
                previous_signal=previous("signal"),
            )
            .fillna({"previous_signal": HOLD})
            .filter(F.col(FRESH_COL) & (F.col("signal") != F.col("previous_signal")))
            .select(
                "seq", "symbol", "timestamp", "last", "rsi", "previous_signal", "signal"
            ),
            epoch_id,
        )
        signals = alerts.select("symbol", "seq", "signal")
        self._standing.upsert(max_row_per_key(signals, ["symbol"], ["seq"]), epoch_id)

    def result(self) -> DataFrame:
        return self.log.read().drop(EPOCH_COL)


def stream_signal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's trading signal changes, evaluated in snapshot arrival order."""
    return replay(
        create_scratch_job(SignalAlerts, spark), recording_path(data_dir, "snapshots")
    )


class TrailingHistory(ForeachBatchJob):
    """Maintain each symbol's latest 120 valid snapshots, each with a cumulative update count.

    Pass the stored table to `operators.charts` to build charts from it.
    """

    input_schema = select_fields(SNAPSHOTS, "symbol", "seq", "timestamp", *CHART_SERIES)
    order = None

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        length: int = HISTORY_LENGTH,
    ) -> None:
        super().__init__(spark, output, checkpoint)
        self.length = length
        self.table = KeyedTable(spark, output, ["symbol"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_snapshots(stream.select(*self.input_schema.names))

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        new_snapshots = batch.withColumn("updates", F.lit(0).cast("long"))
        snapshots = union_with_state(self.table.before(epoch_id, batch), new_snapshots)
        totals = snapshots.groupBy("symbol").agg(
            (F.max("updates") + F.count_if(FRESH_COL)).alias("total")
        )
        history = null_safe_join(
            get_trailing_history(snapshots, self.length), totals, ["symbol"]
        ).withColumn("updates", F.col("total") - F.col("kept") + F.col("position") + 1)
        columns = ("symbol", "position", "seq", "updates", "timestamp", *CHART_SERIES)
        self.table.upsert(history.select(*columns), epoch_id)

    def result(self) -> DataFrame:
        return self.table.read()


def stream_trailing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded snapshots and return each symbol's trailing chart history."""
    return replay(
        create_scratch_job(TrailingHistory, spark),
        recording_path(data_dir, "snapshots"),
    )
