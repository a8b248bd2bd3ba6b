"""End-to-end streaming pipeline from raw feed frames to a render-ready dashboard per symbol."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.labels import (
    TOLERANT_THRESHOLDS,
    LabelThresholds,
    health_status,
)
from tickloom.functions.numbers import is_up_move
from tickloom.functions.text import format_decimal
from tickloom.functions.times import MINUTE
from tickloom.operators.bars import DEFAULT_SPANS, update_bar_indicators
from tickloom.operators.charts import (
    HISTORY_LENGTH,
    normalise_points,
    get_trailing_history,
)
from tickloom.operators.feed import extract_ticks, filter_subscribed
from tickloom.operators.lateness import LATENESS_SECONDS
from tickloom.operators.panels import panel_text_columns, with_labels, with_reasons
from tickloom.operators.ticks import filter_timestamped, filter_identified
from tickloom.schemas import (
    EVENT_ORDER,
    FEED_FRAMES,
    SNAPSHOT_NUMERIC_FIELDS,
    SUBSCRIPTIONS,
    TICK,
    select_fields,
)
from tickloom.sources.recordings import recording_path
from tickloom.sources.scratch import cached
from tickloom.sources.tables import KeyedTable, read_table
from tickloom.streaming.bars import BarJob
from tickloom.streaming.replay import create_scratch_job, replay


class DashboardFeed(BarJob):
    """Maintain one dashboard row per subscribed symbol, with its metrics, labels, text and chart.

    A row is upserted whenever its symbol trades. It includes the current open bar, so it never
    waits for the watermark. `health` indicates whether the symbol's latest tick had a price.
    Each batch reloads its connections' subscriptions, so new ones take effect without a restart.
    """

    input_schema = select_fields(FEED_FRAMES, "seq", "connection_id", "value")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        subscriptions: str,
        lateness: int = LATENESS_SECONDS,
        width: int = MINUTE,
        thresholds: LabelThresholds = TOLERANT_THRESHOLDS,
    ) -> None:
        super().__init__(spark, output, checkpoint, lateness, width)
        self.subscriptions = subscriptions
        self.limits = thresholds
        self.table, self._history = KeyedTable(spark, output, ["symbol"]), self.state(
            "history"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        frames = stream.select(*self.input_schema.names)
        return filter_timestamped(
            filter_identified(
                extract_ticks(
                    frames, select_fields(TICK, "symbol", "timestamp", "last")
                )
            )
        )

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        with cached(batch.dropDuplicates(["seq"])) as ticks:
            subscriptions_df = read_table(self.spark, self.subscriptions, SUBSCRIPTIONS)
            subscribed_ticks = filter_subscribed(
                ticks, subscriptions_df.join(ticks, "connection_id", "left_semi")
            )
            super().process(subscribed_ticks.drop("connection_id"), epoch_id)

    def emit(self, state_df: DataFrame, epoch_id: int) -> None:
        bars = self.bars(state_df).select("symbol", "timestamp", "last", "final")
        previous_history = self._history.before(epoch_id, state_df)
        history = self._history.upsert(
            update_bar_indicators(
                previous_history, bars, DEFAULT_SPANS, HISTORY_LENGTH
            ),
            epoch_id,
        )
        trailing_history = get_trailing_history(history, order="updates")
        latest_has_price = F.max_by(F.isnotnull("last"), F.struct(*EVENT_ORDER))
        health_df = state_df.groupBy("symbol").agg(
            health_status(latest_has_price).alias("health")
        )
        dashboards = self._panels(trailing_history).join(
            _build_charts(trailing_history), "symbol", "left"
        )
        self.table.upsert(dashboards.join(health_df, "symbol"), epoch_id)

    def _panels(self, history: DataFrame) -> DataFrame:
        latest_df = history.filter(F.col("position") == F.col("kept") - 1)
        return with_reasons(with_labels(latest_df, self.limits)).select(
            "symbol",
            "timestamp",
            "updates",
            *SNAPSHOT_NUMERIC_FIELDS,
            is_up_move("change").alias("up"),
            "rsi_state",
            "rsi_fill",
            "trend",
            "trend_reason",
            "signal",
            "signal_reason",
            *panel_text_columns(),
        )

    def result(self) -> DataFrame:
        return self.table.read()


def _build_charts(history: DataFrame) -> DataFrame:
    """Return each symbol's axis range and chart points (at most 480 per symbol)."""
    point = F.struct("series", "position", "x", "y")
    return (
        normalise_points(history)
        .groupBy("symbol")
        .agg(
            F.min("value").alias("axis_min"),
            F.max("value").alias("axis_max"),
            format_decimal(F.min("value")).alias("axis_min_label"),
            format_decimal(F.max("value")).alias("axis_max_label"),
            F.sort_array(F.collect_list(point)).alias("chart"),
        )
    )


def feed_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed and return each subscribed symbol's dashboard, with a JSON chart."""
    job = create_scratch_job(
        DashboardFeed, spark, subscriptions=recording_path(data_dir, "subscriptions")
    )
    dashboards = replay(job, recording_path(data_dir, "feed_frames"))
    return dashboards.withColumn("chart", F.coalesce(F.to_json("chart"), F.lit("[]")))
