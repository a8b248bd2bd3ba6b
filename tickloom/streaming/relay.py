"""Jobs that convert raw frames to JSON lines and parse those lines into ticks.

Both append plain files to a flat folder, which any batch or streaming reader can consume.
"""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.feed import extract_ticker_lines
from tickloom.operators.parsing import with_tick_fields
from tickloom.schemas import FEED_FRAMES, NUMBERED_TICK, TICK, TICK_LINES, select_fields
from tickloom.sources.landing import LandingFolder
from tickloom.sources.lines import extract_leading_seq, prepend_seq, strip_leading_seq
from tickloom.sources.recordings import recording_path
from tickloom.streaming.job import ForeachBatchJob, SeqDeduplicatingJob
from tickloom.streaming.replay import create_scratch_job, replay


class TickerRelay(SeqDeduplicatingJob):
    """Append each ticker frame's first payload exactly once to a folder of JSON Lines files.

    Payloads are forwarded in full, including unknown fields, so consumers do not need to know the
    exchange's envelope format. All other frames are dropped.
    """

    input_schema = select_fields(FEED_FRAMES, "seq", "value")

    def __init__(self, spark: SparkSession, output: str, checkpoint: str) -> None:
        super().__init__(spark, output, checkpoint)
        self._files = LandingFolder(spark, output, "text")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return extract_ticker_lines(stream.select(*self.input_schema.names))

    def take(self, batch: DataFrame, epoch_id: int) -> None:
        lines = batch.orderBy("seq").select(prepend_seq("seq", "line").alias("value"))
        self._files.append(lines, epoch_id)

    def result(self) -> DataFrame:
        lines = self.spark.read.text(self.output)
        return lines.select(
            extract_leading_seq("value").alias("seq"),
            strip_leading_seq("value").alias("line"),
        )


def relay_ticker_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON line relayed for each ticker frame, with its symbol and price."""
    lines = replay(
        create_scratch_job(TickerRelay, spark), recording_path(data_dir, "feed_frames")
    )
    return with_tick_fields(lines, "line", select_fields(TICK, "symbol", "last"))


class LineParser(ForeachBatchJob):
    """Append each line exactly once to a table of typed ticks. Malformed lines parse to nulls.

    To read a folder of text files, use `sources.streams.stream_lines` as the source.
    """

    input_schema = select_fields(TICK_LINES, "seq", "value")
    order = None

    def __init__(self, spark: SparkSession, output: str, checkpoint: str) -> None:
        super().__init__(spark, output, checkpoint)
        self._files = LandingFolder(spark, output, "parquet")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_tick_fields(stream, "value").select(*NUMBERED_TICK.names)

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        self._files.append(batch, epoch_id)

    def result(self) -> DataFrame:
        return self.spark.read.schema(NUMBERED_TICK).parquet(self.output)


def parse_tick_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every recorded line into the 13 typed tick fields."""
    return replay(
        create_scratch_job(LineParser, spark), recording_path(data_dir, "tick_lines")
    )
