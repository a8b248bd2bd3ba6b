"""Tick stream monitoring: throughput, health and heavy-hitter symbols."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.labels import health_status
from tickloom.functions.numbers import finite_or_null
from tickloom.functions.times import MINUTE, floor_time
from tickloom.schemas import TICKS, select_fields
from tickloom.sources.recordings import recording_path
from tickloom.sources.tables import RollingTable
from tickloom.streaming.job import AggregatingJob, ForeachBatchJob
from tickloom.streaming.replay import create_scratch_job, replay

FEED_OBSERVATION = "feed"


class FeedMetrics(AggregatingJob):
    """Count all ticks, and those without a valid price or timestamp, per minute of arrival.

    Per-batch counts are reported as observed metrics in the query's progress.
    """

    input_schema = select_fields(TICKS, "seq", "last", "timestamp", "received_at")
    order = None
    keys = ("minute_start",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_valid = finite_or_null("last").isNotNull()
        counts = [
            F.count("*").alias("input_rows"),
            F.count_if(~is_valid).alias("invalid_rows"),
        ]
        return (
            stream.select(*self.input_schema.names)
            .observe(FEED_OBSERVATION, *counts)
            .groupBy(floor_time("received_at", MINUTE).alias("minute_start"))
            .agg(
                *counts,
                F.count_if(F.col("timestamp").isNull()).alias("undated_rows"),
                F.max("timestamp").alias("newest_event"),
                health_status(F.max_by(is_valid, "seq")).alias("health"),
            )
        )


def stream_feed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tick stream's volume, invalid row counts and health per minute of arrival."""
    return replay(
        create_scratch_job(FeedMetrics, spark), recording_path(data_dir, "ticks")
    )


class HotSymbols(ForeachBatchJob):
    """Track heavy-hitter symbols in a fixed-size, mergeable Misra-Gries summary.

    An estimate is never above the true count, nor more than `total / (counters + 1)` below it.
    Every symbol that accounts for at least `share` of the ticks is reported.
    """

    input_schema = select_fields(TICKS, "seq", "symbol")
    order = None

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        share: float = 0.02,
        counters: int = 400,
    ) -> None:
        if share * (counters + 1) <= 1:
            raise ValueError(
                f"{counters} counters are too few to find a share of {share}"
            )
        super().__init__(spark, output, checkpoint)
        self.share, self.counters = share, counters
        self.summary = RollingTable(spark, output)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("symbol").filter(F.col("symbol").isNotNull())

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        counts = batch.withColumn("count", F.lit(1).cast("long"))
        total = batch.count()
        prior_summary = self.summary.before(epoch_id)
        if prior_summary is not None:
            counts = counts.unionByName(prior_summary.select(F.inline("counters")))
            total += prior_summary.select("total_ticks").first()[0]
        top_counts = (
            counts.groupBy("symbol")
            .agg(F.sum("count").alias("count"))
            .orderBy(F.desc("count"))
            .limit(self.counters + 1)
            .agg(
                F.sort_array(F.collect_list(F.struct("count", "symbol")), False).alias(
                    "leaders"
                )
            )
        )
        # Subtract the largest count that does not fit in the summary from all the others.
        decrement = F.coalesce(F.get("leaders", self.counters)["count"], F.lit(0))
        counters = F.transform(
            F.filter("leaders", lambda counter: counter["count"] > decrement),
            lambda counter: counter.withField("count", counter["count"] - decrement),
        )
        total_ticks = F.lit(total).cast("long").alias("total_ticks")
        self.summary.save(
            epoch_id, top_counts.select(counters.alias("counters"), total_ticks)
        )

    def result(self) -> DataFrame:
        min_share = self.share - 1 / (self.counters + 1)
        return (
            self.summary.read()
            .select(F.inline("counters"), "total_ticks")
            .filter(F.col("count") >= min_share * F.col("total_ticks"))
            .select("symbol", F.col("count").alias("estimated_ticks"), "total_ticks")
        )


def approx_hot_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimated counts for the symbols that make up about 2% or more of the ticks."""
    return replay(
        create_scratch_job(HotSymbols, spark), recording_path(data_dir, "ticks")
    )
