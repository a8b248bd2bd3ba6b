"""Detect market regimes by clustering each symbol's hourly trading features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import price_loss, price_gain
from tickloom.functions.times import HOUR, MINUTE, floor_time
from tickloom.operators.bars import build_close_bars
from tickloom.operators.ticks import filter_tradable
from tickloom.sources.recordings import read_recording
from tickloom.sources.scratch import materialise

REGIME_FEATURES = ("strength", "swing", "activity")

_MIN_CLOSES = 5
# A price range of 4% maps to the maximum `swing` of 1.
_SWING_SCALE = 25


def compute_hourly_features(ticks: DataFrame) -> DataFrame:
    """Compute each symbol-hour's gain share, price range and active-minute share, all in [0, 1]."""
    # Each window partition holds at most 60 bars.
    hour_window = Window.partitionBy("hour_start", "symbol").orderBy("timestamp")
    gains = F.sum(price_gain("change"))
    losses = F.sum(price_loss("change"))
    return (
        build_close_bars(filter_tradable(ticks))
        .withColumn("hour_start", floor_time("timestamp", HOUR))
        .withColumn("change", F.col("last") - F.lag("last").over(hour_window))
        .groupBy("symbol", "hour_start")
        .agg(
            F.count("*").alias("closes"),
            F.coalesce(F.try_divide(gains, gains + losses), F.lit(0.5)).alias(
                "strength"
            ),
            F.least(
                _SWING_SCALE * (1 - F.min("last") / F.max("last")), F.lit(1.0)
            ).alias("swing"),
            (F.count("*") / (HOUR // MINUTE)).alias("activity"),
        )
        .filter(F.col("closes") >= _MIN_CLOSES)
        .drop("closes")
    )


def assign_regimes(
    hourly_features: DataFrame, num_regimes: int = 4, seed: int = 7
) -> DataFrame:
    """Add a k-means `regime`, so signals can be evaluated separately in calm and volatile hours.

    The features already share the same range, so they are not rescaled. Cluster IDs are arbitrary.
    """
    hourly_features = materialise(hourly_features)
    if hourly_features.isEmpty():
        return hourly_features.withColumn("regime", F.lit(0))
    assembled = VectorAssembler(
        inputCols=list(REGIME_FEATURES), outputCol="features"
    ).transform(hourly_features)
    kmeans = KMeans(
        k=num_regimes,
        seed=seed,
        initSteps=num_regimes,
        maxIter=100,
        tol=1e-3,
        predictionCol="regime",
    )
    return kmeans.fit(assembled).transform(assembled).drop("features")


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each symbol-hour with at least five closes to one of four regimes."""
    return assign_regimes(
        compute_hourly_features(read_recording(spark, data_dir, "ticks"))
    )
