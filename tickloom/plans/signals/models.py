"""Models that predict the next minute's price move from the dashboard's indicators."""

from fractions import Fraction

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import MINUTE, seconds_between
from tickloom.operators.bars import (
    DEFAULT_SPANS,
    Spans,
    build_close_series,
    with_bar_indicators,
)
from tickloom.operators.ticks import filter_tradable
from tickloom.schemas import TRADE
from tickloom.sources.recordings import read_recording
from tickloom.sources.scratch import materialise, scratch_path
from tickloom.sources.tables import Table, read_table

TRAINING_SHARE = Fraction(4, 5)

_FLAT_RANGE = 1e-9
# Log ratios beyond this magnitude are compressed so that a price outlier cannot dominate the fit.
_TYPICAL_MOVE = 0.001
_REFERENCE_PRICES = (
    "previous",
    *(f"{kind}{n}" for kind in ("ma", "ema") for n in DEFAULT_SPANS.averages),
)
_FEATURES = ("rsi_lean", *(f"over_{base}" for base in _REFERENCE_PRICES))


def _has_next_minute() -> Column:
    return seconds_between("timestamp", "later.timestamp") == MINUTE


def fit_ema_gap_regressions(
    ticks: DataFrame, span: int = 5, min_samples: int = 10
) -> DataFrame:
    """Fit a per-symbol OLS regression of the next log return on the log price-to-EMA ratio.

    A positive slope indicates momentum and a negative slope mean reversion. The coefficients are
    null for a symbol whose ratio is constant.
    """
    last = F.col("last")
    samples = (
        with_bar_indicators(
            build_close_series(filter_tradable(ticks)), Spans(averages=(span,)), ahead=1
        )
        .filter(_has_next_minute())
        .select(
            "symbol",
            F.log(F.try_divide(last, f"ema{span}")).alias("x"),
            F.log(F.col("later.last") / last).alias("y"),
        )
    )
    covariance = F.when(F.max("x") - F.min("x") >= _FLAT_RANGE, F.covar_pop("x", "y"))
    slope = F.try_divide(covariance, F.var_pop("x"))
    return (
        samples.groupBy("symbol")
        .agg(
            F.count("*").alias("samples"),
            slope.alias("slope"),
            (F.avg("y") - slope * F.avg("x")).alias("intercept"),
            F.sqrt(F.abs(F.var_pop("y") - slope * covariance)).alias("rmse"),
        )
        .filter(F.col("samples") >= min_samples)
    )


def ema_gap_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each symbol's next-minute return on the gap between its price and five-bar EMA."""
    return fit_ema_gap_regressions(read_recording(spark, data_dir, "ticks"))


def build_bar_features(ticks: DataFrame) -> DataFrame:
    """Build each minute bar's features and `rose` label (null if the next minute has no bar).

    No feature depends on the price level, so one model serves all symbols.
    """

    def scale_log_ratio(base: str) -> Column:
        log_ratio = F.coalesce(F.log("last") - F.log(base), F.lit(0.0))
        return F.asinh(log_ratio / _TYPICAL_MOVE).alias(f"over_{base}")

    return with_bar_indicators(
        build_close_series(filter_tradable(ticks)), ahead=1
    ).select(
        "symbol",
        "timestamp",
        F.when(_has_next_minute(), F.col("later.last") > F.col("last")).alias("rose"),
        (F.col("rsi") / 50 - 1).alias("rsi_lean"),
        *map(scale_log_ratio, _REFERENCE_PRICES),
    )


def train_move_model(examples: DataFrame, path: str) -> PipelineModel:
    """Fit a logistic regression on labelled `build_bar_features` rows and save it to a new path.

    With so few features, iteratively reweighted least squares converges in a few passes.
    """
    stages = [
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
        GeneralizedLinearRegression(
            family="binomial", regParam=0.01, tol=1e-3, predictionCol="p_rise"
        ),
    ]
    model = Pipeline(stages=stages).fit(
        examples.withColumn("label", F.col("rose").cast("double"))
    )
    model.save(path)
    return model


def forecast_held_out(ticks: DataFrame, model_path: str) -> DataFrame:
    """Train on the earliest 80% of minutes and predict the probability `p_rise` for the rest.

    The split is chronological to avoid leakage between adjacent minutes. If the training set is
    empty, `p_rise` is 0.5 and no model is saved.
    """
    examples = materialise(build_bar_features(ticks).filter(F.isnotnull("rose")))
    epoch_seconds = F.unix_seconds("timestamp")
    minutes = examples.select(epoch_seconds.alias("start")).distinct()
    training_minutes = int(minutes.count() * TRAINING_SHARE)
    if training_minutes:
        # Sorting distinct minutes is cheap: a year has only about half a million.
        cutoff = (
            minutes.orderBy("start")
            .limit(training_minutes)
            .agg(F.max("start"))
            .first()[0]
        )
        model = train_move_model(examples.filter(epoch_seconds <= cutoff), model_path)
        scored = model.transform(examples.filter(epoch_seconds > cutoff))
    else:
        scored = examples.withColumn("p_rise", F.lit(0.5))
    return scored.select("symbol", "timestamp", "rose", "p_rise")


def train_and_test(
    spark: SparkSession, ticks: str, model: str, output: str
) -> DataFrame:
    """Train and save a next-move model from the `ticks` path, and write its held-out forecasts."""
    return Table(spark, output).replace(
        forecast_held_out(read_table(spark, ticks, TRADE), model)
    )


def score_bars(spark: SparkSession, ticks: str, model: str, output: str) -> DataFrame:
    """Write a saved model's probability of a higher close for each bar from the `ticks` path."""
    scored = PipelineModel.load(model).transform(
        build_bar_features(read_table(spark, ticks, TRADE))
    )
    return Table(spark, output).replace(scored.select("symbol", "timestamp", "p_rise"))


def next_move_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that the next minute closes higher, for held-out minutes."""
    return forecast_held_out(
        read_recording(spark, data_dir, "ticks"), scratch_path(spark, "model")
    )
