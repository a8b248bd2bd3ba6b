"""Normalise symbols to a common time grid and currency for comparison."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import MINUTE, seconds_between
from tickloom.operators.asof import asof_join_ticks
from tickloom.operators.bars import build_close_bars
from tickloom.operators.series import (
    previous,
    running_count,
    with_running_aggregates,
    series_size,
)
from tickloom.operators.ticks import filter_priced, filter_tradable
from tickloom.schemas import TRADE_FIELDS
from tickloom.sources.recordings import read_recording
from tickloom.sources.scratch import materialise

# Long gaps are forward-filled in blocks of this many grid steps to spread the work across tasks.
_GRID_BLOCK_SIZE = 4_096
_LEGS = ("direct", "bridge_out", "bridge_in")


def align_prices(ticks: DataFrame, width: int = MINUTE) -> DataFrame:
    """Align each symbol's prices to a shared time grid, from its first tick to the end of the grid.

    The grid contains every bar in which any symbol traded. A symbol's missing bars are
    forward-filled from its last close, with a `tick_count` of 0. `age` is the time elapsed since
    that close's bar, measured in bar widths.
    """
    bars = materialise(build_close_bars(filter_priced(ticks), width).drop("closed_at"))
    bar_starts = materialise(bars.select("timestamp").distinct())
    grid = materialise(
        with_running_aggregates(
            bar_starts, [], ["timestamp"], step=running_count(), steps=series_size()
        )
    )

    step = F.col("step")
    indexed_bars = materialise(
        bars.join(grid, "timestamp").withColumn("backwards", -step)
    )
    filled = (
        with_running_aggregates(
            indexed_bars, ["symbol"], ["backwards"], next_step=previous("step")
        )
        .withColumn("until", F.coalesce(F.col("next_step") - 1, "steps"))
        .withColumn(
            "step", F.explode(F.sequence(step, "until", F.lit(_GRID_BLOCK_SIZE)))
        )
        .repartition("step", "symbol")
        .withColumn(
            "step",
            F.explode(F.sequence(step, F.least("until", step + _GRID_BLOCK_SIZE - 1))),
        )
    )
    age = (seconds_between("timestamp", "start") / width).cast("long")
    return filled.join(
        grid.select("step", F.col("timestamp").alias("start")), "step"
    ).select(
        "symbol",
        "start",
        "last",
        "seq",
        F.when(age == 0, F.col("tick_count")).otherwise(0).alias("tick_count"),
        age.alias("age"),
    )


def aligned_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all symbols on a shared one-minute grid, with prices forward-filled across gaps."""
    panel = align_prices(read_recording(spark, data_dir, "ticks"))
    return panel.withColumnsRenamed({"start": "minute_start", "age": "age_minutes"})


def convert_prices(
    ticks: DataFrame, currency: str = "USD", max_age: int = 120
) -> DataFrame:
    """Convert each tradable `base/quote` tick to `currency`, adding the exchange `rate` used.

    `route` is the first that applies: `same` if the quote is the target currency, `direct` if the
    quote/currency pair has a price at most `max_age` seconds old, `cross` if the quote's bridge
    asset has such a price in both currencies, or `none`. Of the base assets traded in both
    currencies, the bridge is the one with the most ticks in the quote currency. `restated` is the
    price multiplied by the rate.
    """
    symbol_parts = F.split("symbol", "/")
    pair_ticks = (
        filter_tradable(ticks)
        .filter(F.col("symbol").rlike(r"^[^/]+/[^/]+\z"))
        .select(
            *TRADE_FIELDS,
            F.get(symbol_parts, 0).alias("base"),
            F.get(symbol_parts, 1).alias("quote"),
        )
    )
    legs = materialise(_get_conversion_legs(pair_ticks, currency))
    leg_lookups = (
        pair_ticks.select("seq", "timestamp", "quote").join(legs, "quote").drop("quote")
    )
    asof_matches = asof_join_ticks(materialise(leg_lookups), pair_ticks, "timestamp")
    leg_prices = (
        asof_matches.filter(seconds_between("tick.timestamp", "timestamp") <= max_age)
        .groupBy("seq")
        .agg(
            *(
                F.max(F.when(F.col("leg") == leg, F.col("tick.last"))).alias(leg)
                for leg in _LEGS
            )
        )
    )
    rates = {
        "same": F.when(F.col("quote") == currency, 1.0),
        "direct": F.col("direct"),
        "cross": F.col("bridge_out") / F.col("bridge_in"),
    }
    route = F.coalesce(
        *(F.when(rate.isNotNull(), name) for name, rate in rates.items())
    )
    rate = F.coalesce(*rates.values())
    return pair_ticks.join(leg_prices, "seq", "left").select(
        "seq",
        "base",
        "quote",
        F.coalesce(route, F.lit("none")).alias("route"),
        rate.alias("rate"),
        (F.col("last") * rate).alias("restated"),
    )


def _get_conversion_legs(pair_ticks: DataFrame, currency: str) -> DataFrame:
    """Return (quote, leg, symbol) for the pairs, at most three, that convert each foreign quote."""
    pair_counts = materialise(pair_ticks.groupBy("base", "quote").count())
    foreign_pairs = pair_counts.filter(F.col("quote") != currency)
    convertible_bases = pair_counts.filter(F.col("quote") == currency).select("base")
    bridges = (
        foreign_pairs.join(convertible_bases, "base", "left_semi")
        .groupBy("quote")
        .agg(F.min_by("base", F.struct(-F.col("count"), "base")).alias("base"))
    )

    def build_leg(df: DataFrame, name: str, base_col: str, quote: Column) -> DataFrame:
        return df.select("quote", F.lit(name), F.concat_ws("/", base_col, quote))

    direct_quotes = convertible_bases.toDF("quote").filter(F.col("quote") != currency)
    return (
        build_leg(direct_quotes, "direct", "quote", F.lit(currency))
        .union(build_leg(bridges, "bridge_out", "base", F.lit(currency)))
        .union(build_leg(bridges, "bridge_in", "base", F.col("quote")))
        .toDF("quote", "leg", "symbol")
    )


def usd_tick_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick's price in USD, using point-in-time exchange rates from the same feed."""
    converted = convert_prices(read_recording(spark, data_dir, "ticks"))
    return converted.replace("same", "usd", "route").withColumnRenamed(
        "restated", "usd_last"
    )
