"""Filters that select valid ticks for analysis. They also apply to snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import finite_or_null, is_finite, is_positive
from tickloom.schemas import EVENT_ORDER


def filter_timestamped(ticks: DataFrame) -> DataFrame:
    """Keep ticks that have an event time, and replace non-finite prices with null."""
    return ticks.filter(F.isnotnull("timestamp")).withColumn(
        "last", finite_or_null("last")
    )


def filter_identified(ticks: DataFrame) -> DataFrame:
    """Keep ticks that have a symbol and an event time."""
    return ticks.filter(F.isnotnull("symbol") & F.isnotnull("timestamp"))


def filter_priced(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a symbol, an event time and a finite price, which may be zero or negative."""
    return filter_identified(ticks).filter(is_finite("last"))


def filter_tradable(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a symbol, an event time and the finite positive price needed for returns."""
    return filter_identified(ticks).filter(is_positive("last"))


def trade_struct() -> Column:
    """Return a struct of event order and price. Its min is a period's open and its max the close."""
    return F.struct(*EVENT_ORDER, "last")
