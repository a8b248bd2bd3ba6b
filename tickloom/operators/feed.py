"""Extract ticks from raw exchange frames and filter them by subscription."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.operators.parsing import with_payload_fields, with_payload_text
from tickloom.schemas import TICK

TICKER_CHANNEL = "ticker"
SUBSCRIBE_METHOD = "subscribe"


def extract_ticker_lines(frames: DataFrame) -> DataFrame:
    """Keep ticker frames with a payload, replacing `value` with the first payload as `line`."""
    return (
        with_payload_text(frames)
        .filter((F.col("channel") == TICKER_CHANNEL) & F.col("line").isNotNull())
        .select(*frames.drop("value").columns, "line")
    )


def extract_ticks(frames: DataFrame, schema: StructType = TICK) -> DataFrame:
    """Keep ticker frames with a payload, replacing `value` with the first payload's fields."""
    return (
        with_payload_fields(frames, schema)
        .filter((F.col("channel") == TICKER_CHANNEL) & F.col("has_payload"))
        .select(*frames.drop("value", *schema.names).columns, *schema.names)
    )


def filter_symbols(df: DataFrame, symbols: Sequence[str] | None) -> DataFrame:
    """Keep rows for the given symbols, or all rows if `symbols` is None."""
    return df if symbols is None else df.filter(F.col("symbol").isin(list(symbols)))


def get_requested_symbols(subscriptions: DataFrame) -> DataFrame:
    """Explode ticker subscribe requests into `connection_id` and `symbol`, keeping duplicates."""
    return (
        subscriptions.filter(F.col("method") == SUBSCRIBE_METHOD)
        .filter(F.col("params.channel") == TICKER_CHANNEL)
        .select("connection_id", F.explode("params.symbol").alias("symbol"))
        .filter(F.col("symbol").isNotNull())
    )


def filter_subscribed(ticks: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Keep ticks whose connection subscribed to their symbol."""
    # Don't deduplicate requests: Spark cannot split a skewed key if a side was just grouped by it.
    # Force a sort-merge join: Spark would size a broadcast by compressed arrays, not exploded rows.
    requested_symbols = get_requested_symbols(subscriptions).hint("merge")
    return ticks.join(
        requested_symbols, ["connection_id", "symbol"], "left_semi"
    ).select(*ticks.columns)
