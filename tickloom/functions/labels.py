"""Dashboard labels for RSI state, trend alignment and trading signal.

Inputs must be finite numbers or null; pass raw values through `numbers.finite_or_null` first.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnLike, as_column
from tickloom.functions.numbers import ROUNDING_TOLERANCE, exceeds

# Dashboard labels and the explanation displayed under each.
MISSING = "--"
NO_DATA = "NO DATA"
OVERBOUGHT = "OVERBOUGHT"
OVERSOLD = "OVERSOLD"
NEUTRAL = "NEUTRAL"
BULLISH = "BULLISH STACK"
BEARISH = "BEARISH STACK"
MIXED = "MIXED"
BUY, SELL, HOLD = "BUY BIAS", "SELL BIAS", "HOLD"
LIVE = "LIVE"
INVALID = "INVALID PAYLOAD"
FAILED = "FAILED"
TREND_REASONS = {
    MISSING: "Waiting for valid MA/EMA values",
    BULLISH: "Last > MA5 > MA10 and EMA5 > EMA10",
    BEARISH: "Last < MA5 < MA10 and EMA5 < EMA10",
    MIXED: "Indicators are crossing or diverging",
}
SIGNAL_REASONS = {
    MISSING: "Signal unavailable (insufficient data)",
    BUY: "Price above trend while RSI is low",
    SELL: "Price below trend while RSI is high",
    HOLD: "No strong directional confluence",
}


@dataclass(frozen=True)
class LabelThresholds:
    """RSI thresholds for the labels, and the relative tolerance for treating values as equal."""

    overbought: float = 70
    oversold: float = 30
    buy_below: float = 35
    sell_above: float = 65
    tolerance: float = 0.0


# Compare externally supplied values exactly; allow for rounding error in values computed here.
EXACT_THRESHOLDS = LabelThresholds()
TOLERANT_THRESHOLDS = LabelThresholds(tolerance=ROUNDING_TOLERANCE)


def _any_null(*columns: Column) -> Column:
    return reduce(or_, (column.isNull() for column in columns))


def rsi_state(
    rsi: ColumnLike, thresholds: LabelThresholds = EXACT_THRESHOLDS
) -> Column:
    """Classify the RSI as overbought, oversold or neutral. Both thresholds are inclusive."""
    rsi = as_column(rsi)
    return (
        F.when(rsi.isNull(), NO_DATA)
        .when(
            ~exceeds(F.lit(thresholds.overbought), rsi, thresholds.tolerance),
            OVERBOUGHT,
        )
        .when(~exceeds(rsi, F.lit(thresholds.oversold), thresholds.tolerance), OVERSOLD)
        .otherwise(NEUTRAL)
    )


def rsi_fill(rsi: ColumnLike) -> Column:
    """Return the gauge fill level: the RSI clamped to [0, 100], or 0 if it is null."""
    return F.least(F.greatest(rsi, F.lit(0.0)), F.lit(100.0))


def _common_direction(pairs: list[tuple[Column, Column]], tolerance: float) -> Column:
    """Return 1 if left > right for every pair, -1 if left < right for every pair, otherwise 0."""
    all_above = reduce(and_, (exceeds(left, right, tolerance) for left, right in pairs))
    all_below = reduce(and_, (exceeds(right, left, tolerance) for left, right in pairs))
    return F.when(all_above, 1).when(all_below, -1).otherwise(0)


def price_side(
    last_price: ColumnLike, ma: ColumnLike, ema: ColumnLike, tolerance: float
) -> Column:
    """Return 1 if the price is above both moving averages, -1 if below both, otherwise 0."""
    last_price, ma, ema = map(as_column, (last_price, ma, ema))
    return _common_direction([(last_price, ma), (last_price, ema)], tolerance)


def rsi_side(rsi: ColumnLike, thresholds: LabelThresholds) -> Column:
    """Return 1 if the RSI is below `buy_below`, -1 if above `sell_above`, otherwise 0."""
    rsi = as_column(rsi)
    return (
        F.when(exceeds(F.lit(thresholds.buy_below), rsi, thresholds.tolerance), 1)
        .when(exceeds(rsi, F.lit(thresholds.sell_above), thresholds.tolerance), -1)
        .otherwise(0)
    )


def classify_trend(
    last_price: ColumnLike,
    fast_ma: ColumnLike,
    slow_ma: ColumnLike,
    fast_ema: ColumnLike,
    slow_ema: ColumnLike,
    thresholds: LabelThresholds = EXACT_THRESHOLDS,
) -> Column:
    """Classify the alignment of the price and its moving averages as bullish, bearish or mixed."""
    inputs = [
        as_column(value) for value in (last_price, fast_ma, slow_ma, fast_ema, slow_ema)
    ]
    last_price, fast_ma, slow_ma, fast_ema, slow_ema = inputs
    direction = _common_direction(
        [(last_price, fast_ma), (fast_ma, slow_ma), (fast_ema, slow_ema)],
        thresholds.tolerance,
    )
    return F.when(_any_null(*inputs), MISSING).otherwise(
        map_lookup(direction, {1: BULLISH, -1: BEARISH, 0: MIXED})
    )


def is_bullish(label: ColumnLike) -> Column:
    """Return true for a bullish trend, false for a bearish trend, otherwise null."""
    return map_lookup(label, {BULLISH: True, BEARISH: False})


def classify_signal(
    last_price: ColumnLike,
    ma: ColumnLike,
    ema: ColumnLike,
    rsi: ColumnLike,
    thresholds: LabelThresholds = EXACT_THRESHOLDS,
) -> Column:
    """Classify the trading signal as buy, sell or hold.

    Buy requires a low RSI and a price above both moving averages. Sell requires a high RSI and a
    price below both.
    """
    last_price, ma, ema, rsi = map(as_column, (last_price, ma, ema, rsi))
    side = price_side(last_price, ma, ema, thresholds.tolerance)
    return (
        F.when(_any_null(last_price, ma, ema, rsi), MISSING)
        .when(
            exceeds(F.lit(thresholds.buy_below), rsi, thresholds.tolerance)
            & (side == 1),
            BUY,
        )
        .when(
            exceeds(rsi, F.lit(thresholds.sell_above), thresholds.tolerance)
            & (side == -1),
            SELL,
        )
        .otherwise(HOLD)
    )


def health_status(is_valid: ColumnLike) -> Column:
    """Return `LIVE` if the payload has a valid price, otherwise `INVALID`."""
    return F.when(as_column(is_valid), LIVE).otherwise(INVALID)


def map_lookup(key: ColumnLike, mapping: Mapping) -> Column:
    """Look up a key in a small constant mapping, returning null if it is absent."""
    map_column = F.create_map(
        *(F.lit(item) for entry in mapping.items() for item in entry)
    )
    return F.try_element_at(map_column, as_column(key))
