"""Brute-force reference implementations for results that cannot be expressed in SQL."""

import json
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise
from statistics import fmean


def finite_or_none(value: object) -> float | None:
    is_number = isinstance(value, int | float) and not isinstance(value, bool)
    return float(value) if is_number and math.isfinite(value) else None


def filter_identified_ticks(ticks: Iterable[dict]) -> list[dict]:
    return [tick for tick in ticks if tick["symbol"] is not None and tick["timestamp"]]


def filter_priced_ticks(ticks: Iterable[dict]) -> list[dict]:
    return [
        tick
        for tick in filter_identified_ticks(ticks)
        if finite_or_none(tick["last"]) is not None
    ]


def filter_tradable_ticks(ticks: Iterable[dict]) -> list[dict]:
    return [tick for tick in filter_priced_ticks(ticks) if tick["last"] > 0]


def deduplicate_and_sort_by_seq(rows: Iterable[dict]) -> list[dict]:
    """Deduplicate rows by `seq` and return them in ascending `seq` order."""
    return [row for _, row in sorted({row["seq"]: row for row in rows}.items())]


def sort_by_event_time(rows: Iterable[dict]) -> list[dict]:
    return sorted(rows, key=lambda row: (row["timestamp"], row["seq"]))


def truncate_to_minute(timestamp: datetime) -> datetime:
    return timestamp.replace(second=0, microsecond=0)


def truncate_to_hour(timestamp: datetime) -> datetime:
    return truncate_to_minute(timestamp).replace(minute=0)


def drop_late_ticks(ticks: Iterable[dict]) -> Iterator[dict]:
    max_event_times = {}
    for tick in deduplicate_and_sort_by_seq(filter_identified_ticks(ticks)):
        event_time = tick["timestamp"]
        max_event_times[tick["symbol"]] = max(
            max_event_times.get(tick["symbol"], event_time), event_time
        )
        if (max_event_times[tick["symbol"]] - event_time).total_seconds() <= 120:
            yield tick


def parse_first_payload(frame: dict) -> dict | None:
    try:
        message = json.loads(frame["value"] or "")
    except ValueError:
        return None
    match message:
        case {"channel": "ticker", "data": [dict() as payload, *_]}:
            return payload
    return None


def build_minute_bars(ticks: Iterable[dict]) -> dict[str, list[dict]]:
    """Return each symbol's minute bars in time order, with moving averages and RSI."""
    closes = defaultdict(dict)
    bars = defaultdict(list)
    for tick in sort_by_event_time(ticks):
        closes[tick["symbol"]][truncate_to_minute(tick["timestamp"])] = tick["last"]
    for symbol, series in closes.items():
        history, emas = [], {}
        for minute, close in series.items():
            bar = {
                "timestamp": minute,
                "last": close,
                "previous": history[-1] if history else None,
            }
            history.append(close)
            for span in (5, 10, 30):
                ema = emas.get(span, close)
                emas[span] = bar[f"ema{span}"] = ema + (close - ema) * 2 / (span + 1)
                bar[f"ma{span}"] = fmean(history[-span:])
            deltas = [
                current - previous for previous, current in pairwise(history[-15:])
            ]
            gains = sum(d for d in deltas if d > 0)
            losses = -sum(d for d in deltas if d < 0)
            bars[symbol].append(
                bar | {"rsi": 100 * gains / (gains + losses) if losses else 100.0}
            )
    return bars


def get_signal_side(bar: dict, span: int, threshold: float) -> int:
    """Return 1 for a buy signal, -1 for a sell signal and 0 for neither."""

    def compare(left: float, right: float) -> int:
        return 0 if math.isclose(left, right) else 1 if left > right else -1

    price_vs_averages = {
        compare(bar["last"], bar[f"{kind}{span}"]) for kind in ("ma", "ema")
    }
    is_buy = price_vs_averages == {1} and compare(bar["rsi"], threshold) < 0
    is_sell = price_vs_averages == {-1} and compare(bar["rsi"], 100 - threshold) > 0
    return is_buy - is_sell


def format_number(value: float | None, plus: bool = False) -> str:
    if finite_or_none(value) is None:
        return "--"
    magnitude = Decimal(repr(abs(value))).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return f"{'-' if value < 0 else '+' * plus}{magnitude:,}"


def format_panel_texts(snapshot: dict, previous_price: float | None) -> tuple[str, ...]:
    last_price = snapshot["last"]
    timestamp = snapshot["timestamp"]
    change = "--"
    if previous_price is not None:
        delta = last_price - previous_price
        plus = "+" * (last_price >= previous_price)
        percent = (
            f"{format_number(delta / previous_price * 100)}%"
            if previous_price
            else "--"
        )
        change = f"{plus}{format_number(delta)} ({plus}{percent})"
    emas = [finite_or_none(snapshot[f"ema{span}"]) for span in (5, 10, 30)]
    return (
        f"${format_number(last_price)}",
        change,
        timestamp.strftime("%a, %d %b %Y %H:%M:%S GMT") if timestamp else "--",
        format_number(snapshot["rsi"]),
        *(f"${format_number(ema)}" for ema in emas),
        *(
            format_number(None if ema is None else last_price - ema, plus=True)
            for ema in emas
        ),
    )
