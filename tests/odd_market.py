"""Generate a small edge-case market dataset covering the nine recorded tables.

All data is synthetic, including the deliberately corrupted messages. Keys are skewed: one symbol,
connection, query and session each account for over a third of their table. Row order is random.
"""

import json
import math
from collections.abc import Iterator
from pathlib import Path
from random import Random

from tests.samples import (
    INF,
    MIDNIGHT,
    NAN,
    timestamp_at,
    make_payload,
    make_subscription,
    make_tick,
    write,
)
from tickloom.schemas import RECORDING_SCHEMAS, SNAPSHOT_NUMERIC_FIELDS

_SYMBOLS = (
    ["HOT"] * 16 + ["A", "B", "FLAT"] * 5 + [None, "", "a", " A", "É", "É", 'q"\\']
)
_INVALID_NUMBERS = [None, NAN, INF, -INF, 0.0, -0.0, -3.0]
_NON_OBJECT_PAYLOADS = [
    "",
    " ",
    "plain text",
    "17",
    "null",
    '"text"',
    "[]",
    '[{"symbol":"A","last":1}]',
]
_EPOCH_OFFSET_SECONDS = -MIDNIGHT.timestamp()


def _choose_or_default(
    rng: Random, probability: float, choices: list, default: object
) -> object:
    return rng.choice(choices) if rng.random() < probability else default


def _assign_sequence_numbers(rng: Random, rows: list[dict]) -> list[dict]:
    """Assign increasing sequence numbers that have gaps and cross zero."""
    return [
        row | {"seq": n * 10**9 + rng.randrange(9)} for n, row in enumerate(rows, -20)
    ]


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 20) + [rows[30]] * (len(rows) // 2)


def _generate_ticks(rng: Random, count: int) -> list[dict]:
    """Generate random-walk ticks spanning midnight, with ties, late arrivals and bad prices."""
    prices, rows = dict.fromkeys(_SYMBOLS, 100.0), []
    for seconds in (
        _EPOCH_OFFSET_SECONDS - 61.5,
        _EPOCH_OFFSET_SECONDS - 0.5,
        _EPOCH_OFFSET_SECONDS,
        -86_401,
        -86_400,
        -86_399.5,
    ):
        rows.append(make_tick(0, "HOT", seconds, rng.randint(90, 110) + 0.5))
    for index in range(count):
        symbol = rng.choice(_SYMBOLS)
        arrival = (index // 3 * 3 / count - 0.5) * 2400
        if symbol != "FLAT":
            prices[symbol] = round(
                prices[symbol] + rng.gauss(math.sin(index / 40) / 4, 1), 2
            )
        price = prices[symbol]
        delay = rng.choice([0, 0, 0, rng.random(), rng.random()])
        delay = _choose_or_default(
            rng, 0.15, [30, 119.5, 120, 120.000001, 121, 500, -40], delay
        )
        quote = {
            "bid": price - rng.random(),
            "ask": price + 0.25,
            "low": 80.0,
            "high": 120.0,
        }
        quote |= {
            "bid_qty": rng.random(),
            "ask_qty": 2.5,
            "change": rng.choice([0.0, -0.0]),
        }
        rows.append(
            make_tick(
                0,
                symbol,
                _choose_or_default(rng, 0.02, [None], arrival - delay),
                _choose_or_default(
                    rng,
                    0.06 * (symbol != "FLAT"),
                    [*_INVALID_NUMBERS, price * 10],
                    price,
                ),
                received_at=timestamp_at(arrival),
                **{
                    name: _choose_or_default(rng, 0.03, _INVALID_NUMBERS, n)
                    for name, n in quote.items()
                },
            )
        )
        if rng.random() < 0.08:
            rows.append(rng.choice(rows[-60:]) | {"received_at": timestamp_at(arrival)})
        if index == count // 2:
            rows += [
                make_tick(0, "HOT", 0, 100.0 + step % 3) for step in range(count // 8)
            ]
            rows += [make_tick(0, None, None, None), make_tick(0, "UNDATED", None, 5.0)]
            rows += [make_tick(0, "UNPRICED", 0, NAN), make_tick(0, "ONCE", 0, 3e-5)]
    return _assign_sequence_numbers(rng, rows)


def _generate_pair_ticks(rng: Random) -> list[dict]:
    """Generate trading-pair ticks, some malformed, interleaved by `seq` with `_generate_ticks`."""
    pairs = [
        "X/USD",
        "X/EUR",
        "Y/EUR",
        "Y/USD",
        "Y/X",
        "EUR/USD",
        "Z/usd",
        "X/",
        "X/Y/USD",
    ]
    rows = _generate_ticks(rng, 100)
    return [row | {"seq": row["seq"] + 10, "symbol": rng.choice(pairs)} for row in rows]


def _maybe_corrupt_fields(rng: Random, fields: dict) -> dict:
    fields = dict(fields)
    name = rng.choice(["symbol", "last", "timestamp"])
    overrides = rng.choice(
        [
            {name: None},
            {"last": rng.choice(["101.5", "NaN", "", True, [1], 7])},
            {
                "timestamp": rng.choice(
                    ["pending", 1704067200, "2024-01-01T05:30:07.25+05:30"]
                )
            },
            {
                "extra": {"last": 1, "symbol": "INNER", "list": [NAN, "{", "NaN"]},
                "Last": 2,
            },
            {"symbol": rng.choice(["NaN", "{", "~NaN", "line\nbreak", 5])},
        ]
    )
    if rng.random() < 0.03:
        del fields[name]
    return fields | overrides if rng.random() < 0.15 else fields


def _maybe_corrupt_json(rng: Random, document: object) -> str:
    text = json.dumps(document, indent=rng.choice([None, None, 1]), ensure_ascii=False)
    malformed = [
        text[: rng.randrange(1, len(text))],
        text[:-1],
        text + "}",
        text + text,
    ]
    return _choose_or_default(rng, 0.1, _NON_OBJECT_PAYLOADS + malformed * 2, text)


def _generate_tick_lines(rng: Random, existing_ticks: list[dict]) -> list[dict]:
    rows = _assign_sequence_numbers(
        rng, _generate_ticks(rng, 240) + rng.choices(existing_ticks, k=40)
    )
    texts = (
        _maybe_corrupt_json(rng, _maybe_corrupt_fields(rng, make_payload(row)))
        for row in rows
    )
    return [row | {"value": text} for row, text in zip(rows, texts)]


def _generate_feed_frames(rng: Random) -> Iterator[dict]:
    for row in _generate_ticks(rng, 600):
        payload = _maybe_corrupt_fields(rng, make_payload(row))
        edge_case_data = [
            None,
            [],
            [None, payload],
            [7, payload],
            ["{}"],
            payload,
            [payload, 7],
            [payload] * 3,
        ]
        document = {
            "channel": _choose_or_default(
                rng, 0.1, ["Ticker", "ticker ", "trade", None, 7], "ticker"
            ),
            "data": _choose_or_default(
                rng, 0.15, [*edge_case_data, [payload, [payload], "x"]], [payload]
            ),
        }
        document = _choose_or_default(
            rng, 0.1, [dict(reversed(document.items()))], document
        )
        document = _choose_or_default(
            rng, 0.05, [{"channel": "heartbeat"}, {"ok": True}], document
        )
        value = _choose_or_default(
            rng, 0.01, [None], _maybe_corrupt_json(rng, document)
        )
        yield row | {
            "connection_id": rng.choice([1, 1, 1, 1, 2, 2, 3, 4]),
            "value": value,
        }


def _generate_subscriptions() -> list[dict]:
    return [
        make_subscription(1, 1, ["HOT", "A", "A", None, "", "É", "NEVER"]),
        make_subscription(2, 1, ["HOT", "FLAT", "ONCE", "UNPRICED"]),
        make_subscription(3, 2, ["HOT", "B", 'q"\\']),
        make_subscription(4, 3, ["HOT"], method="ping"),
        make_subscription(
            5, 3, ["HOT"], params={"channel": "trade", "symbol": ["HOT"]}
        ),
        make_subscription(6, 3, None),
        make_subscription(7, 3, [], params=None),
        make_subscription(8, 5, ["HOT"]),
    ]


def _generate_snapshots(rng: Random, count: int) -> Iterator[dict]:
    for index, row in enumerate(_generate_ticks(rng, count)):
        price = row["last"] if row["last"] and math.isfinite(row["last"]) else 1234.565
        numeric_fields = {
            name: price + rng.choice([-1.125, 0, 0.004, 2])
            for name in SNAPSHOT_NUMERIC_FIELDS
        }
        rsi = 50 + 45 * math.sin(index / 9)
        numeric_fields["rsi"] = _choose_or_default(
            rng, 0.2, [30.0, 35.0, 65.0, 70.0, -5.0, 120.0], rsi
        )
        numeric_fields = {
            name: _choose_or_default(rng, 0.04, _INVALID_NUMBERS, n)
            for name, n in numeric_fields.items()
        }
        yield numeric_fields | row


def _format_timestamp(row: dict) -> str | None:
    return row["timestamp"] and row["timestamp"].strftime("%Y-%m-%d %H:%M:%S")


def _generate_record_posts(rng: Random) -> Iterator[dict]:
    for row in _generate_ticks(rng, 150):
        record = _maybe_corrupt_fields(
            rng, make_payload(row) | {"timestamp": _format_timestamp(row), "rsi1m": 55}
        )
        yield row | {
            "body": _choose_or_default(
                rng, 0.02, [None], _maybe_corrupt_json(rng, record)
            )
        }


def _generate_batch_posts(rng: Random) -> list[dict]:
    batch_numbers = {}
    rows = [{"query_name": "mute", "received_at": timestamp_at(0)}]
    for index in range(200):
        name = rng.choice(["hot", "hot", "Hot", "other", None])
        batch_numbers[name] = max(
            0, batch_numbers.get(name, 3) + rng.choice([1, 1, 1, 1, 0, 4, -9])
        )
        batch_number = _choose_or_default(rng, 0.1, [None], batch_numbers[name])
        received_at = timestamp_at(index + rng.choice([0, 0, -9_000]))
        rows.append(
            {
                "query_name": name,
                "batch_number": batch_number,
                "received_at": received_at,
            }
        )
    return _assign_sequence_numbers(rng, rows)


def _generate_polls(rng: Random) -> Iterator[dict]:
    formatters = [str, " {} ".format, lambda _: rng.choice(["", "n/a", "1,250.5"])]
    for index, row in enumerate(_generate_snapshots(rng, 480)):
        body = {
            name: _choose_or_default(rng, 0.1, formatters, lambda value: value)(
                row[name]
            )
            for name in SNAPSHOT_NUMERIC_FIELDS
        }
        body["timestamp"] = _choose_or_default(
            rng, 0.05, ["soon", "2024-02-30 00:00:00"], _format_timestamp(row)
        )
        session_id = rng.choice([1] * 9 + [2, 2, 3, 4, 5])
        failure_rate = 1 if session_id == 5 else 0.8 if index % 50 < 6 else 0.05
        yield row | {
            "session_id": session_id,
            "polled_at": row["received_at"],
            "http_status": _choose_or_default(
                rng, failure_rate, [None, 199, 300, 503], 200 + index % 2 * 99
            ),
            "body": _choose_or_default(
                rng, 0.02, [None], _maybe_corrupt_json(rng, body)
            ),
        }


def write_edge_case_market_data(output_dir: Path, seed: int = 11) -> None:
    rng = Random(seed)
    ticks = _generate_ticks(rng, 900)
    tables = {
        "ticks": ticks + _generate_pair_ticks(Random(seed + 1)),
        "feed_frames": _add_duplicates(rng, list(_generate_feed_frames(rng))),
        "subscriptions": _generate_subscriptions(),
        "tick_lines": _generate_tick_lines(rng, ticks),
        "record_posts": _add_duplicates(rng, list(_generate_record_posts(rng))),
        "batch_posts": _add_duplicates(rng, _generate_batch_posts(rng)),
        "snapshots": list(_generate_snapshots(rng, 480)),
        "polls": _add_duplicates(rng, list(_generate_polls(rng))),
        "rate_rows": [
            {"value": index * 3, "timestamp": timestamp_at(index / 10)}
            for index in range(60)
        ],
    }
    for name, rows in tables.items():
        write(
            output_dir / f"{name}.parquet",
            rng.sample(rows, len(rows)),
            RECORDING_SCHEMAS[name],
        )
