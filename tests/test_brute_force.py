"""Check queries that return text, JSON or batch IDs against pure-Python reference results."""

import json
from collections import defaultdict
from datetime import UTC, datetime
from itertools import product

import pytest

from tests import brute_force as brute
from tests.compare import assert_rows_equal, collect_dicts, collect_tuples
from tests.samples import read
from tickloom import queries
from tickloom.operators.charts import CHART_SERIES
from tickloom.schemas import SNAPSHOT_NUMERIC_FIELDS, TICK_NUMERIC_FIELDS
from tickloom.session import REPLAY_MIN_BATCHES, session_options


def test_snapshot_report(spark, data_dir):
    expected, previous_prices = [], {}
    for row in brute.deduplicate_and_sort_by_seq(read(data_dir, "snapshots")):
        if brute.finite_or_none(row["last"]) is not None:
            expected.append(
                (
                    row["seq"],
                    *brute.format_panel_texts(row, previous_prices.get(row["symbol"])),
                )
            )
            previous_prices[row["symbol"]] = row["last"]
    assert_rows_equal(
        collect_tuples(queries.snapshot_report(spark, data_dir)), expected
    )


def test_relay_ticker_lines(spark, data_dir):
    def normalize_json(line: str) -> str:
        return json.dumps(json.loads(line, parse_int=float))

    expected = []
    for frame in brute.deduplicate_and_sort_by_seq(read(data_dir, "feed_frames")):
        if (payload := brute.parse_first_payload(frame)) is not None:
            symbol = payload.get("symbol")
            last = payload.get("last")
            symbol = symbol if isinstance(symbol, str) else None
            last = last if type(last) in (int, float) else None
            expected.append(
                (frame["seq"], normalize_json(json.dumps(payload)), symbol, last)
            )
    relayed = collect_tuples(queries.relay_ticker_lines(spark, data_dir))
    assert_rows_equal(
        [(seq, normalize_json(line), *rest) for seq, line, *rest in relayed], expected
    )


def test_publish_batch_records(spark, data_dir):
    expected = {}
    for row in brute.sort_by_event_time(
        row for row in read(data_dir, "ticks") if row["timestamp"]
    ):
        received_at = row["received_at"]
        timestamp_text = row["timestamp"].strftime("%Y-%m-%d %H:%M:%S")
        key = (
            received_at.replace(second=received_at.second // 5 * 5, microsecond=0),
            row["symbol"],
        )
        body = {name: brute.finite_or_none(row[name]) for name in TICK_NUMERIC_FIELDS}
        body |= {"symbol": row["symbol"], "timestamp": timestamp_text}
        expected[key] = (*key, row["seq"], body["last"], timestamp_text, body)
    published = collect_tuples(queries.publish_batch_records(spark, data_dir))
    assert_rows_equal(
        [(*rest, json.loads(body)) for *rest, body in published], expected.values()
    )


def test_stream_epoch_archive(spark, data_dir):
    def format_timestamp(timestamp: datetime | None) -> str | None:
        return timestamp and timestamp.strftime("%Y-%m-%d %H:%M:%S.%f").rstrip(
            "0"
        ).rstrip(".")

    archive = sorted(collect_tuples(queries.stream_epoch_archive(spark, data_dir)))
    expected = [
        (
            row["seq"],
            row["symbol"],
            row["last"],
            format_timestamp(row["timestamp"]),
            format_timestamp(row["received_at"]),
        )
        for row in read(data_dir, "ticks")
    ]
    assert_rows_equal([row[:-1] for row in archive], expected)
    epochs = [row[-1] for row in archive]
    assert epochs == sorted(epochs) and set(epochs) == {0, 1, 2}


def test_stamped_stream(spark, data_dir):
    started_at = datetime.now(UTC)
    ((timestamp_text, value, epoch),) = collect_tuples(
        queries.stamped_stream(spark, data_dir)
    )
    assert (
        started_at <= datetime.fromisoformat(f"{timestamp_text}Z") <= datetime.now(UTC)
    )
    assert (value, epoch) == (
        max(row["value"] for row in read(data_dir, "rate_rows")),
        2,
    )


@pytest.mark.parametrize("batches", [1, 3, 12])
def test_stream_candles_are_independent_of_batch_boundaries(spark, odd_dir, batches):
    prices = defaultdict(list)
    for row in brute.sort_by_event_time(
        brute.filter_priced_ticks(brute.drop_late_ticks(read(odd_dir, "ticks")))
    ):
        prices[row["symbol"], brute.truncate_to_minute(row["timestamp"])].append(
            row["last"]
        )
    with session_options(spark, {REPLAY_MIN_BATCHES.key: str(batches)}):
        candles = queries.stream_candles(spark, odd_dir)
    assert_rows_equal(
        collect_tuples(candles),
        [
            (*key, xs[0], max(xs), min(xs), xs[-1], len(xs))
            for key, xs in prices.items()
        ],
    )


def get_subscribed_ticks(data_dir: str) -> list[dict]:
    subscription_keys = [
        (request["connection_id"], symbol)
        for request in read(data_dir, "subscriptions")
        if request["method"] == "subscribe"
        and (request["params"] or {}).get("channel") == "ticker"
        for symbol in request["params"]["symbol"] or []
    ]
    ticks = []
    for frame in read(data_dir, "feed_frames"):
        payload = brute.parse_first_payload(frame) or {}
        symbol, timestamp = payload.get("symbol"), payload.get("timestamp")
        if (
            (frame["connection_id"], symbol) in subscription_keys
            and isinstance(timestamp, str)
            and "T" in timestamp
        ):
            fields = {
                "timestamp": datetime.fromisoformat(timestamp).astimezone(UTC),
                "symbol": symbol,
            }
            ticks.append(
                fields
                | {
                    "seq": frame["seq"],
                    "last": brute.finite_or_none(payload.get("last")),
                }
            )
    return ticks


def test_feed_to_dashboard(spark, data_dir):
    bars_by_symbol = brute.build_minute_bars(
        brute.filter_priced_ticks(brute.drop_late_ticks(get_subscribed_ticks(data_dir)))
    )
    dashboards = collect_dicts(queries.feed_to_dashboard(spark, data_dir))
    assert sorted(row["symbol"] for row in dashboards) == sorted(bars_by_symbol) != []

    for row in dashboards:
        bars, snapshot_fields = bars_by_symbol[row["symbol"]], (
            "timestamp",
            *SNAPSHOT_NUMERIC_FIELDS,
        )
        assert_rows_equal(
            [[row[name] for name in snapshot_fields]],
            [[bars[-1][name] for name in snapshot_fields]],
        )
        assert row["updates"] == len(bars)
        assert (
            row["signal"]
            == ["HOLD", "BUY BIAS", "SELL BIAS"][brute.get_signal_side(bars[-1], 5, 35)]
        )
        texts = tuple(text for name, text in row.items() if name.endswith("_text"))
        assert texts == brute.format_panel_texts(row, bars[-1]["previous"])

        history = bars[-120:] if len(bars) > 1 else []
        low, high = row["axis_min"], row["axis_max"]
        assert_rows_equal(
            [
                (
                    point["series"],
                    point["position"],
                    point["x"],
                    low + point["y"] * (high - low),
                )
                for point in json.loads(row["chart"])
            ],
            [
                (name, position, position / (len(history) - 1), bar[name])
                for name, (position, bar) in product(CHART_SERIES, enumerate(history))
            ],
        )
