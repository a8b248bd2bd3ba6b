"""Tests for queries on small synthetic datasets with hand-calculated expected results."""

import math
from itertools import accumulate

import pytest

from tests.compare import assert_rows_equal, collect_tuples
from tests.samples import NAN, timestamp_at, make_tick, write
from tickloom import queries
from tickloom.schemas import RECORDING_SCHEMAS

pytestmark = pytest.mark.usefixtures("slicing")


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query, **tables: list[dict]) -> list[tuple]:
        for table_name, rows in tables.items():
            write(
                tmp_path / f"{table_name}.parquet", rows, RECORDING_SCHEMAS[table_name]
            )
        return collect_tuples(query(spark, str(tmp_path)))

    return run_query


def make_signal_tick(
    seq: int, side: str, last: float, seconds: float | None = None
) -> dict:
    moving_average, rsi = {
        "buy": (last - 1, 34),
        "sell": (last + 1, 66),
        "hold": (last - 1, 35),
    }[side]
    event_seconds = seq if seconds is None else seconds
    return make_tick(
        seq, "A", event_seconds, last, ma5=moving_average, ema5=moving_average, rsi=rsi
    )


def test_round_trips_ignore_signals_that_do_not_change_position(answer):
    sides = ["sell", "hold", "buy", "buy", "sell", "sell", "buy", "sell", "buy"]
    rows = [
        make_signal_tick(*row)
        for row in zip(range(9), sides, [9, 9, 10, 5, 15, 30, 20, 10, 8])
    ]
    assert_rows_equal(
        answer(queries.signal_round_trips, snapshots=rows),
        [
            ("A", 1, 2, timestamp_at(2), 10, 4, timestamp_at(4), 15, 1.5, 1.5),
            ("A", 2, 6, timestamp_at(6), 20, 7, timestamp_at(7), 10, 0.5, 0.75),
            ("A", 3, 8, timestamp_at(8), 8, None, None, None, None, None),
        ],
    )


def test_rsi_episode_skips_missing_values_and_ends_on_neutral_value(answer):
    rsi_values = [70, NAN, 120, 69.9, 80, 30, 5]
    rows = [
        make_tick(seq, "A", seq, 10 + seq, rsi=rsi)
        for seq, rsi in enumerate(rsi_values)
    ]
    assert_rows_equal(
        answer(queries.rsi_zone_episodes, snapshots=rows),
        [
            (
                "A",
                0,
                "OVERBOUGHT",
                timestamp_at(0),
                timestamp_at(2),
                10,
                12,
                2,
                120,
                False,
            ),
            (
                "A",
                4,
                "OVERBOUGHT",
                timestamp_at(4),
                timestamp_at(4),
                14,
                14,
                1,
                80,
                False,
            ),
            ("A", 5, "OVERSOLD", timestamp_at(5), timestamp_at(6), 15, 16, 2, 5, True),
        ],
    )


def test_spread_is_weighted_by_quote_duration(answer):
    quotes = [(0, 95, 105, 1), (0, 99, 101, 3), (100, 101, 99, 1), (2_700, 97, 103, 1)]
    rows = [
        make_tick(seq, "A", seconds, 1, bid=bid, ask=ask, bid_qty=bid_qty, ask_qty=1)
        for seq, (seconds, bid, ask, bid_qty) in enumerate(
            [*quotes, (5_000, 100, 100, 1)]
        )
    ]
    assert_rows_equal(
        answer(queries.quote_spread_hourly, ticks=rows),
        [
            ("A", timestamp_at(0), 3, 600, 1_000, 300, 1.75 / 3),
            ("A", timestamp_at(3_600), 1, 0, 0, 0, 0.5),
        ],
    )


def test_correlation_and_beta_for_returns_proportional_to_leader(answer):
    levels = list(accumulate([0, 1, -2, 3, 1, -1, 2, -3, 1, 1, -2, 4]))
    symbol_params = {
        "LEADER": (1, 12),
        "AGAINST": (-2, 11),
        "FLAT": (0, 11),
        "BRIEF": (1, 10),
    }
    trades = [
        (symbol, minute * 60, math.exp(beta * level / 100))
        for symbol, (beta, minutes) in symbol_params.items()
        for minute, level in enumerate(levels[:minutes])
    ]
    assert_rows_equal(
        answer(
            queries.leader_correlation,
            ticks=[make_tick(seq, *row) for seq, row in enumerate(trades)],
        ),
        [
            ("LEADER", "LEADER", 11, 1, 1),
            ("AGAINST", "LEADER", 10, -1, -2),
            ("FLAT", "LEADER", 10, None, None),
        ],
    )


def test_forward_return_uses_last_tick_within_horizon(answer):
    snapshots = [
        make_signal_tick(1, "buy", 10, 0),
        make_signal_tick(2, "buy", 20, 300),
        make_signal_tick(3, "sell", 9, 1_800),
    ]
    ticks = [
        make_tick(1, "A", 0, 99),
        make_tick(2, "A", 300, 12),
        make_tick(3, "A", 1_800, 10),
    ]
    assert_rows_equal(
        answer(queries.signal_forward_returns, snapshots=snapshots, ticks=ticks),
        [
            ("A", "BUY BIAS", 5, 1, 1, 0, 1.2),
            ("A", "BUY BIAS", 10, 1, 1, 0, 1.2),
            ("A", "BUY BIAS", 30, 2, 0, 1, 0.75),
        ],
    )


def test_outage_ends_at_next_successful_poll_in_same_session(answer):
    polls = [
        (1, 1, None),
        (2, 2, 200),
        (3, 1, 300),
        (3, 1, 300),
        (4, 1, 299),
        (5, 1, 199),
    ]
    rows = [
        {
            "seq": seq,
            "session_id": session_id,
            "http_status": status,
            "polled_at": timestamp_at(seq),
        }
        for seq, session_id, status in polls
    ]
    assert_rows_equal(
        answer(queries.poll_outages, polls=rows),
        [
            (1, 1, timestamp_at(1), None, 2, timestamp_at(4)),
            (1, 5, timestamp_at(5), 199, 1, None),
        ],
    )


def test_price_panel_forward_fills_minutes_when_other_symbols_trade(answer):
    trades = [("A", 50, 2), ("A", 10, 1), ("B", 70, 7), ("C", 130, NAN), ("B", 600, 8)]
    assert_rows_equal(
        answer(
            queries.aligned_price_panel,
            ticks=[make_tick(seq, *row) for seq, row in enumerate(trades)],
        ),
        [
            ("A", timestamp_at(0), 2, 0, 2, 0),
            ("A", timestamp_at(60), 2, 0, 0, 1),
            ("A", timestamp_at(600), 2, 0, 0, 10),
            ("B", timestamp_at(60), 7, 2, 1, 0),
            ("B", timestamp_at(600), 8, 4, 1, 0),
        ],
    )


def test_usd_conversion_uses_first_route_with_fresh_rates(answer):
    trades = [
        ("X/EUR", 120, 50),
        ("EUR/USD", 0, 1.5),
        ("X/USD", 100, 100),
        ("X/EUR", 121, 80),
    ]
    trades += [
        ("Y/EUR", 220, 4),
        ("Y/EUR", 221, 4),
        ("X/EUR/USD", 0, 1),
        ("/USD", 0, 1),
    ]
    assert_rows_equal(
        answer(
            queries.usd_tick_prices,
            ticks=[make_tick(seq, *row) for seq, row in enumerate(trades)],
        ),
        [
            (0, "X", "EUR", "direct", 1.5, 75),
            (1, "EUR", "USD", "usd", 1, 1.5),
            (2, "X", "USD", "usd", 1, 100),
            (3, "X", "EUR", "cross", 1.25, 100),
            (4, "Y", "EUR", "cross", 1.25, 5),
            (5, "Y", "EUR", "none", None, None),
        ],
    )
