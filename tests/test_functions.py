"""Edge-case tests for column expressions."""

from datetime import UTC, date, datetime

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, TimestampType

from tests.compare import assert_rows_equal, collect_tuples
from tests.samples import INF, NAN, timestamp_at, create_df
from tickloom.functions import labels, numbers, text, times
from tickloom.operators.panels import filter_valid_snapshots, with_labels
from tickloom.operators.records import format_time_columns
from tickloom.schemas import SNAPSHOTS, make_schema


def evaluate_columns(spark, data_type, values, *columns):
    """Evaluate the column expressions on a DataFrame with `values` in column `x`."""
    return collect_tuples(
        create_df(spark, [{"x": x} for x in values], make_schema(x=data_type)).select(
            *columns
        )
    )


def test_labels_at_threshold_boundaries(spark):
    column_names = ("last", "ma5", "ma10", "ema5", "ema10", "rsi")
    cases = {
        (105, 103, 101, 104, 102, 30): ("OVERSOLD", 30, "BULLISH STACK", "BUY BIAS"),
        (105, 103, 101, 104, 102, 34.99): (
            "NEUTRAL",
            34.99,
            "BULLISH STACK",
            "BUY BIAS",
        ),
        (105, 103, 101, 104, 102, 35): ("NEUTRAL", 35, "BULLISH STACK", "HOLD"),
        (95, 97, 99, 96, 98, 65): ("NEUTRAL", 65, "BEARISH STACK", "HOLD"),
        (95, 97, 99, 96, 98, 65.01): ("NEUTRAL", 65.01, "BEARISH STACK", "SELL BIAS"),
        (95, 97, 99, 96, 98, 70): ("OVERBOUGHT", 70, "BEARISH STACK", "SELL BIAS"),
        (103, 103, 101, 102, 101, -4): ("OVERSOLD", 0, "MIXED", "HOLD"),
        (105, 103, 101, 102, 104, 130): ("OVERBOUGHT", 100, "MIXED", "HOLD"),
        (105, 103, INF, 104, 102, 20): ("OVERSOLD", 20, "--", "BUY BIAS"),
        (105, 103, 101, 104, 102, NAN): ("NO DATA", 0, "BULLISH STACK", "--"),
    }
    snapshots = create_df(
        spark, [dict(zip(column_names, case)) for case in cases], SNAPSHOTS
    )
    labelled = with_labels(filter_valid_snapshots(snapshots))
    assert collect_tuples(labelled, "rsi_state", "rsi_fill", "trend", "signal") == list(
        cases.values()
    )


def test_only_tolerant_thresholds_ignore_rounding_error(spark):
    def build_signal_column(thresholds):
        return labels.classify_signal(
            "x", F.lit(100.0), F.lit(100.0), F.lit(20.0), thresholds
        )

    columns = build_signal_column(labels.EXACT_THRESHOLDS).alias(
        "exact"
    ), build_signal_column(labels.TOLERANT_THRESHOLDS).alias("tolerant")
    assert evaluate_columns(spark, DoubleType(), [100 + 1e-12, 100.001], *columns) == [
        ("BUY BIAS", "HOLD"),
        ("BUY BIAS", "BUY BIAS"),
    ]


def test_number_formatting_rounds_half_away_from_zero(spark):
    cases = {
        1234567.125: ("$1,234,567.13", "+1,234,567.13", "1,234,567.13%"),
        1.005: ("$1.01", "+1.01", "1.01%"),
        -2.675: ("$-2.68", "-2.68", "-2.68%"),
        -0.001: ("$-0.00", "-0.00", "-0.00%"),
        0.0: ("$0.00", "+0.00", "0.00%"),
        999.995: ("$1,000.00", "+1,000.00", "1,000.00%"),
        NAN: ("$--", "--", "--"),
        INF: ("$--", "--", "--"),
        None: ("$--", "--", "--"),
    }
    columns = text.format_price("x"), text.format_signed("x"), text.format_percent("x")
    assert evaluate_columns(spark, DoubleType(), cases, *columns) == list(
        cases.values()
    )


def test_format_change_uses_sign_of_price_change(spark):
    cases = {
        100.0: "+2.00 (+2.00%)",
        102.0: "+0.00 (+0.00%)",
        204.0: "-102.00 (-50.00%)",
        0.0: "+102.00 (+--)",
        -102.0: "+204.00 (+-200.00%)",
        None: "--",
    }
    column = text.format_change(102 - F.col("x"), "x")
    assert evaluate_columns(spark, DoubleType(), cases, column) == [
        (expected,) for expected in cases.values()
    ]


def test_number_from_text_accepts_only_finite_decimals(spark):
    valid = {"1.5": 1.5, " -2 ": -2, "+.5e1": 5, "3.": 3}
    invalid = [
        "",
        " ",
        "NaN",
        "Infinity",
        "1e999",
        "1,250.5",
        "0x10",
        "1d",
        "1 2",
        "n/a",
        None,
    ]
    actual = evaluate_columns(
        spark, StringType(), [*valid, *invalid], numbers.number_from_text("x")
    )
    assert [number for (number,) in actual] == [*valid.values(), *[None] * len(invalid)]


def test_rsi_is_100_when_losses_are_zero(spark):
    columns = (numbers.compute_rsi(F.lit(gains), "x") for gains in (0.0, 3.0))
    actual = evaluate_columns(spark, DoubleType(), [0, 1], "x", *columns)
    assert_rows_equal(actual, [(0, 100, 100), (1, 0, 75)])


def test_timestamps_are_floored_and_formatted_in_utc_including_pre_epoch(spark):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC)
    actual = evaluate_columns(
        spark,
        TimestampType(),
        [pre_epoch, timestamp_at(1), None],
        times.floor_time("x", times.MINUTE),
        times.utc_date("x"),
        times.format_precise_timestamp("x"),
        times.format_http_date("x"),
    )
    assert actual == [
        (
            pre_epoch.replace(second=0, microsecond=0),
            date(1969, 12, 31),
            "1969-12-31 23:59:59.5",
            "Wed, 31 Dec 1969 23:59:59 GMT",
        ),
        (
            timestamp_at(0),
            date(2024, 1, 1),
            "2024-01-01 00:00:01",
            "Mon, 01 Jan 2024 00:00:01 GMT",
        ),
        (None,) * 4,
    ]


def test_timestamp_parsing_requires_exact_format(spark):
    cases = {
        "2024-01-01T00:00:01.000002Z": (timestamp_at(1.000002), None),
        "2024-01-01T05:30:01+05:30": (timestamp_at(1), None),
        "2024-01-01 00:00:01": (None, timestamp_at(1)),
        "2024-01-01T00:00:01": (None, None),
        "2024-02-30 00:00:01": (None, None),
        "2024": (None, None),
    }
    columns = times.parse_iso_timestamp("x"), times.time_from_clock("x")
    assert evaluate_columns(spark, StringType(), cases, *columns) == list(
        cases.values()
    )


def test_time_columns_are_detected_by_type_not_name(spark):
    df = spark.sql(
        "SELECT TIMESTAMP '2024-01-01 00:00:00.25Z' AS a, DATE '2024-01-02' AS b,"
        " TIMESTAMP_NTZ '2024-01-03 04:05:06' AS c, 7 AS timestamp"
    )
    assert collect_tuples(format_time_columns(df)) == [
        ("2024-01-01 00:00:00.25", "2024-01-02", "2024-01-03 04:05:06", 7)
    ]
