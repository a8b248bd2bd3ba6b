"""Dashboard panel fields derived from snapshots: labels, EMA gaps and display text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import labels, text
from tickloom.functions.numbers import finite_or_null, is_finite
from tickloom.functions.times import format_http_date
from tickloom.schemas import SNAPSHOT_NUMERIC_FIELDS

PANEL_SPANS = (5, 10, 30)


def filter_valid_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep snapshots with a finite price and replace their other non-finite numbers with null."""
    numeric_cols = [
        name
        for name in SNAPSHOT_NUMERIC_FIELDS
        if name != "last" and name in snapshots.columns
    ]
    return snapshots.filter(is_finite("last")).withColumns(
        {name: finite_or_null(name) for name in numeric_cols}
    )


def with_labels(
    snapshots: DataFrame,
    thresholds: labels.LabelThresholds = labels.EXACT_THRESHOLDS,
    spans: Sequence[int] = PANEL_SPANS,
) -> DataFrame:
    """Add `rsi_state`, `rsi_fill`, `trend` and `signal`, using the first two spans."""
    fast, slow = spans[:2]
    average_cols = (f"ma{fast}", f"ma{slow}", f"ema{fast}", f"ema{slow}")
    return snapshots.withColumns(
        {
            "rsi_state": labels.rsi_state("rsi", thresholds),
            "rsi_fill": labels.rsi_fill("rsi"),
            "trend": labels.classify_trend("last", *average_cols, thresholds),
            "signal": labels.classify_signal(
                "last", f"ma{fast}", f"ema{fast}", "rsi", thresholds
            ),
        }
    )


def with_reasons(labelled_snapshots: DataFrame) -> DataFrame:
    """Add `trend_reason` and `signal_reason`, the explanations displayed under the labels."""
    return labelled_snapshots.withColumns(
        {
            "trend_reason": labels.map_lookup("trend", labels.TREND_REASONS),
            "signal_reason": labels.map_lookup("signal", labels.SIGNAL_REASONS),
        }
    )


def compute_signals(
    snapshots: DataFrame, thresholds: labels.LabelThresholds = labels.EXACT_THRESHOLDS
) -> DataFrame:
    """Keep snapshots whose signal inputs are all finite and add the trading `signal`."""
    input_cols = ("last", "ma5", "ema5", "rsi")
    for name in input_cols:
        snapshots = snapshots.filter(is_finite(name))
    return snapshots.withColumn(
        "signal", labels.classify_signal(*input_cols, thresholds)
    )


def gap_to_ema(span: int) -> Column:
    return F.col("last") - F.col(f"ema{span}")


def panel_text_columns() -> list[Column]:
    """Return a snapshot's display text columns. Requires the `previous` and `change` columns."""
    return [
        text.format_price("last").alias("last_text"),
        text.format_change("change", "previous").alias("change_text"),
        text.fill_missing_text(format_http_date("timestamp")).alias("time_text"),
        text.format_decimal("rsi").alias("rsi_text"),
        *(
            text.format_price(f"ema{span}").alias(f"ema{span}_text")
            for span in PANEL_SPANS
        ),
        *(
            text.format_signed(gap_to_ema(span)).alias(f"gap{span}_text")
            for span in PANEL_SPANS
        ),
    ]
