"""Explicit schemas for the feed messages and recorded tables. Schema inference is not used."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_LONG = LongType()
_TEXT = StringType()
_TIME = TimestampType()


def make_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


def make_frame_schema(payload_type: DataType) -> StructType:
    """Build the schema of a feed frame with the given payload type."""
    return make_schema(channel=_TEXT, data=ArrayType(payload_type))


def _double_fields(names: tuple[str, ...]) -> dict[str, DataType]:
    return dict.fromkeys(names, DoubleType())


# Numeric fields of a ticker message: best quotes, last trade and the exchange's 24-hour statistics.
TICK_NUMERIC_FIELDS = (
    "bid",
    "bid_qty",
    "ask",
    "ask_qty",
    "last",
    "volume",
    "vwap",
    "low",
    "high",
    "change",
    "change_pct",
)
TICK_FIELDS = ("symbol", *TICK_NUMERIC_FIELDS, "timestamp")
INDICATOR_FIELDS = ("ma30s", "ma1m", "ma3m", "rsi1m")
SNAPSHOT_NUMERIC_FIELDS = (
    "last",
    "ma5",
    "ma10",
    "ma30",
    "ema5",
    "ema10",
    "ema30",
    "rsi",
)

# `seq` is the per-table arrival sequence number. It also breaks ties between equal event times.
ARRIVAL_ORDER = ("seq",)
EVENT_ORDER = ("timestamp", "seq")
# The only tick fields needed to compute prices, bars and indicators.
TRADE_FIELDS = ("symbol", *EVENT_ORDER, "last")

_TICK = {"symbol": _TEXT, **_double_fields(TICK_NUMERIC_FIELDS), "timestamp": _TIME}

TICK = make_schema(**_TICK)
NUMBERED_TICK = make_schema(seq=_LONG, **_TICK)
TRADE = select_fields(NUMBERED_TICK, *TRADE_FIELDS)
INDICATOR_RECORD = make_schema(
    seq=_LONG,
    **(_TICK | {"timestamp": _TEXT}),
    **_double_fields(INDICATOR_FIELDS),
    body=_TEXT
)
STAMPED_ROW = make_schema(timestamp=_TEXT, value=_LONG, epoch_id=_LONG)

TICKS = make_schema(seq=_LONG, **_TICK, received_at=_TIME)
FEED_FRAMES = make_schema(
    seq=_LONG, connection_id=_LONG, received_at=_TIME, value=_TEXT
)
SUBSCRIPTIONS = make_schema(
    request_id=_LONG,
    connection_id=_LONG,
    sent_at=_TIME,
    method=_TEXT,
    params=make_schema(channel=_TEXT, symbol=ArrayType(_TEXT)),
)
TICK_LINES = make_schema(seq=_LONG, received_at=_TIME, value=_TEXT)
RECORD_POSTS = make_schema(seq=_LONG, received_at=_TIME, body=_TEXT)
BATCH_POSTS = make_schema(
    seq=_LONG, query_name=_TEXT, batch_number=_LONG, received_at=_TIME
)
SNAPSHOTS = make_schema(
    seq=_LONG, symbol=_TEXT, timestamp=_TIME, **_double_fields(SNAPSHOT_NUMERIC_FIELDS)
)
POLLS = make_schema(
    seq=_LONG,
    session_id=_LONG,
    symbol=_TEXT,
    polled_at=_TIME,
    http_status=IntegerType(),
    body=_TEXT,
)
RATE_ROWS = make_schema(timestamp=_TIME, value=_LONG)

RECORDING_SCHEMAS = {
    "ticks": TICKS,
    "feed_frames": FEED_FRAMES,
    "subscriptions": SUBSCRIPTIONS,
    "tick_lines": TICK_LINES,
    "record_posts": RECORD_POSTS,
    "batch_posts": BATCH_POSTS,
    "snapshots": SNAPSHOTS,
    "polls": POLLS,
    "rate_rows": RATE_ROWS,
}
