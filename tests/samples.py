"""Sample test data and helpers. All symbols, prices and messages are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.schemas import TICK_FIELDS, TICKS

MIDNIGHT = datetime(2024, 1, 1, tzinfo=UTC)
NAN, INF = float("nan"), float("inf")


def timestamp_at(seconds: float | None) -> datetime | None:
    """Return the timestamp `seconds` after `MIDNIGHT`, or None if `seconds` is None."""
    return None if seconds is None else MIDNIGHT + timedelta(seconds=seconds)


def make_tick(
    seq: int, symbol: str | None, seconds: float | None, last: float | None, **overrides
) -> dict:
    """Build a tick whose `received_at` equals its event time unless set in `overrides`."""
    fields = {"symbol": symbol, "timestamp": timestamp_at(seconds), "last": last}
    return {
        "seq": seq,
        "received_at": timestamp_at(seconds or 0),
        **fields,
        **overrides,
    }


def make_payload(row: Mapping) -> dict:
    """Convert a tick to the exchange's payload format."""
    fields = {name: row[name] for name in TICK_FIELDS if name in row}
    return fields | {"timestamp": row["timestamp"] and row["timestamp"].isoformat()}


def framed(row: Mapping, connection_id: int = 1) -> dict:
    """Wrap a tick in a raw ticker frame."""
    value = json.dumps({"channel": "ticker", "data": [make_payload(row)]})
    return {**row, "connection_id": connection_id, "value": value}


def make_subscription(
    request_id: int, connection_id: int, symbols: list | None, **overrides
) -> dict:
    request = {
        "method": "subscribe",
        "params": {"channel": "ticker", "symbol": symbols},
    } | overrides
    return {
        "request_id": request_id,
        "connection_id": connection_id,
        "sent_at": timestamp_at(0),
        **request,
    }


def _to_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType = TICKS
) -> DataFrame:
    """Create a DataFrame from rows. Missing fields become null and unknown fields are ignored."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write(path: Path, rows: Iterable[Mapping], schema: StructType = TICKS) -> str:
    """Write rows to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)
    return str(path)


def read(data_dir: Path | str, table_name: str) -> list[dict]:
    """Read a recorded Parquet table as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


# Ticks covering every window frame boundary, paired with hand-calculated indicator values.
WORKED_EXAMPLE_TICKS = [
    (make_tick(1, "A", 0.0, 100), (100, 100, 100, 100)),
    (make_tick(2, "A", 10.2, 102), (101, 101, 101, 200 / 3)),
    (make_tick(3, "A", 10.9, 101), (101, 101, 101, 200 / 3)),
    (make_tick(4, "A", 30.999, 105), (102, 102, 102, 600 / 7)),
    (make_tick(5, "A", 31.0, 103), (102.75, 102.2, 102.2, 200 / 3)),
    (make_tick(6, "A", 61.0, 103), (103, 102.8, 614 / 6, 200 / 3)),
    (make_tick(7, "A", 121.0, 99), (99, 101, 613 / 6, 0)),
    (make_tick(8, "A", 400.0, 98), (98, 98, 98, 0)),
    (make_tick(9, "A", 700.0, 98), (98, 98, 98, 100)),
    (make_tick(10, "B", 5.0, 50), (50, 50, 50, 100)),
    (make_tick(11, "B", 20.0, NAN), (50, 50, 50, 100)),
    (make_tick(12, "B", 25.0, 52), (51, 51, 51, 100)),
]
