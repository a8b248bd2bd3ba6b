"""Helpers for order-insensitive result comparison with a floating-point tolerance."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickloom.schemas import RECORDING_SCHEMAS

_RELATIVE, _ABSOLUTE = 1e-9, 1e-13


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in RECORDING_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _is_number(value: object) -> bool:
    return isinstance(value, int | float) and not isinstance(value, bool)


def _sort_key(row: Sequence) -> list[str]:
    return [
        f"{value + 0.0:.15g}" if _is_number(value) else repr(value) for value in row
    ]


def _normalise_row(row: Sequence) -> tuple:
    return tuple(
        value.isoformat() if isinstance(value, datetime) else value for value in row
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and _is_number(right):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=_RELATIVE, abs_tol=_ABSOLUTE
        )
    return left == right


def assert_rows_equal(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert rows match in any order. Rows are paired by sorting, so put exact columns first."""
    actual, expected = (
        sorted(map(_normalise_row, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{actual[:20]} != {expected[:20]}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _find_mismatch_indices(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return the row indices at which two columns differ."""
    if pa.types.is_floating(left.type):
        matches = np.isclose(
            left.to_numpy(), right.to_numpy(), _RELATIVE, _ABSOLUTE, equal_nan=True
        )
    else:
        matches = pc.equal(left, right).fill_null(True).to_numpy()
    return np.flatnonzero(
        ~matches | (left.is_null().to_numpy() != right.is_null().to_numpy())
    )


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for name in actual.schema.names:
        mismatches = _find_mismatch_indices(actual[name], expected[name])
        assert not mismatches.size, (
            f"{name} differs in {mismatches.size} rows: "
            f"{actual.take(mismatches[:1]).to_pylist()} != {expected.take(mismatches[:1]).to_pylist()}"
        )
