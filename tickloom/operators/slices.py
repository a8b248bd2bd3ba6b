"""Range partitioning of ordered rows into slices of roughly equal size.

Slice boundaries (cuts) are sampled from the data and include tie-breaker columns where needed.
Slices therefore stay balanced even when the input is skewed towards one symbol, one second or one
heavily duplicated tick.
"""

import json
import math
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, TimestampType

from tickloom.session import SLICE_ROWS
from tickloom.sources.scratch import cached

SLICE_COL = "_slice"
_SAMPLE_DRAW_COL = "_draw"

# Together these limit the sample collected to the driver. Inputs that would exceed the maximum
# slice count get larger slices.
_MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 16
# A key counts as skewed above this fraction of a slice, which leaves a margin for sampling error.
_SKEW_THRESHOLD = 0.25

_longest_series: ContextVar[float] = ContextVar("longest_series", default=math.inf)
_shared_sample: ContextVar[DataFrame | None] = ContextVar("shared_sample", default=None)


@contextmanager
def series_of_at_most(rows: int) -> Iterator[None]:
    """Hint the approximate maximum series length in this context, so short series skip sampling."""
    token = _longest_series.set(rows)
    try:
        yield
    finally:
        _longest_series.reset(token)


@contextmanager
def sampled_once(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> Iterator[None]:
    """Reuse one sample to choose slice boundaries for every ordering on `columns` in this context.

    Any DataFrame ordered by those columns in the context should be `rows` or a subset of it.
    """
    with _sample(rows, keys, columns) as sample:
        token = _shared_sample.set(sample)
        try:
            yield
        finally:
            _shared_sample.reset(token)


def _rows_per_sample(rows: DataFrame) -> int:
    return max(1, SLICE_ROWS.get(rows.sparkSession) // _SAMPLES_PER_SLICE)


def _sample(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> AbstractContextManager[DataFrame]:
    """Sample the `order` columns of a few rows per slice, cached until the context exits."""
    shared = _shared_sample.get()
    if shared is not None and set(order) <= set(shared.columns):
        return nullcontext(shared)
    hash_fraction = F.pmod(F.xxhash64(*keys, *order), F.lit(2**53)) / 2**53
    hashed_rows = rows.select(*order, hash_fraction.alias(_SAMPLE_DRAW_COL))
    return cached(
        hashed_rows.filter(F.col(_SAMPLE_DRAW_COL) < 1 / _rows_per_sample(rows))
    )


def _ordering_columns(rows: DataFrame, order: Sequence[str]) -> list[Column]:
    """Return the sort key columns, with timestamps converted to epoch microseconds."""
    timestamp_cols = {
        field.name for field in rows.schema if field.dataType == TimestampType()
    }
    return [
        F.unix_micros(name) if name in timestamp_cols else F.col(name) for name in order
    ]


def choose_cuts(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> list[tuple]:
    """Return ascending slice boundaries over `order`, or an empty list for a small input.

    Boundaries are truncated to the shortest column prefix that keeps them distinct. The sample
    affects only how the work is partitioned, never the results.

    If `order` starts with a key column, only the skewed values of that key get boundaries.
    """
    rows_per_slice = SLICE_ROWS.get(rows.sparkSession)
    if _longest_series.get() <= rows_per_slice:
        return []
    rows_per_sample = _rows_per_sample(rows)
    stride = rows_per_slice // rows_per_sample
    with _sample(rows, keys, order) as sample:
        sample_size = sample.count()
        if sample_size <= stride:
            return []
        # Downsample on the executors so the data collected to the driver stays bounded.
        sample_rate = min(1, _MAX_SLICES * stride / sample_size) / rows_per_sample
        sorted_keys_agg = F.sort_array(
            F.collect_list(F.struct(*_ordering_columns(rows, order)))
        )
        sort_keys = (
            sample.filter(F.col(_SAMPLE_DRAW_COL) < sample_rate)
            .agg(sorted_keys_agg)
            .first()[0]
        )
    cuts = list(dict.fromkeys(map(tuple, sort_keys[stride::stride])))
    if order[0] in keys:
        key_counts = Counter(sort_key[0] for sort_key in sort_keys)
        return [cut for cut in cuts if key_counts[cut[0]] > stride * _SKEW_THRESHOLD]
    for prefix_length in range(1, len(order)):
        if len({cut[:prefix_length] for cut in cuts}) == len(cuts):
            return [cut[:prefix_length] for cut in cuts]
    return cuts


def with_slice(
    rows: DataFrame, order: Sequence[str], cuts: Sequence[tuple]
) -> DataFrame:
    """Add `SLICE_COL`, the number of boundaries at or before each row, using binary search."""
    sort_key = _ordering_columns(rows, order)
    array_types = [ArrayType(field.dataType) for field in rows.select(*sort_key).schema]
    rows = rows.withColumn(SLICE_COL, F.lit(0))
    for depth in reversed(range(len(cuts).bit_length())):
        step = 2**depth
        pivot = [
            F.get(F.from_json(F.lit(json.dumps(values)), array_type), SLICE_COL)
            for values, array_type in zip(zip(*cuts[step - 1 :: 2 * step]), array_types)
        ]
        next_bit = F.when(_at_or_after(sort_key, pivot), 1).otherwise(0)
        rows = rows.withColumn(SLICE_COL, F.shiftleft(SLICE_COL, 1).bitwiseOR(next_bit))
    return rows


def _at_or_after(sort_key: Sequence[Column], pivot: Sequence[Column]) -> Column:
    if len(pivot) == 1:
        return sort_key[0] >= pivot[0]
    return (sort_key[0] > pivot[0]) | (
        (sort_key[0] == pivot[0]) & _at_or_after(sort_key[1:], pivot[1:])
    )
