"""Exponential smoothing computed as a parallel sum rather than a sequential loop.

The recurrence `s[i] = decay * s[i-1] + impulse[i]` unrolls to the sum of every impulse so far
times `decay` to the power of its age. Over a whole series those powers underflow a double, but
within a block of a few hundred rows they don't. Each block therefore computes a running sum of its
own impulses and adds the decayed total of every earlier block whose weight is still non-zero.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCK = "_block"
_MAX_BLOCK_ROWS = 1_024
# Natural logarithms of the minimum weight allowed in a block and of the smallest positive double.
_LOG_LEAST_WEIGHT = math.log(1e-100)
_LOG_LEAST_DOUBLE = math.log(math.ulp(0.0))


class DecayingSum(NamedTuple):
    """An exponentially decaying sum, defined by each row's contribution and a per-row decay factor."""

    impulse: Column
    decay: float


def ema_decay(span: int) -> float:
    """Return the decay factor (1 - alpha) of an exponential moving average with the given span."""
    if span < 2:
        raise ValueError(
            f"an exponential average needs a span of at least 2, not {span}"
        )
    return 1 - 2 / (span + 1)


def ema_gap(change: Column, span: int) -> DecayingSum:
    """Return the decaying sum for a price minus its EMA, with the EMA seeded by the first price.

    Smoothing the changes instead of the prices keeps the average of a constant series exact.
    """
    decay = ema_decay(span)
    return DecayingSum(F.coalesce(change, F.lit(0.0)) * decay, decay)


def with_decaying_sums(
    rows: DataFrame,
    keys: Sequence[str],
    row_number_col: str,
    sums: Mapping[str, DecayingSum],
) -> DataFrame:
    """Add one column per decaying sum. `row_number_col` must be consecutive within each key."""
    log_decays = [math.log(term.decay) for term in sums.values()]
    block_size = max(1, min(_MAX_BLOCK_ROWS, int(_LOG_LEAST_WEIGHT / min(log_decays))))
    lookback_blocks = math.ceil(_LOG_LEAST_DOUBLE / (max(log_decays) * block_size))

    # Weight impulses relative to the last row of the block, then rescale after summing.
    rows_remaining = block_size - 1 - F.pmod(F.col(row_number_col), F.lit(block_size))
    weights = {name: F.pow(term.decay, rows_remaining) for name, term in sums.items()}
    rows = rows.withColumns(
        {
            _BLOCK: F.floor(F.col(row_number_col) / block_size),
            **{name: term.impulse * weights[name] for name, term in sums.items()},
        }
    )
    carried_totals = (
        rows.groupBy(*keys, _BLOCK)
        .agg(
            F.min(rows_remaining).alias("_unfilled"),
            *(F.sum(name).alias(name) for name in sums),
        )
        .filter("_unfilled = 0")
        .withColumn("_age", F.explode(F.sequence(F.lit(1), F.lit(lookback_blocks))))
        .select(
            *keys,
            "_age",
            (F.col(_BLOCK) + F.col("_age")).alias(_BLOCK),
            *(
                (F.col(name) * F.pow(term.decay, F.col("_age") * block_size)).alias(
                    name
                )
                for name, term in sums.items()
            ),
        )
    )
    running_window = (
        Window.partitionBy(_BLOCK, *keys)
        .orderBy(row_number_col, F.desc("_age"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        rows.unionByName(carried_totals, allowMissingColumns=True)
        .withColumns(
            {name: F.sum(name).over(running_window) / weights[name] for name in sums}
        )
        .filter(F.col("_age").isNull())
        .drop(_BLOCK, "_age")
    )
