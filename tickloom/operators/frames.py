"""Sliding window frames over series of any length."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

_BLOCK = "_block"
_MIN_BLOCK_LENGTH = 4_096
# A block is at least this many frames long, which keeps the copied margins a small share.
_FRAMES_PER_BLOCK = 8

FrameFactory = Callable[[int, int], WindowSpec]


def with_rolling_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    index: str,
    measures: Callable[[FrameFactory], Mapping[str, Column]],
    behind: int,
    ahead: int = 0,
) -> DataFrame:
    """Add aggregates over frames that reach at most `behind` back and `ahead` forward.

    `index` is a whole number that is unique within a key, such as an epoch second or a row
    number. `measures` receives `frame(start, end)`, the window of the rows whose index differs
    from the current one by `start` to `end`, and returns the columns to add.

    A series is cut into blocks of a fixed index range, so no task sees more than one block of it
    at a time. Rows near a block's edge are copied into its neighbour as context.
    """
    length = max(_MIN_BLOCK_LENGTH, _FRAMES_PER_BLOCK * (behind + ahead))

    def block(shift: int) -> Column:
        return F.floor((F.col(index) + shift) / length)

    window = Window.partitionBy(_BLOCK, *keys).orderBy(index)
    return (
        rows.withColumn(_BLOCK, F.explode(F.sequence(block(-ahead), block(behind))))
        .withColumns(dict(measures(window.rangeBetween)))
        .filter(F.col(_BLOCK) == block(0))
        .drop(_BLOCK)
    )


def with_long_rolling_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    index: str,
    behind: int,
    sums: Sequence[str] = (),
    lows: Sequence[str] = (),
    highs: Sequence[str] = (),
) -> DataFrame:
    """Replace columns by their sum, least or greatest value over `[index - behind, index]`.

    A sliding frame is aggregated afresh for every row, which is too slow when it spans a day of
    seconds. With blocks as long as the frame, every frame is the tail of one block and the head
    of the next. Both are growing frames, so the work is linear and nothing is ever subtracted.
    """
    own_block = F.floor(F.col(index) / behind)
    rows = rows.withColumn(
        "_borrowed", F.explode(F.array(F.lit(False), F.lit(True)))
    ).withColumns(
        {
            _BLOCK: own_block + F.col("_borrowed").cast("int"),
            "_offset": F.col(index) - own_block * behind,
        }
    )
    block = Window.partitionBy(_BLOCK, *keys)

    def parts(fold: Callable[[Column], Column], name: str) -> tuple[Column, Column]:
        head = fold(F.when(~F.col("_borrowed"), F.col(name))).over(
            block.orderBy("_offset")
        )
        tail = fold(F.when(F.col("_borrowed"), F.col(name))).over(
            block.orderBy(F.desc("_offset"))
        )
        return head, tail

    def total(head: Column, tail: Column) -> Column:
        return head + F.coalesce(tail, F.lit(0))

    results = {
        **{name: total(*parts(F.sum, name)) for name in sums},
        **{name: F.least(*parts(F.min, name)) for name in lows},
        **{name: F.greatest(*parts(F.max, name)) for name in highs},
    }
    return (
        rows.withColumns(results)
        .filter("NOT _borrowed")
        .drop(_BLOCK, "_borrowed", "_offset")
    )
