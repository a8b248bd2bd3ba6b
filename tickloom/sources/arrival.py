"""Assign sequence numbers to text lines in arrival order: by file, then by position in the file.

A stream cannot number rows across tasks, so `seq` starts as a struct holding the line's source
position, and the job converts it to a sequence number in each micro-batch.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.sources.lines import extract_leading_seq
from tickloom.sources.scratch import cached
from tickloom.sources.tables import RollingTable


def with_source_position(
    lines: DataFrame, split: Column, ignore_seq: bool = False
) -> DataFrame:
    """Return lines as `seq` and `value`. `split` orders the input splits, each read by one task."""
    parsed_seq = (
        F.lit(None).cast("long") if ignore_seq else extract_leading_seq("value")
    )
    return lines.select(
        F.struct(split.alias("split"), parsed_seq.alias("given")).alias("seq"), "value"
    )


def is_unnumbered(df: DataFrame) -> bool:
    return "seq" in df.columns and isinstance(df.schema["seq"].dataType, StructType)


def with_parsed_seq(df: DataFrame) -> DataFrame:
    """Replace the `seq` struct with each line's leading sequence number, failing if it has none."""
    if not is_unnumbered(df):
        return df
    missing_seq_error = F.raise_error(
        'a line does not lead with "seq", and cannot be given a place here'
    )
    return df.withColumn("seq", F.coalesce("seq.given", missing_seq_error))


@contextmanager
def numbered(
    batch: DataFrame, epoch_id: int, progress: RollingTable
) -> Iterator[DataFrame]:
    """Yield the batch with 1-based sequence numbers, continuing from the count in `progress`.

    If the stream's first line starts with its own `seq`, every line must, and those are used.
    """
    previous_state = progress.before(epoch_id)
    prior_count, has_seq = (
        (0, None) if previous_state is None else previous_state.first()
    )
    if has_seq:
        yield with_parsed_seq(batch)
        return
    # A task always reads the same splits in the same order, so these IDs are stable across retries.
    position_cols = {
        "_split": F.col("seq.split"),
        "_id": F.monotonically_increasing_id(),
    }
    with cached(batch.withColumns(position_cols)) as lines:
        # This single-partition window has one row per split, no more than Spark lists for planning.
        running_total = F.sum("size").over(
            Window.partitionBy(F.lit(0)).orderBy("_split")
        )
        splits = lines.groupBy("_split").agg(
            F.min("_id").alias("_id"), F.count("*").alias("size")
        )
        offset = prior_count + 1 + running_total - F.col("size") - F.col("_id")
        offsets = splits.select("_split", offset.alias("_shift"))

        first_has_seq = F.min_by(F.isnotnull("seq.given"), F.struct("_split", "_id"))
        totals = lines.agg(
            prior_count + F.count("*"), F.coalesce(F.lit(has_seq), first_has_seq)
        )
        if progress.save(epoch_id, totals.toDF("lines", "given")).first()["given"]:
            yield with_parsed_seq(lines.select(*batch.columns))
        else:
            joined = lines.join(F.broadcast(offsets), "_split")
            yield joined.withColumn("seq", F.col("_id") + F.col("_shift")).select(
                *batch.columns
            )
