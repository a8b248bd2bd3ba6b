"""Versioned output tables that are safe to rewrite on a job rerun or micro-batch retry.

Nothing is overwritten in place. Each write goes to a new `version=N` directory, and readers use the
latest one with a success marker. Readers therefore never see a partial write, a failed job leaves
the table unchanged, and a job may read the table it replaces. Each table supports a single writer.
"""

import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.operators.keyed import null_safe_join
from tickloom.session import RETAIN_SECONDS
from tickloom.sources.folders import Folder

EPOCH_COL = "epoch_id"

_VERSION = "version"
_EPOCHS = "epochs"
_AS_OF = "as_of_epoch"
_KEYED_BY = "keyed_by"
_REPAIRS_FOLDER = "_repairs"
_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Log partitions larger than this are not compacted again.
_FULL_PART_BYTES = 2**32


def _parse_partition_value(segment: str) -> str:
    return segment.partition("=")[2]


def _make_reader(spark: SparkSession, schema: StructType | None) -> DataFrameReader:
    return spark.read if schema is None else spark.read.schema(schema)


def _read_empty_table(
    spark: SparkSession, path: str, schema: StructType | None
) -> DataFrame:
    if schema is None:
        raise FileNotFoundError(f"nothing has been stored in {path}")
    return spark.range(0).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )


class Table:
    """A table that each write fully replaces. With a `schema`, it reads as empty until written."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        file_format: str = "parquet",
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema, self._format = schema, file_format

    def _newest(self, pattern: str) -> int:
        return max(
            (
                int(_parse_partition_value(match[0]))
                for match in self._folder.find(pattern)
            ),
            default=0,
        )

    def _load(self, path: str) -> DataFrame:
        return _make_reader(self._spark, self._schema).format(self._format).load(path)

    def current_path(self) -> str | None:
        """Return the latest committed version's directory, which external readers can also load."""
        version = self._newest(f"{_VERSION}=*/{_SUCCESS_MARKER}")
        return f"{self._folder.path}/{_VERSION}={version}" if version else None

    def exists(self) -> bool:
        return self.current_path() is not None

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write `df` as a new version of the table and return the stored copy."""
        version_path = (
            f"{self._folder.path}/{_VERSION}={self._newest(f'{_VERSION}=*') + 1}"
        )
        writer = df.write.format(self._format).options(**_SUCCESS_MARKER_OPTIONS)
        writer.partitionBy(*partition_by).save(version_path)
        self._schema = df.schema
        return self._load(version_path)

    def read(self) -> DataFrame:
        path = self.current_path()
        if path is None:
            return _read_empty_table(self._spark, self._folder.path, self._schema)
        return self._load(path)


class _PartitionFolders:
    """The `column=name` partition directories under one path, each stored as a `Table`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_col: str,
        schema: StructType | None = None,
        retain: float | None = None,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._column, self._schema = partition_col, schema
        self._retain = RETAIN_SECONDS.get(spark) if retain is None else retain
        # Partitions created by this instance, mapped to when each was superseded (None if active).
        self._made_here: dict[str, float | None] = {}

    def exists(self) -> bool:
        return bool(self._paths())

    def _part(self, name: object) -> Table:
        return Table(
            self._spark, f"{self._folder.path}/{self._column}={name}", self._schema
        )

    def _paths(self) -> dict[str, str]:
        """Map each partition name to the path of its latest committed version."""
        markers = self._folder.find(f"{self._column}=*/{_VERSION}=*/{_SUCCESS_MARKER}")
        markers.sort(key=lambda segments: int(_parse_partition_value(segments[1])))
        return {
            _parse_partition_value(part): f"{self._folder.path}/{part}/{version}"
            for part, version, _ in markers
        }

    def _write(self, name: object, df: DataFrame) -> DataFrame:
        if not self._folder.find(f"{self._column}={name}"):
            self._made_here[str(name)] = None
        self._schema = df.schema
        return self._part(name).replace(df)

    def _sweep(self, active_partitions: Sequence[object]) -> None:
        """Delete partitions created by this instance once inactive for `retain` seconds."""
        now = time.monotonic()
        for name in self._made_here.keys() - map(str, active_partitions):
            superseded_at = self._made_here[name]
            if superseded_at is None:
                self._made_here[name] = now
            elif now - superseded_at >= self._retain:
                self._folder.remove(f"{self._column}={name}")
                del self._made_here[name]


class PartitionedTable(_PartitionFolders):
    """A table whose `column=value` partitions are replaced one at a time."""

    def replace(self, value: object, df: DataFrame) -> DataFrame:
        """Replace one partition with `df` and return the stored copy."""
        return self._write(value, df)

    def read(self) -> DataFrame:
        """Read all partitions, with the partition column last."""
        if not (paths := self._paths()):
            empty_df = _read_empty_table(self._spark, self._folder.path, self._schema)
            return empty_df.withColumn(self._column, F.lit(None))
        reader = _make_reader(self._spark, self._schema).option(
            "basePath", self._folder.path
        )
        return reader.parquet(*paths.values()).drop(_VERSION)


class RollingTable(_PartitionFolders):
    """A small table that each micro-batch replaces, starting from the previous batch's snapshot.

    A retried batch starts from the same snapshot as its first attempt, avoiding double counting.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        retain: float | None = None,
    ) -> None:
        super().__init__(spark, path, _AS_OF, schema, retain)

    def newest_epoch(self, before: float = float("inf")) -> int:
        """Return the latest saved epoch ID less than `before`, or -1 if there is none."""
        return max(
            (epoch for epoch in map(int, self._paths()) if epoch < before), default=-1
        )

    def before(self, epoch_id: int) -> DataFrame | None:
        """Return the latest snapshot saved before `epoch_id`, or None if there is none."""
        previous_epoch = self.newest_epoch(before=epoch_id)
        return self._part(previous_epoch).read() if previous_epoch >= 0 else None

    def save(self, epoch_id: int, df: DataFrame) -> DataFrame:
        """Save `df` as the snapshot for `epoch_id` and return the stored copy."""
        stored_df = self._write(epoch_id, df)
        self._sweep([self.newest_epoch(before=epoch_id), epoch_id])
        return stored_df

    def read(self) -> DataFrame:
        return self._part(self.newest_epoch()).read()


class _EpochRange(NamedTuple):
    """A log partition covering epochs `first` to `last`, inclusive."""

    first: int
    last: int
    path: str

    def __str__(self) -> str:
        return f"{self.first}-{self.last}"


class EpochLog(_PartitionFolders):
    """A log that micro-batches append to idempotently, with rows tagged by `EPOCH_COL`.

    Every `merge_every` batches are compacted into one partition, along with preceding partitions
    that are not much larger. The directory count and write amplification therefore grow only
    logarithmically. `compact` may drop obsolete rows during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        retain: float | None = None,
        merge_every: int = 16,
        compact: Callable[[DataFrame, int], DataFrame] = lambda df, epoch_id: df,
    ) -> None:
        log_schema = (
            None if schema is None else StructType(list(schema)).add(EPOCH_COL, "long")
        )
        super().__init__(spark, path, _EPOCHS, log_schema, retain)
        self._merge_every = merge_every
        self._compact = compact

    def _spans(self, before: float = float("inf")) -> list[_EpochRange]:
        """Return the epoch ranges not contained in another range, in epoch order."""
        partitions = [(name.split("-"), path) for name, path in self._paths().items()]
        candidates = [
            _EpochRange(int(a), int(b), path)
            for (a, b), path in partitions
            if b.isdigit()
        ]
        spans: list[_EpochRange] = []
        for span in sorted(candidates, key=lambda span: (span.first, -span.last)):
            if span.last < before and (not spans or span.first > spans[-1].last):
                spans.append(span)
        return spans

    def _load(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return _read_empty_table(self._spark, self._folder.path, self._schema)
        return _make_reader(self._spark, self._schema).parquet(*paths)

    def next_epoch(self) -> int:
        return max((span.last + 1 for span in self._spans()), default=0)

    def append(self, df: DataFrame, epoch_id: int | None = None) -> DataFrame:
        """Append `df` to the log and return the stored copy.

        Streaming jobs pass `epoch_id` so that a retried batch replaces its first attempt.
        """
        epoch_id = self.next_epoch() if epoch_id is None else epoch_id
        stored_df = self._write(f"{epoch_id}-{epoch_id}", _with_epoch_id(df, epoch_id))
        self._merge_before(epoch_id)
        self._sweep(self._spans())
        return stored_df.drop(EPOCH_COL)

    def draft(self, df: DataFrame) -> None:
        """Write provisional rows at the end of the log, visible until the next append."""
        epoch_id = self.next_epoch()
        self._write(f"{epoch_id}-draft", _with_epoch_id(df, epoch_id))

    def _merge_before(self, epoch_id: int) -> None:
        def get_size(span: _EpochRange) -> int:
            return Folder(self._spark, span.path).size()

        candidates = self._spans(before=epoch_id)
        to_merge = []
        while candidates and candidates[-1].first == candidates[-1].last:
            to_merge.append(candidates.pop())
        if len(to_merge) < self._merge_every:
            return
        while candidates and get_size(candidates[-1]) <= min(
            2 * sum(map(get_size, to_merge)), _FULL_PART_BYTES
        ):
            to_merge.append(candidates.pop())
        compacted_df = self._compact(
            self._load([span.path for span in to_merge]), epoch_id
        )
        self._write(f"{to_merge[-1].first}-{to_merge[0].last}", compacted_df)

    def before(self, epoch_id: int) -> DataFrame | None:
        """Return the rows of all batches before `epoch_id`, or None if there were no batches."""
        spans = self._spans(before=epoch_id)
        return self._load([span.path for span in spans]) if spans else None

    def read(self) -> DataFrame:
        spans = self._spans()
        draft_path = self._paths().get(f"{spans[-1].last + 1 if spans else 0}-draft")
        return self._load(
            [span.path for span in spans] + ([draft_path] if draft_path else [])
        )


def _with_epoch_id(df: DataFrame, epoch_id: int) -> DataFrame:
    return df.withColumn(EPOCH_COL, F.lit(epoch_id).cast("long"))


class KeyedTable:
    """A merge-on-read table whose upserts write only the changed keys.

    Each key has one row or a small, bounded set of rows, which an upsert replaces together.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | None = None,
        retain: float | None = None,
        merge_every: int = 8,
    ) -> None:
        self.keys = keys
        changelog_path = f"{path}/{_KEYED_BY}={'-'.join(keys)}"
        self.changes = EpochLog(
            spark,
            changelog_path,
            schema,
            retain,
            merge_every,
            lambda df, epoch_id: self.newest(df),
        )

    def newest(self, changes_df: DataFrame) -> DataFrame:
        """Return the rows written by each key's latest upsert in `changes_df`."""
        epoch_rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(F.desc(EPOCH_COL))
        )
        return changes_df.withColumn("_age", epoch_rank).filter("_age = 1").drop("_age")

    def exists(self) -> bool:
        return self.changes.exists()

    def upsert(self, df: DataFrame, epoch_id: int | None = None) -> DataFrame:
        """Upsert `df` by key and return the stored copy; see `EpochLog.append`."""
        return self.changes.append(df, epoch_id)

    def before(
        self, epoch_id: int, keys_df: DataFrame | None = None
    ) -> DataFrame | None:
        """Return the table's state before `epoch_id`, optionally limited to the keys in `keys_df`.

        Return None if no earlier batch was stored.
        """
        changes_df = self.changes.before(epoch_id)
        if changes_df is None:
            return None
        if keys_df is not None:
            changes_df = null_safe_join(
                changes_df, keys_df.select(*self.keys), self.keys, "left_semi"
            )
        return self.newest(changes_df).drop(EPOCH_COL)

    def read(self) -> DataFrame:
        return self.newest(self.changes.read()).drop(EPOCH_COL)


StoredTable = Table | PartitionedTable | RollingTable | EpochLog | KeyedTable


def open_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> StoredTable | None:
    """Open a table, inferring its type from the directory layout. Return None for plain files."""
    folder = Folder(spark, path)
    names = [name for (name,) in folder.find("*=*")]
    layouts = {
        name if name.startswith(_KEYED_BY) else name.partition("=")[0] for name in names
    }
    if len(layouts) > 1:
        raise ValueError(f"{path} mixes tables of different layouts: {sorted(layouts)}")
    partition_col, _, value = names[0].partition("=") if names else ("", "", "")
    if partition_col == _KEYED_BY:
        return KeyedTable(spark, path, value.split("-"), schema)
    if table_cls := {_VERSION: Table, _AS_OF: RollingTable, _EPOCHS: EpochLog}.get(
        partition_col
    ):
        return table_cls(spark, path, schema)
    if partition_col and folder.find(f"{names[0]}/{_VERSION}=*"):
        return PartitionedTable(spark, path, partition_col, schema)
    return None


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether `path` contains plain files or a table with a committed write."""
    table = open_table(spark, path)
    return bool(Folder(spark, path).find("*")) if table is None else table.exists()


def get_metadata_path(spark: SparkSession, path: str, name: str) -> str:
    """Return the path of a hidden metadata directory scoped to the table's current version."""
    return f"{Table(spark, path).current_path() or path}/{name}"


def get_repairs_table(
    spark: SparkSession, path: str, keys: Sequence[str]
) -> KeyedTable:
    """Return the repair upserts that `read_table` applies to the table at `path`, of any layout.

    Repairs are stored in a separate directory, so the stream writing the table can keep running.
    """
    return KeyedTable(spark, get_metadata_path(spark, path, _REPAIRS_FOLDER), keys)


def open_repairs(spark: SparkSession, path: str) -> KeyedTable | None:
    """Open the repairs for the table at `path`, or return None if it has none."""
    repairs = open_table(spark, get_metadata_path(spark, path, _REPAIRS_FOLDER))
    return repairs if repairs and repairs.exists() else None


def read_base_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the data at `path`, including any partition columns, without applying repairs."""
    table = open_table(spark, path, schema)
    if table is not None and not table.exists():
        raise FileNotFoundError(f"no write to {path} has completed")
    return _make_reader(spark, schema).parquet(path) if table is None else table.read()


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read plain Parquet or any `StoredTable` with repairs applied, so jobs can be chained."""
    df = read_base_table(spark, path, schema)
    if repairs := open_repairs(spark, path):
        repaired_keys_df = repairs.changes.read().select(*repairs.keys)
        unchanged_df = null_safe_join(df, repaired_keys_df, repairs.keys, "left_anti")
        df = unchanged_df.unionByName(repairs.read(), allowMissingColumns=True).select(
            *df.columns
        )
    return df if schema is None else df.select(*schema.names)
