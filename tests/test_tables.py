"""Tests for table storage under reruns, write failures and batch retries."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException

from tests.compare import assert_rows_equal, collect_tuples
from tests.samples import make_tick, write
from tickloom.schemas import TRADE
from tickloom.sources.scratch import (
    Workspace,
    materialise,
    release_scratch,
    scratch_path,
)
from tickloom.sources.tables import (
    EpochLog,
    KeyedTable,
    PartitionedTable,
    RollingTable,
    Table,
    read_table,
    get_repairs_table,
)


def create_key_value_df(spark, **values):
    """Create a `key`/`value` DataFrame from keyword arguments, mapping the key `none` to null."""
    values_sql = ", ".join(f"('{key}', {value})" for key, value in values.items())
    return spark.sql(
        f"SELECT nullif(key, 'none') AS key, value FROM VALUES {values_sql} t(key, value)"
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(SparkRuntimeException):
        table.replace(spark.range(9).filter("assert_true(id < 8) IS NULL"))
    assert read_table(spark, str(tmp_path)).count() == 3

    table.replace(table.read().filter("id > 0"))
    assert_rows_equal(collect_tuples(read_table(spark, str(tmp_path))), [(1,), (2,)])


def test_uncommitted_files_are_ignored(spark, tmp_path):
    write(tmp_path / "version=1" / "part.parquet", [make_tick(1, "A", 0, 1)])
    assert Table(spark, str(tmp_path), TRADE).read().isEmpty()
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path), TRADE)


def test_reads_plain_partitioned_parquet(spark, tmp_path):
    for day in (1, 2):
        write(tmp_path / f"day={day}" / "part.parquet", [make_tick(day, "A", 0, 1)])
    df = read_table(spark, str(tmp_path), TRADE)
    assert (df.schema, df.count()) == (TRADE, 2)


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "day")
    for day, value in [("x", 1), ("y", 2), ("x", 3)]:
        table.replace(day, create_key_value_df(spark, a=value))
    for df in (table.read(), read_table(spark, str(tmp_path))):
        assert_rows_equal(collect_tuples(df), [("a", 3, "x"), ("a", 2, "y")])


def test_rolling_table_deletes_only_versions_it_wrote(spark, tmp_path):
    RollingTable(spark, str(tmp_path)).save(0, create_key_value_df(spark, a=0))
    resumed_table = RollingTable(spark, str(tmp_path), retain=0)
    for epoch in (0, 1, 2, 3, 4, 4):
        resumed_table.save(epoch, create_key_value_df(spark, a=epoch))
    assert sorted(
        int(version_dir.name.split("=")[1]) for version_dir in tmp_path.iterdir()
    ) == [0, 3, 4]
    assert collect_tuples(resumed_table.before(4)) == [("a", 3)]
    assert (
        collect_tuples(resumed_table.read())
        == collect_tuples(read_table(spark, str(tmp_path)))
        == [("a", 4)]
    )


def test_upserts_survive_compaction_and_batch_retries(spark, tmp_path):
    batches = [{"a": 1, "none": 1}, {"b": 2}, {"a": 3}, {"none": 4}, {"c": 5}, {"b": 6}]
    table = KeyedTable(spark, str(tmp_path), ["key"], retain=0, merge_every=2)
    expected = {}
    for epoch in (0, 1, 2, 2, 3, 4, 5):
        table.upsert(create_key_value_df(spark, **batches[epoch]), epoch)
        expected |= batches[epoch]
        assert_rows_equal(collect_tuples(table.read().fillna("none")), expected.items())
    assert table.changes.read().count() < sum(map(len, batches))
    assert_rows_equal(
        collect_tuples(read_table(spark, str(tmp_path)).fillna("none")),
        expected.items(),
    )


def test_snapshot_remains_readable_after_later_batches(spark, tmp_path):
    rolling_table = RollingTable(spark, f"{tmp_path}/rolling")
    log, snapshot_dfs = EpochLog(spark, f"{tmp_path}/log", merge_every=2), []
    for epoch in range(6):
        rolling_table.save(epoch, create_key_value_df(spark, a=epoch))
        log.append(create_key_value_df(spark, a=epoch), epoch)
        snapshot_dfs = snapshot_dfs or [rolling_table.read(), log.read()]
    assert [collect_tuples(df, "value") for df in snapshot_dfs] == [[(0,)], [(0,)]]


def test_epoch_log_compacts_batch_directories(spark, tmp_path):
    log = EpochLog(spark, str(tmp_path), retain=0, merge_every=3)
    for epoch in range(20):
        log.append(create_key_value_df(spark, a=epoch), epoch)
    assert len(list(tmp_path.iterdir())) <= 6
    assert sorted(collect_tuples(read_table(spark, str(tmp_path)))) == [
        ("a", n, n) for n in range(20)
    ]
    assert log.before(19).count() == 19


def test_draft_is_superseded_by_any_later_batch(spark, tmp_path):
    log = EpochLog(spark, str(tmp_path))
    log.append(create_key_value_df(spark, a=1), 0)
    log.draft(create_key_value_df(spark, b=2))
    assert log.read().count() == 2
    log.append(create_key_value_df(spark, c=3), 4)
    assert sorted(collect_tuples(log.read(), "key")) == [("a",), ("c",)]


def test_repairs_are_scoped_to_table_version(spark, tmp_path):
    path = str(tmp_path)
    Table(spark, path).replace(create_key_value_df(spark, a=1, none=1))
    get_repairs_table(spark, path, ["key"]).upsert(
        create_key_value_df(spark, none=2, b=2)
    )
    assert_rows_equal(
        collect_tuples(read_table(spark, path)), [("a", 1), (None, 2), ("b", 2)]
    )
    Table(spark, path).replace(create_key_value_df(spark, b=3))
    assert collect_tuples(read_table(spark, path)) == [("b", 3)]


def test_directory_with_mixed_layouts_is_rejected(spark, tmp_path):
    Table(spark, str(tmp_path)).replace(create_key_value_df(spark, a=1))
    EpochLog(spark, str(tmp_path)).append(create_key_value_df(spark, a=2))
    with pytest.raises(ValueError, match="different layouts"):
        read_table(spark, str(tmp_path))


def test_workspace_deletes_intermediate_files_and_keeps_result(spark):
    with Workspace(spark) as workspace:
        intermediate_df = workspace.store(spark.range(3))
        intermediate_file = Path(
            intermediate_df.inputFiles()[0].removeprefix("file://")
        )
        result_df = workspace.keep(intermediate_df)
    assert not intermediate_file.exists() and result_df.count() == 3


def test_scratch_uses_checkpoint_dir_and_cleanup_preserves_other_content(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    other_app_dir = checkpoint_dir / "another-application"
    other_app_dir.mkdir()
    scratch_file = Path(
        materialise(spark.range(1)).inputFiles()[0].removeprefix("file://")
    )
    assert scratch_file.is_relative_to(checkpoint_dir) and scratch_file.exists()
    release_scratch(spark)
    assert other_app_dir.exists() and not scratch_file.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(mock_spark, "step")
