"""A flat landing directory that micro-batches append files to exactly once."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.folders import Folder
from tickloom.sources.tables import Table


class LandingFolder:
    """A sink that writes each batch to a staging directory, then moves its files in order.

    A retried batch reuses the files staged by its first attempt and moves only the remaining ones.
    """

    def __init__(self, spark: SparkSession, path: str, file_format: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._format = file_format
        self._made_here: set[str] = set()

    def append(self, df: DataFrame, epoch_id: int) -> None:
        staging_dir = f"_staged/{epoch_id}"
        # Earlier batches are committed by the time this one runs, so their staging can be removed.
        for committed_dir in self._made_here - {staging_dir}:
            self._folder.remove(committed_dir)
        self._made_here = set() if self._folder.find(staging_dir) else {staging_dir}

        staging_table = Table(
            self._spark, f"{self._folder.path}/{staging_dir}", file_format=self._format
        )
        if not staging_table.exists():
            staging_table.replace(df)
        version_dir = staging_table.current_path().removeprefix(f"{self._folder.path}/")
        for *_, name in sorted(self._folder.find(f"{version_dir}/part-*")):
            self._folder.move(f"{version_dir}/{name}", f"{epoch_id:010d}-{name}")
