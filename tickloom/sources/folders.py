"""Directory operations that Spark's readers and writers lack, for any Hadoop file system."""

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._to_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def is_file(self) -> bool:
        return self._files.isFile(self._root)

    def size(self) -> int:
        """Return the total size in bytes of the data at this path."""
        return self._files.getContentSummary(self._root).getLength()

    def find(self, pattern: str) -> list[list[str]]:
        """Return the entries matching a relative glob, each as a list of path segments."""
        matches = self._files.globStatus(self._child(pattern)) or []
        depth = pattern.count("/") + 1
        return [match.getPath().toString().split("/")[-depth:] for match in matches]

    def move(self, source: str, target: str) -> None:
        """Move a file or directory to a new path within this folder."""
        self._files.mkdirs(self._child(target).getParent())
        if not self._files.rename(self._child(source), self._child(target)):
            raise OSError(f"could not move {source} to {target} in {self.path}")

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Callers must only pass entries they created in this run."""
        self._files.delete(self._child(name), True)
