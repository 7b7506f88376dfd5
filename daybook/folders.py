"""Directory operations and small text file I/O on any Hadoop-compatible file system."""

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


class Folder:
    """A directory such as `s3a://bucket/warehouse`, stored as a fully qualified URI. It need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._hadoop_path(str(location))
        self._system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._system.makeQualified(path).toString()

    def path(self, name: str = "") -> str:
        return f"{self.location}/{name}" if name else self.location

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._hadoop_path(self.path(name)))

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this location."""
        return self._system.getContentSummary(
            self._hadoop_path(self.location)
        ).getLength()

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names in this folder, or in its subfolder `name`."""
        if not self.exists(name):
            return []
        entries = self._system.listStatus(self._hadoop_path(self.path(name)))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._hadoop_path(self.path(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        target = self._hadoop_path(self.path(name))
        temp_path = self._hadoop_path(self.path(f".draft-{uuid.uuid4().hex}"))
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.exists(name) and self._system.rename(temp_path, target):
            return True
        self._system.delete(temp_path, False)
        if not self.exists(name):
            raise OSError(f"could not create {self.path(name)}")
        return False

    def move_to(self, destination: "Folder") -> None:
        """Move this folder to `destination`, which must not exist. On an object store, this copies the files."""
        target = self._hadoop_path(destination.location)
        self._system.mkdirs(target.getParent())
        if destination.exists() or not self._system.rename(
            self._hadoop_path(self.location), target
        ):
            raise OSError(f"could not move {self.location} to {destination.location}")


class UniqueFolder(Folder):
    """A folder with a unique random name under `parent`. Only this folder type supports deletion."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{uuid.uuid4().hex}")

    def remove(self, threads: int = 1) -> None:
        """Delete this folder recursively.

        Multiple `threads` delete subfolders in parallel, descending one more level if there are fewer
        subfolders than threads. This helps when the subfolders contain many files.
        """
        if threads > 1:
            names = self.names()
            if len(names) < threads:
                names = [
                    f"{name}/{child}" for name in names for child in self.names(name)
                ]
            with ThreadPoolExecutor(threads) as pool:
                list(pool.map(self._delete, names))
        self._delete()

    def _delete(self, name: str = "") -> None:
        self._system.delete(self._hadoop_path(self.path(name)), True)
