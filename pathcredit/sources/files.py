"""Lightweight metadata operations on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession

# Subfolder paths generated by this process. Only these may be deleted.
_MADE_IN_THIS_RUN: set[str] = set()


class StorageFolder:
    """A folder on storage that is accessible to the whole cluster."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_type(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._fs.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._path_type(self.path))

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder with this name exists."""
        return self._fs.exists(self._path_type(self / name))

    def holds_files(self) -> bool:
        """Return whether the folder or any of its subfolders contains a file."""
        hadoop_path = self._path_type(self.path)
        return (
            self._fs.exists(hadoop_path)
            and self._fs.listFiles(hadoop_path, True).hasNext()
        )

    def entries(self) -> list[str]:
        """List the names of direct children, excluding hidden ones that Spark's readers skip."""
        hadoop_path = self._path_type(self.path)
        statuses = (
            self._fs.listStatus(hadoop_path) if self._fs.exists(hadoop_path) else []
        )
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size_of(self, name: str) -> int:
        """Return the total size of a subfolder in bytes."""
        return self._fs.getContentSummary(self._path_type(self / name)).getLength()

    def fresh_name(self, prefix: str) -> str:
        """Generate a unique subfolder name and mark it as owned by this process."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        _MADE_IN_THIS_RUN.add(self / name)
        return name

    def publish(self, staging_name: str, name: str) -> None:
        """Rename a staged subfolder to its final name, which must not exist yet."""
        if self.has(name):
            raise FileExistsError(f"{self / name} was written by someone else")
        if not self._fs.rename(
            self._path_type(self / staging_name), self._path_type(self / name)
        ):
            raise OSError(f"{self / staging_name} could not become {self / name}")

    def discard_if_own(self, name: str) -> None:
        """Delete a subfolder only if this process generated its name with ``fresh_name``."""
        if self / name in _MADE_IN_THIS_RUN:
            _MADE_IN_THIS_RUN.remove(self / name)
            self._fs.delete(self._path_type(self / name), True)
