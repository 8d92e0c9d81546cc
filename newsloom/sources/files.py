"""Directory utilities for any file system Spark can read: local, HDFS or an object store."""

import contextlib
import time
import uuid

from pyspark.sql import SparkSession


def generate_unique_name() -> str:
    """Generate a unique directory name that sorts chronologically."""
    return f"{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex[:12]}"


class Folder:
    """A directory identified by a path or URI. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._resolve("").getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._resolve("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._file_system.exists(self._resolve(name))

    def find(self, pattern: str) -> list[list[str]]:
        """Return the relative paths matching a glob `pattern`, each as a list of components."""
        statuses = self._file_system.globStatus(self._resolve(pattern)) or ()
        depth = pattern.count("/") + 1
        return sorted(
            status.getPath().toString().split("/")[-depth:] for status in statuses
        )

    def last(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob `pattern`, or None."""
        statuses = self._file_system.globStatus(self._resolve(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def partition_values(self, column: str) -> list[str]:
        """List the partition values from entries named `column=value`."""
        return [name.removeprefix(f"{column}=") for (name,) in self.find(f"{column}=*")]

    def touch(self, name: str) -> None:
        self._file_system.create(self._resolve(name), True).close()

    def read_text(self, name: str) -> str:
        with contextlib.closing(self._file_system.open(self._resolve(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, name: str, text: str) -> bool:
        """Create a file atomically by renaming a temp file. Return False if it already exists.

        On HDFS, only one concurrent writer's rename succeeds. Local disks and object stores
        have a brief race window in which two writers can both succeed.
        """
        temp_name = f"_{generate_unique_name()}"
        with contextlib.closing(
            self._file_system.create(self._resolve(temp_name))
        ) as stream:
            stream.write(text.encode())
        if self.exists(name):
            return False
        is_renamed = self._file_system.rename(
            self._resolve(temp_name), self._resolve(name)
        )
        if not (is_renamed or self.exists(name)):
            raise OSError(f"cannot create {name} in {self.path}")
        return is_renamed

    def move(self, name: str, new_name: str) -> None:
        target = self._resolve(new_name)
        self._file_system.mkdirs(target.getParent())
        if not self._file_system.rename(self._resolve(name), target):
            raise OSError(f"cannot move {name} to {new_name} in {self.path}")

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise FileNotFoundError, with `description` in the message, if `path` does not exist."""
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"{description} not found at {path}")
