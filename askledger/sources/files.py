"""File and directory operations that the DataFrame API lacks, for any Hadoop file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

# Included in the name of everything this process creates. Paths without it are never deleted.
RUN_ID = uuid4().hex[:16]


def generate_run_scoped_name(prefix: str) -> str:
    """Return a unique name that marks a file or directory as created by this run."""
    return f"{prefix}-{RUN_ID}{uuid4().hex[:16]}"


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop_path = self._new_path(self.path)
        self._system = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return self.with_suffix(f"/{name}")

    def with_suffix(self, suffix: str) -> Location:
        location = object.__new__(Location)
        path = self.path + suffix
        vars(location).update(vars(self), path=path, _hadoop_path=self._new_path(path))
        return location

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def is_own(self) -> bool:
        return RUN_ID in self.name

    def exists(self) -> bool:
        return self._system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._system.isFile(self._hadoop_path)

    def uri(self) -> str:
        """Return the fully qualified URI."""
        return self._system.makeQualified(self._hadoop_path).toString()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the children that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each matching child, keyed by name."""
        return {
            status.getPath().getName(): status.getLen()
            for status in self._matches(pattern)
        }

    def modification_times(self, pattern: str) -> list[float]:
        """Return the modification time of each matching child, in seconds since the epoch."""
        return [
            status.getModificationTime() / 1000 for status in self._matches(pattern)
        ]

    def _matches(self, pattern: str) -> list:
        if not self._system.isDirectory(self._hadoop_path):
            return []
        statuses = self._system.globStatus(self._hadoop_path.suffix(f"/{pattern}"))
        return [statuses[index] for index in range(len(statuses or ()))]

    def read_text(self) -> str:
        stream = self._system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write `text` to a new file, failing if the file already exists."""
        stream = self._system.create(self._hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def touch(self, epoch_seconds: float) -> None:
        self._system.setTimes(self._hadoop_path, int(epoch_seconds * 1000), -1)

    def make_folder(self) -> None:
        self._system.mkdirs(self._hadoop_path)

    def try_move_to(self, target: Location) -> bool:
        """Rename this path to `target`; return False if `target` exists or this path does not."""
        if target.exists() or not self.exists():
            return False
        return self._system.rename(self._hadoop_path, target._hadoop_path)

    def move_to(self, target: Location) -> None:
        if not self.try_move_to(target):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete this file or directory, which must have been created by this run."""
        if not self.is_own:
            raise PermissionError(f"{self.path} was not made by this run")
        self._system.delete(self._hadoop_path, True)

    def new_child(self, prefix: str) -> Location:
        """Create a uniquely named subdirectory."""
        child = self / generate_run_scoped_name(prefix)
        child.make_folder()
        return child

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[Location]:
        """Create a uniquely named subdirectory that is removed when the context exits."""
        child = self.new_child(prefix)
        try:
            yield child
        finally:
            child.remove()

    def session_child(self, prefix: str) -> Location:
        """Create a uniquely named subdirectory that is removed when the application exits."""
        child = self.new_child(prefix)
        self._system.deleteOnExit(child._hadoop_path)
        return child
