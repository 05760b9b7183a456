"""Basic file operations for any file system that Spark can read."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from quotemill.session import PARQUET_SETTINGS, temporary_settings


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._path)

    def is_on_local_disk(self) -> bool:
        """Return whether the path is on the local file system."""
        return self._files.getUri().getScheme() == "file"

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        statuses = self._files.listStatus(self._path) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self) -> str:
        """Read the contents of a small text file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> ManagedLocation:
        """Atomically create a small text file. Raise `FileExistsError` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._link_to(temp_path):
            self._files.delete(temp_path, False)
        elif self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self.path)
        return ManagedLocation(self._spark, self.path)

    def _link_to(self, temp_path) -> bool:
        """Try to create this path as a hard link to `temp_path`, and return whether it succeeded.

        A local rename overwrites its target, so two concurrent writers could both succeed. Creating a
        hard link raises `FileExistsError` instead.
        """
        if not self.is_on_local_disk():
            return False
        try:
            os.link(
                *(
                    self._files.makeQualified(path).toUri().getPath()
                    for path in (temp_path, self._path)
                )
            )
        except FileExistsError:
            raise
        except OSError:
            return False
        return True

    def new_child(self, prefix: str) -> ManagedLocation:
        """Return a uniquely named child location without creating it."""
        return ManagedLocation(self._spark, f"{self.path}/{prefix}-{uuid.uuid4().hex}")


class ManagedLocation(Location):
    """A location allocated or created by this process. Only managed locations are written to or deleted."""

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    def write(self, df: DataFrame, *partition_by: str) -> None:
        """Write `df` to a new Parquet directory at this path."""
        with temporary_settings(df.sparkSession, PARQUET_SETTINGS):
            df.write.partitionBy(*partition_by).parquet(self.path)

    def remove(self) -> None:
        """Delete the path recursively."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Create the directory and mark it for deletion when the application exits."""
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)


def require_locations(**locations: str | None) -> None:
    """Raise `ValueError` if any of the given locations is None or empty."""
    missing = [name for name, location in locations.items() if not location]
    if missing:
        raise ValueError(f"Missing location: {', '.join(missing)}")
