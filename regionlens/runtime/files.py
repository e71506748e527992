"""Basic file and directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import copy
import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, location: str):
        self._location = location.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return self._extended(f"/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``, relative to this directory."""
        depth = pattern.count("/") + 1
        statuses = self._files.globStatus((self / pattern)._path) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write ``text`` to the file atomically. The file must not already exist."""
        temp_path = self._extended(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self)

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def change_suffixes(self, pattern: str, old_suffix: str, new_suffix: str) -> None:
        """Replace ``old_suffix`` with ``new_suffix`` on files matching ``pattern + old_suffix``."""
        for name in self.glob(pattern + old_suffix):
            (self / name).move_to(self / (name.removesuffix(old_suffix) + new_suffix))

    def remove(self) -> None:
        """Delete the path recursively."""
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Mark the path for deletion when the application exits."""
        self._files.deleteOnExit(self._path)

    def _extended(self, suffix: str) -> SharedPath:
        new_path = copy.copy(self)
        new_path._location, new_path._path = self._location + suffix, self._path.suffix(
            suffix
        )
        return new_path
