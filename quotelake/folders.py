"""File system operations that Spark does not expose, for any Hadoop-compatible storage."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder identified by a path or URI. It does not have to exist."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.location)
        self._storage = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, as recorded in a catalog."""
        return self._storage.makeQualified(self._path).toString()

    @property
    def mounted_path(self) -> str | None:
        """The local file system path, or None if the URI scheme is not `file`."""
        uri = self._storage.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def child(self, name: str) -> "Folder":
        """Return the subfolder called `name`."""
        return Folder(self._spark, f"{self.location}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this location."""
        return self._storage.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._storage.listStatus(self._path)
        )

    def has_match(self, pattern: str) -> bool:
        """Return whether any path in this folder matches a relative glob pattern."""
        return bool(self._storage.globStatus(self.child(pattern)._path))

    def has_data(self) -> bool:
        """Return whether the folder has any entries, ignoring `_` and `.` names as Spark does."""
        return self.any_data_name() is not None

    def any_data_name(self) -> str | None:
        """Return the name of any child that Spark would read, or None. Entries are listed lazily."""
        if self.exists():
            entries = self._storage.listStatusIterator(self._path)
            while entries.hasNext():
                name = entries.next().getPath().getName()
                if not name.startswith(("_", ".")):
                    return name
        return None

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._storage.mkdirs(self._path)

    def mark(self, name: str) -> None:
        """Create an empty marker file in this folder."""
        self._storage.createNewFile(self.child(name)._path)

    def new_scratch_child(self, prefix: str) -> "Folder":
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = self._new_child(prefix)
        self._storage.deleteOnExit(child._path)
        return child

    @contextmanager
    def temporary_child(
        self, prefix: str, keep_on_failure: bool = False
    ) -> Iterator["Folder"]:
        """Yield a uniquely named subfolder and delete it when the context exits."""
        child = self._new_child(prefix)
        skip_cleanup = keep_on_failure
        try:
            yield child
            skip_cleanup = False
        finally:
            if not skip_cleanup:
                self._storage.delete(child._path, True)

    def _new_child(self, prefix: str) -> "Folder":
        child = self.child(f"{prefix}-{uuid.uuid4().hex}")
        child.create()
        return child
