"""Directory listing and small text file I/O on any file system that Spark can access.

The library only deletes paths created by the current process. Each path is registered before it is
created, so no argument, setting or saved file can cause any other path to be deleted.
"""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession

# Paths created by this process, with their (size, mtime) once moved to where others may write.
_created_folders: dict[str, tuple[int, int] | None] = {}


class SharedPath:
    """A path on HDFS, an object store or a local disk, accessed through Hadoop's FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    def child(self, name: str) -> SharedPath:
        """Return a path inside this directory."""
        return SharedPath(self._spark, f"{self.qualified()}/{name}")

    def sibling(self, name: str) -> SharedPath:
        """Return a path with the same parent directory."""
        return SharedPath(self._spark, f"{self.qualified().rpartition('/')[0]}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the size in bytes of the file or directory tree, or 0 if it does not exist."""
        return (
            self._files.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def stamp(self) -> tuple[int, int]:
        """Return the size and modification time, or zeros if the path does not exist."""
        if not self.exists():
            return 0, 0
        return self.size(), self._files.getFileStatus(self._path).getModificationTime()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def data_files(self, at_most: int) -> list[SharedPath]:
        """Return this file, or an evenly spaced sample of the directory's non-hidden files."""
        entries = self._files.listStatus(self._path)
        sample = (
            entries[i] for i in range(0, len(entries), len(entries) // at_most + 1)
        )
        paths = [
            SharedPath(self._spark, e.getPath().toString())
            for e in sample
            if e.isFile()
        ]
        return [path for path in paths if not path.name.startswith(("_", "."))]

    def read_head(self, num_bytes: int) -> bytes:
        """Read up to ``num_bytes`` from the start of the file."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readNBytes(num_bytes))

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file. Fails if it exists."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(bytearray(text.encode()))

    def move_to(self, target: SharedPath) -> None:
        """Move the file or directory to ``target``, which must not exist."""
        is_owned = self.is_own()
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(target.qualified())
        _created_folders.pop(self.qualified(), None)
        if is_owned:
            _created_folders[target.qualified()] = target.stamp()

    def reserve(self) -> SharedPath:
        """Register the path as owned by this process before it is created. Fails if it exists."""
        if self.exists():
            raise FileExistsError(self.qualified())
        _created_folders[self.qualified()] = None
        return self

    def is_own(self) -> bool:
        """Return whether this process created the path or its parent.

        A path that was moved only counts as owned if it has not been modified since.
        """
        path = self.qualified()
        if path in _created_folders:
            return (
                _created_folders[path] is None or _created_folders[path] == self.stamp()
            )
        parent = path.rpartition("/")[0]
        return parent in _created_folders and _created_folders[parent] is None

    def remove_if_own(self) -> bool:
        """Delete the path if :meth:`is_own` is true, and return whether it was deleted."""
        removed = self.is_own() and self._files.delete(self._path, True)
        if removed:
            _created_folders.pop(self.qualified(), None)
        return removed


class TemporaryFolder(SharedPath):
    """A directory that is created on initialization and deleted when the application exits."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def close(self) -> None:
        """Delete the directory immediately."""
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)
