"""Directory listing, small-file I/O and renames via the Hadoop FileSystem API, for any location Spark can read."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileStatus:
    name: str
    path: str
    is_folder: bool
    size: int
    modified_millis: int

    @property
    def modified_utc(self) -> datetime:
        return datetime.fromtimestamp(self.modified_millis / 1000, UTC).replace(
            tzinfo=None
        )


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def file_size(self, path: str) -> int | None:
        """Return the file size in bytes, or None for a directory."""
        status = self._fs.getFileStatus(self._path(path))
        return None if status.isDirectory() else status.getLen()

    def qualified(self, path: str) -> str:
        """Return ``path`` as an absolute path including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )

    def entries(self, directory: str) -> list[FileStatus]:
        """List the non-hidden entries in ``directory`` with fully qualified paths. Raises if it does not exist."""
        if not self.exists(directory):
            raise FileNotFoundError(f"no such folder: {directory}")
        directory, entries = self.qualified(directory), []
        for status in self._fs.listStatus(self._path(directory)):
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):
                metadata = (
                    status.isDirectory(),
                    status.getLen(),
                    status.getModificationTime(),
                )
                entries.append(FileStatus(name, f"{directory}/{name}", *metadata))
        return sorted(entries, key=lambda entry: entry.name)

    def starting_with(self, directory: str, prefix: str) -> list[str]:
        """List the paths in ``directory`` whose names start with ``prefix``. Empty if it is not a directory."""
        if not self.exists(directory) or self.file_size(directory) is not None:
            return []
        glob_filter = self._jvm.org.apache.hadoop.fs.GlobFilter(f"{prefix}*")
        return [
            f"{directory}/{status.getPath().getName()}"
            for status in self._fs.listStatus(self._path(directory), glob_filter)
        ]

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write ``text`` to a new file. Fails if the file already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def claim(self, directory: str, name: str, text: str) -> bool:
        """Atomically create ``directory`` with one file in it, unless it exists, and return whether that succeeded.

        Among concurrent callers with different ``text``, only one succeeds. The directory is created by a rename.
        If the target already exists, Hadoop moves the source *into* it and may still report success, so each
        caller reads the file back to check that it contains its own text.
        """
        if self.exists(directory):
            return False
        staging_dir = f"{directory.rpartition('/')[0]}/_claim-{uuid.uuid4().hex}"
        self.write_text(f"{staging_dir}/{name}", text)
        self._fs.rename(self._path(staging_dir), self._path(directory))
        return self.read_text(f"{directory}/{name}") == text

    def make_folder(self, directory: str) -> None:
        self._fs.mkdirs(self._path(directory))

    @contextmanager
    def own_folder(self, directory: str) -> Iterator[str]:
        """Create a temporary directory, which must not exist yet, and delete it on exit. Nothing else is deleted."""
        if self.exists(directory):
            raise FileExistsError(directory)
        self.make_folder(directory)
        try:
            yield directory
        finally:
            self._fs.delete(self._path(directory), True)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist."""
        destination = self._path(target)
        if self._fs.exists(destination):
            raise FileExistsError(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")
