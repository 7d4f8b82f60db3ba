"""Basic file operations for any file system that Spark supports."""

import posixpath

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._resolve("").getFileSystem(spark._jsc.hadoopConfiguration())

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        return self._system.exists(self._resolve(name))

    def is_file(self, name: str) -> bool:
        return self._system.getFileStatus(self._resolve(name)).isFile()

    def entries(self, name: str = "") -> list[str]:
        """Return the sorted names in a subdirectory, excluding those Spark treats as hidden."""
        if not self.exists(name):
            return []
        entry_names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._resolve(name))
        )
        return sorted(
            entry for entry in entry_names if not entry.startswith(("_", "."))
        )

    def last_entry(self, name: str, pattern: str) -> str | None:
        """Return the lexicographically last name in a subdirectory that matches a glob, or None."""
        sorted_matches = self._system.globStatus(self._resolve(f"{name}/{pattern}"))
        return sorted_matches[-1].getPath().getName() if sorted_matches else None

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode("utf-8"))

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file; fails if it already exists."""
        stream = self._system.create(self._resolve(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, src: str, dst: str) -> None:
        """Rename a file or subdirectory; fails if the destination already exists."""
        if self.exists(dst):
            raise FileExistsError(self.path(dst))
        self._system.mkdirs(self._resolve(posixpath.dirname(dst)))
        if not self._system.rename(self._resolve(src), self._resolve(dst)):
            raise OSError(f"could not rename {self.path(src)} to {self.path(dst)}")

    def make_temporary(self, name: str) -> str:
        """Create a new subdirectory that is deleted on application exit, and return its path."""
        if self.exists(name):
            raise FileExistsError(self.path(name))
        self._system.mkdirs(self._resolve(name))
        self._system.deleteOnExit(self._resolve(name))
        return self.path(name)

    def _resolve(self, name: str):
        return self._hadoop_path(self.path(name))
