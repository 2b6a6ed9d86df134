"""Small-file I/O and directory listings on any file system that Spark can read."""

from pyspark.sql import SparkSession

from sluicebox.sources.datasets import literal_path


class Storage:
    """Wrapper around the Hadoop file system for ``location``. Never deletes files."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.location = self._files.makeQualified(self._path(location)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a file."""
        return self._files.isFile(self._path(path))

    def matching(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted relative paths under ``folder`` that match a glob pattern."""
        entries = (
            self._files.globStatus(self._path(f"{literal_path(folder)}/{pattern}"))
            or []
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(e.getPath().toString().split("/")[-depth:]) for e in entries
        )

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._files.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        if not self.exists(path):
            return ""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file."""
        stream = self._files.create(self._path(path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
