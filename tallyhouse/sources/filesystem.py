"""Helpers for small metadata files and directory listings on Hadoop-compatible file systems."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterable
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

# Matches Spark's part files, marker files, checksums and partition directories.
_SPARK_OUTPUT_PATTERN = re.compile(r"part-.*|_.*|\..*\.crc|\w+=.*")


class Folder:
    """A directory on a Hadoop-compatible file system. Names passed in are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._new_path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(self._new_path(path)).toString()

    def path(self, *names: str) -> str:
        """Return the fully qualified path of this directory or of an entry under it."""
        return posixpath.join(self._root, *names)

    def exists(self, name: str = "") -> bool:
        """Return whether the file or subdirectory exists."""
        return self._fs.exists(self._locate(name))

    def names(self, name: str = "") -> list[str]:
        """List the sorted entry names of this directory or a subdirectory; empty if missing."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._locate(name))
        )

    def holds_any(self, file_uris: Iterable[str]) -> bool:
        """Return whether any of the files is under this directory, at any depth."""
        root = urlsplit(self._locate("").toUri().toString())
        return any(
            uri.netloc == root.netloc and uri.path.startswith(f"{root.path}/")
            for uri in map(urlsplit, file_uris)
        )

    def make(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._fs.mkdirs(self._locate(name))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small file via a temp file and rename, so readers never see a partial write."""
        temp_path = self._locate(
            posixpath.join(posixpath.dirname(name), f"_{uuid.uuid4().hex}")
        )
        stream = self._fs.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._locate(name)):
            raise FileExistsError(self.path(name))

    def _locate(self, name: str):
        return self._new_path(self.path(name))


def check_safe_to_overwrite(df: DataFrame, path: str) -> None:
    """Raise if overwriting ``path`` with ``df`` would delete anything but previous Spark output.

    Overwrite mode clears the directory first, so it must not contain files that Spark did not
    write or any of the input files of ``df``.
    """
    folder = Folder(df.sparkSession, path)
    names = folder.names()
    for name in names:
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name):
            raise FileExistsError(
                f"{path} holds {name!r}, which is not part of an earlier output"
            )
    if names and folder.holds_any(df.inputFiles()):
        raise ValueError(f"Cannot overwrite {path} with a query that reads it")
