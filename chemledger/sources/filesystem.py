"""File operations missing from the DataFrame API, for any file system configured in Spark."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession

_PARQUET_PACKAGE = "org.apache.parquet"
_VIEWFS_CLASS = "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme"


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def uri_to_path(uri: str) -> str:
    """Convert a file URI reported by a scan to the format of ``FileSystem.qualified``."""
    scheme, authority, path, _, _ = urlsplit(uri)
    return unquote(f"{scheme}://{authority}{path}" if authority else f"{scheme}:{path}")


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(self._settings)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def plain_name(self, directory: str) -> str:
        """Return a directory URI with no percent-encoding, for readers that double-encode paths.

        If its own URI needs encoding, the directory is mounted through Hadoop ViewFs for the
        lifetime of the session. The mount uses a custom scheme because one of the two ``viewfs``
        readers has the same double-encoding bug.
        """
        uri = self._fs.makeQualified(self._path(directory)).toUri().toString()
        if "%" not in uri:
            return uri
        mount_table = f"view{hashlib.sha256(uri.encode()).hexdigest()[:24]}"
        self._spark.conf.set("fs.mounted.impl", _VIEWFS_CLASS)
        self._spark.conf.set(f"fs.viewfs.mounttable.{mount_table}.link./folder", uri)
        return f"mounted://{mount_table}/folder"

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._fs.exists(self._path(path))

    def is_empty_folder(self, path: str) -> bool:
        """Return whether an existing path is an empty directory."""
        return not self._fs.listStatusIterator(self._path(path)).hasNext()

    def move(self, source: str, target: str) -> None:
        """Rename a directory to an unused path, unless another process has already moved it."""
        self._fs.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            if self.exists(source):
                raise OSError(f"Could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def parquet_types(self, path: str) -> dict[str, str]:
        """Read the physical types of non-nested columns from one file's Parquet footer, if any."""
        status = (
            next(self._data_files(self._path(path)), None)
            if self.exists(path)
            else None
        )
        if status is None:
            return {}
        reader = getattr(self._jvm, f"{_PARQUET_PACKAGE}.hadoop.ParquetFileReader")
        converter = getattr(
            self._jvm, f"{_PARQUET_PACKAGE}.format.converter.ParquetMetadataConverter"
        )
        footer = reader.readFooter(self._settings, status, converter.SKIP_ROW_GROUPS)
        schema = footer.getFileMetaData().getSchema().toString()
        return {
            name: dtype for dtype, name in re.findall(r"(?m)^  \w+ (\w+) (\w+)", schema)
        }

    def publish_text(self, path: str, text: str) -> bool:
        """Write a small file atomically. Return False if the path already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.exists(path) and self._fs.rename(temp_path, self._path(path))

    def _data_files(self, path) -> Iterator:
        """Recursively yield the status of each non-empty file that Spark readers would load."""
        entries = self._fs.listStatusIterator(path)
        while entries.hasNext():
            status = entries.next()
            if re.fullmatch(r"_[^=]*|\..*|.*\._COPYING_", status.getPath().getName()):
                continue
            if status.isDirectory():
                yield from self._data_files(status.getPath())
            elif status.getLen():
                yield status
