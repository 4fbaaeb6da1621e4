"""Utilities for small files and folders on any Hadoop-compatible file system (HDFS, object stores, local)."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, url_decode
from pyspark.sql.types import DoubleType, StructType


class Location:
    """A path that is resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: object) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def parent(self) -> Location:
        """Return the parent folder."""
        return Location(self.spark, self.path.rpartition("/")[0])

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        fs, path = self._resolve()
        return fs.exists(path)

    def qualified(self) -> str:
        """Return the absolute path with its scheme, as Spark's file sources report it."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def is_same(self, other: str) -> bool:
        """Return whether ``other`` resolves to the same fully qualified path."""
        return self.qualified() == Location(self.spark, other).qualified()

    def size(self) -> int:
        """Return the size of this file or folder in bytes, or 0 if it is missing."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength() if fs.exists(path) else 0

    def names(self, by_time: bool = False) -> list[str]:
        """List non-hidden entries sorted by name, or oldest first if ``by_time``; empty if the folder is missing."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        entries = (
            (by_time and status.getModificationTime(), status.getPath().getName())
            for status in fs.listStatus(path)
        )
        return [name for _, name in sorted(entries) if not name.startswith((".", "_"))]

    def read_start(self, num_bytes: int) -> bytes:
        """Read the first ``num_bytes`` bytes of a file."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def read_json(self) -> dict:
        """Read and parse a small JSON file."""
        return json.loads(self.read_text())

    def read_text(self) -> str:
        """Read a small file as text."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_json(self, content: dict) -> None:
        """Atomically create a small JSON file. An existing file is never overwritten."""
        fs, path = self._resolve()
        _, temp_path = (self.parent() / f".draft-{uuid.uuid4().hex}")._resolve()
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode() + b"\n")
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(
                f"{self.path} was written by another job in the meantime."
            )

    def rename(self, name: str) -> None:
        """Rename a file within its folder. An existing file is never overwritten."""
        fs, path = self._resolve()
        _, target_path = (self.parent() / name)._resolve()
        if fs.exists(target_path) or not fs.rename(path, target_path):
            raise FileExistsError(f"{self.path} can't be renamed to {name}.")

    def make_temporary_folder(self, prefix: str) -> Location:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        fs, path = folder._resolve()
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return folder

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def normalize_path(uri_column: str) -> Column:
    """Normalize a column of file URIs, in any form that Spark reports, to the :meth:`Location.qualified` format."""
    return regexp_replace(
        url_decode(replace(uri_column, lit("+"), lit("%2B"))), r"\A(\w+:)///", "$1/"
    )


def parquet_options(schema: StructType) -> dict[str, str]:
    """Return writer options that disable dictionary encoding for double columns.

    Doubles rarely repeat, and attempting to dictionary-encode them takes half the write time.
    """
    return {
        f"parquet.enable.dictionary#{field.name}": "false"
        for field in schema
        if field.dataType == DoubleType()
    }
