"""Directory listing and small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """Metadata for a file or directory."""

    name: str
    is_folder: bool
    size: int
    modified: int


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def entries(spark: SparkSession, directory: str) -> Iterator[FileEntry]:
    """Yield a directory's immediate children, skipping names that Spark treats as hidden."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            yield FileEntry(
                name,
                status.isDirectory(),
                status.getLen(),
                status.getModificationTime(),
            )


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a non-empty file, or contains one or a subdirectory."""
    return any(entry.is_folder or entry.size for entry in entries(spark, path))


def walk_files(spark: SparkSession, path: str) -> Iterator[FileEntry]:
    """Recursively yield every non-hidden file at or below ``path``."""
    for entry in entries(spark, path):
        yield from (
            walk_files(spark, f"{path}/{entry.name}") if entry.is_folder else [entry]
        )


def list_partition_values(spark: SparkSession, table_path: str) -> list[str]:
    """Return a table's top-level partition values, parsed from its directory names."""
    partition_dirs = (
        entry.name for entry in entries(spark, table_path) if entry.is_folder
    )
    return sorted(name.partition("=")[2] for name in partition_dirs)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Mark a path that this application just created for deletion on exit."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)


class Journal:
    """An append-only log of numbered JSON files. Each record is written atomically."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def append(self, record: dict) -> None:
        """Append a record with the next sequence number."""
        temp_path = f"{self.folder}/_draft-{uuid.uuid4().hex}"
        path = self._path(self._length() + 1)
        content = json.dumps(record, ensure_ascii=False, indent=1, default=str)
        write_bytes(self.spark, temp_path, content.encode())
        fs, hadoop_path = _get_filesystem_and_path(self.spark, temp_path)
        if not fs.rename(hadoop_path, _get_filesystem_and_path(self.spark, path)[1]):
            raise OSError(
                f"could not write {path}; is another run using the same folder?"
            )

    def last(self) -> dict | None:
        """Return the latest record, or None if the journal is empty."""
        length = self._length()
        if not length:
            return None
        fs, hadoop_path = _get_filesystem_and_path(self.spark, self._path(length))
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _path(self, sequence_number: int) -> str:
        return f"{self.folder}/{sequence_number:08d}.json"

    def _length(self) -> int:
        """Count records by exponential search, as a stream's journal grows too large to list."""
        low, high = 0, 1
        while exists(self.spark, self._path(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if exists(self.spark, self._path(mid)):
                low = mid
            else:
                high = mid
        return low
