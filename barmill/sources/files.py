"""Utilities for small files and directory listings on any file system available to the session.

PySpark has no file API of its own, so all use of the Hadoop FileSystem API is confined to this module.
"""

import hashlib
import json
import re
import uuid
from collections.abc import Collection
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def safe_name(text: str) -> str:
    """Return ``text`` if it is already a safe file name, otherwise a sanitized version with a hash suffix."""
    sanitized = "_".join(re.findall(r"[A-Za-z0-9-]+", text))[:80]
    return (
        text
        if sanitized and sanitized == text
        else f"{sanitized}-{hashlib.sha256(text.encode()).hexdigest()[:16]}"
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def find_any_data_file(spark: SparkSession, directory: str) -> str | None:
    """Return the path of any non-hidden entry in a directory, or None, without fetching the full listing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if fs.exists(hadoop_path):
        statuses = fs.listStatusIterator(hadoop_path)
        while statuses.hasNext():
            if not (name := statuses.next().getPath().getName()).startswith(("_", ".")):
                return f"{directory}/{name}"
    return None


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.getScheme() == "file":
        # Skip Hadoop's checksum file so that a suite stays readable after manual edits.
        fs = fs.getRawFileSystem()
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def data_file_sizes(spark: SparkSession, directory: str) -> list[int]:
    """Return the size in bytes of each non-hidden file in a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    statuses = fs.listStatus(hadoop_path)
    return [
        status.getLen()
        for status in statuses
        if not status.getPath().getName().startswith(("_", "."))
    ]


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` against Spark's default scheme and working directory into a PyArrow-compatible URI."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return re.sub(
        r"^s3[an]:", "s3:", fs.makeQualified(hadoop_path).toUri().toASCIIString()
    )


class ManagedFolder:
    """A randomly named directory under ``parent``. Data is only ever deleted from these directories.

    A ``temporary`` directory is created immediately and deleted on application exit at the latest.
    """

    def __init__(
        self, spark: SparkSession, parent: str, label: str, temporary: bool = False
    ) -> None:
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._system, self._location = _get_filesystem_and_path(spark, self.path)
        if temporary:
            self._system.mkdirs(self._location)
            self._system.deleteOnExit(self._location)

    def remove(self, sparing: Collection[str] = ()) -> None:
        """Delete the directory or, if ``sparing`` is non-empty, only the entries not named in it."""
        if not sparing:
            self._system.delete(self._location, True)
            self._system.cancelDeleteOnExit(self._location)
            return
        for status in self._system.listStatus(self._location):
            if status.getPath().getName() not in sparing:
                self._system.delete(status.getPath(), True)


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has already committed the same version."""


@dataclass(frozen=True)
class VersionLog:
    """A directory of immutable JSON documents, numbered from 1 and committed atomically."""

    spark: SparkSession
    folder: str

    def latest(self) -> int:
        """Return the latest version, or 0 if there is none. Uses binary search, as streams commit many versions."""
        low, high = 0, 1
        while exists(self.spark, self._path(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high) if exists(self.spark, self._path(mid)) else (low, mid)
            )
        return low

    def read(self, version: int) -> dict:
        """Read the JSON document for a version."""
        return json.loads(read_text(self.spark, self._path(version)))

    def add(self, version: int, document: dict) -> None:
        """Commit a version, raising ``ConcurrentWriteError`` if it already exists."""
        temp_path = f"{self.folder}/.draft-{uuid.uuid4().hex}"
        write_text(self.spark, temp_path, json.dumps(document, indent=1))
        fs, target = _get_filesystem_and_path(self.spark, self._path(version))
        if fs.exists(target) or not fs.rename(
            _get_filesystem_and_path(self.spark, temp_path)[1], target
        ):
            raise ConcurrentWriteError(
                f"version {version} of {self.folder} was written by someone else"
            )

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:08d}.json"
