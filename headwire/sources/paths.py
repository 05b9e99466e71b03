"""Path utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as an absolute path with its file system scheme."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = _get_fs_and_path(spark, location)
    if not fs.mkdirs(path):
        raise OSError(f"Cannot create {location}.")


def publish_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file, which must not exist yet."""
    fs, path = _get_fs_and_path(spark, location)
    _, tmp = _get_fs_and_path(
        spark, f"{location.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(tmp)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(tmp, path):
        raise FileExistsError(location)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file into a string."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def glob_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the paths that match a glob pattern, in reverse lexicographic order."""
    fs, path = _get_fs_and_path(spark, pattern)
    for status in reversed(fs.globStatus(path) or ()):
        yield status.getPath().toString()
