"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def generate_unique_name() -> str:
    """Generate a random name to avoid collisions between write attempts."""
    return uuid.uuid4().hex[:16]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that any application resolves it identically."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def as_url(spark: SparkSession, path: str) -> str:
    """Return the :func:`qualify_path` result, percent-encoded like the paths Spark scans report."""
    _, hadoop_path = _get_fs_and_path(spark, qualify_path(spark, path))
    return hadoop_path.toUri().toString()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory's contents."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the absolute paths that match a glob pattern, sorted by name."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def last_matching(spark: SparkSession, pattern: str) -> str | None:
    """Return the last :func:`matching` path, if any, without fetching the rest from the JVM."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return statuses[-1].getPath().toString() if statuses else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. ``path`` must not already exist."""
    fs, target_path = _get_fs_and_path(spark, path)
    _, staging_path = _get_fs_and_path(
        spark, f"{posixpath.dirname(path)}/draft-{generate_unique_name()}"
    )
    with closing(fs.create(staging_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(target_path) or not fs.rename(staging_path, target_path):
        raise FileExistsError(path)


def overwrite_text(spark: SparkSession, path: str, text: str) -> None:
    """Overwrite a small file in place. Concurrent readers may see empty or corrupt contents."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def move(spark: SparkSession, path: str, to: str) -> None:
    """Move a file or directory. The target must not exist, but its parent directory must."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, path
    ), _get_fs_and_path(spark, to)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise FileExistsError(to)


def set_modification_time(spark: SparkSession, path: str, millis: int) -> None:
    """Set a file's modification time, if the file system supports it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.setTimes(hadoop_path, millis, -1)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path
