"""File and directory utilities built on the Hadoop FileSystem API."""

import time
from collections.abc import Sequence
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves identically in every process."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def last_matching(spark: SparkSession, pattern: str) -> str | None:
    """Return the last :func:`matching` path, if any, without fetching the others from the JVM."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return statuses[-1].getPath().toString() if statuses else None


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    temp_path = unique_path(f"{path.rpartition('/')[0]}/_draft-")
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    move(spark, temp_path, path)


def touch_in_order(spark: SparkSession, paths: Sequence[str]) -> None:
    """Set each file's modification time to now, and at least one millisecond after the previous file's."""
    mtime_ms = 0
    for path in paths:
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        mtime_ms = max(mtime_ms + 1, time.time_ns() // 1_000_000)
        fs.setTimes(hadoop_path, mtime_ms, -1)


def unique_path(prefix: str) -> str:
    """Return a unique path by appending a UUID to ``prefix``."""
    return f"{prefix}{uuid4().hex}"


class FolderAllocator:
    """Allocates unique directory paths and restricts deletion to the paths it allocated."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: list[str] = []

    def new(self, prefix: str) -> str:
        """Allocate a :func:`unique_path` and track it for later cleanup."""
        self._made.append(unique_path(prefix))
        return self._made[-1]

    def keep_newest(self, count: int) -> None:
        """Delete all but the ``count`` most recently allocated paths."""
        while len(self._made) > count:
            self.remove_within(self._made[0])

    def remove_within(self, path: str) -> None:
        """Delete an allocated path or one of its direct children; ignore any other path.

        Deleting the last child also deletes the parent directory.
        """
        parent = path.rpartition("/")[0]
        fs, hadoop_path = _get_filesystem_and_path(self._spark, path)
        if path in self._made:
            self._made.remove(path)
            fs.delete(hadoop_path, True)
        elif parent in self._made:
            fs.delete(hadoop_path, True)
            if not matching(self._spark, f"{parent}/*"):
                self.remove_within(parent)
