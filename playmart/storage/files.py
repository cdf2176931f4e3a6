"""Small-file I/O using the session's Hadoop configuration, so any Spark-readable path is supported."""

from __future__ import annotations

import random
import time
import uuid
from bisect import bisect_left
from functools import cache

from pyspark import SparkContext
from pyspark.sql import SparkSession

# A lock file this much older than a new one, by the file system's clock, is considered stale (its writer crashed).
_LOCK_TIMEOUT_MS = 60_000


def exists(spark: SparkSession, path: str) -> bool:
    fs, target = _resolve_path(spark, path)
    return fs.exists(target)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, target = _resolve_path(spark, path)
    return fs.makeQualified(target).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    fs, target = _resolve_path(spark, folder)
    if not fs.exists(target):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(target))
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_text(spark: SparkSession, path: str) -> str:
    fs, target = _resolve_path(spark, path)
    stream = fs.open(target)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a new text file. The write is not atomic, so the path must have no concurrent readers or writers."""
    fs, target = _resolve_path(spark, path)
    stream = fs.create(target, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. Raises `FileExistsError` if the path already exists.

    Rename overwrites on many file systems, so it cannot provide mutual exclusion. The temporary file therefore doubles
    as a lock: a writer proceeds only if it lists no other active lock after creating its own. Otherwise it deletes
    its lock file and retries after a random backoff.
    """
    folder, _, name = path.rpartition("/")
    fs, target = _resolve_path(spark, path)
    while True:
        lock_file = f"{folder}/_claims/{name}-{uuid.uuid4().hex}"
        write_text(spark, lock_file, text)
        _, lock_path = _resolve_path(spark, lock_file)
        lock_acquired = _is_sole_lock_holder(fs, lock_path, name)
        if lock_acquired and not fs.exists(target) and fs.rename(lock_path, target):
            return
        fs.delete(lock_path, False)
        if lock_acquired:
            raise FileExistsError(path)
        time.sleep(random.uniform(0.05, 0.5))


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. The destination must not exist."""
    fs, source = _resolve_path(spark, path)
    _, target = _resolve_path(spark, new_path)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(new_path)


class Journal:
    """An append-only log stored as a folder of small, immutable files numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        # Streams add an entry per micro-batch, so find the last one by exponential search instead of listing them all.
        upper_bound = 1
        while self._has(upper_bound):
            upper_bound *= 2
        self.length = (
            bisect_left(
                range(upper_bound),
                True,
                lo=upper_bound // 2 + 1,
                key=lambda entry_id: not self._has(entry_id),
            )
            - 1
        )

    def last_entry(self) -> str | None:
        return read_text(self._spark, self._path(self.length)) if self.length else None

    def add(self, text: str) -> None:
        """Append an entry. Raises `FileExistsError` if another writer has appended since this journal was opened."""
        write_text_atomically(self._spark, self._path(self.length + 1), text)
        self.length += 1

    def _has(self, entry_id: int) -> bool:
        return exists(self._spark, self._path(entry_id))

    def _path(self, entry_id: int) -> str:
        return f"{self._folder}/{entry_id:010d}.json"


class ManagedFolder:
    """A folder with a unique random name. This library never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = f"{prefix}{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"

    def publish_as(self, path: str) -> None:
        """Move the completed folder to its final path, which must not exist."""
        move(self._spark, self.path, path)

    def remove(self, subfolder: str = "") -> None:
        """Recursively delete the folder, or only `subfolder` if given."""
        fs, target = _resolve_path(self._spark, f"{self.path}/{subfolder}")
        fs.delete(target, True)


def _is_sole_lock_holder(fs, lock_path, name: str) -> bool:
    statuses = fs.listStatus(lock_path.getParent())
    lock_mtimes = {
        status.getPath().getName(): status.getModificationTime() for status in statuses
    }
    stale_cutoff = lock_mtimes.pop(lock_path.getName()) - _LOCK_TIMEOUT_MS
    return not any(
        lock_name.startswith(f"{name}-") and mtime > stale_cutoff
        for lock_name, mtime in lock_mtimes.items()
    )


def _resolve_path(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    target = path_class(path)
    return target.getFileSystem(hadoop_conf), target


@cache
def _get_hadoop_handles(context: SparkContext):
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()
