"""File listing and small-file I/O on any file system that Spark supports (local, HDFS, S3)."""

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

_SCHEMES_WITH_ATOMIC_MOVES = ("file", "hdfs", "viewfs", "webhdfs")


@dataclass(frozen=True, order=True)
class FileEntry:
    """A file or folder."""

    name: str
    path: str


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path used in listings, e.g. `file:/data/a` or `s3a://bucket/a`."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def list_matching(spark: SparkSession, pattern: str) -> list[FileEntry]:
    """List the entries matching a path or glob pattern, sorted by name."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return _entries(fs.globStatus(hadoop_path) or [])


def list_children(spark: SparkSession, folder: str) -> list[FileEntry]:
    """List a folder's entries sorted by name, excluding those that Spark treats as hidden."""
    fs, hadoop_path = _resolve_path(spark, folder)
    entries = _entries(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []
    return [entry for entry in entries if not entry.name.startswith(("_", "."))]


def size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the total size of a folder's contents."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or folder; the destination must not exist."""
    fs, source_path = _resolve_path(spark, source)
    _, destination_path = _resolve_path(spark, destination)
    if fs.exists(destination_path) or not fs.rename(source_path, destination_path):
        raise OSError(f"Cannot move {source} to {destination}")


def moves_atomically(spark: SparkSession, path: str) -> bool:
    """Return whether folder renames at `path` are guaranteed atomic; object stores copy files."""
    return qualify_path(spark, path).partition(":")[0] in _SCHEMES_WITH_ATOMIC_MOVES


def set_modification_time(spark: SparkSession, path: str, epoch_millis: int) -> None:
    """Set a file's modification time. This is a no-op on object stores."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.setTimes(hadoop_path, epoch_millis, -1)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(
            spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
        ).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def literal(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)


class ScratchFolder:
    """Context manager that creates a temporary folder and deletes it recursively on exit.

    With `outlives_failure`, the folder is kept if the block raises, so a later run can recover.
    """

    def __init__(
        self, spark: SparkSession, parent: str, outlives_failure: bool = False
    ):
        self._outlives_failure = outlives_failure
        self._path = f"{parent}/scratch-{uuid.uuid4().hex}"
        self._system, self._folder = _resolve_path(spark, self._path)

    def __enter__(self) -> str:
        self._system.mkdirs(self._folder)
        return self._path

    def __exit__(self, exc_type, *exc_details) -> None:
        if not (exc_type and self._outlives_failure):
            self._system.delete(self._folder, True)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _entries(statuses) -> list[FileEntry]:
    paths = [status.getPath() for status in statuses]
    return sorted(FileEntry(path.getName(), path.toString()) for path in paths)
