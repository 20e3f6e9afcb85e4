"""File operations that Spark's readers and writers don't provide, for any Hadoop file system."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from typing import ClassVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they don't already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a small folder, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(hadoop_path)
    return sorted(statuses[index].getPath().getName() for index in range(len(statuses)))


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_files(spark: SparkSession, pattern: str) -> Iterator[tuple[str, int]]:
    """Yield the name and size of each file matching a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    for status in fs.globStatus(hadoop_path) or ():
        if status.isFile():
            yield status.getPath().getName(), status.getLen()


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the URIs of the input files of `df` in a `value` column. The list stays in the JVM."""
    spark = df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark)


def try_copy(spark: SparkSession, source: str, target: str) -> bool:
    """Copy a file, preserving its modification time. On failure, return False without creating `target`."""
    source_fs, source_path = _get_filesystem_and_path(spark, source)
    target_fs, target_path = _get_filesystem_and_path(spark, target)
    _, temp_path = _get_filesystem_and_path(spark, _temp_sibling_path(target))
    try:
        modification_time = source_fs.getFileStatus(source_path).getModificationTime()
        file_util = spark._jvm.org.apache.hadoop.fs.FileUtil
        file_util.copy(
            source_fs,
            source_path,
            target_fs,
            temp_path,
            False,
            spark._jsc.hadoopConfiguration(),
        )
    except Py4JJavaError:
        return False
    target_fs.setTimes(temp_path, modification_time, -1)
    return target_fs.rename(temp_path, target_path)


def _temp_sibling_path(path: str) -> str:
    return posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")


def read_note(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    _, temp_path = _get_filesystem_and_path(spark, _temp_sibling_path(path))
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


class ManagedFolder:
    """A folder with a unique, random name. These are the only paths that the library ever deletes."""

    _made: ClassVar[dict[str, ManagedFolder]] = {}

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._spark = spark
        self._path = posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex}")
        self._made[self._path] = self

    @classmethod
    def made_at(cls, path: str) -> ManagedFolder | None:
        """Return the managed folder at `path`, or None if this process didn't create it."""
        return cls._made.get(path)

    @property
    def path(self) -> str:
        return self._path

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self._path)
        fs.delete(hadoop_path, True)
        self._made.pop(self._path, None)
