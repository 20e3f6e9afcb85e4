"""Readers for the top-level `*.json` files in a folder, including those that Spark skips.

Spark's file scan silently skips empty files, unreadable files, and hidden files (names starting with `_` or
`.`). Each kind is detected separately here, so that file contents are read only once.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    octet_length,
    replace,
    substr,
    substring_index,
    url_decode,
)
from pyspark.sql.types import TimestampType

from citelake.schemas import (
    BYTES,
    LANDING_FILES_SCHEMA,
    LONG,
    TEXT,
    TIMESTAMP,
    struct_schema,
)
from citelake.session import get_fixed_partition_count, unless_set
from citelake.sources import folders
from citelake.sources.inputs import (
    UNLIMITED_FILE_AGE,
    create_empty_df,
    create_parameter_table,
)
from citelake.sources.scratch import create_scratch_folder

_BINARY_FILE_SCHEMA = struct_schema(
    path=TEXT, modificationTime=TimestampType(), length=LONG, content=BYTES
)
_JSON_GLOB = "*.json"
_VISIBLE_COPY_PREFIX = "copy-"
_FILE_NAME = r"\A(?!\.{1,2}\z)[^/:\x00]+\z"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to one task per core. Spark's default of one task per path costs more than the listing itself."""
    return unless_set(spark, {_LISTING_TASKS: spark.sparkContext.defaultParallelism})


def _basename(path_column: str) -> Column:
    return substring_index(path_column, "/", -1)


def _select_file_columns(scan_df: DataFrame) -> DataFrame:
    landed_at = col("modificationTime").cast(TIMESTAMP)
    return scan_df.select(
        _basename("path").alias("file_name"), landed_at.alias("landed_at"), "content"
    )


def _scan(spark: SparkSession, *paths: str) -> DataFrame:
    reader = spark.read.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    with limit_listing_parallelism(spark):
        scan_df = reader.load(
            list(paths),
            pathGlobFilter=_JSON_GLOB,
            ignoreCorruptFiles=True,
            ignoreMissingFiles=True,
        )
    # Spark estimates the cost of opening a file at several megabytes, so it would start a task for every few small files.
    return _select_file_columns(scan_df).coalesce(
        max(get_fixed_partition_count(spark), spark.sparkContext.defaultParallelism)
    )


class FileScan:
    """A single-pass scan of the non-hidden files in a folder, optionally limited to the given file names."""

    def __init__(
        self, spark: SparkSession, folder: str, file_names: Sequence[str] | None = None
    ) -> None:
        if file_names is None:
            paths = (
                [folder]
                if any(folders.glob_files(spark, posixpath.join(folder, _JSON_GLOB)))
                else []
            )
        else:
            paths = [
                posixpath.join(folder, re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name))
                for name in file_names
            ]
        self._spark = spark
        self._scan = _scan(spark, *paths) if paths else None
        self._read = Observation()

    def files(self) -> DataFrame:
        """Return `file_name`, `landed_at` and `content` for each readable, non-empty file."""
        if self._scan is None:
            return create_empty_df(self._spark, LANDING_FILES_SCHEMA)
        return self._scan.observe(self._read, count("content").alias("files"))

    def empty(self) -> DataFrame:
        """Return the zero-byte files. Only file names are compared, and they stay in the JVM."""
        if self._scan is None:
            return create_empty_df(self._spark, LANDING_FILES_SCHEMA)
        file_name = url_decode(replace(_basename("value"), lit("+"), lit("%2B")))
        listed_df = folders.list_input_files(self._scan).select(
            file_name.alias("file_name")
        )
        empty_file_columns = {
            "landed_at": lit(None).cast(TIMESTAMP),
            "content": lit(b""),
        }
        return listed_df.join(self._scan, "file_name", "anti").withColumns(
            empty_file_columns
        )

    def unreadable(self) -> DataFrame | None:
        """Return the unreadable files with null content, or None if there are none. Call after an action on `files`.

        Counting the files doesn't open them. Contents are reread only if the counts differ, to identify the failures.
        """
        if self._scan is None or self._read.get["files"] == self._scan.count():
            return None
        unreadable_df = self._scan.drop("content").join(
            self._scan.filter(length("content") > 0), "file_name", "anti"
        )
        return unreadable_df.withColumn("content", lit(None).cast(BYTES))


def read_hidden_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the hidden files that Spark excludes from listings. They are rare, and are read from renamed copies."""
    scratch_path = create_scratch_folder(spark, "hidden").path
    unread_files = []
    for name, size in folders.glob_files(
        spark, posixpath.join(folder, f"[_.]{_JSON_GLOB}")
    ):
        source_path = posixpath.join(folder, name)
        copy_path = posixpath.join(scratch_path, _VISIBLE_COPY_PREFIX + name)
        if not size or not folders.try_copy(spark, source_path, copy_path):
            unread_files.append({"file_name": name, "content": None if size else b""})
    unread_df = (
        create_parameter_table(spark, unread_files, LANDING_FILES_SCHEMA)
        if unread_files
        else create_empty_df(spark, LANDING_FILES_SCHEMA)
    )
    if not folders.exists(spark, scratch_path):
        return unread_df
    return unread_df.union(
        _scan(spark, scratch_path).withColumn(
            "file_name", substr("file_name", lit(len(_VISIBLE_COPY_PREFIX) + 1))
        )
    )


def stream_new_file_names(
    spark: SparkSession, folder: str, max_files_per_trigger: int
) -> DataFrame:
    """Stream the `file_name` of each new non-hidden, non-empty file, regardless of its modification time."""
    folders.make_folder(spark, folder)
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    stream_df = reader.load(
        folder,
        pathGlobFilter=_JSON_GLOB,
        maxFileAge=UNLIMITED_FILE_AGE,
        maxFilesPerTrigger=max_files_per_trigger,
    )
    return _select_file_columns(stream_df).select("file_name")


def is_writable_file() -> Column:
    """Return a predicate for rows with non-null `content` and a `file_name` that is valid on Hadoop file systems."""
    return (
        col("content").isNotNull()
        & col("file_name").rlike(_FILE_NAME)
        & (octet_length("file_name") <= 240)
    )


def write_files(files_df: DataFrame, folder: str) -> None:
    """Write each row as a file from the executors. Each write is atomic, and existing files are not overwritten."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, content in zip(*batch.columns):
                path, temp_path = (
                    posixpath.join(root, basename)
                    for basename in (name.as_py(), f"_draft-{uuid.uuid4().hex}")
                )
                if filesystem.get_file_info(path).type == fs.FileType.NotFound:
                    with filesystem.open_output_stream(
                        temp_path, compression=None
                    ) as stream:
                        stream.write(content.as_buffer())
                    filesystem.move(temp_path, path)
            yield batch.select(["file_name"])

    folders.make_folder(files_df.sparkSession, folder)
    files_df.select("file_name", "content").mapInArrow(
        write_partition, "file_name string"
    ).count()
