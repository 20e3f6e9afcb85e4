"""Parquet tables with atomic writes, so readers never see partial data.

Spark's overwrite mode deletes the old table before writing the new one, so a failed job loses the data,
and a job cannot overwrite the table it reads. Here every write goes to a new folder that only becomes
visible once committed; see `commits`.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, xxhash64
from pyspark.sql.types import StructType

from citelake.schemas import conform_to_schema
from citelake.session import get_rows_per_shard, clone_session
from citelake.sources import folders
from citelake.sources.commits import CommitLog, DataFolder
from citelake.sources.inputs import create_empty_df

CombineFn = Callable[[DataFrame], DataFrame]

# A layer is compacted with the newer layers once they hold this many times its row count.
_COMPACTION_RATIO = 4

# Maximum number of partitions that a task writes concurrently when copying a table.
_MAX_OPEN_FILES = 32


@dataclass(frozen=True)
class _ParquetTable(CommitLog):
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Conform rows to the schema and rebalance by partition, so that not every task adds a file to each one."""
        conformed_df = conform_to_schema(rows, self.schema)
        return (
            conformed_df.hint("rebalance", *self.partition_by)
            if self.partition_by
            else conformed_df
        )

    def draft(self, rows: DataFrame) -> DataFolder:
        """Write `rows`, which must have the table's columns, to an uncommitted folder."""
        return self._write(self._arranged(rows))

    def _write(self, df: DataFrame) -> DataFolder:
        folder = self.new_folder()
        observation = Observation()
        observed_df = df.observe(observation, count("*").alias("rows"))
        observed_df.write.parquet(folder, partitionBy=list(self.partition_by) or None)
        return DataFolder(folder, observation.get["rows"])

    def _large_partitions(self, df: DataFrame) -> list[int]:
        """Return the key hashes of partitions large enough to justify one file per task."""
        row_threshold = max(
            df.count() // _MAX_OPEN_FILES, get_rows_per_shard(self.spark)
        )
        partition_counts = df.groupBy(xxhash64(*self.partition_by)).count()
        return [
            key_hash
            for key_hash, _ in partition_counts.filter(
                col("count") > row_threshold
            ).collect()
        ]

    def draft_copy(self, sources: Sequence[DataFolder]) -> DataFolder:
        """Like `draft`, but copy plain Parquet folders, which are cheap to rescan, into a partitioned table.

        Large partitions are written directly from the scan, without a shuffle or sort.
        """
        session = clone_session(
            self.spark, {"spark.sql.maxConcurrentOutputFileWriters": _MAX_OPEN_FILES}
        )
        source_df = replace(self, spark=session, partition_by=()).scan(sources)
        if not (large_partition_hashes := self._large_partitions(source_df)):
            return self.draft(source_df)
        in_large_partition = xxhash64(*self.partition_by).isin(large_partition_hashes)
        return self._write(
            source_df.filter(in_large_partition).union(
                self._arranged(source_df.filter(~in_large_partition))
            )
        )

    def scan(self, data_folders: Sequence[DataFolder]) -> DataFrame:
        """Read the given data folders as stored, without merging rows."""
        paths = [data_folder.folder for data_folder in data_folders]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        # Spark's partition discovery supports only one root path per read.
        path_groups = [[path] for path in paths] if self.partition_by else [paths]
        scans = (
            self.spark.read.schema(self.schema)
            .parquet(*group)
            .select(*self.schema.names)
            for group in path_groups
        )
        return reduce(DataFrame.union, scans)


@dataclass(frozen=True)
class VersionedTable(_ParquetTable):
    """A table updated by full overwrites or incremental layers. A DataFrame keeps reading its original snapshot.

    `combine` merges rows that share a key across layers. Without it, all rows are kept.
    """

    combine: CombineFn | None = None

    def layers(self) -> tuple[DataFolder, ...]:
        """Return the current version's data folders, oldest first, or an empty tuple if there is no version."""
        latest_commit = self.newest()
        return latest_commit.drafts if latest_commit else ()

    def locations(self) -> list[str]:
        """Return the current version's plain Parquet paths. A fully overwritten table has exactly one."""
        return [layer.folder for layer in self.layers()]

    def publish(self, layers: Sequence[DataFolder], label: str = "") -> None:
        """Commit the given data folders as the new version."""
        self.commit(layers, label, replaces=True)

    def replace(self, rows: DataFrame, label: str = "") -> int:
        """Publish `rows` as the new version and return the row count."""
        data_folder = self.draft(rows)
        self.publish([data_folder], label)
        return data_folder.rows

    def add(self, rows: DataFrame | DataFolder, label: str) -> None:
        """Add rows to the current version as a new layer, unless the label is already committed.

        Small layers are compacted as they accumulate, and large ones are left alone. Both the folder count and
        the write amplification therefore grow only logarithmically with the number of loads.
        """
        if self.has(label):
            return
        layers = [
            *self.layers(),
            rows if isinstance(rows, DataFolder) else self.draft(rows),
        ]
        layers = [layer for layer in layers if layer.rows != 0] or layers[:1]
        for index, layer in enumerate(layers[:-1]):
            if layer.rows is not None and _COMPACTION_RATIO * layer.rows <= sum(
                newer.rows for newer in layers[index + 1 :]
            ):
                layers[index:] = [self.draft(self.read_version(layers[index:]))]
                break
        self.publish(layers, label)

    def read_version(self, layers: Sequence[DataFolder]) -> DataFrame:
        """Read the version made up of `layers`."""
        return (
            self.combine(self.scan(layers))
            if self.combine and len(layers) > 1
            else self.scan(layers)
        )

    def read_if_published(self) -> DataFrame | None:
        """Read the current version, or return None if there is none."""
        layers = self.layers()
        return self.read_version(layers) if layers else None

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if there is none."""
        return self.read_version(self.layers())


class AppendTable(_ParquetTable):
    """An append-only table of labelled loads. Each load is committed at most once and can be read by its label."""

    def append(self, rows: DataFrame, label: str) -> int:
        """Append `rows` unless the label is already committed, and return the number of rows added."""
        if self.has(label):
            return 0
        data_folder = self.draft(rows)
        self.commit([data_folder], label)
        return data_folder.rows

    def read(self, *labels: str) -> DataFrame:
        """Read the loads with the given labels, or all loads if no labels are given."""
        return self.scan(self.drafts(*labels))


def write_drafts_by_kind(rows: DataFrame, folder: str, *kinds: str) -> list[DataFolder]:
    """Write one uncommitted folder per value of the `kind` column, so a single pass can populate several tables."""
    observation = Observation()
    counts = (count_if(col("kind") == kind).alias(kind) for kind in kinds)
    rows.observe(observation, *counts).write.partitionBy("kind").parquet(folder)
    data_folders = [
        DataFolder(posixpath.join(folder, f"kind={kind}"), observation.get[kind])
        for kind in kinds
    ]
    for data_folder in data_folders:
        folders.make_folder(rows.sparkSession, data_folder.folder)
    return data_folders
