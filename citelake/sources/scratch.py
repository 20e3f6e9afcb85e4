"""Staging of intermediate results in the cluster's shared checkpoint folder.

Staging a result truncates its lineage, protects it from executor loss, lets several jobs reuse it,
and measures its size, which joins use to decide whether to broadcast.
"""

from __future__ import annotations

import posixpath
import tempfile
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, broadcast, coalesce, lit, octet_length
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    UserDefinedType,
    VariantType,
)

from citelake.functions.columns import top_level_column
from citelake.session import get_broadcast_threshold, is_local
from citelake.sources.folders import ManagedFolder

_SLOT_BYTES = 8

# Maps, vectors and variants are not measured. Assume a size large enough to prevent broadcasting.
_FALLBACK_SIZE_BYTES = 1 << 24


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="citelake-")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a one-machine session may leave it unset."""
    configured_folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if is_local(spark):
        return _local_temp_folder()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Return a new scratch folder under this application's subfolder of the checkpoint folder."""
    parent = posixpath.join(
        get_checkpoint_folder(spark), f"citelake-{spark.sparkContext.applicationId}"
    )
    return ManagedFolder(spark, parent, prefix)


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame with a known upper bound on its uncompressed size."""

    rows: DataFrame
    size_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        return self.size_bytes <= get_broadcast_threshold(self.rows.sparkSession)

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it is within the broadcast threshold."""
        return broadcast(self.rows) if self.fits_broadcast else self.rows

    def reduced_to(self, rows: DataFrame) -> SizedFrame:
        """Wrap `rows` with the same size bound. It must be a filter, projection or aggregate of this frame."""
        return SizedFrame(rows, self.size_bytes)

    def select(self, *columns: Column | str) -> SizedFrame:
        """Select columns, keeping the same size bound."""
        return self.reduced_to(self.rows.select(*columns))

    def renamed(self, **column_mapping: str) -> SizedFrame:
        """Rename columns, keeping the same size bound."""
        return self.reduced_to(self.rows.withColumnsRenamed(column_mapping))


def _count_slots(data_type: DataType) -> int:
    return (
        1 + sum(_count_slots(field.dataType) for field in data_type)
        if isinstance(data_type, StructType)
        else 1
    )


def with_size_bound(rows: DataFrame, max_rows: int) -> SizedFrame:
    """Attach a size bound to a numeric DataFrame of at most `max_rows` rows, such as one row per graph node."""
    return SizedFrame(rows, max_rows * _SLOT_BYTES * _count_slots(rows.schema))


def union_all(frames: Sequence[SizedFrame]) -> SizedFrame:
    """Union frames with the same schema and sum their size bounds."""
    return SizedFrame(
        reduce(DataFrame.unionByName, (frame.rows for frame in frames)),
        sum(frame.size_bytes for frame in frames),
    )


@dataclass(frozen=True)
class StagedFrame(SizedFrame):
    """A DataFrame materialized in the checkpoint folder, with the metrics observed during the write."""

    count: int
    metrics: dict[str, Any]


@dataclass(frozen=True)
class StagedTable(StagedFrame):
    """A staged DataFrame backed by its own Parquet folder."""

    folder: ManagedFolder

    def in_session(self, spark: SparkSession) -> StagedTable:
        """Read the same data through another session, so that its configuration applies."""
        return replace(
            self, rows=spark.read.schema(self.rows.schema).parquet(self.folder.path)
        )

    def discard(self) -> None:
        """Delete the staged files. Call this only when nothing will read them again."""
        self.folder.remove()


def _estimate_variable_bytes(column: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, (StringType, BinaryType)):
        return coalesce(octet_length(column), lit(0)).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            _SLOT_BYTES + _estimate_variable_bytes(column[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        header_bytes = lit(2 * _SLOT_BYTES).cast("long")
        element_type = data_type.elementType
        array_bytes = aggregate(
            column,
            header_bytes,
            lambda acc, x: acc
            + _SLOT_BYTES
            + _estimate_variable_bytes(x, element_type),
        )
        return coalesce(array_bytes, header_bytes)
    return (
        _FALLBACK_SIZE_BYTES
        if isinstance(data_type, (MapType, UserDefinedType, VariantType))
        else 0
    )


def _observe_metrics(
    rows: DataFrame, observation: Observation, metrics: dict[str, Column]
) -> DataFrame:
    column_sizes = [
        _estimate_variable_bytes(top_level_column(field.name), field.dataType)
        for field in rows.schema
    ]
    fixed_row_bytes = _SLOT_BYTES * (len(column_sizes) + 1) + sum(
        size for size in column_sizes if isinstance(size, int)
    )
    variable_bytes = (
        coalesce(F.sum(size), lit(0))
        for size in column_sizes
        if isinstance(size, Column)
    )
    all_metrics = {
        "_count": F.count("*"),
        "_bytes": sum(variable_bytes, F.count("*") * fixed_row_bytes),
    } | metrics
    return rows.observe(
        observation, *(metric.alias(name) for name, metric in all_metrics.items())
    )


def stage(rows: DataFrame, **metrics: Column) -> StagedFrame:
    """Save `rows` as a reliable checkpoint. The aggregates in `metrics` are computed in the same pass."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_folder(rows.sparkSession))
    observation = Observation()
    staged_df = _observe_metrics(rows, observation, metrics).checkpoint()
    observed_metrics = dict(observation.get)
    return StagedFrame(
        staged_df,
        observed_metrics.pop("_bytes"),
        observed_metrics.pop("_count"),
        observed_metrics,
    )


def stage_table(rows: DataFrame, **metrics: Column) -> StagedTable:
    """Like `stage`, but save `rows` as Parquet, which is slower to write and faster to read repeatedly.

    Iterative self-joins need this in every iteration. A checkpoint inherits Spark's size estimate, and
    those estimates multiply across iterations until query planning takes longer than execution.
    """
    spark = rows.sparkSession
    observation = Observation()
    folder = create_scratch_folder(spark, "stage")
    _observe_metrics(rows, observation, metrics).write.parquet(folder.path)
    observed_metrics = dict(observation.get)
    staged_df = spark.read.schema(rows.schema).parquet(folder.path)
    return StagedTable(
        staged_df,
        observed_metrics.pop("_bytes"),
        observed_metrics.pop("_count"),
        observed_metrics,
        folder,
    )
