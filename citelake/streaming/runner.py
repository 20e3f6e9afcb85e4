"""Streaming query startup, sinks and a Parquet file source.

These jobs accept arbitrarily late data, so they use no watermark and their state never expires. State is
stored on disk in RocksDB and restored from the checkpoint when an executor is lost.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from citelake.session import get_fixed_partition_count, unless_set
from citelake.sources import folders
from citelake.sources.inputs import UNLIMITED_FILE_AGE, split_by_arrival
from citelake.sources.lake import Lake
from citelake.sources.scratch import StagedFrame, stage_table
from citelake.sources.tables import AppendTable

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    lake: Lake, name: str, writer: DataStreamWriter, trigger_interval: str | None
) -> StreamingQuery:
    """Start the query `name`, or resume it from its checkpoint in the lake.

    With a `trigger_interval` such as `"5 minutes"`, the query runs until stopped. Without one, it processes
    all available data and terminates.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with unless_set(
        lake.spark,
        _STATE_STORE_DEFAULTS
        | {"spark.sql.shuffle.partitions": get_fixed_partition_count(lake.spark)},
    ):
        return (
            writer.option("checkpointLocation", lake.path("checkpoints", name))
            .trigger(**trigger)
            .start()
        )


def foreach_batch_sink(
    changes: DataFrame,
    write_batch: Callable[[StagedFrame, int], object],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataStreamWriter:
    """Build a sink that transforms each micro-batch and passes any non-empty result and its batch ID to `write_batch`.

    The rows are staged first, so stateful operators run exactly once however often `write_batch` reads
    them. The same batch ID is replayed after a failure, so `write_batch` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged = stage_table(transform(batch_df))
        if staged.count:
            write_batch(staged.in_session(changes.sparkSession), batch_id)
        staged.discard()

    return changes.writeStream.outputMode("update").foreachBatch(process_batch)


def append_sink(
    table: AppendTable,
    changes: DataFrame,
    transform: Callable[[DataFrame, int], DataFrame] = lambda df, _: df,
) -> DataStreamWriter:
    """Build a sink that appends each transformed micro-batch to a table exactly once, labelled by its batch ID."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Write replayed micro-batches too, because Spark only saves their state when they are executed.
        data_folder = table.draft(transform(batch_df, batch_id))
        if data_folder.rows and not table.has(str(batch_id)):
            table.commit([data_folder], str(batch_id))

    return changes.writeStream.outputMode("update").foreachBatch(process_batch)


@dataclass(frozen=True)
class ParquetFeed:
    """A streaming source backed by an append-only folder of Parquet files."""

    spark: SparkSession
    path: str
    schema: StructType

    def deliver(self, df: DataFrame) -> None:
        """Append a batch of rows to the folder."""
        df.write.mode("append").parquet(self.path)

    def watch(self) -> DataFrame:
        """Read the folder as a stream. New files are picked up regardless of their modification time."""
        folders.make_folder(self.spark, self.path)
        return (
            self.spark.readStream.schema(self.schema)
            .option("maxFileAge", UNLIMITED_FILE_AGE)
            .parquet(self.path)
        )

    def backfill(
        self,
        history: DataFrame,
        job: Callable[[DataFrame], StreamingQuery],
        num_batches: int,
    ) -> None:
        """Replay `history` in arrival order, restarting `job` after each batch and waiting for it to catch up."""
        for batch_df in split_by_arrival(history, num_batches):
            self.deliver(batch_df)
            job(self.watch()).awaitTermination()
