"""Ranking within groups of any size.

A window function sends each whole group to one task. These functions avoid that, either by pruning rows that
cannot make the top N before the shuffle, or by range-partitioning the groups and processing each range separately.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from citelake.functions.columns import are_integer_columns
from citelake.scaling.joins import join_lookup
from citelake.sources.scratch import StagedFrame, with_size_bound, stage

SLICE_COLUMN = "_slice"

# Every input partition contributes its own top N rows per group. Above this N, they are merged in two stages.
_SINGLE_STAGE_LIMIT = 100
_MERGE_FAN_IN = 256


def partition_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> StagedFrame:
    """Range-partition `df` evenly, adding the partition id as `_slice` and a monotonically increasing `_row`.

    A large group spans several partitions, sorted by `order_by`. Spark resamples the range bounds whenever it
    plans a query, so the result is staged to give all readers the same partitions.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    return stage(
        partitioned_df.withColumns(
            {SLICE_COLUMN: spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )


def rank_within_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `place`, the 1-based row number within each key. If `keys` is empty, number the whole table."""
    staged = partition_by_range(df, keys, order_by)
    partitioned_df = staged.rows.withColumn("_span", struct(*keys, SLICE_COLUMN))
    spans_df = partitioned_df.groupBy(*keys, SLICE_COLUMN).agg(
        F.min("_row").alias("_start"), count("*").alias("_rows")
    )
    # This window sees one row per range partition, so it stays small even without keys.
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    ) - col("_rows")
    offsets_df = spans_df.select(
        struct(*keys, SLICE_COLUMN).alias("_span"),
        (preceding_count - col("_start") + 1).alias("_shift"),
    )
    row_number = (col("_row") + col("_shift")).alias("place")
    # The offsets rarely need measuring: there is at most one per row or, without keys, one per partition.
    max_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sized_offsets = (
        staged.reduced_to(offsets_df)
        if keys
        else with_size_bound(offsets_df, max_partitions)
    )
    return join_lookup(
        partitioned_df,
        sized_offsets if sized_offsets.fits_broadcast else offsets_df,
        ["_span"],
    ).select(*df.columns, row_number)


def merge_salt() -> Column:
    """Return a salt that distributes the merging of one group's per-partition results across many tasks."""
    return spark_partition_id() % _MERGE_FAN_IN


def sort_prefix_hash(keys: Sequence[str]) -> Column:
    """Return a hash to prepend to grouping keys. Spark's sort prefix is eight bytes, and ids share a common prefix."""
    return xxhash64(*keys)


def _window_top_n(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Keep the top rows per key. Spark plans a partial `WindowGroupLimit`, so tasks emit at most `limit` rows per key."""
    partition_cols = (
        keys if are_integer_columns(df, keys) else [sort_prefix_hash(keys), *keys]
    )
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*order_by)
    )
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key, with their 1-based row number in `place`."""
    # Spark prunes groups before the shuffle only up to this threshold.
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        top_df = rank_within_key(df, keys, order_by).filter(col("place") <= limit)
        return top_df.withColumn("place", col("place").cast("int"))
    if limit > _SINGLE_STAGE_LIMIT:
        salted_df = df.withColumn("_merger", merge_salt())
        df = _window_top_n(salted_df, [*keys, "_merger"], order_by, limit).drop(
            "_merger", "place"
        )
    return _window_top_n(df, keys, order_by, limit)
