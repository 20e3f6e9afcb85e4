"""Streaming deduplication in update mode.

Spark's streaming `dropDuplicates` shuffles every row to its key's partition, so a hot key would overload
a single task. Here an aggregation holds the state, so partial aggregation reduces duplicates before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, current_timestamp, first, struct

from citelake.scaling.grouping import aggregate_by


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], value_columns: Sequence[str] = ()
) -> DataFrame:
    """Emit each key once, in the micro-batch where it first appears, with `value_columns` from one of its rows.

    Spark assigns one timestamp per micro-batch and reuses it on retries, so a key is new if and only if
    all its timestamps are equal.
    """
    timestamped_df = stream.withColumn("stamp", current_timestamp())
    value_aggs = (
        [F.min(struct(*value_columns)).alias("details")] if value_columns else []
    )
    state_df = aggregate_by(
        timestamped_df,
        keys,
        F.min("stamp").alias("first_seen"),
        F.max("stamp").alias("last_seen"),
        *value_aggs,
    )
    return state_df.filter("first_seen = last_seen").select(
        *keys, *(f"details.{name}" for name in value_columns)
    )


def add_new_key_markers(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows plus a marker row per new key, for `select_new_key_rows`. Only keys are stored in state."""
    rows = stream.select(*keys, struct("*").alias("row"))
    return rows.unionByName(deduplicate_stream(stream, keys), allowMissingColumns=True)


def select_new_key_rows(micro_batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one full row per new key from a micro-batch of `add_new_key_markers` output."""
    row = first("row", ignorenulls=True)
    is_new = bool_or(col("row").isNull())
    return (
        aggregate_by(micro_batch, keys, row.alias("row"), is_new.alias("is_new"))
        .filter("is_new")
        .select("row.*")
    )
