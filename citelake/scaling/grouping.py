"""Per-key aggregation and deduplication. Rows are reduced map-side first, so hot keys shrink before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, xxhash64

from citelake.functions.columns import unique_column_name
from citelake.scaling.ranking import sort_prefix_hash, top_per_key
from citelake.sources.scratch import stage


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, the filter is pushed down to the Parquet scan."""
    return rows.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run `groupBy(keys).agg(...)` with a hash prefix to speed up sort-based aggregates (strings, structs, sketches)."""
    return (
        rows.groupBy(sort_prefix_hash(keys).alias("_key_hash"), *keys)
        .agg(*aggregates)
        .drop("_key_hash")
    )


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Return the keys and `columns` of each key's first row by `order_by`. Null keys form their own group."""
    return top_per_key(rows, keys, order_by, 1).select(*keys, *columns)


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return the keys and `columns` of each key's last row by `order_by`."""
    return first_per_key(rows, keys, [desc(name) for name in order_by], columns)


def one_copy_per_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate by `keys`, assuming that rows with the same key are identical."""
    return first_per_key(
        rows, keys, keys, [name for name in rows.columns if name not in keys]
    )


def deduplicate_wide_rows(rows: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate like `one_copy_per_key`, for wide rows that are cheap to re-read, such as a stored table.

    Key hashes are counted first. If the duplicate hashes fit in a broadcast, only their rows are shuffled and
    compared by key.
    """
    hash_col = unique_column_name("_key_hash", rows)
    hashed_df = rows.withColumn(hash_col, xxhash64(*keys))
    duplicate_hashes = stage(
        hashed_df.groupBy(hash_col).count().filter("count > 1").select(hash_col)
    )
    if not duplicate_hashes.fits_broadcast:
        return one_copy_per_key(rows, *keys)
    candidates_df, unique_df = (
        hashed_df.join(duplicate_hashes.join_side, hash_col, how).drop(hash_col)
        for how in ("semi", "anti")
    )
    return one_copy_per_key(candidates_df, *keys).unionByName(unique_df)
