"""Skew-aware joins between a large table and a lookup table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from citelake.functions.columns import (
    are_integer_columns,
    content_hash,
    unique_column_name,
)
from citelake.schemas import validate_schema, select_fields
from citelake.session import get_fixed_partition_count, get_rows_per_shard
from citelake.sources.scratch import SizedFrame, StagedFrame, stage

# A key outside the 10,000 most frequent holds at most 1/10,000 of the rows and needs no salting.
_MAX_SALTED_KEYS = 10_000
_MAX_SHARDS = 50_000

# Key counts only affect partitioning, so an estimate from this many sampled rows per shard is enough.
_SAMPLES_PER_SHARD = 20

# Streaming keys cannot be counted in advance, so every key is salted across up to this many shards.
_STREAM_SHARDS = 64


class SkewAwareJoiner:
    """Joins a large, possibly skewed table to lookup tables on `keys`.

    A lookup is broadcast if its measured size allows. Otherwise hot keys are detected once, their rows are
    salted across shards, and the matching lookup rows are replicated to each shard. Detection recomputes
    `rows`, unless `keys_from` provides a cheaper table in which each key is at least as frequent.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        keep_partitioned: bool = False,
        keys_from: DataFrame | None = None,
    ) -> None:
        self.rows = rows
        self.keys = list(keys)
        self._hash, self._shard, self._shards = (
            unique_column_name(name, rows)
            for name in ("_key_hash", "_shard", "_shards")
        )
        self._keys_from = rows if keys_from is None else keys_from
        self._keep_partitioned = keep_partitioned
        self._kept: DataFrame | None = None

    @cached_property
    def _frequent(self) -> StagedFrame:
        shard_size = get_rows_per_shard(self.rows.sparkSession)
        fraction = min(1.0, _SAMPLES_PER_SHARD / shard_size)
        sample_df = self._keys_from.select(
            xxhash64(*self.keys).alias("_key_hash")
        ).sample(fraction, seed=0)
        counts_df = sample_df.groupBy("_key_hash").agg(
            (count("*") / fraction).alias("_rows")
        )
        hot_keys_df = (
            counts_df.filter(col("_rows") > shard_size)
            .orderBy(desc("_rows"))
            .limit(_MAX_SALTED_KEYS)
        )
        num_shards = least(ceil(col("_rows") / shard_size), lit(_MAX_SHARDS))
        return stage(
            hot_keys_df.select(
                col("_key_hash").alias(self._hash), num_shards.alias(self._shards)
            )
        )

    @cached_property
    def _shard_keys(self) -> list[str]:
        """The join columns. When these are just `keys`, Spark can reuse an earlier or later shuffle on them.

        A hash prefix speeds up sorting for strings, but not for integers. The shard column must be omitted when it
        is always 0: Spark drops it from the join and then reshuffles rows that were partitioned by it.
        """
        is_salted = self.rows.isStreaming or self._frequent.count > 0
        hash_prefix = [] if are_integer_columns(self.rows, self.keys) else [self._hash]
        return (
            [*hash_prefix, *self.keys, self._shard]
            if is_salted
            else [*hash_prefix, *self.keys]
        )

    def _trimmed(self, df: DataFrame) -> DataFrame:
        return df.drop(
            *(
                name
                for name in (self._hash, self._shard, self._shards)
                if name not in self._shard_keys
            )
        )

    def _with_shards(self, df: DataFrame) -> DataFrame:
        hashed_df = df.withColumn(self._hash, xxhash64(*self.keys))
        if self.rows.isStreaming:
            num_shards = lit(
                min(get_fixed_partition_count(df.sparkSession), _STREAM_SHARDS)
            )
        elif self._frequent.count == 0:
            num_shards = lit(1)
        else:
            hashed_df = hashed_df.join(
                broadcast(self._frequent.rows), self._hash, "left"
            )
            num_shards = coalesce(self._shards, lit(1))
        return hashed_df.withColumn(self._shards, num_shards.cast("long"))

    def _spread(self) -> DataFrame:
        if self._kept is not None:
            return self._kept
        # Salting with the partition id also spreads identical rows and, unlike a random salt, is stable on retry.
        num_shards = col(self._shards)
        salt = pmod(xxhash64(spark_partition_id(), content_hash(self.rows)), num_shards)
        shard_id = when(num_shards > 1, salt).otherwise(num_shards - 1)
        salted_df = self._trimmed(
            self._with_shards(self.rows).withColumn(self._shard, shard_id)
        )
        if not self._keep_partitioned:
            return salted_df
        partitioned_df = salted_df.repartition(
            get_fixed_partition_count(salted_df.sparkSession), *self._shard_keys
        )
        self._kept = partitioned_df.sortWithinPartitions(*self._shard_keys).persist()
        return self._kept

    def join(self, lookup: SizedFrame, how: str = "inner") -> DataFrame:
        """Join to `lookup`; `how` is `inner`, `left`, `semi` or `anti`.

        Join keys must have the same types on both sides, because equal values of different types would hash to
        different shards. Types are validated even for broadcast joins, so mismatches don't surface only at scale.
        """
        validate_schema(lookup.rows, select_fields(self.rows.schema, *self.keys))
        if lookup.fits_broadcast:
            return self.rows.join(lookup.join_side, self.keys, how)
        shard_ids = explode(sequence(lit(0), col(self._shards) - 1))
        replicated_df = self._trimmed(
            self._with_shards(lookup.rows).withColumn(self._shard, shard_ids)
        )
        return (
            self._spread()
            .join(replicated_df.hint("merge"), self._shard_keys, how)
            .drop(self._hash, self._shard)
        )

    def gather(self, df: DataFrame, *sum_cols: str) -> DataFrame:
        """Repartition `df` by key so that later per-key steps need no shuffle.

        `df` must have at most one row per row of `self.rows`. For hot keys, rows that differ only in `sum_cols`
        are pre-aggregated in parallel.
        """
        if self._frequent.count:
            hashed_df = df.withColumn(self._hash, xxhash64(*self.keys))
            hot_keys_df = broadcast(self._frequent.rows)
            skewed_df, unskewed_df = (
                hashed_df.join(hot_keys_df, self._hash, how).drop(self._hash)
                for how in ("semi", "anti")
            )
            grouped = skewed_df.groupBy(
                *(name for name in df.columns if name not in sum_cols)
            )
            df = unskewed_df.unionByName(
                grouped.agg(*(F.sum(name).alias(name) for name in sum_cols))
            )
        return df.repartition(*self.keys)

    def release(self) -> None:
        """Unpersist the partitioned rows, if they were cached."""
        if self._kept is not None:
            self._kept.unpersist()
            self._kept = None


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame | SizedFrame,
    keys: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to `lookup` once; see `SkewAwareJoiner`. A lookup of unknown size is staged to measure it."""
    return SkewAwareJoiner(rows, keys, keys_from=keys_from).join(
        lookup if isinstance(lookup, SizedFrame) else stage(lookup), how
    )


@contextmanager
def joined_often(rows: SizedFrame, *keys: str) -> Iterator[SkewAwareJoiner]:
    """Yield a joiner for repeated joins. The staged rows are shuffled at most once; later joins move only the lookups."""
    joiner = SkewAwareJoiner(rows.rows, keys, keep_partitioned=True)
    try:
        yield joiner
    finally:
        joiner.release()
