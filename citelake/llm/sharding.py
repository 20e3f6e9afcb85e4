"""Deterministic shuffling into shards, using a Feistel permutation of global row numbers in built-in expressions.

Row `i` of `n` maps to position `p(i)`, which is slot `p div shards` of shard `p mod shards`. Shard sizes therefore
differ by at most one row regardless of the data, and slots are contiguous. The permutation depends only on `n` and
the seed and is invertible, so a trainer can compute which row is in any slot without reading data.

Rows are numbered either by a key, which requires a shuffle but is independent of the storage layout, or by their
position in a stored table, which requires no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    from_json,
    get,
    lit,
    md5,
    row_number,
    shiftleft,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
    when,
    xxhash64,
)

from citelake.functions.columns import (
    top_level_column,
    content_hash,
    unique_column_name,
)
from citelake.llm.columns import repeat_until
from citelake.scaling.joins import join_lookup
from citelake.scaling.ranking import rank_within_key
from citelake.session import get_fixed_partition_count
from citelake.sources.scratch import stage

_FEISTEL_ROUNDS = 6

# Ranges are hash-partitioned, so using many ranges per partition keeps the partitions balanced.
_RANGES_PER_PARTITION = 16
_MAX_RANGES = 1 << 17

# Range boundaries only affect which task numbers a row, so a small sample per range is enough to estimate them.
_SAMPLES_PER_RANGE = 8


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random bijection of `0 .. size - 1`.

    A Feistel network permutes all integers of a given even bit width. Out-of-range results are fed back in until
    one is below `size` (cycle walking: Black and Rogaway, 2002), which takes fewer than four passes on average.
    """

    size: int
    seed: int = 0

    @property
    def _half_bits(self) -> int:
        return max(1, ((self.size - 1).bit_length() + 1) // 2)

    def _network(self, number: Column, backwards: bool) -> Column:
        bits = self._half_bits
        mask = (1 << self._half_bits) - 1

        def apply_round(value: Column, round_key: Column) -> Column:
            high = shiftright(value, bits)
            low = value.bitwiseAND(mask)
            source, target = (high, low) if backwards else (low, high)
            target = target.bitwiseXOR(
                xxhash64(lit(self.seed).cast("long"), round_key, source).bitwiseAND(
                    mask
                )
            )
            high, low = (target, source) if backwards else (source, target)
            return shiftleft(high, bits).bitwiseOR(low)

        return aggregate(
            lit(sorted(range(_FEISTEL_ROUNDS), reverse=backwards)), number, apply_round
        )

    def _walk(self, number: Column, step: Callable[[Column], Column]) -> Column:
        # Cycle walking visits each out-of-range value at most once, which bounds the number of steps.
        max_steps = (1 << 2 * self._half_bits) - self.size
        return repeat_until(
            step(number.cast("long")), lambda value: value < self.size, step, max_steps
        )

    def apply(self, index: Column) -> Column:
        """Return the permuted position of `index`."""
        return self._walk(index, lambda value: self._network(value, backwards=False))

    def invert(self, position: Column) -> Column:
        """Return the original index that maps to `position`."""
        return self._walk(position, lambda value: self._network(value, backwards=True))


def long_array(values: Sequence[int | None]) -> Column:
    """Return an array literal that is cheap to build even with thousands of elements."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")


@dataclass(frozen=True)
class KeyRanges:
    """Contiguous ranges of an integer column with roughly equal row counts. Nulls fall in the first range.

    A row's range depends only on its key, so unlike with `repartitionByRange` the assignment is stable across
    jobs and retries.
    """

    key: str
    splits: tuple[int, ...]

    @classmethod
    def of(cls, df: DataFrame, key: str) -> KeyRanges:
        """Estimate range boundaries from a bounded-size sample of the `key` column.

        A quantile sketch at this precision would retain every key in every task and merge them in a single task.
        """
        sample_size = _SAMPLES_PER_RANGE * min(
            _RANGES_PER_PARTITION * get_fixed_partition_count(df.sparkSession),
            _MAX_RANGES,
        )
        keys = df.select(top_level_column(key).cast("long").alias("key"))
        sample = keys.sample(sample_size / max(keys.count(), sample_size), seed=0)
        (sorted_keys,) = sample.agg(sort_array(collect_list("key"))).first()
        return cls(
            key,
            tuple(dict.fromkeys(sorted_keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE])),
        )

    def __len__(self) -> int:
        return len(self.splits) + 1

    @property
    def number(self) -> Column:
        """The zero-based range index of a row, found by binary search."""
        splits = long_array(self.splits)
        strides = [1 << bit for bit in reversed(range(len(self).bit_length()))]

        def advance(index: Column, stride: Column) -> Column:
            return when(
                get(splits, index + stride - 1) <= top_level_column(self.key),
                index + stride,
            ).otherwise(index)

        return aggregate(lit(strides), lit(0), advance)


def _with_skewed_row_numbers(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Number rows when a hot key is too large for one task. Splits even identical rows, but stages all rows again."""
    sort_keys = {
        "key": top_level_column(key),
        "content": content_hash(df),
        "origin": spark_partition_id(),
    }
    wrapped = df.select(
        struct("*").alias("row"),
        *(expr.alias(name) for name, expr in sort_keys.items()),
    )
    return rank_within_key(wrapped, [], list(sort_keys)).select(
        "row.*", (col("place") - 1).alias(output_col)
    )


def with_row_numbers(df: DataFrame, key: str, output_col: str) -> tuple[DataFrame, int]:
    """Add zero-based row numbers ordered by the integer `key`, and return the result with its row count.

    Range sizes are computed from the key column alone, then each range is numbered from its offset in one shuffle.
    """
    ranges = KeyRanges.of(df, key)
    range_counts = dict(df.groupBy(ranges.number.alias("range")).count().collect())
    sizes = [range_counts.get(range_id, 0) for range_id in range(len(ranges))]
    if max(sizes) > _RANGES_PER_PARTITION + sum(sizes) / get_fixed_partition_count(
        df.sparkSession
    ):
        return _with_skewed_row_numbers(df, key, output_col), sum(sizes)
    local_rank = row_number().over(
        Window.partitionBy(output_col).orderBy(top_level_column(key), content_hash(df))
    )
    offset = get(long_array(list(accumulate(sizes, initial=0))), col(output_col))
    return df.withColumn(output_col, ranges.number).withColumn(
        output_col, offset + local_rank - 1
    ), sum(sizes)


def _assign_shard_slots(
    df: DataFrame, position_col: str, row_count: int, num_shards: int, seed: int
) -> DataFrame:
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    position = col(position_col)
    permuted = df.withColumns(
        {
            "row_number": position,
            position_col: Permutation(row_count, seed).apply(position),
        }
    )
    shard_cols = {
        "shard": (position % num_shards).cast("int"),
        "slot": call_function("div", position, lit(num_shards)),
    }
    return permuted.withColumns(shard_cols).drop(position_col)


def assign_shards(
    df: DataFrame, num_shards: int, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Add `row_number`, `shard` and `slot` to every row, replacing any existing columns with those names.

    Rows are ordered by the integer `key`, nulls first, with a content hash as the tiebreaker, so the result is
    independent of the input's storage layout and partitioning. Duplicate rows each get their own slot. Empty input
    produces empty output.
    """
    position_col = unique_column_name("_position", df)
    numbered, row_count = with_row_numbers(df, key, position_col)
    return _assign_shard_slots(numbered, position_col, row_count, num_shards, seed)


def assign_stored_shards(
    spark: SparkSession, path: str, num_shards: int, seed: int = 0
) -> DataFrame:
    """Like `assign_shards`, but number the rows of the Parquet table at `path` by file path and row index.

    This needs no key and shuffles no rows, so `write_shards` performs the only shuffle. The result depends on the
    file layout, but not on Spark's input splits.
    """
    df = spark.read.parquet(path)
    metadata = df.metadataColumn("_metadata")
    file_col = unique_column_name("_file", df)
    position_col = unique_column_name("_position", df)
    file_counts = df.groupBy(metadata["file_path"].alias("path")).count()
    # This unpartitioned window sees one row per file, no more than Spark already holds to plan the scan.
    offset = F.sum("count").over(Window.orderBy("path")) - col("count")
    file_offsets = file_counts.select(
        unhex(md5("path")).alias(file_col), offset.alias(position_col), "count"
    )
    files = stage(file_offsets, total=F.sum("count"))

    index_col = unique_column_name("_index", df)
    indexed = df.withColumns(
        {file_col: unhex(md5(metadata["file_path"])), index_col: metadata["row_index"]}
    )
    numbered = join_lookup(
        indexed, files.select(file_col, position_col), [file_col]
    ).withColumn(position_col, col(position_col) + col(index_col))
    return _assign_shard_slots(
        numbered.drop(file_col, index_col),
        position_col,
        files.metrics["total"] or 0,
        num_shards,
        seed,
    )


def row_number_at(
    shard: Column, slot: Column, row_count: int, num_shards: int, seed: int = 0
) -> Column:
    """Return the row number that `assign_shards` maps to `shard` and `slot` in a table of `row_count` rows."""
    return Permutation(row_count, seed).invert(slot.cast("long") * num_shards + shard)


def write_shards(df: DataFrame, path: str, slots_per_file: int = 100_000) -> None:
    """Write sharded rows to the new directory `path` as Parquet, under `shard=S/shard_part=P/` and sorted by slot.

    Slot `s` is row `s mod slots_per_file` of part `s div slots_per_file`. Tasks write parts, not whole shards.
    """
    parts = df.withColumn(
        "shard_part", call_function("div", col("slot"), lit(slots_per_file))
    )
    ordered = parts.repartition("shard", "shard_part").sortWithinPartitions(
        "shard", "shard_part", "slot"
    )
    ordered.write.partitionBy("shard", "shard_part").parquet(path)
