"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and sharded BK-trees.

1. Read each text once and hash it to 64 bits. Exact duplicates collapse to one fingerprint before the first shuffle.
2. Split the bits into `radius + 2` blocks. Fingerprints within the Hamming radius match on at least two blocks, so
   bucketing by each pair of blocks misses no matches. Singleton buckets are dropped.
3. Split oversized buckets on additional bits, divide each bucket into a few shards, and build a BK-tree per shard.
4. Stage the trees and measure their size. Broadcast them to their bucket's queries if they fit the session's
   broadcast threshold; otherwise join by shard.
5. Compute connected components from the matching pairs.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    from_json,
    isnull,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from citelake.functions.columns import content_hash, unique_column_name
from citelake.graph.components import label_components_from_edges
from citelake.llm.bktree import BKForest
from citelake.llm.blocks import (
    SPACE,
    Block,
    lengths_to_offsets,
    list_array,
    per_text,
    concat_ranges,
    sum_segments,
)
from citelake.llm.columns import make_struct
from citelake.scaling.grouping import first_per_key
from citelake.scaling.joins import join_lookup
from citelake.session import get_fixed_partition_count
from citelake.sources.scratch import StagedFrame, stage

BITS = 64
HASH_SEED = 42

# Lowercase A-Z and map ASCII whitespace (tab through carriage return) to spaces.
_NORMALIZATION_TABLE = bytes(
    SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
).lower()
_SHINGLE_BATCH_SIZE = 1 << 15

# Every query searches the trees in its bucket, so buckets with more shards than this are split on additional bits.
_MAX_SHARDS = 8


@dataclass(frozen=True)
class SimHashSettings:
    """Words per shingle (`shingle_words`), maximum Hamming distance (`radius`) and target tree size (`tree_size`)."""

    shingle_words: int = 3
    radius: int = 2
    tree_size: int = 4096

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.tree_size < 1
            or not 0 <= self.radius <= BITS - 2
        ):
            raise ValueError(f"settings out of range: {self}")


def _compute_fingerprints(block: Block, shingle_words: int) -> np.ndarray:
    normalized = block.translated(_NORMALIZATION_TABLE).single_spaced()
    words = normalized.runs(normalized.units != SPACE)
    text = normalized.units.tobytes()
    widths = np.minimum(words.per_text, shingle_words)
    counts = np.where(widths > 0, words.per_text - widths + 1, 0)
    first_words = concat_ranges(words.bounds[:-1], counts)
    offsets = lengths_to_offsets(counts)
    starts = words.starts[first_words]
    ends = words.ends[first_words + np.repeat(widths, counts) - 1]
    bit_counts = np.zeros((len(block), BITS), np.int64)
    for batch_start in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        shingles = [
            text[start:end]
            for start, end in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
            np.uint64,
            len(shingles),
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS)
        bit_counts += sum_segments(
            bits, np.clip(offsets - batch_start, 0, len(bits)), np.uint16
        )
    return np.packbits(2 * bit_counts > counts[:, None]).view(np.int64)


def fingerprint(
    text: Column | str, shingle_words: int = SimHashSettings.shingle_words
) -> Column:
    """Return a text's SimHash as a long. A bit is set if it is set in more than half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle counts. A text shorter
    than a shingle is treated as one shingle, and a null or blank text has fingerprint 0.
    """
    return per_text(
        lambda block: pa.array(_compute_fingerprints(block, shingle_words)),
        "long",
        text,
    )


def _split_bit_blocks(mask: int, num_blocks: int) -> list[int]:
    """Distribute the bits not set in `mask` round-robin across `num_blocks` blocks. Masks are signed longs."""
    free_bits = [
        bit
        for bit in (*(1 << shift for shift in range(BITS - 1)), -(1 << BITS - 1))
        if not mask & bit
    ]
    return [sum(free_bits[block::num_blocks]) for block in range(num_blocks)]


def _shards(fingerprints: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Collect fingerprints into `values` per `bucket` and `shard`, skipping singleton buckets.

    A bucket holds the fingerprints that are equal under a mask. Oversized buckets are split by reapplying the
    pigeonhole principle: fingerprints within the radius also match on one of `radius + 1` blocks of the other bits.
    """
    value = col("fingerprint")
    mask = col("mask")
    num_shards = col("shards")
    child_masks = {
        0: [
            left | right
            for left, right in combinations(
                _split_bit_blocks(0, settings.radius + 2), 2
            )
        ]
    }
    pending = fingerprints.select(value, lit(0).alias("mask"))
    sharded_dfs = []
    while child_masks:
        next_masks = from_json(
            lit(json.dumps(child_masks)), "map<string, array<bigint>>"
        )[mask.cast("string")]
        entries = pending.select(value, explode(next_masks).alias("mask"))
        entries = entries.withColumn("bucket", xxhash64(mask, value.bitwiseAND(mask)))
        blocks_by_mask = {
            child: _split_bit_blocks(child, settings.radius + 1)
            for masks in child_masks.values()
            for child in masks
        }
        needs_split = (num_shards > _MAX_SHARDS) & lit(
            all(map(all, blocks_by_mask.values()))
        )

        bucket_counts = entries.groupBy("bucket").count().filter(col("count") > 1)
        shard_counts = bucket_counts.select(
            "bucket", ceil(col("count") / settings.tree_size).alias("shards")
        )
        buckets = stage(shard_counts, crowded=count_if(needs_split))
        bucketed = join_lookup(entries, buckets, ["bucket"])
        sharded_dfs.append(
            bucketed.filter(~needs_split).withColumn(
                "shard", pmod(xxhash64(value), num_shards)
            )
        )
        child_masks = {}
        if buckets.metrics["crowded"]:
            pending = stage(bucketed.filter(needs_split)).rows
            child_masks = {
                parent: [parent | block for block in blocks]
                for parent, blocks in blocks_by_mask.items()
            }
    values = sort_array(collect_set(value)).alias("values")
    return (
        reduce(DataFrame.unionByName, sharded_dfs)
        .groupBy("bucket", "shard")
        .agg(values)
    )


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy()


def _build_trees(shards: DataFrame) -> StagedFrame:
    """Build and stage one BK-tree per shard, encoded as the `parents` and `distances` of its values."""

    def build_partition_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, sizes = _flatten_lists(batch["values"])
            offsets = lengths_to_offsets(sizes)
            roots = np.repeat(offsets[:-1], sizes)
            forest = BKForest.grow(values, roots)
            with_parents = batch.append_column(
                "parents",
                list_array((forest.parents - roots).astype(np.int32), offsets),
            )
            yield with_parents.append_column(
                "distances", list_array(forest.distances.astype(np.int8), offsets)
            )

    schema = "bucket long, shard long, values array<long>, parents array<int>, distances array<tinyint>"
    return stage(
        shards.mapInArrow(build_partition_trees, schema), last_shard=F.max("shard")
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return all pairs of distinct `fingerprint` values within the Hamming radius, as columns `one` and `other`.

    A pair appears once per shared bucket. Each value has a bounded number of neighbours within the radius
    (2,080 at radius 2), so the number of pairs grows linearly with the number of fingerprints.
    """
    radius = settings.radius

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (values, sizes), (queries, query_counts) = _flatten_lists(
                batch["values"]
            ), _flatten_lists(batch["queries"])
            roots = lengths_to_offsets(sizes)[:-1]
            forest = BKForest(
                values,
                _flatten_lists(batch["parents"])[0] + np.repeat(roots, sizes),
                _flatten_lists(batch["distances"])[0],
            )
            is_cross_shard = np.repeat(
                batch["home"].to_numpy() != batch["shard"].to_numpy(), query_counts
            )
            for query, node in forest.search(
                queries, np.repeat(roots, query_counts), radius
            ):
                is_new_pair = is_cross_shard[query] | (queries[query] < values[node])
                yield pa.record_batch(
                    {
                        "one": queries[query[is_new_pair]],
                        "other": values[node[is_new_pair]],
                    }
                )

    trees = _build_trees(_shards(fingerprints, settings))
    target_shard = explode(sequence(lit(0).cast("long"), col("shard"))).alias("shard")
    query_cols = col("shard").alias("home"), col("values").alias("queries")
    probes = trees.rows.select("bucket", *query_cols, target_shard)
    if trees.metrics["last_shard"]:
        probes = probes.repartition(
            get_fixed_partition_count(probes.sparkSession), "bucket", "shard"
        )
    return probes.join(trees.join_side, ["bucket", "shard"]).mapInArrow(
        search_trees, "one long, other long"
    )


def _find_group_representatives(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Map each `fingerprint` in a multi-row group to the group's minimum `identity`, as column `first`."""
    aggregates = F.min("identity").alias("first"), count("*").alias("rows")
    distinct_fingerprints = stage(
        fingerprints.groupBy("fingerprint").agg(*aggregates)
    ).rows
    labels = label_components_from_edges(
        find_near_duplicate_pairs(distinct_fingerprints, settings), "one", "other"
    ).renamed(member="fingerprint")
    labelled = distinct_fingerprints.join(labels.join_side, "fingerprint", "left")
    duplicates = labelled.filter(col("label").isNotNull() | (col("rows") > 1))
    members = duplicates.select(
        "fingerprint", "first", coalesce("label", "fingerprint").alias("label")
    )
    representatives = members.groupBy("label").agg(F.min("first").alias("first"))
    return join_lookup(members.drop("first"), representatives, ["label"]).drop("label")


def assign_near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the lowest id in its connected component.

    Null and blank texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved.
    `component_id` is null only if all ids in the group are. Other columns are ignored; empty input gives empty output.
    """
    simhash = fingerprint("text", settings.shingle_words).alias("fingerprint")
    fingerprints = stage(docs.select(col("doc_id").alias("identity"), simhash)).rows
    grouped = join_lookup(
        fingerprints,
        _find_group_representatives(fingerprints, settings),
        ["fingerprint"],
        "left",
    )
    component = coalesce("first", "identity").alias("component_id")
    return grouped.select(col("identity").alias("doc_id"), "fingerprint", component)


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the row with the lowest `doc_id` in each near-duplicate group, preserving all columns.

    Null ids sort last and ties are broken by content hash, so only one copy of an exact duplicate is kept.
    Null and blank texts form one group. Empty input produces empty output.
    """
    identity = make_struct(
        missing=isnull("doc_id"), doc_id=col("doc_id"), text=xxhash64("text")
    )
    simhash = fingerprint("text", settings.shingle_words).alias("fingerprint")
    fingerprints = stage(docs.select(identity.alias("identity"), simhash)).rows
    grouped = join_lookup(
        fingerprints,
        _find_group_representatives(fingerprints, settings),
        ["fingerprint"],
    )
    identity_counts = grouped.groupBy(
        "identity", (col("identity") == col("first")).alias("is_first")
    ).count()
    duplicates = stage(
        identity_counts.filter(~col("is_first") | (col("count") > 1)),
        repeated=count_if("is_first"),
    )

    join_key = unique_column_name("_identity", docs)
    keyed = docs.withColumn(join_key, identity)
    unique_docs = join_lookup(
        keyed, duplicates.select(col("identity").alias(join_key)), [join_key], "anti"
    ).drop(join_key)
    if not duplicates.metrics["repeated"]:
        return unique_docs
    tied_identities = duplicates.reduced_to(
        duplicates.rows.filter("is_first").select("identity")
    )
    wrapped = docs.select(
        identity.alias("identity"),
        content_hash(docs).alias("content"),
        struct("*").alias("row"),
    )
    tied_rows = join_lookup(wrapped, tied_identities, ["identity"], "semi")
    return unique_docs.union(
        first_per_key(tied_rows, ["identity"], ["content"], ["row"]).select("row.*")
    )
