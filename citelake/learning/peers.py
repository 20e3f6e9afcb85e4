"""Approximate nearest-neighbour search for institutions, by cosine similarity of their work counts per topic.

The index is a weighted MinHash forest. In each tree, every institution samples a few topics using the same
hash function, favouring topics with more weight in its profile. Sorting by the resulting signature puts
similar profiles close together. The sorted list is split into fixed-size blocks, and a task finds the
nearest peers within each block. The cost is linear, even if all institutions share one topic.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    desc,
    explode,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from citelake.analytics.institutions import count_works_per_subject
from citelake.scaling.ranking import rank_within_key, top_per_key
from citelake.session import get_fixed_partition_count
from citelake.sources.scratch import stage

DEFAULT_NUM_PEERS = 5
DEFAULT_NUM_TREES = 12
BLOCK_SIZE = 512

_NUM_SAMPLED_TOPICS = 3


def _sample_weighted_topics() -> Column:
    """Sample topic hashes by keeping the smallest exponential keys, with each topic's squared work count as the rate."""

    def make_sort_key(topic: Column, work_count: Column) -> Column:
        topic_hash = xxhash64("tree", topic)
        uniform = (shiftrightunsigned(topic_hash, 11) + 1) / float(1 << 53)
        return struct(
            (-log(uniform) / work_count**2).alias("time"), topic_hash.alias("topic")
        )

    return F.slice(
        sort_array(zip_with("topics", "works", make_sort_key)), 1, _NUM_SAMPLED_TOPICS
    )["topic"]


def _make_block_search(num_peers: int) -> Callable[[pa.Table], pa.Table]:
    def search_block(block: pa.Table) -> pa.Table:
        topics, col_indices = np.unique(
            pc.list_flatten(block["topics"]).to_numpy(), return_inverse=True
        )
        row_indices = pc.list_parent_indices(block["topics"]).to_numpy()
        profiles = np.zeros((block.num_rows, len(topics)))
        profiles[row_indices, col_indices] = pc.list_flatten(block["works"]).to_numpy()
        # The dot products are exact integers, so a pair gets an identical similarity in every block.
        dot_products = profiles @ profiles.T
        similarities = dot_products / np.sqrt(
            np.outer(dot_products.diagonal(), dot_products.diagonal())
        )
        np.fill_diagonal(similarities, 0)
        top_k = min(num_peers, block.num_rows)
        peer_indices = np.argpartition(-similarities, top_k - 1)[:, :top_k].ravel()
        query_indices = np.repeat(np.arange(block.num_rows), top_k)
        pairs = {
            "institution": block["institution"].take(query_indices),
            "peer": block["institution"].take(peer_indices),
        }
        return pa.table(
            pairs | {"similarity": similarities[query_indices, peer_indices]}
        )

    return search_block


def find_similar_institutions(
    flat_df: DataFrame,
    num_peers: int = DEFAULT_NUM_PEERS,
    num_trees: int = DEFAULT_NUM_TREES,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return up to `num_peers` peers per institution, with their rank (`place`) and exact, positive `similarity`.

    The search can miss a closer peer; increase `num_trees` or `block_size` to improve recall.
    """
    entries = collect_list(
        struct(xxhash64("topic").alias("topics"), col("total_works").alias("works"))
    )
    topic_counts = (
        count_works_per_subject(flat_df, "topic")
        .groupBy("institution")
        .agg(entries.alias("entries"))
    )
    profiles = stage(
        topic_counts.select("institution", "entries.topics", "entries.works")
    )

    forest = profiles.rows.withColumn("tree", explode(sequence(lit(1), lit(num_trees))))
    signatures = forest.select(
        "institution", "tree", _sample_weighted_topics().alias("drawn")
    )
    ranked = rank_within_key(signatures, ["tree"], ["drawn", "institution"])
    blocks = ranked.select(
        "institution", "tree", ceil(col("place") / block_size).alias("block")
    )
    candidates = (
        blocks.join(profiles.join_side, "institution")
        .repartition(get_fixed_partition_count(flat_df.sparkSession), "tree", "block")
        .groupBy("tree", "block")
        .applyInArrow(
            _make_block_search(num_peers),
            "institution string, peer string, similarity double",
        )
    )
    top_peers = top_per_key(
        candidates.filter("similarity > 0").distinct(),
        ["institution"],
        [desc("similarity"), "peer"],
        num_peers,
    )
    return top_peers.select("institution", "place", "peer", "similarity")
