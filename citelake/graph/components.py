"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each step, every task finds the local components of its partition of the edges, and each node merges into
the lowest-hash node that any task connected it to. The graph shrinks by at least a constant factor regardless
of its shape, so even a long chain takes a logarithmic number of steps, each smaller than the last.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, min_by, xxhash64

from citelake.graph.network import CoauthorNetwork
from citelake.scaling.joins import join_lookup
from citelake.sources.scratch import (
    SizedFrame,
    StagedFrame,
    StagedTable,
    with_size_bound,
    stage,
    stage_table,
)

log = logging.getLogger(__name__)

# Maximum number of Arrow batches of edges that a task holds in memory at once.
_MAX_BATCHES_PER_PASS = 200


def _stage_edges(df: DataFrame, src_col: str, dst_col: str) -> StagedTable:
    endpoints = least(src_col, dst_col).alias("low"), greatest(src_col, dst_col).alias(
        "high"
    )
    return stage_table(df.select(*endpoints).filter("low < high").distinct())


def _find_merges(edges: StagedFrame, step: int) -> StagedFrame:
    """Map each `member` in `edges` to the `label` of the node it merges into."""

    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _MAX_BATCHES_PER_PASS)):
            low, high, low_hash, high_hash = (
                column.to_numpy() for column in pa.Table.from_batches(chunk)
            )
            hashes, first_indices, endpoints = np.unique(
                np.append(low_hash, high_hash), return_index=True, return_inverse=True
            )
            members = np.append(low, high)[first_indices]
            roots = np.arange(len(hashes))
            endpoints = endpoints.reshape(2, -1)
            while endpoints.size:
                np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
                while (roots != roots[roots]).any():
                    roots = roots[roots]
                endpoints = roots[endpoints]
                endpoints = endpoints[:, endpoints[0] != endpoints[1]]
            yield pa.record_batch(
                {"member": members, "label": members[roots], "luck": hashes[roots]}
            )

    hashed_edges = edges.rows.select(
        "low", "high", *(xxhash64(endpoint, lit(step)) for endpoint in ("low", "high"))
    )
    local_labels = hashed_edges.mapInArrow(
        find_local_components, "member long, label long, luck long"
    )
    return stage(
        local_labels.groupBy("member").agg(min_by("label", "luck").alias("label"))
    )


def _contract_edges(edges: StagedFrame, merges: StagedFrame) -> StagedTable:
    df = edges.rows
    for endpoint in ("low", "high"):
        df = join_lookup(
            df, merges.renamed(member=endpoint, label=f"new_{endpoint}"), [endpoint]
        )
    return _stage_edges(df, "new_low", "new_high")


def _compose_merges(merges: StagedFrame, later_merges: StagedFrame) -> StagedFrame:
    joined = join_lookup(
        merges.rows,
        later_merges.renamed(label="final", member="label"),
        ["label"],
        "left",
    )
    return stage(joined.select("member", coalesce("final", "label").alias("label")))


def label_components_from_edges(
    pairs: DataFrame, src_col: str, dst_col: str
) -> StagedFrame:
    """Assign a connected-component `label` to each `member` that has an edge to another member.

    `src_col` and `dst_col` name the edge endpoint columns, of type long. Each label is a member of its component.
    """
    edges = _stage_edges(pairs, src_col, dst_col)
    merge_steps = [_find_merges(edges, 0)]
    while (contracted := _contract_edges(edges, merge_steps[-1])).count:
        log.debug(
            "step %d: %d of %d links are left",
            len(merge_steps),
            contracted.count,
            edges.count,
        )
        edges.discard()
        edges = contracted
        merge_steps.append(_find_merges(edges, len(merge_steps)))
    labels = merge_steps.pop()
    while merge_steps:
        labels = _compose_merges(merge_steps.pop(), labels)
    return labels


def label_components_from_teams(
    memberships: DataFrame, representatives: SizedFrame
) -> StagedFrame:
    """Assign a connected-component `label` to each `member` that shares a `team` with another member.

    `representatives` holds an arbitrary member of each team as its `head`. Edges to that member connect the team.
    """
    return label_components_from_edges(
        join_lookup(memberships, representatives, ["team"]), "member", "head"
    )


def find_connected_components(flat: DataFrame) -> DataFrame:
    """Return each author's `component` (its lowest author id) and its size. Isolated authors are singletons."""
    network = CoauthorNetwork.of(flat)
    memberships = network.members.rows
    labels = label_components_from_teams(
        memberships,
        network.per_team(
            memberships.groupBy("team").agg(F.min("member").alias("head"))
        ),
    )
    all_authors = network.authors.rows.join(labels.join_side, "member", "left")
    labelled = all_authors.select("member", coalesce("label", "member").alias("label"))
    return network.named_groups(
        with_size_bound(labelled, network.authors.count), "component"
    )
