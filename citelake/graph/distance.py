"""Co-authorship distance to the most cited authors, using multi-source breadth-first search."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from citelake.graph.network import CoauthorNetwork
from citelake.scaling.joins import joined_often
from citelake.sources.scratch import SizedFrame, StagedFrame, stage, union_all

DEFAULT_NUM_LEADERS = 20

# Completed frontiers are merged after this many steps to keep the query plan small in a deep search.
_MAX_UNMERGED_FRONTIERS = 32


def _breadth_first_search(network: CoauthorNetwork, sources: StagedFrame) -> SizedFrame:
    """Return each reachable `member` with its `hops` from `sources` and the lowest `leader` at that distance."""
    frontiers = [sources.select("member", "leader", lit(0).alias("hops"))]
    min_leader = F.min("leader").alias("leader")
    with joined_often(network.members, "member") as by_member, joined_often(
        network.members, "team"
    ) as by_team:
        for hops in count(1):
            teams = network.per_team(
                by_member.join(frontiers[-1]).groupBy("team").agg(min_leader)
            )
            if not teams.fits_broadcast:
                # Early and late frontiers touch few teams, so stage the result to get its actual size.
                teams = stage(teams.rows)
            reached = by_team.join(teams).groupBy("member").agg(min_leader)
            # The graph is undirected, so any neighbour already visited is in one of the last two frontiers.
            frontier = stage(
                reached.join(
                    union_all(frontiers[-2:]).join_side, "member", "anti"
                ).withColumn("hops", lit(hops))
            )
            if frontier.count == 0:
                break
            frontiers.append(frontier)
            if len(frontiers) > _MAX_UNMERGED_FRONTIERS:
                frontiers[:-2] = [
                    stage(union_all(frontiers[:-2]).rows.hint("rebalance"))
                ]
    return union_all(frontiers)


def compute_hops_to_leaders(
    flat: DataFrame, num_leaders: int = DEFAULT_NUM_LEADERS
) -> DataFrame:
    """Compute each author's `hops` to the `nearest_leader` among the `num_leaders` most cited authors.

    Ties go to the lowest id. Both columns are null for authors with no co-authorship path to a leader.
    """
    network = CoauthorNetwork.of(flat)
    most_cited = network.authors.rows.orderBy(desc("citations"), "author_id").limit(
        num_leaders
    )
    sources = stage(most_cited.withColumn("leader", col("member")))
    leader_ids = sources.select("leader", col("author_id").alias("nearest_leader"))
    reached = _breadth_first_search(network, sources).rows.join(
        leader_ids.join_side, "leader"
    )
    return network.authors.rows.join(reached, "member", "left").select(
        "author_id", "hops", "nearest_leader"
    )
