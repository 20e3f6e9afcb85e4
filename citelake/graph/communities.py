"""Community detection with the Louvain method (Blondel et al., 2008), adapted to team memberships.

Each author starts in the community of their largest team. In each sweep, every team gives each of its members
a candidate: the team's highest-scoring community other than the member's own. A member moves to a candidate
if that increases modularity. Once the sweeps converge, each community is collapsed into one node with weighted
team memberships, and the sweeps continue on the coarsened graph. A final pass refines individual authors.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
    xxhash64,
)

from citelake.graph.network import CoauthorNetwork
from citelake.scaling.joins import SkewAwareJoiner, join_lookup, joined_often
from citelake.scaling.ranking import top_per_key
from citelake.session import get_rows_per_shard
from citelake.sources.scratch import StagedFrame, with_size_bound, stage, stage_table

log = logging.getLogger(__name__)

# Run another sweep or level only if the modularity gain exceeds both the relative and the absolute threshold.
MIN_IMPROVEMENT_RATIO = 0.025
MIN_MODULARITY_GAIN = 0.0005

# Below this modularity communities may still be forming, so one sweep without a gain doesn't end a level.
HIGH_MODULARITY_THRESHOLD = 0.6

# Members move simultaneously, so too many may join one community. Such a sweep is rolled back, and the size
# penalty for joining a community is multiplied by this factor. Each accepted sweep halves the multiplier.
_DAMPING_STEP = 4


@dataclass(frozen=True)
class _CommunityAssignment:
    """An assignment of members to communities.

    `seats` holds each member's weight in each team. `members` holds each member's degree, community and community
    `volume` (total degree). `factions` holds the total weight (`votes`) per team and community, scored by `pull`.
    """

    seats: SkewAwareJoiner
    members: StagedFrame
    factions: StagedFrame
    pull: Column
    modularity: float

    def improves_on(self, earlier: _CommunityAssignment) -> bool:
        return self.modularity - earlier.modularity > max(
            MIN_IMPROVEMENT_RATIO * self.modularity, MIN_MODULARITY_GAIN
        )


def _join_communities(seats: SkewAwareJoiner, members: StagedFrame) -> DataFrame:
    """Join each membership to the member's community and that community's volume."""
    return seats.join(with_size_bound(members.rows.drop("degree"), members.count))


def _community_votes_struct() -> Column:
    return struct("community", "volume", "votes")


def _find_candidates_single_shuffle(memberships: DataFrame, score: Column) -> DataFrame:
    """Return each membership with its own community's `votes` and its candidate (`leaving`), using one shuffle."""
    team_window = Window.partitionBy("team")
    ranked = struct((-score).alias("rank"), _community_votes_struct().alias("faction"))
    is_outside_top = col("community") != col("strongest.community")
    return (
        memberships.repartition("team")
        .withColumn(
            "votes", F.sum("seats").over(Window.partitionBy("team", "community"))
        )
        .withColumn("strongest", F.min(ranked).over(team_window)["faction"])
        .withColumn(
            "second", F.min(when(is_outside_top, ranked)).over(team_window)["faction"]
        )
        .select(
            "member",
            "seats",
            "votes",
            coalesce(when(is_outside_top, col("strongest")), "second").alias("leaving"),
        )
    )


def _find_candidates_for_large_teams(
    memberships: DataFrame, team_communities: DataFrame, count: int
) -> DataFrame:
    """Find candidates for teams too large for one task, using their `count` team-community aggregates."""
    top_two = (
        top_per_key(team_communities, ["team"], [desc("pull"), "community"], 2)
        .groupBy("team")
        .agg(
            min_by(_community_votes_struct(), "place").alias("strongest"),
            max_by(_community_votes_struct(), "place").alias("second"),
        )
    )
    current = col("community")
    candidate = coalesce(
        *(
            when(col(name)["community"] != current, col(name))
            for name in ("strongest", "second")
        )
    )
    # Join on the aggregates first, as each has a single candidate, so the larger membership table shuffles only once.
    candidates = join_lookup(
        team_communities, with_size_bound(top_two, count), ["team"]
    )
    candidates = with_size_bound(
        candidates.select("team", "community", "votes", candidate.alias("leaving")),
        count,
    )
    return join_lookup(memberships, candidates, ["team", "community"]).select(
        "member", "seats", "votes", "leaving"
    )


def _is_oversized_team(rows: DataFrame) -> Column:
    return col("size") > get_rows_per_shard(rows.sparkSession)


def _candidate_struct(community: Column, volume: Column, weight: Column) -> Column:
    return struct(
        community.alias("community"), volume.alias("volume"), weight.alias("weight")
    )


def _options(assignment: _CommunityAssignment) -> DataFrame:
    """Compute each member's edge `weight` to the rest of their current community (`home`) and to each candidate.

    Each membership is shuffled by team and back by member as one narrow row. A member's candidates stay in one task.
    """
    memberships = _join_communities(assignment.seats, assignment.members)
    team_communities = assignment.factions
    is_oversized = _is_oversized_team(memberships)
    candidates = _find_candidates_single_shuffle(
        memberships.filter(~is_oversized), assignment.pull
    )
    if count := team_communities.metrics["in_huge_teams"]:
        candidates = candidates.unionByName(
            _find_candidates_for_large_teams(
                memberships.filter(is_oversized),
                team_communities.rows.filter(is_oversized),
                count,
            )
        )

    membership_weight = col("seats")
    edge_weights = candidates.select(
        "member",
        (membership_weight * (col("votes") - membership_weight)).alias("for_home"),
        (membership_weight * col("leaving.votes")).alias("for_rival"),
        col("leaving.community").alias("rival"),
        col("leaving.volume").alias("rival_volume"),
    )
    stay_option = _candidate_struct(
        col("community"), col("volume") - col("degree"), col("for_home")
    )
    move_option = _candidate_struct(col("rival"), col("rival_volume"), col("for_rival"))
    return (
        assignment.seats.gather(edge_weights, "for_home", "for_rival")
        .join(assignment.members.join_side, "member")
        .select(
            "member",
            "degree",
            struct("volume", "community").alias("home"),
            inline(array(stay_option, move_option)),
        )
        .filter("community IS NOT NULL")
        .groupBy("member", "degree", "home", "community", "volume")
        .agg(F.sum("weight").alias("weight"))
    )


@contextmanager
def _coarsen(assignment: _CommunityAssignment) -> Iterator[_CommunityAssignment]:
    """Yield the same assignment with each community collapsed into a single member."""
    memberships = assignment.factions.select(
        "team", "size", "community", "votes"
    ).renamed(community="member", votes="seats")
    volumes = assignment.members.rows.select("community", "volume").distinct()
    members = stage(
        volumes.withColumns({"member": col("community"), "degree": col("volume")})
    )
    with joined_often(memberships, "member") as by_member:
        yield replace(assignment, seats=by_member, members=members)


def _reassign_authors(
    authors: StagedFrame, coarse: _CommunityAssignment
) -> StagedFrame:
    """Propagate community moves in the coarsened graph back to the individual authors."""
    moves = coarse.members.select(
        col("member").alias("community"), col("community").alias("joined")
    )
    reassigned = join_lookup(authors.rows, moves, ["community"])
    return stage(
        reassigned.select("member", "degree", col("joined").alias("community"))
    )


class _CommunitySearch:
    """Runs the Louvain local-moving sweeps on one network."""

    def __init__(self, total_degree: int) -> None:
        self._share = col("volume") / float(total_degree or 1)
        self._sweeps = 0
        self._caution = 1

    def measure(
        self, seats: SkewAwareJoiner, members: StagedFrame
    ) -> _CommunityAssignment:
        """Aggregate membership weights by team and community, and compute modularity in the same pass."""
        volumes = members.reduced_to(
            members.rows.groupBy("community").agg(F.sum("degree").alias("volume"))
        )
        members_with_volume = stage_table(
            join_lookup(members.rows, volumes, ["community"])
        )
        memberships = _join_communities(seats, members_with_volume)
        team_communities = memberships.groupBy(
            "team", "size", "community", "volume"
        ).agg(F.sum("seats").alias("votes"))
        weight = col("votes")
        edges_per_author = col("size") - 1
        score = weight - edges_per_author * self._share
        oversized_count = count_if(_is_oversized_team(team_communities))
        modularity = try_divide(
            F.sum(weight * (col("pull") - 1)), F.sum(weight * edges_per_author)
        )
        staged = stage_table(
            team_communities.withColumn("pull", score),
            modularity=modularity,
            in_huge_teams=oversized_count,
        )
        return _CommunityAssignment(
            seats,
            members_with_volume,
            staged,
            score,
            staged.metrics["modularity"] or 0.0,
        )

    def sweep(self, assignment: _CommunityAssignment) -> _CommunityAssignment:
        """Move every member to their best community, rolling back if modularity decreases."""
        self._sweeps += 1
        is_current = col("community") == col("home.community")
        # To stop two members from swapping communities indefinitely, moves to a smaller community are
        # allowed only at random, and never from a singleton community.
        is_larger = struct("volume", "community") > col("home")
        allow_smaller = (col("home.volume") > col("degree")) & (
            xxhash64("member", lit(self._sweeps)) > 0
        )
        size_penalty = (
            col("degree") * self._share * when(is_current, 1).otherwise(self._caution)
        )
        best = max_by(
            "community", struct(col("weight") - size_penalty, is_current, "community")
        ).alias("community")
        choices = (
            _options(assignment)
            .filter(is_current | is_larger | allow_smaller)
            .groupBy("member", "degree")
            .agg(best)
        )

        updated = self.measure(assignment.seats, stage(choices))
        log.debug(
            "sweep %d: modularity %.3f with %d members",
            self._sweeps,
            updated.modularity,
            updated.members.count,
        )
        if updated.modularity < assignment.modularity:
            self._caution *= _DAMPING_STEP
            return assignment
        self._caution = max(self._caution // 2, 1)
        return updated

    def settle(self, assignment: _CommunityAssignment) -> _CommunityAssignment:
        """Run sweeps until modularity converges."""
        stalled_sweeps = 0
        while stalled_sweeps < (
            1 if assignment.modularity >= HIGH_MODULARITY_THRESHOLD else 2
        ):
            previous = assignment
            assignment = self.sweep(assignment)
            stalled_sweeps = (
                0 if assignment.improves_on(previous) else stalled_sweeps + 1
            )
        return assignment


def detect_communities(flat: DataFrame) -> DataFrame:
    """Return each non-isolated author with their `community` (its lowest author id) and the community size."""
    network = CoauthorNetwork.of(flat)
    memberships = network.members.select("*", lit(1).cast("long").alias("seats"))
    largest_team = max_by("team", struct("size", xxhash64("team"))).alias("community")
    initial = stage(network.degrees(largest_team), total=F.sum("degree"))
    search = _CommunitySearch(initial.metrics["total"])

    with joined_often(memberships, "member") as by_member:
        first_level = assignment = search.settle(search.measure(by_member, initial))
        authors = first_level.members
        while True:
            with _coarsen(assignment) as coarse:
                previous_level, assignment = assignment, search.settle(coarse)
            authors = _reassign_authors(authors, assignment)
            if not assignment.improves_on(previous_level):
                break
        if assignment.improves_on(first_level):
            assignment = search.settle(search.measure(by_member, authors))
            authors = assignment.members
    log.info("the communities have a modularity of %.3f", assignment.modularity)
    return network.named_groups(
        authors.select("member", col("community").alias("label")), "community"
    )
