"""Weighted PageRank of authors, iterated until the error bound is within tolerance.

The graph is undirected, so the power iteration can use Chebyshev acceleration: the error shrinks
by a factor of 0.56 per step instead of 0.85.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from citelake.functions.numbers import zero_if_null
from citelake.graph.network import CoauthorNetwork
from citelake.scaling.joins import SkewAwareJoiner, join_lookup, joined_often
from citelake.scaling.pairs import TeamOverlaps
from citelake.session import run_concurrently
from citelake.sources.scratch import (
    SizedFrame,
    StagedFrame,
    with_size_bound,
    stage,
    stage_table,
)

log = logging.getLogger(__name__)

DAMPING = 0.85
TOLERANCE = 0.01

# Start with plain power iteration, which reduces the large initial error at hubs faster than Chebyshev steps.
_UNACCELERATED_STEPS = 3


def _step_weights(damping: float) -> Iterator[float]:
    yield from [1.0] * _UNACCELERATED_STEPS
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight


def _error_bound(
    guess: Column, residual: Column, authors: int, damping: float
) -> Column:
    """Return an aggregate that bounds the relative error of `guess` given its `residual`, or null if unknown.

    Residuals propagate along random walks, as scores do, so absolute residuals cause a relative error of at most
    `residual / (1 - damping)`. That bound is too conservative for hubs, which contribute at most their relative
    residual times the length of the longest non-negligible walk.
    """
    max_walk_length = math.log((authors + 1) / (1 - damping), 1 / damping) + 1 / (
        1 - damping
    )
    is_hub = guess > max_walk_length * (1 - damping)
    hub_error = zero_if_null(F.max(when(is_hub, residual / guess))) * max_walk_length
    non_hub_error = zero_if_null(F.max(when(~is_hub, residual))) / (1 - damping)
    return when(hub_error < 1, (hub_error + non_hub_error) / (1 - hub_error))


def _assign_representatives(network: CoauthorNetwork) -> StagedFrame:
    """Return each non-isolated `member` with their `degree`, number of `teams` and representative (`stand_in`).

    Many authors belong to only one team. Within a team they all have the same score, so they share one
    representative, with a negative id derived from the team id. All other authors represent themselves.
    """
    team_representative = when(col("teams") == 1, -1 - col("team"))
    member_stats = network.degrees(
        count("*").alias("teams"), F.min("team").alias("team")
    )
    return stage_table(
        member_stats.select(
            "member",
            "degree",
            "teams",
            team_representative.otherwise(col("member")).alias("stand_in"),
        )
    )


def _seats(network: CoauthorNetwork, representatives: StagedFrame) -> StagedFrame:
    """Return the representatives' memberships, with the number of authors (`seats`) each represents in the `team`."""
    multi_team_members = with_size_bound(
        representatives.rows.filter("teams > 1").select("member"), representatives.count
    )
    individual = join_lookup(
        network.members.rows.select("team", "member"),
        multi_team_members,
        ["member"],
        "semi",
    )
    collapsed = representatives.rows.filter("teams = 1").groupBy("stand_in").count()
    collapsed = collapsed.selectExpr(
        "-1 - stand_in AS team", "stand_in AS member", "count AS seats"
    )
    return stage_table(collapsed.unionByName(individual.withColumn("seats", lit(1))))


def _with_inflow(
    network: CoauthorNetwork,
    by_member: SkewAwareJoiner,
    by_team: SkewAwareJoiner,
    state: StagedFrame,
) -> DataFrame:
    """Add each member's `inflow` to `state` by distributing every score estimate (`guess`) over its edges."""
    contribution = col("guess") / col("degree")
    contributions = with_size_bound(
        state.rows.select("member", contribution.alias("offer")), state.count
    )
    team_totals = (
        by_member.join(contributions)
        .groupBy("team")
        .agg(F.sum(col("offer") * col("seats")).alias("pool"))
    )
    member_totals = (
        by_team.join(network.per_team(team_totals))
        .groupBy("member")
        .agg(F.sum("pool").alias("pool"))
    )
    joined = member_totals.join(state.rows.hint("merge"), "member")
    # Each team total includes the member's own contribution, so subtract it.
    return joined.withColumn("inflow", col("pool") - col("teams") * contribution)


def _page_rank(
    network: CoauthorNetwork, damping: float, tolerance: float
) -> SizedFrame:
    """Compute the PageRank `score` of each non-isolated `member`."""
    estimate = col("guess")
    previous = col("earlier")
    score = col("score")
    error = _error_bound(
        previous, F.abs(score - previous), network.authors.count, damping
    )
    representatives = _assign_representatives(network)
    memberships = _seats(network, representatives)
    nodes = representatives.rows.select(
        col("stand_in").alias("member"), "degree", "teams"
    ).distinct()
    state = stage_table(nodes.withColumns({"guess": lit(1.0), "earlier": lit(1.0)}))
    # Co-locate each member's rows so per-member sums benefit from map-side aggregation, as per-team sums do.
    repartitioned = stage_table(
        memberships.rows.drop("seats").repartitionByRange("member", "team")
    )
    with joined_often(memberships, "member") as by_member, joined_often(
        repartitioned, "team"
    ) as by_team:
        for step, weight in enumerate(_step_weights(damping), 1):
            inflows = _with_inflow(network, by_member, by_team, state)
            scored = inflows.withColumn(
                "score", 1 - damping + damping * col("inflow")
            ).drop("pool", "inflow")
            updated = scored.withColumns(
                {"guess": previous + weight * (score - previous), "earlier": estimate}
            )
            previous_state, state = state, stage_table(updated, error=error)
            previous_state.discard()
            log.debug("step %d: the error is at most %s", step, state.metrics["error"])
            if (
                state.metrics["error"] is not None
                and state.metrics["error"] <= tolerance
            ):
                break
    scores = with_size_bound(
        state.rows.select(col("member").alias("stand_in"), score), state.count
    )
    return with_size_bound(
        join_lookup(representatives.rows, scores, ["stand_in"]).select("member", score),
        representatives.count,
    )


def compute_author_influence(
    flat: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute each non-isolated author's number of `coauthors` and PageRank `score`, within relative `tolerance`.

    Edges are weighted by the number of shared works, and the scores have a mean of 1.
    """
    network = CoauthorNetwork.of(flat)
    scores, coauthor_counts = run_concurrently(
        flat.sparkSession,
        lambda: _page_rank(network, damping, tolerance),
        lambda: stage(TeamOverlaps(network.members.rows).partner_counts()),
    )
    joined = coauthor_counts.rows.join(scores.join_side, "member").join(
        network.authors.join_side, "member"
    )
    return joined.select("author_id", col("partners").alias("coauthors"), "score")
