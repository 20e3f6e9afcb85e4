"""The co-author network: team memberships and the edge list derived from them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count

from citelake.scaling.grouping import filter_not_null
from citelake.scaling.joins import join_lookup
from citelake.scaling.pairs import meet, build_memberships
from citelake.scaling.ranking import rank_within_key
from citelake.session import get_rows_per_shard, run_concurrently
from citelake.sources.scratch import (
    SizedFrame,
    StagedFrame,
    with_size_bound,
    stage,
    stage_table,
)


@dataclass(frozen=True)
class CoauthorNetwork:
    """Authors and teams with numeric surrogate keys, which are much cheaper to shuffle than their ids.

    `authors` holds every non-null `author_id`, with its rank among the ids as `member` and the total `citations`
    of its rows. `members` holds the memberships of teams with at least two authors, where a team is the set of
    authors across all copies of a work.
    """

    authors: StagedFrame
    members: StagedFrame

    @classmethod
    def of(cls, flat: DataFrame) -> CoauthorNetwork:
        """Build the network from a flat table."""
        with_author_id = filter_not_null(flat, "author_id")
        citation_totals = with_author_id.groupBy("author_id").agg(
            F.sum("cited_by_count").alias("citations")
        )
        authors, raw_memberships = run_concurrently(
            flat.sparkSession,
            lambda: stage(
                rank_within_key(citation_totals, [], ["author_id"]).withColumnRenamed(
                    "place", "member"
                )
            ),
            lambda: build_memberships(flat, "work_id", "author_id").withColumnRenamed(
                "member", "author_id"
            ),
        )
        joined = join_lookup(
            raw_memberships.filter("size > 1"),
            authors,
            ["author_id"],
            keys_from=with_author_id,
        )
        memberships = joined.select("team", "member", "size")
        # Keep each team, or each shard of an oversized one, in one file so per-team sums aggregate map-side.
        shard = col("member") % ceil(
            col("size") / get_rows_per_shard(flat.sparkSession)
        )
        return cls(
            authors,
            stage_table(
                memberships.repartition("team", shard),
                teams=ceil(F.sum(1 / col("size"))),
            ),
        )

    def per_team(self, df: DataFrame) -> SizedFrame:
        """Attach a size bound to a DataFrame of numeric columns with at most one row per team."""
        return with_size_bound(df, self.members.metrics["teams"] or 0)

    def degrees(self, *aggregates: Column) -> DataFrame:
        """Compute each non-isolated member's weighted `degree` and any extra aggregates over their memberships."""
        return self.members.rows.groupBy("member").agg(
            F.sum(col("size") - 1).alias("degree"), *aggregates
        )

    def named_groups(self, labels: SizedFrame, group_col: str) -> DataFrame:
        """Return each labelled member's `author_id`, the lowest id sharing their `label` as `group_col`, and the group size."""
        labelled = stage(
            self.authors.rows.join(labels.join_side, "member").select(
                "author_id", "label"
            )
        )
        groups = labelled.rows.groupBy("label").agg(
            F.min("author_id").alias(group_col), count("*").alias(f"{group_col}_size")
        )
        return join_lookup(labelled.rows, groups, ["label"]).drop("label")


def build_weighted_edges(flat: DataFrame) -> DataFrame:
    """Build an edge list for export, with the number of shared works and the `strength` of each co-author pair.

    Each work adds 1 / (team size - 1) to the strength of its pairs. The output grows quadratically with
    team size, so no other analysis here uses it as input.
    """
    memberships = build_memberships(flat, "work_id", "author_id").filter("size > 1")
    pairs = meet(memberships, memberships).filter("member < partner")
    return pairs.groupBy(
        col("member").alias("author_a"), col("partner").alias("author_b")
    ).agg(
        count("*").alias("shared_works"), F.sum(1 / (col("size") - 1)).alias("strength")
    )
