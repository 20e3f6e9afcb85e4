"""Co-occurrence of members in teams of any size, such as the authors of a work.

The functions operate on memberships: distinct (`team`, `member`) rows with the team's `size`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    desc,
    explode,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from citelake.functions.numbers import zero_if_null
from citelake.scaling.grouping import filter_not_null
from citelake.scaling.joins import join_lookup
from citelake.scaling.ranking import top_per_key
from citelake.session import get_fixed_partition_count
from citelake.sources.scratch import SizedFrame, StagedFrame, stage

# Teams with more members than this count as large and are split into blocks of about this size.
BLOCK_SIZE = 128


def build_memberships(rows: DataFrame, team: str, member: str) -> DataFrame:
    """Build memberships from the `team` and `member` columns, dropping nulls. Teams get numeric ids for cheaper joins."""
    memberships = stage(
        filter_not_null(rows, team, member).select(team, member).distinct()
    )
    sizes_df = (
        memberships.rows.groupBy(team)
        .agg(F.count("*").alias("size"))
        .sortWithinPartitions(team)
    )
    joined_df = join_lookup(
        memberships.rows,
        sizes_df.withColumn("team", monotonically_increasing_id()),
        [team],
    )
    return joined_df.select("team", col(member).alias("member"), "size")


def _block_count() -> Column:
    return ceil(col("size") / BLOCK_SIZE)


def meet(
    left_df: DataFrame, members: DataFrame, keys: Sequence[str] = ("team",)
) -> DataFrame:
    """Pair each row of `left_df` with every member of its team, as `partner`.

    Large teams are split into blocks and each left row is replicated per block, so pairs are generated in parallel.
    The partition count is fixed because adaptive execution sizes for the small input, not the large output.
    """
    replicated_df = left_df.withColumn(
        "block", explode(sequence(lit(0), _block_count() - 1))
    )
    block_id = pmod(xxhash64("member"), _block_count()).alias("block")
    partners_df = members.select(*keys, block_id, col("member").alias("partner"))
    partitioned_df = replicated_df.repartition(
        get_fixed_partition_count(left_df.sparkSession), *keys, "block"
    )
    return partitioned_df.join(partners_df.hint("merge"), [*keys, "block"]).drop(
        "block"
    )


class _Cohorts:
    """Computes co-occurrence in large teams between cohorts instead of individual members.

    A cohort is all members with the same set of large teams, identified by its lowest member. Identical or heavily
    overlapping teams contain only a few cohorts, regardless of size. A cohort's largest team is its `home`. Everyone
    in that team is a known partner, so pairs are generated only for the other (`away`) teams.
    """

    def __init__(self, large_teams: StagedFrame) -> None:
        teams_hash = struct(
            *(
                bit_xor(xxhash64(lit(seed), "team")).alias(f"half{seed}")
                for seed in (0, 1)
            )
        )
        home_team = max_by("team", struct("size", -col("team"))).alias("home")
        signatures_df = large_teams.rows.groupBy("member").agg(
            teams_hash.alias("teams"), home_team, F.max("size").alias("home_size")
        )
        cohorts_df = signatures_df.groupBy("teams").agg(
            F.min("member").alias("cohort"), F.count("*").alias("weight")
        )
        self.of_member = stage(
            join_lookup(signatures_df, cohorts_df, ["teams"]).drop("teams")
        )
        self._cohorts = self.of_member.reduced_to(
            self.of_member.rows.filter("member = cohort")
        )

        # From here on, each cohort is represented by its lowest member.
        memberships_df = join_lookup(
            large_teams.rows.drop("size"),
            self._cohorts.select("member", "home"),
            ["member"],
        )
        self._seats = stage(
            join_lookup(
                memberships_df,
                memberships_df.groupBy("team").agg(F.count("*").alias("size")),
                ["team"],
            )
        )
        self._residents = self._seats.select(
            col("team").alias("home"), col("member").alias("partner")
        )
        self._away = self._seats.rows.filter("team != home")
        self._large = large_teams

    def strangers(self) -> StagedFrame:
        """Return the cohort pairs (`member`, `partner`) that share a team, but not the home team of `member`.

        These partners are computed once per (`team`, `home`) rather than per cohort. For a consortium with many works
        whose teams differ in a few members, only the pairs involving those few are generated.
        """
        team_homes_df = self._away.select("team", "size", "home").distinct()
        outside_home_df = join_lookup(
            meet(team_homes_df, self._seats.rows),
            self._residents,
            ["home", "partner"],
            "anti",
        )
        pairs_df = meet(
            self._away,
            outside_home_df.withColumnRenamed("partner", "member"),
            ["team", "home"],
        )
        return stage(
            pairs_df.select("member", "partner", lit(1).alias("away")).distinct()
        )

    def meetings(self) -> StagedFrame:
        """Count the teams shared by each cohort pair as `away`, excluding the home team of `member`."""
        return stage(
            meet(self._away, self._seats.rows)
            .groupBy("member", "partner")
            .agg(F.count("*").alias("away"))
        )

    def reach(self, non_home_pairs: StagedFrame) -> DataFrame:
        """Count each member's distinct `partners` in large teams."""
        weights = self._cohorts.select(col("member").alias("partner"), "weight")
        by_cohort = join_lookup(non_home_pairs.rows, weights, ["partner"]).groupBy(
            col("member").alias("cohort")
        )
        non_home_counts = self._cohorts.reduced_to(
            by_cohort.agg(F.sum("weight").alias("elsewhere"))
        )
        joined_df = join_lookup(
            self.of_member.rows, non_home_counts, ["cohort"], "left"
        )
        return joined_df.select(
            "member",
            (col("home_size") - 1 + zero_if_null("elsewhere")).alias("partners"),
        )

    def _with_home(self, pairs_df: DataFrame) -> DataFrame:
        """Add `in_large`: the `away` count, plus 1 if the `other` cohort belongs to the `home` team."""
        home_cohorts = self._residents.select(
            "home", col("partner").alias("other"), lit(1).alias("at_home")
        )
        joined_df = join_lookup(
            _stage_if_read_twice(home_cohorts, pairs_df),
            home_cohorts,
            ["home", "other"],
            "left",
        )
        return joined_df.withColumn(
            "in_large", zero_if_null("away") + zero_if_null("at_home")
        )

    def shared_by(
        self, small_teams_df: DataFrame, cohort_pairs: StagedFrame
    ) -> DataFrame:
        """Count shared large teams as `in_large` for pairs of large-team members who also share a small team."""
        cohorts = self.of_member.select("member", "cohort", "home")
        members_df = stage(join_lookup(small_teams_df, cohorts, ["member"])).rows
        partners_df = members_df.withColumn(
            "member", expr("struct(member AS partner, cohort AS other)")
        )
        pairs_df = (
            meet(members_df, partners_df)
            .select("member", "cohort", "home", "partner.*")
            .distinct()
        )
        away_counts = cohort_pairs.renamed(member="cohort", partner="other")
        joined_df = join_lookup(
            _stage_if_read_twice(away_counts, pairs_df.filter("member != partner")),
            away_counts,
            ["cohort", "other"],
            "left",
        )
        return self._with_home(joined_df).select("member", "partner", "in_large")

    def closest(self, cohort_pairs: StagedFrame, count: int) -> DataFrame:
        """Return each member's top `count` partners by `shared` large teams, possibly including the member itself."""

        def get_lowest_members(
            members: SizedFrame, group_col: str, alias: str
        ) -> SizedFrame:
            partners_df = members.rows.select(
                col(group_col).alias(alias), col("member").alias("partner")
            )
            return members.reduced_to(
                top_per_key(partners_df, [alias], ["partner"], count).drop("place")
            )

        # Members of a cohort tie, as do those who share only the home team, so only the lowest of each are candidates.
        home_teams = self._cohorts.select("cohort", "home")
        pairs_df = join_lookup(
            cohort_pairs.renamed(member="cohort", partner="other").rows,
            home_teams,
            ["cohort"],
        )
        away_candidates_df = join_lookup(
            self._with_home(pairs_df),
            get_lowest_members(self.of_member, "cohort", "other"),
            ["other"],
        )
        home_members = get_lowest_members(self._large, "team", "home")
        home_candidates_df = join_lookup(
            home_teams.rows, home_members, ["home"]
        ).withColumn("in_large", lit(1))
        by_pair = away_candidates_df.unionByName(
            home_candidates_df, allowMissingColumns=True
        ).groupBy("cohort", "partner")
        counts_df = by_pair.agg(F.max("in_large").alias("shared"))
        top_partners_df = top_per_key(
            counts_df, ["cohort"], [desc("shared"), "partner"], count
        )
        return join_lookup(self.of_member.rows, top_partners_df, ["cohort"]).select(
            "member", "partner", "shared"
        )


def _stage_if_read_twice(lookup: SizedFrame, rows: DataFrame) -> DataFrame:
    """Stage `rows` if the join to `lookup` will read them twice, to avoid an expensive recomputation."""
    return rows if lookup.fits_broadcast else stage(rows).rows


class TeamOverlaps:
    """Computes exact partner counts and top partners without enumerating the member pairs of large teams.

    Only small teams are expanded into member pairs, which yields at most `BLOCK_SIZE` pairs per membership.
    """

    def __init__(self, members: DataFrame) -> None:
        large_teams = stage(members.filter(col("size") > BLOCK_SIZE))
        self._small = members.filter(col("size") <= BLOCK_SIZE)
        self._met = meet(self._small, self._small).filter("member != partner")
        self._cohorts = _Cohorts(large_teams) if large_teams.count else None

    def partner_counts(self) -> DataFrame:
        """Count each member's distinct `partners`, omitting members with none."""
        # Shuffle each pair in one direction only, then count it for both endpoints.
        edges_df = (
            self._met.filter("member < partner").select("member", "partner").distinct()
        )
        endpoints_df = edges_df.select(
            explode(array("member", "partner")).alias("member")
        )
        small_team_counts_df = endpoints_df.groupBy("member").agg(
            F.count("*").alias("partners")
        )
        if self._cohorts is None:
            return small_team_counts_df
        non_home_pairs = self._cohorts.strangers()
        double_counted_df = (
            self._cohorts.shared_by(self._small, non_home_pairs)
            .filter("in_large > 0")
            .select("member", lit(-1))
        )
        counts_df = small_team_counts_df.union(
            self._cohorts.reach(non_home_pairs)
        ).union(double_counted_df)
        return counts_df.groupBy("member").agg(F.sum("partners").alias("partners"))

    def top_partners(self, limit: int) -> DataFrame:
        """Return each member's top `limit` partners by `shared` teams, ranked in `place`. The lowest partner wins ties."""
        pair_cols = ["member", "partner"]
        if self._cohorts is None:
            counts_df = self._met.groupBy(*pair_cols).agg(F.count("*").alias("shared"))
        else:
            cohort_pairs = self._cohorts.meetings()
            partial_counts_df = self._met.selectExpr(*pair_cols, "1 AS shared").union(
                self._cohorts.shared_by(self._small, cohort_pairs)
            )
            # A partner with no shared small team can make the top `limit` only by doing so on large teams alone.
            large_team_top_df = self._cohorts.closest(cohort_pairs, limit + 1).filter(
                "member != partner"
            )
            candidates_df = (
                partial_counts_df.groupBy(*pair_cols)
                .agg(F.sum("shared").alias("shared"))
                .union(large_team_top_df)
            )
            counts_df = candidates_df.groupBy(*pair_cols).agg(
                F.max("shared").alias("shared")
            )
        return top_per_key(counts_df, ["member"], [desc("shared"), "partner"], limit)
