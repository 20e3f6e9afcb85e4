"""Tests that the helpers for large and skewed tables return exact results and distribute the load."""

from __future__ import annotations

from collections import Counter
from itertools import permutations
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from citelake.operators.selections import MAX_INLINED_SELECTIONS, apply_selections
from citelake.queries.statements import load_statement
from citelake.scaling import pairs
from citelake.scaling.joins import join_lookup, joined_often
from citelake.scaling.pairs import BLOCK_SIZE, TeamOverlaps, meet, build_memberships
from citelake.scaling.ranking import rank_within_key, top_per_key
from citelake.schemas import SchemaMismatchError
from citelake.sources.inputs import read_inputs
from citelake.sources.scratch import get_checkpoint_folder, stage
from tests.building import make_flat_table, make_team_rows
from tests.comparing import assert_same_rows, get_physical_plan, rows_of, run_sql


def skewed(spark):
    """Build a skewed DataFrame in which 90% of rows have key 0 and some have a null key."""
    key = when(col("id") % 10 > 0, 0).when(col("id") % 100 > 0, col("id") % 70)
    return spark.range(0, 3000, 1, 4).select(
        key.alias("key"), "id", (xxhash64("id") % 50).alias("score")
    )


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark_as_if_large, how):
    skewed_df = skewed(spark_as_if_large)
    lookup_df = spark_as_if_large.range(80).selectExpr("id % 40 AS key", "id AS value")
    assert_same_rows(
        join_lookup(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark_as_if_large):
    joined_df = join_lookup(
        skewed(spark_as_if_large), spark_as_if_large.range(70).toDF("key"), ["key"]
    )
    assert largest_partition_fraction(joined_df) < 0.5


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(SchemaMismatchError, match="key is int, not bigint"):
        join_lookup(skewed(spark), spark.range(3).selectExpr("int(id) AS key"), ["key"])


def test_repeated_joins_do_not_reshuffle_cached_rows(spark_as_if_large):
    lookup = stage(spark_as_if_large.range(70).toDF("key"))
    with joined_often(stage(skewed(spark_as_if_large)), "key") as prepartitioned:
        prepartitioned.join(lookup).count()
        plan_above_cache = get_physical_plan(prepartitioned.join(lookup)).partition(
            "InMemoryTableScan"
        )[0]
    assert "SortMergeJoin" in plan_above_cache and "Exchange" not in plan_above_cache


def test_broadcasts_lookup_only_if_measured_size_is_within_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.citelake.broadcastBytes", "10000")
    for length, expect_broadcast in ((1, True), (1000, False)):
        lookup = stage(
            session.range(10).selectExpr(
                "id AS key", f"array(struct(repeat('é', {length}))) AS nested"
            )
        )
        assert (
            "BroadcastHashJoin"
            in get_physical_plan(join_lookup(skewed(session), lookup, ["key"]))
        ) == expect_broadcast


@pytest.mark.parametrize("limit", [3, 150, 1500])
def test_top_per_key_matches_row_number_window(spark_as_if_large, limit):
    skewed_df = skewed(spark_as_if_large)
    order_by = [desc("score"), "id"]
    ranked_df = skewed_df.withColumn(
        "place", row_number().over(Window.partitionBy("key").orderBy(*order_by))
    )
    assert_same_rows(
        top_per_key(skewed_df, ["key"], order_by, limit),
        ranked_df.filter(col("place") <= limit),
    )


def test_ranks_globally_without_single_partition(spark_as_if_large):
    ranked_df = rank_within_key(skewed(spark_as_if_large), [], [desc("id")])
    assert sorted(rows_of(ranked_df, "place", "id")) == list(
        enumerate(reversed(range(3000)), 1)
    )


@pytest.mark.parametrize("session", ["spark", "spark_as_if_large"])
def test_large_team_overlaps_match_brute_force_pair_counts(request, session):
    rng = Random(5)
    authors = [f"p{i}" for i in range(500)]
    teams = [
        rng.sample(authors, size)
        for size in (3 * BLOCK_SIZE, BLOCK_SIZE + 9, BLOCK_SIZE + 9, *[1, 2, 5] * 40)
    ]
    teams += [teams[1], teams[0][: 2 * BLOCK_SIZE]]
    pair_counts = Counter(pair for team in teams for pair in permutations(team, 2))
    ranked_partners = {}
    for (member, partner), count in sorted(
        pair_counts.items(), key=lambda entry: (-entry[1], entry[0])
    ):
        ranked_partners.setdefault(member, []).append((partner, count))

    memberships_df = build_memberships(
        make_flat_table(request.getfixturevalue(session), make_team_rows(teams)),
        "work_id",
        "author_id",
    )
    overlaps = TeamOverlaps(memberships_df)
    assert (
        meet(memberships_df, memberships_df).filter("member != partner").count()
        == pair_counts.total()
    )
    assert dict(rows_of(overlaps.partner_counts())) == {
        member: len(partners) for member, partners in ranked_partners.items()
    }
    expected = [
        (member, *entry, rank)
        for member in ranked_partners
        for rank, entry in enumerate(ranked_partners[member][:4], 1)
    ]
    assert_same_rows(overlaps.top_partners(4), expected)


@pytest.mark.parametrize("overlap", [1, 0.5])
def test_generated_pair_count_is_constant_when_team_size_doubles(
    monkeypatch, spark, overlap
):
    def count_generated_pairs(size):
        pair_dfs, offset = [], int(size * (1 - overlap))
        monkeypatch.setattr(
            pairs, "meet", lambda *args: pair_dfs.append(meet(*args)) or pair_dfs[-1]
        )
        teams_df = make_flat_table(
            spark, make_team_rows([range(size), range(offset, size + offset)])
        )
        overlaps = TeamOverlaps(
            stage(build_memberships(teams_df, "work_id", "author_id")).rows
        )
        assert overlaps.top_partners(2).count() == 2 * (size + offset)
        assert rows_of(overlaps.partner_counts().agg(F.max("partners"))) == [
            (size + offset - 1,)
        ]
        return sum(df.count() for df in pair_dfs)

    assert count_generated_pairs(1000) == count_generated_pairs(2000) < 10


def test_selections_above_inline_limit_use_join_and_match_sql(spark, awkward_dir):
    flat_df, selections_df = read_inputs(
        spark, awkward_dir, "works_flat", "saved_selections"
    )
    padding_df = spark.range(100, 100 + MAX_INLINED_SELECTIONS).selectExpr(
        "id AS selection_id", "'unknown' AS topic"
    )
    selected_df = apply_selections(
        flat_df, selections_df.unionByName(padding_df, allowMissingColumns=True)
    )
    assert "Join" in get_physical_plan(
        selected_df
    ) and "NestedLoop" not in get_physical_plan(selected_df)
    assert_same_rows(
        selected_df, run_sql(awkward_dir, load_statement("selection_rows"))
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///checkpoints"}, sparkContext=context
    )
    assert get_checkpoint_folder(configured_session) == "hdfs:///checkpoints"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
