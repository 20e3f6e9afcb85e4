"""Test the co-author graph algorithms against brute-force computations on the explicit edge list."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import pairwise, permutations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, when, xxhash64

from citelake.graph import communities, identity, influence
from citelake.graph.communities import detect_communities
from citelake.graph.components import find_connected_components
from citelake.graph.distance import compute_hops_to_leaders
from citelake.graph.identity import resolve_author_identities
from citelake.graph.influence import compute_author_influence
from citelake.scaling import grouping
from citelake.schemas import ROW_ORDER
from citelake.session import ROWS_PER_SHARD_KEY, clone_session
from citelake.sources.inputs import read_input
from tests.building import make_flat_table, make_team_rows
from tests.comparing import assert_same_rows, get_physical_plan, rows_of, run_sql


def build_edges(teams):
    edges = defaultdict(Counter)
    for team in teams:
        for source, target in permutations({str(author) for author in team}, 2):
            edges[source][target] += 1
    return dict(edges)


def compute_hop_distances(start, edges):
    hops, frontier = {start: 0}, [start]
    while frontier:
        depth = hops[frontier[0]] + 1
        frontier = list(
            {neighbor for node in frontier for neighbor in edges.get(node, ())}
            - hops.keys()
        )
        hops |= dict.fromkeys(frontier, depth)
    return hops


def modularity(community_by_author, edges):
    total_weight, internal_weight, volumes = 0, 0, Counter()
    for author, neighbors in edges.items():
        total_weight += neighbors.total()
        volumes[community_by_author[author]] += neighbors.total()
        internal_weight += sum(
            weight
            for neighbor, weight in neighbors.items()
            if community_by_author[neighbor] == community_by_author[author]
        )
    return internal_weight / total_weight - sum(
        (volume / total_weight) ** 2 for volume in volumes.values()
    )


def generate_lab_teams(rng, num_labs, num_works):
    return [
        [lab * 10 + member for member in rng.sample(range(10), 3)]
        for lab in rng.choices(range(num_labs), k=num_works)
    ]


# A large clique, a hub, a chain extending from them, a disconnected pair, and an isolated author.
MIXED_TEAMS = [
    range(200),
    *[(0, spoke) for spoke in range(300, 340)],
    *pairwise(range(339, 344)),
    (900, 901, 901),
    (999,),
]


def test_long_chain_is_one_connected_component(spark_as_if_large):
    chain = Random(2).sample(range(1000, 4000), 3000)
    teams = [*pairwise(chain), *MIXED_TEAMS]
    flat_df = make_flat_table(
        spark_as_if_large,
        [*make_team_rows(teams), {"author_id": "0"}, {"author_id": "without a work"}],
    )
    sizes = Counter(row[1:] for row in rows_of(find_connected_components(flat_df)))
    assert sizes == {
        ("1000", 3000): 3000,
        ("0", 244): 244,
        ("900", 2): 2,
        ("999", 1): 1,
        ("without a work", 1): 1,
    }


@pytest.mark.parametrize("session", ["spark", "spark_as_if_large"])
def test_influence_matches_exact_pagerank(request, session):
    edges = build_edges([*MIXED_TEAMS, (0, 1), (0, 1, 2)])
    authors = sorted(edges)
    transition_matrix = np.array(
        [
            [edges[source][target] / edges[source].total() for source in authors]
            for target in authors
        ]
    )
    expected_scores = np.linalg.solve(
        np.eye(len(authors)) - 0.85 * transition_matrix, np.full(len(authors), 0.15)
    )

    rows = make_team_rows([*MIXED_TEAMS, (0, 1), (0, 1, 2)]) * 2
    actual = sorted(
        rows_of(
            compute_author_influence(
                make_flat_table(request.getfixturevalue(session), rows)
            )
        )
    )
    assert [row[:2] for row in actual] == [
        (author, len(edges[author])) for author in authors
    ]
    assert [row[2] for row in actual] == pytest.approx(expected_scores, rel=0.01)


@pytest.mark.parametrize(("session", "tail"), [("spark", 36), ("spark_as_if_large", 0)])
def test_distances_match_bfs_from_each_leader(request, session, tail):
    teams = [*MIXED_TEAMS, *pairwise(range(343, 344 + tail))]
    leaders = ["5", "301", "300", "unlinked"]
    edges = build_edges(teams)
    hops_by_leader = {
        leader: compute_hop_distances(leader, edges) for leader in leaders
    }
    expected = []
    for author in {*edges, *leaders, "999"}:
        candidates = [
            (hops[author], leader)
            for leader, hops in hops_by_leader.items()
            if author in hops
        ]
        expected.append((author, *min(candidates, default=(None, None))))
    rows = [
        *make_team_rows(teams),
        *({"author_id": leader, "cited_by_count": 1000} for leader in leaders),
    ]
    assert_same_rows(
        compute_hops_to_leaders(
            make_flat_table(request.getfixturevalue(session), rows), len(leaders)
        ),
        expected,
    )


def assert_good_communities(flat_df, teams):
    edges = build_edges(teams)
    assignments = rows_of(detect_communities(flat_df))
    community_by_author = {author: label for author, label, _ in assignments}
    assert len(assignments) == len(edges) and community_by_author.keys() == edges.keys()
    sizes = Counter(community_by_author.values())
    reachable = {label: compute_hop_distances(label, edges) for label in sizes}
    for author, label, size in assignments:
        assert (
            label <= author
            and community_by_author[label] == label
            and size == sizes[label]
            and author in reachable[label]
        )
    assert modularity(community_by_author, edges) > 0.65


def test_detects_communities_in_sample(spark, sample_dir):
    sql = "SELECT list(author_id) FROM works_flat WHERE work_id IS NOT NULL AND author_id IS NOT NULL GROUP BY work_id"
    assert_good_communities(
        read_input(spark, sample_dir, "works_flat"),
        [team for (team,) in run_sql(sample_dir, sql)],
    )


def test_hub_does_not_merge_communities(spark_as_if_large):
    teams = [
        [*team, "hub"] if index % 3 == 0 else team
        for index, team in enumerate(generate_lab_teams(Random(4), 30, 900))
    ]
    assert_good_communities(
        make_flat_table(spark_as_if_large, make_team_rows(teams)), teams
    )


def test_detects_large_sparse_communities_from_two_author_works(spark):
    rng = Random(8)
    teams = [
        [group * 100 + member for member in rng.sample(range(100), 2)]
        for group in rng.choices(range(4), k=2400)
    ]
    teams += [rng.sample(range(400), 2) for _ in range(100)]
    assert_good_communities(make_flat_table(spark, make_team_rows(teams)), teams)


def test_identity_matches_on_shared_features_and_separates_same_name_authors(
    spark_as_if_large,
):
    mentions = [
        ("w1", "Ada Lée", "north", "North", "north"),
        ("w2", "Ada Lee", "south", "South", "south"),
        ("w3", "LEE, ADA", None, "North", "north"),
        ("w4", "A. Lee", None, "South", "south"),
        ("w2", "Ada Lee", None, "North", "south"),
        ("w1", None, None, None, "north"),
        ("w5", "Ada Lee", None, "East", "b/6/0"),
        ("w6", "A. Lee", None, "East", "b/6/0"),
        ("w7", "Abe Lee", None, "North", "b/8/0"),
        (None, None, None, None, "b/9/0"),
        (None, "", None, None, "b/10/0"),
    ]
    rows = [
        dict(zip(("work_id", "author_name", "author_id", "institution"), mention))
        for mention in mentions
    ]
    resolved_df = resolve_author_identities(
        make_flat_table(spark_as_if_large, rows)
    ).orderBy("work_pos")
    assert [row.person_id for row in resolved_df.collect()] == [
        mention[-1] for mention in mentions
    ]


def test_identity_disambiguates_same_name_authors_by_coauthors(spark):
    author_lists = [
        ["north", "n1", "n2", "n3"],
        ["south", "s1", "s2", "s3"],
        [None, "s1", "s2", "s3"],
    ]
    rows = [
        {
            "work_id": f"w{work_pos}",
            "work_pos": work_pos,
            "auth_pos": auth_pos,
            "author_id": author,
            "author_name": name,
        }
        for work_pos, authors in enumerate(author_lists)
        for auth_pos, (author, name) in enumerate(
            zip(authors, ["Ada Lee", "Bo", "Cy", "Di"])
        )
    ]
    assert rows_of(
        resolve_author_identities(make_flat_table(spark, rows)).filter(
            "basis = 'matched'"
        ),
        "person_id",
    ) == [("south",)]


def test_identity_recovers_masked_author_ids(spark, sample_dir):
    flat_df = read_input(spark, sample_dir, "works_flat")
    is_masked = xxhash64("work_id", "author_id") % 10 == 0
    true_ids = {
        row[:3]: row[3]
        for row in rows_of(flat_df.filter(is_masked), *ROW_ORDER, "author_id")
    }
    unmasked_ids = {
        author for (author,) in rows_of(flat_df.filter(~is_masked), "author_id")
    } - {None}
    resolved_df = resolve_author_identities(
        flat_df.withColumn("author_id", when(~is_masked, col("author_id")))
    )
    matched_ids = {
        row[:3]: row[3]
        for row in rows_of(
            resolved_df.filter("basis = 'matched'"), *ROW_ORDER, "person_id"
        )
    }

    num_correct = sum(
        matched_ids.get(key) == author for key, author in true_ids.items() if author
    )
    assert (
        num_correct / sum(true_ids.get(key) is not None for key in matched_ids) > 0.97
    )
    assert (
        num_correct / sum(author in unmasked_ids for author in true_ids.values()) > 0.9
    )
    assert resolved_df.count() == flat_df.distinct().count()


def test_influence_collapses_single_work_coauthors_into_one_row_per_iteration(
    monkeypatch, spark
):
    row_counts = set()
    original_with_inflow = influence._with_inflow
    monkeypatch.setattr(
        influence,
        "_with_inflow",
        lambda *args: row_counts.add(args[-1].count) or original_with_inflow(*args),
    )
    scores = dict(
        rows_of(
            compute_author_influence(
                make_flat_table(spark, make_team_rows([range(50), range(49, 99)]))
            ),
            "author_id",
            "score",
        )
    )
    assert row_counts == {3} and len(scores) == 99
    assert (
        sum(scores.values()) == pytest.approx(99, rel=0.01)
        and max(scores, key=scores.get) == "49"
    )


def test_community_iterations_reuse_cached_memberships(monkeypatch, spark_as_if_large):
    plans, original_options = [], communities._options
    monkeypatch.setattr(
        communities,
        "_options",
        lambda arg: plans.append(get_physical_plan(original_options(arg)))
        or original_options(arg),
    )
    communities_df = detect_communities(
        make_flat_table(spark_as_if_large, make_team_rows(["abc", "def", "ghi"]))
    )
    assert set(rows_of(communities_df, "community", "community_size")) == {
        ("a", 3),
        ("d", 3),
        ("g", 3),
    }
    assert plans and all("InMemoryTableScan" in plan for plan in plans)


def test_identity_sorts_only_duplicated_known_authorships(monkeypatch, spark):
    dedup_inputs = []
    original_dedup = grouping.one_copy_per_key
    monkeypatch.setattr(
        grouping,
        "one_copy_per_key",
        lambda *args: dedup_inputs.append(args[0]) or original_dedup(*args),
    )
    rows = make_team_rows(["abc"])
    assert sorted(
        rows_of(
            resolve_author_identities(
                make_flat_table(spark, [*rows, {**rows[0], "work_pos": 0}])
            ),
            "person_id",
        )
    ) == [*zip("abc")]
    assert [rows_of(duplicates_df, "author_id") for duplicates_df in dedup_inputs] == [
        [("a",), ("a",)]
    ]


def test_community_iteration_shuffles_only_by_team_and_member(monkeypatch, spark):
    plans, original_options = [], communities._options
    monkeypatch.setattr(
        communities,
        "_options",
        lambda arg: plans.append(get_physical_plan(original_options(arg)))
        or original_options(arg),
    )
    communities_df = detect_communities(
        make_flat_table(spark, make_team_rows(["abc", "def", "cd"]))
    )
    assert set(rows_of(communities_df, "community", "community_size")) == {
        ("a", 3),
        ("d", 3),
    }
    assert plans and all(
        re.findall(r"hashpartitioning\((\w+)", plan) == ["team", "member"]
        for plan in plans
    )


def test_sharding_large_teams_and_high_degree_authors_preserves_communities(spark):
    rng = Random(3)
    rows = make_team_rows(
        [*generate_lab_teams(rng, 6, 70), *(rng.sample(range(60), 7) for _ in range(4))]
    )
    sharded_df = detect_communities(
        make_flat_table(clone_session(spark, {ROWS_PER_SHARD_KEY: 4}), rows)
    )
    assert_same_rows(
        sharded_df, rows_of(detect_communities(make_flat_table(spark, rows)))
    )


def test_identity_counts_only_features_needed_for_matching(monkeypatch, spark):
    row_counts = []
    original_matches = identity._matches
    monkeypatch.setattr(
        identity,
        "_matches",
        lambda *args: row_counts.append(args[1].count()) or original_matches(*args),
    )
    rows = [
        {"work_id": f"w{index}", "author_name": "Ada Lee", "author_id": "ada"}
        for index in range(200)
    ]
    resolved_df = resolve_author_identities(
        make_flat_table(spark, [*rows, {"work_id": "w7", "author_name": "A. Lee"}])
    )
    assert rows_of(resolved_df.filter("basis = 'matched'"), "work_id", "person_id") == [
        ("w7", "ada")
    ]
    assert row_counts == [1]
