"""Test SimHash, BK-trees and near-duplicate grouping against brute-force reference implementations."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from citelake.llm import simhash
from citelake.llm.bktree import BKForest
from citelake.llm.inputs import read_table
from citelake.llm.queries import near_duplicates
from citelake.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    fingerprint,
    assign_near_duplicate_groups,
    find_near_duplicate_pairs,
)
from tests.comparing import assert_same_rows, get_physical_plan, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_long_text,
    generate_prose,
    table,
    with_conflicting_columns,
)

UINT64_MASK = (1 << 64) - 1


def plain_simhash(text: str | None, width: int = 3) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [
            words[start : start + width]
            for start in range(max(len(words) - width, 0) + 1)
        ]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) & UINT64_MASK).bit_count()


def reference_components(fingerprints: dict[int, int]) -> dict[int, int]:
    component_ids = {}
    for start in sorted(fingerprints):
        frontier = [] if start in component_ids else [start]
        while frontier:
            component_ids |= dict.fromkeys(frontier, start)
            unvisited = fingerprints.keys() - component_ids.keys()
            frontier = [
                candidate
                for candidate in unvisited
                if any(
                    hamming_distance(fingerprints[candidate], fingerprints[node]) <= 2
                    for node in frontier
                )
            ]
    return component_ids


def generate_clustered_hashes(count: int) -> list[int]:
    """Return distinct signed hashes, most within a few bits of an earlier one, so they fall into a few hot buckets."""
    rng = Random(count)
    hashes = {0: None, UINT64_MASK: None}
    while len(hashes) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 1, 2, 2, 3, 30]))
        )
        hashes[rng.choice(list(hashes)) ^ flip_mask] = None
    return np.array(list(hashes), np.uint64).view(np.int64).tolist()


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprints_match_reference(spark, width):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "A  B\tc\nd",
        generate_long_text(),
        *(generate_prose(Random(size), size) for size in range(30)),
    ]
    fingerprints = collect_by_id(
        make_documents(spark, texts).withColumn("print", fingerprint("text", width)),
        "print",
    )
    assert [fingerprints[doc_id] & UINT64_MASK for doc_id in range(len(texts))] == [
        plain_simhash(text, width) for text in texts
    ]


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_forest_finds_all_matches_in_queried_tree(radius):
    hashes = generate_clustered_hashes(300)
    roots = np.repeat([0, 1, 200], [1, 199, 100])
    forest = BKForest.grow(np.array(hashes), roots)
    assert [
        hamming_distance(value, hashes[parent])
        for value, parent in zip(hashes, forest.parents)
    ] == forest.distances.tolist()
    assert len(set(zip(forest.parents, forest.distances))) == len(hashes)
    actual = [
        pair
        for level in forest.search(np.array(hashes), roots, radius)
        for pair in zip(*level)
    ]
    nodes = range(len(hashes))
    expected = [
        (a, b)
        for a in nodes
        for b in nodes
        if roots[a] == roots[b] and hamming_distance(hashes[a], hashes[b]) <= radius
    ]
    assert sorted(actual) == expected


@pytest.mark.parametrize(
    ("session", "settings"),
    [
        ("spark", SimHashSettings()),
        ("spark_as_if_large", SimHashSettings(radius=3, tree_size=7)),
    ],
)
def test_finds_all_pairs_across_buckets_and_shards(request, session, settings):
    hashes = generate_clustered_hashes(500)
    pairs_df = find_near_duplicate_pairs(
        table(request.getfixturevalue(session), "fingerprint long", zip(hashes)),
        settings,
    )
    expected = {
        frozenset(pair)
        for pair in combinations(hashes, 2)
        if hamming_distance(*pair) <= settings.radius
    }
    assert set(map(frozenset, pairs_df.collect())) == expected
    assert ("BroadcastHashJoin" in get_physical_plan(pairs_df)) == (session == "spark")


def test_hot_bucket_is_split_by_remaining_bits(spark):
    rng = Random(0)
    hashes = {rng.getrandbits(64) & 0x5555_5555_5555_5555 for _ in range(3000)}
    shards_df = simhash._shards(
        table(spark, "fingerprint long", zip(hashes)), SimHashSettings(tree_size=4)
    )
    assert max(shard for (shard,) in rows_of(shards_df, "shard")) < 8


def test_near_duplicates_are_grouped_transitively(spark_as_if_large):
    words = generate_prose(Random(8), 2100).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(words[start : start + 2000]) for start in range(100)),
        *["a hot copy"] * 60,
    ]
    fingerprints = dict(enumerate(map(plain_simhash, texts)))
    groups_df = assign_near_duplicate_groups(
        with_conflicting_columns(make_documents(spark_as_if_large, texts))
    )
    component_ids = collect_by_id(groups_df, "component_id")
    assert component_ids == reference_components(fingerprints)
    assert (
        max(
            hamming_distance(fingerprints[doc_id], fingerprints[component_id])
            for doc_id, component_id in component_ids.items()
        )
        > 2
    )


@pytest.mark.parametrize("session", ["spark", "spark_as_if_large"])
def test_keeps_one_row_per_group_with_null_and_duplicate_ids(request, session):
    rows = [
        (2, "a b c"),
        (1, "A  b c"),
        (None, "a b c"),
        (3, "twice"),
        (3, "twice"),
        (3, "same id"),
        (None, "no id"),
    ]
    rows += [(5, None), (4, ""), (None, "no id either")]
    docs_df = with_conflicting_columns(
        table(request.getfixturevalue(session), "doc_id long, text string", rows)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [rows[index] for index in (1, 3, 5, 6, 8, 9)],
    )
    assert len(assign_near_duplicate_groups(docs_df).collect()) == len(rows)


def test_empty_input_returns_no_groups(spark):
    empty_df = make_documents(spark, [])
    assert (
        assign_near_duplicate_groups(empty_df).collect()
        == drop_near_duplicates(empty_df).collect()
        == []
    )


def test_sample_groups_match_reference(spark, sample_dir):
    texts = collect_by_id(read_table(spark, sample_dir, "documents"), "text")
    fingerprints = {doc_id: plain_simhash(text) for doc_id, text in texts.items()}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_components(fingerprints).items()
    ]
    assert sorted(rows_of(near_duplicates(spark, sample_dir))) == sorted(expected)
