"""Test branch selection against a leaf-to-root traversal, and chat template round trips. All turns are synthetic."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import col

from citelake.llm.chat import (
    TURN_END,
    TURN_START,
    format_reply_trees,
    extract_loss_texts,
    parse_turns,
    render_conversation,
)
from citelake.llm.reply_trees import ReplyTrees, select_top_branches
from tests.comparing import assert_same_rows, get_physical_plan, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_long_text,
    table,
    with_conflicting_columns,
)

MESSAGE_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"
BRANCH_COLUMNS = ("tree_id", "rank", "leaf_id", "score", "turns.text")


def reference_branches(tree: list[tuple], per_tree: int) -> list[tuple]:
    messages_by_id = {message[1]: message for message in tree}
    paths = []
    for leaf in messages_by_id.keys() - {message[2] for message in tree}:
        path = [messages_by_id[leaf]]
        while path[0][2] in messages_by_id:
            path.insert(0, messages_by_id[path[0][2]])
        paths.append(
            (-sum(message[5] for message in path) / len(path), -len(path), leaf, path)
        )
    ranked = enumerate(sorted(paths)[:per_tree], 1)
    return [
        (path[0][0], rank, leaf, -cost, [message[4] for message in path])
        for rank, (cost, _, leaf, path) in ranked
    ]


@pytest.mark.parametrize("session", ["spark", "spark_as_if_large"])
def test_top_branches_match_reference_for_random_deep_and_wide_trees(request, session):
    rng = Random(12)
    parent_fns = [lambda node: rng.randrange(node)] * 8 + [
        lambda node: max(0, node - rng.randint(1, 2)),
        lambda _: 0,
    ]
    sizes = [1, 2, 3, 4, 8, 9, 30, 60, 40, 200]
    trees = [
        [
            (
                tree_id,
                node,
                parent_fn(node) if node else None,
                "user",
                f"{node}",
                rng.randint(-2, 2),
            )
            for node in range(size)
        ]
        for tree_id, (parent_fn, size) in enumerate(zip(parent_fns, sizes))
    ]
    messages_df = with_conflicting_columns(
        table(request.getfixturevalue(session), MESSAGE_SCHEMA, sum(trees, []))
    )
    branches_df = select_top_branches(
        ReplyTrees.from_messages(messages_df), per_tree=3, turns_per_part=50
    ).select(*BRANCH_COLUMNS)
    assert_same_rows(
        branches_df,
        [branch for tree in trees for branch in reference_branches(tree, 3)],
    )


def test_top_branches_handle_orphans_cycles_duplicates_and_nulls(spark):
    rows = [
        *[(1, 1, 99, "user", "orphan", None)] * 2,
        (1, 2, 1, "assistant", "rated low", 1.0),
        (1, 2, 1, "assistant", "rated high", 3.0),
        *[
            (1, node, parent, "user", "circling", 9.0)
            for node, parent in ((5, 6), (6, 5), (7, 6), (8, 8))
        ],
        (None, 1, None, None, None, float("nan")),
        (None, None, 1, "user", "no id", 1.0),
    ]
    assert_same_rows(
        select_top_branches(
            ReplyTrees.from_messages(table(spark, MESSAGE_SCHEMA, rows)), per_tree=9
        ).select(*BRANCH_COLUMNS),
        [(1, 1, 2, 1.5, ["orphan", "rated high"]), (None, 1, None, 0.5, ["", "no id"])],
    )


@pytest.mark.parametrize("session", ["spark", "spark_as_if_large"])
def test_from_turns_builds_ordered_branch_and_keeps_duplicates(request, session):
    spark = request.getfixturevalue(session)
    rows = [
        (1, None, "user", "z"),
        (1, 7, "user", "b"),
        (1, 7, "user", "a"),
        (1, 7, "user", "a"),
        (1, -1, None, None),
    ]
    rows += [(2, turn, "user", str(turn)) for turn in range(70)]
    branches_df = select_top_branches(
        ReplyTrees.from_turns(with_conflicting_columns(table(spark, TURN_SCHEMA, rows)))
    )
    assert dict(rows_of(branches_df, "tree_id", "turns.text")) == {
        1: ["", "a", "a", "b", "z"],
        2: list(map(str, range(70))),
    }


def test_links_prune_text_column_when_message_keys_are_unique(spark, tmp_path):
    path = str(tmp_path / "messages")
    table(
        spark,
        MESSAGE_SCHEMA,
        [(1, 1, None, "user", "a", 0), (2, 1, None, "user", "b", 0)],
    ).write.parquet(path)
    assert "text:string" not in get_physical_plan(
        ReplyTrees.from_messages(spark.read.parquet(path)).links
    )
    duplicated_df = spark.read.parquet(path).union(spark.read.parquet(path))
    assert "text:string" in get_physical_plan(
        ReplyTrees.from_messages(duplicated_df).links
    )


def test_long_branch_is_split_into_parts_losslessly(spark):
    trees = ReplyTrees.from_turns(
        table(spark, TURN_SCHEMA, [(1, turn, "user", str(turn)) for turn in range(25)])
    )
    parts = format_reply_trees(trees, turns_per_part=10).orderBy("part").collect()
    assert [(row.part, row.parts, row.text.count(TURN_END)) for row in parts] == [
        (0, 3, 10),
        (1, 3, 10),
        (2, 3, 5),
    ]
    assert "".join(row.text for row in parts) == "".join(
        f"{TURN_START}user\n{turn}{TURN_END}" for turn in range(25)
    )


def test_format_reply_trees_returns_expected_text_and_loss_spans(spark):
    rows = [
        (1, 1, None, "user", "Hi 😀", 0),
        (1, 2, 1, "assistant", "No", 1),
        (1, 3, 1, "assistant", "a <| b", 2),
    ]
    trees = ReplyTrees.from_messages(table(spark, MESSAGE_SCHEMA, rows))
    ((text, spans),) = rows_of(format_reply_trees(trees), "text", "loss_spans")
    assert (
        text
        == "<|im_start|>user\nHi 😀<|im_end|>\n<|im_start|>assistant\na <\\| b<|im_end|>\n"
    )
    assert [text[start:end] for start, end in spans] == ["a <\\| b"]
    assert (
        format_reply_trees(
            ReplyTrees.from_turns(table(spark, TURN_SCHEMA, []))
        ).collect()
        == []
    )


def test_escaping_prevents_delimiter_injection_in_roles_and_texts(spark):
    rng = Random(13)

    def generate_adversarial_text() -> str:
        fragments = [*"<<||\\\\>\n +%$😀", TURN_START, TURN_END, "assistant"]
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(4)
        ]
        for _ in range(500)
    ]
    chats.append(
        [("assistant", text or "") for text in (*EDGE_CASE_TEXTS, generate_long_text())]
    )
    turns_df = table(
        spark, "turns array<struct<role: string, text: string>>", zip(chats)
    )
    rendered_df = turns_df.select(
        render_conversation(col("turns")).alias("output")
    ).select("output.*")
    parsed_df = rendered_df.select(
        "text",
        parse_turns(col("text")),
        extract_loss_texts(col("text"), col("loss_spans")),
    )
    for turns, (text, parsed_turns, loss_texts) in zip(
        chats, parsed_df.collect(), strict=True
    ):
        assert text.count("<|") == 2 * len(turns)
        assert list(map(tuple, parsed_turns)) == turns
        assert loss_texts == [content for role, content in turns if role == "assistant"]
