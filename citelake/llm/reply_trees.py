"""Select the top-scoring conversations from reply trees, using self-joins for pointer jumping (binary lifting).

A *branch* is the path of messages from a root to a leaf.

1. Each message starts with a jump of length 1 to its parent. Each self-join doubles the jump length, so a thread
   of a million replies takes twenty joins. Each jump table is smaller than the previous one.
2. Every leaf is traversed to its root using the longest jumps that fit, accumulating its branch's length and score.
3. Branches are ranked within each tree.
4. Only the selected branches are expanded into messages, and only then are they joined to the message texts.

No step collects a large tree in one task, and joins handle skew from messages with many replies. A selected branch is
one row, unless it exceeds `turns_per_part` turns: it is then split into consecutive parts built by different tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    first,
    floor,
    inline,
    isnull,
    left,
    lit,
    md5,
    nanvl,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
    when,
    zeroifnull,
)

from citelake.llm.columns import make_struct
from citelake.scaling.grouping import first_per_key
from citelake.scaling.joins import join_lookup
from citelake.scaling.ranking import rank_within_key, top_per_key
from citelake.sources.scratch import SizedFrame, StagedTable, stage, stage_table

TURNS_PER_PART = 1024

_PREFIX_LENGTH = 16


def _turn_struct() -> Column:
    return struct(*(coalesce(name, lit("")).alias(name) for name in ("role", "text")))


def _tree_key() -> Column:
    """Return a null-safe join key for a tree. Nulls compare equal inside a struct."""
    return struct("tree_id").alias("tree")


def _node_key(message_id: Column) -> Column:
    return make_struct(tree_id=col("tree_id"), message_id=message_id)


def _with_content_key(rows: DataFrame, id_col: Column) -> DataFrame:
    """Add `content`, a compact key that rows in a tree share only if they have the same role and text.

    `id_col` is sufficient unless it has duplicates. A text digest is added only in that case, so the structure of
    trees with unique ids can be computed without reading the text column.
    """
    keyed_df = rows.withColumn("node", _node_key(id_col))
    duplicate_keys = stage(keyed_df.groupBy("node").count().filter(col("count") > 1))
    if not duplicate_keys.count:
        return rows.withColumn("content", make_struct(number=id_col))
    needs_digest = lit(True)
    if duplicate_keys.fits_broadcast:
        keyed_df = keyed_df.join(duplicate_keys.join_side, "node", "left")
        needs_digest = col("count").isNotNull()
    role = _turn_struct()["role"]
    text = _turn_struct()["text"]
    digest = unhex(md5(concat_ws(" ", F.length(role), role, text)))
    variant = make_struct(
        role=role, opening=left(text, lit(_PREFIX_LENGTH)), digest=digest
    )
    return keyed_df.withColumn(
        "content", make_struct(number=id_col, variant=when(needs_digest, variant))
    )


@dataclass(frozen=True)
class ReplyTrees:
    """Reply trees with structure and text stored separately, so that only the structure goes through the self-joins.

    `links` has `tree_id`, `message_id`, `parent_id`, `score` and the `content` key. `bodies` has the role and text
    (`said`) for each `tree` and `content`. A null role or text becomes an empty string, and other columns are ignored.
    """

    links: DataFrame
    bodies: DataFrame

    @classmethod
    def from_messages(cls, messages: DataFrame) -> ReplyTrees:
        """Build trees from rows of `tree_id`, `message_id`, `parent_id`, `role`, `text` and `score`."""
        link_cols = "tree_id", "message_id", "parent_id", "score"
        keyed_df = _with_content_key(
            messages.select(*link_cols, "role", "text"), col("message_id")
        )
        return cls(
            keyed_df.select(*link_cols, "content"),
            keyed_df.select(_tree_key(), "content", _turn_struct().alias("said")),
        )

    @classmethod
    def from_turns(cls, turns: DataFrame) -> ReplyTrees:
        """Build trees from rows of `conv_id`, `turn`, `role` and `text`, where each turn replies to the previous one.

        Null turns sort last. Ties are broken by role, then text prefix, then text digest. Duplicate rows are kept
        as separate turns.
        """
        keyed_df = _with_content_key(
            turns.select(col("conv_id").alias("tree_id"), "turn", "role", "text"),
            col("turn"),
        )
        # Break ties by source partition id, so that even a large group of duplicates can be ranked by several tasks.
        keys = keyed_df.select(
            "tree_id", "content", spark_partition_id().alias("origin")
        )
        ranked_df = rank_within_key(
            keys, ["tree_id"], [isnull("content.number"), "content", "origin"]
        )
        link_exprs = (
            "place AS message_id",
            "nullifzero(place - 1) AS parent_id",
            "0D AS score",
        )
        bodies = keyed_df.select(_tree_key(), "content", _turn_struct().alias("said"))
        return cls(ranked_df.selectExpr("tree_id", *link_exprs, "content"), bodies)


def _build_parent_pointers(links: DataFrame) -> StagedTable:
    """Stage one deduplicated row per message, with its `node` key, parent key (`above`), `score` and `content`."""
    parent_id = col("parent_id").cast(links.schema["message_id"].dataType)
    jumps = links.select(
        _node_key(col("message_id")).alias("node"),
        when(parent_id.isNotNull(), _node_key(parent_id)).alias("above"),
        coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0)).alias("score"),
        "content",
    )
    order_by = [desc("score"), "above", "content"]
    return stage_table(
        first_per_key(jumps, ["node"], order_by, ["above", "score", "content"])
    )


def _to_jump_lookup(jumps: SizedFrame) -> SizedFrame:
    return jumps.select(
        col("node").alias("at"),
        col("above").alias("onward"),
        col("score").alias("gain"),
    )


def _build_jump_tables(
    parent_pointers: StagedTable,
) -> tuple[list[StagedTable], StagedTable]:
    """Return jump tables for lengths 1, 2, 4, ..., and a table of the messages in or descended from a cycle.

    Each doubling drops at least one message from every finite path, so only cyclic paths remain once the count converges.
    """
    jump_tables = [parent_pointers]
    while True:
        first_hops = (
            jump_tables[-1]
            .rows.select("node", "score", col("above").alias("at"))
            .filter("at IS NOT NULL")
        )
        joined_df = join_lookup(first_hops, _to_jump_lookup(jump_tables[-1]), ["at"])
        total_score = (col("score") + col("gain")).alias("score")
        next_table = stage_table(
            joined_df.select("node", col("onward").alias("above"), total_score)
        )
        if next_table.count in (0, jump_tables[-1].count):
            return jump_tables, next_table
        jump_tables.append(next_table)


def _join_jump_tables(
    rows: DataFrame,
    jump_tables: Sequence[SizedFrame],
    step_fn: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """Left-join `rows` to each jump table on `at`, longest jumps first, applying `step_fn` after each join."""
    for level, jumps in reversed(list(enumerate(jump_tables))):
        if not jumps.fits_broadcast:
            rows = stage_table(rows).rows
        rows = step_fn(
            join_lookup(rows, _to_jump_lookup(jumps), ["at"], "left"), 1 << level
        )
    return rows


def _advance_to_ancestor(rows: DataFrame, length: int) -> DataFrame:
    has_jump = col("gain").isNotNull()
    return rows.select(
        "leaf",
        when(has_jump, col("onward")).otherwise(col("at")).alias("at"),
        (col("n_turns") + has_jump.cast("long") * length).alias("n_turns"),
        (col("total") + zeroifnull("gain")).alias("total"),
    )


def _expand_path(rows: DataFrame, length: int) -> DataFrame:
    current = make_struct(at=col("at"), position=col("position"))
    ancestor = make_struct(at=col("onward"), position=col("position") - length)
    return rows.select("branch", inline(array(current, ancestor))).filter(
        col("position") >= 0
    )


def select_top_branches(
    trees: ReplyTrees, per_tree: int = 1, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return each tree's top `per_tree` branches: `tree_id`, `rank`, `leaf_id`, `score` and `turns` (role and text).

    Each row is one part of a branch: `part` is its zero-based index and `parts` is the total number of parts.

    A branch's score is its mean message score. Ties are broken by longer branch, then lower leaf id. A null or NaN
    score counts as 0. A message with a null or missing parent is a root, and messages in or descended from a cycle are
    excluded. Messages are deduplicated by id, keeping the highest score, and null is treated as a regular id. Empty
    input gives an empty result.
    """
    parent_pointers = _build_parent_pointers(trees.links)
    jump_tables, cyclic_nodes = _build_jump_tables(parent_pointers)
    parents = parent_pointers.reduced_to(
        parent_pointers.rows.select(col("above").alias("node")).distinct()
    )
    leaves = parent_pointers.rows.join(parents.join_side, "node", "anti")
    if cyclic_nodes.count:
        leaves = leaves.join(cyclic_nodes.join_side, "node", "anti")

    initial_paths = leaves.selectExpr(
        "node AS leaf", "node AS at", "0L AS n_turns", "0D AS total"
    )
    scored_df = _join_jump_tables(
        initial_paths, jump_tables, _advance_to_ancestor
    ).selectExpr("leaf", "leaf.*", "n_turns", "total / n_turns AS score")
    top_branches = top_per_key(
        scored_df, ["tree_id"], [desc("score"), desc("n_turns"), "message_id"], per_tree
    )

    num_parts = ceil(col("n_turns") / turns_per_part).alias("parts")
    branch = struct(
        "tree_id",
        col("place").alias("rank"),
        col("message_id").alias("leaf_id"),
        "score",
        num_parts,
    )
    top_leaves = top_branches.select(
        branch.alias("branch"),
        col("leaf").alias("at"),
        (col("n_turns") - 1).alias("position"),
    )
    content_keys = parent_pointers.select(col("node").alias("at"), "content")
    expanded_df = join_lookup(
        stage_table(_join_jump_tables(top_leaves, jump_tables, _expand_path)).rows,
        content_keys,
        ["at"],
    )
    positions = expanded_df.select(
        struct("branch.tree_id").alias("tree"), "content", "branch", "position"
    )
    for staged_table in (*jump_tables[1:], cyclic_nodes):
        staged_table.discard()
    return _join_message_texts(positions, trees, turns_per_part)


def _join_message_texts(
    positions: DataFrame, trees: ReplyTrees, turns_per_part: int
) -> DataFrame:
    """Join texts and assemble branches. Trees that fit in one part take one shuffle; larger ones are split across tasks."""

    def group_into_parts(messages: DataFrame) -> DataFrame:
        part = floor(col("position") / turns_per_part).alias("part")
        turns = sort_array(collect_list(struct("position", "said")))["said"].alias(
            "turns"
        )
        return (
            messages.groupBy("tree", "branch", part)
            .agg(turns)
            .select("branch.*", "part", "turns")
        )

    large_trees = stage(
        trees.links.groupBy(_tree_key()).count().filter(col("count") > turns_per_part)
    )
    small_positions, small_bodies = (
        join_lookup(df, large_trees, ["tree"], "anti")
        for df in (positions, trees.bodies)
    )
    combined_df = small_positions.unionByName(
        small_bodies, allowMissingColumns=True
    ).repartition("tree")
    body = first("said", ignorenulls=True).over(Window.partitionBy("tree", "content"))
    small_tree_parts = group_into_parts(
        combined_df.withColumn("said", body).filter(col("position").isNotNull())
    )
    # A literal `parts` lets Spark prune the small trees from queries that filter for multi-part branches.
    small_tree_parts = small_tree_parts.withColumn("parts", lit(1).cast("long"))
    if not large_trees.count:
        return small_tree_parts
    large_positions, large_bodies = (
        join_lookup(df, large_trees, ["tree"], "semi")
        for df in (positions, trees.bodies)
    )
    return small_tree_parts.union(
        group_into_parts(
            join_lookup(large_positions, large_bodies.distinct(), ["tree", "content"])
        )
    )
