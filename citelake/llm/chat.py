"""Render conversations as ChatML training text with a loss mask, and parse them back.

A turn is `<|im_start|>role`, a newline, the text, `<|im_end|>` and a newline. Within the text, `<|` is escaped by
inserting a backslash after the `<`, as are `<\\|`, `<\\\\|` and so on. This prevents text from opening or closing a turn,
leaves all other text unchanged, and is reversed by removing one backslash. Roles are percent-encoded.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    length,
    lit,
    regexp_replace,
    split,
    substr,
    substring_index,
    transform,
    url_decode,
)

from citelake.llm.blocks import make_arrow_udf, sanitize_utf8
from citelake.llm.columns import make_struct
from citelake.llm.reply_trees import TURNS_PER_PART, ReplyTrees, select_top_branches

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_TAG_START_PATTERN = re.compile(r"<(\\*\|)")
_ESCAPED_TAG_START_PATTERN = r"<\\(\\*+\|)"

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RENDERED_TYPE = pa.struct({"text": pa.string(), "loss_spans": pa.list_(_SPAN_TYPE)})


def _render(
    turns: Iterable[dict[str, str]], loss_roles: Iterable[str]
) -> tuple[str, list[tuple[int, int]]]:
    rendered_turns, spans, offset = [], [], 0
    for turn in turns:
        header = f"{TURN_START}{quote(turn['role'], safe='')}\n"
        body = _TAG_START_PATTERN.sub(r"<\\\1", turn["text"])
        if turn["role"] in loss_roles:
            spans.append((offset + len(header), offset + len(header) + len(body)))
        rendered_turns.append(header + body + TURN_END)
        offset += len(rendered_turns[-1])
    return "".join(rendered_turns), spans


def render_conversation(
    turns: Column, loss_roles: tuple[str, ...] = ("assistant",)
) -> Column:
    """Render an array of (`role`, `text`) turns as a struct of `text` and `loss_spans` (code points, end-exclusive)."""

    def render_batch(conversations: pa.Array) -> pa.Array:
        return pa.array(
            (
                _render(conversation.as_py(), loss_roles)
                for conversation in conversations
            ),
            _RENDERED_TYPE,
        )

    sanitized = transform(
        turns,
        lambda turn: make_struct(
            role=sanitize_utf8(turn["role"]), text=sanitize_utf8(turn["text"])
        ),
    )
    return make_arrow_udf(
        render_batch,
        "struct<text: string, loss_spans: array<struct<start: long, end: long>>>",
    )(sanitized)


def _unescape(text: Column) -> Column:
    return regexp_replace(text, _ESCAPED_TAG_START_PATTERN, "<$1")


def parse_turns(text: Column) -> Column:
    """Parse a rendered conversation into the original `role` and `text` of each turn."""

    def parse_turn(rendered_turn: Column) -> Column:
        header = substring_index(rendered_turn, "\n", 1)
        role = url_decode(substr(header, lit(len(TURN_START) + 1)))
        return make_struct(
            role=role, text=_unescape(substr(rendered_turn, length(header) + 2))
        )

    return transform(array_remove(split(text, re.escape(TURN_END)), ""), parse_turn)


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Extract and unescape the substrings of a rendered conversation that are covered by `loss_spans`."""

    # Spark locates a code point by scanning from the start of the string, which would be quadratic for long conversations.
    def slice_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = (
            (conversation.as_py(), spans.as_py())
            for conversation, spans in zip(texts, span_lists)
        )
        substrings = (
            [conversation[span["start"] : span["end"]] for span in spans]
            for conversation, spans in rows
        )
        return pa.array(substrings, pa.list_(pa.string()))

    return transform(
        make_arrow_udf(slice_spans, "array<string>")(text, loss_spans), _unescape
    )


def format_reply_trees(
    trees: ReplyTrees,
    branches_per_tree: int = 1,
    loss_roles: tuple[str, ...] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return the rows of `reply_trees.select_top_branches`, with `turns` replaced by `text` and `loss_spans`.

    See that function for branch ranking and the handling of nulls, ties and duplicate rows. A turn with empty text is
    rendered normally, with an empty span. Concatenating the texts of a long branch's parts gives the full conversation.
    """
    branches = select_top_branches(trees, branches_per_tree, turns_per_part)
    return (
        branches.withColumn("turns", render_conversation(col("turns"), loss_roles))
        .select("*", "turns.*")
        .drop("turns")
    )
