"""Test that token ids match the reference tokenizer and that sequence packing round-trips exactly."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from citelake.llm.blocks import lengths_to_offsets
from citelake.llm.chat import render_conversation
from citelake.llm.inputs import read_table
from citelake.llm.packing import (
    SequenceLimits,
    pack,
    pack_conversations,
    pack_documents,
    pack_instructions,
    plan_sequences,
    unpack,
)
from citelake.llm.queries import packed_documents
from citelake.llm.tokens import ID_TYPE, TokenizerFile
from tests.comparing import get_physical_plan, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_long_text,
    generate_prose,
    table,
    with_conflicting_columns,
)


def numbers(ids: bytes) -> list[int]:
    return np.frombuffer(ids, ID_TYPE).tolist()


def pack_examples(
    examples: list[tuple[int, int]], limits: SequenceLimits
) -> tuple[list, np.ndarray, np.ndarray]:
    """Pack examples given as (non-loss, loss) token counts and return the sequences, offsets and loss mask."""
    mask = np.array(
        [
            has_loss
            for non_loss_tokens, loss_tokens in examples
            for has_loss in [False] * non_loss_tokens + [True] * loss_tokens
        ],
        bool,
    )
    offsets = lengths_to_offsets(
        np.array([sum(example) for example in examples], np.int64)
    )
    return list(plan_sequences(offsets, mask, limits)), offsets, mask


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer_on_full_texts(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = Random(2)
    fragments = [
        *"   \n\t\x1c\x85\xa0  　aé字7.'",
        "'s",
        "'ll",
        "<|endoftext|>",
        "«",
        "…",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 30_000,
        *("".join(rng.choices(fragments, k=25)) for _ in range(2000)),
    ]
    actual = TokenizerFile(path).encoder()(pa.array(texts))
    expected = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert list(map(numbers, actual)) == [encoded.ids for encoded in expected]


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=25),
    st.builds(
        SequenceLimits,
        st.integers(1, 40),
        st.integers(1, 5),
        st.integers(1, 40),
        st.none() | st.integers(1, 9),
    ),
)
def test_each_token_is_packed_once_within_sequence_limits(examples, limits):
    sequences, offsets, mask = pack_examples(examples, limits)
    segments = sorted(segment for sequence in sequences for segment in sequence)
    assert [
        position for start, end in segments for position in range(start, end)
    ] == list(range(len(mask)))
    assert all(
        start < end and not ((start < offsets) & (offsets < end)).any()
        for start, end in segments
    )
    for sequence in sequences:
        usage = np.sum(
            [(end - start, 1, mask[start:end].sum()) for start, end in sequence], axis=0
        )
        assert (usage <= limits.capacity).all()
    for (non_loss_tokens, loss_tokens), start in zip(examples, offsets):
        if (
            limits.fill_gaps_from is None
            and 0 < non_loss_tokens + loss_tokens <= limits.tokens
            and loss_tokens <= limits.loss_tokens
        ):
            assert (start, start + non_loss_tokens + loss_tokens) in segments


def test_pairs_examples_with_high_and_low_loss_token_counts():
    sequences, _, mask = pack_examples(
        [(45, 5)] * 20 + [(5, 45)] * 20, SequenceLimits(tokens=100, loss_tokens=50)
    )
    assert [
        [mask[start:end].sum() for start, end in segments] for segments in sequences
    ] == [[45, 5]] * 20


def test_documents_round_trip_through_pack_and_unpack(spark, tokenizer_file):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_long_text(),
        *(generate_prose(Random(size), size) for size in range(1, 300, 7)),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, texts))
    sequences_df = pack_documents(
        docs_df, tokenizer_file, 7, SequenceLimits(tokens=512, fill_gaps_from=8)
    )
    unpacked_ids = defaultdict(list)
    for segment in unpack(sequences_df).orderBy("start").collect():
        assert segment.start == len(unpacked_ids[segment.doc_id])
        unpacked_ids[segment.doc_id] += numbers(segment.ids)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    assert unpacked_ids == {
        doc_id: tokenizer.encode(text or "").ids + [7]
        for doc_id, text in enumerate(texts)
    }
    assert "Exchange" not in get_physical_plan(sequences_df)


def test_loss_mask_excludes_prompts_and_padding(spark, tokenizer_file):
    instructions_df = table(
        spark,
        "doc_id long, prompt string, response string",
        [(1, "Say hello", " Hello"), (2, None, None)],
    )
    (sequence,) = pack_instructions(
        instructions_df.coalesce(1),
        tokenizer_file,
        50256,
        SequenceLimits(tokens=7),
        pad_id=9,
    ).collect()
    assert numbers(sequence.ids) == [25515, 23748, 18435, 50256, 50256, 9, 9]
    assert list(sequence.loss_mask) == [0, 0, 1, 1, 1, 0, 0]


def test_pack_conversations_preserves_loss_mask_within_sequence_limits(
    spark, tokenizer_file
):
    # The chat turns are synthetic.
    rng = Random(19)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    limits = SequenceLimits(400, 3, loss_tokens=120)
    chats = [
        [
            (role, "😀 " + generate_prose(rng, rng.randrange(25)))
            for role in ("user", "assistant")
        ]
        for _ in range(60)
    ]
    turns_df = table(
        spark,
        "doc_id long, turns array<struct<role: string, text: string>>",
        enumerate(chats),
    )
    rendered_df = turns_df.select(
        "doc_id", render_conversation(col("turns")).alias("output")
    ).select("doc_id", "output.*")
    decoded_texts, loss_texts = {}, {}
    for sequence in pack_conversations(
        with_conflicting_columns(rendered_df), tokenizer_file, 50256, limits
    ).collect():
        ids = np.frombuffer(sequence.ids, ID_TYPE)
        mask = np.frombuffer(sequence.loss_mask, bool)
        assert (
            mask.sum() <= limits.loss_tokens
            and len(sequence.segments) <= limits.segments
        )
        for segment in sequence.segments:
            span = slice(segment.offset, segment.offset + segment.length)
            decoded_texts[segment.doc_id], loss_texts[segment.doc_id] = map(
                tokenizer.decode, (ids[span], ids[span][mask[span]])
            )
    assert decoded_texts == collect_by_id(rendered_df, "text")
    assert loss_texts == {
        doc_id: response for doc_id, (_, (_, response)) in enumerate(chats)
    }


def test_loss_mask_covers_only_eos_when_text_or_spans_are_missing(
    spark, tokenizer_file
):
    schema = (
        "doc_id long, text string, loss_spans array<struct<start: long, end: long>>"
    )
    conversations_df = table(
        spark, schema, [(1, "Hello", None), (None, None, [])]
    ).coalesce(1)
    (sequence,) = pack_conversations(
        conversations_df, tokenizer_file, 50256, SequenceLimits(tokens=3)
    ).collect()
    assert (numbers(sequence.ids), list(sequence.loss_mask)) == (
        [15496, 50256, 50256],
        [0, 1, 1],
    )
    assert (
        pack_conversations(table(spark, schema, []), tokenizer_file, 50256).collect()
        == []
    )


def test_handles_nulls_duplicates_empty_input_and_invalid_limits(spark):
    schema = "doc_id long, ids binary, loss_mask binary"
    single_token = np.array([5], ID_TYPE).tobytes()
    rows = [
        (1, single_token, None),
        (1, single_token, None),
        (None, single_token, b"\x00"),
        (2, None, None),
        (3, b"", b""),
    ]
    assert sorted(
        rows_of(unpack(pack(table(spark, schema, rows))), "doc_id"), key=str
    ) == [(1,), (1,), (None,)]
    assert (
        pack(table(spark, schema, [])).collect()
        == pack(table(spark, schema, rows[3:])).collect()
        == []
    )
    with pytest.raises(ValueError, match="at least 1"):
        SequenceLimits(loss_tokens=0)


def test_packing_is_independent_of_row_order_within_partition(spark, tokenizer_file):
    rows = [
        (doc_id, generate_prose(Random(doc_id), doc_id % 20)) for doc_id in range(60)
    ]
    input_dfs = (
        table(spark, "doc_id long, text string", ordered_rows).coalesce(1)
        for ordered_rows in (rows, rows[::-1])
    )
    forward_result, reversed_result = (
        pack_documents(df, tokenizer_file, 0, SequenceLimits(64)).collect()
        for df in input_dfs
    )
    assert forward_result == reversed_result


def test_sample_data_packs_contiguously_with_low_padding(
    spark, sample_dir, tokenizer_file
):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    sequence_lengths = defaultdict(int)
    texts = collect_by_id(read_table(spark, sample_dir, "documents"), "text")
    ids = {
        doc_id: np.array(tokenizer.encode(text).ids + [0], ID_TYPE)
        for doc_id, text in texts.items()
    }
    for segment in packed_documents(spark, sample_dir).orderBy("offset").collect():
        assert (segment.offset, segment.doc_tokens) == (
            sequence_lengths[segment.sequence_id],
            len(ids[segment.doc_id]),
        )
        assert segment.ids_crc32 == zlib.crc32(
            ids[segment.doc_id][segment.start : segment.start + segment.length]
        )
        sequence_lengths[segment.sequence_id] += segment.length
    assert (
        sum(sequence_lengths.values())
        == sum(map(len, ids.values()))
        > 0.98 * 1024 * len(sequence_lengths)
    )
