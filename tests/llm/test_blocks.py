"""Tests for the array helpers and training data sampling."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from citelake.llm.blocks import SPACE, Block, iter_blocks, per_text
from citelake.llm.training import SampleLimits, SparseRows, sample_per_label
from tests.comparing import rows_of
from tests.llm.corpus import table

TEXTS = st.lists(st.none() | st.text("ab é😀", max_size=12), max_size=8)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 30))
def test_iter_blocks_preserves_texts_and_order(texts, block_size):
    blocks = iter_blocks(pa.array(["skipped", *texts], pa.string())[1:], block_size)
    assert [text for block in blocks for text in block.texts()] == [
        text or "" for text in texts
    ]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    code_points = Block.of(pa.array(texts, pa.string())).code_points()
    words = code_points.runs(code_points.units > SPACE)
    expected = [re.findall(r"\S+", text or "") for text in texts]
    assert words.per_text.tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), code_points.hashes(words.starts, words.ends)))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_hash_is_independent_of_other_texts_in_block():
    single_block = Block.of(pa.array(["word"]))
    multi_block = Block.of(pa.array(["a longer text", "word"]))
    assert single_block.hashes(np.array([0]), np.array([4])) == multi_block.hashes(
        np.array([14]), np.array([18])
    )


def test_sparse_multiplication_matches_dense():
    sparse = SparseRows.counting(
        np.array([0, 2, 2, 2]), np.array([3, 1, 1, 0]), 4, bits=2
    )
    dense = np.array([[0, 0, 0, 1], [0] * 4, [1, 2, 0, 0], [0] * 4])
    weights = np.arange(8.0).reshape(4, 2)
    assert np.array_equal(sparse.times(weights), dense @ weights)
    assert np.array_equal(sparse.times(weights[:, 1]), dense @ weights[:, 1])
    assert np.array_equal(sparse.weighted_sum(weights[:, 1], 4), weights[:, 1] @ dense)


def test_invalid_utf8_bytes_are_replaced(spark):
    # Deliberately invalid UTF-8.
    invalid_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert rows_of(
        invalid_df.select(
            per_text(lambda block: pa.array(block.texts()), "string", "text")
        )
    ) == [("a�b",)]


def test_sample_per_label_respects_limits_and_deduplicates(spark, spark_as_if_large):
    rows = (
        [("many", f"{i:05}") for i in range(900)]
        + [("few", "copy")] * 500
        + [("few", None), (None, "x")]
    )
    rows += [("long", f"{i:0100}") for i in range(30)]

    def collect_sample(session, input_rows):
        labelled_df = table(session, "label string, text string", input_rows)
        return sorted(
            rows_of(
                sample_per_label(labelled_df, SampleLimits(texts=20, text_bytes=250))
            )
        )

    sample = collect_sample(spark, rows)
    assert [label for label, *_ in sample] == ["few"] + ["long"] * 3 + ["many"] * 20
    assert sample == collect_sample(spark_as_if_large, reversed(rows))
