"""Test paragraph sketch subtraction and decoding (peeling) against Python set differences."""

from __future__ import annotations

import re
from random import Random

import pytest
import xxhash
from pyspark.sql.functions import col

from citelake.llm import fingerprints
from citelake.llm.fingerprints import (
    DEFAULT_SKETCH_WIDTH,
    compare_versions,
    fingerprint_documents,
)
from tests.comparing import get_physical_plan, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    table,
    with_conflicting_columns,
)

VERSION_PAIR_SCHEMA = "old string, new string"


def hash_paragraphs(text: str | None) -> set[int]:
    paragraphs = {line.strip(" ") for line in re.split("[\r\n]", text or "")} - {""}
    return {
        int.from_bytes(xxhash.xxh64_digest(paragraph.encode(), 42), "big", signed=True)
        for paragraph in paragraphs
    }


def lines(numbers) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_compare_versions_recovers_exact_paragraph_diff(spark):
    rng = Random(1)
    pairs = [
        (old_text, new_text)
        for old_text in EDGE_CASE_TEXTS
        for new_text in EDGE_CASE_TEXTS
    ]
    pairs += [
        [lines(rng.choices(range(2 * size), k=size)) for _ in "ab"]
        for size in range(1, 150, 2)
    ]
    results = compare_versions(
        table(spark, VERSION_PAIR_SCHEMA, pairs * 2), "old", "new"
    ).collect()
    assert len(results) == 2 * len(pairs)
    for old, new in results:
        before = hash_paragraphs(old.text)
        after = hash_paragraphs(new.text)
        assert (new.change.removed, new.change.added) == (
            sorted(before - after),
            sorted(after - before),
        )
        assert new.change.likeness == pytest.approx(
            len(before & after) / len(before | after) if before | after else 1
        )
        assert (old.fingerprint == new.fingerprint) == (before == after)


def test_sketch_width_scales_with_diff_size_not_document_length(spark):
    pairs = [
        (lines(range(20_000)), lines(range(shift, 20_000 + shift)))
        for shift in (3, 3000)
    ]
    changes = [
        new.change
        for _, new in compare_versions(
            table(spark, VERSION_PAIR_SCHEMA, pairs), "old", "new"
        ).collect()
    ]
    assert [
        (len(change.removed), len(change.added), change.width) for change in changes
    ] == [
        (3, 3, DEFAULT_SKETCH_WIDTH),
        (3000, 3000, DEFAULT_SKETCH_WIDTH * 4**4),
    ]


def test_stored_fingerprints_decode_small_diff_and_flag_large_diff_as_incomplete(spark):
    texts = [lines(range(500)), lines([*range(499), 777]), lines(range(250, 750)), None]
    stored = [
        fingerprint
        for _, fingerprint in sorted(
            fingerprint_documents(make_documents(spark, texts)).collect()
        )
    ]
    assert stored[0].count(" ") < fingerprints.SKETCH_DEPTH * DEFAULT_SKETCH_WIDTH
    sketches = fingerprints.deserialize_sketch(
        col("old")
    ), fingerprints.deserialize_sketch(col("new"))
    pairs_df = table(
        spark,
        VERSION_PAIR_SCHEMA,
        [(stored[0], stored[1]), (stored[0], stored[2]), (stored[3], stored[3])],
    )
    (small_diff,), (large_diff,), (empty_diff,) = pairs_df.select(
        fingerprints.peel_sketch(fingerprints.subtract_sketches(*sketches))
    ).collect()
    assert (set(small_diff.removed), set(small_diff.added)) == (
        hash_paragraphs(lines([499])),
        hash_paragraphs(lines([777])),
    )
    assert (small_diff.complete, large_diff.complete, empty_diff.complete) == (
        True,
        False,
        True,
    )


def test_compare_versions_preserves_columns_without_shuffle_or_python_udfs(spark):
    pairs_df = with_conflicting_columns(
        table(spark, VERSION_PAIR_SCHEMA, [("a\nb", "b\n\n a ")])
    )
    result_df = compare_versions(pairs_df, "old", "new")
    assert result_df.columns == pairs_df.columns
    assert rows_of(result_df, "new.change.likeness", "fingerprint") == [
        (1.0, "fingerprint")
    ]
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result_df))


def test_empty_input_produces_no_fingerprints(spark):
    assert fingerprint_documents(make_documents(spark, [])).collect() == []
