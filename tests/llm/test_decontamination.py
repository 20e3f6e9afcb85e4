"""Test automaton-based contamination detection against a brute-force n-gram search."""

from __future__ import annotations

import hashlib
import re
from random import Random

import pytest

from citelake.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from citelake.llm.inputs import read_table
from citelake.llm.queries import benchmark_overlap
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

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(
    texts: dict, items: list[tuple], size: int = 13
) -> list[tuple]:
    ngram_index, results = {}, []
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - size, 0) + bool(words)):
            ngram_index.setdefault(words[start : start + size], set()).add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, words in sorted(
        (doc_id, tokenize(text)) for doc_id, text in texts.items()
    ):
        spans = [
            (start, start + length)
            for length in lengths
            for start in range(len(words) - length + 1)
        ]
        matches = [
            (start, end) for start, end in spans if words[start:end] in ngram_index
        ]
        num_matched = len({position for match in matches for position in range(*match)})
        item_ids = {
            item_id
            for start, end in matches
            for item_id in ngram_index[words[start:end]]
        } - {None}
        results.append(
            (
                doc_id,
                len(words),
                num_matched,
                sorted(map(str, item_ids)),
                0 < num_matched and 20 * num_matched >= len(words),
            )
        )
    return results


@pytest.mark.parametrize(
    "rule",
    [
        ContaminationRule(window_words=4),
        ContaminationRule(window_words=4, automaton_bytes=300),
    ],
)
def test_finds_all_overlapping_matches_with_single_or_multiple_automata(
    spark_as_if_large, rule
):
    rng = Random(10)

    def generate_text(num_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "ab", "é", "É", "7"]) + rng.choice(" _\n.")
            for _ in range(num_words)
        )

    items = [(item_id, generate_text(rng.randint(3, 9))) for item_id in range(25)]
    items += [(30, None), (31, "?!"), (None, "ab ab"), (32, "one"), *items[:2]]
    texts = [
        *EDGE_CASE_TEXTS,
        "ab",
        "ab",
        *(generate_text(size) for size in range(120)),
    ]
    docs_df = make_documents(spark_as_if_large, texts)
    benchmark_df = table(spark_as_if_large, ITEM_SCHEMA, items)
    expected = reference_contamination(dict(enumerate(texts)), items, size=4)
    assert (
        sorted(
            rows_of(find_contamination(docs_df, benchmark_df, rule=rule).drop("spans"))
        )
        == expected
    )

    wide_df = with_conflicting_columns(docs_df.union(docs_df))
    clean_df = drop_contaminated(
        wide_df, with_conflicting_columns(benchmark_df), rule=rule
    )
    assert sorted(rows_of(clean_df, "doc_id")) == sorted(
        [(doc_id,) for doc_id, *_, is_contaminated in expected if not is_contaminated]
        * 2
    )
    assert clean_df.columns == wide_df.columns


def test_span_offsets_refer_to_original_text(spark):
    benchmark_df = table(
        spark,
        "item_id string, question string, answer string",
        [("q1", "Où est l'île?", "Far away")],
    )
    texts = [
        "😀 é",
        "😀😀 -- OÙ? Où   EST\nl'île ... far, AWAY! île far",
        generate_long_text() + " far-away",
    ]
    result_df = find_contamination(
        make_documents(spark, texts).coalesce(1), benchmark_df, ("question", "answer")
    )
    spans = collect_by_id(result_df, "spans")
    matched_texts = [
        [text[span.start : span.end] for span in spans[doc_id]]
        for doc_id, text in enumerate(texts)
    ]
    assert matched_texts == [[], ["Où   EST\nl'île", "far, AWAY"], ["far-away"]]
    assert "Exchange" not in get_physical_plan(result_df)


def test_five_percent_contamination_threshold_is_inclusive(spark):
    texts = [
        "secret answer " + generate_prose(Random(11), num_words)
        for num_words in (38, 39)
    ]
    assert collect_by_id(
        drop_contaminated(
            make_documents(spark, texts),
            table(spark, ITEM_SCHEMA, [(1, "Secret answer")]),
        ),
        "text",
    ) == {1: texts[1]}


def test_handles_empty_benchmark_or_documents(spark):
    result_df = find_contamination(
        make_documents(spark, ["two words", None]), table(spark, ITEM_SCHEMA, [])
    )
    assert sorted(rows_of(result_df)) == [
        (0, 2, 0, [], [], False),
        (1, 0, 0, [], [], False),
    ]
    assert (
        find_contamination(
            make_documents(spark, []), table(spark, ITEM_SCHEMA, [(1, "word")])
        ).collect()
        == []
    )


def test_benchmark_overlap_matches_reference_on_sample_data(spark, sample_dir):
    texts = collect_by_id(read_table(spark, sample_dir, "documents"), "text")
    benchmark = rows_of(read_table(spark, sample_dir, "benchmark"))
    expected = [
        (
            doc_id,
            num_words,
            num_matched,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for doc_id, num_words, num_matched, item_ids, is_contaminated in reference_contamination(
            texts, benchmark
        )
    ]
    assert sorted(rows_of(benchmark_overlap(spark, sample_dir))) == expected
    assert any(is_contaminated for *_, is_contaminated in expected)
