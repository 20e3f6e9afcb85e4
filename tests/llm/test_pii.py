"""Test PII patterns against reference regexes, and the CRF against exact enumeration and held-out examples.

All names, numbers, addresses and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import replace
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citelake.llm.blocks import Block
from citelake.llm.crf import Crf, Graph
from citelake.llm.inputs import read_table
from citelake.llm.pii import (
    Tagger,
    bootstrap_tagger,
    find_personal_data,
    fit_tagger,
    redact_personal_data,
)
from citelake.llm.pii_examples import generate_synthetic_examples
from citelake.llm.pii_graph import Tokens
from citelake.llm.pii_patterns import PATTERN_KINDS, passes_luhn, find_pattern_mentions
from citelake.llm.queries import pii_spans
from tests.comparing import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    run_with_passage_size,
    generate_long_text,
    measure_memory_per_byte,
    generate_prose,
    table,
    with_conflicting_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def reference_pii_spans(text: str) -> list[tuple]:
    def is_valid_match(kind: str, matched_text: str) -> bool:
        digits = re.sub("[^0-9]", "", matched_text)
        if kind == "ip":
            return max(map(int, matched_text.split("."))) <= 255
        if kind == "card":
            return 12 <= len(digits) <= 19 and passes_luhn(digits)
        return kind == "email" or 9 <= len(digits) <= 15

    matches = [
        (match, kind)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        [
            (*match.span(), kind)
            for match, kind in matches
            if is_valid_match(kind, match[0])
        ],
        key=lambda span: span[0],
    )


def get_added_mentions(tagger: Tagger, text: str) -> list[str]:
    ((_, _, added_spans),) = tagger.tag(Block.of(pa.array([text])))
    return [f"{kind} {text[start:end]}" for start, end, kind in added_spans]


@pytest.fixture(scope="module")
def tagger(spark):
    return bootstrap_tagger(
        make_documents(
            spark,
            [
                *EDGE_CASE_TEXTS,
                *(generate_prose(Random(seed), 200) for seed in range(100)),
            ],
        )
    )


@settings(deadline=None, database=None, max_examples=1500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@@.._+- ()01é٣",
                "b.c",
                "255",
                "256",
                "0001",
                ".1.2",
                "4111",
                "411111111117",
            ]
        )
    )
)
def test_pattern_mentions_match_reference_regexes(fragments):
    assert find_pattern_mentions("".join(fragments)) == reference_pii_spans(
        "".join(fragments)
    )


def test_luhn_check_and_long_repetitive_inputs():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")
    assert all(
        find_pattern_mentions(fragment * 500_000) == []
        for fragment in ("a", "1", "1 ", "a@", "+1 ", "999.")
    )


def test_belief_propagation_is_exact_on_tree_and_approximate_on_cycle():
    rng = np.random.default_rng(1)
    crf = Crf(rng.normal(size=(3, 4)).astype(np.float32), np.float32([0.9, 0.6]))
    for skip_edges, tolerance in (([], 1e-5), ([(0, 3)], 1e-2)):
        edges = [[(0, 1), (1, 2), (2, 3)], skip_edges]
        exact = np.zeros((3, 4))
        for labels in product(range(3), repeat=4):
            pairwise_score = -sum(
                crf.penalties[kind] * (labels[a] != labels[b])
                for kind in (0, 1)
                for a, b in edges[kind]
            )
            exact[labels, range(4)] += np.exp(
                pairwise_score + crf.unary[labels, range(4)].sum()
            )
        graph = Graph(
            np.arange(4)[None],
            np.ones(4),
            [np.array(edge_list, int).reshape(-1, 2).T for edge_list in edges],
        )
        assert crf.beliefs(graph) == pytest.approx(
            exact / exact.sum(axis=0), abs=tolerance
        )


@pytest.mark.parametrize(
    ("announcement", "announced", "repeat"),
    [
        ("Ask Dr. Ada Quill about it.", ["name Ada Quill"], "name QUILL"),
        ("my name is Jo Marsh.", ["name Jo Marsh"], "name Marsh"),
        (
            "set password=tr0ubadour3 first.",
            ["secret tr0ubadour3"],
            "secret tr0ubadour3",
        ),
        ("call +1 (202) 555-0142 today.", [], "phone 555.0142"),
        ("my password is swordfish.", ["secret swordfish"], "secret swordfish"),
        ("my name is alice.", ["name alice"], "name alice"),
        ("Ask Dr. Li about it.", ["name Li"], "name Li"),
    ],
)
def test_detecting_distant_repeat_requires_skip_edge(
    tagger, announcement, announced, repeat
):
    repeat_text = f" {generate_prose(Random(16), 500)} then {repeat.split()[1]} again."
    assert get_added_mentions(tagger, announcement + repeat_text) == [
        *announced,
        repeat,
    ]
    assert (
        get_added_mentions(tagger, repeat_text * 30 + " " + announcement)
        == [repeat] * 30 + announced
    )
    assert get_added_mentions(tagger, repeat_text * 30) == []
    linear_chain_crf = replace(
        tagger.field, penalties=tagger.field.penalties * np.float32([1, 1, 0, 0])
    )
    assert (
        repeat
        not in get_added_mentions(Tagger(linear_chain_crf), announcement + repeat_text)[
            len(announced) :
        ]
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "the password is not set, the name is required and the token is the same, is it not",
            [],
        ),
        ("the name of a dear friend and the password field of a form", []),
        ("Ask Mr. He whether he knows.", ["name He"]),
        ("call +1 (202) 555-0142 about item 1 today", []),
        (
            "we name marsh plants with Dr. Marsh, as Marsh asked",
            ["name marsh", "name Marsh", "name Marsh"],
        ),
    ],
)
def test_common_words_near_cues_cause_no_false_positives_or_negatives(
    tagger, text, expected
):
    assert get_added_mentions(tagger, text) == expected


def test_passage_splitting_preserves_spans_and_bounds_memory(tagger):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            text
            for text, _ in generate_synthetic_examples(
                [generate_prose(Random(1), 100)], 10
            )
        ),
        *EDGE_CASE_TEXTS,
    ]
    unsplit_result, *split_results = (
        run_with_passage_size(tagger.tag, texts, size) for size in (10**6, 0, 7, 100)
    )
    assert split_results == [unsplit_result] * 3
    assert measure_memory_per_byte(tagger.tag) < 25


def test_recall_and_precision_on_held_out_synthetic_mentions(tagger):
    texts, true_spans = zip(
        *generate_synthetic_examples(
            [generate_prose(Random(seed), 100) for seed in range(500, 600)], 300
        )
    )
    block = Block.of(pa.array(texts))
    tokens = Tokens.of(block)
    predicted = tokens.labelled(
        [
            pattern_spans + added_spans
            for _, pattern_spans, added_spans in tagger.tag(block)
        ]
    )
    expected = tokens.labelled(true_spans)
    assert (
        np.mean((predicted == expected)[expected > 0]) > 0.97
        and np.mean((predicted == expected)[predicted > 0]) > 0.97
    )


def test_redaction_changes_only_rows_containing_pii(spark, tagger):
    texts = [
        *EDGE_CASE_TEXTS,
        "😀 a@b.example, 10.0.0.1@c.example and Mrs Öberg",
        generate_long_text() + " 192.0.2.7",
    ]
    rows = [(None, text, -1) for text in texts * 2]
    docs_df = with_conflicting_columns(
        table(spark, "doc_id long, text string, n_chars long", rows)
    )
    redacted_texts = [
        "😀 [EMAIL], [EMAIL] and Mrs [NAME]",
        generate_long_text() + " [IP]",
    ]
    expected = [(text, -1) for text in EDGE_CASE_TEXTS] + [
        (text, len(text)) for text in redacted_texts
    ]
    redacted_df = redact_personal_data(docs_df, tagger)
    assert rows_of(redacted_df, "text", "n_chars") == expected * 2
    assert redacted_df.dtypes == docs_df.dtypes
    spans = [
        list(map(tuple, doc_spans))
        for (doc_spans,) in rows_of(find_personal_data(docs_df, tagger), "spans")
    ]
    assert spans[:10] == [[]] * 10
    assert spans[10] == [
        ("email", 2, 13, True),
        ("email", 15, 33, True),
        ("ip", 15, 23, True),
        ("name", 42, 47, False),
    ]


def test_learns_name_without_cue_from_annotations(spark):
    prefixes = [
        generate_prose(Random(seed), 30) + separator
        for seed, separator in enumerate(["\n", " with ", ", "] * 10)
    ]
    rows = [
        (f"{prefix}Zorblat left.", [("name", len(prefix), len(prefix) + 7)])
        for prefix in prefixes
    ] + [("Nobody.", None)]
    annotated_df = table(
        spark,
        "text string, spans array<struct<kind: string, start: long, end: long>>",
        rows,
    )
    assert get_added_mentions(
        fit_tagger(annotated_df), "Yesterday we met Zorblat there."
    ) == ["name Zorblat"]


@pytest.mark.parametrize(
    ("cue", "names", "asked"),
    [("with", ["zorblat"], "zorblat"), ("dear", "bcdfghjklm", "quill")],
)
def test_learns_lowercase_names_from_annotations(spark, cue, names, asked):
    examples = [
        (f"{generate_prose(Random(seed), 30)} {cue} ", names[seed % len(names)])
        for seed in range(30)
    ]
    rows = [
        (f"{prefix}{name} left.", [("name", len(prefix), len(prefix + name))])
        for prefix, name in examples
    ]
    annotated_df = table(
        spark,
        "text string, spans array<struct<kind: string, start: long, end: long>>",
        rows,
    )
    assert get_added_mentions(
        fit_tagger(annotated_df), f"then we met {cue} {asked} there."
    ) == [f"name {asked}"]


def test_empty_input_returns_no_spans(spark):
    empty_df = make_documents(spark, [])
    assert find_personal_data(empty_df, bootstrap_tagger(empty_df)).collect() == []


def test_sample_spans_match_reference(spark, sample_dir):
    texts = collect_by_id(read_table(spark, sample_dir, "documents"), "text")
    for row in pii_spans(spark, sample_dir).collect():
        text = texts.pop(row.doc_id)
        pattern_spans = [
            f"{kind}:{start}:{end}" for start, end, kind in reference_pii_spans(text)
        ]
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in pattern_spans)
            for kind in PATTERN_KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        )
        assert set(pattern_spans) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(
            pattern_spans or re.search('token = "|password=', text)
        )
    assert not texts
