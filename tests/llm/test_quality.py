"""Test the label model on simulated votes, and the quality scorer against labels not used in training."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from citelake.llm.blocks import Block
from citelake.llm.heuristics import ABSTAIN, BAD, GOOD, HEURISTICS, ParsedBlock
from citelake.llm.inputs import read_table
from citelake.llm.quality import LabelModel, fit_quality_model, score_quality
from citelake.llm.queries import document_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_long_text,
    generate_prose,
    with_conflicting_columns,
)


def generate_low_quality_texts(rng: Random) -> list[str]:
    """Return one low-quality text for each type of corruption."""
    words = generate_prose(rng, rng.randint(40, 200)).split()
    return [
        "### ".join(words),
        "!! ".join(words).upper(),
        " | ".join(words),
        f"{words[0]} " * len(words),
    ]


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.6, 0.8, 0.7])
    accuracy_on_bad = np.array([0.9, 0.6, 0.8, 0.7, 0.95])
    is_good = rng.random((200_000, 1)) < 0.7
    is_correct = rng.random((len(is_good), 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(
        rng.random(is_correct.shape) < 0.3,
        ABSTAIN,
        np.where(is_correct == is_good, GOOD, BAD),
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert [model.good_share, *model.on_good, *model.on_bad] == pytest.approx(
        [0.7, *accuracy_on_good, *accuracy_on_bad], abs=0.015
    )
    assert np.mean((model.posterior(votes) > 0.5) == is_good.ravel()) > np.mean(
        (votes.sum(axis=1) >= 0) == is_good.ravel()
    )


def test_heuristic_metrics_on_short_text():
    parsed_block = ParsedBlock.of(
        Block.of(
            pa.array(
                [None, "Aa bb bb cc.\nAa bb bb cc. \nAa bb bb cc.\n## dd", "other"]
            )
        )
    )
    assert {
        heuristic.name: heuristic.measure(parsed_block)[1] for heuristic in HEURISTICS
    } == pytest.approx(
        {
            "word_count": 14,
            "word_length": 31 / 14,
            "symbols": 2 / 28,
            "letters": 12 / 14,
            "capitals": np.nan,
            "tidy_words": 13 / 14,
            "monotony": (6 + 30 + 6) / (14 * 13),
            "stutter": 3 / 14,
            "repeated_phrases": 6 / 14,
            "repeated_lines": 12 / 42,
            "finished_lines": 37 / 42,
        },
        nan_ok=True,
    )


def test_rejects_unseen_low_quality_text_despite_low_quality_duplicates_in_training(
    spark,
):
    rng = Random(9)
    training_texts = [
        generate_prose(rng, rng.randint(30, 400)) for _ in range(300)
    ] + sum((generate_low_quality_texts(rng) for _ in range(15)), [])
    model = fit_quality_model(
        with_conflicting_columns(
            make_documents(
                spark, [*training_texts, *EDGE_CASE_TEXTS, *training_texts[-1:] * 180]
            )
        )
    )
    texts = [
        generate_prose(rng, 80),
        generate_long_text(),
        *generate_low_quality_texts(rng),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    scored_rows = (
        score_quality(with_conflicting_columns(make_documents(spark, texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.keep for row in scored_rows[:6]] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert [row.score for row in scored_rows[6:9]] == [0, 0, 0]
    assert [row.score for row in scored_rows[6:16]] == pytest.approx(
        [row.score for row in scored_rows[16:]]
    )
    assert all(0 <= row.score <= 1 and 0 <= row.weak_label <= 1 for row in scored_rows)


def test_empty_training_corpus_gives_neutral_score(spark):
    model = fit_quality_model(make_documents(spark, []))
    assert score_quality(make_documents(spark, []), model).collect() == []
    assert collect_by_id(
        score_quality(make_documents(spark, ["Some words."]), model), "score"
    ) == {0: 0.5}


def test_sample_predictions_match_quality_labels(spark, sample_dir):
    scored_df = document_quality(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    keep_rate_by_label = dict(
        scored_df.groupBy("quality").agg(avg(col("keep").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.98 and keep_rate_by_label[0] < 0.1
