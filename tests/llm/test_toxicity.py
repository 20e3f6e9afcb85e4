"""Test the subword toxicity classifier on synthetic insults and held-out documents."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import avg

from citelake.llm.inputs import read_table
from citelake.llm.queries import toxic_documents
from citelake.llm.toxicity import fit_toxicity_model, score_toxicity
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

LABELLED_SCHEMA = "text string, toxic int"

# Synthetic insults, and misspelled variants held out from training.
INSULTS = ("blockhead", "nincompoop", "scoundrel")
MISSPELT_INSULTS = ("blockheaad", "NINCOMP00P", "skoundrel")


def generate_toxic_text(rng: Random, insult: str, num_words: int = 60) -> str:
    return f"{generate_prose(rng, num_words // 2)} {insult} {generate_prose(rng, num_words // 2)} {insult}"


def make_training_rows() -> list[tuple]:
    rng = Random(14)
    rows = [(generate_prose(rng, rng.randint(20, 200)), 0) for _ in range(300)]
    rows += [
        (generate_toxic_text(rng, insult, rng.randint(20, 200)), 1)
        for insult in INSULTS * 20
    ]
    return (
        rows
        + rows[:1] * 200
        + [(None, 1), ("", 0), ("unlabelled", None), ("mislabelled", 7)]
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity_model(
        with_conflicting_columns(table(spark, LABELLED_SCHEMA, make_training_rows()))
    )


def test_flags_unseen_misspellings_but_not_clean_texts(spark, model):
    rng = Random(15)
    texts = [
        generate_toxic_text(rng, insult) for insult in INSULTS + MISSPELT_INSULTS
    ] + [generate_prose(rng, 60) for _ in range(30)]
    predictions = collect_by_id(
        score_toxicity(make_documents(spark, [*texts, generate_long_text()]), model),
        "predicted",
    )
    assert [predictions[doc_id] for doc_id in range(len(predictions))] == [1] * 6 + [
        0
    ] * 31


def test_detects_toxicity_at_end_of_long_text(spark, model):
    text = generate_long_text() + " blockhead" * 10_000
    assert collect_by_id(
        score_toxicity(make_documents(spark, [text]), model), "predicted"
    ) == {0: 1}


def test_passage_splitting_preserves_scores_and_bounds_memory(model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_toxic_text(Random(15), "blockhead"),
        *EDGE_CASE_TEXTS,
    ]
    unsplit_result, *split_results = (
        run_with_passage_size(model.score_block, texts, size)
        for size in (10**6, 0, 7, 100)
    )
    assert split_results == [unsplit_result] * 3
    assert measure_memory_per_byte(model.score_block) < 1


def test_edge_case_and_duplicate_rows_are_scored_independently(spark, model):
    texts = [*EDGE_CASE_TEXTS, "blockhead", *reversed(EDGE_CASE_TEXTS)]
    scores_by_id = collect_by_id(
        score_toxicity(with_conflicting_columns(make_documents(spark, texts)), model),
        "score",
    )
    scores = [scores_by_id[doc_id] for doc_id in range(len(texts))]
    assert scores == pytest.approx(scores[::-1]) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] == scores[1] < 0.5


def test_model_is_independent_of_row_order(spark_as_if_large, model):
    retrained_model = fit_toxicity_model(
        table(spark_as_if_large, LABELLED_SCHEMA, reversed(make_training_rows()))
    )
    assert np.array_equal(
        retrained_model.embeddings, model.embeddings
    ) and np.array_equal(retrained_model.weights, model.weights)


def test_handles_empty_and_single_class_training_data(spark):
    untrained_model = fit_toxicity_model(table(spark, LABELLED_SCHEMA, []))
    docs_df = make_documents(spark, ["anything"])
    assert collect_by_id(score_toxicity(docs_df, untrained_model), "score") == {0: 0.5}
    assert score_toxicity(make_documents(spark, []), untrained_model).collect() == []
    assert collect_by_id(
        score_toxicity(
            docs_df,
            fit_toxicity_model(table(spark, LABELLED_SCHEMA, [("kind words", 0)])),
        ),
        "predicted",
    ) == {0: 0}


def test_recall_and_false_positive_rate_on_held_out_sample(spark, sample_dir):
    scored_df = toxic_documents(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        scored_df.filter("held_out").groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.8 and positive_rate_by_label[0] < 0.04
