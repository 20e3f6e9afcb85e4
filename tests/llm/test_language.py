"""Tests for language identification on synthetic languages and held-out documents."""

from __future__ import annotations

from base64 import b64encode
from random import Random

import pytest
from pyspark.sql.functions import avg, expr

from citelake.llm.inputs import read_table
from citelake.llm.language import (
    LanguageSettings,
    drop_unknown_languages,
    fit_languages,
    identify_languages,
)
from citelake.llm.queries import document_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents,
    run_with_passage_size,
    generate_long_text,
    measure_memory_per_byte,
    generate_prose,
    table,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"

# One synthetic language uses two scripts. The unseen languages are excluded from training.
SCRIPTS = [
    ("first", SYLLABLES),
    ("second", "gu zé fo ny qui ep jo hä ux ge bü yo".split()),
    ("second", "жу ка ли мо дэ бя ры фе шо цы".split()),
]
UNSEEN_LANGUAGE_SYLLABLES = [
    "aa kk yy ää ss tt ie uo hv lj mp".split(),
    "αβ γη δο λυ μα ξε πι ρω".split(),
]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(3)
    rows = [
        (generate_prose(rng, num_words, syllables), lang)
        for lang, syllables in SCRIPTS
        for num_words in range(3, 400, 5)
    ]
    rows += [(generate_prose(rng, 100), "first")] * 120 + [
        (None, "first"),
        ("123", "digits"),
        ("unlabelled", None),
    ]
    return fit_languages(with_conflicting_columns(table(spark, LABELLED_SCHEMA, rows)))


def predict_languages(spark, model, texts):
    return (
        identify_languages(make_documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )


def test_identifies_and_accepts_known_languages_at_any_text_length(spark, model):
    rng = Random(4)
    cases = [
        (lang, generate_prose(rng, num_words, syllables))
        for lang, syllables in SCRIPTS
        for num_words in (2, 5, 30, 100, 3000)
    ]
    cases.append(("first", generate_long_text().upper()))
    predictions = predict_languages(spark, model, [text for _, text in cases])
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        (lang, False) for lang, _ in cases
    ]
    assert min(row.score for row in predictions[4::5]) > 0.9


def test_rejects_unseen_language_but_reports_nearest_label(spark, model):
    texts = [
        generate_prose(Random(5), num_words, syllables)
        for syllables in UNSEEN_LANGUAGE_SYLLABLES
        for num_words in (30, 300)
    ]
    assert all(
        row.rejected and row.lang_pred in ("first", "second")
        for row in predict_languages(spark, model, texts)
    )


@pytest.mark.parametrize(
    ("texts", "blobs", "copies"), [(300, 1, 1), (300, 1, 50), (3000, 25, 1), (12, 1, 1)]
)
def test_rejects_unseen_languages_despite_long_noisy_training_texts(
    spark, texts, blobs, copies
):
    rng = Random(9)
    # Synthetic noise: base64-encoded random bytes. Using one centroid prevents it from forming its own cluster.
    noise_texts = [
        b64encode(rng.randbytes(22_500)).decode() for _ in range(blobs)
    ] * copies
    training_texts = [generate_prose(rng, rng.randint(20, 300)) for _ in range(texts)]
    labelled_df = table(
        spark,
        LABELLED_SCHEMA,
        [(text, "first") for text in training_texts + noise_texts],
    )
    known_texts = [
        generate_prose(rng, num_words) for num_words in (2, 5, 30, 300, 3000)
    ]
    unseen_texts = [
        generate_prose(rng, num_words, syllables)
        for syllables in UNSEEN_LANGUAGE_SYLLABLES
        for num_words in (30, 300)
    ]
    predictions = predict_languages(
        spark,
        fit_languages(labelled_df, LanguageSettings(centroids=1)),
        [*known_texts, *unseen_texts, noise_texts[0]],
    )
    assert [row.rejected for row in predictions] == [False] * len(known_texts) + [
        True
    ] * (len(unseen_texts) + 1)


def test_accepts_short_text_with_serial_number_after_training_on_large_corpus(spark):
    rng = Random(8)
    model = fit_languages(
        table(
            spark,
            LABELLED_SCHEMA,
            [(generate_prose(rng, 12), "first") for _ in range(20_000)],
        )
    )
    # The serial number is fictitious.
    predictions = predict_languages(
        spark, model, [f"{generate_prose(rng, 12)} QZXJ4FYGQJ" for _ in range(50)]
    )
    assert not any(row.rejected for row in predictions)


def test_only_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == ("first", "second")
    for text, row in zip(
        EDGE_CASE_TEXTS * 2,
        predict_languages(spark, model, EDGE_CASE_TEXTS * 2),
        strict=True,
    ):
        assert (row[1:] == ("und", 0, True)) == (not any(map(str.isalpha, text or "")))
        assert 0 <= row.score <= 1


def test_prediction_is_independent_of_adjacent_rows(spark, model):
    text = generate_prose(Random(6), 8)
    predictions = predict_languages(
        spark,
        model,
        [doc for edge_case in EDGE_CASE_TEXTS for doc in (text, edge_case)],
    )
    assert len({row[1:] for row in predictions[::2]}) == 1


def test_passage_chunking_preserves_predictions_and_bounds_memory(model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(Random(6), 80),
        "ta 1 2 3 4 5 6 7 8 9 re",
        *EDGE_CASE_TEXTS,
    ]
    unchunked, *chunked = (
        run_with_passage_size(model.classify_block, texts, size)
        for size in (10**6, 0, 7, 100)
    )
    assert chunked == [unchunked] * 3
    assert measure_memory_per_byte(model.classify_block) < 1


def test_drop_unknown_languages_leaves_retained_rows_unchanged(spark, model):
    docs_df = with_conflicting_columns(
        make_documents(
            spark,
            [
                generate_prose(Random(7), 50),
                None,
                generate_prose(Random(7), 50, UNSEEN_LANGUAGE_SYLLABLES[1]),
            ],
        )
    )
    assert (
        drop_unknown_languages(docs_df.union(docs_df), model).collect()
        == docs_df.filter("doc_id = 0").collect() * 2
    )


def test_model_without_training_data_predicts_undetermined(spark):
    empty_model = fit_languages(table(spark, LABELLED_SCHEMA, []))
    assert predict_languages(spark, empty_model, ["words", "123"]) == [
        (0, "und", 0, False),
        (1, "und", 0, True),
    ]
    assert predict_languages(spark, empty_model, []) == []


def test_breaks_ties_alphabetically_and_enforces_max_languages(spark):
    tied_df = table(spark, LABELLED_SCHEMA, [("same words", "b"), ("same words", "a")])
    assert (
        predict_languages(spark, fit_languages(tied_df), ["same words"])[0].lang_pred
        == "a"
    )
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_languages(tied_df, LanguageSettings(max_languages=1))


def test_accuracy_and_rejection_rate_on_held_out_sample_data(spark, sample_dir):
    predictions_df = document_languages(spark, sample_dir).filter("held_out")
    scored_df = predictions_df.join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    accuracy, rejection_rate = scored_df.agg(
        avg(expr("int(lang = lang_pred)")), avg(expr("int(rejected)"))
    ).first()
    assert accuracy > 0.98 and rejection_rate < 0.01
