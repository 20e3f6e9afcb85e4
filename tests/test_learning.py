"""Tests for the ML models on holdout data, synthetic patterns and degenerate inputs."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, translate, when
from citelake.learning.expected_citations import predict_log_citations
from citelake.learning.fields import predict_fields
from citelake.learning.holdout import is_held_out
from citelake.learning.institution_kinds import kinds_of_institution
from citelake.learning.peers import find_similar_institutions
from citelake.learning.themes import UNASSIGNED, compute_themes_by_year
from citelake.schemas import WORK_SCHEMA
from citelake.sources.inputs import create_parameter_table, read_input
from tests.building import make_flat_table, topic, work
from tests.comparing import assert_same_rows, rows_of, run_sql

HOLDOUT_DATE = date(2024, 1, 5)


def make_corpus(spark, *works):
    return create_parameter_table(spark, works, WORK_SCHEMA)


def load_institution_profiles(data_dir, subject_col):
    """Return the institution names, the subjects, and an institution-by-subject matrix of work counts."""
    not_null_filter = (
        f"institution IS NOT NULL AND {subject_col} IS NOT NULL AND work_id IS NOT NULL"
    )
    sql = f"SELECT institution, {subject_col}, count(DISTINCT work_id) FROM works_flat WHERE {not_null_filter} GROUP BY ALL"
    counts = {
        (name, subject): work_count
        for name, subject, work_count in run_sql(data_dir, sql)
    }
    names, subjects = (sorted(set(values)) for values in zip(*counts))
    return (
        names,
        subjects,
        np.array(
            [
                [counts.get((name, subject), 0) for subject in subjects]
                for name in names
            ],
            float,
        ),
    )


def test_field_classifier_outperforms_majority_class_baseline(spark, sample_dir):
    predictions = predict_fields(read_input(spark, sample_dir, "work_corpus"))
    holdout_rows = rows_of(
        predictions.rows.filter("role = 'holdout'"), "known_field", "predicted_field"
    )
    assert predictions.score == pytest.approx(
        np.mean([label == predicted for label, predicted in holdout_rows])
    )
    assert (
        predictions.score
        > max(Counter(label for label, _ in holdout_rows).values()) / len(holdout_rows)
        + 0.25
    )


def test_field_classifier_uses_only_training_labels(spark):
    non_training = [
        work(
            "held", publication_date=HOLDOUT_DATE, primary_topic=topic(field="Secret")
        ),
        work(
            "bare",
            title=None,
            concepts=None,
            primary_topic=None,
            publication_date=HOLDOUT_DATE,
        ),
    ]
    undated = work(
        "undated", 1, None, publication_date=None, primary_topic=topic(field="")
    )
    for training, predicted in (([], None), ([undated], "")):
        expected = [
            ("held", "holdout", "Secret", predicted),
            ("bare", "unlabelled", None, predicted),
        ]
        assert_same_rows(
            predict_fields(
                make_corpus(spark, *non_training, *non_training, *training)
            ).rows,
            expected,
        )


def test_citation_model_outperforms_mean_baseline_without_holdout_leakage(
    spark, sample_dir
):
    corpus_df = read_input(spark, sample_dir, "work_corpus")
    predictions = predict_log_citations(corpus_df)
    _, holdout_mask, actual, predicted = map(
        np.array, zip(*sorted(rows_of(predictions.rows)))
    )
    assert predictions.score == pytest.approx(
        np.sqrt(np.mean((actual - predicted)[holdout_mask] ** 2))
    )
    assert predictions.score < 0.93 * np.sqrt(
        np.mean((actual[holdout_mask] - actual[~holdout_mask].mean()) ** 2)
    )

    perturbed_counts = when(
        is_held_out(), translate("cited_by_count", "12", "98")
    ).otherwise(col("cited_by_count"))
    refit_predictions = predict_log_citations(
        corpus_df.withColumn("cited_by_count", perturbed_counts)
    )
    assert [
        row[-1] for row in sorted(rows_of(refit_predictions.rows))
    ] == pytest.approx(predicted)


@pytest.mark.parametrize("cited", [0, 7])
def test_citation_model_handles_zero_or_one_training_work(spark, cited):
    holdout_work = work(
        "bare", 3, publication_date=HOLDOUT_DATE, primary_topic=None, authorships=None
    )
    excluded_works = [
        work("undated", publication_date=None),
        work("signed", "+3"),
        work("padded", "3\n"),
    ]
    assert rows_of(
        predict_log_citations(make_corpus(spark, holdout_work, *excluded_works)).rows
    ) == [("bare", True, math.log(4), None)]
    predictions_df = predict_log_citations(
        make_corpus(spark, holdout_work, work("only", cited))
    ).rows
    assert [row.predicted_log for row in predictions_df.collect()] == pytest.approx(
        [math.log1p(cited)] * 2
    )


@pytest.mark.parametrize(
    ("session", "tables"),
    [("spark", "sample_dir"), ("spark_as_if_large", "awkward_dir")],
)
def test_clusters_are_compact_and_centroid_distances_are_correct(
    request, session, tables
):
    spark = request.getfixturevalue(session)
    data_dir = request.getfixturevalue(tables)
    names, fields, counts = load_institution_profiles(data_dir, "field")
    profiles = counts / counts.sum(axis=1, keepdims=True)
    rows = sorted(
        rows_of(kinds_of_institution(read_input(spark, data_dir, "works_flat")))
    )
    assert [row[:2] for row in rows] == [
        (name, fields[row.argmax()]) for name, row in zip(names, counts)
    ]

    clusters, distances = (np.array([row[column] for row in rows]) for column in (2, 3))
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in clusters]
    )
    assert set(clusters) <= set(range(8))
    assert len(np.unique(np.column_stack([profiles, clusters]), axis=0)) == len(
        np.unique(profiles, axis=0)
    )
    assert distances == pytest.approx(
        np.linalg.norm(profiles - centroids, axis=1), abs=1e-6
    )
    assert (distances**2).sum() <= 0.85 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_single_institution_has_cluster_and_no_peers(spark):
    flat_df = make_flat_table(spark, [{"work_id": "w1", "institution": "X"}])
    assert rows_of(kinds_of_institution(flat_df)) == [("X", "CS", 0, 0.0)]
    assert rows_of(find_similar_institutions(flat_df)) == []


@pytest.mark.parametrize(
    ("tables", "block_size"), [("sample_dir", 32), ("awkward_dir", 512)]
)
def test_peers_approximate_exact_nearest_neighbors(request, spark, tables, block_size):
    data_dir = request.getfixturevalue(tables)
    names, _, counts = load_institution_profiles(data_dir, "topic")
    unit_vectors = counts / np.linalg.norm(counts, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T * (1 - np.eye(len(names)))
    exact_scores = -np.sort(-cosines)[:, :5]
    approx_scores = np.zeros((len(names), 5))

    rows = rows_of(
        find_similar_institutions(
            read_input(spark, data_dir, "works_flat"), block_size=block_size
        )
    )
    assert len({(name, peer) for name, _, peer, _ in rows}) == len(rows)
    for name, rank, peer, similarity in rows:
        assert (
            0
            < similarity
            == pytest.approx(cosines[names.index(name), names.index(peer)])
        )
        approx_scores[names.index(name), rank - 1] = similarity
    assert (np.diff(approx_scores) <= 0).all()
    assert np.mean((approx_scores >= exact_scores - 0.05)[exact_scores > 0]) >= 0.95


def test_detects_synthetic_themes_across_topics(spark):
    rng = Random(6)
    words_by_year = {
        "2023": ["ice", "snow", "frost", "hail"],
        "2024": ["sand", "dune", "dust", "wind"],
    }
    works = [work("no known word", title="The", publication_year="2024")]
    for i in range(598):
        year = str(2023 + i % 2)
        subject = f"subject{i % 5}"
        title = " ".join(["The", subject, *rng.sample(words_by_year[year], 3)])
        works.append(
            work(
                f"w{i}",
                title=title,
                publication_year=year,
                primary_topic=topic(subject),
            )
        )

    result_df = compute_themes_by_year(
        make_corpus(spark, *works), themes=2, max_title_share=1
    )
    *theme_rows, unassigned = result_df.orderBy(
        "publication_year", desc("works")
    ).collect()
    assert [set(row.words) for row in theme_rows] == [
        set(words) for words in words_by_year.values()
    ]
    assert [(row.topics, row.works, row.share) for row in theme_rows] == [
        (5, 299, 1.0),
        (5, 299, 299 / 300),
    ]
    assert unassigned == (UNASSIGNED, [], 1, 2024, 1, 1 / 300)


def test_detects_theme_of_rare_words_in_large_vocabulary(spark):
    common_title = " ".join(f"a{i}" for i in range(25_000))
    rare_words = [f"z{i}" for i in range(2000)]
    titles = [(common_title, "2023")] * 4 + [(" ".join(rare_words), "2024")] * 3
    works = [
        work(f"w{i}", title=title, publication_year=year, primary_topic=None)
        for i, (title, year) in enumerate(titles)
    ]
    result_df = compute_themes_by_year(
        make_corpus(spark, *works), themes=4, max_title_share=1
    ).filter("publication_year = 2024")
    assert rows_of(result_df, "words", "works", "share") == [
        (sorted(rare_words)[:6], 3, 1.0)
    ]


def test_clustering_distinguishes_hundreds_of_fields(spark):
    fields = [f"field {i:03}" for i in range(600)]
    rows = [
        {"work_id": field, "institution": "broad", "field": field} for field in fields
    ]
    rows += [
        {"work_id": "w", "institution": f"{prefix} {i}", "field": fields[i]}
        for i in (0, 512)
        for prefix in "ab"
    ]
    clusters = dict(
        rows_of(
            kinds_of_institution(make_flat_table(spark, rows), kinds=3),
            "institution",
            "cluster",
        )
    )
    assert clusters["a 0"] == clusters["b 0"] != clusters["a 512"] == clusters["b 512"]
