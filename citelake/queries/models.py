"""Queries that train and apply a model. Each logs its score on held-out data, where applicable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citelake.learning import (
    collaborators,
    expected_citations,
    fields,
    institution_kinds,
    peers,
    themes,
)
from citelake.sources.inputs import read_input


def predict_missing_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the field of each unclassified work and of the held-out test works.

    The marts exclude works without a field; imputing one allows them to be included.
    """
    return fields.predict_fields(read_input(spark, data_dir, "work_corpus")).rows


def predict_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work's actual and predicted citations on a log scale.

    A large positive residual means that a work is cited more than its age, topic and team explain.
    """
    return expected_citations.predict_log_citations(
        read_input(spark, data_dir, "work_corpus")
    ).rows


def cluster_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group institutions into eight clusters by the mix of fields they publish in.

    Institution size is ignored. A large `distance` marks an outlier that fits no cluster well.
    """
    return institution_kinds.kinds_of_institution(
        read_input(spark, data_dir, "works_flat")
    )


def approx_peer_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each institution's five nearest neighbours by research profile.

    They form a peer group for benchmarking. The search is approximate, but the similarity scores are exact.
    """
    return peers.find_similar_institutions(read_input(spark, data_dir, "works_flat"))


def recommend_collaborators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to ten new co-authors per author, based on the network before 2025.

    Candidates are co-authors of co-authors. Works from 2025 onwards are used only to evaluate the recommendations.
    """
    return collaborators.suggest(read_input(spark, data_dir, "works_flat")).rows


def discover_title_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract cross-topic themes from titles and compute their share of each year.

    Each theme is labelled with its six most frequent words, and each work is assigned to its dominant theme.
    Theme 0 holds titles with no informative words, so each year's shares sum to 1.
    """
    return themes.compute_themes_by_year(read_input(spark, data_dir, "work_corpus"))
