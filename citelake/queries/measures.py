"""Exact and approximate bibliometric queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citelake.analytics import (
    authors,
    citations,
    concepts,
    institutions,
    sketches,
    topics,
)
from citelake.sources.inputs import read_input, read_inputs
from citelake.sources.lake import Lake


def citation_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much summing over co-authors and repeated harvests inflates each topic's citations.

    `by_row` matches the totals in the marts, while `by_work` counts each work once.
    """
    return citations.compute_citation_overcount(
        read_input(spark, data_dir, "works_flat")
    )


def normalized_citation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each work's citations by field and publication year.

    Raw counts favour older works and citation-heavy fields. Normalized values are comparable across both.
    """
    return citations.compute_normalized_impact(
        read_input(spark, data_dir, "works_flat")
    )


def citation_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how unevenly citations are distributed across each topic's works.

    A high Gini coefficient means that a few works account for most of the topic's citations.
    """
    return citations.compute_citation_concentration(
        read_input(spark, data_dir, "works_flat")
    )


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up work, citation and author counts by domain, field and topic.

    Each work counts once, so works and citations are additive across levels. Author counts are not.
    """
    return topics.compute_totals_by_level(read_input(spark, data_dir, "works_flat"))


def topic_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's yearly output, growth and share of the year's total.

    The share distinguishes a rising topic from one that only grows in line with the literature.
    """
    return topics.compute_yearly_growth(read_input(spark, data_dir, "works_flat"))


def topic_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each topic's yearly output and forecast one year ahead.

    The fit covers 2021 to 2025, and the forecast is floored at 0.
    """
    return topics.fit_linear_trend(read_input(spark, data_dir, "works_flat"))


def concept_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap in recent works between pairs of concepts.

    Harvesting both concepts would ingest these works twice. Use this to choose the scheduled searches.
    """
    return concepts.compute_concept_overlap(
        *read_inputs(spark, data_dir, "work_corpus", "concept_catalog")
    )


def harvest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each concept's recent works and citations covered by the flat table.

    Harvests keep only the most cited works, so this shows how much is missing from the dashboard and
    identifies the most cited missing work.
    """
    return concepts.compute_concept_coverage(
        *read_inputs(spark, data_dir, "work_corpus", "concept_catalog", "works_flat")
    )


def author_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute works, citations, h-index and active years per author id.

    Unlike the leaderboard, this distinguishes authors with the same name and counts each work once.
    """
    return authors.compute_author_impact(read_input(spark, data_dir, "works_flat"))


def author_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by several authors, and authors with several name spellings.

    These are the rows that the author mart and the leaderboard merge or split.
    """
    return authors.find_ambiguous_names(read_input(spark, data_dir, "works_flat"))


def author_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find authors' moves between institutions.

    An author's institution for a year is the most frequent one on their works from that year.
    """
    return authors.find_institution_changes(read_input(spark, data_dir, "works_flat"))


def institution_fractional_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each institution's fractional credit for works and citations, using all affiliations.

    Credit sums to 1 per work, so large teams and secondary affiliations are neither overcounted nor dropped.
    """
    return institutions.compute_fractional_credit(
        read_input(spark, data_dir, "work_corpus")
    )


def institution_specialization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fields in which each institution publishes more than expected for its size.

    A `specialization` of 2 means that the field's share at the institution is twice its overall share.
    """
    return institutions.compute_specialization(
        read_input(spark, data_dir, "works_flat")
    )


def institution_collaboration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each institution's top ten partners.

    Partners are ranked by shared works, regardless of how many institutions a work has.
    """
    return institutions.find_top_partners(read_input(spark, data_dir, "works_flat"))


def approx_topic_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct works, authors and institutions per topic and overall.

    The standard error is about 0.6%, at a fraction of the shuffle cost of exact counts.
    """
    return sketches.estimate_topic_counts(read_input(spark, data_dir, "works_flat"))


def approx_selection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a summary of the master rows, and estimate each selection's works and authors from it alone.

    The summary is independent of the selections, so it can also serve new ones.
    """
    summary = Lake.scratch(spark).table(
        "selection_summary", sketches.SELECTION_SUMMARY_SCHEMA
    )
    summary.replace(
        sketches.build_selection_summary(read_input(spark, data_dir, "works_flat"))
    )
    return sketches.estimate_selection_counts(
        summary.read(), read_input(spark, data_dir, "saved_selections")
    )


def approx_citation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of citations per field and year.

    These are the thresholds for classifying a work as highly cited. The rank error is at most 0.1%.
    """
    return sketches.estimate_citation_quantiles(
        read_input(spark, data_dir, "works_flat")
    )


def approx_frequent_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most prolific authors and estimate their authorship counts.

    Finds every author with more than 1/5,000 of all authorships, without keeping a count for each author.
    """
    return sketches.find_frequent_authors(read_input(spark, data_dir, "works_flat"))
