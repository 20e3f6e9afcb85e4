"""Dashboard queries, evaluated for every saved selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citelake.operators import facets, panels
from citelake.operators.selections import apply_selections
from citelake.plans.dashboard import MasterView, panels_table, write_report
from citelake.plans.publish import MASTER, publish
from citelake.queries.lakes import (
    create_lake_with_flat_table,
    create_lake_with_master_table,
)
from citelake.sources.inputs import read_input, read_inputs


def _read_selected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return apply_selections(
        *read_inputs(spark, data_dir, "works_flat", "saved_selections")
    )


def serving_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the master table, and return it as the dashboard sees it, with arts and humanities as a domain.

    Only the view is changed. The stored table keeps the domains it was given.
    """
    lake = create_lake_with_flat_table(spark, data_dir)
    publish(lake, [MASTER])
    return MasterView(lake).rows()


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full report for every selection, including detail rows, and return the panels.

    The panels are `works`, `citations`, `years`, `growth`, `authors`, `institutions` and `articles`.
    """
    lake = create_lake_with_master_table(spark, data_dir)
    write_report(lake, read_input(spark, data_dir, "saved_selections"))
    return panels_table(lake).read()


def domain_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the domain filter options.

    `All` is at position 0, followed by the domains in ascending order.
    """
    return facets.domain_choices(read_input(spark, data_dir, "works_flat"))


def topic_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic filter options for each selection's domain.

    `All` is at position 0. This is the only filter whose options depend on another filter.
    """
    return facets.topic_choices(
        *read_inputs(spark, data_dir, "works_flat", "saved_selections")
    )


def institution_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the institution filter options with their display labels.

    Labels are truncated after 50 characters, so filter by name rather than by label.
    """
    return facets.institution_choices(read_input(spark, data_dir, "works_flat"))


def year_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lower and upper bounds of the year slider.

    The lower bound is 0 if any year was unparseable.
    """
    return facets.year_range(read_input(spark, data_dir, "works_flat"))


def selection_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the authorship rows that match each selection.

    This is the data export for a dashboard page. An institution filter excludes co-authors at other institutions.
    """
    return _read_selected_rows(spark, data_dir)


def selection_unique_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each selection by work, keeping the first matching row.

    The headline metrics and the article list are computed from these rows.
    """
    return panels.unique_works(_read_selected_rows(spark, data_dir))


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total works, total citations and years covered for each selection.

    Unlike in the marts, a work's citations are counted once. A selection with no matches still produces a row.
    """
    works = panels.unique_works(
        _read_selected_rows(spark, data_dir), panels.HEADLINE_COLUMNS
    )
    return panels.headline(works, read_input(spark, data_dir, "saved_selections"))


def headline_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline metrics for every combination of domain and topic.

    Null means all values. Once materialized, the cube serves the two most used filters without a table scan.
    """
    return panels.headline_for_every_choice(read_input(spark, data_dir, "works_flat"))


def works_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each selection's works per publication year.

    This feeds the growth chart. A selection's yearly counts sum to its total works.
    """
    return panels.growth(
        panels.unique_works(_read_selected_rows(spark, data_dir), ["publication_year"])
    )


def author_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each selection's 20 most cited author names.

    Citations are summed over all matching rows, so a work that was harvested twice is counted twice.
    """
    return panels.top_authors(_read_selected_rows(spark, data_dir))


def institution_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each selection's top 20 institutions by authorship count.

    `total_works` is a row count here: three authors at one institution count as three.
    """
    return panels.top_institutions(_read_selected_rows(spark, data_dir))


def most_cited_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each selection's ten most cited works.

    A work is ranked by the citation count in its first matching row, even if a later copy has a higher count.
    """
    return panels.top_articles(
        panels.unique_works(
            _read_selected_rows(spark, data_dir), panels.ARTICLE_COLUMNS
        )
    )


def detail_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each selection's 1,000 most cited authorship rows.

    This feeds the raw data table at the bottom of the page. Rows are not deduplicated.
    """
    return panels.detail_rows(_read_selected_rows(spark, data_dir))
