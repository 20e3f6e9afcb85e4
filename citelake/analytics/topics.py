"""Topic size and growth metrics. Works are deduplicated by keeping their first row in the flat table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    get,
    grouping_id,
    lag,
    lit,
    rank,
    try_divide,
    when,
)

from citelake.functions.numbers import zero_if_negative
from citelake.operators.works import first_row_per_work
from citelake.scaling.grouping import filter_not_null
from citelake.scaling.joins import join_lookup
from citelake.schemas import HIERARCHY_COLUMNS
from citelake.sources.scratch import stage

TREND_YEARS = range(2021, 2026)


def compute_totals_by_level(flat: DataFrame) -> DataFrame:
    """Roll up works, citations and distinct authors by topic, field, domain and overall. Nulls form their own group."""
    works = stage(first_row_per_work(flat, *HIERARCHY_COLUMNS, "cited_by_count"))
    authorships = filter_not_null(flat, "work_id", "author_id").select(
        "work_id", "author_id"
    )
    authors = join_lookup(authorships, works, ["work_id"]).select(
        *HIERARCHY_COLUMNS, "author_id"
    )
    # Pre-aggregate by topic and author so that the rollup expands fewer rows.
    by_topic = (
        works.rows.unionByName(authors, allowMissingColumns=True)
        .groupBy(*HIERARCHY_COLUMNS, "author_id")
        .agg(
            count("work_id").alias("works"), F.sum("cited_by_count").alias("citations")
        )
    )
    level = get(lit(["topic", "field", "domain", "all"]), bit_count(grouping_id()))
    totals = by_topic.rollup(*HIERARCHY_COLUMNS).agg(
        level.alias("level"),
        F.sum("works").alias("total_works"),
        F.sum("citations").alias("total_citations"),
        count_distinct("author_id").alias("authors"),
    )
    return totals.select(
        "level", *HIERARCHY_COLUMNS, "total_works", "total_citations", "authors"
    )


def _get_dated_works(flat: DataFrame) -> DataFrame:
    return filter_not_null(
        first_row_per_work(flat, "topic", "publication_year"), "topic"
    ).filter(col("publication_year") > 0)


def compute_yearly_growth(flat: DataFrame) -> DataFrame:
    """Compute each topic's yearly work count, year-over-year growth, running total, and within-year share and rank."""
    counts = (
        _get_dated_works(flat)
        .groupBy("topic", "publication_year")
        .agg(count("*").alias("total_works"))
    )
    year = col("publication_year")
    works = col("total_works")
    previous_works = col("previous_works")
    topic_window = Window.partitionBy("topic").orderBy(year)
    year_window = Window.partitionBy(year)
    lagged_works = when(
        lag(year).over(topic_window) == year - 1, lag(works).over(topic_window)
    ).otherwise(0)
    return counts.withColumn("previous_works", lagged_works).withColumns(
        {
            "growth": try_divide(works - previous_works, previous_works),
            "running_works": F.sum(works).over(topic_window),
            "year_share": works / F.sum(works).over(year_window),
            "place": rank().over(year_window.orderBy(works.desc())),
        }
    )


def fit_linear_trend(flat: DataFrame, years: range = TREND_YEARS) -> DataFrame:
    """Compute the least-squares slope of each topic's yearly work counts over `years`, and forecast the next year.

    The slope is a weighted count of works, so years without works count as 0 without being filled in.
    """
    mean_year = (years[0] + years[-1]) / 2
    sum_of_squares = sum((year - mean_year) ** 2 for year in years)
    total = count("*")
    slope = F.sum(col("publication_year") - mean_year) / sum_of_squares
    forecast = zero_if_negative(total / len(years) + slope * (years.stop - mean_year))
    return (
        _get_dated_works(flat)
        .filter(col("publication_year").between(years[0], years[-1]))
        .groupBy("topic")
        .agg(
            total.alias("total_works"),
            F.round(slope, 1).alias("slope"),
            F.round(forecast, 1).alias("forecast_works"),
        )
    )
