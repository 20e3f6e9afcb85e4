"""Citation counts and their distribution across works.

Ranks and medians are computed from histograms with one row per group and distinct citation count. Window
functions never run over individual works, so heavily skewed groups are safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    least,
    min_by,
    struct,
    try_divide,
    when,
)

from citelake.functions.numbers import zero_if_negative
from citelake.operators.works import first_row_per_work
from citelake.scaling.grouping import aggregate_by, filter_not_null
from citelake.scaling.joins import join_lookup
from citelake.sources.scratch import stage

_EXACT_DECIMAL_TYPE = "decimal(38,0)"


def compute_citation_overcount(flat: DataFrame) -> DataFrame:
    """Sum each topic's citations by row (as in the marts), by copy and by work, and compute the inflation ratio."""
    copies = (
        filter_not_null(flat, "topic", "work_id")
        .groupBy("topic", "work_id", "batch_name", "work_pos")
        .agg(
            F.sum("cited_by_count").alias("by_row"),
            min_by("cited_by_count", "auth_pos").alias("by_copy"),
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("by_row", "by_copy")]
    first_copy_citations = min_by("by_copy", struct("batch_name", "work_pos")).alias(
        "by_work"
    )
    return (
        aggregate_by(copies, ["topic", "work_id"], *sum_exprs, first_copy_citations)
        .groupBy("topic")
        .agg(
            count("*").alias("total_works"),
            *sum_exprs,
            F.sum("by_work").alias("by_work"),
        )
        .withColumn("inflation", try_divide("by_row", "by_work"))
    )


def _citation_histogram(works: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count `works` per group and citation count.

    `fewer` is the number of less cited works in the group, `peers` is the group size, and `mean` is the
    group's mean citation count.
    """
    counts = works.groupBy(*keys, "citations").agg(count("*").alias("works"))
    window = Window.partitionBy(*keys)
    return counts.withColumns(
        {
            "fewer": F.sum("works").over(window.orderBy("citations")) - col("works"),
            "peers": F.sum("works").over(window),
            "mean": F.sum(col("citations").cast("double") * col("works")).over(window)
            / F.sum("works").over(window),
        }
    )


def _get_work_citations(flat: DataFrame, *keys: str) -> DataFrame:
    works = filter_not_null(first_row_per_work(flat, *keys, "cited_by_count"), *keys)
    return works.select(
        "work_id", *keys, zero_if_negative("cited_by_count").alias("citations")
    )


def compute_normalized_impact(flat: DataFrame) -> DataFrame:
    """Normalize each work's citations by field and year, so that older and newer works are comparable."""
    keys = ["field", "publication_year"]
    works = stage(
        _get_work_citations(flat, *keys).filter(col("publication_year") > 0)
    ).rows
    impact_lookup = _citation_histogram(works, keys).select(
        *keys,
        "citations",
        try_divide("citations", "mean").alias("relative_impact"),
        (col("fewer") / col("peers")).alias("percentile"),
        (col("fewer") * 10 >= col("peers") * 9).alias("top_tenth"),
    )
    return join_lookup(works, impact_lookup, [*keys, "citations"]).select(
        "work_id", *impact_lookup.columns
    )


def compute_citation_concentration(flat: DataFrame) -> DataFrame:
    """Compute the median citation count, top-decile citation share and Gini coefficient per topic."""
    citations, works, works_below, group_size = (
        col(name) for name in ("citations", "works", "fewer", "peers")
    )
    works_above = group_size - works_below - works
    is_median_bin = (works_below * 2 <= group_size) & (works_above * 2 <= group_size)
    top_decile_works = zero_if_negative(
        least(works, expr("(peers + 9) div 10") - works_above)
    )
    # In the sum of pairwise differences, a count is added once per less cited work and subtracted once per more cited work.
    pairwise_diffs = (
        citations.cast(_EXACT_DECIMAL_TYPE) * works * (works_below - works_above)
    )
    total_citations = F.sum(citations * works)

    def share_of_total(value: Column) -> Column:
        return try_divide(F.sum(value).cast("double"), total_citations)

    return (
        _citation_histogram(_get_work_citations(flat, "topic"), ["topic"])
        .groupBy("topic")
        .agg(
            F.sum(works).alias("total_works"),
            total_citations.alias("total_citations"),
            avg(when(is_median_bin, citations)).alias("median_citations"),
            share_of_total(citations * top_decile_works).alias("top_tenth_share"),
            (share_of_total(pairwise_diffs) / F.sum(works)).alias("gini"),
        )
    )
