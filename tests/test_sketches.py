"""Tests that compare sketch-based estimates with exact results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, floor, lit, when

from citelake.analytics import sketches
from citelake.queries import measures
from citelake.queries.statements import load_shared_view
from tests.comparing import rows_of, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated, exact):
    """Assert that row counts match exactly and distinct counts are within tolerance.

    Each input row has the form (key, row_count, *distinct_counts).
    """
    estimates_by_key = {key: counts for key, *counts in estimated}
    assert len(estimates_by_key) == len(estimated) == len(exact)
    for key, row_count, *exact_counts in exact:
        assert estimates_by_key[key][0] == row_count
        for estimate, exact_count in zip(
            estimates_by_key[key][1:], exact_counts, strict=True
        ):
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2) and (
                estimate == 0
            ) == (exact_count == 0)


def test_topic_reach(spark, data_dir):
    estimated = rows_of(measures.approx_topic_reach(spark, data_dir))
    assert_close_counts(
        estimated, run_sql(data_dir, load_shared_view("exact_topic_reach"))
    )


def test_topic_reach_at_high_cardinality(spark):
    flat_df = spark.range(600_000).selectExpr(
        "string(id % 2) AS topic",
        "string(id) AS work_id",
        "string(id div 6) AS author_id",
        "'' AS institution",
    )
    exact = [
        (topic, count, count, 100_000, 1)
        for topic, count in (("0", 300_000), ("1", 300_000), (None, 600_000))
    ]
    assert_close_counts(rows_of(sketches.estimate_topic_counts(flat_df)), exact)


def test_selection_counts(spark, data_dir):
    estimated = rows_of(measures.approx_selection_counts(spark, data_dir))
    assert_close_counts(
        estimated, run_sql(data_dir, load_shared_view("exact_selection_counts"))
    )


def test_citation_quantiles(spark, data_dir):
    exact = run_sql(data_dir, load_shared_view("citations_by_field_and_year"))
    citations_by_group = {(field, year): counts for field, year, counts in exact}
    for field, year, total, *estimates in rows_of(
        measures.approx_citation_quantiles(spark, data_dir)
    ):
        counts = citations_by_group.pop((field, year))
        assert total == len(counts) and set(estimates) <= set(counts)
        for quantile, estimate in zip(
            sketches.QUANTILES.values(), estimates, strict=True
        ):
            assert (
                sum(count <= estimate for count in counts)
                >= (quantile - 0.005) * total - 1
            )
            assert (
                sum(count < estimate for count in counts)
                <= (quantile + 0.005) * total + 1
            )
    assert not citations_by_group


def test_finds_frequent_authors_when_cardinality_exceeds_sketch_capacity(spark):
    repeated_id = floor(F.pow(col("id") / 3, 0.55)).cast("string")
    author_id = (
        when(col("id") % 3 == 0, repeated_id)
        .otherwise(concat(lit("once "), "id"))
        .alias("author_id")
    )
    total_rows = 900_000
    flat_df = spark.range(0, total_rows, 1, 3).select(author_id)
    exact = dict(rows_of(flat_df.groupBy("author_id").count().filter("count > 1")))
    estimated = dict(rows_of(sketches.find_frequent_authors(flat_df)))
    assert {
        author for author, count in exact.items() if count > total_rows / 5000
    } <= estimated.keys()
    assert 100 < len(estimated) < len(exact)
    for author, estimate in estimated.items():
        assert (
            exact[author] >= total_rows / 10_000
            and abs(estimate - exact[author]) <= total_rows / 10_000
        )
