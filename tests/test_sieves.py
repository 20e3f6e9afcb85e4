"""Tests that the Bloom prefilter has no false negatives, regardless of its memory budget."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, nullif

from citelake.scaling.sieves import bloom_prefilter
from citelake.session import BROADCAST_BYTES_KEY, clone_session


@pytest.mark.parametrize(
    ("room", "most"), [(1_000_000, 2_600), (1_200, 12_000), (0, 20_000)]
)
def test_bloom_prefilter_keeps_every_matching_row_once(spark, room, most):
    session = clone_session(spark, {BROADCAST_BYTES_KEY: room})
    df = session.range(20_000).select(
        "id", nullif(col("id") % 10_000, lit(0)).alias("key")
    )
    keys_df = df.filter("id < 1000")
    filtered_df = bloom_prefilter(df, keys_df, 1000, "key")
    assert filtered_df.columns == df.columns
    assert (
        filtered_df.filter("id % 10000 < 1000").count() == 2000
        and filtered_df.count() <= most
    )


def test_empty_bloom_prefilter_returns_no_rows(spark):
    assert bloom_prefilter(spark.range(100), spark.range(0), 0, "id").isEmpty()
