"""Estimates from mergeable sketches, which shuffle a few kilobytes per group instead of every distinct value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from citelake.functions.numbers import zero_if_null
from citelake.operators.selections import apply_selections
from citelake.operators.works import first_row_per_work
from citelake.scaling.grouping import aggregate_by, filter_not_null
from citelake.scaling.ranking import merge_salt
from citelake.schemas import (
    BYTES,
    FLAT_SCHEMA,
    LONG,
    concat_schemas,
    struct_schema,
    select_fields,
)

# 2^15 registers give a standard error of about 0.6%. Small sets are counted almost exactly.
HLL_PRECISION = 15

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_FILTER_COLUMNS = ("domain", "field", "topic", "publication_year", "institution")
SELECTION_SUMMARY_SCHEMA = concat_schemas(
    select_fields(FLAT_SCHEMA, *_FILTER_COLUMNS),
    struct_schema(total_rows=LONG, works=BYTES, authors=BYTES),
)

_DISTINCT_COUNT_COLUMNS = {
    "works": "work_id",
    "authors": "author_id",
    "institutions": "institution",
}


def _sketch_aggregates(*names: str) -> list[Column]:
    # Values are hashed first because the sketch would ignore an empty string.
    hashed = {
        name: when(
            col(_DISTINCT_COUNT_COLUMNS[name]).isNotNull(),
            xxhash64(_DISTINCT_COUNT_COLUMNS[name]),
        )
        for name in names
    }
    sketches = (
        hll_sketch_agg(value, HLL_PRECISION).alias(name)
        for name, value in hashed.items()
    )
    return [count("*").alias("total_rows"), *sketches]


def _merged_estimates(*names: str) -> list[Column]:
    estimates = (hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in names)
    return [zero_if_null(F.sum("total_rows")).alias("total_rows"), *estimates]


def estimate_topic_counts(flat: DataFrame) -> DataFrame:
    """Count rows and estimate distinct works, authors and institutions per topic. The null topic is the grand total."""
    partial_sketches = (
        flat.withColumn("merger", merge_salt())
        .groupBy("topic", "merger")
        .agg(*_sketch_aggregates(*_DISTINCT_COUNT_COLUMNS))
    )
    with_total = partial_sketches.withColumn(
        "topic", explode(array_distinct(array("topic", lit(None))))
    )
    total_placeholder = flat.sparkSession.range(0, 1, 1, 1).select(
        lit(None).cast("string").alias("topic")
    )
    combined = with_total.unionByName(total_placeholder, allowMissingColumns=True)
    return combined.groupBy("topic").agg(*_merged_estimates(*_DISTINCT_COUNT_COLUMNS))


def build_selection_summary(flat: DataFrame) -> DataFrame:
    """Build HLL sketches of works and authors, grouped by the columns that a selection can filter on."""
    return aggregate_by(flat, _FILTER_COLUMNS, *_sketch_aggregates("works", "authors"))


def estimate_selection_counts(summary: DataFrame, selections: DataFrame) -> DataFrame:
    """Count rows and estimate distinct works and authors per selection, using only `build_selection_summary` output."""
    counts = (
        apply_selections(summary, selections)
        .groupBy("selection_id")
        .agg(*_merged_estimates("works", "authors"))
    )
    return (
        selections.select("selection_id").join(counts, "selection_id", "left").fillna(0)
    )


def estimate_citation_quantiles(
    flat: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentile citation counts per field and year."""
    works = filter_not_null(
        first_row_per_work(flat, "field", "publication_year", "cited_by_count"), "field"
    )
    quantiles = percentile_approx(
        "cited_by_count", list(QUANTILES.values()), int(1 / rank_error)
    )
    quantile_cols = (
        quantiles[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return works.groupBy("field", "publication_year").agg(
        count("*").alias("total_works"), *quantile_cols
    )


def find_frequent_authors(flat: DataFrame, inverse_support: int = 5000) -> DataFrame:
    """Find authors with more than 1 / `inverse_support` of all authorships, along with their estimated counts.

    A frequent-items sketch with `m` counters overestimates by at most 3.5 / `m` of the rows and never
    underestimates. With eight counters per possible result, the error is less than half the threshold.
    """
    num_counters = 8 * inverse_support
    partial_sketches = (
        filter_not_null(flat, "author_id")
        .withColumn("merger", merge_salt())
        .groupBy("merger")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(author_id, {num_counters})").alias("sketch"),
        )
    )
    # Group by a constant so that empty input yields no rows; Spark cannot combine an empty set of sketches.
    merged = partial_sketches.groupBy(lit(True)).agg(
        F.sum("rows").alias("rows"),
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
    )
    items = merged.select(
        "rows", inline(expr(f"approx_top_k_estimate(sketch, {2 * inverse_support})"))
    )
    frequent_items = items.filter(col("count") * inverse_support > col("rows"))
    return frequent_items.select(
        col("item").alias("author_id"), col("count").alias("authorships")
    )
