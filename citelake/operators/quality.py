"""Data quality checks for values that cleaning changes and rows that the marts would drop or conflate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    row_number,
    shiftright,
    when,
)

from citelake.functions.numbers import zero_if_null, try_whole_number
from citelake.scaling.grouping import filter_not_null
from citelake.schemas import FLAT_SCHEMA, HIERARCHY_COLUMNS, conform_to_schema


def profile_numeric_coercions(copies: DataFrame) -> DataFrame:
    """Return each raw year or citation value that cleaning changes, with its cleaned value and occurrence count."""
    values = copies.unpivot(
        [], ["publication_year", "cited_by_count"], "column_name", "raw_value"
    )
    value_counts = values.groupBy("column_name", "raw_value").agg(
        count("*").alias("occurrences")
    )
    raw, number = col("raw_value"), col("number")
    outcome = (
        when(raw.isNull(), "missing")
        .when(number.isNull(), "unreadable")
        .otherwise("converted")
    )
    profile = value_counts.withColumn("number", try_whole_number(raw)).select(
        "column_name",
        raw,
        zero_if_null(number).alias("cleaned_value"),
        outcome.alias("outcome"),
        "occurrences",
    )
    return profile.filter(~raw.eqNullSafe(col("cleaned_value").cast("string")))


def count_defects_per_batch(flat: DataFrame) -> DataFrame:
    """Count the rows per batch that marts would drop or miscount. Raises `SchemaMismatchError` on an invalid schema."""
    defects = {
        "no_work_id": col("work_id").isNull(),
        "unknown_year": col("publication_year") == 0,
        "negative_citations": col("cited_by_count") < 0,
        "no_hierarchy": col("domain").isNull()
        | col("field").isNull()
        | col("topic").isNull(),
        "no_author": col("author_name").isNull(),
        "no_institution": col("institution").isNull(),
    }
    # Track author positions in 64-bit bitmaps so that the shuffle scales with work copies, not authorship rows.
    partial_counts = (
        conform_to_schema(flat, FLAT_SCHEMA)
        .groupBy("batch_name", "work_pos", shiftright("auth_pos", 6))
        .agg(
            count("*").alias("total_rows"),
            (
                count("*") - bit_count(bit_or(expr("shiftleft(1L, auth_pos & 63)")))
            ).alias("repeated_rows"),
            *(count_if(predicate).alias(name) for name, predicate in defects.items()),
        )
    )
    count_columns = ("total_rows", "repeated_rows", *defects)
    return partial_counts.groupBy("batch_name").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )


def find_hierarchy_conflicts(flat: DataFrame) -> DataFrame:
    """Return every (domain, field) pair for topic names that map to more than one, flagging the main pair."""
    topic_mappings = (
        filter_not_null(flat, *HIERARCHY_COLUMNS)
        .groupBy("topic", "domain", "field")
        .agg(count_distinct("work_id").alias("total_works"))
    )
    topic_window = Window.partitionBy("topic")
    is_main = (
        row_number().over(topic_window.orderBy(desc("total_works"), "domain", "field"))
        == 1
    )
    counted = topic_mappings.withColumns(
        {"placements": count("*").over(topic_window), "is_main": is_main}
    )
    return counted.filter(col("placements") > 1).select(
        "topic", "domain", "field", "placements", "total_works", "is_main"
    )
