"""Deduplication strategies that reduce the rows and copies of a work to a single record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    min_by,
    sort_array,
    struct,
    when,
)

from citelake.scaling.grouping import aggregate_by, first_per_key, filter_not_null
from citelake.schemas import ROW_ORDER

_NON_NULL_COLUMNS = ("title", "cited_by_count", "publication_year")
_NULLABLE_COLUMNS = ("topic", "domain", "field")


def first_row_per_work(flat: DataFrame, *columns: str) -> DataFrame:
    """Return one row per non-null `work_id`, with `columns` from the work's first flat row."""
    return first_per_key(
        filter_not_null(flat, "work_id"), ["work_id"], ROW_ORDER, columns
    )


def _first_non_null(name: str) -> Column:
    return min_by(name, when(col(name).isNotNull(), struct(*ROW_ORDER))).alias(name)


def first_non_null_per_work(flat: DataFrame, *columns: str) -> DataFrame:
    """Return one row per non-null `work_id`, with the first non-null value of each of `columns`."""
    return aggregate_by(
        filter_not_null(flat, "work_id"), ["work_id"], *map(_first_non_null, columns)
    )


def consolidate_works(flat: DataFrame) -> DataFrame:
    """Return one record per non-null `work_id`, filling nulls from later copies.

    Each column takes its first non-null value independently, so a record may combine several copies.
    `institution` is a sorted array of the work's distinct institutions.
    """
    works = aggregate_by(
        filter_not_null(flat, "work_id"),
        ["work_id"],
        min_by(struct(*_NON_NULL_COLUMNS), struct(*ROW_ORDER)).alias("filled"),
        *map(_first_non_null, _NULLABLE_COLUMNS),
        sort_array(collect_set("institution")).alias("institution"),
    )
    return works.select("work_id", "filled.*", *_NULLABLE_COLUMNS, "institution")


def consolidate_works_with_copy_count(flat: DataFrame) -> DataFrame:
    """Return the output of `consolidate_works` with a `copies` column counting how often each work landed."""
    copies = (
        filter_not_null(flat, "work_id")
        .select("work_id", "batch_name", "work_pos")
        .distinct()
    )
    return consolidate_works(flat).join(
        copies.groupBy("work_id").agg(count("*").alias("copies")), "work_id"
    )
