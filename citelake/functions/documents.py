"""Expressions that extract cleaned values from raw work documents, using the flat table's column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, get, struct, to_json

from citelake.functions.columns import built_once
from citelake.functions.numbers import zero_if_null, whole_number

_TEXT_PATHS = {
    "work_id": "id",
    "title": "title",
    "topic": "primary_topic.display_name",
    "domain": "primary_topic.domain.display_name",
    "field": "primary_topic.field.display_name",
}
_NUMERIC_COLUMNS = ("publication_year", "cited_by_count")


@built_once
def _work_column(name: str) -> Column:
    return (
        whole_number(name) if name in _NUMERIC_COLUMNS else col(_TEXT_PATHS[name])
    ).alias(name)


def work_columns(*names: str) -> list[Column]:
    """Return expressions that extract the named work-level columns of the flat table from a raw work."""
    return [_work_column(name) for name in names]


def raw_document(works: DataFrame) -> Column:
    """Return a raw work as JSON, using its `document` column if present and serializing all columns otherwise."""
    if "document" in works.columns:
        return col("document")
    return to_json(struct(*works.columns), {"ignoreNullFields": "false"})


def first_institution(authorship: Column) -> Column:
    """Return the name of an author's first listed institution, or null if there is none or it has no name."""
    return get(authorship["institutions"], 0)["display_name"]


def authorship_count() -> Column:
    """Count the authorships of a raw work, including null entries."""
    return zero_if_null(array_size("authorships"))


def produces_flat_rows() -> Column:
    """Check whether a raw work qualifies for the flat table, which requires a title and at least one authorship."""
    return col("title").isNotNull() & (authorship_count() > 0)
