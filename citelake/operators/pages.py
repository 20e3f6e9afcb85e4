"""Assemble the recorded pages of paginated fetches into batches.

Pages are selected using only their page numbers and result counts. The response bodies, which make up nearly
all of the data, are then shuffled once for deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_if,
    first,
    posexplode,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType

from citelake.functions.numbers import zero_if_null
from citelake.functions.strict_json import (
    ANY_OBJECT_SCHEMA,
    MAX_COPY_DEPTH,
    mark_strings,
    marked_key,
    marked_type,
    parse_strict,
    split_preserving_numbers,
)
from citelake.scaling.grouping import one_copy_per_key
from citelake.scaling.ranking import top_per_key
from citelake.schemas import INT, LONG, TEXT, struct_schema
from citelake.sources.scratch import SizedFrame

STOPPED_FETCHES_SCHEMA = struct_schema(
    fetch_id=LONG,
    page_no=INT,
    concept_name=TEXT,
    status=INT,
    reason=TEXT,
    works_landed=LONG,
)

_HTTP_OK = 200
_RESULTS_KEY = "results"
_PAGE_KEYS = ["fetch_id", "page_no"]


def _parse_results(
    body: Column, element: DataType = TEXT, key: str = _RESULTS_KEY
) -> Column:
    return parse_strict(
        body, struct_schema(**{key: ArrayType(element)}), MAX_COPY_DEPTH
    )["value"][key]


def _summarize_pages(pages: DataFrame) -> DataFrame:
    """Return distinct pages with the body replaced by a `results` count and an `all_objects` flag."""
    body = when(col("status") == _HTTP_OK, col("body"))
    object_count = col("objects")
    counted = pages.withColumn(
        "objects", array_size(_parse_results(body, ANY_OBJECT_SCHEMA))
    )
    summaries = counted.withColumns(
        {
            "results": coalesce(object_count, array_size(_parse_results(body))),
            "all_objects": object_count.isNotNull(),
        }
    )
    return summaries.drop("body", "objects").distinct()


def get_consumed_pages(pages: DataFrame, limit: int) -> DataFrame:
    """Return the pages a client consumes to fetch up to `limit` works, including the page that ends pagination.

    `outcome` is `taken`, `empty`, `bad_status` or `bad_body`. `works_before` counts the results on the fetch's
    earlier pages, and `harvested_at` and `batch_concept` come from its first page. Each `taken` page adds at
    least one work, so at most `limit` pages per fetch are needed, which bounds the window size.
    """
    result_count = zero_if_null("results")
    fetch_window = Window.partitionBy("fetch_id").orderBy("page_no")
    prior_pages_window = fetch_window.rowsBetween(Window.unboundedPreceding, -1)
    outcome = (
        when(col("status") != _HTTP_OK, "bad_status")
        .when(col("results").isNull(), "bad_body")
        .when(result_count == 0, "empty")
        .otherwise("taken")
    )
    annotated = top_per_key(
        _summarize_pages(pages), ["fetch_id"], ["page_no"], limit
    ).withColumns(
        {
            "outcome": outcome,
            "works_before": zero_if_null(F.sum(result_count).over(prior_pages_window)),
            "stops_before": count_if(result_count == 0).over(prior_pages_window),
            "harvested_at": first("fetched_at").over(fetch_window),
            "batch_concept": first("concept_name").over(fetch_window),
        }
    )
    consumed_pages = annotated.filter(
        (col("stops_before") == 0) & (col("works_before") < limit)
    )
    return consumed_pages.drop("stops_before", "place", "results", "fetched_at")


def extract_fetched_documents(
    pages: DataFrame, consumed_pages: SizedFrame, limit: int
) -> DataFrame:
    """Return one row per result in `consumed_pages`, with its JSON `document` and zero-based `work_pos` below `limit`.

    A result that is not a JSON object keeps its position and gets a null document.
    """
    taken_pages = consumed_pages.reduced_to(
        consumed_pages.rows.filter(col("outcome") == "taken")
    )
    bodies = pages.select(*_PAGE_KEYS, "body")
    if taken_pages.fits_broadcast:
        bodies = bodies.join(taken_pages.join_side, _PAGE_KEYS, "semi")

    raw_results = split_preserving_numbers(col("body"), _parse_results)
    marked_results = _parse_results(
        mark_strings(col("body")), key=marked_key(_RESULTS_KEY)
    )
    objects_only = zip_with(
        raw_results,
        marked_results,
        lambda raw, marked: when(marked_type(marked) == "object", raw),
    )
    documents = when(col("all_objects"), raw_results).otherwise(objects_only)
    lineage_columns = (*_PAGE_KEYS, "concept_name", "harvested_at", "batch_concept")
    results = (
        one_copy_per_key(bodies, *_PAGE_KEYS)
        .join(taken_pages.join_side, _PAGE_KEYS)
        .select(
            *lineage_columns,
            "works_before",
            posexplode(documents).alias("on_page", "document"),
        )
    )
    work_pos = (col("works_before") + col("on_page")).cast("int").alias("work_pos")
    return results.select(*lineage_columns, work_pos, "document").filter(
        col("work_pos") < limit
    )


def find_stopped_fetches(consumed_pages: DataFrame) -> DataFrame:
    """Return the fetches that ended early on a failed page, given the output of `get_consumed_pages`."""
    failed = consumed_pages.filter(col("outcome").isin("bad_status", "bad_body"))
    renamed = failed.withColumnsRenamed(
        {"outcome": "reason", "works_before": "works_landed"}
    )
    return renamed.select(STOPPED_FETCHES_SCHEMA.names)
