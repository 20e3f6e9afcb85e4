"""Queries on concepts and on the extract jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citelake.functions.documents import work_columns
from citelake.operators import harvest, pages
from citelake.plans import extract
from citelake.plans.runs import Run
from citelake.schemas import WORK_SCHEMA, select_fields
from citelake.sources.inputs import read_input, read_inputs
from citelake.sources.lake import Lake


def resolve_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request to a concept and count the works available to harvest.

    This dry run reveals misspelt or ambiguous searches before any data is landed.
    """
    inputs = read_inputs(
        spark, data_dir, "harvest_requests", "concept_catalog", "work_corpus"
    )
    return harvest.summarize_resolution(*inputs)


def concept_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all recent works for every catalog concept, with no limit applied.

    This is the candidate set from which a harvest selects the most cited works.
    """
    return harvest.recent_works_by_concept(
        *read_inputs(spark, data_dir, "work_corpus", "concept_catalog")
    )


def harvest_scheduled_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily extract and return the landed works.

    Each of the nine scheduled searches produces one batch containing its 200 most cited works since 2023.
    """
    lake = Lake.scratch(spark)
    extract.harvest_searches(
        lake, *read_inputs(spark, data_dir, "concept_catalog", "work_corpus"), Run()
    )
    work_fields = work_columns("work_id", "title", "cited_by_count")
    return lake.landing.batches().select(
        "concept_name", "work_pos", "concept_id", *work_fields, "batch_name"
    )


def harvest_on_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the users' harvest requests and return the works landed for each.

    The default limit is 500 works. A request that matches no concept is logged and lands no works.
    """
    lake = Lake.scratch(spark)
    inputs = read_inputs(
        spark, data_dir, "harvest_requests", "concept_catalog", "work_corpus"
    )
    extract.harvest_requests(lake, *inputs, Run())
    work_fields = work_columns("work_id", "title", "cited_by_count")
    return lake.landing.batches().select(
        "request_id", "work_pos", "concept_id", *work_fields
    )


def harvest_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the users' harvest requests and return the logged outcome of each.

    The log distinguishes an unmatched search from one whose concept has no recent works, which lands an empty batch.
    """
    lake = Lake.scratch(spark)
    inputs = read_inputs(
        spark, data_dir, "harvest_requests", "concept_catalog", "work_corpus"
    )
    extract.harvest_requests(lake, *inputs, Run())
    return (
        extract.harvest_log(lake)
        .read()
        .select("request_id", "outcome", "concept_id", "works_landed", "batch_name")
    )


def land_fetched_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the recorded API pages as one batch per fetch and return the landed works.

    A fetch stops at its first failed or empty page, or after 200 works. Partial results are kept.
    """
    lake = Lake.scratch(spark)
    extract.land_pages(lake, read_input(spark, data_dir, "api_pages"), Run())
    landed = lake.landing.batches(work=select_fields(WORK_SCHEMA, "id", "title"))
    return landed.select(
        "fetch_id",
        "work_pos",
        "page_no",
        "concept_name",
        *work_columns("work_id", "title"),
    )


def stopped_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetches that stopped on a failed page and need a retry.

    An empty page marks the normal end of pagination and is not reported.
    """
    return pages.find_stopped_fetches(
        pages.get_consumed_pages(
            read_input(spark, data_dir, "api_pages"), harvest.SCHEDULED_LIMIT
        )
    )
