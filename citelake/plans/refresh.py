"""The daily refresh pipeline: harvest, flatten, publish."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from citelake.functions.numbers import zero_if_null
from citelake.operators.harvest import (
    PUBLISHED_SINCE,
    SCHEDULED_LIMIT,
    SCHEDULED_SEARCHES,
)
from citelake.plans.extract import HarvestReport, harvest_searches
from citelake.plans.ingest import IngestReport, rebuild_from_landing, was_rebuilt
from citelake.plans.publish import PUBLISHED_TABLES, publish, published_table
from citelake.plans.runs import Run
from citelake.sources.lake import Lake


@dataclass(frozen=True)
class RefreshReport:
    """The result of one `refresh` call. Stages completed by an earlier attempt of the run are None or empty."""

    run_id: str
    harvest: HarvestReport | None
    ingest: IngestReport | None
    published: dict[str, int]


def refresh(
    lake: Lake,
    catalog: DataFrame,
    corpus: DataFrame,
    run: Run,
    searches: Sequence[str] = SCHEDULED_SEARCHES,
    limit: int = SCHEDULED_LIMIT,
    since: date = PUBLISHED_SINCE,
    tables: Sequence[str] = PUBLISHED_TABLES,
) -> RefreshReport:
    """Harvest the searches, rebuild the flat table from all landed batches, and publish `tables`.

    Every write is labelled with the run id. Calling again with the same run resumes it: completed
    searches and tables are skipped, and rerunning a completed run is a no-op. A stage with no input data
    leaves its existing outputs in place.
    """
    harvest_report = ingest_report = None
    if not was_rebuilt(lake, run.id):
        harvest_report = harvest_searches(
            lake, catalog, corpus, run, searches, limit, since
        )
        ingest_report = rebuild_from_landing(lake, run.id)
    pending_tables = [
        name for name in tables if not published_table(lake, name).has(run.id)
    ]
    return RefreshReport(
        run.id,
        harvest_report,
        ingest_report,
        publish(lake, pending_tables, run.id) or {},
    )


def reconcile(lake: Lake, run: Run) -> DataFrame:
    """Return landed batch and work counts alongside master row and citation totals for each search in a run."""
    landed = (
        lake.landing.batches(run.id)
        .groupBy("concept_name", "batch_name")
        .agg(count("*").alias("works"))
    )
    run_rows = lake.master.read().filter(
        col("batch_name").contains(run.id.rpartition("_")[0])
    )
    published = run_rows.groupBy("batch_name").agg(
        count("*").alias("rows"), F.sum("cited_by_count").alias("citations")
    )
    return (
        landed.join(published, "batch_name", "left")
        .groupBy("concept_name")
        .agg(
            count("*").alias("batches"),
            F.sum("works").alias("works_landed"),
            zero_if_null(F.sum("rows")).alias("master_rows"),
            zero_if_null(F.sum("citations")).alias("master_citations"),
        )
    )
