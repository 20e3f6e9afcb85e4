"""Queries on how works change between harvests, and on the jobs that merge those changes into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citelake.operators import history
from citelake.operators.marts import TOP_AUTHORS
from citelake.plans import incremental_marts, merge, repair
from citelake.plans.publish import mart_table
from citelake.plans.runs import Run
from citelake.queries.lakes import create_lake_with_flat_table
from citelake.sources.inputs import split_by_arrival, read_input, read_inputs
from citelake.sources.lake import Lake

NUM_LOADS = 3


def _split_into_loads(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    loads = split_by_arrival(read_input(spark, data_dir, "landed_works"), NUM_LOADS)
    return {f"load-{number}": load for number, load in enumerate(loads, 1)}


def upsert_current_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed works one load at a time and return the latest state of each work.

    Copies are ordered by harvest time, so the result is independent of batch arrival order.
    """
    lake = Lake.scratch(spark)
    for load_id, load in _split_into_loads(spark, data_dir).items():
        merge.upsert_works(lake, load, load_id)
    current = merge.current_works_table(lake).read()
    return current.select(
        "work_id",
        *history.TRACKED_COLUMNS,
        "batch_name",
        "harvested_at",
        "first_harvested_at",
    )


def merge_flat_latest_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each re-harvested work's rows with its latest copy and return the flat table.

    This prevents daily harvests from accumulating duplicates that inflate the marts.
    """
    lake = Lake.scratch(spark)
    lake.flat.replace(read_input(spark, data_dir, "works_flat"))
    merge.replace_reharvested(lake, read_input(spark, data_dir, "landed_works"))
    return lake.flat.read()


def sync_master_with_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master table after syncing citation counts from the corpus and deleting withdrawn works.

    This refreshes the dashboard between harvests. Works that were never harvested are not inserted.
    """
    lake = Lake.scratch(spark)
    lake.master.replace(read_input(spark, data_dir, "works_flat"))
    merge.sync_master(lake, read_input(spark, data_dir, "work_corpus"))
    return lake.master.read()


def backfill_from_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the corpus works that the harvests missed and return the published master table.

    This extends the dashboard to the full corpus. Harvested rows are unchanged.
    """
    lake = create_lake_with_flat_table(spark, data_dir)
    repair.backfill(lake, read_input(spark, data_dir, "work_corpus"), Run())
    return lake.master.read().drop("batch_name", "work_pos")


def recover_missing_work_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing work ids by matching on title and author, and return the match result for each copy.

    Copies with a null id are excluded from the marts' work counts, and the dashboard treats them all as one work.
    """
    lake = create_lake_with_flat_table(spark, data_dir)
    repair.recover_ids(lake, read_input(spark, data_dir, "work_corpus"))
    return repair.id_recoveries_table(lake).read()


def incremental_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the marts from the flat table, add the landed works incrementally, and return the author mart.

    The result matches a full rebuild without flattening earlier loads again.
    """
    lake = create_lake_with_flat_table(spark, data_dir)
    incremental_marts.bootstrap_from_flat_table(lake)
    for load_id, load in _split_into_loads(spark, data_dir).items():
        incremental_marts.add_copies(lake, load, load_id)
    return mart_table(lake, TOP_AUTHORS).read()


def work_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the version history of every work (SCD Type 2).

    A change in title, year, citation count or topic starts a new version, which enables point-in-time lookups.
    """
    lake = Lake.scratch(spark)
    merge.rebuild_history(lake, read_input(spark, data_dir, "landed_works"))
    return merge.work_history_table(lake).read()


def corpus_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find works that are stale, withdrawn, or not yet harvested.

    Each work's latest copy is compared with the corpus to identify candidates for re-harvesting.
    """
    return history.diff_against_snapshot(
        *read_inputs(spark, data_dir, "landed_works", "work_corpus")
    )


def month_end_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return work and citation totals per domain as of each month end.

    Late-arriving batches never change a closed month, so historical reports are reproducible.
    """
    return history.compute_month_end_totals(read_input(spark, data_dir, "landed_works"))


def citation_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work's citation gain between consecutive harvest days.

    This identifies trending works before their totals stand out.
    """
    return history.compute_citation_gains(read_input(spark, data_dir, "landed_works"))


def harvest_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the works that enter, exit or move within a concept's ranking between consecutive harvests.

    High churn indicates that many works have similar citation counts near the harvest limit's cutoff.
    """
    return history.compute_rank_changes(read_input(spark, data_dir, "landed_works"))
