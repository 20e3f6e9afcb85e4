"""Queries on the flat table, the marts, and the daily run that rebuilds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc

from citelake.functions.documents import produces_flat_rows
from citelake.operators import marts, quality, works
from citelake.operators.harvest import SCHEDULED_SEARCHES
from citelake.plans import retention
from citelake.plans.export import export
from citelake.plans.extract import harvest_searches
from citelake.plans.ingest import rebuild_from_copies
from citelake.plans.publish import MASTER, PUBLISHED_TABLES, mart_table, publish
from citelake.plans.refresh import reconcile, refresh
from citelake.plans.runs import Run
from citelake.queries.lakes import (
    create_lake_with_flat_table,
    create_lake_with_landed_files,
)
from citelake.schemas import HIERARCHY_COLUMNS
from citelake.sources.inputs import input_path, read_input, read_inputs
from citelake.sources.lake import Lake
from citelake.sources.scratch import create_scratch_folder


def _publish_and_read_mart(
    spark: SparkSession, data_dir: str, mart: marts.Mart
) -> DataFrame:
    lake = create_lake_with_flat_table(spark, data_dir)
    publish(lake, [mart.name])
    return mart_table(lake, mart).read()


def mart_yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the mart of work and citation totals per topic and year.

    Each work is counted once, but its citations are summed across all of its authors and copies.
    """
    return _publish_and_read_mart(spark, data_dir, marts.YEARLY_TRENDS)


def mart_top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the mart of work and citation totals per topic and author name.

    It includes every author, most cited first. Authors with the same name are aggregated into one row.
    """
    return _publish_and_read_mart(spark, data_dir, marts.TOP_AUTHORS)


def mart_top_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the mart of work and citation totals per topic and institution.

    It includes every institution, in descending order of work count. Only first affiliations are counted.
    """
    return _publish_and_read_mart(spark, data_dir, marts.TOP_INSTITUTIONS)


def mart_top_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the mart of each topic's ten most cited works.

    Each work lists all of its institutions, and missing values are filled from its later copies.
    """
    return _publish_and_read_mart(spark, data_dir, marts.TOP_WORKS)


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the marts and the master table, and return the union of all four marts in a common schema.

    `item` is the year, author, institution or title. All tables are built from the same version of the flat table.
    """
    lake = create_lake_with_flat_table(spark, data_dir)
    publish(lake)

    def read_aligned_mart(
        mart: marts.Mart, item_column: str, **renames: str
    ) -> DataFrame:
        mart_rows = (
            mart_table(lake, mart)
            .read()
            .withColumnsRenamed({item_column: "item", **renames})
        )
        return mart_rows.withColumns(
            {"mart": lit(mart.name), "item": col("item").cast("string")}
        )

    rows = read_aligned_mart(
        marts.TOP_WORKS, "title", cited_by_count="citations", institution="institutions"
    )
    for mart in marts.TOTALS_MARTS:
        rows = rows.unionByName(
            read_aligned_mart(mart, mart.item, total_citations="citations"),
            allowMissingColumns=True,
        )
    return rows.select(
        "mart",
        *HIERARCHY_COLUMNS,
        "item",
        "total_works",
        "citations",
        "publication_year",
        "institutions",
    )


def daily_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily refresh on top of the landed history and return the updated yearly trends.

    This is the job to schedule: it harvests, rebuilds the flat table, and publishes all five tables.
    """
    lake = create_lake_with_landed_files(spark, data_dir)
    refresh(
        lake, *read_inputs(spark, data_dir, "concept_catalog", "work_corpus"), Run()
    )
    return mart_table(lake, marts.YEARLY_TRENDS).read()


def refresh_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a daily run that is interrupted and resumed twice, and return its reconciliation per search.

    The run stops after four searches and again after two tables. It then completes and is rerun to test idempotency.
    """
    lake, run = Lake.scratch(spark), Run()
    catalog, corpus = read_inputs(spark, data_dir, "concept_catalog", "work_corpus")
    harvest_searches(lake, catalog, corpus, run, SCHEDULED_SEARCHES[:4])
    for tables in (PUBLISHED_TABLES[:2], PUBLISHED_TABLES, PUBLISHED_TABLES):
        refresh(lake, catalog, corpus, Run.from_id(run.id), tables=tables)
    return reconcile(lake, run)


def export_published_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five tables, export them as plain Parquet, and return the manifest with their control totals.

    Downstream tools can read the exported folders without this library and validate them against the manifest.
    """
    lake = create_lake_with_flat_table(spark, data_dir)
    publish(lake)
    return export(lake, create_scratch_folder(spark, "export").path)


def expire_replaced_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate monthly refreshes and one uncommitted write, then delete unused folders and report what remains.

    Each version of the flat and master tables is listed with its published and remaining row counts.
    """
    lake = Lake.scratch(spark)
    copies = read_input(spark, data_dir, "landed_works")
    landed_month = trunc(col("landed_at").cast("date"), "month")
    for (month_start,) in sorted(copies.select(landed_month).distinct().collect()):
        valid_copies = copies.filter(
            (landed_month <= month_start) & produces_flat_rows()
        )
        if rebuild_from_copies(lake, valid_copies, month_start.isoformat()):
            publish(lake, [MASTER], month_start.isoformat())
    lake.flat.draft(lake.flat.read())
    retention.delete_unused_folders(lake)
    versions = retention.list_stored_versions(lake.flat).union(
        retention.list_stored_versions(lake.master)
    )
    return versions.withColumn("label", col("label").cast("date")).withColumnRenamed(
        "label", "month_start"
    )


def work_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per work with all of its institutions, filling missing values from later copies.

    Use this when you need work-level rather than authorship-level rows.
    """
    return works.consolidate_works_with_copy_count(
        read_input(spark, data_dir, "works_flat")
    )


def flat_table_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the flat table's schema, then count the rows per batch that the marts would drop or miscount.

    Run this before publishing to catch batches with too many missing values.
    """
    return quality.count_defects_per_batch(
        spark.read.parquet(input_path(data_dir, "works_flat"))
    )


def topic_hierarchy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find topic names that map to more than one field or domain.

    Rankings and filters are keyed on topic name alone, so they conflate these topics.
    """
    return quality.find_hierarchy_conflicts(read_input(spark, data_dir, "works_flat"))
