"""Queries on the landed raw data and on the jobs that flatten and archive it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citelake.operators import landing_checks, quality
from citelake.plans import archive, ingest
from citelake.queries.lakes import create_lake_with_landed_files
from citelake.sources.inputs import ensure_min_parallelism, read_input
from citelake.sources.lake import Lake


def flatten_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the flat table from the landed JSON files, skipping invalid files.

    This table is the source for every mart and dashboard query. Repeated harvests of a work are not deduplicated.
    """
    lake = create_lake_with_landed_files(spark, data_dir)
    ingest.rebuild_from_landing(lake)
    return lake.flat.read()


def flatten_landed_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the flat table from the parsed batches.

    Row-based sources go through the same cleaning as files. Duplicate rows are retained.
    """
    lake = Lake.scratch(spark)
    ingest.rebuild_from_copies(lake, read_input(spark, data_dir, "landed_works"))
    return lake.flat.read()


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the landing zone and return the quarantined files with their rejection reasons.

    Each file is accepted or rejected as a whole, so the result lists the harvests to fetch again.
    """
    lake = create_lake_with_landed_files(spark, data_dir)
    ingest.validate_landing(lake)
    return lake.quarantine.read()


def landing_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landed files and parsed batches into the raw archive, and list the archived copies.

    The archive stores complete documents in a few large files, so history is cheap to reprocess.
    """
    lake = create_lake_with_landed_files(spark, data_dir)
    archive.compact(lake, read_input(spark, data_dir, "landed_works"))
    return archive.read_archive_index(lake)


def landing_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, works and rows per arrival date for ingest reconciliation.

    The difference between rows extracted and rows saved is the number of authorships on untitled works.
    """
    return landing_checks.ingest_counts_per_day(
        ensure_min_parallelism(read_input(spark, data_dir, "landing_files"))
    )


def landing_batch_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each landed file's concept, harvest time and arrival delay, and flag the latest file per concept.

    File contents are not read, so this is a cheap freshness check for concepts that are late or no longer arriving.
    """
    return landing_checks.build_batch_inventory(
        read_input(spark, data_dir, "landing_files")
    )


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types in the raw works to detect schema drift.

    A recent first-seen date or an old last-seen date indicates that a key was added, was dropped or changed type.
    """
    return landing_checks.profile_fields(
        ensure_min_parallelism(read_input(spark, data_dir, "landing_files"))
    )


def number_coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw years and citation counts that are coerced during cleaning.

    Cleaning never raises an error, so a spike in unparseable numbers is only visible here.
    """
    return quality.profile_numeric_coercions(
        read_input(spark, data_dir, "landed_works")
    )
