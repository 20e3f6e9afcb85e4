"""Export the published tables for downstream tools, as plain Parquet directories with predictable names."""

from __future__ import annotations

import logging
import posixpath
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from citelake.functions.numbers import zero_if_null
from citelake.plans.publish import PUBLISHED_TABLES, published_table
from citelake.session import run_concurrently
from citelake.sources import folders
from citelake.sources.lake import Lake

log = logging.getLogger(__name__)

MANIFEST = "manifest"


def _compute_control_totals(
    spark: SparkSession, table_name: str, location: str
) -> DataFrame:
    """Read back an exported table and return its manifest row, with column names, row count and citation total."""
    exported = spark.read.parquet(location)
    citation_column = (
        "total_citations" if "total_citations" in exported.columns else "cited_by_count"
    )
    return exported.agg(
        lit(table_name).alias("table_name"),
        lit(location).alias("location"),
        lit(exported.columns).alias("column_names"),
        count("*").alias("total_rows"),
        zero_if_null(F.sum(citation_column)).alias("citations"),
    )


def export(lake: Lake, target: str) -> DataFrame | None:
    """Write the marts and the master table of one publish run to `target/<name>`, and return their manifest.

    The manifest is written last, to `target/manifest`, so it also serves as a completion marker. Nothing under
    `target` is ever deleted or overwritten: use a new directory for each export, or clear the old one first.
    Returns None without writing anything if any table has not been published.
    """
    tables = {name: published_table(lake, name) for name in PUBLISHED_TABLES}
    versions = {name: table.newest() for name, table in tables.items()}
    if None in versions.values():
        log.warning("not all tables are published; %s stays as it is", target)
        return None
    if len({version.label for version in versions.values()}) > 1:
        raise RuntimeError(
            "the tables stem from different publications; publish them all first"
        )
    paths = {name: posixpath.join(target, name) for name in (*tables, MANIFEST)}
    if existing_paths := [
        path for path in paths.values() if folders.exists(lake.spark, path)
    ]:
        raise FileExistsError(
            f"an earlier export is in the way: {', '.join(existing_paths)}"
        )

    def export_table(name: str) -> DataFrame:
        tables[name].read_version(versions[name].drafts).drop("place").write.parquet(
            paths[name]
        )
        return _compute_control_totals(lake.spark, name, paths[name])

    totals = run_concurrently(
        lake.spark, *(partial(export_table, name) for name in tables)
    )
    reduce(DataFrame.union, totals).write.parquet(paths[MANIFEST])
    return lake.spark.read.parquet(paths[MANIFEST])
