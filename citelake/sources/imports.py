"""Readers for external data: JSON Lines corpus snapshots and flat tables without ordering columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, trim

from citelake.functions.strict_json import UNLIMITED_JSON_OPTIONS
from citelake.schemas import FLAT_SCHEMA, WORK_SCHEMA, conform_to_schema


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a corpus recursively from the JSON Lines files under `path`, which may be compressed.

    Each work's raw JSON is kept in `document`, so a harvest also lands fields that are not in any schema.
    A malformed record fails the job, because harvesting a corrupt snapshot would produce incorrect rankings.
    """
    lines_df = spark.read.text(path, recursiveFileLookup=True).filter(
        trim("value") != ""
    )
    parsed_df = lines_df.select(
        from_json(
            "value", WORK_SCHEMA, {"mode": "FAILFAST", **UNLIMITED_JSON_OPTIONS}
        ).alias("work"),
        "value",
    )
    return parsed_df.select("work.*", col("value").alias("document"))


def read_unordered_flat(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with the flat table's ten value columns and add the ordering columns.

    Rows are ordered by file path, then by row index within the file, so deduplication keeps the first
    row of each work that a sequential read would find.
    """
    order_columns = {
        "batch_name": col("_metadata.file_path"),
        "work_pos": col("_metadata.row_index").cast("int"),
        "auth_pos": lit(0),
    }
    return conform_to_schema(
        spark.read.parquet(path).withColumns(order_columns), FLAT_SCHEMA
    )
