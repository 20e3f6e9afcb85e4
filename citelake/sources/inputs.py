"""Readers for the input tables, each stored as a Parquet file or folder in a common data folder."""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from citelake import schemas

INPUT_SCHEMAS = {
    "work_corpus": schemas.WORK_SCHEMA,
    "concept_catalog": schemas.CONCEPT_CATALOG_SCHEMA,
    "harvest_requests": schemas.HARVEST_REQUESTS_SCHEMA,
    "api_pages": schemas.API_PAGES_SCHEMA,
    "landing_files": schemas.LANDING_FILES_SCHEMA,
    "landed_works": schemas.LANDED_WORKS_SCHEMA,
    "works_flat": schemas.FLAT_SCHEMA,
    "saved_selections": schemas.SELECTIONS_SCHEMA,
}

# By default, Spark's file streams ignore files that are much older than the newest one they have seen.
UNLIMITED_FILE_AGE = "36500d"


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return posixpath.join(data_dir, f"{table_name}.parquet")


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def read_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_input(spark, data_dir, table_name) for table_name in table_names]


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that would use at most half the cores. Intended for rows that are expensive to parse."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 0 < df.rdd.getNumPartitions() <= parallelism // 2
        else df
    )


def create_parameter_table(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of job parameters, such as searches or selections, whose size the optimizer knows."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty and can prune from query plans."""
    return spark.createDataFrame([], schema).limit(0)


def split_by_arrival(df: DataFrame, max_loads: int) -> list[DataFrame]:
    """Split `df` by `landed_at` into at most `max_loads` consecutive loads of roughly equal size.

    A backfill processes the loads in order, so a failure requires rerunning one load, not the full history.
    """
    if max_loads < 2:
        return [df]
    quantiles = percentile_approx(
        "landed_at", [index / max_loads for index in range(1, max_loads)], 100
    )
    cutoffs = df.agg(quantiles.cast("array<string>")).first()[0] or []
    loads, remaining_df = [], df
    for cutoff in dict.fromkeys(cutoffs):
        landed_by_cutoff = col("landed_at") <= lit(cutoff).cast(schemas.TIMESTAMP)
        loads.append(remaining_df.where(landed_by_cutoff))
        remaining_df = df.where(~landed_by_cutoff)
    return [*loads, remaining_df]
