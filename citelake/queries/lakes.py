"""Scratch lakes seeded from an input table, which is registered in place rather than copied."""

from __future__ import annotations

from pyspark.sql import SparkSession

from citelake.sources.commits import DataFolder
from citelake.sources.inputs import input_path
from citelake.sources.lake import Lake


def create_lake_with_landed_files(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake whose landing zone contains the files packed in `landing_files`."""
    lake = Lake.scratch(spark)
    lake.landing.packs.commit([DataFolder(input_path(data_dir, "landing_files"))])
    return lake


def create_lake_with_flat_table(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake with `works_flat` as its flat table."""
    lake = Lake.scratch(spark)
    lake.flat.publish([DataFolder(input_path(data_dir, "works_flat"))])
    return lake


def create_lake_with_master_table(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake with `works_flat` as its master table."""
    lake = Lake.scratch(spark)
    lake.master.publish([DataFolder(input_path(data_dir, "works_flat"))])
    return lake
