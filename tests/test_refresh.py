"""Tests for the daily refresh, failure recovery, and serving of published tables."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql.functions import raise_error
from citelake.plans.refresh import refresh
from citelake.plans.runs import Run
from citelake.schemas import CONCEPT_CATALOG_SCHEMA, WORK_SCHEMA
from citelake.sources.commits import CommitLog
from citelake.sources.inputs import create_parameter_table
from citelake.sources.lake import Lake
from tests.building import read_files_recursively, make_flat_table, work
from tests.comparing import rows_of


@pytest.fixture(scope="module")
def inputs(spark):
    catalog = [
        {"id": "c1", "display_name": "Physics"},
        {"id": "c2", "display_name": "Biology"},
    ]
    corpus = [
        work("w1", 10, "c1", "c2"),
        work("w2", 5, "c1"),
        work("w3", 7, "c2", title=None),
    ]
    return create_parameter_table(
        spark, catalog, CONCEPT_CATALOG_SCHEMA
    ), create_parameter_table(spark, corpus, WORK_SCHEMA)


def crash_refresh_before_commit(monkeypatch, table_name, *refresh_args):
    """Run a refresh that fails after writing the given table's data but before committing it."""
    original_commit = CommitLog.commit

    def commit_or_fail(table, *args, **kwargs):
        if table.name == table_name:
            raise ConnectionError
        original_commit(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(CommitLog, "commit", commit_or_fail)
        refresh(*refresh_args)


def test_failed_write_preserves_previous_version(spark, lake):
    lake.flat.replace(make_flat_table(spark, [{"work_id": "old"}]))
    with pytest.raises(Exception, match="lost"):
        lake.flat.replace(
            lake.flat.read().withColumn("title", raise_error("lost").cast("string"))
        )
    assert rows_of(lake.flat.read(), "work_id") == [("old",)]


def test_lake_is_relocatable(spark, lake, tmp_path):
    lake.flat.replace(make_flat_table(spark, [{"work_id": "w1"}]))
    relocated_lake = Lake(
        spark, str(shutil.copytree(lake.root, tmp_path / "else where"))
    )
    assert relocated_lake.flat.locations()[0].startswith(relocated_lake.root)
    assert rows_of(relocated_lake.flat.read(), "work_id") == [("w1",)]


def test_master_table_has_one_file_per_year_regardless_of_input_partitions(spark, lake):
    lake.master.replace(
        make_flat_table(spark, [{"publication_year": 2020 + i % 3} for i in range(60)])
    )
    assert (
        sum(
            path.suffix == ".parquet"
            for path in read_files_recursively(lake.master.path)
        )
        == 3
    )
