"""Tests for the physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pytest
from citelake.queries import dashboard
from citelake.sources.revisits import source_file_id, prune_to_files
from tests.comparing import get_physical_plan, rows_of


def get_scanned_columns(plan):
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


@pytest.mark.parametrize(
    "query",
    [dashboard.author_leaderboard, dashboard.most_cited_works, dashboard.detail_view],
)
def test_top_n_queries_scan_once_and_limit_before_shuffle(spark, sample_dir, query):
    plan = get_physical_plan(query(spark, sample_dir))
    assert plan.count("works_flat.parquet") == 1
    assert re.search(r"row_number\(\), \d+, Partial", plan)
    assert not re.search(r"\wJoin|Cartesian|SinglePartition", plan)


def test_file_pruning_reads_only_selected_files(spark, tmp_path):
    spark.range(0, 2, 1, 2).write.parquet(str(tmp_path / "two files"))
    df = spark.read.parquet(str(tmp_path / "two files"))
    file_id = df.filter("id = 0").select(source_file_id(df)).first()[0]
    # Corrupt the other file so that any attempt to read it fails.
    next(tmp_path.glob("*/part-00001*")).write_bytes(b"no table")
    assert rows_of(prune_to_files(df, [file_id])) == [(0,)]


def test_most_cited_works_scan_stage_has_no_sort_or_aggregate(spark, sample_dir):
    plan_tree = get_physical_plan(
        dashboard.most_cited_works(spark, sample_dir)
    ).partition("\n\n")[0]
    scan_stage = plan_tree.rpartition("Exchange")[2]
    assert "Scan parquet" in scan_stage and not re.search("Sort|Aggregate", scan_stage)
