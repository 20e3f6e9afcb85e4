"""Tests for jobs that merge loads into stored tables: idempotency, late-arriving data and failure recovery."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql.functions import col, raise_error
from citelake.plans import merge, repair
from citelake.plans.runs import Run
from tests.building import (
    NOON,
    authorship,
    read_files_recursively,
    make_flat_table,
    landed,
    landed_works,
    topic,
    work,
)
from tests.comparing import assert_same_rows, rows_of

EARLIER = NOON - timedelta(days=3)


def test_upsert_does_not_overwrite_newer_record_with_late_data(spark, lake):
    merge.upsert_works(
        lake, landed_works(spark, landed(work("w1", 9, title=None))), "first"
    )
    late_df = landed_works(
        spark,
        landed(work("w1", 5), "b0", 0, EARLIER),
        landed(work(None), "b0", 1, EARLIER),
    )
    with pytest.raises(Exception, match="lost"):
        merge.upsert_works(
            lake,
            late_df.withColumn("title", raise_error("lost").cast("string")),
            "late",
        )
    assert rows_of(merge.current_works_table(lake).read(), "first_harvested_at") == [
        (NOON,)
    ]

    for _ in range(2):
        merge.upsert_works(lake, late_df, "late")
        current_df = merge.current_works_table(lake).read()
        assert rows_of(current_df, "title", "cited_by_count", "first_harvested_at") == [
            (None, 9, EARLIER)
        ]
        assert merge.missing_id_copies_table(lake).read().count() == 1


def test_reharvested_work_replaces_all_its_existing_rows(spark, lake):
    lake.flat.replace(
        make_flat_table(
            spark, [{"work_id": work_id} for work_id in ("w1", "w1", "w2", None)]
        )
    )
    updated_work = work("w1", authorships=[authorship("new")])
    landed_df = landed_works(
        spark,
        landed(updated_work),
        landed(updated_work),
        landed(work("w2", authorships=[]), position=1),
    )
    for _ in range(2):
        merge.replace_reharvested(lake, landed_df)
        assert_same_rows(
            lake.flat.read().select("work_id", "author_id"),
            [("w1", "new"), ("w2", None), (None, None)],
        )


def test_sync_reports_changes_and_is_idempotent(spark, lake):
    lake.master.replace(
        make_flat_table(
            spark,
            [
                {"work_id": work_id}
                for work_id in ("up", "up", "unreadable", "gone", None)
            ],
        )
    )
    corpus_df = landed_works(
        spark,
        *map(landed, [work("up", "7.5"), work("up", "7.5"), work("unreadable", "n/a")]),
    )
    assert merge.sync_master(lake, corpus_df) == merge.SyncReport(
        rows_updated=2, rows_deleted=1
    )
    files_before_rerun = read_files_recursively(lake.root)
    assert merge.sync_master(lake, corpus_df) == merge.SyncReport(0, 0)
    assert read_files_recursively(lake.root) == files_before_rerun


def test_backfill_adds_each_missing_work_once(spark, lake):
    lake.flat.replace(make_flat_table(spark, [{"work_id": "held"}, {"work_id": None}]))
    works = [
        work("held"),
        work("new"),
        work("new"),
        work("untitled", title=None),
        work("unsigned", authorships=[]),
    ]
    corpus_df = landed_works(spark, *map(landed, works))
    assert repair.backfill(lake, corpus_df, Run()) == repair.BackfillReport(
        added=1, present=1, unusable=2
    )
    is_backfilled = col("batch_name").startswith(repair.BACKFILL_PREFIX)
    assert_same_rows(
        lake.master.read().select("work_id", is_backfilled),
        [("held", False), (None, False), ("new", True)],
    )
    assert repair.backfill(lake, corpus_df, Run()) == repair.BackfillReport(
        added=0, present=2, unusable=2
    )
    assert (lake.flat.read().count(), lake.master.count()) == (3, 1)


def test_recover_ids_updates_only_missing_ids(spark, lake):
    match_key = {"title": "Title of w1", "author_id": "a1"}
    rows = [
        match_key,
        {"work_pos": 0, "auth_pos": 1},
        match_key | {"work_id": "known"},
        {"title": "Other"},
    ]
    lake.flat.replace(make_flat_table(spark, rows))
    outcome_counts = repair.recover_ids(lake, landed_works(spark, landed(work("w1"))))
    assert outcome_counts == {"recovered": 1, "ambiguous": 0, "unmatched": 1}
    assert_same_rows(
        lake.flat.read(),
        make_flat_table(
            spark, [row | {"work_id": "w1"} for row in rows[:2]] + rows[2:]
        ),
    )
