"""Tests for streaming jobs that restart from a checkpoint between deliveries."""

from __future__ import annotations

import os
from contextlib import contextmanager
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest

from citelake.operators.selections import (
    MAX_INLINED_SELECTIONS,
    Selection,
    create_selection_table,
)
from citelake.schemas import LANDED_WORKS_SCHEMA
from citelake.sources import landing
from citelake.sources.commits import CommitLog
from citelake.sources.lake import Lake
from citelake.streaming import alerts, monitoring, trends, works
from citelake.streaming.runner import ParquetFeed
from tests.building import NOON, authorship, landed, landed_works, topic, work
from tests.comparing import assert_same_rows, rows_of

HOUR = timedelta(hours=1)


@pytest.fixture
def deliver(spark, lake):
    """Return a function that writes rows to the feed and runs a job from its checkpoint until it catches up."""
    feed = ParquetFeed(spark, lake.path("feed"), LANDED_WORKS_SCHEMA)

    def deliver_and_run(job, *rows):
        feed.deliver(landed_works(spark, *rows))
        job(lake, feed.watch()).awaitTermination()

    return deliver_and_run


@contextmanager
def dying_after_commit(monkeypatch):
    """Inject and expect a stream failure after the output is committed but before progress is checkpointed."""
    original_commit = CommitLog.commit

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise ConnectionError("lost")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
        patch.setattr(CommitLog, "commit", commit_then_fail)
        yield


def test_batch_replay_after_crash_is_idempotent(monkeypatch, lake, deliver):
    deliver(trends.maintain_trends, landed(work("w1", 10, authorships=[None, None])))
    assert rows_of(
        trends.live_trends_table(lake).read(), "total_works", "total_citations"
    ) == [(1, 20)]
    with dying_after_commit(monkeypatch):
        deliver(
            trends.maintain_trends,
            landed(work("w1", 11), "b2"),
            landed(work("w2", 1), "b2", 1),
        )
    deliver(trends.maintain_trends, landed(work("w2", 2), "b3"))
    assert rows_of(
        trends.live_trends_table(lake).read(), "total_works", "total_citations"
    ) == [(2, 34)]


def test_late_citation_count_is_ordered_by_event_time(lake, deliver):
    deliver(
        works.track_citations, landed(work("w1", 5)), landed(work("w2", 1), position=1)
    )
    deliver(
        works.track_citations,
        landed(work("w1", 8), "b0", at=NOON - HOUR),
        landed(work("w2", "n/a"), "b2"),
    )
    assert rows_of(works.citation_changes_table(lake).read("1").drop("delivery")) == [
        ("w1", NOON - HOUR, 8, NOON, 5, 8, -3)
    ]


def test_top_works_promotes_unlisted_work_when_leader_loses_citations_or_changes_topic(
    lake, deliver
):
    job = partial(works.maintain_top_works, limit=1)

    def read_top_works():
        return sorted(
            rows_of(works.live_top_works_table(lake).read(), "topic", "work_id")
        )

    deliver(
        job,
        *(
            landed(work(f"w{citations}", citations), position=citations)
            for citations in (7, 8, 9)
        ),
    )
    assert read_top_works() == [("ML", "w9")]
    deliver(job, landed(work("w9", 0), "b2", at=NOON + HOUR))
    assert read_top_works() == [("ML", "w8")]
    deliver(
        job, landed(work("w8", 8, primary_topic=topic("Art")), "b3", at=NOON + HOUR)
    )
    assert read_top_works() == [("Art", "w8"), ("ML", "w7")]


def test_late_record_updates_counts_for_its_harvest_date(lake, deliver):
    first_record = landed(work("w1"), landed_at=NOON + 24 * HOUR)
    deliver(monitoring.maintain_daily_counts, first_record)
    late_record = landed(
        work("w2", title=None), position=1, landed_at=NOON + 999 * HOUR
    )
    deliver(monitoring.maintain_daily_counts, first_record, late_record)
    assert rows_of(monitoring.daily_counts_table(lake).read()) == [
        ("Physics", NOON.date(), 1, 2, 1, 1)
    ]


def test_late_record_merges_two_streaks(lake, deliver):
    deliver(
        monitoring.maintain_streaks,
        landed(work("w1")),
        landed(work("w1"), "b3", at=NOON + 72 * HOUR),
    )
    assert monitoring.streaks_table(lake).read().count() == 2
    deliver(monitoring.maintain_streaks, landed(work("w1"), "b2", at=NOON + 36 * HOUR))
    assert rows_of(monitoring.streaks_table(lake).read()) == [
        ("Physics", NOON, NOON + 72 * HOUR, 3, 3)
    ]


def test_alert_is_emitted_only_on_first_match(spark, lake, deliver):
    selections = create_selection_table(
        spark, Selection(1), Selection(2, institutions=["Y"])
    )
    job = partial(alerts.raise_alerts, selections=selections)
    deliver(job, landed(work("w1", authorships=[authorship("a1", "Ada", "X", "Y")])))
    deliver(
        job, landed(work("w1", authorships=[None, authorship("a1", "Ada", "Y")]), "b2")
    )
    for delivery, expected in (("0", (1, "w1", "b1")), ("1", (2, "w1", "b2"))):
        assert rows_of(alerts.alerts_table(lake).read(delivery).drop("title")) == [
            expected
        ]


def test_alerts_use_sharding_when_selections_are_too_large_to_broadcast(
    spark_as_if_large, tmp_path
):
    lake = Lake(spark_as_if_large, str(tmp_path))
    selections = [
        Selection(i, year_from=2024 + i // 2) for i in range(MAX_INLINED_SELECTIONS + 1)
    ]
    feed = ParquetFeed(lake.spark, lake.path("feed"), LANDED_WORKS_SCHEMA)
    feed.deliver(
        landed_works(
            lake.spark, *(landed(work(f"w{i}"), position=i) for i in range(20))
        )
    )
    alerts.raise_alerts(
        lake, feed.watch(), create_selection_table(lake.spark, *selections)
    ).awaitTermination()
    expected = [(selection_id, f"w{i}") for selection_id in (0, 1) for i in range(20)]
    assert_same_rows(
        alerts.alerts_table(lake).read().select("selection_id", "work_id"), expected
    )
