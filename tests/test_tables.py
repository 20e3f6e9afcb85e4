"""Tests for load cost as table history grows and for the handling of old versions."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from citelake.schemas import LONG, struct_schema
from citelake.sources import folders
from citelake.sources.commits import CommitLog, DataFolder
from tests.comparing import assert_same_rows, get_physical_plan, rows_of

ID_SCHEMA = struct_schema(id=LONG)


def test_latest_commit_and_label_lookups_avoid_full_log_scan(monkeypatch, spark, lake):
    log = CommitLog(spark, lake.path("log"))
    read_calls = []
    for i in range(1, 20):
        log.commit([DataFolder(f"/elsewhere/{i}")], f"../load {i}")
        assert log.count() == i
    original_read_note = folders.read_note
    monkeypatch.setattr(
        folders,
        "read_note",
        lambda *args: read_calls.append(args) or original_read_note(*args),
    )
    assert (
        log.newest().label == "../load 19"
        and log.has("../load 7")
        and not log.has("load")
    )
    assert len(read_calls) == 2


def test_commit_is_not_visible_when_metadata_write_fails(monkeypatch, spark, lake):
    table = lake.append_table("numbers", ID_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(folders, "write_note", lambda *_: 1 / 0)
        table.append(spark.range(1), "lost")
    assert not table.has("lost")
    table.append(spark.range(2), "next")
    assert not table.has("lost") and table.read().count() == 2


def test_compacts_small_loads_without_rewriting_large_layer(spark, lake):
    table = lake.table("numbers", ID_SCHEMA)
    table.replace(spark.range(0, 1000, 1, 1))
    base_layer, layer_counts = table.layers()[0], []
    for i in range(1000, 1026):
        table.add(spark.range(i, i + 1, 1, 1), str(i))
        layer_counts.append(len(table.layers()))
    assert (
        table.layers()[0] == base_layer
        and max(layer_counts) <= 9
        and layer_counts[-1] == 3
    )
    assert_same_rows(table.read(), spark.range(1026))


def test_ledger_key_lookup_uses_predicate_pushdown(spark, lake):
    ledger = lake.ledger("numbers", ID_SCHEMA, "id", combine=lambda df: df.distinct())
    ledger.add(spark.range(500), "first")
    ledger.add(spark.range(5, 9), "second")
    matched_df = ledger.rows_of(spark.range(7, 8))
    assert rows_of(matched_df) == [(7,)] and "EqualTo(slot," in get_physical_plan(
        matched_df
    )
    assert ledger.rows_of(spark.range(20_000)).count() == 500
    assert ledger.rows_of(spark.range(0)).isEmpty()
