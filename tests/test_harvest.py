"""Tests for selecting works from the corpus or recorded API pages and writing them to the landing zone."""

from __future__ import annotations

import json
import re
from datetime import date
from pathlib import Path

import pytest
from citelake.queries.harvest import harvest_run_log, harvest_scheduled_concepts
from citelake.queries.statements import load_shared_view
from citelake.schemas import (
    API_PAGES_SCHEMA,
    CONCEPT_CATALOG_SCHEMA,
    HARVEST_REQUESTS_SCHEMA,
    WORK_SCHEMA,
)
from citelake.sources.inputs import create_parameter_table
from tests.building import work
from tests.comparing import assert_matches_sql, rows_of

WORKS = [
    work("w1", "9", "c1", "c1"),
    work("w2", " 1e1", "c1", "c2", title='Line\nbreak "é"', authorships=[None]),
    work("w3", "9", "c1", title=None, authorships=None),
    work("old", "99", "c1", publication_date=date(2022, 12, 31)),
    work("undated", "99", "c1", publication_date=None),
]


@pytest.fixture(scope="module")
def inputs(spark):
    names = {"c0": "Old deep sea", "c1": "Deep sea", "c2": "../../Input/output: 100%"}
    catalog = ({"id": key, "display_name": name} for key, name in names.items())
    return create_parameter_table(
        spark, catalog, CONCEPT_CATALOG_SCHEMA
    ), create_parameter_table(spark, WORKS * 2, WORK_SCHEMA)


def read_landed_documents(lake):
    lines = (
        line
        for path in Path(lake.landing.path).rglob("part-*")
        for line in path.read_bytes().splitlines()
    )
    return [
        entry["work"]
        for entry in sorted(
            map(json.loads, lines), key=lambda entry: entry["origin"]["work_pos"]
        )
    ]


def test_scheduled_harvest_matches_sql(spark, sample_dir):
    result_df = harvest_scheduled_concepts(spark, sample_dir)
    assert (
        assert_matches_sql(
            result_df.drop("batch_name"),
            sample_dir,
            load_shared_view("scheduled_works"),
        )
        > 0
    )
    concept_batches = set(rows_of(result_df, "concept_name", "batch_name"))
    assert len(concept_batches) == len(dict(concept_batches))
    for concept_name, batch_name in concept_batches:
        assert re.fullmatch(
            rf"works_{concept_name.replace(' ', '_')}_\d{{8}}_\d{{6}}_[0-9a-f]{{8}}\.json",
            batch_name,
        )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_harvest_run_log_matches_sql(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    log_df = harvest_run_log(spark, data_dir)
    assert (
        assert_matches_sql(
            log_df.drop("batch_name"), data_dir, load_shared_view("request_outcomes")
        )
        > 0
    )
    batch_names = [
        name
        for (name,) in rows_of(log_df.filter("outcome != 'unmatched'"), "batch_name")
    ]
    assert (
        len(set(batch_names) - {None})
        == len(batch_names)
        == log_df.filter("batch_name IS NOT NULL").count()
    )
