"""Tests comparing every built-in query with its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from citelake.queries.catalog import queries_by_name
from citelake.queries.statements import load_statement, list_statement_names
from tests.building import large_table_session
from tests.comparing import assert_matches_sql, rows_of

QUERIES = queries_by_name()
QUERY_DOCS_PATH = Path(__file__).parents[1] / "docs" / "queries.md"

# Small queries spend most of their time in single-threaded planning, so run several concurrently.
MAX_CONCURRENT_QUERIES = 4


def get_documented_columns(name: str) -> list[str]:
    output_match = re.search(
        rf"(?s)### `{name}`.*?- Output: (.*?)(\n\n|\Z)",
        QUERY_DOCS_PATH.read_text(encoding="utf-8"),
    )
    return re.findall(r"\w+", output_match[1])


def check(spark: SparkSession, name: str, data_dir: str) -> int | list[tuple]:
    """Validate a query against its docs and reference SQL. Return the row count, or the rows if it has no SQL."""
    result_df = QUERIES[name](spark, data_dir)
    assert result_df.columns == get_documented_columns(name)
    return (
        assert_matches_sql(result_df, data_dir, load_statement(name))
        if name in list_statement_names()
        else rows_of(result_df)
    )


@pytest.fixture(scope="module")
def checks(
    request, spark, sample_dir, awkward_dir, empty_dir
) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit a check for each selected test in this module and yield the futures, keyed by query and dataset."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    futures = {}
    for case in selected_cases:
        session = (
            large_table_session(spark)
            if case["tables"] == "awkward"
            else spark.newSession()
        )
        futures[case["name"], case["tables"]] = pool.submit(
            check, session, case["name"], data_dirs[case["tables"]]
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", list_statement_names())
def test_query_matches_reference_sql(checks, name, tables):
    assert checks[name, tables].result() > 0 or tables == "empty"


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(list_statement_names())))
def test_query_without_reference_sql_handles_empty_tables(checks, name, tables):
    rows = checks[name, tables].result()
    if name == "export_published_tables":
        assert [row[-2:] for row in rows] == [(0, 0)] * 5
    else:
        assert rows == ([(None, 0, 0, 0, 0)] if name == "approx_topic_reach" else [])
