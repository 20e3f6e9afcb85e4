"""Tests for reading landing files, rejecting invalid ones, and archiving. The corrupt payloads are synthetic."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit
from citelake.operators.landing_checks import profile_fields
from citelake.operators.quality import count_defects_per_batch
from citelake.plans import archive
from citelake.schemas import SchemaMismatchError
from tests.building import (
    to_json_bytes,
    write_landing_files,
    make_file_table,
    make_flat_table,
    landed,
    landed_works,
    work,
)
from tests.comparing import assert_same_rows, rows_of

REJECTION_REASONS = {
    b"": "not_json",
    b'[{"id": "w': "not_json",
    b"[{'id': 'w'}]": "not_json",
    b"\xef\xbb\xbf[]": "not_json",
    b"[] trailing]": "not_json",
    b"[][]": "not_json",
    b"[], []": "not_json",
    b'[]], "seal": 1}': "not_json",
    b'[{"id": NaN}]': "not_json",
    b'[{"id": 01}]': "not_json",
    b'[{"other": "raw\ttab"}]': "not_json",
    b"[{},]": "not_json",
    b"<html></html>": "not_json",
    b'[{"id": "\xe9"}]': "not_utf8",
    b'{"results": []}': "not_array",
    b"null": "not_array",
    b'"[]"': "not_array",
    b"[{}, 7]": "bad_element",
    b'[""]': "bad_element",
    b"[[]]": "bad_element",
}


def reference_rejection_reason(content: bytes) -> str | None:
    try:
        text = content.decode()
    except UnicodeDecodeError:
        return "not_utf8"
    try:
        value = json.loads(text, parse_constant=int)
    except ValueError:
        return "not_json"
    if not isinstance(value, list):
        return "not_array"
    return (
        None
        if all(isinstance(element, dict | None) for element in value)
        else "bad_element"
    )


def test_schema_validation_reports_every_mismatched_column(spark):
    invalid_df = (
        make_flat_table(spark, [{}]).drop("topic").withColumn("work_pos", lit("0"))
    )
    with pytest.raises(
        SchemaMismatchError, match="topic is missing.*work_pos is string"
    ):
        count_defects_per_batch(invalid_df)


def test_profile_classifies_quoted_values_as_strings(spark):
    content = rb'[{"a": "12", "b": "{}", "c": "null", "d\"": 1e2, "e": null, "f": 1, "f": false}]'
    profile_df = profile_fields(make_file_table(spark, {"a.json": content}))
    expected = {
        "a": "string",
        "b": "string",
        "c": "string",
        'd"': "number",
        "e": "null",
        "f": "boolean",
    }
    assert_same_rows(
        profile_df.select("field_name", "json_type"), list(expected.items())
    )


def test_archive_preserves_full_documents_and_adds_only_new_copies(spark, lake):
    document = work("w1", unknown={"deep": [1, "two"]}, publication_date="2024-01-02")
    write_landing_files(
        lake, {"a.json": to_json_bytes([None, document]), "bad.json": b"["}
    )
    parsed_df = landed_works(
        spark, *[landed(work("w2", publication_date=date(2020, 5, 6)))] * 2
    )
    assert archive.compact(lake, parsed_df) == archive.CompactionReport(2, 1)
    documents_by_layout = dict(
        rows_of(archive.archive_table(lake).read(), "layout", "document")
    )
    assert json.loads(documents_by_layout["file"]) == document
    assert json.loads(documents_by_layout["parsed"]) == work(
        "w2", publication_date="2020-05-06"
    )

    assert archive.compact(lake, parsed_df).copies_added == 0
    write_landing_files(lake, {"b.json": to_json_bytes([document])})
    assert archive.compact(lake, parsed_df).copies_added == 1
    assert archive.read_archive_index(lake).count() == 3
