"""Test the CLI stage by stage against a single data lake."""

from __future__ import annotations

import gzip
import json

import pandas as pd
import pytest

from citelake.cli import main
from citelake.schemas import FLAT_SCHEMA, TEXT, struct_schema
from citelake.streaming import alerts
from tests.building import work
from tests.comparing import rows_of


@pytest.fixture
def run(capsys, lake):
    """Provide a function that runs a CLI command against the lake and returns its stdout."""

    def run_command(*args):
        main([*args, "--lake", lake.root])
        return capsys.readouterr().out

    return run_command


def test_refresh_resumes_by_run_id(run, lake, awkward_dir):
    run_id = run("refresh", "--data", awkward_dir).split()[1]
    run("refresh", "--data", awkward_dir, "--run", run_id)
    assert lake.master.labels() == [run_id]


def test_snapshot_harvest_preserves_unknown_fields(run, lake, awkward_dir, tmp_path):
    lines = [
        json.dumps(
            work(f"w{n}", 0, "c1", cited_by_count=n, doi=f"doi {n}"), default=str
        )
        for n in (9, 10)
    ]
    part_file = tmp_path / "snapshot" / "updated=2026-06-30" / "part.gz"
    part_file.parent.mkdir(parents=True)
    part_file.write_bytes(gzip.compress("\n\n".join(lines).encode()))
    run(
        "harvest",
        "--data",
        awkward_dir,
        "--snapshot",
        str(tmp_path / "snapshot"),
        "--limit",
        "1",
    )
    assert rows_of(lake.landing.batches(work=struct_schema(doi=TEXT)), "doi") == [
        ("doi 10",)
    ]


def test_query_writes_results_to_output_directory(spark, awkward_dir, tmp_path):
    main(
        [
            "query",
            "year_bounds",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path / "bounds"),
        ]
    )
    assert rows_of(spark.read.parquet(str(tmp_path / "bounds"))) == [(-1, 2026)]
