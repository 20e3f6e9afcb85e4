"""Builders for small test inputs. All works, people and institutions in the tests are fictional."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from citelake.schemas import FLAT_SCHEMA, LANDED_WORKS_SCHEMA, LANDING_FILES_SCHEMA
from citelake.session import BROADCAST_BYTES_KEY, ROWS_PER_SHARD_KEY
from citelake.sources.inputs import INPUT_SCHEMAS, input_path, create_parameter_table
from citelake.sources.lake import Lake

NOON = datetime(2026, 3, 1, 12)


def large_table_session(spark: SparkSession) -> SparkSession:
    """Create a session that forces the large-table code paths: no broadcasts, sharded keys, multiple partitions."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_KEY, "0")
    session.conf.set(ROWS_PER_SHARD_KEY, "5")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    # A time zone with daylight saving exposes any timestamp that is not kept timezone-naive.
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


def authorship(
    author_id: str | None, name: str | None = None, *institutions: str | None
) -> dict:
    return {
        "author": {"id": author_id, "display_name": name},
        "institutions": [{"display_name": institution} for institution in institutions],
    }


def topic(
    name: str | None = "ML", field: str | None = "CS", domain: str | None = "Physical"
) -> dict:
    return {
        "display_name": name,
        "domain": {"display_name": domain},
        "field": {"display_name": field},
    }


def work(
    work_id: str | None,
    citation_count: object = 1,
    *concepts: str | None,
    **overrides: object,
) -> dict:
    """Build a raw work with one author. `overrides` can replace any field."""
    return {
        "id": work_id,
        "title": f"Title of {work_id}",
        "publication_year": "2024",
        "cited_by_count": None if citation_count is None else str(citation_count),
        "primary_topic": topic(),
        "authorships": [authorship("a1", "Ada", "X")],
        "publication_date": date(2024, 1, 2),
        "concepts": [{"id": concept} for concept in concepts],
    } | overrides


def landed(
    document: dict,
    batch: str = "b1",
    position: int = 0,
    at: datetime = NOON,
    **origin: object,
) -> dict:
    """Build a landed works row. `harvested_at` and `landed_at` both equal `at` unless overridden in `origin`."""
    timestamps = {"harvested_at": at, "landed_at": at}
    return (
        {"batch_name": batch, "work_pos": position, "concept_name": "Physics"}
        | timestamps
        | origin
        | document
    )


def landed_works(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_parameter_table(spark, rows, LANDED_WORKS_SCHEMA)


def make_flat_table(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Build a flat table from rows in the given order, using defaults for omitted columns."""
    defaults = {
        "title": "T",
        "publication_year": 2024,
        "cited_by_count": 1,
        "batch_name": "b",
        "auth_pos": 0,
    }
    defaults |= {"topic": "ML", "field": "CS", "domain": "Physical"}
    return create_parameter_table(
        spark,
        ({**defaults, "work_pos": index, **row} for index, row in enumerate(rows)),
        FLAT_SCHEMA,
    )


def make_team_rows(
    teams: Iterable[Iterable[object]], prefix: str = "w", **overrides: object
) -> list[dict]:
    """Build flat rows with one work per team of author ids."""
    return [
        {
            "work_id": f"{prefix}{index}",
            "author_id": str(author),
            "auth_pos": position,
            **overrides,
        }
        for index, team in enumerate(teams)
        for position, author in enumerate(team)
    ]


def to_json_bytes(value: object) -> bytes:
    return json.dumps(value, ensure_ascii=False, indent=2, default=str).encode()


def make_file_table(
    spark: SparkSession, contents: Mapping[str, bytes | None]
) -> DataFrame:
    rows = (
        {"file_name": name, "landed_at": NOON, "content": content}
        for name, content in contents.items()
    )
    return create_parameter_table(spark, rows, LANDING_FILES_SCHEMA)


def write_landing_files(lake: Lake, contents: Mapping[str, bytes]) -> None:
    """Write files to the landing folder, as a fetch client would."""
    for name, content in contents.items():
        path = Path(lake.landing.loose_folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)


def read_files_recursively(folder: str) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def write_input_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to `folder` and return its path. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, input_path(str(folder), name))
    return str(folder)
