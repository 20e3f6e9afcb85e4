"""Compact small landed files and parsed batches into a single raw archive."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    lit,
    posexplode_outer,
    to_date,
    when,
)
from pyspark.sql.types import ArrayType

from citelake.functions.documents import authorship_count, raw_document
from citelake.functions.strict_json import ANY_OBJECT_SCHEMA
from citelake.operators.array_files import TOO_DEEP, parse_files
from citelake.operators.flatten import SKIPPED_FILE
from citelake.plans.ingest import with_unreadable
from citelake.scaling.grouping import one_copy_per_key
from citelake.scaling.joins import join_lookup
from citelake.schemas import (
    INT,
    LANDED_WORKS_SCHEMA,
    QUARANTINE_SCHEMA,
    TEXT,
    TIMESTAMP,
    WORK_SCHEMA,
    struct_schema,
)
from citelake.sources.lake import Lake
from citelake.sources.tables import AppendTable, write_drafts_by_kind

log = logging.getLogger(__name__)

# `layout` is `file` or `parsed`. The concept and harvest time are populated only for parsed copies.
ARCHIVE_SCHEMA = struct_schema(
    layout=TEXT,
    batch_name=TEXT,
    work_pos=INT,
    landed_at=TIMESTAMP,
    concept_name=TEXT,
    harvested_at=TIMESTAMP,
    work_id=TEXT,
    title=TEXT,
    authors=INT,
    document=TEXT,
)

_COPY_KIND = "copy"
_INDEXED_FIELDS = struct_schema(
    id=TEXT, title=TEXT, authorships=ArrayType(ANY_OBJECT_SCHEMA)
)


@dataclass(frozen=True)
class CompactionReport:
    """The result of a compaction run. Skipped files are listed in the lake's quarantine table."""

    copies_added: int
    files_skipped: int


def archive_table(lake: Lake) -> AppendTable:
    """Return the archive table, which stores every landed copy as a full JSON document with its lineage."""
    return lake.append_table("raw_archive", ARCHIVE_SCHEMA)


def _with_index_columns(copies: DataFrame) -> DataFrame:
    return copies.withColumnRenamed("id", "work_id").withColumn(
        "authors", authorship_count()
    )


def _parse_landed_files(files: DataFrame) -> DataFrame:
    is_skipped = col("reason").isNotNull()
    reason = coalesce("reason", when(col("documents").isNull(), TOO_DEEP))
    parsed = parse_files(files, _INDEXED_FIELDS).withColumn("reason", reason)
    elements = parsed.select(
        *QUARANTINE_SCHEMA.names,
        posexplode_outer(arrays_zip("works", "documents")).alias("work_pos", "element"),
    )
    rows = elements.select(
        when(is_skipped, SKIPPED_FILE).otherwise(_COPY_KIND).alias("kind"),
        lit("file").alias("layout"),
        col("file_name").alias("batch_name"),
        col("element.documents").alias("document"),
        "element.works.*",
        "work_pos",
        *QUARANTINE_SCHEMA.names,
    )
    return _with_index_columns(
        rows.filter(is_skipped | col("document").isNotNull())
    ).drop("authorships")


def _prepare_parsed_copies(parsed: DataFrame) -> DataFrame:
    document = raw_document(
        parsed.drop(
            *(
                name
                for name in LANDED_WORKS_SCHEMA.names
                if name not in WORK_SCHEMA.names
            )
        )
    )
    copies = _with_index_columns(
        parsed.withColumns({"layout": lit("parsed"), "document": document})
    ).select(ARCHIVE_SCHEMA.names)
    return one_copy_per_key(copies, "batch_name", "work_pos").withColumn(
        "kind", lit(_COPY_KIND)
    )


def compact(lake: Lake, parsed: DataFrame, label: str = "") -> CompactionReport:
    """Append the landed files and `parsed` copies that are not yet archived, leaving the inputs in place.

    The job is idempotent, and files that are already archived are not parsed again.
    """
    table = archive_table(lake)
    arrivals = lake.landing.everything()
    files = arrivals.files
    parsed_copies = _prepare_parsed_copies(parsed)
    if table.count():
        archived = table.read()
        archived_files = archived.filter(col("layout") == "file").select(
            col("batch_name").alias("file_name")
        )
        files = join_lookup(files, archived_files.distinct(), ["file_name"], "anti")
        parsed_copies = parsed_copies.join(
            archived, ["layout", "batch_name", "work_pos"], "anti"
        )

    rows = _parse_landed_files(files).unionByName(
        parsed_copies, allowMissingColumns=True
    )
    added, rejected = write_drafts_by_kind(
        rows, table.new_folder(), _COPY_KIND, SKIPPED_FILE
    )
    if added.rows:
        table.commit([added], label)
    skipped = with_unreadable(lake, rejected, arrivals)
    lake.quarantine.publish([skipped], label)
    report = CompactionReport(added.rows, skipped.rows)
    log.info("%s", report)
    return report


def read_archive_index(lake: Lake) -> DataFrame:
    """Return each archived copy's lineage, id, title and author count without reading the documents."""
    copies = archive_table(lake).read().withColumn("landed_on", to_date("landed_at"))
    return copies.select(
        "layout", "batch_name", "work_pos", "landed_on", "work_id", "title", "authors"
    )
