"""Find unreferenced data folders and delete those that are safe to remove.

Old versions and uncommitted writes are retained by default, because a reader may still have one open. A run deletes
only folders that it created, so a path is never deleted just because it appears in metadata, a directory listing or
an argument. Folders from earlier runs are reported and left to the storage system's own retention policy.
"""

from __future__ import annotations

import logging
import posixpath
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from citelake.schemas import BOOLEAN, LONG, TEXT, struct_schema
from citelake.sources import folders
from citelake.sources.commits import DATA_FOLDER, CommitLog
from citelake.sources.inputs import create_parameter_table
from citelake.sources.lake import Lake
from citelake.sources.tables import VersionedTable

log = logging.getLogger(__name__)

_VERSIONS_SCHEMA = struct_schema(
    table_name=TEXT,
    label=TEXT,
    rows_published=LONG,
    is_current=BOOLEAN,
    rows_stored=LONG,
)


@dataclass(frozen=True)
class RetentionReport:
    """The deleted folders, their total size, and the unused folders from earlier runs that were skipped."""

    freed: list[str]
    bytes_freed: int
    left: list[str]


def _get_referenced_folders(table: CommitLog) -> set[str]:
    return {
        folder
        for draft in table.current()
        for folder in (draft.folder, posixpath.dirname(draft.folder))
    }


def find_unused_folders(lake: Lake, *table_names: str) -> list[str]:
    """List the data folders of the given tables (default: all) that no current table version in the lake references.

    The landing zone is never scanned. Call only while no job is writing, or its uncommitted folders are listed too.
    """
    tables = [
        CommitLog(lake.spark, lake.path(name))
        for name in folders.list_folder(lake.spark, lake.root)
    ]
    referenced_folders = set().union(*map(_get_referenced_folders, tables))
    data_folders = (
        posixpath.join(table.path, name)
        for table in tables
        if not table_names or table.name in table_names
        for name in folders.list_folder(lake.spark, table.path)
        if re.fullmatch(rf"{DATA_FOLDER}-[0-9a-f]{{32}}", name)
    )
    return [folder for folder in data_folders if folder not in referenced_folders]


def delete_unused_folders(lake: Lake, *table_names: str) -> RetentionReport:
    """Delete the folders from `find_unused_folders` that this run created. Current table versions are unaffected."""
    deleted, skipped, bytes_freed = [], [], 0
    for path in find_unused_folders(lake, *table_names):
        if managed_folder := folders.ManagedFolder.made_at(path):
            bytes_freed += folders.get_total_bytes(lake.spark, managed_folder.path)
            managed_folder.remove()
        (deleted if managed_folder else skipped).append(path)
    log.info(
        "freed %d bytes in %d folders; %d folders of earlier runs are unused",
        bytes_freed,
        len(deleted),
        len(skipped),
    )
    return RetentionReport(deleted, bytes_freed, skipped)


def list_stored_versions(table: VersionedTable) -> DataFrame:
    """List each version of a table with the number of rows written and the number still in storage."""
    commits, versions = table.commits(), []
    for commit in commits:
        rows_written = sum(draft.rows or 0 for draft in commit.drafts)
        remaining = table.scan(
            [
                draft
                for draft in commit.drafts
                if folders.exists(table.spark, draft.folder)
            ]
        )
        versions.append(
            (
                table.name,
                commit.label,
                rows_written,
                commit is commits[-1],
                remaining.count(),
            )
        )
    return create_parameter_table(
        table.spark,
        (dict(zip(_VERSIONS_SCHEMA.names, version)) for version in versions),
        _VERSIONS_SCHEMA,
    )
