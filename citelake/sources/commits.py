"""A commit log that publishes data folders atomically.

Each commit is a small, sequentially numbered file in `_commits`. Its label, such as a run or load ID, lets a
retried job skip completed work. Looking up the latest commit or a label does not list the commit files, so a
stream can commit every few minutes for years. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import posixpath
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import SparkSession

from citelake.sources import folders

DATA_FOLDER = "data"

# Paths inside the lake are stored relative to its root, so that the lake can be moved.
_LAKE_ROOT_PREFIX = "~/"


@dataclass(frozen=True)
class DataFolder:
    """A fully written data folder. The row count is unknown if the folder was written externally."""

    folder: str
    rows: int | None = None


@dataclass(frozen=True)
class Commit:
    """Data folders published together, which either append to or replace those of earlier commits."""

    label: str
    drafts: tuple[DataFolder, ...]
    replaces: bool


@dataclass(frozen=True)
class CommitLog:
    """The log of committed writes under `path`."""

    spark: SparkSession
    path: str

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)

    @property
    def notes_folder(self) -> str:
        return posixpath.join(self.path, "_commits")

    @property
    def _lake(self) -> str:
        return posixpath.dirname(self.path) + "/"

    def _note(self, version: int) -> str:
        return posixpath.join(self.notes_folder, f"{version:010d}")

    def _hints(self, label: str) -> str:
        return posixpath.join(self.path, "_labels", f"label={quote(label, safe='')}")

    def parse(self, commit_json: str) -> Commit:
        """Parse the JSON contents of a commit file."""
        label, entries, replaces = json.loads(commit_json)
        data_folders = (
            DataFolder(_rebase_path(folder, _LAKE_ROOT_PREFIX, self._lake), row_count)
            for folder, row_count in entries
        )
        return Commit(label, tuple(data_folders), replaces)

    def _read(self, version: int) -> Commit:
        return self.parse(folders.read_note(self.spark, self._note(version)))

    def count(self) -> int:
        """Return the number of commits. Versions are contiguous, so a binary search finds the latest."""

        def is_missing(version: int) -> bool:
            return not folders.exists(self.spark, self._note(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def newest(self) -> Commit | None:
        """Return the latest commit, or None if the log is empty."""
        version = self.count()
        return self._read(version) if version else None

    def commits(self, *labels: str) -> list[Commit]:
        """Return the commits, oldest first, optionally filtered by label."""
        if not labels:
            return [self._read(index + 1) for index in range(self.count())]
        # The label index is written before the commit file, so a crash can leave a stale index entry.
        indexed_versions = sorted(
            {
                int(name)
                for label in labels
                for name in folders.list_folder(self.spark, self._hints(label))
            }
        )
        candidates = (
            self._read(version)
            for version in indexed_versions
            if folders.exists(self.spark, self._note(version))
        )
        return [commit for commit in candidates if commit.label in labels]

    def labels(self) -> list[str]:
        """Return the label of each commit."""
        return [commit.label for commit in self.commits()]

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed. Always false for the empty label."""
        return bool(self.commits(label))

    def drafts(self, *labels: str) -> list[DataFolder]:
        """Return the committed data folders, optionally filtered by commit label."""
        return [
            data_folder
            for commit in self.commits(*labels)
            for data_folder in commit.drafts
        ]

    def current(self) -> Sequence[DataFolder]:
        """Return the data folders currently visible to readers."""
        latest = self.newest()
        return latest.drafts if latest and latest.replaces else self.drafts()

    def new_folder(self) -> str:
        """Return a new data folder path, which is invisible to readers until committed."""
        return folders.ManagedFolder(self.spark, self.path, DATA_FOLDER).path

    def commit(
        self,
        data_folders: Sequence[DataFolder],
        label: str = "",
        replaces: bool = False,
    ) -> None:
        """Publish fully written data folders. External folders are registered in place, without copying."""
        version = self.count() + 1
        if label:
            folders.make_folder(
                self.spark, posixpath.join(self._hints(label), str(version))
            )
        entries = [
            (
                _rebase_path(data_folder.folder, self._lake, _LAKE_ROOT_PREFIX),
                data_folder.rows,
            )
            for data_folder in data_folders
        ]
        folders.write_note(
            self.spark, self._note(version), json.dumps([label, entries, replaces])
        )


def _rebase_path(path: str, old_prefix: str, new_prefix: str) -> str:
    return (
        new_prefix + path.removeprefix(old_prefix)
        if path.startswith(old_prefix)
        else path
    )
