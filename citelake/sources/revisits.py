"""Two-pass reads of wide tables: scan a few columns of all files, then read full rows from only the matching files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

_FILE_ID_EXPR = "xxhash64(_metadata.file_path)"

# A longer IN list slows down query planning for little benefit.
_MAX_LISTED_FILES = 20_000


def source_file_id(df: DataFrame) -> Column:
    """Return a numeric ID for each row's source file, or null if `df` is not a file scan."""
    try:
        df.metadataColumn("_metadata")
    except AnalysisException:
        return lit(None).cast("long")
    return expr(_FILE_ID_EXPR)


def prune_to_files(df: DataFrame, file_ids: Sequence[int]) -> DataFrame:
    """Prune the scan to `file_ids` so Spark doesn't open other files. Return all rows if the list is empty or too long."""
    if not 0 < len(file_ids) <= _MAX_LISTED_FILES:
        return df
    return df.filter(f"{_FILE_ID_EXPR} IN ({', '.join(map(str, file_ids))})")
