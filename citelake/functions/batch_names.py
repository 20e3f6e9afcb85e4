"""Build and parse batch names of the form `works_<concept>_<yyyyMMdd>_<HHmmss>_<8 hex>.json`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    format_string,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
    try_make_timestamp_ntz,
    when,
)

# Capture groups: concept, year, month, day, hour, minute, second.
_BATCH_NAME_PATTERN = r"(?s)\Aworks_(.+)_(?!0000)(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)([0-5]\d)_[0-9a-f]{8}\.json\z"


def concept_slug(concept_name: Column) -> Column:
    """Format a concept for use in a batch name, replacing spaces with underscores and preserving case."""
    return translate(concept_name, " ", "_")


def batch_name(concept_name: Column, harvested_at: Column, serial: Column) -> Column:
    """Build a batch name. The low 32 bits of `serial` distinguish batches with the same concept and second."""
    formatted_time = translate(harvested_at.cast("string"), " -:", "_")
    timestamp = substring_index(formatted_time, ".", 1)
    return format_string(
        "works_%s_%s_%08x.json",
        concept_slug(concept_name),
        timestamp,
        serial.bitwiseAND(0xFFFFFFFF),
    )


def folder_name(batch: Column) -> Column:
    """Sanitize a batch name to filesystem-safe ASCII, truncating very long names in the middle."""
    sanitized = regexp_replace(batch, r"[^A-Za-z0-9_.-]", "-")
    return regexp_replace(sanitized, r"\A(.{100}).+(.{30})\z", "$1$2")


def time_in_name(file_name: Column) -> Column:
    """Parse the harvest timestamp from a batch name. Return null if the name is malformed or the timestamp is invalid."""
    parts = [
        regexp_extract(file_name, _BATCH_NAME_PATTERN, group).try_cast("int")
        for group in range(2, 8)
    ]
    return when(file_name.rlike(_BATCH_NAME_PATTERN), try_make_timestamp_ntz(*parts))


def concept_in_name(file_name: Column) -> Column:
    """Extract the concept from a well-formed batch name, replacing underscores with spaces."""
    return translate(regexp_extract(file_name, _BATCH_NAME_PATTERN, 1), "_", " ")
