"""Landing zone reports: ingest counts, batch inventory and schema profiling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    inline,
    lit,
    map_entries,
    map_keys,
    posexplode_outer,
    size,
    to_date,
    when,
)
from pyspark.sql.types import ArrayType, MapType

from citelake.functions.batch_names import concept_in_name, time_in_name
from citelake.functions.numbers import zero_if_null
from citelake.functions.strict_json import (
    mark_strings,
    marked_type,
    parse_strict,
    unmark_string,
)
from citelake.operators.array_files import file_text, json_files, parse_files
from citelake.scaling.grouping import last_per_key, filter_not_null
from citelake.schemas import TEXT, WORK_SCHEMA, select_fields


def ingest_counts_per_day(files: DataFrame) -> DataFrame:
    """Count files found and skipped, works read, and flat rows before and after cleaning, per landing date."""
    parsed = parse_files(files, select_fields(WORK_SCHEMA, "title", "authorships"))
    works = parsed.select(
        "landed_at", "reason", posexplode_outer("works").alias("work_pos", "work")
    )
    is_first_in_file = zero_if_null("work_pos") == 0
    has_work = col("work").isNotNull()
    author_count = zero_if_null(array_size("work.authorships"))
    return works.groupBy(to_date("landed_at").alias("landed_on")).agg(
        count_if(is_first_in_file).alias("files_found"),
        count("reason").alias("files_skipped"),
        count_if(has_work).alias("works_read"),
        count_if(has_work & (author_count == 0)).alias("works_without_authors"),
        F.sum(author_count).alias("rows_extracted"),
        F.sum(when(col("work.title").isNotNull(), author_count).otherwise(0)).alias(
            "rows_saved"
        ),
    )


def build_batch_inventory(files: DataFrame) -> DataFrame:
    """Derive each file's concept, harvest time and landing delay from its name, and flag each concept's latest batch.

    File contents are not read. Files that do not follow the naming convention get nulls.
    """
    harvested_at = col("harvested_at")
    batches = files.withColumn("harvested_at", time_in_name(col("file_name"))).select(
        "file_name",
        when(harvested_at.isNotNull(), concept_in_name(col("file_name"))).alias(
            "concept_name"
        ),
        harvested_at,
        floor((col("landed_at") - harvested_at).cast("decimal(20,6)"))
        .cast("long")
        .alias("delay_seconds"),
    )
    valid_batches = filter_not_null(batches, "harvested_at")
    latest = last_per_key(
        valid_batches, ["concept_name"], ["harvested_at", "file_name"], ["file_name"]
    )
    flagged = batches.join(
        latest.select("file_name", lit(True).alias("is_newest")), "file_name", "left"
    )
    return flagged.fillna({"is_newest": False})


def _deduplicate_json_keys(document: Column) -> Column:
    """Return a document's map entries, keeping the last occurrence of each duplicate key."""
    keys = map_keys(document)
    entries = map_entries(document)
    deduplicated = F.filter(
        entries,
        lambda entry, i: ~array_contains(F.slice(keys, i + 2, size(keys)), entry.key),
    )
    return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
        deduplicated
    )


def profile_fields(files: DataFrame) -> DataFrame:
    """Profile the top-level fields of works in valid files: JSON types, counts, and first and last landing times."""
    parsed = parse_strict(mark_strings(file_text()), ArrayType(MapType(TEXT, TEXT)))[
        "value"
    ]
    documents = json_files(files).select(
        "file_name", "landed_at", explode(parsed).alias("document")
    )
    entries = documents.select(
        "file_name", "landed_at", inline(_deduplicate_json_keys(col("document")))
    )
    profile = entries.groupBy(
        col("key").alias("field_name"), marked_type(col("value")).alias("json_type")
    ).agg(
        count("*").alias("documents"),
        count_distinct("file_name").alias("files"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return profile.withColumn("field_name", unmark_string(col("field_name")))
