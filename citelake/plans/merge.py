"""Jobs that merge new data into a stored table instead of rebuilding it from the full history."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from citelake.functions.documents import produces_flat_rows, work_columns
from citelake.functions.numbers import zero_if_null, try_whole_number
from citelake.operators.flatten import FLATTENED_FIELDS, flatten_copies
from citelake.operators.history import (
    TRACKED_COLUMNS,
    WORK_VERSIONS_SCHEMA,
    build_work_versions,
)
from citelake.scaling.grouping import aggregate_by, last_per_key, filter_not_null
from citelake.scaling.joins import join_lookup
from citelake.schemas import (
    COPY_ORDER,
    FLAT_SCHEMA,
    LANDED_WORKS_SCHEMA,
    TIMESTAMP,
    concat_schemas,
    struct_schema,
    select_fields,
)
from citelake.sources.lake import Lake
from citelake.sources.scratch import stage
from citelake.sources.tables import AppendTable, VersionedTable

log = logging.getLogger(__name__)

CURRENT_WORKS_SCHEMA = concat_schemas(
    select_fields(FLAT_SCHEMA, "work_id", *TRACKED_COLUMNS),
    select_fields(LANDED_WORKS_SCHEMA, *COPY_ORDER),
    struct_schema(first_harvested_at=TIMESTAMP),
)


def current_works_table(lake: Lake) -> VersionedTable:
    """Return the table that holds the latest known state of each work."""
    return lake.table("current_works", CURRENT_WORKS_SCHEMA, combine=_get_latest_states)


def missing_id_copies_table(lake: Lake) -> AppendTable:
    """Return the table of landed copies that could not be merged because their id is null."""
    return lake.append_table("copies_without_id", LANDED_WORKS_SCHEMA)


def _get_latest_states(states: DataFrame) -> DataFrame:
    latest_state = max_by(
        struct(*TRACKED_COLUMNS, *COPY_ORDER), struct(*COPY_ORDER)
    ).alias("newest")
    works = aggregate_by(
        states,
        ["work_id"],
        latest_state,
        F.min("first_harvested_at").alias("first_harvested_at"),
    )
    return works.select("work_id", "newest.*", "first_harvested_at")


def upsert_works(lake: Lake, copies: DataFrame, load_id: str) -> None:
    """Upsert a load of landed copies into `current_works`.

    Copies are ordered by harvest time, so a late-arriving older copy never overwrites a newer one. The
    upsert is idempotent and independent of load order. Each load is appended as a merge-on-read layer,
    so existing rows are neither read nor rewritten.
    """
    missing_id_copies_table(lake).append(copies.filter(col("id").isNull()), load_id)
    first_seen = col("harvested_at").alias("first_harvested_at")
    states = filter_not_null(copies, "id").select(
        *work_columns("work_id", *TRACKED_COLUMNS), *COPY_ORDER, first_seen
    )
    current_works_table(lake).add(_get_latest_states(states), load_id)


def replace_reharvested(lake: Lake, copies: DataFrame, label: str = "") -> int:
    """Upsert each work's latest valid copy into the flat table, replacing all of its existing rows.

    Returns the row count of the new table. The merge is idempotent.
    """
    valid_copies = filter_not_null(copies, "id").filter(produces_flat_rows())
    value_columns = [
        name
        for name in (*FLATTENED_FIELDS.names, "batch_name", "work_pos")
        if name != "id"
    ]
    latest_copies = last_per_key(valid_copies, ["id"], COPY_ORDER, value_columns)
    incoming_ids = stage(valid_copies.select(work_columns("work_id")).distinct())
    unchanged_rows = join_lookup(lake.flat.read(), incoming_ids, ["work_id"], "anti")
    row_count = lake.flat.replace(
        unchanged_rows.unionByName(flatten_copies(latest_copies)), label
    )
    log.info(
        "merged %d works; %s has %d rows", incoming_ids.count, lake.flat.path, row_count
    )
    return row_count


@dataclass(frozen=True)
class SyncReport:
    """Row counts from syncing the master table with a corpus snapshot."""

    rows_updated: int
    rows_deleted: int


def sync_master(lake: Lake, corpus: DataFrame, label: str = "") -> SyncReport:
    """Update the master table's citation counts from the corpus and delete works no longer in the corpus.

    Rows with a null work id are retained, and unparseable counts are ignored. Changes are counted first,
    using only two columns, and the write is skipped if there are none.
    """
    aggregations = F.max(try_whole_number("cited_by_count")).alias("corpus_count"), lit(
        True
    ).alias("in_corpus")
    corpus_counts = stage(corpus.groupBy(work_columns("work_id")).agg(*aggregations))
    master = lake.master.read()
    is_stale = col("corpus_count") != col("cited_by_count")
    is_withdrawn = col("work_id").isNotNull() & col("in_corpus").isNull()
    comparison = (
        master.groupBy("work_id", "cited_by_count")
        .count()
        .join(corpus_counts.join_side, "work_id", "left")
    )
    change_counts = (
        zero_if_null(F.sum(when(condition, col("count"))))
        for condition in (is_stale, is_withdrawn)
    )
    report = SyncReport(*comparison.agg(*change_counts).first())
    if report.rows_updated or report.rows_deleted:
        retained = join_lookup(master, corpus_counts, ["work_id"], "left").filter(
            ~is_withdrawn
        )
        lake.master.replace(
            retained.withColumn(
                "cited_by_count", coalesce("corpus_count", "cited_by_count")
            ),
            label,
        )
    log.info("%s", report)
    return report


def work_history_table(lake: Lake) -> VersionedTable:
    """Return the table of work versions and their validity intervals (SCD Type 2)."""
    return lake.table("work_history", WORK_VERSIONS_SCHEMA)


def rebuild_history(lake: Lake, copies: DataFrame, label: str = "") -> int:
    """Rebuild the `work_history` table from all landed copies and return the number of versions."""
    return work_history_table(lake).replace(build_work_versions(copies), label)
