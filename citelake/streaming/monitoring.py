"""Harvest monitoring: daily ingestion counts and missed runs.

Both jobs deduplicate incoming copies and aggregate them into a ledger with one row per concept, harvest
day and batch. Each micro-batch then recomputes only the affected days or concepts, however late its data is.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from citelake.functions.documents import produces_flat_rows
from citelake.scaling.joins import join_lookup
from citelake.schemas import DATE, LONG, TEXT, TIMESTAMP, concat_schemas, struct_schema
from citelake.sources.lake import Lake
from citelake.sources.scratch import StagedFrame
from citelake.sources.tables import VersionedTable
from citelake.streaming.dedup import deduplicate_stream
from citelake.streaming.runner import foreach_batch_sink, start

LATENESS_THRESHOLD = timedelta(hours=24)

# Longer than a day, so a streak never breaks within a day and can be computed from daily aggregates.
MAX_STREAK_GAP = timedelta(hours=36)

_DAY_KEY_SCHEMA = struct_schema(concept_name=TEXT, harvested_on=DATE)
_COUNTS_SCHEMA = struct_schema(copies=LONG, late_copies=LONG, unusable_copies=LONG)
_LEDGER_SCHEMA = concat_schemas(
    _DAY_KEY_SCHEMA,
    struct_schema(batch_name=TEXT, first_at=TIMESTAMP, last_at=TIMESTAMP),
    _COUNTS_SCHEMA,
)


def _deduplicate_copies(copies: DataFrame) -> DataFrame:
    is_late = col("landed_at") - col("harvested_at") > lit(LATENESS_THRESHOLD)
    flagged_df = copies.withColumns(
        {"late": is_late, "unusable": ~produces_flat_rows()}
    )
    return deduplicate_stream(
        flagged_df,
        ["batch_name", "work_pos", "concept_name", "harvested_at", "late", "unusable"],
    )


def _build_ledger_entries(new_copies: DataFrame) -> DataFrame:
    return new_copies.groupBy(
        "concept_name", to_date("harvested_at").alias("harvested_on"), "batch_name"
    ).agg(
        F.min("harvested_at").alias("first_at"),
        F.max("harvested_at").alias("last_at"),
        count("*").alias("copies"),
        count_if("late").alias("late_copies"),
        count_if("unusable").alias("unusable_copies"),
    )


def _maintain_derived_table(
    lake: Lake,
    copies: DataFrame,
    table: VersionedTable,
    keys: list[str],
    derive: Callable[[DataFrame], DataFrame],
    every: str | None,
) -> StreamingQuery:
    """Maintain `table` as `derive` applied to the ledger, recomputing only the `keys` in each micro-batch."""
    ledger = lake.ledger(f"{table.name}_ledger", _LEDGER_SCHEMA, *keys)

    def upsert_batch(entries: StagedFrame, batch_id: int) -> None:
        label = str(batch_id)
        ledger.add(entries.rows, label)
        if not table.has(label):
            affected_keys = entries.reduced_to(entries.rows.select(keys).distinct())
            recomputed_df = derive(ledger.rows_of(entries.rows))
            table.replace(
                join_lookup(table.read(), affected_keys, keys, "anti").unionByName(
                    recomputed_df
                ),
                label,
            )

    return start(
        lake,
        table.name,
        foreach_batch_sink(
            _deduplicate_copies(copies), upsert_batch, _build_ledger_entries
        ),
        every,
    )


def daily_counts_table(lake: Lake) -> VersionedTable:
    """Return the table that counts batches, copies, late copies and unusable copies per concept and harvest day."""
    return lake.table(
        "daily_harvest_counts",
        concat_schemas(_DAY_KEY_SCHEMA, struct_schema(batches=LONG), _COUNTS_SCHEMA),
    )


def _aggregate_daily_counts(ledger: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in _COUNTS_SCHEMA.names)
    return ledger.groupBy(_DAY_KEY_SCHEMA.names).agg(
        count_distinct("batch_name").alias("batches"), *sums
    )


def maintain_daily_counts(
    lake: Lake, copies: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update `daily_counts_table`. A late-arriving copy updates the counts for its harvest day."""
    return _maintain_derived_table(
        lake,
        copies,
        daily_counts_table(lake),
        _DAY_KEY_SCHEMA.names,
        _aggregate_daily_counts,
        every,
    )


def streaks_table(lake: Lake) -> VersionedTable:
    """Return the table of periods in which a concept was harvested with no gap longer than `MAX_STREAK_GAP`."""
    schema = struct_schema(
        concept_name=TEXT,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        batches=LONG,
        copies=LONG,
    )
    return lake.table("harvest_streaks", schema)


def _find_streaks(ledger: DataFrame) -> DataFrame:
    daily_bounds = ledger.groupBy(_DAY_KEY_SCHEMA.names).agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
    concept_window = Window.partitionBy("concept_name").orderBy("harvested_on")
    continues_streak = col("first_at") - lag("last_at").over(concept_window) <= lit(
        MAX_STREAK_GAP
    )
    streak_starts = daily_bounds.withColumn(
        "opening", when(continues_streak, None).otherwise(col("first_at"))
    )
    streak_by_day = streak_starts.select(
        *_DAY_KEY_SCHEMA.names,
        F.max("opening").over(concept_window).alias("started_at"),
    )
    return (
        ledger.join(streak_by_day, _DAY_KEY_SCHEMA.names)
        .groupBy("concept_name", "started_at")
        .agg(
            F.max("last_at").alias("ended_at"),
            count_distinct("batch_name").alias("batches"),
            F.sum("copies").alias("copies"),
        )
    )


def maintain_streaks(
    lake: Lake, copies: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update `streaks_table`. A late-arriving copy can close a gap and merge two streaks."""
    return _maintain_derived_table(
        lake, copies, streaks_table(lake), ["concept_name"], _find_streaks, every
    )
