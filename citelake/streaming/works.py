"""Streaming jobs that track citation counts per work and the most cited works per topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    explode,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from citelake.functions.documents import work_columns
from citelake.operators.history import get_citation_observations
from citelake.operators.marts import WORKS_PER_TOPIC
from citelake.scaling.grouping import aggregate_by, last_per_key, filter_not_null
from citelake.scaling.joins import join_lookup
from citelake.scaling.ranking import top_per_key
from citelake.schemas import (
    COPY_ORDER,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    concat_schemas,
    struct_schema,
)
from citelake.sources.lake import Lake
from citelake.sources.ledgers import Ledger
from citelake.sources.scratch import StagedFrame, stage
from citelake.sources.tables import AppendTable, VersionedTable
from citelake.streaming.runner import append_sink, foreach_batch_sink, start

CITATION_TRACK_SCHEMA = struct_schema(
    work_id=TEXT,
    first_seen=TIMESTAMP,
    first_citations=LONG,
    last_seen=TIMESTAMP,
    last_citations=LONG,
    peak_citations=LONG,
    gain=LONG,
)
_RANKED_WORK_SCHEMA = struct_schema(work_id=TEXT, title=TEXT, cited_by_count=LONG)
_DELIVERY_SCHEMA = struct_schema(delivery=LONG)
_TOPIC_WORK_KEYS = ["topic", "work_id"]
_DISPLAY_COLUMNS = ("title", "cited_by_count")


def _with_delivery_id(changed: DataFrame, number: int) -> DataFrame:
    return changed.withColumn("delivery", lit(number).cast("long"))


def _get_latest_records(changes: DataFrame, *keys: str) -> DataFrame:
    return last_per_key(
        changes,
        keys,
        ["delivery"],
        [name for name in changes.columns if name not in keys],
    )


def citation_changes_table(lake: Lake) -> AppendTable:
    """Return the changelog of citation statistics for the works updated in each micro-batch."""
    return lake.append_table(
        "citation_changes", concat_schemas(CITATION_TRACK_SCHEMA, _DELIVERY_SCHEMA)
    )


def read_citation_tracks(lake: Lake) -> DataFrame:
    """Return the latest citation statistics for each work."""
    return _get_latest_records(citation_changes_table(lake).read(), "work_id").drop(
        "delivery"
    )


def track_citations(
    lake: Lake, copies: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Track each work's first, last and peak citation count, ordering by harvest time to handle late-arriving copies."""
    observation = struct(*COPY_ORDER, "cited_by_count")
    aggregates = (
        F.min(observation).alias("first"),
        F.max(observation).alias("last"),
        F.max("cited_by_count").alias("peak"),
    )
    citation_stats = aggregate_by(
        get_citation_observations(copies), ["work_id"], *aggregates
    ).select(
        "work_id",
        col("first.harvested_at").alias("first_seen"),
        col("first.cited_by_count").alias("first_citations"),
        col("last.harvested_at").alias("last_seen"),
        col("last.cited_by_count").alias("last_citations"),
        col("peak").alias("peak_citations"),
        (col("last.cited_by_count") - col("first.cited_by_count")).alias("gain"),
    )
    return start(
        lake,
        "citation_changes",
        append_sink(citation_changes_table(lake), citation_stats, _with_delivery_id),
        every,
    )


def live_top_works_table(lake: Lake) -> VersionedTable:
    """Return the table of the most cited works per topic, based on each work's latest copy."""
    return lake.table(
        "live_top_works",
        concat_schemas(struct_schema(topic=TEXT, place=INT), _RANKED_WORK_SCHEMA),
    )


def _works_by_topic_ledger(lake: Lake) -> Ledger:
    """Return the ledger of all (topic, work) pairs seen. A null citation count is a tombstone for a former topic."""
    schema = concat_schemas(
        struct_schema(topic=TEXT), _RANKED_WORK_SCHEMA, _DELIVERY_SCHEMA
    )
    return lake.ledger(
        "works_by_topic",
        schema,
        "topic",
        combine=lambda df: _get_latest_records(df, *_TOPIC_WORK_KEYS),
    )


def _rerank_topics(lake: Lake, changed: StagedFrame, number: int, limit: int) -> None:
    """Merge changed works into the ranking. Reload a topic only if a ranked work lost citations or left the topic."""
    ledger = _works_by_topic_ledger(lake)
    ranking_table = live_top_works_table(lake)
    ledger.add(_with_delivery_id(changed.rows, number), str(number))
    if ranking_table.has(str(number)):
        return
    current_top_works = ranking_table.read().drop("place")
    joined_df = current_top_works.alias("old").join(
        changed.join_side.alias("new"), _TOPIC_WORK_KEYS
    )
    removed_or_decreased = (
        "new.cited_by_count IS NULL OR new.cited_by_count < old.cited_by_count"
    )
    topics_to_reload = stage(joined_df.filter(removed_or_decreased).select("topic"))

    candidates = current_top_works.join(
        changed.join_side, _TOPIC_WORK_KEYS, "anti"
    ).unionByName(changed.rows)
    if topics_to_reload.count:
        reloaded_df = ledger.rows_of(topics_to_reload.rows).drop("delivery")
        candidates = join_lookup(
            candidates, topics_to_reload, ["topic"], "anti"
        ).unionByName(reloaded_df)
    active_candidates = filter_not_null(candidates, "cited_by_count")
    ranking_table.replace(
        top_per_key(
            active_candidates, ["topic"], [desc("cited_by_count"), "work_id"], limit
        ),
        str(number),
    )


def maintain_top_works(
    lake: Lake,
    copies: DataFrame,
    every: str | None = None,
    limit: int = WORKS_PER_TOPIC,
) -> StreamingQuery:
    """Incrementally update `live_top_works_table`, including works that lose citations or are reclassified."""
    valid_df = filter_not_null(copies, "id", "title").select(
        *work_columns(*_TOPIC_WORK_KEYS, *_DISPLAY_COLUMNS), *COPY_ORDER
    )
    latest_record = max_by(
        struct("topic", *_DISPLAY_COLUMNS), struct(*COPY_ORDER)
    ).alias("newest")
    state_df = aggregate_by(
        valid_df, ["work_id"], latest_record, collect_set("topic").alias("topics")
    )
    display_columns = (
        when(col("topic") == col("newest.topic"), col(f"newest.{name}")).alias(name)
        for name in _DISPLAY_COLUMNS
    )
    works_by_topic = state_df.withColumn("topic", explode("topics")).select(
        *_TOPIC_WORK_KEYS, *display_columns
    )
    sink = foreach_batch_sink(
        works_by_topic,
        lambda changed, number: _rerank_topics(lake, changed, number, limit),
    )
    return start(lake, "live_top_works", sink, every)
