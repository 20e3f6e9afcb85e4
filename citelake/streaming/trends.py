"""Incremental updates to the yearly trends mart, with exact work counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from citelake.functions.documents import (
    authorship_count,
    produces_flat_rows,
    work_columns,
)
from citelake.functions.numbers import whole_number
from citelake.operators.marts import YEARLY_TRENDS
from citelake.scaling.grouping import filter_not_null
from citelake.schemas import HIERARCHY_COLUMNS
from citelake.sources.lake import Lake
from citelake.sources.scratch import StagedFrame
from citelake.sources.tables import VersionedTable
from citelake.streaming.dedup import deduplicate_stream
from citelake.streaming.runner import foreach_batch_sink, start

LIVE_TRENDS = "live_yearly_trends"


def live_trends_table(lake: Lake) -> VersionedTable:
    """Return the table of yearly trends over all data streamed so far."""
    return lake.table(LIVE_TRENDS, YEARLY_TRENDS.schema, combine=YEARLY_TRENDS.add_up)


def maintain_trends(
    lake: Lake, copies: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Add each micro-batch of landed works to `live_trends_table`.

    A copy contributes its citations once per authorship, as its flattened rows would. A work increments a
    group's work count only the first time it appears in that group.
    """
    keys = YEARLY_TRENDS.keys
    citations = (whole_number("cited_by_count") * authorship_count()).alias(
        "total_citations"
    )
    valid_df = copies.filter(produces_flat_rows()).select(
        *work_columns(*keys, "work_id"), citations
    )
    classified_df = filter_not_null(valid_df, *HIERARCHY_COLUMNS)
    citation_increments = classified_df.select(
        *keys, lit(0).alias("total_works"), "total_citations"
    )
    new_works = deduplicate_stream(
        filter_not_null(classified_df, "work_id"), [*keys, "work_id"]
    )
    work_increments = new_works.select(
        *keys, lit(1).alias("total_works"), lit(0).alias("total_citations")
    )

    def write_increments(increments: StagedFrame, batch_id: int) -> None:
        live_trends_table(lake).add(increments.rows, str(batch_id))

    sink = foreach_batch_sink(
        citation_increments.unionByName(work_increments),
        write_increments,
        YEARLY_TRENDS.add_up,
    )
    return start(lake, LIVE_TRENDS, sink, every)
