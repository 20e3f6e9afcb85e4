"""Streaming alerts for newly landed works that match a saved selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from citelake.operators.flatten import flatten_copies
from citelake.operators.selections import apply_selections
from citelake.scaling.grouping import filter_not_null
from citelake.schemas import LONG, TEXT, struct_schema
from citelake.sources.lake import Lake
from citelake.sources.tables import AppendTable
from citelake.streaming.dedup import deduplicate_stream
from citelake.streaming.runner import append_sink, start


def alerts_table(lake: Lake) -> AppendTable:
    """Return the alerts table: one row per selection and matching work, labelled by the first matching micro-batch."""
    return lake.append_table(
        "selection_alerts",
        struct_schema(selection_id=LONG, work_id=TEXT, batch_name=TEXT, title=TEXT),
    )


def raise_alerts(
    lake: Lake, copies: DataFrame, selections: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append one alert per selection and work, the first time a flattened row of the work matches the selection."""
    matches = apply_selections(
        flatten_copies(filter_not_null(copies, "id")), selections
    )
    first_matches = deduplicate_stream(
        matches, ["selection_id", "work_id"], ["batch_name", "title"]
    )
    return start(
        lake,
        alerts_table(lake).name,
        append_sink(alerts_table(lake), first_matches),
        every,
    )
