"""Incrementally update the flat table and the three totals marts, producing the same rows as a full rebuild.

Citation sums are additive. Distinct work counts are not, so a ledger tracks the mart rows in which each work has
been counted. Each load looks up its works in the ledger and appends one layer to each table. Existing data is
not rewritten, so the cost is roughly proportional to the load size. Only a full publish stores the marts sorted.

The ledger and the marts are labelled with the flat table version they reflect. Any that is stale, because a job
failed partway or the flat table was replaced between loads, is first rebuilt from the flat table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from citelake.operators.flatten import flatten_copies
from citelake.operators.marts import TOTALS_MARTS, TotalsMart
from citelake.plans.publish import flat_version, mart_table
from citelake.scaling.grouping import filter_not_null
from citelake.schemas import FLAT_SCHEMA, HIERARCHY_COLUMNS, select_fields
from citelake.session import run_concurrently
from citelake.sources.lake import Lake
from citelake.sources.ledgers import Ledger
from citelake.sources.scratch import stage

_LEDGER_COLUMNS = ("work_id", *HIERARCHY_COLUMNS, *(mart.item for mart in TOTALS_MARTS))


def ledger_table(lake: Lake) -> Ledger:
    """Return the ledger that tracks the mart rows in which each work has been counted."""
    return lake.ledger(
        "mart_ledger", select_fields(FLAT_SCHEMA, *_LEDGER_COLUMNS), "work_id"
    )


def _build_ledger_entries(flat: DataFrame) -> DataFrame:
    return (
        filter_not_null(flat, "work_id", *HIERARCHY_COLUMNS)
        .select(*_LEDGER_COLUMNS)
        .distinct()
    )


def _compute_mart_deltas(
    mart: TotalsMart, load_rows: DataFrame, existing_entries: DataFrame
) -> DataFrame:
    """Compute the delta for each mart row from a load's flat rows and the existing ledger entries for its works."""
    combined = load_rows.unionByName(existing_entries, allowMissingColumns=True)
    per_work = filter_not_null(combined, *mart.keys).groupBy(*mart.keys, "work_id")
    is_new = col("work_id").isNotNull() & (count("cited_by_count") == count("*"))
    deltas = per_work.agg(
        is_new.cast("long").alias("total_works"),
        F.sum("cited_by_count").alias("total_citations"),
    )
    return mart.add_up(filter_not_null(deltas, "total_citations"))


def bootstrap_from_flat_table(lake: Lake) -> None:
    """Build the ledger and the marts from the flat table, skipping those that are already up to date."""
    flat = lake.flat.read()
    version = flat_version(lake)
    builders = [
        (ledger_table(lake), _build_ledger_entries),
        *((mart_table(lake, mart), mart.totals) for mart in TOTALS_MARTS),
    ]
    stale = [
        (table, build)
        for table, build in builders
        if not (latest := table.newest()) or latest.label != version
    ]
    run_concurrently(
        lake.spark,
        *(partial(table.replace, build(flat), version) for table, build in stale),
    )


def append_flat_rows(lake: Lake, rows: DataFrame, load_id: str) -> None:
    """Append rows to the flat table and update the stored marts. An already committed `load_id` adds nothing."""
    bootstrap_from_flat_table(lake)
    if lake.flat.has(load_id):
        return
    draft = lake.flat.draft(rows)
    ledger = ledger_table(lake)
    load_rows = lake.flat.scan([draft])
    existing_entries = stage(ledger.rows_of(load_rows)).rows
    lake.flat.add(draft, load_id)
    version = flat_version(lake)

    def update_mart(mart: TotalsMart) -> None:
        mart_table(lake, mart).add(
            _compute_mart_deltas(mart, load_rows, existing_entries), version
        )

    jobs = [partial(update_mart, mart) for mart in TOTALS_MARTS]
    run_concurrently(
        lake.spark,
        partial(ledger.add, _build_ledger_entries(load_rows), version),
        *jobs,
    )


def add_copies(lake: Lake, copies: DataFrame, load_id: str) -> None:
    """Flatten only this load's landed copies, append them to the flat table and update the stored marts."""
    append_flat_rows(lake, flatten_copies(copies), load_id)
