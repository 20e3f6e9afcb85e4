"""Track changes to works across repeated harvests. `copies` holds one row per landed copy of a work."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    datediff,
    desc,
    explode,
    first,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    stack,
    struct,
    to_date,
    trunc,
    when,
)

from citelake.functions.documents import work_columns
from citelake.functions.numbers import try_whole_number
from citelake.scaling.grouping import aggregate_by, last_per_key, filter_not_null
from citelake.scaling.joins import join_lookup
from citelake.scaling.ranking import SLICE_COLUMN, rank_within_key, partition_by_range
from citelake.schemas import (
    COPY_ORDER,
    FLAT_SCHEMA,
    INT,
    TEXT,
    TIMESTAMP,
    concat_schemas,
    struct_schema,
    select_fields,
)

TRACKED_COLUMNS = ("title", "publication_year", "cited_by_count", "topic")

WORK_VERSIONS_SCHEMA = concat_schemas(
    struct_schema(work_id=TEXT, version=INT),
    select_fields(FLAT_SCHEMA, *TRACKED_COLUMNS),
    struct_schema(valid_from=TIMESTAMP, valid_to=TIMESTAMP),
)


def get_citation_observations(copies: DataFrame) -> DataFrame:
    """Return the copies with an id and a parseable citation count. Unparseable counts are dropped, not set to 0."""
    count = try_whole_number("cited_by_count").alias("cited_by_count")
    return filter_not_null(
        copies.select(*work_columns("work_id"), *COPY_ORDER, count),
        "work_id",
        "cited_by_count",
    )


def build_work_versions(copies: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each work. A change in `TRACKED_COLUMNS` starts a new version.

    The number of copies per work is unbounded, so each timeline is range-partitioned into slices. Runs of
    unchanged copies are detected within each slice, and per-slice summaries merge runs that span a boundary.
    """
    states = filter_not_null(copies, "id").select(
        *work_columns("work_id"), *COPY_ORDER, *work_columns(*TRACKED_COLUMNS)
    )
    deduplicated = last_per_key(
        states, ["work_id", "harvested_at"], ["batch_name", "work_pos"], TRACKED_COLUMNS
    )
    timeline = partition_by_range(
        deduplicated, ["work_id"], ["harvested_at"]
    ).rows.select(
        "work_id",
        SLICE_COLUMN,
        col("harvested_at").alias("valid_from"),
        struct(*TRACKED_COLUMNS).alias("state"),
    )

    slice_window = Window.partitionBy("work_id", SLICE_COLUMN).orderBy("valid_from")
    run_starts = timeline.withColumn("before", lag("state").over(slice_window)).filter(
        "NOT (state <=> before)"
    )
    runs = run_starts.withColumns(
        {
            "run": row_number().over(slice_window),
            "next_run": lead("valid_from").over(slice_window),
        }
    )
    slice_summaries = runs.groupBy("work_id", SLICE_COLUMN).agg(
        F.max("run").alias("runs"),
        min_by(struct("state", "valid_from", "next_run"), "run").alias("head"),
        max_by("state", "run").alias("last_state"),
    )

    work_window = Window.partitionBy("work_id").orderBy(SLICE_COLUMN)
    later_slices_window = (
        Window.partitionBy("work_id")
        .orderBy(desc(SLICE_COLUMN))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_over = col("carried_over")
    cumulative_versions = F.sum(col("runs") - carried_over.cast("int")).over(
        work_window
    )
    first_change = when(carried_over, col("head.next_run")).otherwise(
        col("head.valid_from")
    )
    boundaries = slice_summaries.withColumn(
        "carried_over",
        col("head.state").eqNullSafe(lag("last_state").over(work_window)),
    )
    boundaries = boundaries.select(
        "work_id",
        SLICE_COLUMN,
        carried_over,
        (cumulative_versions - col("runs")).alias("offset"),
        F.min(first_change).over(later_slices_window).alias("next_change"),
    )
    versions = runs.join(boundaries, ["work_id", SLICE_COLUMN]).filter(
        (col("run") > 1) | ~carried_over
    )
    return versions.select(
        "work_id",
        (col("run") + col("offset")).cast("int").alias("version"),
        "state.*",
        "valid_from",
        coalesce("next_run", "next_change").alias("valid_to"),
    )


def diff_against_snapshot(copies: DataFrame, corpus: DataFrame) -> DataFrame:
    """Compare each work's latest copy with the corpus: `same`, `changed`, `withdrawn` or `not_harvested`."""
    compared_fields = (*TRACKED_COLUMNS, "authors")
    authors = coalesce(col("authorships.author.id"), array()).alias("authors")
    state = struct(*work_columns(*TRACKED_COLUMNS), authors)
    harvested = filter_not_null(copies, "id").select(
        "id", struct(*COPY_ORDER).alias("order"), state.alias("landed")
    )
    combined = harvested.unionByName(
        corpus.select("id", state.alias("current")), allowMissingColumns=True
    )
    latest_landed = max_by("landed", "order")
    any_current = first("current", ignorenulls=True)
    paired_states = aggregate_by(
        combined, ["id"], latest_landed.alias("landed"), any_current.alias("current")
    )

    landed = col("landed")
    current = col("current")
    exists_in_both = landed.isNotNull() & current.isNotNull()
    changes = (
        when(exists_in_both & ~landed[name].eqNullSafe(current[name]), name)
        for name in compared_fields
    )
    status = (
        when(current.isNull(), "withdrawn")
        .when(landed.isNull(), "not_harvested")
        .when(size("changed_fields") > 0, "changed")
        .otherwise("same")
    )
    return paired_states.withColumn(
        "changed_fields", array_compact(array(*changes))
    ).select(
        *work_columns("work_id"),
        status.alias("status"),
        "changed_fields",
        (current["cited_by_count"] - landed["cited_by_count"]).alias("citation_gain"),
    )


def _signed_contribution(copy: Column, sign: int) -> Column:
    return struct(
        copy["domain"].alias("domain"),
        lit(sign).alias("works"),
        (copy["cited_by_count"] * sign).alias("citations"),
    )


def compute_month_end_totals(copies: DataFrame) -> DataFrame:
    """Compute work and citation totals per domain as of the end of each month in which data landed.

    Totals are running sums of deltas, which avoids repeating every work for every month. In the month a newer
    copy of a work lands, its contribution is added and that of the previous copy is subtracted.
    """
    month = trunc(to_date("landed_at"), "month").alias("month_start")
    copy = struct(*COPY_ORDER, *work_columns("domain", "cited_by_count")).alias("copy")
    copies_with_month = filter_not_null(copies, "id").select("id", month, copy)
    latest_per_month = aggregate_by(
        copies_with_month, ["id", "month_start"], F.max("copy").alias("copy")
    )
    prior_months_window = (
        Window.partitionBy("id")
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new, old = col("copy"), col("replaced")
    updates = latest_per_month.withColumn(
        "replaced", F.max("copy").over(prior_months_window)
    ).filter(old.isNull() | (new > old))
    contributions = array_compact(
        array(
            _signed_contribution(new, 1),
            when(old.isNotNull(), _signed_contribution(old, -1)),
        )
    )
    deltas = (
        updates.select("month_start", inline(contributions))
        .groupBy("month_start", "domain")
        .agg(F.sum("works").alias("works"), F.sum("citations").alias("citations"))
    )

    domain_window = Window.partitionBy("domain").orderBy("month_start")
    totals = deltas.select(
        col("month_start").alias("since"),
        lead("month_start").over(domain_window).alias("until"),
        "domain",
        F.sum("works").over(domain_window).alias("total_works"),
        F.sum("citations").over(domain_window).alias("total_citations"),
    )
    calendar = copies.select(month).distinct().agg(collect_list("month_start")).scalar()
    with_calendar = totals.filter(col("total_works") > 0).withColumn(
        "calendar", calendar
    )
    effective_months = F.filter(
        "calendar",
        lambda day: (day >= col("since")) & coalesce(day < col("until"), lit(True)),
    )
    return with_calendar.select(
        explode(effective_months).alias("month_start"),
        "domain",
        "total_works",
        "total_citations",
    )


def compute_citation_gains(copies: DataFrame) -> DataFrame:
    """Compute each work's total and per-day citation gain between its consecutive harvest dates."""
    observations = get_citation_observations(copies).withColumn(
        "observed_on", to_date("harvested_at")
    )
    daily = last_per_key(
        observations, ["work_id", "observed_on"], COPY_ORDER, ["cited_by_count"]
    )
    work_window = Window.partitionBy("work_id").orderBy("observed_on")
    gain = col("cited_by_count") - lag("cited_by_count").over(work_window)
    deltas = daily.withColumns(
        {"previous_on": lag("observed_on").over(work_window), "gain": gain}
    )
    days = datediff("observed_on", "previous_on")
    return filter_not_null(deltas, "previous_on").withColumn(
        "gain_per_day", col("gain") / days
    )


def _harvest_sequence(copies: DataFrame) -> DataFrame:
    """Return each harvest with its sequence number within its concept (`place`) and the name of the `next_batch`."""
    start_times = copies.groupBy("concept_name", "batch_name").agg(
        F.min("harvested_at").alias("started_at")
    )
    harvests = rank_within_key(
        start_times, ["concept_name"], ["started_at", "batch_name"]
    ).drop("started_at")
    next_harvests = harvests.withColumn("place", col("place") - 1).withColumnRenamed(
        "batch_name", "next_batch"
    )
    return harvests.join(next_harvests, ["concept_name", "place"], "left")


def compute_rank_changes(copies: DataFrame) -> DataFrame:
    """Compute each work's rank change between consecutive harvests of a concept."""
    rankings = filter_not_null(copies, "id").select(
        "concept_name", "batch_name", *work_columns("work_id"), "work_pos"
    )
    position = col("work_pos")
    null_pos = lit(None).cast("int")
    current_batch = when(col("place") > 1, col("batch_name"))
    stacked = join_lookup(
        rankings, _harvest_sequence(copies), ["concept_name", "batch_name"]
    ).select(
        "concept_name",
        "work_id",
        stack(
            lit(2), current_batch, null_pos, position, "next_batch", position, null_pos
        ).alias("batch_name", "old", "new"),
    )
    paired_positions = (
        filter_not_null(stacked, "batch_name")
        .groupBy("concept_name", "batch_name", "work_id")
        .agg(F.min("old").alias("old_pos"), F.min("new").alias("new_pos"))
    )
    old, new = col("old_pos"), col("new_pos")
    move = (
        when(old.isNull(), "entered")
        .when(new.isNull(), "left")
        .when(new < old, "up")
        .when(new > old, "down")
    )
    return paired_positions.withColumn("move", move.otherwise("same"))
