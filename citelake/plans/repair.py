"""Jobs that repair the flat table from a corpus snapshot by backfilling missing works and recovering missing ids."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    first,
    format_string,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    sort_array,
    spark_partition_id,
    struct,
    trim,
    when,
)

from citelake.functions.documents import produces_flat_rows
from citelake.functions.numbers import zero_if_null
from citelake.operators.flatten import FLATTENED_FIELDS, flatten_copies
from citelake.plans.publish import (
    PUBLISHED_TABLES,
    flat_version,
    publish,
    published_table,
)
from citelake.plans.runs import Run
from citelake.scaling.grouping import aggregate_by, filter_not_null
from citelake.scaling.joins import join_lookup
from citelake.schemas import INT, LONG, TEXT, struct_schema
from citelake.sources.lake import Lake
from citelake.sources.scratch import stage
from citelake.sources.tables import VersionedTable

log = logging.getLogger(__name__)

# Batch name prefix for backfilled rows. Harvested batches use `works_`.
BACKFILL_PREFIX = "corpus_"

_COPY_KEYS = ["batch_name", "work_pos"]
_MATCH_KEYS = ["title", "author_id"]


@dataclass(frozen=True)
class BackfillReport:
    """Counts of corpus works that were added, already present, or skipped for lacking a title or authors."""

    added: int
    present: int
    unusable: int


def _flag_existing_works(corpus: DataFrame, flat: DataFrame) -> DataFrame:
    """Deduplicate corpus works by id and set `held` on those in the flat table, shuffling the works only once."""
    flat_ids = (
        filter_not_null(flat, "work_id")
        .select(col("work_id").alias("id"), lit(True).alias("held"))
        .distinct()
    )
    works = corpus.select(
        "id",
        struct(*(name for name in FLATTENED_FIELDS.names if name != "id")).alias(
            "work"
        ),
    )
    combined = works.unionByName(flat_ids, allowMissingColumns=True)
    merged = aggregate_by(
        combined,
        ["id"],
        first("work", ignorenulls=True).alias("work"),
        F.max("held").alias("held"),
    )
    return filter_not_null(merged, "work").select("id", "work.*", "held")


def backfill(lake: Lake, corpus: DataFrame, run: Run) -> BackfillReport:
    """Append the corpus works missing from the flat table and publish the result. The backfill is idempotent.

    Existing rows are not rewritten. The appended rows form new batches, one per Spark partition.
    """
    is_missing = col("held").isNull()
    observation = Observation()
    observed_works = _flag_existing_works(corpus, lake.flat.read()).observe(
        observation,
        count_if(is_missing & produces_flat_rows()).alias("added"),
        count_if(~is_missing).alias("present"),
        count_if(is_missing & ~produces_flat_rows()).alias("unusable"),
    )
    lineage_columns = {
        "batch_name": format_string(
            f"{BACKFILL_PREFIX}{run.id}_%06d", spark_partition_id()
        ),
        "work_pos": monotonically_increasing_id().bitwiseAND(2**33 - 1).cast("int"),
    }
    draft = lake.flat.draft(
        flatten_copies(observed_works.filter(is_missing).withColumns(lineage_columns))
    )
    if draft.rows:
        lake.flat.add(draft, "")
    version = flat_version(lake)
    publish(
        lake,
        [
            name
            for name in PUBLISHED_TABLES
            if not published_table(lake, name).has(version)
        ],
    )
    report = BackfillReport(**observation.get)
    log.info("%s", report)
    return report


def _normalized_title() -> Column:
    return nullif(trim(regexp_replace(lower("title"), r"\s+", " ")), lit("")).alias(
        "title"
    )


def find_id_candidates(flat: DataFrame, corpus: DataFrame) -> DataFrame:
    """For each copy without a work id, the number of corpus works that have its title and one of its authors.

    `status` is `unmatched`, `recovered` or `ambiguous` for none, one or more, and `work_id` names the only one.
    Works that match the same clues are counted together before they meet the copies, so that a title which one
    author has used very often, such as "Editorial", doesn't pair every such copy with every such work.
    """
    copies = stage(
        flat.filter("work_id IS NULL")
        .select(*_COPY_KEYS, _normalized_title(), "author_id")
        .distinct()
    )
    authorships = corpus.select(
        "id", _normalized_title(), explode("authorships.author.id").alias("author_id")
    )
    filtered = join_lookup(
        authorships,
        copies.reduced_to(copies.rows.select(*_MATCH_KEYS).distinct()),
        _MATCH_KEYS,
        "semi",
    )
    works = filtered.groupBy("id", "title").agg(
        sort_array(collect_set("author_id")).alias("authors")
    )
    work_groups = works.groupBy("title", "authors").agg(
        F.min("id").alias("first_id"), F.count("*").alias("works")
    )
    candidates = work_groups.withColumn("author_id", explode("authors")).drop("authors")

    matches = (
        join_lookup(copies.rows, candidates, _MATCH_KEYS, "left")
        .select(*_COPY_KEYS, "first_id", "works")
        .distinct()
    )
    count = zero_if_null(F.sum("works"))
    status = (
        when(count == 0, "unmatched")
        .when(count == 1, "recovered")
        .otherwise("ambiguous")
    )
    recovered_id = when(count == 1, F.min("first_id"))
    return matches.groupBy(*_COPY_KEYS).agg(
        count.alias("candidates"), status.alias("status"), recovered_id.alias("work_id")
    )


def id_recoveries_table(lake: Lake) -> VersionedTable:
    """Return the table of `find_id_candidates` results written by the latest `recover_ids` call."""
    schema = struct_schema(
        batch_name=TEXT, work_pos=INT, candidates=LONG, status=TEXT, work_id=TEXT
    )
    return lake.table("id_recoveries", schema)


def recover_ids(lake: Lake, corpus: DataFrame) -> dict[str, int]:
    """Fill in only the null work ids that `find_id_candidates` recovers, and return copy counts by status."""
    recoveries = id_recoveries_table(lake)
    flat = lake.flat.read()
    recoveries.replace(find_id_candidates(flat, corpus))
    status_counts = dict.fromkeys(("recovered", "ambiguous", "unmatched"), 0)
    status_counts.update(recoveries.read().groupBy("status").count().collect())
    if status_counts["recovered"]:
        recovered_ids = filter_not_null(recoveries.read(), "work_id").select(
            *_COPY_KEYS, col("work_id").alias("recovered")
        )
        joined = join_lookup(flat, recovered_ids, _COPY_KEYS, "left")
        lake.flat.replace(
            joined.withColumn("work_id", coalesce("work_id", "recovered"))
        )
    log.info("copies without an id: %s", status_counts)
    return status_counts
