"""Overlap and harvest coverage metrics for catalog concepts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from citelake.functions.numbers import zero_if_negative
from citelake.operators.harvest import (
    PUBLISHED_SINCE,
    explode_concept_tags,
    is_recent,
    recent_works_by_concept,
)
from citelake.scaling.grouping import aggregate_by, filter_not_null
from citelake.scaling.joins import join_lookup
from citelake.sources.scratch import stage


def compute_concept_overlap(
    corpus: DataFrame, catalog: DataFrame, since: date = PUBLISHED_SINCE
) -> DataFrame:
    """Compute work counts, shared work count and Jaccard index for each concept pair that shares a recent work.

    Works are pre-aggregated by tag set before pairs are generated. Unknown tags are dropped first,
    so the catalog bounds both the size of a tag set and the number of pairs.
    """
    catalog_ids = catalog.select(col("id").alias("concept_id"))
    tags = join_lookup(
        explode_concept_tags(corpus.filter(is_recent(since))),
        catalog_ids,
        ["concept_id"],
        "semi",
    )
    tag_sets = aggregate_by(
        tags, ["work_id"], sort_array(collect_set("concept_id")).alias("tags")
    )
    exploded_tags = (
        tag_sets.groupBy("tags")
        .count()
        .select("*", posexplode("tags").alias("index", "concept_a"))
    )
    tags_from_index = F.slice("tags", col("index") + 1, size("tags"))
    pairs = exploded_tags.select(
        "count", "concept_a", explode(tags_from_index).alias("concept_b")
    )
    pair_counts = stage(
        pairs.groupBy("concept_a", "concept_b").agg(
            F.sum("count").alias("shared_works")
        )
    ).rows

    result = pair_counts.filter("concept_a < concept_b")
    self_pairs = pair_counts.filter("concept_a = concept_b")
    for side in "ab":
        concept_totals = self_pairs.select(
            f"concept_{side}", col("shared_works").alias(f"works_{side}")
        )
        result = result.join(concept_totals, f"concept_{side}")
    jaccard = col("shared_works") / (
        col("works_a") + col("works_b") - col("shared_works")
    )
    return result.select(
        "concept_a",
        "concept_b",
        "works_a",
        "works_b",
        "shared_works",
        jaccard.alias("jaccard"),
    )


def compute_concept_coverage(
    corpus: DataFrame,
    catalog: DataFrame,
    flat: DataFrame,
    since: date = PUBLISHED_SINCE,
) -> DataFrame:
    """Compute the share of each concept's recent works, and of their citations, covered by the flat table.

    Harvests keep only the most cited works, so this measures the gap between the dashboard's totals and the
    full corpus. `missed_work_id` is the most cited work missing from the dashboard, with ties broken by lowest id.
    """
    harvested_ids = (
        filter_not_null(flat, "work_id")
        .select("work_id", lit(True).alias("held"))
        .distinct()
    )
    works = recent_works_by_concept(corpus, catalog, since).join(
        harvested_ids, "work_id", "left"
    )
    citations = zero_if_negative("cited_by_count")
    is_covered = col("held").isNotNull()
    top_missed_work = F.min(
        when(~is_covered, struct((-citations).alias("shortfall"), "work_id"))
    )
    return works.groupBy("concept_id", "display_name").agg(
        count("*").alias("recent_works"),
        count_if(is_covered).alias("covered_works"),
        (count_if(is_covered) / count("*")).alias("work_share"),
        try_divide(
            F.sum(when(is_covered, citations).otherwise(0)), F.sum(citations)
        ).alias("citation_share"),
        top_missed_work["work_id"].alias("missed_work_id"),
        (-top_missed_work["shortfall"]).alias("missed_citations"),
    )
