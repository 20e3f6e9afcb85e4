"""Author analytics keyed by author id: citation impact, name ambiguity and institution changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, lag, least, when

from citelake.functions.numbers import zero_if_negative
from citelake.operators.works import first_row_per_work
from citelake.scaling.grouping import first_per_key, filter_not_null
from citelake.scaling.joins import join_lookup
from citelake.sources.scratch import stage


def _most_frequent_by_works(
    flat: DataFrame, keys: list[str], value_col: str
) -> DataFrame:
    """Return the non-null value of `value_col` with the most distinct works per key, breaking ties by lowest value."""
    grouped = filter_not_null(flat, *keys, value_col, "work_id").groupBy(
        *keys, value_col
    )
    work_counts = grouped.agg(count_distinct("work_id").alias("works"))
    return first_per_key(work_counts, keys, [-col("works"), value_col], [value_col])


def compute_author_impact(flat: DataFrame) -> DataFrame:
    """Compute each author's most frequent name, work count, citations (once per work), h-index and active years."""
    works = first_row_per_work(flat, "cited_by_count", "publication_year").select(
        "work_id",
        zero_if_negative("cited_by_count").alias("citations"),
        when(col("publication_year") > 0, col("publication_year")).alias("year"),
    )
    authorships = filter_not_null(flat, "work_id", "author_id").select(
        "work_id", "author_id"
    )
    # Pre-aggregate so each window partition has one row per distinct citation count, even for prolific authors.
    histogram = (
        join_lookup(authorships, works, ["work_id"])
        .groupBy("author_id", "citations")
        .agg(
            count_distinct("work_id").alias("works"),
            F.min("year").alias("first"),
            F.max("year").alias("last"),
        )
    )
    cumulative_works = F.sum("works").over(
        Window.partitionBy("author_id").orderBy(desc("citations"))
    )
    author_metrics = (
        histogram.withColumn("h", least(col("citations"), cumulative_works))
        .groupBy("author_id")
        .agg(
            F.sum("works").alias("total_works"),
            F.sum(col("works") * col("citations")).alias("total_citations"),
            F.max("h").cast("int").alias("h_index"),
            F.min("first").alias("first_year"),
            F.max("last").alias("last_year"),
        )
    )
    with_names = author_metrics.join(
        _most_frequent_by_works(flat, ["author_id"], "author_name"), "author_id", "left"
    )
    return with_names.select("author_id", "author_name", *author_metrics.columns[1:])


def find_ambiguous_names(flat: DataFrame) -> DataFrame:
    """Find (name, id) pairs that distort rankings by name: names with multiple ids, and ids with multiple names."""
    pairs = stage(
        filter_not_null(flat, "author_name", "author_id")
        .groupBy("author_name", "author_id")
        .agg(
            count_distinct("work_id").alias("total_works"),
            F.sum("cited_by_count").alias("total_citations"),
        )
    ).rows
    flagged = pairs
    for key, count_col in (
        ("author_name", "ids_of_name"),
        ("author_id", "names_of_id"),
    ):
        ambiguous_keys = (
            pairs.groupBy(key)
            .agg(count("*").alias(count_col))
            .filter(col(count_col) > 1)
        )
        flagged = join_lookup(flagged, ambiguous_keys, [key], "left").fillna(
            {count_col: 1}
        )
    return flagged.filter("ids_of_name > 1 OR names_of_id > 1").select(
        "author_name",
        "author_id",
        "ids_of_name",
        "names_of_id",
        "total_works",
        "total_citations",
    )


def find_institution_changes(flat: DataFrame) -> DataFrame:
    """Find the years in which an author's main institution differs from that of their previous active year."""
    main_institutions = _most_frequent_by_works(
        flat.filter(col("publication_year") > 0),
        ["author_id", "publication_year"],
        "institution",
    )
    author_window = Window.partitionBy("author_id").orderBy("publication_year")
    return main_institutions.select(
        "author_id",
        "publication_year",
        lag("publication_year").over(author_window).alias("previous_year"),
        lag("institution").over(author_window).alias("from_institution"),
        col("institution").alias("to_institution"),
    ).filter(col("from_institution") != col("to_institution"))
