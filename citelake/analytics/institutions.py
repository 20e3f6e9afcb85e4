"""Institution analytics: fractional credit, field specialization and collaboration partners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    get,
    inline,
    lit,
    row_number,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from citelake.functions.numbers import zero_if_negative, whole_number
from citelake.scaling.grouping import one_copy_per_key, filter_not_null
from citelake.scaling.joins import join_lookup
from citelake.scaling.pairs import TeamOverlaps, build_memberships
from citelake.sources.scratch import stage

DEFAULT_PARTNER_LIMIT = 10


def _distinct_names(names: Column) -> Column:
    return array_except(names, array(lit(None)))


def compute_fractional_credit(corpus: DataFrame) -> DataFrame:
    """Compute works and citations per institution, splitting each work among its authors and all their affiliations.

    Reads the nested corpus because the flat table stores only an author's first institution. Each work emits
    one array of institution names per author, plus two for the work counts, which avoids a distinct count.
    """

    def build_credit(kind: str, names: Column) -> Column:
        return struct(lit(kind).alias("kind"), names.alias("names"))

    affiliations = transform(
        "authorships", lambda authorship: authorship["institutions"]["display_name"]
    )
    citations = zero_if_negative(whole_number("cited_by_count"))
    works = one_copy_per_key(
        corpus.select("id", citations.alias("citations"), affiliations.alias("lists")),
        "id",
    )

    all_listed = build_credit("anywhere", flatten(array_compact("lists")))
    first_listed = build_credit(
        "first", transform("lists", lambda names: get(names, 0))
    )
    credits = concat(
        array(all_listed, first_listed),
        transform("lists", lambda names: build_credit("author", names)),
    )
    # Count authors in a separate step; otherwise every exploded row would carry a copy of the full `lists` array.
    credit_rows = works.withColumn("authors", size("lists")).select(
        "citations", "authors", inline(credits)
    )
    kind = col("kind")
    share = when(
        kind == "author", try_divide(try_divide(lit(1), "authors"), size("names"))
    ).alias("share")
    return (
        credit_rows.withColumn("names", _distinct_names(col("names")))
        .select(kind, "citations", share, explode("names").alias("institution"))
        .groupBy("institution")
        .agg(
            count_if(kind == "anywhere").alias("total_works"),
            count_if(kind == "first").alias("first_listed_works"),
            F.sum("share").alias("fractional_works"),
            F.sum(col("share") * col("citations")).alias("fractional_citations"),
        )
    )


def count_works_per_subject(flat: DataFrame, subject_col: str) -> DataFrame:
    """Count distinct works as `total_works` per institution and `subject_col` (field or topic)."""
    valid_rows = filter_not_null(flat, "institution", subject_col, "work_id")
    return valid_rows.groupBy("institution", subject_col).agg(
        count_distinct("work_id").alias("total_works")
    )


def compute_specialization(flat: DataFrame) -> DataFrame:
    """Compute each field's share of an institution's works, relative to its share across all institutions."""
    works = col("total_works")
    counts = stage(count_works_per_subject(flat, "field"), total=F.sum(works))
    field_shares = counts.rows.groupBy("field").agg(
        (F.sum(works) / lit(counts.metrics["total"])).alias("field_share")
    )
    institution_window = Window.partitionBy("institution")
    own_share = works / F.sum(works).over(institution_window)
    return join_lookup(counts.rows, field_shares, ["field"]).select(
        "institution",
        "field",
        works,
        own_share.alias("own_share"),
        (own_share / col("field_share")).alias("specialization"),
        (
            row_number().over(institution_window.orderBy(works.desc(), "field")) == 1
        ).alias("is_main"),
    )


def find_top_partners(flat: DataFrame, limit: int = DEFAULT_PARTNER_LIMIT) -> DataFrame:
    """Find each institution's top `limit` partners by shared works, with each partner's share of its works."""
    memberships = build_memberships(flat, "work_id", "institution")
    work_counts = memberships.groupBy("member").agg(count("*").alias("own_works"))
    top_partners = (
        TeamOverlaps(memberships).top_partners(limit).join(work_counts, "member")
    )
    return top_partners.select(
        col("member").alias("institution"),
        "place",
        "partner",
        col("shared").alias("shared_works"),
        (col("shared") / col("own_works")).alias("share"),
    )
