"""K-means clustering of institutions by the distribution of their works across fields."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    first,
    from_json,
    lit,
    row_number,
    sort_array,
    sqrt,
    struct,
    to_json,
    when,
)

from citelake.analytics.institutions import count_works_per_subject
from citelake.functions.numbers import zero_if_negative
from citelake.scaling.joins import join_lookup
from citelake.scaling.ranking import rank_within_key
from citelake.schemas import struct_schema
from citelake.sources.scratch import StagedFrame, stage

DEFAULT_NUM_CLUSTERS = 8


def _build_profile_vectors(counts: StagedFrame) -> DataFrame:
    """Build a sparse vector of field shares for each institution, with one dimension per field."""
    fields = stage(
        rank_within_key(counts.rows.select("field").distinct(), [], ["field"])
    )
    entry = struct(
        (col("place") - 1).cast("int").alias("index"),
        expr("total_works / own_works").alias("share"),
    )
    entries = sort_array(collect_list(entry)).alias("entries")
    shares = (
        join_lookup(counts.rows, fields, ["field"]).groupBy("institution").agg(entries)
    )
    # Spark has no function that builds a sparse vector, but it can parse one from JSON in VectorUDT's storage format.
    vector_struct = expr(
        f"struct(0 AS type, {fields.count} AS size, entries.index AS indices, entries.share AS values)"
    )
    parsed = from_json(
        to_json(struct(vector_struct.alias("features"))),
        struct_schema(features=VectorUDT()),
    )
    vectors = shares.select("institution", parsed["features"].alias("features"))
    return stage(vectors.sortWithinPartitions("institution")).rows


def _assign_clusters(counts: StagedFrame, kinds: int) -> DataFrame:
    if counts.count == 0:
        return counts.rows.withColumn("cluster", lit(0))
    profiles = _build_profile_vectors(counts)
    model = KMeans(k=kinds, seed=0, predictionCol="cluster").fit(profiles)
    return counts.rows.join(model.transform(profiles).drop("features"), "institution")


def kinds_of_institution(
    flat_df: DataFrame, kinds: int = DEFAULT_NUM_CLUSTERS
) -> DataFrame:
    """Return each institution's `main_field`, `cluster` and Euclidean `distance` from the cluster centroid."""
    works = col("total_works")
    institution_window = Window.partitionBy("institution")
    is_main = row_number().over(institution_window.orderBy(works.desc(), "field")) == 1
    works_per_field = count_works_per_subject(flat_df, "field")
    counts = stage(
        works_per_field.withColumns(
            {"own_works": F.sum(works).over(institution_window), "is_main": is_main}
        )
    )
    shares = stage(
        _assign_clusters(counts, kinds).withColumn("share", works / col("own_works"))
    )

    # Each institution's shares sum to 1, so a cluster's shares sum to its size.
    cluster_window = Window.partitionBy("cluster")
    mean = col("mean")
    share = col("share")
    sums = shares.rows.groupBy("cluster", "field").agg(F.sum(share).alias("summed"))
    means = sums.withColumn(
        "mean", col("summed") / F.sum("summed").over(cluster_window)
    )
    centroids = means.withColumn("squared_norm", F.sum(mean**2).over(cluster_window))
    # A field that an institution does not publish in has no row, but still contributes its squared mean.
    squared_distance = first("squared_norm") + F.sum((share - mean) ** 2 - mean**2)
    return (
        join_lookup(shares.rows, centroids, ["cluster", "field"])
        .groupBy("institution")
        .agg(
            F.max(when(col("is_main"), col("field"))).alias("main_field"),
            first("cluster").alias("cluster"),
            sqrt(zero_if_negative(squared_distance)).alias("distance"),
        )
    )
