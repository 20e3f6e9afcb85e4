"""Queries on the co-author network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citelake.graph import (
    communities,
    components,
    distance,
    identity,
    influence,
    network,
)
from citelake.sources.inputs import read_input


def coauthor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted co-author network as an edge list.

    Intended for export to graph tools. A team of n authors produces n(n - 1)/2 rows.
    """
    return network.build_weighted_edges(read_input(spark, data_dir, "works_flat"))


def coauthor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-author network.

    Shows how much of the field belongs to one component, and which groups are disconnected from it.
    """
    return components.find_connected_components(
        read_input(spark, data_dir, "works_flat")
    )


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's weighted PageRank in the co-author network.

    Scores are accurate to within 1%. They reflect collaboration with well-connected authors, not citations.
    """
    return influence.compute_author_influence(read_input(spark, data_dir, "works_flat"))


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's distance, in co-authorship hops, to the 20 most cited authors.

    There is no hop limit. Unreachable authors get nulls.
    """
    return distance.compute_hops_to_leaders(read_input(spark, data_dir, "works_flat"))


def research_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of authors who publish mostly with one another.

    These reveal labs and consortia that are not visible in the affiliation data.
    """
    return communities.detect_communities(read_input(spark, data_dir, "works_flat"))


def author_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each authorship to a person, even when the author id is missing.

    Existing ids are trusted. Other authorships are matched on name spellings, works, institutions and co-authors.
    """
    return identity.resolve_author_identities(read_input(spark, data_dir, "works_flat"))
