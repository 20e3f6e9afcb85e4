"""Author entity resolution: determine which authorships belong to the same person.

An existing author id is trusted. An authorship without one gets match keys: its normalised name combined
with the work, the institution or a co-author. A key that maps to exactly one known person casts a weighted
vote for them. Authorships without a single top candidate are clustered by the keys they share.

Authorships are aggregated by match key and never compared pairwise, so a very common name costs no more
than a rare one; its keys are just ambiguous more often.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    inline,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    struct,
    substring,
    trim,
    try_element_at,
    when,
    xxhash64,
)

from citelake.functions.text import name_parts
from citelake.graph.components import label_components_from_teams
from citelake.scaling.grouping import (
    aggregate_by,
    one_copy_per_key,
    filter_not_null,
    deduplicate_wide_rows,
)
from citelake.scaling.joins import join_lookup
from citelake.scaling.sieves import bloom_prefilter
from citelake.schemas import ROW_ORDER
from citelake.sources.scratch import (
    SizedFrame,
    StagedFrame,
    with_size_bound,
    stage,
    stage_table,
)

# Vote weights by the attribute paired with the name. A name alone counts only if exactly one known person has it.
SAME_WORK_VOTES = 16
SAME_INSTITUTION_VOTES = 4
SAME_COAUTHOR_VOTES = 2
SAME_NAME_VOTES = 1

# Number of MinHash values computed over a byline's authors. Overlapping bylines are likely to share one.
_NUM_BYLINE_HASHES = 4

_COPY_KEY = ["batch_name", "work_pos"]
_OUTPUT_COLUMNS = (*ROW_ORDER, "work_id", "author_name", "author_id")
_MATCH_COLUMNS = ("copy", "person", "name", "full", "work_id", "institution")


def _name_keys(flat: DataFrame) -> DataFrame:
    """Return each distinct author name with hashes of its `short` (initial and surname) and `full` forms."""
    parts = col("parts")
    given_name = get(parts, 0)
    surname = try_element_at(parts, lit(-1))
    distinct_names = (
        flat.select("author_name")
        .distinct()
        .withColumn("parts", name_parts(col("author_name")))
    )
    return distinct_names.select(
        "author_name",
        when(
            given_name.isNotNull(), xxhash64(substring(given_name, 1, 1), surname)
        ).alias("short"),
        when(length(given_name) > 1, xxhash64(given_name, surname)).alias("full"),
    )


def _byline_hashes() -> dict[str, Column]:
    person = col("person")
    hashes = (
        when(person.isNotNull(), xxhash64(person, lit(seed)))
        for seed in range(_NUM_BYLINE_HASHES)
    )
    return {f"byline_{seed}": hashed for seed, hashed in enumerate(hashes)}


def _byline_position_key() -> Column:
    """Hash the work and byline position as a fallback for a missing name, which another copy may have."""
    return when(col("work_id").isNotNull(), xxhash64("work_id", "auth_pos"))


def _explode_name_keys(df: DataFrame, *key_cols: Column | str) -> DataFrame:
    return filter_not_null(
        df.withColumn("name", explode(array_distinct(array(*key_cols)))), "name"
    )


def _find_known_candidates(
    known: DataFrame, name_keys: StagedFrame, query_names: StagedFrame
) -> StagedFrame:
    """Return known authorships once per matching key in `query_names`. Other names are never looked up."""
    relevant_names = (
        join_lookup(
            _explode_name_keys(name_keys.rows, "full", "short"),
            query_names,
            ["name"],
            "semi",
        )
        .drop("name")
        .distinct()
    )
    known_by_name = _explode_name_keys(
        join_lookup(known, relevant_names, ["author_name"], "left"),
        "full",
        "short",
        _byline_position_key(),
    )
    candidates = join_lookup(known_by_name, query_names, ["name"], "semi")
    return stage_table(candidates.select(*_MATCH_COLUMNS))


def _collect_bylines(mentions: DataFrame, authorships: StagedFrame) -> SizedFrame:
    """Compute the byline MinHash signature of each work copy that appears in `authorships`."""
    min_hashes = (
        F.min(hashed).alias(name) for name, hashed in _byline_hashes().items()
    )
    return with_size_bound(
        bloom_prefilter(mentions, authorships.rows, authorships.count, "copy")
        .groupBy("copy")
        .agg(*min_hashes),
        authorships.count,
    )


def _build_match_keys(
    authorships: StagedFrame, mentions: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Build the match keys (`clue`) for each authorship and `name`, with their `votes` and `passthrough_cols`."""
    name = col("name")

    def build_key(votes: int, attribute: Column) -> Column:
        key = when(attribute.isNotNull(), xxhash64(lit(votes), name, attribute))
        return struct(key.alias("clue"), lit(votes).alias("votes"))

    # These keys don't need the byline, so work ids and institutions stay out of the join.
    direct_keys = array(
        build_key(SAME_WORK_VOTES, col("work_id")),
        build_key(SAME_INSTITUTION_VOTES, nullif(lower(trim("institution")), lit(""))),
        build_key(SAME_NAME_VOTES, when(name == col("full"), name)),
    )
    coauthor_keys = array(
        *(
            build_key(SAME_COAUTHOR_VOTES, nullif(min_hash_col, own_hash))
            for min_hash_col, own_hash in _byline_hashes().items()
        )
    )
    coauthor_keys_df = join_lookup(
        authorships.rows, _collect_bylines(mentions, authorships), ["copy"]
    ).select(*passthrough_cols, inline(coauthor_keys))
    return filter_not_null(
        authorships.rows.select(*passthrough_cols, inline(direct_keys)).unionByName(
            coauthor_keys_df
        ),
        "clue",
    )


def _filter_unambiguous_keys(
    match_keys: DataFrame, name: str, *aggregates: Column
) -> DataFrame:
    """Return the match keys with at most one distinct non-null value in column `name`, along with that value."""
    bounds = match_keys.groupBy("clue").agg(
        F.min(name).alias(name), F.max(name).alias("highest"), *aggregates
    )
    return bounds.filter(col(name).eqNullSafe(col("highest"))).drop("highest")


def _matches(asked: DataFrame, candidate_keys: DataFrame) -> DataFrame:
    """Match each authorship in `asked` to the known person with the most votes. Ties are left unmatched."""
    unambiguous_keys = _filter_unambiguous_keys(candidate_keys, "author_id")
    matched_keys = join_lookup(asked, unambiguous_keys, ["clue"])
    vote_totals = matched_keys.groupBy("member", "author_id").agg(
        F.sum("votes").alias("votes")
    )
    # The highest and the lowest id among those with the most votes are the same unless there is a tie.
    top_candidates = vote_totals.groupBy("member").agg(
        F.max(struct("votes", "author_id"))["author_id"].alias("matched_id"),
        F.min(struct(-col("votes"), "author_id"))["author_id"].alias("rival"),
    )
    return top_candidates.filter("matched_id = rival").drop("rival")


def _cluster_unmatched(unmatched: DataFrame) -> DataFrame:
    """Assign a cluster `label` to authorships connected by match keys, ignoring keys with conflicting full names."""
    match_keys = stage(unmatched.filter(col("votes") > SAME_NAME_VOTES))
    representatives = _filter_unambiguous_keys(
        match_keys.rows, "full", F.min("member").alias("head")
    ).select(col("clue").alias("team"), "head")
    return label_components_from_teams(
        match_keys.rows.withColumnRenamed("clue", "team"),
        with_size_bound(representatives, match_keys.count),
    ).rows


def _assign_person_ids(
    unknown: DataFrame, matches: StagedFrame, labels: DataFrame
) -> DataFrame:
    resolved = unknown.join(matches.join_side, "member", "left").join(
        labels, "member", "left"
    )
    resolved = resolved.withColumn("label", coalesce("label", "member"))
    first_position = F.min(struct(*ROW_ORDER))
    new_ids = aggregate_by(
        resolved,
        ["label"],
        concat_ws("/", *(first_position[name] for name in ROW_ORDER)).alias("new_id"),
    )
    return join_lookup(resolved, new_ids, ["label"]).select(
        *_OUTPUT_COLUMNS,
        coalesce("matched_id", "new_id").alias("person_id"),
        when(col("matched_id").isNull(), "grouped").otherwise("matched").alias("basis"),
    )


def resolve_author_identities(flat: DataFrame) -> DataFrame:
    """Return each distinct authorship with its resolved `person_id` and the `basis` for it.

    The basis is `given` for the authorship's own id, `matched` for the id of a known person, and `grouped`
    for a person with no author id, whose `person_id` is derived from the position of their first authorship.
    """
    copy_key = xxhash64(*_COPY_KEY).alias("copy")
    person = coalesce("author_id", "author_name").alias("person")
    mentions = flat.select(*_OUTPUT_COLUMNS, "institution", copy_key, person)
    name_keys = stage(_name_keys(flat))
    mentions_with_copy = filter_not_null(mentions, *_COPY_KEY)
    known = filter_not_null(mentions, "author_id")
    without_id = mentions.filter(col("author_id").isNull())
    unknown = join_lookup(
        one_copy_per_key(without_id, *ROW_ORDER), name_keys, ["author_name"], "left"
    )
    unknown = stage(unknown.withColumn("member", monotonically_increasing_id())).rows
    unknown_by_name = _explode_name_keys(
        unknown, "full", coalesce("short", _byline_position_key())
    )
    unknown_keys = stage(
        _build_match_keys(
            stage_table(unknown_by_name.select("member", *_MATCH_COLUMNS)),
            mentions_with_copy,
            "member",
            "name",
            "full",
        )
    )

    # Authorships with a full name are looked up by it alone. Candidates also match by short name and byline position.
    query_keys = unknown_keys.rows.filter(
        col("full").isNull() | (col("name") == col("full"))
    )
    candidates = _find_known_candidates(
        known, name_keys, stage(query_keys.select("name").distinct())
    )
    candidate_keys = _build_match_keys(
        candidates, mentions_with_copy, "person"
    ).withColumnRenamed("person", "author_id")
    matches = stage(
        _matches(
            query_keys,
            bloom_prefilter(candidate_keys, query_keys, unknown_keys.count, "clue"),
        )
    )
    labels = _cluster_unmatched(
        unknown_keys.rows.join(matches.join_side, "member", "anti")
    )

    deduplicated_known = deduplicate_wide_rows(
        known.select(*_OUTPUT_COLUMNS), *ROW_ORDER
    )
    resolved_known = deduplicated_known.withColumns(
        {"person_id": col("author_id"), "basis": lit("given")}
    )
    return _assign_person_ids(unknown, matches, labels).unionByName(resolved_known)
