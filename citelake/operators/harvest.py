"""Resolve concepts by name and select their most cited recent works from the corpus."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    flatten,
    greatest,
    lit,
    lower,
    sequence,
    struct,
    substring,
    transform,
)

from citelake.functions.documents import raw_document, work_columns
from citelake.functions.numbers import zero_if_null
from citelake.scaling.grouping import one_copy_per_key, filter_not_null
from citelake.scaling.joins import join_lookup
from citelake.scaling.ranking import top_per_key
from citelake.sources.revisits import source_file_id, prune_to_files
from citelake.sources.scratch import SizedFrame, stage

# Daily harvest settings: the concepts to search for and the maximum number of works per concept.
SCHEDULED_SEARCHES = (
    "Artificial intelligence",
    "Economics",
    "Sociology",
    "History",
    "Physics",
    "Biology",
    "Geopolitics",
    "Statistics",
    "Mathematics",
)
SCHEDULED_LIMIT = 200

# Defaults for all harvests: the work limit for requests that set none, and the earliest publication date.
DEFAULT_LIMIT = 500
PUBLISHED_SINCE = date(2023, 1, 1)

_MAX_NGRAM_LENGTH = 3


def _char_ngrams(name: Column) -> Column:
    """Return the distinct character n-grams of `name`, for n from 1 to 3."""
    starts = sequence(lit(1), greatest(F.length(name), lit(1)))
    lengths = range(1, _MAX_NGRAM_LENGTH + 1)
    ngrams = transform(
        starts,
        lambda start: array(*(substring(name, start, length) for length in lengths)),
    )
    return array_distinct(flatten(ngrams))


def resolve_concepts(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each request with its number of `matches` and the best match's `concept_id` and `display_name`.

    A catalog name matches if it contains the search text, ignoring case. Matches are ranked by shortest name,
    which favors an exact match, then by lowest id. Null and empty search texts match nothing. Candidates come
    from an equi-join on an n-gram blocking key and are then filtered on the full search text.
    """
    names = catalog.select(
        col("id").alias("concept_id"),
        "display_name",
        lower("display_name").alias("name"),
    )
    searches = requests.select(
        "request_id", lower("concept_name").alias("text")
    ).filter(col("text") != "")
    matches = (
        searches.withColumn("fragment", substring("text", 1, _MAX_NGRAM_LENGTH))
        .join(
            names.withColumn("fragment", explode(_char_ngrams(col("name")))), "fragment"
        )
        .filter(col("name").contains(col("text")))
    )
    best_matches = matches.groupBy("request_id").agg(
        count("*").alias("matches"),
        F.min(struct(F.length("display_name"), "concept_id", "display_name")).alias(
            "best"
        ),
    )
    return requests.join(best_matches, "request_id", "left").select(
        *requests.columns,
        zero_if_null("matches").alias("matches"),
        "best.concept_id",
        "best.display_name",
    )


def is_recent(since: date = PUBLISHED_SINCE) -> Column:
    """Return a predicate for works published on or after `since`. Works without a date do not match."""
    return col("publication_date") >= lit(since)


def explode_concept_tags(corpus: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode each corpus row into one row per distinct concept tag, with `concept_id`, `work_id` and `columns`."""
    works = corpus.select(
        *work_columns("work_id"),
        *columns,
        array_distinct("concepts.id").alias("concept_id"),
    )
    return works.withColumn("concept_id", explode("concept_id"))


def summarize_resolution(
    requests: DataFrame,
    catalog: DataFrame,
    corpus: DataFrame,
    since: date = PUBLISHED_SINCE,
) -> DataFrame:
    """Dry-run the requests, returning each one's resolved concept with its total and recent work counts."""
    resolved = stage(
        resolve_concepts(requests, catalog).select(
            "request_id", "matches", "concept_id", "display_name"
        )
    )
    tags = join_lookup(
        explode_concept_tags(corpus, is_recent(since).alias("recent")),
        resolved,
        ["concept_id"],
        "semi",
    )
    work_counts = (
        tags.distinct()
        .groupBy("concept_id")
        .agg(count("*").alias("tagged_works"), count_if("recent").alias("recent_works"))
    )
    count_columns = (
        zero_if_null(name).alias(name) for name in ("tagged_works", "recent_works")
    )
    return resolved.rows.join(work_counts, "concept_id", "left").select(
        *resolved.rows.columns, *count_columns
    )


def recent_works_by_concept(
    corpus: DataFrame, catalog: DataFrame, since: date = PUBLISHED_SINCE
) -> DataFrame:
    """Return one row per catalog concept and recent work tagged with it."""
    recent = corpus.filter(is_recent(since)).select(
        "id", "publication_date", "cited_by_count", "concepts"
    )
    tags = explode_concept_tags(
        one_copy_per_key(recent, "id"),
        "publication_date",
        *work_columns("cited_by_count"),
    )
    concept_works = join_lookup(
        tags, catalog.withColumnRenamed("id", "concept_id"), ["concept_id"]
    )
    return concept_works.select(
        "concept_id", "work_id", "display_name", "publication_date", "cited_by_count"
    )


def select_most_cited_documents(
    corpus: DataFrame,
    resolved: SizedFrame,
    max_limit: int,
    since: date = PUBLISHED_SINCE,
) -> DataFrame:
    """Return the `max_works` most cited recent works for each resolved request, as JSON in `document`.

    `work_pos` is the zero-based rank, with ties broken by lowest id. `max_limit` is the highest limit of any
    request. Each concept is ranked once, on ids and counts only, regardless of how many requests reference it.
    Full documents are then read only from files containing a selected work, and only those works are shuffled.
    A resolved request with no works yields one row with a null `work_pos`.
    """
    recent = corpus.filter(is_recent(since))
    tags = explode_concept_tags(
        recent, *work_columns("cited_by_count"), source_file_id(recent).alias("file")
    )
    requested_tags = join_lookup(tags, resolved, ["concept_id"], "semi")
    candidates = requested_tags.groupBy("concept_id", "work_id", "cited_by_count").agg(
        F.min("file").alias("file")
    )
    ranked = top_per_key(
        candidates, ["concept_id"], [desc("cited_by_count"), "work_id"], max_limit
    )
    positions = ranked.selectExpr(
        "concept_id", "work_id AS id", "place - 1 AS work_pos", "file"
    )
    within_limit = join_lookup(positions, resolved, ["concept_id"]).filter(
        col("work_pos") < col("max_works")
    )
    top_works = stage(within_limit, files=collect_set("file"))

    matched_works = join_lookup(
        prune_to_files(recent, top_works.metrics["files"]), top_works, ["id"], "semi"
    )
    documents = one_copy_per_key(
        matched_works.select("id", raw_document(corpus).alias("document")), "id"
    )
    requests_without_works = filter_not_null(resolved.rows, "concept_id").join(
        top_works.join_side, "request_id", "anti"
    )
    return documents.join(top_works.join_side, "id").unionByName(
        requests_without_works, allowMissingColumns=True
    )
