"""Discover title themes that span the existing topics, using latent Dirichlet allocation (Blei, Ng and Jordan, 2003).

A model trained on the full vocabulary would rediscover the topics, so words dominated by a single topic are dropped,
along with stop words and very frequent words. Feature hashing leaves the vocabulary size unbounded, and every
training iteration reads all titles.
"""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    explode,
    explode_outer,
    lit,
    size,
    sort_array,
    split,
    struct,
    when,
)

from citelake.functions.documents import work_columns
from citelake.functions.text import title_words
from citelake.scaling.grouping import one_copy_per_key, filter_not_null
from citelake.scaling.joins import join_lookup
from citelake.scaling.ranking import top_per_key
from citelake.session import get_fixed_partition_count
from citelake.sources.scratch import StagedFrame, stage

DEFAULT_NUM_THEMES = 12
WORDS_PER_THEME = 6

# Theme id for titles with no informative words.
UNASSIGNED = 0

# Thresholds for an informative word: the minimum title count, the maximum share of all titles, and the maximum
# share of its occurrences in a single topic.
MIN_TITLES = 3
MAX_TITLE_SHARE = 0.05
MAX_TOPIC_SHARE = 0.5

_HASH_BUCKETS = 1 << 16
_MAX_ITERATIONS = 12


def _select_informative_words(titles: StagedFrame, max_title_share: float) -> DataFrame:
    word_counts = (
        titles.rows.select("topic", explode("words").alias("word"))
        .groupBy("word", "topic")
        .count()
    )
    max_topic_count = F.max(when(col("topic").isNotNull(), col("count")).otherwise(0))
    word_stats = word_counts.groupBy("word").agg(
        F.sum("count").alias("titles"), max_topic_count.alias("in_one_topic")
    )
    stop_words = split(
        lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    return word_stats.filter(
        col("titles").between(MIN_TITLES, max_title_share * titles.count)
        & (col("in_one_topic") <= MAX_TOPIC_SHARE * col("titles"))
        & ~array_contains(stop_words, col("word"))
    ).select("word", col("word").alias("telling"))


def _filter_title_words(titles: StagedFrame, vocabulary: DataFrame) -> StagedFrame:
    """Restrict each title's `words` to `vocabulary`, keeping titles that are left with none."""
    exploded = titles.rows.withColumn("word", explode_outer("words")).drop("words")
    by_work = join_lookup(exploded, vocabulary, ["word"], "left").groupBy(
        "work_id", "topic", "publication_year"
    )
    filtered = by_work.agg(sort_array(collect_list("telling")).alias("words"))
    repartitioned = filtered.repartition(
        get_fixed_partition_count(titles.rows.sparkSession), "work_id"
    ).sortWithinPartitions("work_id")
    return stage(repartitioned, with_words=count_if(size("words") > 0))


def _assign_themes(titles: StagedFrame, themes: int) -> DataFrame:
    """Assign each title its dominant `theme`, numbered from 1."""
    if not titles.metrics["with_words"]:
        return titles.rows.withColumn("theme", lit(UNASSIGNED))
    features = HashingTF(
        numFeatures=_HASH_BUCKETS, inputCol="words", outputCol="features"
    ).transform(titles.rows)
    # With all titles in each step and a step size close to 1, the online optimiser becomes batch variational Bayes.
    batch_params = {
        "subsamplingRate": 1.0,
        "learningOffset": 1e-3,
        "learningDecay": 1e-3,
    }
    model = LDA(
        k=themes,
        seed=0,
        maxIter=_MAX_ITERATIONS,
        optimizeDocConcentration=False,
        **batch_params,
    ).fit(features)
    distributions = model.transform(features).withColumn(
        "mix", vector_to_array(col("topicDistribution"))
    )
    dominant_theme = when(
        size("words") > 0, array_position("mix", array_max("mix"))
    ).otherwise(UNASSIGNED)
    return stage(
        distributions.select(
            *titles.rows.columns, dominant_theme.cast("int").alias("theme")
        )
    ).rows


def _build_theme_labels(assignments: DataFrame) -> DataFrame:
    """Return the most frequent `words` in each theme's titles."""
    word_counts = (
        assignments.select("theme", explode("words").alias("word"))
        .groupBy("theme", "word")
        .count()
    )
    top_words = top_per_key(
        word_counts, ["theme"], [desc("count"), "word"], WORDS_PER_THEME
    )
    return top_words.groupBy("theme").agg(
        sort_array(collect_list(struct("place", "word")))["word"].alias("words")
    )


def compute_themes_by_year(
    corpus: DataFrame,
    themes: int = DEFAULT_NUM_THEMES,
    max_title_share: float = MAX_TITLE_SHARE,
) -> DataFrame:
    """Count `works` by dominant theme and publication year, and compute their `share` of that year's titled
    works. `words` labels the theme, and `topics` is the number of distinct topics it spans.

    Titles with no informative words go to theme 0, which has no words, so each year's shares sum to 1.
    """
    titled_works = filter_not_null(corpus, "title").select(
        work_columns("work_id", "title", "topic", "publication_year")
    )
    titles = stage(
        one_copy_per_key(titled_works, "work_id")
        .withColumn("words", title_words(col("title")))
        .drop("title")
    )
    assignments = _assign_themes(
        _filter_title_words(titles, _select_informative_words(titles, max_title_share)),
        themes,
    )

    counts = stage(
        assignments.groupBy("theme", "topic", "publication_year").count()
    ).rows
    topic_counts = counts.groupBy("theme").agg(count_distinct("topic").alias("topics"))
    words = coalesce("words", array()).alias("words")
    theme_summaries = topic_counts.join(
        _build_theme_labels(assignments), "theme", "left"
    ).select("theme", words, "topics")
    yearly_counts = counts.groupBy("theme", "publication_year").agg(
        F.sum("count").alias("works")
    )
    share = col("works") / F.sum("works").over(Window.partitionBy("publication_year"))
    return theme_summaries.join(yearly_counts.withColumn("share", share), "theme")
