"""Nearest-centroid language identification, with rejection of texts that are far from every known language.

Each text is represented as an L2-normalised TF-IDF vector of hashed letter n-grams. Spherical k-means fits several
centroids per language, so its scripts, dialects and genres are not averaged together. A text is assigned the language
of the centroid with the highest cosine similarity.

Short texts have low similarity to every centroid regardless of language. Rejection thresholds are therefore
calibrated per language and length band, from the similarity scores of that language's training texts.

Document frequencies and rejection thresholds are computed over all labelled rows. Only the clustering is fitted on
a bounded sample, with each language handled by a single task. Classification is a single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile, xxhash64

from citelake.llm.blocks import (
    Block,
    iter_blocks,
    per_text,
    struct_array,
    sanitize_utf8,
)
from citelake.llm.training import SPARSE_ROW, SampleLimits, SparseRows, sample_per_label

UNDETERMINED = "und"

_BUCKET_BITS = 15
_NUM_BUCKETS = 1 << _BUCKET_BITS
_MAX_NGRAM_LENGTH = 3
_KMEANS_ITERATIONS = 10

# Lower bound on document frequency, as a fraction of all texts. Without it, the IDF of the rarest n-grams would grow
# with the corpus until one serial number or misspelling outweighed all the words of a short text.
_MIN_DOCUMENT_FREQUENCY = 0.02

# A text's length band is the bit length of its distinct n-gram count. A band's baseline cosine is this quantile of
# its scores. A low quantile is not inflated by a large group of duplicates that has its own centroid.
_NUM_BANDS = _BUCKET_BITS + 2
_OUTLIER_QUANTILE = 0.1

# Minimum count and fraction of a language's distinct texts that a band needs to set a threshold. Otherwise a single
# blob or mislabelled page in a long band would lower the thresholds of all shorter bands.
_MIN_BAND_TEXTS = 20
_MIN_BAND_SHARE = 0.02

_PREDICTION_SCHEMA = "struct<lang: string, score: double, band: int, rejected: boolean>"


@dataclass(frozen=True)
class LanguageSettings:
    """Model settings. A text is rejected if it scores below `tolerance` times the baseline cosine, minus a noise margin.

    `sample` limits the clustering input per language. Each centroid takes 128 KiB, and `max_languages` bounds the
    size of the model sent to the tasks.
    """

    centroids: int = 4
    tolerance: float = 0.6
    sample: SampleLimits = SampleLimits(texts=2000)
    max_languages: int = 256


def _count_ngrams(block: Block) -> SparseRows:
    """Count each text's hashed n-grams over its lowercased letters, with one space around every word."""
    counts = SparseRows.zeros(len(block))
    overlap = block.stretch(0, 0)
    for passage in block.passages():
        # Prepend the tail of the previous passage to capture n-grams that span the boundary.
        normalized, start = overlap.followed_by(
            passage.folded_words(np.strings.isalpha)
        ), len(overlap.units)
        text_indices = np.repeat(
            np.arange(len(block), dtype=np.uint32), np.diff(normalized.bounds)
        )[start:]
        buckets = np.array(
            [
                buckets[start:]
                for buckets, _ in normalized.grams(_MAX_NGRAM_LENGTH, _BUCKET_BITS)
            ]
        )
        counts += SparseRows.counting(text_indices, buckets, len(block), _BUCKET_BITS)
        overlap = normalized.stretch(
            max(len(normalized.units) - _MAX_NGRAM_LENGTH, 0), len(normalized.units)
        )
    return counts


def _tfidf_vectors(block: Block, idf: np.ndarray) -> SparseRows:
    counts = _count_ngrams(block)
    return counts.with_values(
        (1 + np.log(counts.values)) * idf.take(counts.columns)
    ).unit_length()


def spherical_k_means(vectors: SparseRows, num_clusters: int) -> np.ndarray:
    """Cluster unit vectors with k-means++ seeding and return up to `num_clusters` unit centroids as columns."""

    def compute_centroid(members: np.ndarray) -> np.ndarray:
        total = vectors.weighted_sum(members, _NUM_BUCKETS)
        return total / np.linalg.norm(total)

    rng = np.random.default_rng(0)
    row_indices = np.arange(len(vectors))
    seeds, distances = [], np.ones(len(vectors))
    while len(seeds) < num_clusters and distances.max() > 1e-4:
        seeds.append(
            compute_centroid(
                row_indices == rng.choice(row_indices, p=distances / distances.sum())
            )
        )
        distances = np.clip(1 - vectors.times(seeds[-1]), 0, distances)
    centroids = np.column_stack(seeds)
    for _ in range(_KMEANS_ITERATIONS):
        assignments = vectors.times(centroids).argmax(axis=1)
        centroids = np.column_stack(
            [
                compute_centroid(assignments == cluster)
                for cluster in np.unique(assignments)
            ]
        )
    return centroids


@dataclass(frozen=True)
class LanguageModel:
    """A fitted nearest-centroid language classifier.

    Column `i` of `centroids` belongs to `languages[owners[i]]`. `floors` holds the cosine rejection threshold for
    each language and length band.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    centroids: np.ndarray
    owners: np.ndarray
    floors: np.ndarray

    def classify_block(self, block: Block) -> pa.Array:
        """Return the prediction struct (see `classify`) for each text in a block."""
        vectors = _tfidf_vectors(block, self.idf)
        bands = np.frexp(vectors.sizes)[1]
        has_letters = vectors.sizes > 0
        labels = np.full(len(block), UNDETERMINED, object)
        scores = np.zeros(len(block))
        rejected = ~has_letters
        if self.languages:
            cosines = vectors.times(self.centroids)
            nearest = self.owners[cosines.argmax(axis=1)]
            scores = cosines.max(axis=1).clip(0, 1).astype(float)
            labels[has_letters] = np.array(self.languages, object)[nearest[has_letters]]
            noise_margin = 1 / np.sqrt(np.maximum(vectors.sizes, 1))
            rejected |= scores + noise_margin < self.floors[nearest, bands]
        return struct_array(
            lang=pa.array(labels, pa.string()),
            score=scores,
            band=bands,
            rejected=rejected,
        )

    def classify(self, text: Column | str) -> Column:
        """Return a struct of the nearest `lang`, cosine similarity `score`, length `band` and `rejected` flag."""
        return per_text(self.classify_block, _PREDICTION_SCHEMA, text)


def _inverse_document_frequencies(labelled_df: DataFrame) -> np.ndarray:
    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra bucket holds the total document count.
        doc_counts = np.zeros(_NUM_BUCKETS + 1, np.int64)
        for batch in batches:
            for block in iter_blocks(batch.column(0)):
                doc_counts += np.append(
                    np.bincount(_count_ngrams(block).columns, minlength=_NUM_BUCKETS),
                    len(block),
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(doc_counts), "texts": doc_counts[doc_counts > 0]}
        )

    partial_counts_df = labelled_df.select(sanitize_utf8("text")).mapInArrow(
        count_documents, "bucket long, texts long"
    )
    totals = (
        partial_counts_df.groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_counts = np.zeros(_NUM_BUCKETS + 1)
    doc_counts[totals["bucket"].to_numpy()] = totals["texts"].to_numpy()
    doc_frequencies = (1 + doc_counts[:-1]) / (1 + doc_counts[-1])
    return (1 - np.log(doc_frequencies.clip(min=_MIN_DOCUMENT_FREQUENCY))).astype(
        np.float32
    )


def _fit_centroids(
    labelled_df: DataFrame, idf: np.ndarray, settings: LanguageSettings
) -> LanguageModel:
    num_clusters = settings.centroids

    def cluster_language(sample: pa.Table) -> pa.Table:
        centroids = spherical_k_means(
            SparseRows.from_arrow(sample.sort_by("draw")["vector"]), num_clusters
        )
        return pa.table(
            {"label": sample["label"][:1], "centroids": [centroids.T.tobytes()]}
        )

    vector = per_text(
        lambda block: _tfidf_vectors(block, idf).to_arrow(), SPARSE_ROW, "text"
    )
    sample_df = sample_per_label(labelled_df, settings.sample).select(
        "label", "draw", vector.alias("vector")
    )
    centroids_df = sample_df.groupBy("label").applyInArrow(
        cluster_language, "label string, centroids binary"
    )
    rows = centroids_df.orderBy("label").limit(settings.max_languages + 1).collect()
    if len(rows) > settings.max_languages:
        raise ValueError(
            f"the labels name more than {settings.max_languages} languages; raise max_languages"
        )
    centroids = (
        np.frombuffer(b"".join(row.centroids for row in rows), np.float32)
        .reshape(-1, _NUM_BUCKETS)
        .T.copy()
    )
    language_indices = np.repeat(
        np.arange(len(rows)), [len(row.centroids) // idf.nbytes for row in rows]
    )
    return LanguageModel(
        tuple(row.label for row in rows),
        idf,
        centroids,
        language_indices,
        np.zeros((len(rows), _NUM_BANDS)),
    )


def _fill_sparse_bands(
    bands: np.ndarray, text_counts: np.ndarray, cosines: np.ndarray
) -> np.ndarray:
    """Estimate one language's baseline cosine for every band from the `text_counts` and `cosines` of observed `bands`.

    Sparse bands beyond the longest well-populated band reuse its cosine. The rest are interpolated between their
    well-populated neighbours, or towards 0 at zero length, so short texts are not held to long-text thresholds.
    If no band has enough texts, all texts are pooled at their median band and median cosine.
    """
    has_enough_texts = text_counts >= max(
        _MIN_BAND_TEXTS, _MIN_BAND_SHARE * text_counts.sum()
    )
    if has_enough_texts.any():
        bands = bands[has_enough_texts]
        cosines = np.minimum.accumulate(cosines[has_enough_texts][::-1])[::-1]
    else:
        bands = np.median(bands.repeat(text_counts))
        cosines = np.median(cosines.repeat(text_counts))
    return np.interp(np.arange(_NUM_BANDS), np.append(0, bands), np.append(0, cosines))


def _compute_baseline_cosines(
    labelled_df: DataFrame, model: LanguageModel
) -> np.ndarray:
    """Compute a low-quantile cosine over distinct texts per language and band, non-decreasing with text length."""
    predictions_df = labelled_df.select(
        "label",
        xxhash64("text").alias("digest"),
        model.classify("text").alias("verdict"),
    )
    # Round the scores to limit the number of distinct values that the exact percentile stores.
    scores_df = predictions_df.select(
        "label", "digest", "verdict.band", F.round("verdict.score", 2).alias("score")
    ).distinct()
    baseline = percentile("score", _OUTLIER_QUANTILE)
    band_stats = sorted(
        scores_df.groupBy("label", "band").agg(count("*"), baseline).collect()
    )
    cosines = np.zeros_like(model.floors)
    for index, language in enumerate(model.languages):
        language_stats = (row[1:] for row in band_stats if row.label == language)
        cosines[index] = _fill_sparse_bands(*map(np.array, zip(*language_stats)))
    return cosines


def fit_languages(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit on rows with a non-null `lang` and a letter in `text`. If there are none, the model has no languages."""
    valid_df = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    labelled_df = valid_df.select(col("lang").cast("string").alias("label"), "text")
    model = _fit_centroids(
        labelled_df, _inverse_document_frequencies(labelled_df), settings
    )
    return replace(
        model, floors=settings.tolerance * _compute_baseline_cosines(labelled_df, model)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify each row's full `text`, including duplicates, and return `doc_id`, `lang_pred`, `score` and `rejected`.

    Rejected texts still report their nearest language, with ties broken by language name. Texts that are null or have
    no letters are labelled `und`, score 0 and are rejected. A model with no languages also labels all other texts
    `und`, but does not reject them. Other columns are ignored, and empty input produces empty output.
    """
    predictions_df = docs.select("doc_id", model.classify("text").alias("verdict"))
    return predictions_df.select(
        "doc_id",
        col("verdict.lang").alias("lang_pred"),
        "verdict.score",
        "verdict.rejected",
    )


def drop_unknown_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out the rows that `identify_languages` rejects, leaving the remaining rows and all columns unchanged."""
    return docs.filter(~model.classify("text")["rejected"])
