"""Toxicity scoring with a bag-of-subwords classifier (Joulin, Grave, Bojanowski and Mikolov, 2017).

Each word and each of its character n-grams is hashed to a row of an embedding table. A text is represented by the
mean of these embeddings, which a linear softmax layer maps to probabilities. Both are trained jointly. An unseen
misspelling shares most n-grams with the original word, so it gets a similar vector.

The model is fitted on a bounded sample per label. Scoring reads full texts in a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log

from citelake.llm.blocks import (
    SPACE,
    Block,
    iter_blocks,
    hash_to_bucket,
    per_text,
    sanitize_utf8,
)
from citelake.llm.training import (
    SPARSE_ROW,
    Adam,
    SampleLimits,
    SparseRows,
    sample_per_label,
    softmax,
)
from citelake.scaling.joins import join_lookup
from citelake.sources.scratch import stage

CLEAN, TOXIC = 0, 1

_BUCKET_BITS = 21
_BUCKETS = 1 << _BUCKET_BITS
_SHORTEST_GRAM, _LONGEST_GRAM = 3, 6

# An abusive word contributes only a few of a text's thousands of subwords, so its embedding must scale to compensate.
_MAX_EMBEDDING_SCALE = 3000.0
_SMOOTHING_TEXTS = 10.0


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters. Only the `vocabulary` most discriminative buckets are embedded; the rest are zero."""

    dimensions: int = 8
    vocabulary: int = 8192
    steps: int = 100
    rate: float = 0.05
    decay: float = 1e-4
    sample: SampleLimits = SampleLimits(texts=4000)


def _hash_subwords(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of each word and n-gram. N-grams may include the spaces around a word."""
    normalized = block.folded_words(np.strings.isalnum)
    words = normalized.runs(normalized.units != SPACE)
    text_ids = [words.owners]
    buckets = [
        hash_to_bucket(normalized.hashes(words.starts, words.ends), _BUCKET_BITS)
    ]

    char_text_ids = np.repeat(
        np.arange(len(block), dtype=np.int32), np.diff(normalized.bounds)
    )
    within_word = np.ones(len(char_text_ids), bool)
    for length, (ngrams, first_chars) in enumerate(
        normalized.grams(_LONGEST_GRAM, _BUCKET_BITS), 1
    ):
        if length >= _SHORTEST_GRAM:
            text_ids.append(char_text_ids[within_word])
            buckets.append(ngrams[within_word])
        if length > 1:
            within_word &= first_chars != SPACE
    return np.concatenate(text_ids, dtype=np.int32), np.concatenate(
        buckets, dtype=np.int32
    )


def _build_subword_bags(block: Block, embedding_index: np.ndarray) -> SparseRows:
    """Return each text's relative subword frequencies. `embedding_index` maps buckets to embedding rows, or to -1."""
    counts = SparseRows.zeros(len(block))
    totals = np.zeros(len(block), np.int64)
    for text_ids, buckets in map(_hash_subwords, block.passages()):
        indices = embedding_index.take(buckets)
        counts += SparseRows.counting(
            text_ids[indices >= 0], indices[indices >= 0], len(block), _BUCKET_BITS
        )
        totals += np.bincount(text_ids, minlength=len(block))
    return counts.with_values(counts.values / np.repeat(totals, counts.sizes))


def _build_embedding_index(vocabulary: np.ndarray) -> np.ndarray:
    index = np.full(_BUCKETS, -1, np.min_scalar_type(-len(vocabulary) - 1))
    index[vocabulary] = np.arange(len(vocabulary))
    return index


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. Bucket `vocabulary[i]` maps to `embeddings[i]`; logits are `mean_embedding @ weights + bias`."""

    vocabulary: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, bags: SparseRows) -> np.ndarray:
        """Return class probabilities per bag. Averaging is linear, so the weights are applied to the table first."""
        logits = [
            bags.times(bucket_weights)
            for bucket_weights in self.weights.T @ self.embeddings.T
        ]
        return softmax(np.column_stack(logits) + self.bias)

    def score_block(self, block: Block) -> pa.Array:
        """Return the toxicity score of each text in a block."""
        return pa.array(
            self.probabilities(
                _build_subword_bags(block, _build_embedding_index(self.vocabulary))
            )[:, TOXIC],
            pa.float64(),
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic."""
        return per_text(self.score_block, "double", text)


def _select_discriminative_buckets(
    sample: DataFrame, top_k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `top_k` buckets ranked by a G-test on per-label document frequency, and their log ratios."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros((2, _BUCKETS), np.int32)
        for batch in batches:
            for label in (CLEAN, TOXIC):
                for block in iter_blocks(
                    batch["text"].filter(batch["label"].to_numpy() == label)
                ):
                    counts = SparseRows.zeros(len(block))
                    for passage in block.passages():
                        counts += SparseRows.counting(
                            *_hash_subwords(passage), len(block), _BUCKET_BITS
                        )
                    np.add.at(doc_freqs[label], counts.columns, np.int32(1))
        buckets = np.flatnonzero(doc_freqs.any(axis=0)).astype(np.int32)
        yield pa.record_batch(
            {
                "bucket": buckets,
                "clean": doc_freqs[CLEAN, buckets],
                "toxic": doc_freqs[TOXIC, buckets],
            }
        )

    partial_counts = sample.select("label", "text").mapInArrow(
        count_doc_frequencies, "bucket int, clean int, toxic int"
    )
    sums = {name: F.sum(name) for name in ("clean", "toxic")}
    bucket_counts = stage(
        partial_counts.groupBy("bucket").agg(
            *(total.alias(name) for name, total in sums.items())
        ),
        **sums,
    )
    totals = {name: (total or 0) + 1 for name, total in bucket_counts.metrics.items()}
    rates = {
        name: col(name) * sum(totals.values()) / total for name, total in totals.items()
    }
    bucket_total = col("clean") + col("toxic")
    g_score = sum(
        col(name) * coalesce(log(rate / bucket_total), lit(0))
        for name, rate in rates.items()
    )
    log_ratio = log(
        (rates["toxic"] + _SMOOTHING_TEXTS) / (rates["clean"] + _SMOOTHING_TEXTS)
    )
    top_rows = (
        bucket_counts.rows.orderBy(g_score.desc(), "bucket")
        .limit(top_k)
        .select("bucket", log_ratio.alias("ratio"))
        .collect()
    )
    return np.array([row.bucket for row in top_rows], np.int64), np.array(
        [row.ratio for row in top_rows], np.float32
    )


def _train(
    bags: SparseRows,
    labels: np.ndarray,
    vocabulary: np.ndarray,
    log_ratios: np.ndarray,
    settings: ToxicitySettings,
) -> ToxicityModel:
    """Minimise cross-entropy jointly over the embeddings, weights and bias.

    Each embedding is a trainable vector times a fixed scale that grows with its bucket's squared log ratio. Without
    this scaling, averaging would dilute the few abusive words in a long text.
    """
    scales = (
        _MAX_EMBEDDING_SCALE * log_ratios**2 / (log_ratios**2).max(initial=1e-9)
    )[:, None]
    vectors = np.zeros((len(vocabulary), settings.dimensions), np.float32)
    weights = (
        np.random.default_rng(0)
        .normal(0, settings.dimensions**-0.5, (settings.dimensions, 2))
        .astype(np.float32)
    )
    bias = np.zeros(2, np.float32)
    optimisers = [
        Adam(vectors, settings.rate),
        Adam(weights, settings.rate),
        Adam(bias, 2 * settings.rate),
    ]
    for _ in range(settings.steps):
        model = ToxicityModel(vocabulary, scales * vectors, weights, bias)
        errors = (model.probabilities(bags) - np.eye(2)[labels]) / max(len(labels), 1)
        bucket_grads = scales * np.column_stack(
            [bags.weighted_sum(error, len(vocabulary)) for error in errors.T]
        )
        gradients = (
            bucket_grads @ weights.T + settings.decay * vectors,
            vectors.T @ bucket_grads + settings.decay * weights,
            errors.sum(0),
        )
        for optimiser, gradient in zip(optimisers, gradients):
            optimiser.step(gradient)
    return ToxicityModel(vocabulary, scales * vectors, weights, bias)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Build the input for `fit_toxicity_model` from a separate label table with `doc_id` and `toxic` columns.

    Ids are sampled before the join with the texts, so the corpus is not shuffled regardless of the number of labels.
    """
    labelled_ids = labels.selectExpr(
        "int(toxic) AS label", "string(doc_id) AS text", "doc_id"
    )
    sample = sample_per_label(
        labelled_ids.filter(col("label").isin(CLEAN, TOXIC)), settings.sample
    )
    sampled_labels = sample.select("doc_id", col("label").alias("toxic"))
    return join_lookup(docs.select("doc_id", "text"), sampled_labels, ["doc_id"])


def fit_toxicity_model(
    labelled: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on rows where `text` is non-null and `toxic` is 0 or 1. With no such rows, every text scores 0.5.

    Both labels are sampled up to the same limit, so the minority class is overrepresented relative to a large corpus.
    """
    examples = labelled.select(
        col("toxic").cast("int").alias("label"), sanitize_utf8("text").alias("text")
    )
    sample = stage(
        sample_per_label(
            examples.filter(col("label").isin(CLEAN, TOXIC)), settings.sample
        )
    ).rows
    vocabulary, log_ratios = _select_discriminative_buckets(sample, settings.vocabulary)
    bag = per_text(
        lambda block: _build_subword_bags(
            block, _build_embedding_index(vocabulary)
        ).to_arrow(),
        SPARSE_ROW,
        "text",
    )
    table = (
        sample.select("label", "draw", bag.alias("bag"))
        .toArrow()
        .sort_by("label")
        .sort_by("draw")
    )
    return _train(
        SparseRows.from_arrow(table["bag"]),
        table["label"].to_numpy(),
        vocabulary,
        log_ratios,
        settings,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Score each row's full `text` and return `doc_id`, `score` and `predicted` (1 if `score >= threshold`).

    Null texts and texts with no words map to the zero vector, so their score depends only on the bias. Duplicate
    rows are all scored, other columns are ignored, and empty input produces empty output.
    """
    scored = docs.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
