"""A text quality classifier trained without labels, using weak supervision from overlapping heuristics.

1. Every rule in `heuristics` votes on every text, and the corpus is aggregated to a count per vote pattern.
2. Expectation-maximisation estimates each heuristic's accuracy on good and bad texts from the agreement between
   heuristics (Dawid and Skene, 1979). This gives each pattern a posterior probability of being good.
3. The posteriors are soft labels for a logistic regression on hashed words, word shapes and measures. It is
   fitted on a bounded sample, and also scores texts on which the heuristics abstain or disagree.

Both passes over the corpus are scans, and only the sampled texts are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, xxhash64

from citelake.llm.blocks import (
    Block,
    hash_to_bucket,
    list_array,
    combine_hashes,
    per_text,
    struct_array,
)
from citelake.llm.heuristics import BAD, GOOD, HEURISTICS, Heuristic, ParsedBlock
from citelake.llm.training import (
    SPARSE_ROW,
    Adam,
    SampleLimits,
    SparseRows,
    sigmoid,
    sample_unlabelled,
)

_BUCKET_BITS = 18
_BUCKETS = 1 << _BUCKET_BITS

# With three possible votes per heuristic, this limit allows about 500,000 vote patterns, which fit on the driver.
_MAX_HEURISTICS = 12

# Prior pseudo-counts: each heuristic starts with this many correct votes and one incorrect vote per class.
_PRIOR_HITS = 4.0
_EM_STEPS, _EM_TOLERANCE = 500, 1e-9

_STEPS, _RATE, _DECAY = 100, 0.2, 2e-4


@dataclass(frozen=True)
class LabelModel:
    """The class prior of good texts, and each heuristic's accuracy when it votes `on_good` and `on_bad` texts."""

    good_share: float
    on_good: np.ndarray
    on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the text is good for each row of votes."""
        good_log_ratio = np.log(self.on_good / (1 - self.on_bad))
        bad_log_ratio = np.log((1 - self.on_good) / self.on_bad)
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_log_ratio
            + (votes == BAD) @ bad_log_ratio
        )

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit by expectation-maximisation over distinct vote patterns, weighted by their text `counts`."""

        def estimate_accuracy(
            weights: np.ndarray, correct_vote: int, incorrect_vote: int
        ) -> np.ndarray:
            hits = weights @ (votes == correct_vote) + _PRIOR_HITS
            misses = weights @ (votes == incorrect_vote) + 1
            return hits / (hits + misses)

        # A bad text typically fails one heuristic and passes the rest, so each BAD vote starts as strong evidence.
        posteriors = 0.5 ** (votes == BAD).sum(axis=1)
        for _ in range(_EM_STEPS):
            good = counts * posteriors
            bad = counts * (1 - posteriors)
            model = cls(
                (good.sum() + 1) / (counts.sum() + 2),
                estimate_accuracy(good, GOOD, BAD),
                estimate_accuracy(bad, BAD, GOOD),
            )
            posteriors, prev_posteriors = model.posterior(votes), posteriors
            if np.abs(posteriors - prev_posteriors).max(initial=0) < _EM_TOLERANCE:
                break
        return model


def _compute_measures(
    parsed: ParsedBlock, heuristics: Sequence[Heuristic]
) -> np.ndarray:
    return np.column_stack(
        [heuristic.measure(parsed) for heuristic in heuristics]
    ).astype(float)


def _compute_votes(measures: np.ndarray, heuristics: Sequence[Heuristic]) -> np.ndarray:
    return np.column_stack(
        [heuristic.vote(values) for heuristic, values in zip(heuristics, measures.T)]
    )


def _votes_to_list_array(votes: np.ndarray) -> pa.Array:
    return list_array(votes.ravel(), np.arange(len(votes) + 1) * votes.shape[1])


def _extract_features(parsed: ParsedBlock, measures: np.ndarray) -> SparseRows:
    """Build hashed features: square-root relative frequencies of words and word shapes, and log-binned measures."""
    words, (num_texts, num_heuristics) = parsed.words, measures.shape
    char_classes = np.bitwise_or.reduceat(parsed.kinds.units, words.starts)
    shapes = combine_hashes(
        char_classes, np.minimum(words.lengths - parsed.word_letters, 3)
    )
    magnitudes = np.nan_to_num(4 * np.log2(1 + 8 * np.abs(measures)), nan=-1).astype(
        np.int64
    )
    # Words and shapes hash to even buckets, and measures to odd buckets.
    word_buckets = (
        hash_to_bucket(np.append(parsed.word_hashes, shapes), _BUCKET_BITS) & ~1
    )
    measure_buckets = (
        hash_to_bucket(
            combine_hashes(np.arange(num_heuristics), magnitudes).ravel(), _BUCKET_BITS
        )
        | 1
    )
    row_indices = np.append(
        np.tile(words.owners, 2), np.repeat(np.arange(num_texts), num_heuristics)
    )
    counts = SparseRows.counting(
        row_indices, np.append(word_buckets, measure_buckets), num_texts, _BUCKET_BITS
    )
    return counts.with_values(
        np.sqrt(
            counts.values
            / np.where(
                counts.columns & 1,
                num_heuristics,
                np.repeat(words.per_text, counts.sizes),
            )
        )
    )


@dataclass(frozen=True)
class QualityModel:
    """The heuristics, their fitted label model, and the linear scorer trained on its posteriors."""

    heuristics: tuple[Heuristic, ...]
    labels: LabelModel
    weights: np.ndarray
    bias: float

    def _judge(self, block: Block) -> pa.Array:
        parsed = ParsedBlock.of(block)
        measures = _compute_measures(parsed, self.heuristics)
        votes = _compute_votes(measures, self.heuristics)
        scores = sigmoid(
            _extract_features(parsed, measures).times(self.weights).astype(float)
            + self.bias
        )
        scores[parsed.words.per_text == 0] = 0
        return struct_array(
            votes=_votes_to_list_array(votes),
            weak_label=self.labels.posterior(votes),
            score=scores,
        )

    def judge(self, text: Column | str) -> Column:
        """Return a struct column of heuristic `votes`, their posterior as `weak_label`, and the scorer's `score`."""
        return per_text(
            self._judge,
            "struct<votes: array<tinyint>, weak_label: double, score: double>",
            text,
        )


def _fit_label_model(docs: DataFrame, heuristics: Sequence[Heuristic]) -> LabelModel:
    def compute_block_votes(block: Block) -> pa.Array:
        return _votes_to_list_array(
            _compute_votes(
                _compute_measures(ParsedBlock.of(block), heuristics), heuristics
            )
        )

    # Deduplicate by text hash, or a large group of duplicates would be modelled as a class of its own.
    votes_df = docs.select(
        per_text(compute_block_votes, "array<tinyint>", "text").alias("votes"),
        xxhash64("text").alias("digest"),
    )
    pattern_counts = sorted(
        votes_df.distinct().groupBy("votes").agg(count("*").alias("texts")).collect()
    )
    votes = np.array([row.votes for row in pattern_counts]).reshape(-1, len(heuristics))
    return LabelModel.fit(votes, np.array([row.texts for row in pattern_counts]))


def _fit_scorer(features: SparseRows, targets: np.ndarray) -> tuple[np.ndarray, float]:
    weights = np.zeros(_BUCKETS, np.float32)
    bias = np.zeros(1)
    weight_optimizer = Adam(weights, _RATE)
    bias_optimizer = Adam(bias, _RATE)
    for _ in range(_STEPS):
        errors = (sigmoid(features.times(weights) + bias) - targets) / max(
            len(targets), 1
        )
        weight_optimizer.step(
            features.weighted_sum(errors, _BUCKETS) + _DECAY * weights
        )
        bias_optimizer.step(errors.sum())
    return weights, float(bias[0])


def fit_quality_model(
    docs: DataFrame,
    heuristics: Sequence[Heuristic] = HEURISTICS,
    sample_limits: SampleLimits = SampleLimits(texts=5000),
) -> QualityModel:
    """Fit a model on `text` alone. Heuristic accuracies use all rows; `sample_limits` caps the scorer's training set."""
    if not 0 < len(heuristics) <= _MAX_HEURISTICS:
        raise ValueError(f"give from 1 to {_MAX_HEURISTICS} heuristics")
    label_model = _fit_label_model(docs, heuristics)

    def build_examples(block: Block) -> pa.Array:
        parsed = ParsedBlock.of(block)
        measures = _compute_measures(parsed, heuristics)
        target = label_model.posterior(_compute_votes(measures, heuristics))
        return struct_array(
            features=_extract_features(parsed, measures).to_arrow(), target=target
        )

    example_col = per_text(
        build_examples, f"struct<features: {SPARSE_ROW}, target: double>", "text"
    )
    sample_df = sample_unlabelled(docs.select("text"), sample_limits)
    table = (
        sample_df.select("draw", example_col.alias("lesson"))
        .select("draw", "lesson.*")
        .toArrow()
        .sort_by("draw")
    )
    scorer = _fit_scorer(
        SparseRows.from_arrow(table["features"]), table["target"].to_numpy()
    )
    return QualityModel(tuple(heuristics), label_model, *scorer)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `votes`, `weak_label`, `score` and `keep` (`score >= threshold`) for every row.

    Null or blank texts score 0. Duplicate rows are all scored, other columns are ignored, and empty input
    gives an empty result.
    """
    scored_df = docs.select("doc_id", model.judge("text").alias("verdict")).select(
        "doc_id", "verdict.*"
    )
    return scored_df.withColumn("keep", col("score") >= threshold)
