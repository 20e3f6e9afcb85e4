"""PII detection and redaction using patterns and a skip-chain conditional random field (CRF).

Patterns match PII with a recognisable format, and their spans are always retained. The CRF adds names and secrets
introduced by a cue word, and propagates labels to other mentions in the same text: `Dr. Quill` in the first line
causes a bare `QUILL` in the last to be tagged as a name. See `pii_graph` for the graph and `crf` for message passing.

Tagging is a single pass over whole texts, needs no shuffle and runs in time linear in text length.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, length

from citelake.functions.columns import unique_column_name
from citelake.llm.blocks import Block, combine_hashes, per_text, sanitize_utf8
from citelake.llm.crf import Crf
from citelake.llm.pii_examples import generate_synthetic_examples
from citelake.llm.pii_graph import (
    NUM_FEATURES,
    LABELS,
    Tokens,
    Vocabulary,
    build_skip_chain_graph,
)
from citelake.llm.pii_patterns import Mention, find_pattern_mentions
from citelake.llm.training import SampleLimits, sample_unlabelled

# Features seen in fewer training texts than this get no weight, since the model could only memorise them.
_MIN_TEXTS = 4

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)
_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)


def _redact_mentions(text: str, mentions: Iterable[Mention]) -> str:
    parts, cursor = [], 0
    for start, end, kind in sorted(mentions, key=lambda mention: mention.order):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _vocabulary(
    tokens: Tokens, pattern_labels: np.ndarray, labels: np.ndarray
) -> Vocabulary:
    """Build a vocabulary of common non-PII words and of annotated PII words that the graph would otherwise omit."""
    is_non_pii = tokens.plain & (labels == 0)
    _, first_indices = np.unique(
        combine_hashes(tokens.spans.owners, tokens.keys)[is_non_pii], return_index=True
    )
    keys, text_counts = np.unique(
        tokens.keys[is_non_pii][first_indices], return_counts=True
    )
    vocabulary = Vocabulary(keys[text_counts >= _MIN_TEXTS])
    missing_from_graph = labels > 0
    missing_from_graph[
        build_skip_chain_graph(tokens, pattern_labels, vocabulary)[1]
    ] = False
    return replace(vocabulary, personal=np.unique(tokens.keys[missing_from_graph]))


@dataclass(frozen=True)
class Tagger:
    """A PII tagger that combines pattern matching with a trained CRF."""

    field: Crf
    vocabulary: Vocabulary = Vocabulary()

    @classmethod
    def fit(cls, examples: Sequence[tuple[str, Sequence[Mention]]]) -> Tagger:
        """Train on texts in which all PII is annotated."""
        texts = [text for text, _ in examples]
        tokens = Tokens.of(Block.of(pa.array(texts, pa.string())))
        pattern_labels = tokens.labelled(
            [find_pattern_mentions(text) for text in texts]
        )
        labels = tokens.labelled([mentions for _, mentions in examples])
        vocabulary = _vocabulary(tokens, pattern_labels, labels)
        graph, nodes = build_skip_chain_graph(tokens, pattern_labels, vocabulary)
        text_feature_keys = np.unique(
            tokens.spans.owners[nodes] * NUM_FEATURES + graph.features
        )
        is_frequent = (
            np.bincount(text_feature_keys % NUM_FEATURES, minlength=NUM_FEATURES)
            >= _MIN_TEXTS
        )
        return cls(Crf.fit(graph, labels[nodes], len(LABELS), is_frequent), vocabulary)

    def tag(self, block: Block) -> list[tuple[str, list[Mention], list[Mention]]]:
        """Return each text with its pattern-matched mentions and the additional mentions predicted by the CRF."""
        texts, tokens = block.texts(), Tokens.of(block)
        pattern_mentions = [find_pattern_mentions(text) for text in texts]
        pattern_labels = tokens.labelled(pattern_mentions)
        graph, nodes = build_skip_chain_graph(tokens, pattern_labels, self.vocabulary)
        labels = np.where(
            pattern_labels[nodes] == 0, self.field.beliefs(graph).argmax(axis=0), 0
        )

        prev_nodes, next_nodes = graph.edges[0]
        continues_span = np.zeros(len(nodes) + 1, bool)
        continues_span[next_nodes] = labels[prev_nodes] == labels[next_nodes]
        first_indices = np.flatnonzero((labels > 0) & ~continues_span[:-1])
        last_indices = np.flatnonzero((labels > 0) & ~continues_span[1:])
        starts = tokens.spans.starts[nodes[first_indices]]
        ends = tokens.spans.ends[nodes[last_indices]]
        text_indices = np.searchsorted(tokens.origins, starts, "right") - 1
        text_offsets = tokens.origins[text_indices]
        crf_mentions = [[] for _ in texts]
        for text_index, start, end, label in np.column_stack(
            [
                text_indices,
                starts - text_offsets,
                ends - text_offsets,
                labels[first_indices],
            ]
        ):
            crf_mentions[text_index].append(
                Mention(int(start), int(end), LABELS[label])
            )
        return list(zip(texts, pattern_mentions, crf_mentions))

    def spans(self, text: Column | str) -> Column:
        """Return a text's PII spans (`kind`, `start`, `end`, `by_pattern`), sorted by start and then by kind."""

        def build_spans(
            pattern_mentions: list[Mention], crf_mentions: list[Mention]
        ) -> list[tuple]:
            sorted_mentions = sorted(
                (mention.order, mention, source is pattern_mentions)
                for source in (pattern_mentions, crf_mentions)
                for mention in source
            )
            return [
                (kind, start, end, by_pattern)
                for _, (start, end, kind), by_pattern in sorted_mentions
            ]

        def find_spans(block: Block) -> pa.Array:
            return pa.array(
                [
                    build_spans(pattern_mentions, crf_mentions)
                    for _, pattern_mentions, crf_mentions in self.tag(block)
                ],
                pa.list_(_SPAN_TYPE),
            )

        return per_text(find_spans, _SPANS_SCHEMA, text)

    def redacted(self, text: Column | str) -> Column:
        """Replace each PII span with `[KIND]`, merging overlapping spans. Return null if the text has no PII."""

        def redact(block: Block) -> pa.Array:
            tagged = (
                (text, pattern_mentions + crf_mentions)
                for text, pattern_mentions, crf_mentions in self.tag(block)
            )
            return pa.array(
                [
                    _redact_mentions(text, mentions) if mentions else None
                    for text, mentions in tagged
                ],
                pa.string(),
            )

        return per_text(redact, "string", text)


def _collect_sample(
    df: DataFrame, sample_limits: SampleLimits, *columns: str
) -> pa.Table:
    texts_df = df.select(sanitize_utf8("text").alias("text"), *columns)
    return sample_unlabelled(texts_df, sample_limits).toArrow().sort_by("draw")


def fit_tagger(
    annotated_df: DataFrame, sample_limits: SampleLimits = SampleLimits(2000, 4 << 20)
) -> Tagger:
    """Train on a bounded sample of `text` and `spans` (`kind`, `start`, `end`). Null spans are treated as empty."""
    rows = _collect_sample(annotated_df, sample_limits, "spans").to_pylist()
    spans = [
        [
            Mention(span["start"], span["end"], span["kind"])
            for span in row["spans"] or ()
        ]
        for row in rows
    ]
    return Tagger.fit([(row["text"], mentions) for row, mentions in zip(rows, spans)])


def bootstrap_tagger(
    docs: DataFrame, sample_limits: SampleLimits = SampleLimits(800, 4 << 20)
) -> Tagger:
    """Train without annotations by injecting synthetic PII into `sample_limits.texts` passages from a bounded sample."""
    return Tagger.fit(
        list(
            generate_synthetic_examples(
                _collect_sample(docs, sample_limits)["text"].to_pylist(),
                sample_limits.texts,
            )
        )
    )


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return `doc_id` and `spans` (see `Tagger.spans`) for every row.

    Offsets are end-exclusive and count code points in the full text. Null or empty text has no spans. Duplicate rows
    are preserved, other columns are ignored, and empty input produces empty output.
    """
    return docs.select("doc_id", tagger.spans("text").alias("spans"))


def redact_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Redact PII in `text` and update `n_chars` if present, preserving all rows and columns.

    Rows without PII are unchanged, so null text stays null.
    """
    redacted_col = unique_column_name("_redacted", docs)
    updates = {"text": coalesce(redacted_col, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = coalesce(
            length(redacted_col).cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    return (
        docs.withColumn(redacted_col, tagger.redacted("text"))
        .withColumns(updates)
        .drop(redacted_col)
    )
