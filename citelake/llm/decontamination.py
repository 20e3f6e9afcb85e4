"""Detect benchmark contamination in a corpus using an Aho-Corasick automaton.

Questions, answers and documents are normalised the same way: A to Z are lowercased, and text is split into words on
non-alphanumeric ASCII characters. A *window* is an n-gram of `window_words` words from a benchmark text, or the whole
text if it is shorter. The automaton holds every window and scans each document once, so the cost scales with corpus
size rather than window count, and the corpus is not shuffled. Matches are mapped back to original code point offsets.

The benchmark's size is checked before it is collected. If it is too large for one automaton, it is sharded across
several that each scan the corpus, and their matches are merged to give the same result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    transform,
    translate,
    unhex,
    xxhash64,
)

from citelake.functions.columns import let, unique_column_name
from citelake.llm.blocks import (
    SPACE,
    Block,
    lengths_to_offsets,
    list_array,
    per_text,
    concat_ranges,
    struct_array,
)
from citelake.llm.columns import make_struct
from citelake.scaling.joins import join_lookup
from citelake.sources.scratch import StagedFrame, stage

# ASCII word separators, applied after A to Z have been lowercased.
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()
_ASCII_UPPERCASE = "".join(map(chr, range(ord("A"), ord("Z") + 1)))

_SPANS_SCHEMA = (
    "array<struct<first_word: long, end_word: long, start: long, end: long>>"
)
_FINDINGS_SCHEMA = (
    f"struct<n_words: long, items: array<string>, spans: {_SPANS_SCHEMA}>"
)


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if matching windows cover at least `1 / one_word_in` of its words.

    Each automaton holds up to `automaton_bytes` of windows and uses about forty times that much memory.
    """

    window_words: int = 13
    one_word_in: int = 20
    automaton_bytes: int = 8 << 20


def _merge_intervals(
    first_words: np.ndarray, end_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each group of overlapping intervals, return the indices of the first to start and the last to end."""
    by_start = np.argsort(first_words)
    by_end = np.argsort(end_words)
    is_boundary = np.ones(len(first_words) + 1, bool)
    is_boundary[1:-1] = first_words[by_start[1:]] >= end_words[by_end[:-1]]
    return by_start[is_boundary[:-1]], by_end[is_boundary[1:]]


@dataclass(frozen=True)
class _Matcher:
    """An automaton that maps windows to indices, along with each window's word count and benchmark items."""

    automaton: ahocorasick.Automaton
    window_words: np.ndarray
    item_bounds: np.ndarray
    item_numbers: np.ndarray
    item_ids: np.ndarray

    @classmethod
    def of(cls, windows: DataFrame) -> _Matcher:
        table = (
            windows.groupBy("window")
            .agg(collect_list("item_id").alias("items"))
            .toArrow()
        )
        texts = table["window"].to_pylist()
        items = table["items"].combine_chunks()
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for index, window in enumerate(texts):
            automaton.add_word(f" {window} ".encode().decode("latin-1"), index)
        automaton.make_automaton()
        item_ids, item_indices = np.unique(
            items.flatten().to_numpy(zero_copy_only=False), return_inverse=True
        )
        word_counts = np.array([window.count(" ") + 1 for window in texts], np.int64)
        return cls(
            automaton,
            word_counts,
            lengths_to_offsets(items.value_lengths().to_numpy()),
            item_indices,
            item_ids,
        )

    def _matches(self, single_spaced: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's window index and its exclusive end offset in the block, in words."""
        if not len(self.window_words):
            return np.zeros((2, 0), np.int64)
        # Prefixing each text with a space leaves two between texts, so no window can match across texts.
        padded = np.insert(single_spaced.units, single_spaced.bounds[:-1], SPACE)
        match_ends, window_indices = np.fromiter(
            self.automaton.iter(str(padded, "latin-1")), np.dtype((np.int64, 2))
        ).T
        word_ends = np.flatnonzero((padded[1:] == SPACE) & (padded[:-1] != SPACE))
        return window_indices, np.searchsorted(word_ends, match_ends)

    def _items(
        self, text_indices: np.ndarray, window_indices: np.ndarray, num_texts: int
    ) -> pa.Array:
        text_indices, window_indices = np.unique([text_indices, window_indices], axis=1)
        counts = self.item_bounds[window_indices + 1] - self.item_bounds[window_indices]
        matched_items = self.item_numbers[
            concat_ranges(self.item_bounds[window_indices], counts)
        ]
        text_indices, items = np.unique(
            [np.repeat(text_indices, counts), matched_items], axis=1
        )
        return list_array(
            pa.array(self.item_ids[items], pa.string()),
            np.searchsorted(text_indices, np.arange(num_texts + 1)),
        )

    def scan(self, block: Block) -> pa.Array:
        normalized = block.translated(_NORMALIZATION_TABLE)
        words = normalized.runs(normalized.units != SPACE)
        window_indices, end_words = self._matches(normalized.single_spaced())
        first_words = end_words - self.window_words[window_indices]
        text_indices = np.searchsorted(words.bounds, first_words, "right") - 1
        items = self._items(text_indices, window_indices, len(block))

        start_indices, end_indices = _merge_intervals(first_words, end_words)
        first_words = first_words[start_indices]
        end_words = end_words[end_indices]
        text_indices = text_indices[start_indices]
        byte_offsets = np.array(
            [
                block.bounds[text_indices],
                words.starts[first_words],
                words.ends[end_words - 1],
            ]
        )
        text_starts, starts, ends = block.characters_before(byte_offsets)
        spans = struct_array(
            first_word=first_words - words.bounds[text_indices],
            end_word=end_words - words.bounds[text_indices],
            start=starts - text_starts,
            end=ends - text_starts,
        )
        span_offsets = np.searchsorted(text_indices, np.arange(len(block) + 1))
        return struct_array(
            n_words=words.per_text, items=items, spans=list_array(spans, span_offsets)
        )


def _build_windows(
    benchmark: DataFrame, text_columns: Sequence[str], window_size: int
) -> StagedFrame:
    """Split benchmark texts into windows and stage the distinct (`item_id`, `window`) pairs."""

    def make_windows(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - window_size + 1, lit(1)))
        return transform(
            starts, lambda start: array_join(F.slice(words, start, window_size), " ")
        )

    texts = benchmark.select(
        col("item_id").cast("string"), explode(array(*text_columns)).alias("text")
    )
    lowercased = translate(
        make_valid_utf8(col("text").cast("string")),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )
    window = explode(
        let(array_remove(split(lowercased, _SEPARATOR_PATTERN), ""), make_windows)
    ).alias("window")
    pairs = texts.select("item_id", window).filter(col("window") != "").distinct()
    return stage(pairs, window_bytes=F.sum(octet_length("window")))


def _merge_span_lists(lists: pa.Array) -> pa.Array:
    """Merge the overlapping spans in each list of matches collected from multiple automata."""
    spans = lists.flatten()
    row_indices = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    first_words, end_words, starts, ends = (
        field.to_numpy() for field in spans.flatten()
    )
    row_offsets = row_indices * (end_words.max(initial=0) + 1)
    start_indices, end_indices = _merge_intervals(
        first_words + row_offsets, end_words + row_offsets
    )
    merged = struct_array(
        first_word=first_words[start_indices],
        end_word=end_words[end_indices],
        start=starts[start_indices],
        end=ends[end_indices],
    )
    return list_array(
        merged, np.searchsorted(row_indices[start_indices], np.arange(len(lists) + 1))
    )


def _with_findings(
    docs: DataFrame, output_column: str, windows: StagedFrame, rule: ContaminationRule
) -> DataFrame:
    """Add `output_column`, a struct of each document's `n_words` and matched `items` and `spans`."""

    def scan_shard(shard: DataFrame) -> Column:
        return per_text(_Matcher.of(shard).scan, _FINDINGS_SCHEMA, "text")

    num_shards = math.ceil(
        (windows.metrics["window_bytes"] or 0) / rule.automaton_bytes
    )
    if num_shards <= 1:
        return docs.withColumn(output_column, scan_shard(windows.rows))

    join_key = unique_column_name("_text_digest", docs)
    keyed_docs = docs.withColumn(join_key, unhex(sha2(coalesce("text", lit("")), 256)))
    shards = (
        windows.rows.filter(pmod(xxhash64("window", "item_id"), lit(num_shards)) == i)
        for i in range(num_shards)
    )
    shard_results = [
        stage(
            keyed_docs.select(join_key, scan_shard(shard).alias("found")).distinct()
        ).rows
        for shard in shards
    ]
    grouped = (
        reduce(DataFrame.union, shard_results)
        .groupBy(join_key)
        .agg(collect_list("found").alias("found"))
    )
    merged = make_struct(
        n_words=array_max("found.n_words"),
        items=sort_array(array_distinct(flatten("found.items"))),
        spans=arrow_udf(_merge_span_lists, _SPANS_SCHEMA)(flatten("found.spans")),
    )
    return join_lookup(
        keyed_docs, grouped.select(join_key, merged.alias(output_column)), [join_key]
    ).drop(join_key)


def _count_matched_words(findings: Column) -> Column:
    zero = lit(0).cast("long")
    return aggregate(
        findings["spans"],
        zero,
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )


def _is_contaminated(findings: Column, rule: ContaminationRule) -> Column:
    return rule.one_word_in * _count_matched_words(findings) >= greatest(
        findings["n_words"], lit(1)
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, the matched `items` and `spans`, and a `contaminated` flag for every row.

    `benchmark` must have an `item_id` and the given `text_columns`, such as a question and an answer; windows never
    cross columns. `items` holds ids as sorted strings. A span is a run of overlapping matches, given as end-exclusive
    word and code point offsets into the original text.

    Null texts in either input have no words. An item with a null id counts towards `n_hit` but is not listed in
    `items`. Duplicate documents are all returned, and duplicate items count once. Other columns are ignored. An empty
    benchmark matches nothing, and empty `docs` returns no rows.
    """
    windows = _build_windows(benchmark, text_columns, rule.window_words)
    findings = col("found")
    return _with_findings(docs.select("doc_id", "text"), "found", windows, rule).select(
        "doc_id",
        "found.n_words",
        _count_matched_words(findings).alias("n_hit"),
        "found.items",
        "found.spans",
        _is_contaminated(findings, rule).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the rows that `find_contamination` flags, and return the rest unchanged with all their columns."""
    findings_column = unique_column_name("_found", docs)
    scanned = _with_findings(
        docs,
        findings_column,
        _build_windows(benchmark, text_columns, rule.window_words),
        rule,
    )
    return scanned.filter(~_is_contaminated(col(findings_column), rule)).drop(
        findings_column
    )
