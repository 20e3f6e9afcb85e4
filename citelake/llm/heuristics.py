"""Text quality heuristics. Each votes good or bad, or abstains, and none is reliable on its own.

They follow published filters for web text (Raffel et al., 2020; Rae et al., 2021) and assume languages with
whitespace-delimited words.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import inf

import numpy as np

from citelake.llm.blocks import (
    NEWLINE,
    Block,
    Spans,
    lower_case,
    combine_hashes,
    sum_segments,
)

GOOD, ABSTAIN, BAD = 1, 0, -1

# Character class bit flags, and the punctuation expected in prose.
BLANK = 0
SMALL = 1
CAPITAL = 2
DIGIT = 4
STOP = 8
MARK = 16
SYMBOL = 32
_SENTENCE_TERMINATORS = ".!?…。"
_PUNCTUATION_MARKS = ",;:'\"()-‘’“”«»–—¿¡"

# Minimum word count for a ratio to be meaningful.
_MIN_WORDS = 10


def _classify_characters(alphabet: np.ndarray) -> np.ndarray:
    class_masks = {
        BLANK: np.strings.isspace(alphabet),
        CAPITAL: np.strings.isupper(alphabet),
        SMALL: np.strings.isalpha(alphabet),
        DIGIT: np.strings.isdigit(alphabet),
        STOP: np.isin(alphabet, list(_SENTENCE_TERMINATORS)),
        MARK: np.isin(alphabet, list(_PUNCTUATION_MARKS)),
    }
    return np.select(list(class_masks.values()), list(class_masks), SYMBOL).astype(
        np.uint8
    )


def _count_occurrences(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Count the occurrences of each element's hash within its text."""
    _, inverse, counts = np.unique(
        combine_hashes(text_indices, hashes), return_inverse=True, return_counts=True
    )
    return counts[inverse]


def _ratio(
    numerator: np.ndarray, denominator: np.ndarray, min_denominator: int = 1
) -> np.ndarray:
    return np.where(
        denominator >= min_denominator, numerator / np.maximum(denominator, 1), np.nan
    )


@dataclass(frozen=True)
class ParsedBlock:
    """A block parsed once for all heuristics: character classes (`kinds`), plus word and line spans and hashes."""

    kinds: Block
    words: Spans
    word_hashes: np.ndarray
    word_letters: np.ndarray
    lines: Spans
    line_hashes: np.ndarray

    @classmethod
    def of(cls, block: Block) -> ParsedBlock:
        code_points = block.code_points()
        kinds, lowercased = (
            Block(code_points.characters(transform), code_points.bounds)
            for transform in (_classify_characters, lower_case)
        )
        words = kinds.runs(kinds.units != BLANK)
        lines = code_points.runs(code_points.units != NEWLINE)
        hashes = lowercased.hashes(
            np.append(words.starts, lines.starts), np.append(words.ends, lines.ends)
        )
        letter_counts = words.count(kinds.units & (SMALL | CAPITAL) > 0)
        return cls(
            kinds,
            words,
            hashes[: len(words)],
            letter_counts,
            lines,
            hashes[len(words) :],
        )

    def characters(self, class_flags: int) -> np.ndarray:
        return self.kinds.count(self.kinds.units & class_flags > 0)

    def per_word(self, values: np.ndarray, min_words: int = 1) -> np.ndarray:
        return _ratio(
            sum_segments(values, self.words.bounds, float),
            self.words.per_text,
            min_words,
        )

    def per_line_character(self, values: np.ndarray) -> np.ndarray:
        lengths = self.lines.lengths
        bounds = self.lines.bounds
        return _ratio(
            sum_segments(values * lengths, bounds, float), sum_segments(lengths, bounds)
        )


def _word_count(parsed: ParsedBlock) -> np.ndarray:
    return parsed.words.per_text


def _mean_word_length(parsed: ParsedBlock) -> np.ndarray:
    return parsed.per_word(parsed.words.lengths)


def _symbol_ratio(parsed: ParsedBlock) -> np.ndarray:
    return _ratio(
        parsed.characters(SYMBOL), parsed.characters(SYMBOL | SMALL | CAPITAL)
    )


def _letter_ratio(parsed: ParsedBlock) -> np.ndarray:
    return parsed.per_word(parsed.word_letters / parsed.words.lengths)


def _uppercase_ratio(parsed: ParsedBlock) -> np.ndarray:
    return _ratio(
        parsed.characters(CAPITAL), parsed.characters(SMALL | CAPITAL), 4 * _MIN_WORDS
    )


def _alphabetic_word_ratio(parsed: ParsedBlock) -> np.ndarray:
    return parsed.per_word(
        parsed.word_letters >= np.maximum(parsed.words.lengths - 1, 1)
    )


def _word_collision_probability(parsed: ParsedBlock) -> np.ndarray:
    """Return the probability that two words sampled from a text without replacement are equal."""
    other_occurrences = _count_occurrences(parsed.word_hashes, parsed.words.owners) - 1
    return parsed.per_word(other_occurrences, _MIN_WORDS) / np.maximum(
        parsed.words.per_text - 1, 1
    )


def _lag_word_hashes(parsed: ParsedBlock, offset: int) -> np.ndarray:
    positions = np.arange(len(parsed.words)) - parsed.words.bounds[parsed.words.owners]
    return np.where(positions >= offset, np.roll(parsed.word_hashes, offset), 0)


def _consecutive_repeat_ratio(parsed: ParsedBlock) -> np.ndarray:
    return parsed.per_word(
        parsed.word_hashes == _lag_word_hashes(parsed, 1), _MIN_WORDS
    )


def _repeated_phrase_ratio(parsed: ParsedBlock) -> np.ndarray:
    trigram_hashes = combine_hashes(
        parsed.word_hashes, _lag_word_hashes(parsed, 1), _lag_word_hashes(parsed, 2)
    )
    return parsed.per_word(
        1 - 1 / _count_occurrences(trigram_hashes, parsed.words.owners), _MIN_WORDS
    )


def _repeated_line_ratio(parsed: ParsedBlock) -> np.ndarray:
    ratios = parsed.per_line_character(
        1 - 1 / _count_occurrences(parsed.line_hashes, parsed.lines.owners)
    )
    return np.where(parsed.lines.per_text > 1, ratios, np.nan)


def _terminal_punctuation_ratio(parsed: ParsedBlock) -> np.ndarray:
    word_ends = np.append(0, parsed.words.ends)
    last_word_ends = word_ends[
        np.searchsorted(word_ends, parsed.lines.ends, "right") - 1
    ]
    return parsed.per_line_character(parsed.kinds.units[last_word_ends - 1] == STOP)


@dataclass(frozen=True)
class Heuristic:
    """A rule that votes good if its metric is within `good`, bad if outside `tolerable`, and abstains otherwise or on NaN."""

    name: str
    measure: Callable[[ParsedBlock], np.ndarray]
    good: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self, values: np.ndarray) -> np.ndarray:
        """Return the vote for each metric value."""
        is_good = (self.good[0] <= values) & (values <= self.good[1])
        is_bad = (values < self.tolerable[0]) | (values > self.tolerable[1])
        return np.select([is_good, is_bad], [GOOD, BAD], ABSTAIN).astype(np.int8)


HEURISTICS = (
    Heuristic("word_count", _word_count, good=(50, inf), tolerable=(5, inf)),
    Heuristic("word_length", _mean_word_length, good=(3, 10), tolerable=(2, 14)),
    Heuristic("symbols", _symbol_ratio, good=(0, 0.03), tolerable=(0, 0.08)),
    Heuristic("letters", _letter_ratio, good=(0.88, 1), tolerable=(0.78, 1)),
    Heuristic("capitals", _uppercase_ratio, good=(0, 0.15), tolerable=(0, 0.4)),
    Heuristic("tidy_words", _alphabetic_word_ratio, good=(0.85, 1), tolerable=(0.7, 1)),
    Heuristic(
        "monotony", _word_collision_probability, good=(0, 0.04), tolerable=(0, 0.1)
    ),
    Heuristic("stutter", _consecutive_repeat_ratio, good=(0, 0.1), tolerable=(0, 0.25)),
    Heuristic(
        "repeated_phrases", _repeated_phrase_ratio, good=(0, 0.2), tolerable=(0, 0.5)
    ),
    Heuristic(
        "repeated_lines", _repeated_line_ratio, good=(0, 0.2), tolerable=(0, 0.5)
    ),
    Heuristic(
        "finished_lines",
        _terminal_punctuation_ratio,
        good=(0.6, 1),
        tolerable=(0.15, 1),
    ),
)
