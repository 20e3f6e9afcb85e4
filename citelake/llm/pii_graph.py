"""Build the skip-chain CRF graph of a text (Sutton and McCallum, 2004): tokens, features and edges.

Chain edges connect adjacent tokens. Skip edges connect *matching* tokens at any distance: those that are equal ignoring
case and punctuation, such as `555-0142` and `555.0142`. Each token is linked to the first *anchor* in its group (a token
flagged by a pattern or a cue word) or, if there is none, to the previous occurrence. Evidence therefore propagates in one
pass, and the edge count stays linear in the token count however often a token repeats. Every repeated phrase creates a cycle.

Every token after a cue word is a node. Any other plain lowercase word is fixed as non-PII and pruned from the graph,
unless it matches an anchor or was annotated in training. Pruning leaves about one token in ten.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from citelake.llm.blocks import (
    Block,
    Spans,
    lengths_to_offsets,
    hash_to_bucket,
    lower_case,
    combine_hashes,
    sum_segments,
)
from citelake.llm.crf import Graph
from citelake.llm.pii_patterns import PII_KINDS, Mention

LABELS = ("none", *PII_KINDS)

# Token identities are hashed into their own half of the feature space, so that they never collide with cue features.
_HALF_BITS = 15
NUM_FEATURES = 2 << _HALF_BITS

# Cue words: titles that precede a person's name, labels of name fields, labels of secret fields, and words for "is".
TITLES = (
    "mr",
    "mrs",
    "ms",
    "dr",
    "prof",
    "dear",
    "herr",
    "frau",
    "monsieur",
    "madame",
    "mme",
    "señor",
    "señora",
)
NAME_FIELDS = ("name", "surname", "author", "nom", "nombre")
SECRET_FIELDS = (
    "password",
    "passwd",
    "pwd",
    "passphrase",
    "passwort",
    "contraseña",
    "token",
    "secret",
    "api_key",
)
COPULAS = ("is", "ist", "est", "es")

_CUES = (TITLES, NAME_FIELDS, SECRET_FIELDS, COPULAS)
_NAME_FIELD, _SECRET_FIELD, _COPULA = (
    _CUES.index(words) + 1 for words in (NAME_FIELDS, SECRET_FIELDS, COPULAS)
)

# Character class bit flags. Their union over a token is its shape, and their union between two tokens is the gap.
(
    _SMALL,
    _CAPITAL,
    _DIGIT,
    _AT,
    _JOINER,
    _DOT,
    _SPACE,
    _BREAK,
    _ASSIGNS,
    _QUOTE,
    _BRACKET,
    _OTHER,
) = (1 << bit for bit in range(12))
_ALPHANUMERIC = _SMALL | _CAPITAL | _DIGIT

# Shorter tokens often match by chance, e.g. `He` and `he`, or a country code and a count. They are linked only if
# a cue word flags one of them, and only if both or neither contain an uppercase letter.
_MIN_DISTINCTIVE_LENGTH = 3

# An uncued repeat of an anchor may look like non-PII, but that is weak evidence however often it occurs. The features
# of all its repeats therefore share this total weight, so that the skip edges determine their label.
_REPEAT_MENTION_WEIGHT = 0.1


def _classify_characters(alphabet: np.ndarray) -> np.ndarray:
    symbols = {
        _AT: "@",
        _JOINER: "_-+%/",
        _DOT: ".",
        _BREAK: "\n\r",
        _ASSIGNS: "=:",
        _QUOTE: "\"'`",
        _BRACKET: "()",
    }
    class_masks = {
        _CAPITAL: np.strings.isupper(alphabet),
        _SMALL: np.strings.isalpha(alphabet),
        _DIGIT: np.strings.isdigit(alphabet),
        **{
            char_class: np.isin(alphabet, list(characters))
            for char_class, characters in symbols.items()
        },
        _SPACE: np.strings.isspace(alphabet),
    }
    return np.select(list(class_masks.values()), list(class_masks), _OTHER).astype(
        np.uint16
    )


def _read(passage: Block) -> tuple[np.ndarray, ...]:
    """Return each code point's character class and in-token flag, and each token's key and alphanumeric length."""
    code_points = passage.code_points()
    char_classes = code_points.characters(_classify_characters)
    is_alnum = char_classes & _ALPHANUMERIC > 0
    is_joiner = (
        (char_classes & (_AT | _JOINER | _DOT) > 0)
        & np.roll(is_alnum, 1)
        & np.roll(is_alnum, -1)
    )
    spans = code_points.runs(is_alnum | is_joiner)
    sizes = spans.lengths - np.bincount(
        np.searchsorted(spans.ends, np.flatnonzero(is_joiner)), minlength=len(spans)
    )
    offsets = lengths_to_offsets(sizes)
    keys = Block(code_points.characters(lower_case)[is_alnum], offsets).hashes(
        offsets[:-1], offsets[1:]
    )
    return char_classes, is_alnum | is_joiner, keys, sizes


@dataclass(frozen=True)
class Tokens:
    """Alphanumeric runs and their inner punctuation, as code point spans in a block whose texts start at `origins`.

    Matching tokens have equal `keys`, and `sizes` holds each token's alphanumeric length.
    """

    origins: np.ndarray
    spans: Spans
    keys: np.ndarray
    sizes: np.ndarray
    shapes: np.ndarray
    gaps_after: np.ndarray

    @classmethod
    def of(cls, block: Block) -> Tokens:
        char_classes, in_token, keys, sizes = map(
            np.concatenate, zip(*map(_read, block.passages()))
        )
        text_offsets = block.characters_before(block.bounds)
        spans = Block(char_classes, text_offsets).runs(in_token)
        class_bits = np.bitwise_or.reduceat(
            char_classes, np.column_stack([spans.starts, spans.ends]).ravel()
        )
        shapes, gaps = class_bits[0::2], class_bits[1::2]
        gaps[spans.bounds[1:][spans.per_text > 0] - 1] = _BREAK
        return cls(text_offsets, spans, keys, sizes, shapes, gaps)

    @property
    def plain(self) -> np.ndarray:
        """Mask of tokens that contain no uppercase letters, digits or `@`."""
        return self.shapes & (_CAPITAL | _DIGIT | _AT) == 0

    def before(self, values: np.ndarray, fill_value: int = 0) -> np.ndarray:
        """Lag `values` by one token within each text, using `fill_value` for the first token."""
        lagged = np.roll(values, 1)
        lagged[self.spans.bounds[:-1][self.spans.per_text > 0]] = fill_value
        return lagged

    def labelled(self, mentions: Sequence[Sequence[Mention]]) -> np.ndarray:
        """Return each token's label from an overlapping mention in its text, or 0 if there is none."""
        labels = np.zeros(len(self.spans), np.uint8)
        for text_offset, text_mentions in zip(self.origins.tolist(), mentions):
            for start, end, kind in text_mentions:
                first_token = self.spans.ends.searchsorted(text_offset + start, "right")
                labels[
                    first_token : self.spans.starts.searchsorted(text_offset + end)
                ] = LABELS.index(kind)
        return labels


@dataclass(frozen=True)
class Vocabulary:
    """Keys of plain words seen in training: common words (`everyday`) and unanchored PII words (`personal`)."""

    everyday: np.ndarray | tuple = ()
    personal: np.ndarray | tuple = ()


def _classify_cues(tokens: Tokens) -> np.ndarray:
    """Return each token's cue type. A copula is a cue only after a field label, and its type encodes the field type."""
    cues = np.zeros(len(tokens.keys), np.uint8)
    cue_tokens = Tokens.of(Block.of(pa.array([" ".join(words) for words in _CUES])))
    for key, cue_type in zip(cue_tokens.keys, cue_tokens.spans.owners + 1):
        cues[tokens.keys == key] = cue_type
    prev_cues = tokens.before(cues)
    return np.where(
        cues == _COPULA,
        (_COPULA + prev_cues) * np.isin(prev_cues, (_NAME_FIELD, _SECRET_FIELD)),
        cues,
    )


def _skip_edges(
    groups: np.ndarray, linkable: np.ndarray, is_anchor: np.ndarray
) -> list[np.ndarray]:
    """Link each group's first anchor to all its other nodes or, if it has no anchor, link consecutive nodes."""
    sorted_nodes = linkable[np.argsort(groups[linkable], kind="stable")]
    anchors = sorted_nodes[is_anchor[sorted_nodes]]
    has_anchor = np.isin(groups[sorted_nodes], groups[anchors])
    anchored = sorted_nodes[has_anchor]
    unanchored = sorted_nodes[~has_anchor]
    first_anchors = anchors[np.searchsorted(groups[anchors], groups[anchored])]
    consecutive_edges = np.array([unanchored[:-1], unanchored[1:]])[
        :, groups[unanchored[:-1]] == groups[unanchored[1:]]
    ]
    return [
        consecutive_edges,
        np.array([first_anchors, anchored])[:, first_anchors != anchored],
    ]


@dataclass(frozen=True)
class _Context:
    """Per-token context: its cue type, the preceding gap and cue, and the cue preceding a capitalised pair."""

    cues: np.ndarray
    gaps: np.ndarray
    cues_before: np.ndarray
    cues_before_pair: np.ndarray

    @classmethod
    def of(cls, tokens: Tokens) -> _Context:
        cues = _classify_cues(tokens)
        gaps = tokens.before(tokens.gaps_after, _BREAK)
        cues_before = tokens.before(cues) * (gaps & _BREAK == 0)
        is_capitalised_pair = (gaps == _SPACE) & (
            tokens.shapes & tokens.before(tokens.shapes) & _CAPITAL > 0
        )
        return cls(
            cues, gaps, cues_before, tokens.before(cues_before) * is_capitalised_pair
        )


def _feature_templates(
    tokens: Tokens, context: _Context, pattern_labels: np.ndarray, nodes: np.ndarray
) -> list[tuple]:
    """Return a tuple of per-node observations for each feature template."""
    shape = tokens.shapes[nodes]
    gap = context.gaps[nodes]
    cue = context.cues_before[nodes]
    case = shape & _ALPHANUMERIC
    size_bucket = np.frexp(tokens.sizes[nodes])[1]
    pair_cue = context.cues_before_pair[nodes]
    return [
        (pattern_labels[nodes],),
        (pattern_labels[nodes] > 0, cue > 0, pair_cue > 0),
        (case,),
        (shape, size_bucket),
        (context.cues[nodes],),
        (cue, gap),
        (cue, case),
        (cue, size_bucket, gap & _ASSIGNS),
        (pair_cue, context.gaps[nodes - 1] * (pair_cue > 0)),
    ]


def _chain_edges(nodes: np.ndarray, gaps: np.ndarray) -> list[np.ndarray]:
    """Return edges between adjacent tokens on a line: those separated only by spaces and brackets, then the rest."""
    targets = np.flatnonzero((np.diff(nodes) == 1) & (gaps[1:] & _BREAK == 0)) + 1
    edges = np.array([targets - 1, targets])
    is_contiguous = gaps[targets] | _SPACE | _BRACKET == _SPACE | _BRACKET
    return [edges[:, is_contiguous], edges[:, ~is_contiguous]]


def _in_marked_group(
    is_marked: np.ndarray, tokens: Tokens, groups: np.ndarray
) -> np.ndarray:
    """Return a mask of tokens whose group contains a marked token. Texts with no marked tokens are skipped."""
    mask = np.repeat(
        sum_segments(is_marked, tokens.spans.bounds), tokens.spans.per_text
    )
    mask[mask] = np.isin(groups[mask], groups[is_marked])
    return mask


def _is_cued(
    tokens: Tokens, context: _Context, groups: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return a mask of tokens flagged by a cue word.

    A common word needs a `=` or `:` before it, or `the password is not set` would anchor every `not`. A plain word
    directly after a cue is the weakest signal, and is ignored if the same token has a stronger cue elsewhere.
    """
    follows_cue = context.cues_before > 0
    strongly_cued = follows_cue & (~tokens.plain | (context.gaps & _ASSIGNS > 0)) | (
        context.cues_before_pair > 0
    )
    follows_cue[follows_cue] = ~np.isin(tokens.keys[follows_cue], vocabulary.everyday)
    strongly_cued |= follows_cue & (context.cues_before > _COPULA)
    return strongly_cued | follows_cue & ~_in_marked_group(
        strongly_cued, tokens, groups
    )


def build_skip_chain_graph(
    tokens: Tokens, pattern_labels: np.ndarray, vocabulary: Vocabulary
) -> tuple[Graph, np.ndarray]:
    """Return the graph and each node's token index. `pattern_labels` holds the token labels from pattern matching.

    The first edge type connects adjacent tokens that can belong to the same mention.
    """
    context = _Context.of(tokens)
    is_short = tokens.sizes < _MIN_DISTINCTIVE_LENGTH
    groups = combine_hashes(
        tokens.spans.owners, tokens.keys, is_short & (tokens.shapes & _CAPITAL > 0)
    )
    is_cued = _is_cued(tokens, context, groups, vocabulary)
    is_anchor = is_cued | (pattern_labels > 0)
    has_anchor = _in_marked_group(is_anchor, tokens, groups)
    is_known_pii = np.isin(tokens.keys, vocabulary.personal)
    nodes = np.flatnonzero(
        ~tokens.plain | (context.cues_before > 0) | has_anchor | is_known_pii
    )

    is_repeat = has_anchor[nodes] & ~is_anchor[nodes]
    weights = np.ones(len(nodes), np.float32)
    _, group_index, repeat_counts = np.unique(
        groups[nodes[is_repeat]], return_inverse=True, return_counts=True
    )
    weights[is_repeat] = _REPEAT_MENTION_WEIGHT / repeat_counts[group_index]
    templates = enumerate(_feature_templates(tokens, context, pattern_labels, nodes))
    template_features = [
        hash_to_bucket(combine_hashes(index, is_anchor[nodes], *values), _HALF_BITS)
        for index, values in templates
    ]
    features = np.array(
        [
            *template_features,
            NUM_FEATURES // 2 + hash_to_bucket(tokens.keys[nodes], _HALF_BITS),
        ]
    )

    is_linkable = ~is_short[nodes] | np.isin(groups[nodes], groups[is_cued])
    skip_edges = _skip_edges(
        groups[nodes], np.flatnonzero(is_linkable), is_anchor[nodes]
    )
    return (
        Graph(features, weights, _chain_edges(nodes, context.gaps[nodes]) + skip_edges),
        nodes,
    )
