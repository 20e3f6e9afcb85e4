"""Encode text to token ids using a published `tokenizers` file.

Ids are packed into a binary value as little-endian unsigned 32-bit integers, which Spark treats as opaque bytes and
a trainer reads with `numpy.frombuffer(ids, ID_TYPE)`.

Tokenization is the most expensive step of packing, so plain byte-level BPE uses a fast path with identical output:
each distinct word in a block is encoded once, by `tiktoken` with the file's vocabulary.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from citelake.llm.blocks import SPACE, Block, iter_blocks, lengths_to_offsets

ID_TYPE = np.dtype("<u4")

_BLOCK_BYTES = 6 << 20

# The pre-tokenization pattern that byte-level BPE applies before merging bytes.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# `tiktoken` is slow on very long words and fails on very long runs of spaces, so those fall back to `tokenizers`.
_LONG_WORD_BYTES = 512


def binary_array(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by slicing `data` at the given byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _get_bytes_and_offsets(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1)
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets


@dataclass(frozen=True)
class _Vocabulary:
    """A byte-level BPE vocabulary: regular token ids, which double as merge ranks, and added token ids."""

    ranks: dict[bytes, int]
    added: dict[str, int]

    @classmethod
    def of(cls, definition: dict) -> _Vocabulary | None:
        """Parse a `tokenizers` definition. Return None unless it is plain byte-level BPE with ids in merge order."""
        model = definition["model"]
        pre_tokenizer = definition.get("pre_tokenizer") or {}
        added_tokens = definition["added_tokens"]
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True)
            or "merges" not in model
        ):
            return None
        unsupported = [
            definition.get("normalizer"),
            pre_tokenizer.get("add_prefix_space"),
        ]
        unsupported += [
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ]
        for token in added_tokens:
            unsupported += [
                " " in token["content"],
                token["lstrip"],
                token["rstrip"],
                token["single_word"],
            ]
        merge_ids = [
            model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
        ]
        if any(unsupported) or merge_ids != sorted(merge_ids):
            return None

        # The file encodes unprintable bytes as consecutive code points starting at 256.
        unprintable = [
            byte for byte in range(256) if byte == SPACE or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(unprintable, 256))
        special_tokens = {token["content"]: token["id"] for token in added_tokens}
        regular_tokens = (
            entry for entry in model["vocab"].items() if entry[0] not in special_tokens
        )
        return cls(
            {
                token.translate(byte_decoder).encode("latin-1"): rank
                for token, rank in regular_tokens
            },
            special_tokens,
        )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte-level BPE word boundaries: spaces followed by a non-whitespace character."""
    starts = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero((data[:-1] == SPACE) & (data[1:] > SPACE))
    starts[spaces[~np.isin(data[spaces + 1], _UNICODE_SPACE_LEAD_BYTES)]] = True
    return starts


class _Encoder:
    """Encodes full texts with the `tokenizers` library."""

    def __init__(self, definition: str) -> None:
        self._definition = definition

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        )

    def __call__(self, block: Block) -> pa.Array:
        return pa.array(
            [self._encode(text).tobytes() for text in block.texts()], pa.large_binary()
        )


class _WordEncoder(_Encoder):
    """Fast path for byte-level BPE that produces the same ids but encodes each distinct word in a block only once."""

    def __init__(self, definition: str, vocabulary: _Vocabulary) -> None:
        super().__init__(definition)
        ranks = vocabulary.ranks
        added_tokens = vocabulary.added
        encoding = tiktoken.Encoding(
            "words",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=added_tokens,
        )
        self._encode_quickly = partial(encoding.encode_to_numpy, allowed_special="all")
        tokens = ranks | {
            token.encode(): token_id for token, token_id in added_tokens.items()
        }
        self._token_bytes = np.zeros(max(tokens.values()) + 1, np.int32)
        self._token_bytes[list(tokens.values())] = list(map(len, tokens))

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Encode each run of words in one call, then split the ids by word using the tokens' byte lengths."""
        data, offsets = _get_bytes_and_offsets(words)
        is_long = np.append(np.diff(offsets) > _LONG_WORD_BYTES, True)
        encoded_runs = [np.zeros(0, ID_TYPE)]
        for start, end in pairwise(
            np.flatnonzero(
                ~_find_word_starts(data)[offsets] | is_long | np.roll(is_long, 1)
            )
        ):
            encode = self._encode if is_long[start] else self._encode_quickly
            encoded_runs.append(
                encode(str(data[offsets[start] : offsets[end]], "utf-8"))
            )
        ids = np.concatenate(encoded_runs, dtype=ID_TYPE)
        return binary_array(
            ids,
            lengths_to_offsets(self._token_bytes[ids]).searchsorted(offsets)
            * ID_TYPE.itemsize,
        )

    def __call__(self, block: Block) -> pa.Array:
        data = np.delete(block.units, block.bounds[1:] - 1)
        text_offsets = block.bounds - np.arange(len(block) + 1)
        starts = _find_word_starts(data)
        starts[text_offsets] = True
        word_offsets = np.flatnonzero(starts)
        words = binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = _get_bytes_and_offsets(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return binary_array(ids, id_offsets[word_offsets.searchsorted(text_offsets)])


class TokenizerFile:
    """A tokenizer definition that is loaded on the driver and serialized with the tasks."""

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._vocabulary = _Vocabulary.of(json.loads(self._definition))

    def encoder(self) -> Callable[[pa.Array], Iterator[bytes]]:
        """Return a per-task function that encodes full texts without adding special tokens. Nulls yield no ids."""
        encode = (
            _WordEncoder(self._definition, self._vocabulary)
            if self._vocabulary
            else _Encoder(self._definition)
        )
        return lambda texts: (
            ids.as_py()
            for block in iter_blocks(texts, _BLOCK_BYTES)
            for ids in encode(block)
        )
