"""Vectorised text processing with NumPy arrays inside Spark tasks.

A task splits each Arrow batch into blocks of about a megabyte and processes one whole block at a time. Memory use
scales with the block or the longest text, whichever is larger, rather than with the partition. Texts are never
truncated, but the most memory-intensive steps process very long ones in chunks called passages.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

BLOCK_BYTES = 1 << 20
BLOCK_TEXTS = 1 << 12

# A block's last text can overshoot the target size, so passages are slightly larger to fit most blocks in just one.
PASSAGE_BYTES = BLOCK_BYTES + BLOCK_BYTES // 4

SPACE, NEWLINE = ord(" "), ord("\n")

_WHITESPACE_PATTERN = re.compile(rb"\s")

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Multipliers for 64-bit and 32-bit hashing: the golden ratio in fixed point, odd and therefore invertible.
_HASH_BASE = 0x9E3779B97F4A7C15
_GRAM_MULTIPLIER = np.uint32(0x9E3779B1)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum `values` between consecutive offsets, the last of which must be `len(values)`. Empty segments sum to 0."""
    non_empty = offsets[:-1] < offsets[1:]
    sums = np.zeros((len(non_empty), *values.shape[1:]), dtype or values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def combine_hashes(*parts: np.ndarray | int) -> np.ndarray:
    """Combine several integer arrays element-wise into 64-bit hashes."""
    state = np.ones(1, np.uint64)
    for part in parts:
        state = (state + np.asarray(part).astype(np.uint64)) * np.uint64(_HASH_BASE)
        state ^= state >> np.uint64(29)
    return state * np.uint64(_HASH_BASE)


def hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to one of `2 ** bits` buckets."""
    return (hashes >> np.uint64(64 - bits)).astype(np.int32)


@dataclass(frozen=True)
class Spans:
    """Ordered spans within a block, such as its words. Text `i` has the spans from `bounds[i]` to `bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @property
    def per_text(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.per_text)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the units in each span that are selected by `mask`, which covers the whole block."""
        prefix_sums = lengths_to_offsets(mask)
        return prefix_sums[self.ends] - prefix_sums[self.starts]


@dataclass(frozen=True)
class Block:
    """Concatenated texts, as UTF-8 bytes or code points. Each has a newline terminator that is not part of the text."""

    units: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Block:
        """Build a byte block from an Arrow string array. Nulls are treated as empty strings."""
        empty, newline = (pa.scalar(text, pa.large_string()) for text in ("", "\n"))
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_string()).fill_null(empty), empty, newline
        )
        offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
        return cls(
            np.frombuffer(terminated.buffers()[2] or b"", np.uint8, offsets[-1]),
            offsets,
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def texts(self) -> list[str]:
        """Decode a byte block into a list of strings."""
        return [
            str(self.units[start : end - 1], "utf-8")
            for start, end in pairwise(self.bounds.tolist())
        ]

    def stretch(self, start: int, end: int) -> Block:
        """Slice the block by unit offsets. Text indices are preserved, and texts outside the slice become empty."""
        return Block(self.units[start:end], np.clip(self.bounds, start, end) - start)

    def followed_by(self, other: Block) -> Block:
        """Concatenate this slice with a later slice of the same texts."""
        return Block(np.append(self.units, other.units), self.bounds + other.bounds)

    def passages(self) -> Iterator[Block]:
        """Split a byte block into chunks of about `PASSAGE_BYTES`. Each ends with whitespace, so words stay intact."""
        start = 0
        while whitespace := _WHITESPACE_PATTERN.search(
            self.units.data, start + PASSAGE_BYTES, len(self.units) - 1
        ):
            yield self.stretch(start, whitespace.end())
            start = whitespace.end()
        yield self.stretch(start, len(self.units))

    def translated(self, table: bytes) -> Block:
        """Return a copy of a byte block with each byte mapped through `table`."""
        return Block(
            np.frombuffer(self.units.tobytes().translate(table), np.uint8), self.bounds
        )

    def code_points(self) -> Block:
        """Decode a byte block into a block of code points."""
        code_points = np.frombuffer(
            str(self.units, "utf-8").encode("utf-32-le"), np.uint32
        )
        return Block(code_points, self.characters_before(self.bounds))

    def characters_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert offsets in a byte block to code point offsets."""
        continuation_offsets = np.flatnonzero(self.units & 0xC0 == 0x80)
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    def characters(self, func: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Map each code point through a lookup table built by `func`, which takes an array of characters."""
        in_alphabet = np.zeros(int(self.units.max(initial=0)) + 1, bool)
        in_alphabet[:128] = in_alphabet[self.units[self.units >= 128]] = True
        alphabet = np.flatnonzero(in_alphabet).astype(np.uint32)
        results = func(alphabet.view("U1"))
        table = np.zeros(len(in_alphabet), results.dtype)
        table[alphabet] = results
        return table.take(self.units)

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of units selected by `mask`, which must be false at the newline terminators."""
        transitions = np.flatnonzero(np.diff(mask, prepend=False))
        starts = transitions[0::2].copy()
        ends = transitions[1::2].copy()
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def single_spaced(self) -> Block:
        """Reduce the block to its words, each followed by one space. All separators must already be spaces."""
        in_word = self.units != SPACE
        keep_mask = in_word | np.roll(in_word, 1)
        return Block(self.units[keep_mask], lengths_to_offsets(self.count(keep_mask)))

    def folded_words(self, is_word_char: Callable[[np.ndarray], np.ndarray]) -> Block:
        """Decode a byte block into lowercase, single-spaced words. `is_word_char` tests an array of characters."""
        decoded = self.code_points()
        normalized = decoded.characters(
            lambda alphabet: np.where(
                is_word_char(alphabet), lower_case(alphabet), SPACE
            )
        )
        return Block(normalized, decoded.bounds).single_spaced()

    def grams(self, max_n: int, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For n from 1 to `max_n`, yield the hash bucket and first unit of the n-gram ending at each code point.

        Each text is left-padded with spaces.
        """
        first_units = self.units
        state = np.zeros(len(self.units), np.uint32)
        starts = self.bounds[:-1][np.diff(self.bounds) > 0]
        for _ in range(max_n):
            state = ((state ^ state >> np.uint32(15)) + first_units) * _GRAM_MULTIPLIER
            yield state >> np.uint32(32 - bits), first_units
            first_units = np.roll(first_units, 1)
            first_units[starts] = SPACE

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the units in each text that are selected by `mask`."""
        return sum_segments(mask, self.bounds, np.int64)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit polynomial hash of each span. Uses prefix sums, so spans may overlap freely."""
        powers = np.full(len(self.units) + 1, _HASH_BASE, np.uint64).cumprod()
        prefix_sums = np.zeros_like(powers)
        np.cumsum(self.units * powers[:0:-1], out=prefix_sums[1:])
        inverse_power = np.uint64(pow(_HASH_BASE, -len(powers), 1 << 64))
        return combine_hashes(
            (prefix_sums[ends] - prefix_sums[starts]) * powers[starts] * inverse_power
        )


def lower_case(characters: np.ndarray) -> np.ndarray:
    """Return the lowercase code point of each character."""
    return np.strings.lower(characters).astype("U1").view(np.uint32)


def iter_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Yield the texts in order, in blocks of at most `BLOCK_TEXTS` texts and about `size` bytes."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        count = min(
            int(np.searchsorted(offsets, offsets[start] + size)) - start, BLOCK_TEXTS
        )
        yield Block.of(texts.slice(start, count))
        start += count


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to a few blocks, unless a limit is already configured.

    Spark's default is sized for short rows, and a batch of texts is copied several times between the JVM and Python.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(4 * BLOCK_BYTES))


def make_arrow_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap `func` as an Arrow UDF and limit the session's Arrow batch size."""
    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(func, return_type)


def sanitize_utf8(text: Column | str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 bytes with the Unicode replacement character."""
    return make_valid_utf8(
        (col(text) if isinstance(text, str) else text).cast("string")
    )


def per_text(
    func: Callable[[Block], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply `func` to a text column block by block. It must return one value per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(block) for block in iter_blocks(texts)])

    return make_arrow_udf(process_batch, return_type)(sanitize_utf8(text))


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Split `values` at `offsets` into an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
