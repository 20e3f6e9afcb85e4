"""Pack examples into training sequences subject to three limits: tokens, segments and loss tokens.

This is vector bin packing with the dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder, 2011). Sequences are
filled one at a time. Among the pieces that fit, the packer picks the one whose demand has the largest dot product
with the remaining capacity. This favours long prompts when the loss budget is low, and long pieces when few segments
remain.

Each task packs its own partition in bounded pools, so tokens are never shuffled. Rows are sorted by id within each
partition, so a retried task produces the same sequences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    inline,
    lit,
    monotonically_increasing_id,
    substring,
    transform,
)

from citelake.llm.blocks import (
    lengths_to_offsets,
    limit_arrow_batch_size,
    list_array,
    struct_array,
    sanitize_utf8,
)
from citelake.llm.tokens import ID_TYPE, TokenizerFile, binary_array

_POOL_EXAMPLES = 1024
_POOL_TOKENS = 1 << 22

# The start and end token offsets of a piece within its pool.
Piece = tuple[int, int]
Batches = Iterator[pa.RecordBatch]


class Example(NamedTuple):
    """An example to pack: `ids` in the `tokens` module's format, and one mask byte per token (1 if included in the loss)."""

    doc_id: pa.Scalar
    ids: bytes
    loss_mask: bytes


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for one sequence. If `loss_tokens` is unset, all tokens may contribute to the loss.

    By default, an example is split only if it exceeds the capacity of an empty sequence. If `fill_gaps_from` is set,
    a gap of at least that many tokens that no piece fits into is filled with the prefix of a piece.
    """

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int | None = None
    fill_gaps_from: int | None = None

    def __post_init__(self) -> None:
        if self.capacity.min() < 1:
            raise ValueError(f"every limit must be at least 1: {self}")

    @property
    def capacity(self) -> np.ndarray:
        """The capacity of an empty sequence: tokens, segments and loss tokens."""
        return np.array(
            [
                self.tokens,
                self.segments,
                self.tokens if self.loss_tokens is None else self.loss_tokens,
            ]
        )


def plan_sequences(
    bounds: np.ndarray, loss_mask: np.ndarray, limits: SequenceLimits
) -> Iterator[list[Piece]]:
    """Yield the pieces assigned to each sequence, given concatenated examples delimited by `bounds`."""
    capacity = limits.capacity
    loss_prefix_sum = lengths_to_offsets(loss_mask)

    def find_max_end(start: int, remaining: np.ndarray) -> int:
        return int(
            min(
                start + remaining[0],
                loss_prefix_sum.searchsorted(
                    loss_prefix_sum[start] + remaining[2], "right"
                )
                - 1,
            )
        )

    pieces = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        while start < end:
            piece_end = min(end, find_max_end(start, capacity))
            if piece_end - start == limits.tokens:
                yield [(start, piece_end)]
            else:
                pieces.append((start, piece_end))
            start = piece_end
    if not pieces:
        return

    starts, ends = np.array(pieces).T
    demands = np.array(
        [
            ends - starts,
            np.ones(len(pieces)),
            loss_prefix_sum[ends] - loss_prefix_sum[starts],
        ]
    )
    # Normalise demand and remaining capacity by total capacity, and weight each dimension by its mean demand.
    weights = demands.mean(axis=1) / capacity.astype(float) ** 3
    pending = np.ones(len(pieces), bool)
    while pending.any():
        remaining, sequence_pieces = capacity.copy(), []
        while remaining[0] and remaining[1]:
            fits = pending & (demands[0] <= remaining[0]) & (demands[2] <= remaining[2])
            can_split = (
                limits.fill_gaps_from is not None
                and remaining[0] >= limits.fill_gaps_from
                and remaining[2] > 0
            )
            candidates = pending if can_split and not fits.any() else fits
            best = np.where(candidates, (weights * remaining) @ demands, -1).argmax()
            if not candidates[best]:
                break
            start = int(starts[best])
            piece_end = (
                int(ends[best]) if fits[best] else find_max_end(start, remaining)
            )
            num_tokens = piece_end - start
            num_loss_tokens = loss_prefix_sum[piece_end] - loss_prefix_sum[start]
            sequence_pieces.append((start, piece_end))
            remaining -= (num_tokens, 1, num_loss_tokens)
            demands[:, best] -= (num_tokens, 0, num_loss_tokens)
            starts[best], pending[best] = piece_end, piece_end < ends[best]
        yield sequence_pieces


def _iter_pools(examples: Iterator[Example]) -> Iterator[list[Example]]:
    pool, num_tokens = [], 0
    for example in examples:
        if len(example.ids) != ID_TYPE.itemsize * len(example.loss_mask):
            raise ValueError(
                f"the loss mask of example {example.doc_id} does not have one byte for each token"
            )
        pool.append(example)
        num_tokens += len(example.loss_mask)
        if len(pool) == _POOL_EXAMPLES or num_tokens >= _POOL_TOKENS:
            yield pool
            pool, num_tokens = [], 0
    yield pool


def _pack_pool(
    pool: list[Example], limits: SequenceLimits, pad_id: int
) -> pa.RecordBatch:
    doc_ids, all_ids, masks = zip(*pool)
    ids = np.frombuffer(b"".join(all_ids), ID_TYPE)
    mask = np.frombuffer(b"".join(masks), np.uint8) > 0
    bounds = lengths_to_offsets(np.array([len(example_mask) for example_mask in masks]))
    plan = list(plan_sequences(bounds, mask, limits))

    packed_ids = np.full((len(plan), limits.tokens), pad_id, ID_TYPE)
    packed_mask = np.zeros(packed_ids.shape, np.uint8)
    placements = []
    for sequence_index, pieces in enumerate(plan):
        offset = 0
        for start, end in pieces:
            target = sequence_index, slice(offset, offset + end - start)
            packed_ids[target], packed_mask[target] = ids[start:end], mask[start:end]
            placements.append((start, end - start, offset))
            offset += end - start

    starts, lengths, offsets = np.array(placements).T
    example_indices = bounds.searchsorted(starts, "right") - 1
    segments = struct_array(
        doc_id=pa.array(doc_ids, doc_ids[0].type).take(example_indices),
        start=starts - bounds[example_indices],
        length=lengths,
        doc_tokens=np.diff(bounds)[example_indices],
        offset=offsets,
    )
    row_offsets = np.arange(len(plan) + 1) * limits.tokens
    return pa.record_batch(
        {
            "ids": binary_array(packed_ids, row_offsets * ID_TYPE.itemsize).cast(
                pa.binary()
            ),
            "loss_mask": binary_array(packed_mask, row_offsets).cast(pa.binary()),
            "segments": list_array(
                segments, lengths_to_offsets(np.array([len(pieces) for pieces in plan]))
            ),
        }
    )


def _build_loss_mask(ids: bytes, include_in_loss: bool) -> bytes:
    return bytes([include_in_loss]) * (len(ids) // ID_TYPE.itemsize)


def _pack_rows(
    df: DataFrame,
    read_examples: Callable[[Batches], Iterator[Example]],
    limits: SequenceLimits,
    pad_id: int,
) -> DataFrame:
    def pack_partition(batches: Batches) -> Batches:
        for pool in _iter_pools(read_examples(batches)):
            if any(example.ids for example in pool):
                yield _pack_pool(pool, limits, pad_id)

    limit_arrow_batch_size(df.sparkSession)
    id_type = df.schema["doc_id"].dataType.simpleString()
    segment_schema = f"struct<doc_id: {id_type}, start: long, length: long, doc_tokens: long, offset: long>"
    sorted_df = df.sortWithinPartitions(*df.columns)
    packed_df = sorted_df.mapInArrow(
        pack_partition,
        f"ids binary, loss_mask binary, segments array<{segment_schema}>",
    )
    return packed_df.select(monotonically_increasing_id().alias("sequence_id"), "*")


def pack(
    examples: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: a unique `sequence_id`, `ids` and `loss_mask` padded to the limit, and `segments`.

    `examples` must have a column for each field of `Example`.

    A segment covers `length` of the `doc_tokens` tokens in example `doc_id`, beginning at `start` in the example and
    `offset` in the sequence. Every token belongs to exactly one segment. Duplicate rows are all packed, and a null
    `doc_id` is preserved. Null or empty `ids` produce no segment, and a null mask includes all tokens in the loss.
    Other columns are ignored, and empty input produces no sequences.
    """

    def read_examples(batches: Batches) -> Iterator[Example]:
        for batch in batches:
            for doc_id, ids, mask in zip(
                batch["doc_id"],
                batch["ids"].to_pylist(),
                batch["loss_mask"].to_pylist(),
            ):
                yield Example(
                    doc_id,
                    ids or b"",
                    _build_loss_mask(ids or b"", True) if mask is None else mask,
                )

    return _pack_rows(examples.select(*Example._fields), read_examples, limits, pad_id)


def pack_instructions(
    df: DataFrame,
    tokenizer_file: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    pad_id: int = 0,
) -> DataFrame:
    """Tokenise and `pack` each row in one step, as its `prompt` followed by its `response` and `end_id`.

    Only the prompt is masked out of the loss. Null text is treated as empty.
    """
    tokenizer = TokenizerFile(tokenizer_file)
    end_token = np.array(end_id, ID_TYPE).tobytes()

    def encode_examples(batches: Batches) -> Iterator[Example]:
        encode = tokenizer.encoder()
        for batch in batches:
            for doc_id, prompt_ids, response_ids in zip(
                batch["doc_id"], encode(batch["prompt"]), encode(batch["response"])
            ):
                yield Example(
                    doc_id,
                    prompt_ids + response_ids + end_token,
                    _build_loss_mask(prompt_ids, False)
                    + _build_loss_mask(response_ids + end_token, True),
                )

    texts_df = df.select(
        "doc_id", *(sanitize_utf8(name).alias(name) for name in ("prompt", "response"))
    )
    return _pack_rows(texts_df, encode_examples, limits, pad_id)


def pack_conversations(
    df: DataFrame,
    tokenizer_file: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    pad_id: int = 0,
) -> DataFrame:
    """Like `pack_instructions`, but for rows of `doc_id`, `text` and `loss_spans` produced by the `chat` module.

    Spans must be sorted and non-overlapping. Only the spans and `end_id` contribute to the loss, and no token crosses
    a span boundary. Null text and null spans are treated as empty.
    """
    tokenizer = TokenizerFile(tokenizer_file)
    end_token = np.array(end_id, ID_TYPE).tobytes()

    def split_at_spans(text: str, spans: list[dict[str, int]]) -> list[str]:
        bounds = [
            0,
            *(span[key] for span in spans for key in ("start", "end")),
            len(text),
        ]
        if bounds != sorted(bounds):
            raise ValueError("loss spans must lie in order within their text")
        return [text[start:stop] for start, stop in pairwise(bounds)]

    def encode_examples(batches: Batches) -> Iterator[Example]:
        encode = tokenizer.encoder()
        for batch in batches:
            texts_with_spans = zip(
                batch["text"].to_pylist(), batch["loss_spans"].to_pylist()
            )
            split_texts = [
                split_at_spans(text or "", spans or [])
                for text, spans in texts_with_spans
            ]
            encoded_chunks = encode(
                pa.array(split_texts, pa.list_(pa.string())).flatten()
            )
            for doc_id, chunks in zip(batch["doc_id"], split_texts):
                ids = list(islice(encoded_chunks, len(chunks)))
                mask = b"".join(
                    _build_loss_mask(chunk_ids, index % 2 == 1)
                    for index, chunk_ids in enumerate(ids)
                )
                yield Example(
                    doc_id,
                    b"".join(ids) + end_token,
                    mask + _build_loss_mask(end_token, True),
                )

    return _pack_rows(
        df.select("doc_id", sanitize_utf8("text").alias("text"), "loss_spans"),
        encode_examples,
        limits,
        pad_id,
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    pad_id: int = 0,
) -> DataFrame:
    """Like `pack_instructions`, but for rows of `text`, with all tokens included in the loss."""
    instructions_df = docs.select(
        "doc_id", lit("").alias("prompt"), col("text").alias("response")
    )
    return pack_instructions(instructions_df, tokenizer_file, end_id, limits, pad_id)


def unpack(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per segment, with its `sequence_id` and its slice of the packed `ids`."""

    def with_ids(segment: Column) -> Column:
        start, size = (
            segment[name].cast("int") * ID_TYPE.itemsize
            for name in ("offset", "length")
        )
        return segment.withField("ids", substring("ids", start + 1, size))

    return sequences.select("sequence_id", inline(transform("segments", with_ids)))
