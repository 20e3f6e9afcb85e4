"""Shared classifier training utilities: bounded sampling, sparse feature matrices and an optimiser."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    lit,
    octet_length,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from citelake.llm.blocks import (
    lengths_to_offsets,
    list_array,
    struct_array,
    sum_segments,
)
from citelake.scaling.grouping import first_per_key
from citelake.scaling.joins import join_lookup
from citelake.sources.scratch import stage

SPARSE_ROW = "struct<columns: array<int>, values: array<float>>"

# Oversample the candidates so that random variation doesn't leave the sample below its target size.
_OVERDRAW, _SPARE_DRAWS = 1.2, 100


@dataclass(frozen=True)
class SampleLimits:
    """Per-label limits on the training sample. The text that reaches `text_bytes` is the last one included."""

    texts: int
    text_bytes: int = 16 << 20


def _sampling_threshold(limits: SampleLimits) -> Column:
    def accumulate(acc: Column, candidate: Column) -> Column:
        updated = struct(
            candidate["draw"].alias("draw"),
            (acc["size"] + candidate["size"]).alias("size"),
        )
        return when(acc["size"] < limits.text_bytes, updated).otherwise(acc)

    candidates = F.slice(
        sort_array(collect_list(struct("draw", "size"))), 1, limits.texts
    )
    return aggregate(
        candidates,
        struct(lit(0.0).alias("draw"), lit(0).cast("long").alias("size")),
        accumulate,
    )["draw"]


def sample_per_label(df: DataFrame, limits: SampleLimits) -> DataFrame:
    """Sample rows with distinct, untruncated `text` per `label`, up to `limits`, and add the sort key `draw`.

    `draw` is a hash of the text, so the sample is independent of ids and partitioning, and duplicate texts count
    only once. Rows with a null text or label are excluded.
    """
    valid = df.filter(col("text").isNotNull() & col("label").isNotNull())
    hashed = valid.withColumn(
        "draw", shiftrightunsigned(xxhash64("text"), 11) / float(1 << 53)
    )
    sample_keys = stage(
        hashed.select("label", "draw", octet_length("text").alias("size")).distinct()
    ).rows
    with_counts = join_lookup(
        sample_keys, sample_keys.groupBy("label").count(), ["label"]
    )
    candidates = with_counts.filter(
        col("draw") * col("count") < _OVERDRAW * limits.texts + _SPARE_DRAWS
    )
    thresholds = candidates.groupBy("label").agg(
        _sampling_threshold(limits).alias("last_draw")
    )
    sampled = join_lookup(hashed, thresholds, ["label"]).filter(
        col("draw") <= col("last_draw")
    )
    value_cols = [name for name in df.columns if name != "label"]
    return first_per_key(sampled, ["label", "draw"], value_cols, value_cols)


def sample_unlabelled(df: DataFrame, limits: SampleLimits) -> DataFrame:
    """Sample the non-empty texts with `sample_per_label`, assigning them all the same label."""
    return sample_per_label(df.withColumn("label", when(col("text") != "", 0)), limits)


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format. Row `i` is the slice `bounds[i]:bounds[i + 1]` of `columns` and `values`."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def zeros(cls, num_rows: int) -> SparseRows:
        """Return a matrix of `num_rows` empty rows."""
        return cls(
            np.zeros(num_rows + 1, np.int64),
            np.zeros(0, np.int32),
            np.zeros(0, np.float32),
        )

    @classmethod
    def counting(
        cls, rows: np.ndarray, columns: np.ndarray, num_rows: int, bits: int
    ) -> SparseRows:
        """Count the occurrences of each (row, column) pair in a matrix of shape `(num_rows, 2 ** bits)`."""
        dtype = np.uint32 if num_rows << bits < 1 << 32 else np.uint64
        flat_indices, counts = np.unique(
            rows.astype(dtype) << dtype(bits) | columns.astype(dtype),
            return_counts=True,
        )
        offsets = np.searchsorted(
            flat_indices, np.arange(num_rows + 1, dtype=dtype) << dtype(bits)
        )
        return cls(
            offsets,
            (flat_indices & dtype((1 << bits) - 1)).astype(np.int32),
            counts.astype(np.float32),
        )

    @classmethod
    def from_arrow(cls, array: pa.ChunkedArray) -> SparseRows:
        """Build a matrix from an Arrow column of type `SPARSE_ROW`."""
        columns, values = array.combine_chunks().flatten()
        offsets = lengths_to_offsets(columns.value_lengths().to_numpy())
        return cls(offsets, columns.flatten().to_numpy(), values.flatten().to_numpy())

    def to_arrow(self) -> pa.StructArray:
        """Convert to an Arrow array with one `SPARSE_ROW` value per row."""
        return struct_array(
            columns=list_array(self.columns, self.bounds),
            values=list_array(self.values, self.bounds),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __add__(self, other: SparseRows) -> SparseRows:
        if not len(self.values):
            return other
        rows = np.repeat(
            np.tile(np.arange(len(self)), 2), np.append(self.sizes, other.sizes)
        )
        columns = np.append(self.columns, other.columns)
        _, indices, inverse = np.unique(
            rows << 32 | columns, return_index=True, return_inverse=True
        )
        sums = np.bincount(inverse, np.append(self.values, other.values)).astype(
            np.float32
        )
        return SparseRows(
            rows[indices].searchsorted(np.arange(len(self) + 1)), columns[indices], sums
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of entries in each row."""
        return np.diff(self.bounds)

    def with_values(self, values: np.ndarray) -> SparseRows:
        """Return a matrix with the same sparsity pattern and the given values."""
        return SparseRows(
            self.bounds, self.columns, values.astype(np.float32, copy=False)
        )

    def unit_length(self) -> SparseRows:
        """Scale each row to unit L2 norm."""
        norms = np.sqrt(sum_segments(self.values**2, self.bounds))
        return self.with_values(self.values / np.repeat(norms, self.sizes))

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense vector or matrix."""
        if dense.ndim == 1:
            return sum_segments(self.values * dense.take(self.columns), self.bounds)
        product = np.zeros((len(self), dense.shape[1]), dense.dtype)
        for row, (start, end) in enumerate(pairwise(self.bounds.tolist())):
            product[row] = self.values[start:end] @ dense.take(
                self.columns[start:end], axis=0
            )
        return product

    def weighted_sum(self, weights: np.ndarray, num_columns: int) -> np.ndarray:
        """Return the weighted sum of the rows as a dense vector of length `num_columns`."""
        total = np.zeros(num_columns, np.float32)
        np.add.at(
            total,
            self.columns,
            self.values * np.repeat(weights.astype(np.float32), self.sizes),
        )
        return total


def softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    """Convert logits to probabilities that sum to 1 along `axis`."""
    exp_logits = np.exp(logits - logits.max(axis=axis, keepdims=True))
    return exp_logits / exp_logits.sum(axis=axis, keepdims=True)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimiser that updates one array in place with per-element step sizes (Kingma and Ba, 2015)."""

    _MEAN_DECAY, _SQUARE_DECAY, _EPSILON = 0.9, 0.99, 1e-9

    def __init__(self, weights: np.ndarray, learning_rate: float | np.ndarray) -> None:
        self._weights = weights
        self._rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        """Apply one gradient descent update to the weights."""
        self._steps += 1
        self._mean += (1 - self._MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - self._SQUARE_DECAY) * (gradient**2 - self._square)
        mean = self._mean / (1 - self._MEAN_DECAY**self._steps)
        rms = np.sqrt(self._square / (1 - self._SQUARE_DECAY**self._steps))
        self._weights -= self._rate * mean / (rms + self._EPSILON)
