"""Helpers for building small test corpora. All texts in these tests are synthetic."""

from __future__ import annotations

import tracemalloc
from collections.abc import Callable, Iterable, Sequence
from random import Random
from unittest.mock import patch

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from citelake.llm import blocks

SYLLABLES = "ta re mi lo sun ker bal dor wen ith ash ol pra vin cu".split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "ÀÉ Straße İstanbul ǅ 字幕 😀😀 é no break wide　 end  x",
    "nul\x00inside\x1cand\x7fcontrols\x85too",
    "12345 67.89 !!! ???",
    "\n\nblank lines\n\n\n  around  \r\n",
    "same " * 40,
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "label draw size count score verdict fingerprint identity first rows found spans ids loss_mask row content "
    "place key range _identity _found _redacted _position _text_digest _shard _shards _key_hash dotted.name"
).split()


def generate_prose(
    rng: Random, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate sentences of synthetic words, separated by spaces or newlines."""
    sentences = []
    while num_words > 0:
        length = min(num_words, rng.randint(6, 14))
        sentence = " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(length)
        )
        sentences.append(sentence.capitalize() + rng.choice([". ", ". ", ".\n"]))
        num_words -= length
    return "".join(sentences).strip()


def generate_long_text() -> str:
    """Generate a text that exceeds the block size."""
    return generate_prose(Random(99), 200_000)


def run_with_passage_size(
    block_fn: Callable[[blocks.Block], object],
    texts: Sequence[str | None],
    passage_bytes: int,
):
    """Apply `block_fn` to a block of `texts` with `PASSAGE_BYTES` patched to `passage_bytes`."""
    with patch.object(blocks, "PASSAGE_BYTES", passage_bytes):
        return block_fn(blocks.Block.of(pa.array(texts, pa.string())))


def measure_memory_per_byte(block_fn: Callable[[blocks.Block], object]) -> float:
    """Return the peak memory growth of `block_fn` per additional byte of a text spanning many passages."""
    text = generate_prose(Random(98), 20_000)
    peaks = []
    for repeated_text in (5 * text, 10 * text):
        tracemalloc.start()
        run_with_passage_size(block_fn, [repeated_text], len(text) // 2)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    return (peaks[1] - peaks[0]) / (5 * len(text))


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(3)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        lit(name).alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.select("*", *extra_columns, create_map(lit("a"), lit(1)).alias("tags"))


def collect_by_id(df: DataFrame, column: str) -> dict:
    return dict(df.select("doc_id", column).collect())
