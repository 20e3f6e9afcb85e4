"""Bloom filtering to drop non-matching rows before a join shuffles them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    xxhash64,
)

from citelake.functions.columns import unique_column_name
from citelake.schemas import validate_schema, select_fields
from citelake.session import get_broadcast_threshold

# Blocked Bloom filter: each key sets a few bits in one 64-bit word. The false positive rate at this load is about 1%.
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 5
_WORD_ROW_BYTES = 24


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, max_keys: int, key: str
) -> DataFrame:
    """Keep the rows whose `key` is in `keys_df`, plus a few false positives, without shuffling `df`.

    `max_keys` is an upper bound on the row count of `keys_df`. The filter is a table capped to fit in a broadcast,
    so too many keys only raise the false positive rate.
    """
    validate_schema(keys_df, select_fields(df.schema, key))
    num_words = max(
        1,
        min(
            max_keys // _KEYS_PER_WORD,
            get_broadcast_threshold(df.sparkSession) // _WORD_ROW_BYTES,
        ),
    )
    word_col, bits_col = (unique_column_name(name, df) for name in ("_word", "_bits"))
    word_index = pmod(xxhash64(key), lit(num_words))
    # `shiftleft` uses only the lowest six bits of the shift distance, so the hash needs no modulo.
    bit_masks = (
        call_function("shiftleft", lit(1).cast("long"), F.hash(key, lit(seed)))
        for seed in range(_BITS_PER_KEY)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bit_masks)
    bloom_df = keys_df.groupBy(word_index.alias(word_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    joined_df = df.withColumn(word_col, word_index).join(broadcast(bloom_df), word_col)
    return joined_df.filter(col(bits_col).bitwiseAND(mask) == mask).drop(
        word_col, bits_col
    )
