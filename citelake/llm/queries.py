"""Queries that run each operator on a full table in a data directory, using production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from citelake.llm import (
    decontamination,
    language,
    packing,
    pii,
    quality,
    sharding,
    simhash,
    toxicity,
)
from citelake.llm.inputs import read_table
from citelake.llm.pii_patterns import PATTERN_KINDS
from citelake.sources.inputs import ensure_min_parallelism

TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
DOCUMENT_LIMITS = packing.SequenceLimits(
    tokens=1024, segments=64, loss_tokens=1024, fill_gaps_from=16
)
SHARDS = 40


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(read_table(spark, data_dir, "documents"))


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def pack_document_segments(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents and return one row per segment, with its position, its token `ids` and their checksum."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    sequences = packing.pack_documents(
        docs, tokenizer_file, END_OF_DOCUMENT, DOCUMENT_LIMITS
    )
    segments = packing.unpack(sequences)
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment after packing into sequences of 1,024 tokens."""
    return pack_document_segments(_read_documents(spark, data_dir)).drop("ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are `held_out` of training to measure accuracy."""
    docs = _read_documents(spark, data_dir)
    held_out = _fold_id(4).eqNullSafe(2)
    predictions = language.identify_languages(
        docs, language.fit_languages(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.assign_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and `keep` flag, using a model fitted on the unlabelled corpus."""
    docs = _read_documents(spark, data_dir)
    return quality.score_quality(docs, quality.fit_quality_model(docs)).select(
        "doc_id", "weak_label", "score", "keep"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with benchmark text, with a digest of the matched benchmark items."""
    overlap_df = decontamination.find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_count = size("items").cast("long").alias("n_items")
    digest = sha2(array_join("items", ","), 256).alias("items_sha256")
    return overlap_df.select(
        "doc_id", "n_words", "n_hit", item_count, digest, "contaminated"
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. A fifth of the documents are `held_out` of training to measure accuracy."""
    held_out = _fold_id(5).eqNullSafe(0)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = toxicity.fit_toxicity_model(
        toxicity.sample_labelled_texts(read_table(spark, data_dir, "documents"), labels)
    )
    scored_df = toxicity.score_toxicity(_read_documents(spark, data_dir), model)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def _format_spans(spans: Column) -> Column:
    entries = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(entries, ",")


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the pattern-matched spans."""
    tagger = pii.bootstrap_tagger(read_table(spark, data_dir, "documents"))
    tagged_df = pii.find_personal_data(_read_documents(spark, data_dir), tagger)
    matched_df = tagged_df.withColumn(
        "matched", F.filter("spans", lambda span: span["by_pattern"])
    )
    counts = [
        (size("matched") - size(array_remove("matched.kind", kind)))
        .cast("long")
        .alias(f"n_{kind}")
        for kind in PATTERN_KINDS
    ]
    digest = sha2(_format_spans(col("matched")), 256).alias("base_sha256")
    return matched_df.select(
        "doc_id", *counts, digest, _format_spans(col("spans")).alias("spans")
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after a deterministic shuffle, with its size and text checksum.

    Shards are balanced by row count, so `law` is `rows`. They are not meant to grow, so `grown_shard` is null.
    """
    sharded_df = sharding.assign_shards(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), SHARDS
    )
    text = coalesce("text", lit(""))
    return sharded_df.select(
        "doc_id",
        (octet_length(text).cast("long") + 16).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
