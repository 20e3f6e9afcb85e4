"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT

Each stage takes the session, the previous stage's output and the data folder. All stages except the last
preserve their input columns. Handling of nulls, ties and duplicate rows is documented on the operator that
each stage calls. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from citelake.llm import decontamination, language, pii, queries, simhash
from citelake.llm.inputs import read_table
from citelake.session import start_session
from citelake.sources.inputs import ensure_min_parallelism
from citelake.sources.scratch import stage_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit language profiles on the `lang` labels, and drop documents that have no letters or match no profile."""
    docs = ensure_min_parallelism(docs)
    return language.drop_unknown_languages(docs, language.fit_languages(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each cluster of SimHash fingerprints linked by a Hamming distance of at most 2."""
    return simhash.drop_near_duplicates(
        ensure_min_parallelism(docs), simhash.SimHashSettings(shingle_words=3, radius=2)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the `benchmark` table."""
    return decontamination.drop_contaminated(
        ensure_min_parallelism(docs), read_table(spark, data_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with a placeholder for its type, such as `[EMAIL]`. No documents are dropped."""
    return pii.redact_personal_data(
        ensure_min_parallelism(docs), pii.bootstrap_tagger(docs)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences, returning one row per segment with its position and token ids."""
    return queries.pack_document_segments(ensure_min_parallelism(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `data_dir`.

    Each stage's output is written as Parquet to the shared checkpoint folder and read back, so losing an executor
    recomputes at most part of one stage. Each output is deleted once the next one is written.
    """
    docs = read_table(spark, data_dir, "documents")
    previous_output = None
    for _, stage_fn in STAGES:
        stage_output = stage_table(stage_fn(spark, docs, data_dir))
        if previous_output:
            previous_output.discard()
        docs = stage_output.rows
        previous_output = stage_output
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()
    run(start_session("corpus-pipeline"), arguments.data).write.parquet(
        arguments.output
    )
