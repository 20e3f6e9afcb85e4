"""Tests for the pipeline from raw documents to packed sequences. The email address in the test data is fictitious."""

from __future__ import annotations

from random import Random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from citelake.sources.inputs import input_path
from tests.comparing import rows_of
from tests.llm.corpus import (
    collect_by_id,
    generate_long_text,
    generate_prose,
    table,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = generate_prose(Random(18), 30)


def write_data_folder(spark, folder, rows) -> str:
    with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows)).write.parquet(
        input_path(str(folder), "documents")
    )
    table(spark, "item_id long, text string", [(1, QUESTION)]).write.parquet(
        input_path(str(folder), "benchmark")
    )
    return str(folder)


@pytest.fixture(scope="module")
def texts() -> dict:
    clean_texts = {
        doc_id: generate_prose(Random(doc_id), doc_id) for doc_id in range(100, 160)
    }
    return clean_texts | {
        1: None,
        2: "",
        3: generate_prose(Random(3), 100, "αβ γη δο λυ μα ξε".split()),
        4: f"{generate_prose(Random(4), 50)} {QUESTION.upper()}",
        5: f"{generate_prose(Random(5), 80)} Write to ada@lab.example",
        6: generate_long_text(),
        200: clean_texts[100].upper(),
        None: generate_prose(Random(7), 90),
    }


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, texts) -> str:
    rows = [
        (doc_id, text, "xx" if (doc_id or 0) >= 100 else None, None, 0)
        for doc_id, text in texts.items()
    ]
    return write_data_folder(
        spark, tmp_path_factory.mktemp("corpus"), rows + rows[1:2] * 30
    )


def test_each_stage_drops_expected_documents_and_preserves_schema(
    spark, folder, texts, tmp_path
):
    docs_df, dropped_ids = spark.read.parquet(input_path(folder, "documents")), {}
    for name, stage_fn in corpus_pipeline.STAGES[:-1]:
        stage_fn(spark, docs_df, folder).write.parquet(str(tmp_path / name))
        input_df, docs_df = docs_df, spark.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids[name] = (
            collect_by_id(input_df, "lang").keys()
            - collect_by_id(docs_df, "lang").keys()
        )
    assert dropped_ids == {
        "language_id": {1, 2, 3},
        "near_dedup": {200},
        "decontamination": {4},
        "pii": set(),
    }
    changed = {
        doc_id: text[-16:]
        for doc_id, text in rows_of(docs_df, "doc_id", "text")
        if text != texts[doc_id]
    }
    assert changed == {5: "Write to [EMAIL]"} and docs_df.count() == len(texts) - 5


def test_run_packs_exactly_the_retained_documents(spark, folder, texts, tokenizer_file):
    retained = {
        doc_id: text
        for doc_id, text in texts.items()
        if doc_id not in (1, 2, 3, 4, 200)
    }
    retained[5] = retained[5].replace("ada@lab.example", "[EMAIL]")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    token_counts_df = corpus_pipeline.run(spark, folder).groupBy("doc_id").sum("length")
    assert dict(token_counts_df.collect()) == {
        doc_id: len(tokenizer.encode(text)) + 1 for doc_id, text in retained.items()
    }


def test_empty_input_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [])).collect()
        == []
    )
