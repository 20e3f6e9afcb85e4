"""Test that the permutation round-trips exactly and that shard assignment agrees with a local sort."""

from __future__ import annotations

import re
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from citelake.llm.queries import SHARDS, shuffled_shards
from citelake.llm.sharding import (
    KeyRanges,
    Permutation,
    assign_shards,
    assign_stored_shards,
    row_number_at,
    write_shards,
)
from tests.comparing import get_physical_plan, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_long_text,
    table,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string"


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 4097, 20_000])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permuted_df = spark.range(size).withColumn(
        "position", Permutation(size, 5).apply(col("id"))
    )
    ids, positions, restored_ids = permuted_df.withColumn(
        "back", Permutation(size, 5).invert(col("position"))
    ).toArrow()
    assert sorted(positions.to_pylist()) == restored_ids.to_pylist() == ids.to_pylist()


def test_large_permutation_is_uncorrelated_with_input_and_across_seeds(spark):
    size = 10**15 + 3
    positions = (
        Permutation(size, seed).apply(col("id")).alias(f"seed {seed}")
        for seed in (1, 2)
    )
    columns = np.array(spark.range(5000).select("id", *positions).collect()).T
    assert 0 <= columns.min() and 0.99 * size < columns.max() < size
    assert np.abs(np.corrcoef(columns) - np.eye(3)).max() < 0.05


@pytest.mark.parametrize("hot", [0, 700])
def test_shard_assignment_depends_on_ids_not_partitioning(
    spark, spark_as_if_large, hot
):
    rows = [
        (doc_id, "text") for doc_id in Random(17).sample(range(-(10**18), 10**18), 1000)
    ]
    rows += [(doc_id, text) for doc_id in (None, 7) for text in EDGE_CASE_TEXTS] + [
        (7, "copy")
    ] * hot
    baseline_df = assign_shards(table(spark, DOCUMENT_SCHEMA, rows), 6, seed=3)
    repartitioned_df = assign_shards(
        table(spark_as_if_large, DOCUMENT_SCHEMA, reversed(rows)).repartition(5),
        6,
        seed=3,
    )
    assigned_rows = baseline_df.orderBy("row_number").collect()
    assert assigned_rows == repartitioned_df.orderBy("row_number").collect()
    assert [row.doc_id for row in assigned_rows] == [None] * 10 + sorted(
        doc_id for doc_id, _ in rows if doc_id is not None
    )
    assert sorted((row.slot, row.shard) for row in assigned_rows) == [
        divmod(position, 6) for position in range(len(rows))
    ]
    assert baseline_df.filter(
        row_number_at(col("shard"), col("slot"), len(rows), 6, 3) != col("row_number")
    ).isEmpty()


def test_preserves_other_columns_and_uses_one_shuffle_without_python_udfs(spark):
    docs_df = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, generate_long_text()])
    ).withColumn("shard", lit("old"))
    assigned_df = assign_shards(docs_df, 40)
    plan = get_physical_plan(assigned_df)
    assert len(re.findall(r"\) Exchange", plan)) == 1 and not re.search(
        "Python|Arrow|SinglePartition", plan
    )
    assert (
        assigned_df.drop("row_number", "shard", "slot").orderBy("doc_id").collect()
        == docs_df.drop("shard").collect()
    )
    assert assign_shards(make_documents(spark, []), 40).collect() == []


def test_sampled_ranges_balance_unevenly_spaced_keys(spark):
    keys_df = spark.range(200_000).select((col("id") * col("id")).alias("key"))
    sizes = [
        size
        for _, size in keys_df.groupBy(KeyRanges.of(keys_df, "key").number)
        .count()
        .collect()
    ]
    assert sum(sizes) == 200_000 and len(sizes) < 200 and max(sizes) < 200_000 / 32


def test_stored_table_is_numbered_without_shuffle_regardless_of_file_splits(
    spark, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, *["copy"] * 300, *map(str, range(700))]
    for name, file_texts in {"b": texts[600:], "a": texts[:600], "c": []}.items():
        columns = dict.fromkeys(
            ("text", "count", "_metadata", "_file", "_index"),
            pa.array(file_texts, pa.string()),
        )
        pq.write_table(
            pa.table(columns), tmp_path / f"{name}.parquet", row_group_size=50
        )
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    baseline_df, small_split_df = (
        assign_stored_shards(session, str(tmp_path), 6, seed=3)
        for session in (spark, small_split_session)
    )
    assert not re.search(r"\) Exchange|Python|Arrow", get_physical_plan(baseline_df))
    assigned_rows = baseline_df.orderBy("row_number").collect()
    assert assigned_rows == small_split_df.orderBy("row_number").collect()
    assert [row[:5] for row in assigned_rows] == [(text,) * 5 for text in texts]
    assert sorted((row.slot, row.shard) for row in assigned_rows) == [
        divmod(position, 6) for position in range(len(texts))
    ]
    assert assign_stored_shards(spark, str(tmp_path / "c.parquet"), 6).collect() == []


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    assigned_df = assign_shards(make_documents(spark, map(str, range(100))), 3)
    write_shards(assigned_df, str(tmp_path / "shards"), slots_per_file=10)
    for row in assigned_df.collect():
        (file,) = Path(
            tmp_path, "shards", f"shard={row.shard}", f"shard_part={row.slot // 10}"
        ).glob("*.parquet")
        assert pq.read_table(file)["text"][row.slot % 10].as_py() == row.text


def test_sample_shards_are_balanced(spark, sample_dir):
    assignments = rows_of(shuffled_shards(spark, sample_dir), "slot", "shard")
    assert (
        sorted(assignments)
        == [divmod(position, SHARDS) for position in range(len(assignments))]
        != []
    )
