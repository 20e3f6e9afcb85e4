"""Input tables for a text corpus, each stored as a Parquet file or directory under one data directory.

| Table           | Columns                                    |
| --------------- | ------------------------------------------ |
| `documents`     | `doc_id`, `text`, `lang`, and any others   |
| `labels`        | `doc_id`, `toxic` (0 or 1)                 |
| `benchmark`     | `item_id`, `text`                          |
| `conversations` | `conv_id`, `turn`, `role`, `text`          |
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citelake.sources.inputs import input_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table with all its columns."""
    return spark.read.parquet(input_path(data_dir, name))
