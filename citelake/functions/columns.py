"""Helpers for handling arbitrary schemas and reusing column expressions."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Sequence
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, transform, xxhash64
from pyspark.sql.types import IntegralType


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise re-evaluate it at each reference in a lambda."""
    return get(transform(array(value), body), 0)


def built_once(builder: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize a large expression per Spark application, so that a stream doesn't rebuild it for each micro-batch."""
    cached_builder = lru_cache(lambda _context, *args: builder(*args))

    @wraps(builder)
    def wrapper(*args: Hashable) -> Column:
        return cached_builder(SparkContext.getOrCreate(), *args)

    return wrapper


def top_level_column(name: str) -> Column:
    """Reference a top-level column, escaping any dots or backticks in its name."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that doesn't collide with any column in `dfs`."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def are_integer_columns(df: DataFrame, names: Sequence[str]) -> bool:
    """Return whether all the named columns have an integral type."""
    return all(
        isinstance(field.dataType, IntegralType) for field in df.select(*names).schema
    )


def content_hash(df: DataFrame) -> Column:
    """Return a deterministic hash of the entire row. Columns containing maps or variants are hashed as strings."""
    unhashable_types = ("map<", "variant")
    values = [
        (
            top_level_column(name).cast("string")
            if any(type_name in dtype for type_name in unhashable_types)
            else top_level_column(name)
        )
        for name, dtype in df.dtypes
    ]
    return xxhash64(*values, *(value.isNull() for value in values))
