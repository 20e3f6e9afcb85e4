"""Spark session creation, library configuration and concurrent job execution."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.citelake.broadcastBytes"
ROWS_PER_SHARD_KEY = "spark.citelake.rowsPerShard"

# The default broadcast threshold is the smallest heap divided by this ratio, capped at `_MAX_BROADCAST_BYTES`.
_HEAP_TO_BROADCAST_RATIO = 64
_MAX_BROADCAST_BYTES = 128 * 1024 * 1024
_HEAP_CONFIG_KEYS = ("spark.driver.memory", "spark.executor.memory")

Result = TypeVar("Result")


def start_session(app_name: str = "citelake") -> SparkSession:
    """Get or create a session for the CLI. Master, memory and partition settings come from `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _parse_heap_bytes(size: str) -> int:
    amount, unit = re.match(r"\s*(\d+)([bkmgt]?)", size.lower()).groups()
    return int(amount) * 1024 ** "bkmgt".index(unit or "m")


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in uncompressed bytes."""
    if configured := spark.conf.get(BROADCAST_BYTES_KEY, None):
        return int(configured)
    heap_keys = _HEAP_CONFIG_KEYS[:1] if is_local(spark) else _HEAP_CONFIG_KEYS
    smallest_heap = min(
        _parse_heap_bytes(spark.conf.get(key, "1g")) for key in heap_keys
    )
    return min(smallest_heap // _HEAP_TO_BROADCAST_RATIO, _MAX_BROADCAST_BYTES)


def get_rows_per_shard(spark: SparkSession) -> int:
    """Return the row count above which a join key is salted across several tasks."""
    return int(spark.conf.get(ROWS_PER_SHARD_KEY, "20000"))


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count for shuffles that adaptive execution cannot size: streaming state and fan-outs."""
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def unless_set(spark: SparkSession, defaults: Mapping[str, object]) -> Iterator[None]:
    """Temporarily apply `defaults` to the config keys that are not already set in the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, str(defaults[key]))
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def clone_session(spark: SparkSession, overrides: Mapping[str, object]) -> SparkSession:
    """Clone `spark` with config `overrides`, without affecting concurrent jobs in the original session."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            # A builder can leave application-level configs in a session, and Spark rejects setting those at runtime.
            with suppress(AnalysisException):
                session.conf.set(key, value)
    for key, value in overrides.items():
        session.conf.set(key, str(value))
    return session


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run a few independent jobs concurrently, so that one job's straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
