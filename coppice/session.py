"""Helpers for creating and configuring a SparkSession and running independent actions concurrently."""

import re
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Unattended jobs disable the Spark UI and debugging details, but cache generated code for reuse.
HEADLESS_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # With whole-stage codegen, the JVM recompiles a scan of all 54 features whenever another column hits its
    # first null. Operators below this width are still fused; wider ones get their own small methods.
    "spark.sql.codegen.maxFields": "50",
    # Keep one writer open per subset or class so that tasks don't have to sort wide rows before writing.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

# Config required for a full scan of all features, regardless of how the session was created.
WIDE_PASS_SETTINGS = {
    "spark.sql.codegen.maxFields": HEADLESS_SETTINGS["spark.sql.codegen.maxFields"],
    # The JVM interprets longer methods instead of JIT-compiling them, which is several times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Arrow batches are otherwise limited by row count, and a single row of packed examples takes megabytes.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20),
}


def start_session(app_name: str = "coppice") -> SparkSession:
    """Get or create the session for a CLI job. Master, memory and directories are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=HEADLESS_SETTINGS)
        .getOrCreate()
    )


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for unset config keys and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply settings for unset config keys, unsetting each when the last thread using it exits."""
    # Stored on the session: module globals are serialized to tasks with their functions, and locks can't be pickled.
    lock, ref_counts = vars(spark).setdefault(
        "_coppice_setting_users", (threading.Lock(), Counter())
    )
    with lock:
        applied_keys = set_defaults(spark, settings)
        acquired_keys = [
            key for key in settings if key in applied_keys or ref_counts[key]
        ]
        ref_counts.update(acquired_keys)
    try:
        yield
    finally:
        with lock:
            ref_counts.subtract(acquired_keys)
            for key in acquired_keys:
                if not ref_counts[key]:
                    spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context, unless it is already cached. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def over_all_cores(rows: DataFrame) -> DataFrame:
    """Ensure at least one partition per core. Use only where the result does not depend on partitioning."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores) if rows.rdd.getNumPartitions() < num_cores else rows
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run actions concurrently so that small stages can use otherwise idle cores.

    Returns results in input order. Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
