"""File and directory utilities for the cluster's shared file system."""

import os
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

from coppice.session import is_single_machine

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
LOCAL_FOLDER_VARIABLE = "COPPICE_SCRATCH_DIR"


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared root, which is the session's checkpoint directory.

    It is optional only in local mode, which falls back to ``COPPICE_SCRATCH_DIR`` and then to the warehouse
    directory.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_machine(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    return os.environ.get(LOCAL_FOLDER_VARIABLE) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared root."""
    return f"{get_shared_root(spark)}/coppice/{purpose}-{uuid.uuid4().hex}"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a scratch directory and delete only that directory on exit."""
    folder = new_scratch_path(spark, purpose)
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of everything matching a path or glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    matches = file_system.globStatus(hadoop_path) or []
    return sum(
        file_system.getContentSummary(match.getPath()).getLength() for match in matches
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within one file system. The target must not exist."""
    file_system, target_path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"Could not move {source} to {target}.")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()
