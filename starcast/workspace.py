"""Persist intermediate results to shared storage so that they survive executor loss."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from starcast.sources import filesystem

MAX_CONCURRENT_ACTIONS = 8

_RUN_NAME = f"starcast-{uuid.uuid4().hex}"
_scope_name = ContextVar("scope_name", default="unscoped")
_created_folders: set[str] = set()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's configured checkpoint folder, falling back to its warehouse folder."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    use_warehouse_dir = not checkpoint_dir or _RUN_NAME in checkpoint_dir
    return (
        spark.conf.get("spark.sql.warehouse.dir")
        if use_warehouse_dir
        else checkpoint_dir
    )


def get_run_folder(spark: SparkSession) -> str:
    """Return this run's subfolder of the shared folder. It is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/{_RUN_NAME}"
    if folder not in _created_folders:
        filesystem.create_temp_folder(spark, folder)
        _created_folders.add(folder)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the current scratch scope."""
    return f"{get_run_folder(spark)}/{_scope_name.get()}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch folder within the ``with`` block and delete it on exit.

    DataFrames backed by that folder can no longer be read after the block exits.
    """
    name = f"scope-{uuid.uuid4().hex}"
    folder = f"{get_run_folder(spark)}/{name}"
    token = _scope_name.set(name)
    try:
        yield
    finally:
        _scope_name.reset(token)
        filesystem.remove_temp_folder(spark, folder)


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, to avoid recomputing it on reuse.

    Downstream reads benefit from column pruning, and joins are planned from the table's actual
    size. Filters on the ``partition_by`` columns, which should have low cardinality, benefit from
    partition pruning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path, partitionBy=partition_by or None)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate the lineage of ``df``, preserving its partitions and their row order."""
    get_run_folder(df.sparkSession)
    return df.checkpoint()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Any], Any],
    items: Iterable,
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list:
    """Apply a Spark action to each item using up to ``max_workers`` threads; return results in order."""
    get_run_folder(spark)
    with ThreadPoolExecutor(min(max_workers, MAX_CONCURRENT_ACTIONS)) as pool:
        # Each action gets its own copy of the caller's scratch scope, job group and tags.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
