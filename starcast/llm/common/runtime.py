"""Running Arrow functions on executors, and materializing intermediate results."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.sources import filesystem
from starcast.workspace import (
    materialize,
    get_run_folder,
    new_scratch_path,
    scratch_scope,
)

_PACKAGE = "starcast"
_SHIP_LOCK = threading.Lock()
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage, and clean up the shuffle files used to compute it.

    A multi-step job then only needs local disk for its largest shuffle, not for all of them.
    """
    with _enable_shuffle_cleanup(df.sparkSession):
        return materialize(df)


def materialize_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``job``, and delete its intermediate tables."""
    path = new_scratch_path(spark, "table")
    with scratch_scope(spark), _enable_shuffle_cleanup(spark):
        result_df = job()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def map_columns(
    func: Callable[..., pa.Array], return_type: str, *columns: Column
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF, evaluating each row once.

    The UDF is marked nondeterministic only to stop Spark re-evaluating it in pushed-down filters.
    """
    _ship_library(SparkSession.active().sparkContext)

    def call(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    return F.arrow_udf(call, return_type).asNondeterministic()(*columns)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema,
) -> DataFrame:
    """Stream each partition's Arrow record batches through ``func``."""
    _ship_library(df.sparkSession.sparkContext)
    return df.mapInArrow(lambda batches: func(batches), schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each group of integer ``key``. The caller must bound the group size.

    The partition count is fixed, since a small input may still be compute-heavy. Consecutive keys
    go to consecutive partitions, as hash partitioning would overload some and leave others empty.
    """
    _ship_library(df.sparkSession.sparkContext)
    num_partitions = get_shuffle_partitions(df)
    assigned_df = df.withColumn(
        "_partition", F.pmod(key, F.lit(num_partitions)).cast("int")
    )
    grouped = assigned_df.repartitionById(num_partitions, "_partition").groupBy(
        "_partition", key
    )
    return grouped.applyInArrow(lambda group: func(group), schema)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _ship_library(sc: SparkContext) -> None:
    """Distribute this package so that Python workers can import it without installing it."""
    with _SHIP_LOCK:
        _ship_once(sc)


@cache
def _ship_once(sc: SparkContext) -> None:
    spark = SparkSession.active()
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(resources.files(_PACKAGE), _PACKAGE):
            archive.writestr(name, source.read_bytes())
    path = f"{get_run_folder(spark)}/{_PACKAGE}-{sc.applicationId}.zip"
    filesystem.write_bytes(spark, path, zip_buffer.getvalue())
    sc.addPyFile(path)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry
