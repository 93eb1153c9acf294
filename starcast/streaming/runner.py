"""Read tables as streams and write micro-batches to a store with exactly-once semantics."""

import posixpath
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starcast.sources import filesystem
from starcast.sources.schemas import Table
from starcast.sources.store import Store
from starcast.workspace import scratch_scope

# Cap the micro-batch size so that an interruption while processing a backlog loses little work.
MAX_BYTES_PER_BATCH = 64 * 2**30
# Exact distinct counts retain their keys indefinitely, so keep streaming state on disk.
ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_QUERY_START_LOCK = threading.Lock()


def read_stream(
    spark: SparkSession, path: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet folder or single file as a stream, using ``table``'s schema."""
    reader = spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    if not filesystem.is_folder(spark, path):
        # The file source accepts a single file only when its path is a glob pattern.
        parent_folder, file_name = posixpath.split(path)
        path = posixpath.join(parent_folder, f"{{{file_name}}}")
    return reader.parquet(path)


def flag_new_groups(
    stream_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate for update mode, setting ``is_new`` in the first micro-batch a group appears in.

    This replaces ``dropDuplicates``, which would shuffle all duplicates of a row to one task;
    partial aggregation combines them before the shuffle. In a streaming query,
    ``current_timestamp`` is the micro-batch timestamp, which stays the same on replay.
    """
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    timestamped_df = stream_df.withColumn("batch_time", F.current_timestamp())
    return timestamped_df.groupBy(*keys).agg(*aggregates, is_new)


def write_to_store(
    stream_df: DataFrame,
    path: str,
    query_name: str,
    stage_batch: Callable[[Store, DataFrame], Store],
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that publishes the changes staged by ``stage_batch`` for each micro-batch.

    Writes are idempotent: the batch ID is committed with the data, so a batch replayed after a
    restart is skipped. State is kept in RocksDB unless the session sets a state store provider.
    """
    spark = stream_df.sparkSession
    progress_property = get_progress_property_name(query_name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store.open(spark, path)
        if batch_id <= store.properties.get(progress_property, -1):
            # Stateful operators only commit their state once the batch has been computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(spark):
            stage_batch(store, batch_df).with_properties(
                **{progress_property: batch_id}
            ).publish()

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    with _apply_default_settings(spark, ROCKSDB_STATE_STORE_SETTINGS):
        return start(writer, path, query_name, interval)


def get_progress_property_name(query_name: str) -> str:
    """Return the name of the store property that holds the query's last published batch ID."""
    return f"last_batch_of_{query_name}"


def start(
    writer: DataStreamWriter, path: str, query_name: str, interval: str | None
) -> StreamingQuery:
    """Start a query that checkpoints under ``path``, so it can resume after a restart.

    With a trigger ``interval`` such as ``"1 minute"``, it runs until stopped. Otherwise it
    processes all available data and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start(
        checkpointLocation=f"{path}/_progress/{query_name}"
    )


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which a query copies when it starts."""
    with _QUERY_START_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
