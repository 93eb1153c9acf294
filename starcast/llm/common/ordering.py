"""Distributed prefix sums over globally ordered rows, without a single-partition bottleneck."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.common.arrays import lengths_to_offsets
from starcast.llm.common.runtime import map_batches, stored


def add_global_offsets(
    df: DataFrame, order_by: Sequence[str], size_col: str
) -> DataFrame:
    """Add ``position``: the sum of ``size_col`` over all preceding rows in ``order_by`` order.

    Rows are materialized with a row id, and only their keys are range-partitioned and sorted. The
    id is a tie-breaker that is stable across task retries, so duplicate sort keys spread over many
    partitions. One total per partition is collected and broadcast.
    """
    indexed_df = stored(df.withColumn("_row", F.monotonically_increasing_id()))
    sorted_df = indexed_df.repartitionByRange(*order_by, "_row").sortWithinPartitions(
        *order_by, "_row"
    )
    sizes_df = sorted_df.select("_row", F.col(size_col).cast("long").alias("size"))
    offsets_df = stored(
        map_batches(
            sizes_df,
            _add_partition_offsets,
            "_row long, size long, range long, offset long",
        )
    )
    totals = (
        offsets_df.groupBy("range")
        .agg(F.sum("size").alias("size"))
        .toArrow()
        .sort_by("range")
    )
    partition_starts = {
        "range": totals["range"],
        "start": lengths_to_offsets(totals["size"].to_numpy())[:-1],
    }
    positions_df = offsets_df.join(
        F.broadcast(df.sparkSession.createDataFrame(pa.table(partition_starts))),
        "range",
    )
    result_df = indexed_df.join(
        positions_df.selectExpr("_row", "start + offset AS position"), "_row"
    )
    return result_df.drop("_row")


def _add_partition_offsets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    running_total = 0
    for batch in batches:
        offsets = running_total + lengths_to_offsets(batch["size"].to_numpy())
        running_total = offsets[-1]
        batch = batch.append_column(
            "range", pa.array(np.full(len(batch), partition_id))
        )
        yield batch.append_column("offset", pa.array(offsets[:-1]))
