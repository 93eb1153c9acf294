"""Tiled top-k search of a sharded vector table against blocks of queries."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.llm.common.arrays import from_list_array
from starcast.llm.common.rows import deduplicate_by_key
from starcast.llm.common.runtime import map_groups

# Target number of queries per block, reduced if the block would exceed the component limit.
QUERY_BLOCK_ROWS = 2**14
MAX_BLOCK_COMPONENTS = 2**22


def select_finite_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` (as doubles) from rows with an id and a finite vector.

    Valid rows are deduplicated by id, keeping the vector that sorts last.
    """
    vectors = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    return deduplicate_by_key(
        vectors.filter(F.col("vec_id").isNotNull() & is_finite), *vectors.columns
    )


def hash_partition_vectors(
    vectors: DataFrame, name: str, rows_per_partition: int
) -> tuple[DataFrame, int]:
    """Return ``vectors`` with a partition id in column ``name``, and the number of partitions.

    Rows are hashed by id, so that duplicate vectors are spread across all partitions.
    """
    row_count, max_dim = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    target_rows = max(
        min(rows_per_partition, MAX_BLOCK_COMPONENTS // (max_dim or 1)), 1
    )
    partition_count = max(-(-row_count // target_rows), 1)
    return (
        vectors.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(partition_count))),
        partition_count,
    )


def search_shards(
    shards: DataFrame,
    shard_count: int,
    queries: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    k: int,
    score_type: str = "double",
) -> DataFrame:
    """Run ``search_fn(shard, queries)`` on every shard and return the top ``k`` results per query.

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the
    smaller id. Neither side is broadcast: each tile pairs one shard with one block of queries.
    """

    def search_tile(tile: pa.Table) -> pa.Table:
        is_query = tile["is_query"]
        shard = tile.filter(pc.invert(is_query))
        block = tile.filter(is_query)
        return search_fn(shard, block) if len(shard) and len(block) else pa.table({})

    def explode_range(count: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))

    blocks, block_count = hash_partition_vectors(queries, "block", QUERY_BLOCK_ROWS)
    replicated = shards.withColumns(
        {"block": explode_range(block_count), "is_query": F.lit(False)}
    ).unionByName(
        blocks.withColumns(
            {"shard": explode_range(shard_count), "is_query": F.lit(True)}
        ),
        True,
    )
    tiles = replicated.withColumn("tile", F.col("shard") * block_count + F.col("block"))
    schema = f"query_id long, vec_id long, score {score_type}"
    candidates = map_groups(tiles, "tile", search_tile, schema)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's embeddings to matrix rows, zero-padded to a common width."""
    flattened = [from_list_array(table["embedding"]) for table in tables]
    width = max(lengths.max(initial=1) for lengths, _ in flattened)
    matrices = [np.zeros((len(table), width)) for table in tables]
    for matrix, (lengths, components) in zip(matrices, flattened):
        matrix[np.arange(width) < lengths[:, None]] = components
    return matrices
