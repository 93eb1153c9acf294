"""Connected components by repeated contraction (Lacki, Mirrokni and Wlodarczyk, 2018)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.common.runtime import map_batches, stored
from starcast.operators.joins import join_lookup_tables

# Contraction stops once at most this many edges remain; a single task labels the rest.
MAX_EDGES_PER_TASK = 500_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of the ``(left, right)`` edges with the smallest node in its component.

    In each round, every node is merged into the lowest-hash node among itself and its neighbours,
    which shrinks even a long chain by a constant factor. Adjacency lists are never collected and
    every round is materialized, so high-degree nodes and executor loss are both cheap to handle.
    """
    mappings = []
    edges_df = stored(edges_df.select("left", "right").filter("left != right"))
    while edges_df.count() > MAX_EDGES_PER_TASK:
        mappings.append(stored(_find_min_neighbours(edges_df, seed=len(mappings))))
        relabelled_df = _relabel_nodes(
            _relabel_nodes(edges_df, "left", mappings[-1]), "right", mappings[-1]
        )
        endpoints = F.least("left", "right").alias("left"), F.greatest(
            "left", "right"
        ).alias("right")
        edges_df = stored(
            relabelled_df.filter("left != right").select(*endpoints).distinct()
        )
    labels_df = stored(
        map_batches(
            edges_df.coalesce(1),
            _label_remaining_components,
            "node long, component long",
        )
    )
    if not mappings:
        return labels_df
    for mapping_df in reversed(mappings):
        # A contracted node with no remaining edges is its own component. Its label is a node of
        # that component, so it can't collide with another component's label.
        labels_df = stored(_relabel_nodes(mapping_df, "component", labels_df))
    min_nodes_df = (
        labels_df.groupBy("component").agg(F.min("node")).toDF("node", "component")
    )
    return stored(_relabel_nodes(labels_df, "component", stored(min_nodes_df)))


def local_components(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to ``count - 1``."""
    roots = np.arange(count)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _find_min_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    left_is_lower = F.xxhash64("left", F.lit(seed)) < F.xxhash64("right", F.lit(seed))
    candidates_df = edges_df.select(
        F.explode(F.array("left", "right")).alias("node"),
        F.when(left_is_lower, F.col("left")).otherwise(F.col("right")).alias("offer"),
    )
    min_neighbour = F.min_by("offer", F.xxhash64("offer", F.lit(seed)))
    return candidates_df.groupBy("node").agg(min_neighbour.alias("component"))


def _relabel_nodes(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its ``component`` from ``mapping_df``, if present."""
    lookup_df = mapping_df.select(
        F.col("node").alias(column), F.col("component").alias("_name")
    )
    joined_df = join_lookup_tables(df, {column: lookup_df}, spread_by=df.columns)
    return joined_df.withColumn(column, F.coalesce("_name", column)).select(df.columns)


def _label_remaining_components(batches):
    if batch_list := list(batches):
        edges = pa.Table.from_batches(batch_list)
        endpoints = np.stack([edges["left"].to_numpy(), edges["right"].to_numpy()])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = local_components(len(nodes), *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})
