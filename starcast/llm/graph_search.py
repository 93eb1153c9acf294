"""Approximate cosine nearest-neighbour search on robust-pruned graphs (Subramanya et al., 2019).

Spark partitions the vectors into shards of bounded size and builds one graph per shard. The index
is an ordinary table. Each query searches every shard, and Spark merges the per-shard results.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.common import arrays
from starcast.llm.common.runtime import map_groups, stored
from starcast.llm.common.vectors import (
    hash_partition_vectors,
    select_finite_vectors,
    to_padded_matrices,
    search_shards,
)

# Number of search entry points. They are chosen at random so they don't all fall in one cluster.
_ENTRY_NODES = 16
# Search and pruning are vectorised over batches with about this many vector components in total.
_COMPONENTS_PER_BATCH = 2**13


@dataclass(frozen=True)
class GraphIndexSettings:
    """Parameters for building the graph index.

    Each node selects at most ``degree`` edges from a beam search of width ``build_width``. An edge
    is pruned if a selected neighbour is ``alpha`` times closer to its target than the node is.
    """

    degree: int = 32
    build_width: int = 48
    alpha: float = 1.2
    shard_rows: int = 2**13


def build_index(
    vectors: DataFrame, settings: GraphIndexSettings = GraphIndexSettings()
) -> DataFrame:
    """Build an index with one row per ``shard`` and ``node``, which can be saved like any table.

    Each node has an ``embedding``, the ``vec_ids`` in its shard that share that vector, and its
    ``neighbours``. Rows with a null id or vector, a zero vector, or a null or non-finite component
    are ignored. Rows are deduplicated by id. Shorter vectors are zero-padded.
    """
    shards, _ = hash_partition_vectors(
        _select_valid_vectors(vectors), "shard", settings.shard_rows
    )
    schema = "shard long, node long, embedding array<double>, vec_ids array<long>, neighbours array<int>"
    return stored(map_groups(shards, "shard", partial(_build_shard, settings), schema))


def search_index(
    index: DataFrame, queries: DataFrame, k: int, beam_width: int = 96
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours for each valid query, using beam search.

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score`` (cosine similarity in
    double precision). Ties go to the smaller id, and a query never matches its own id.
    """
    shard_count = (index.agg(F.max("shard")).first()[0] or 0) + 1
    search_fn = partial(_search_tile, k, max(beam_width, k + 1))
    return search_shards(
        index, shard_count, _select_valid_vectors(queries), search_fn, k
    )


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``approximate``, or 1 if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    hits = exact.select(join_keys).join(
        approximate.select(*join_keys, F.lit(1).alias("hit")), join_keys, "left"
    )
    return hits.agg(F.coalesce(F.avg(F.coalesce("hit", F.lit(0))), F.lit(1.0))).first()[
        0
    ]


class Graph:
    """A directed graph on unit vectors. In ``edges``, ``size`` is the sentinel for an empty slot."""

    def __init__(self, points: np.ndarray, max_degree: int):
        self.size = len(points)
        self.points = np.vstack([points, np.zeros(points.shape[1])])
        self.edges = np.full((self.size, max_degree), self.size)
        self.batch_rows = int(np.clip(_COMPONENTS_PER_BATCH // points.shape[1], 8, 128))

    @classmethod
    def build(cls, points: np.ndarray, settings: GraphIndexSettings) -> "Graph":
        """Insert the points in order, in batches that are small relative to the current graph."""
        # Spare slots let reverse edges accumulate, so that nodes are pruned less often.
        graph = cls(points, settings.degree + settings.degree // 2)
        inserted_count = 1
        while inserted_count < graph.size:
            batch_size = min(
                inserted_count // 4 + 1, graph.batch_rows, graph.size - inserted_count
            )
            nodes = np.arange(inserted_count, inserted_count + batch_size)
            _, visited = graph.search(
                points[nodes], settings.build_width, inserted_count
            )
            graph._prune(nodes, visited, settings)
            graph._add_reverse_edges(nodes, settings)
            inserted_count += batch_size
        for nodes in graph._batches(np.flatnonzero(graph.degrees() > settings.degree)):
            graph._prune(nodes, graph.edges[nodes], settings)
        return graph

    def degrees(self) -> np.ndarray:
        """Return the out-degree of each node."""
        return (self.edges < self.size).sum(axis=1)

    def search(
        self, queries: np.ndarray, beam_width: int, inserted_count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search per query. Return the final beams, nearest first, and expanded nodes.

        Entry points come from the first ``inserted_count`` nodes. Each search expands the nearest
        unexpanded node in its beam until none remain.
        """
        seen = np.zeros((len(queries), self.size + 1), bool)
        seen[:, self.size] = True
        beam = np.full((len(queries), beam_width), self.size)
        distances = np.full(beam.shape, np.inf)
        is_open = np.zeros(beam.shape, bool)
        active, expanded = np.arange(len(queries)), []
        candidates = np.tile(
            np.arange(min(inserted_count, _ENTRY_NODES)), (len(queries), 1)
        )
        while len(active):
            is_new = ~seen[active[:, None], candidates]
            seen[active[:, None], candidates] = True
            new_distances = np.where(
                is_new, self._distances(candidates, queries[active]), np.inf
            )
            merged = np.hstack([distances[active], new_distances])
            nearest = np.argsort(merged, axis=1, kind="stable")[:, :beam_width]
            nearest += np.arange(len(active))[:, None] * merged.shape[1]
            distances[active] = merged.take(nearest)
            beam[active] = np.hstack(
                [beam[active], np.where(is_new, candidates, self.size)]
            ).take(nearest)
            is_open[active] = np.hstack([is_open[active], is_new]).take(nearest)

            active = active[is_open[active].any(axis=1)]
            next_idx = is_open[active].argmax(axis=1)
            is_open[active, next_idx] = False
            expanded.append(np.full(len(queries), self.size))
            expanded[-1][active] = beam[active, next_idx]
            candidates = self.edges[beam[active, next_idx]]
        return beam, np.stack(expanded, axis=1)

    def _distances(self, nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Return the cosine distance (half squared L2) from each query to its row of ``nodes``."""
        return 1 - (self.points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]

    def _prune(
        self, nodes: np.ndarray, candidates: np.ndarray, settings: GraphIndexSettings
    ) -> None:
        """Link each node to its nearest candidates that are not occluded by a selected neighbour.

        A strict pass (``alpha`` = 1) runs before the relaxed one, so that long-range edges are
        selected before a dense cluster fills every slot.
        """
        distances = self._distances(candidates, self.points[nodes])
        order = np.argsort(distances, axis=1, kind="stable")
        candidates, distances = (
            np.take_along_axis(arr, order, 1) for arr in (candidates, distances)
        )
        candidate_points = self.points.take(candidates, axis=0)
        pairwise_distances = 1 - candidate_points @ candidate_points.transpose(0, 2, 1)
        is_available = candidates < self.size
        distance_to_selected = np.full(distances.shape, np.inf)
        degrees = np.zeros(len(nodes), np.int64)
        self.edges[nodes] = self.size
        for alpha in (1.0, settings.alpha):
            while True:
                is_eligible = is_available & (
                    alpha**2 * distance_to_selected > distances
                )
                rows = np.flatnonzero(
                    is_eligible.any(axis=1) & (degrees < settings.degree)
                )
                if not len(rows):
                    break
                selected = is_eligible[rows].argmax(axis=1)
                self.edges[nodes[rows], degrees[rows]] = candidates[rows, selected]
                degrees[rows] += 1
                is_available[rows, selected] = False
                distance_to_selected[rows] = np.minimum(
                    distance_to_selected[rows], pairwise_distances[rows, selected]
                )

    def _add_reverse_edges(
        self, nodes: np.ndarray, settings: GraphIndexSettings
    ) -> None:
        rows, slots = np.nonzero(self.edges[nodes] < self.size)
        targets = self.edges[nodes[rows], slots]
        unique_targets, counts = np.unique(targets, return_counts=True)
        reverse_edges = np.full((len(unique_targets), counts.max()), self.size)
        reverse_edges[np.arange(counts.max()) < counts[:, None]] = nodes[
            rows[np.argsort(targets)]
        ]
        candidates = np.sort(
            np.hstack([self.edges[unique_targets], reverse_edges]), axis=1
        )
        self.edges[unique_targets] = candidates[:, : self.edges.shape[1]]
        degrees = (candidates < self.size).sum(axis=1)
        for overfull in self._batches(np.flatnonzero(degrees > self.edges.shape[1])):
            self._prune(
                unique_targets[overfull],
                candidates[overfull, : degrees[overfull].max()],
                settings,
            )

    def _batches(self, items: np.ndarray) -> list[np.ndarray]:
        return [
            items[start : start + self.batch_rows]
            for start in range(0, len(items), self.batch_rows)
        ]


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    return select_finite_vectors(
        df.filter(F.exists("embedding", lambda component: component != 0))
    )


def _rescale_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scale rows exactly by powers of two to avoid overflow. Return them with their L2 norms."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    scaled = np.ldexp(matrix, -exponents)
    return scaled, np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _build_shard(settings: GraphIndexSettings, shard: pa.Table) -> pa.Table:
    ids = shard["vec_id"].to_numpy()
    vectors, inverse = np.unique(
        *to_padded_matrices(shard), axis=0, return_inverse=True
    )
    permutation = np.random.default_rng(0).permutation(len(vectors))
    vectors = vectors[permutation]
    row_to_node = np.argsort(permutation)[inverse.ravel()]
    graph = Graph.build(np.divide(*_rescale_rows(vectors)), settings)

    # Pruning can remove all of a node's in-edges. Link each node to the next to keep all reachable.
    next_nodes = np.arange(1, graph.size + 1)[:, None]
    edges = np.hstack(
        [np.where(graph.edges == next_nodes, graph.size, graph.edges), next_nodes]
    )
    is_edge = edges < graph.size
    columns = {
        "shard": shard["shard"][: graph.size],
        "node": np.arange(graph.size),
        "embedding": arrays.to_list_array(
            np.arange(graph.size + 1) * vectors.shape[1], vectors.ravel()
        ),
        "vec_ids": arrays.to_list_array(
            arrays.lengths_to_offsets(np.bincount(row_to_node)),
            ids[np.lexsort([ids, row_to_node])],
        ),
        "neighbours": arrays.to_list_array(
            arrays.lengths_to_offsets(is_edge.sum(axis=1)),
            edges[is_edge].astype(np.int32),
        ),
    }
    return pa.table(columns)


def _search_tile(
    k: int, beam_width: int, shard: pa.Table, queries: pa.Table
) -> pa.Table:
    shard = shard.sort_by("node")
    (vectors, norms), (query_vectors, query_norms) = map(
        _rescale_rows, to_padded_matrices(shard, queries)
    )
    degrees, neighbours = arrays.from_list_array(shard["neighbours"])
    graph = Graph(vectors / norms, degrees.max(initial=1))
    graph.edges[np.arange(graph.edges.shape[1]) < degrees[:, None]] = neighbours
    id_counts, ids = arrays.from_list_array(shard["vec_ids"])
    id_offsets = arrays.lengths_to_offsets(id_counts)
    capped_counts = np.minimum(id_counts, k + 1)

    batches = np.array_split(
        query_vectors / query_norms, -(-len(query_vectors) // graph.batch_rows)
    )
    beams = np.vstack(
        [graph.search(batch, beam_width, graph.size)[0] for batch in batches]
    )
    results = []
    for i, query_id in enumerate(queries["vec_id"].to_numpy()):
        nodes = beams[i][beams[i] < graph.size]
        products = (vectors[nodes] * query_vectors[i]).sum(axis=1)
        scores = np.repeat(
            products / (norms[nodes, 0] * query_norms[i]), capped_counts[nodes]
        )
        candidate_ids = ids[
            arrays.concat_ranges(id_offsets[nodes], capped_counts[nodes])
        ]
        order = np.lexsort([candidate_ids, -scores])
        top_k = order[candidate_ids[order] != query_id][:k]
        results.append(
            (np.full(len(top_k), query_id), candidate_ids[top_k], scores[top_k])
        )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )
