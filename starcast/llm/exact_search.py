"""Exact top-k inner product search using columnar branch and bound (de Vries et al., 2002)."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.common.vectors import (
    hash_partition_vectors,
    select_finite_vectors,
    to_padded_matrices,
    search_shards,
)

SHARD_ROWS = 2**14
# Number of blocks the dimensions are split into. Candidates are pruned after each block.
DIMENSION_BLOCKS = 4

# Bounds are relaxed by this fraction of the maximum possible score, well above any rounding error.
_PRUNING_TOLERANCE = 1e-6
_LONG = np.iinfo(np.int64)


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    scale: float | None = None,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return up to ``k`` rows of ``vectors`` with the largest inner product for each query.

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the
    smaller id, and a query never matches its own id. If ``scale`` is set, each component ``x`` is
    quantised to ``floor(scale * x)``, and scores are exact integers clamped to the range of a long.

    Rows with a null id or vector, or with a null or non-finite component, are ignored. Rows are
    deduplicated by id. Shorter vectors are zero-padded.
    """
    shards, shard_count = hash_partition_vectors(
        _select_valid_vectors(vectors, scale), "shard", shard_rows
    )
    search_fn = partial(_search_tile, k, scale)
    score_type = "double" if scale is None else "long"
    return search_shards(
        shards,
        shard_count,
        _select_valid_vectors(queries, scale),
        search_fn,
        k,
        score_type,
    )


class ColumnarShard:
    """Vectors in a columnar layout, so that a search reads only the values it needs."""

    def __init__(self, matrix: np.ndarray):
        self._columns = np.ascontiguousarray(matrix.T)
        self._masses = np.einsum("ij,ij->i", matrix, matrix)

    def survivors(self, query: np.ndarray, k: int) -> np.ndarray:
        """Return candidate row indices that include the top ``k`` by inner product and all ties.

        Dimensions are processed in descending order of query magnitude. By Cauchy-Schwarz, the
        remaining dimensions add at most the product of the candidate's and the query's remaining
        norms. A candidate is pruned when its upper bound is below the full scores of all of the
        current top ``k``.
        """
        remaining_dims = np.argsort(-np.abs(query))
        candidates = np.arange(len(self._masses))
        partial_scores = 0.0
        sq_norms = self._masses
        slack = _PRUNING_TOLERANCE * np.sqrt(sq_norms * (query @ query))
        for block in np.array_split(remaining_dims, DIMENSION_BLOCKS):
            if len(candidates) <= k:
                break
            values = self._read(block, candidates)
            partial_scores = partial_scores + query[block] @ values
            sq_norms = np.maximum(sq_norms - np.einsum("ij,ij->j", values, values), 0)
            remaining_dims = remaining_dims[len(block) :]
            remaining_query = query[remaining_dims]
            top_k = np.argpartition(partial_scores, -k)[-k:]
            full_scores = partial_scores[top_k] + remaining_query @ self._read(
                remaining_dims, candidates[top_k]
            )
            upper_bounds = (
                partial_scores
                + np.sqrt(sq_norms * (remaining_query @ remaining_query))
                + slack
            )
            keep = np.flatnonzero(~(upper_bounds < (full_scores - slack[top_k]).min()))
            candidates = candidates[keep]
            partial_scores = partial_scores[keep]
            sq_norms = sq_norms[keep]
            slack = slack[keep]
        return candidates

    def _read(self, dimensions: np.ndarray, rows: np.ndarray) -> np.ndarray:
        if 8 * len(rows) < len(self._masses):
            return self._columns[np.ix_(dimensions, rows)]
        full_columns = self._columns[dimensions]
        return (
            full_columns
            if len(rows) == len(self._masses)
            else full_columns.take(rows, axis=1)
        )


def _select_valid_vectors(df: DataFrame, scale: float | None) -> DataFrame:
    vectors = select_finite_vectors(df)
    if scale is None:
        return vectors
    return vectors.filter(
        F.forall("embedding", lambda x: F.abs(x * scale) < float("inf"))
    )


def _search_tile(
    k: int, scale: float | None, shard: pa.Table, queries: pa.Table
) -> pa.Table:
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    matrix, query_matrix = to_padded_matrices(shard, queries)
    if scale is not None:
        matrix = np.floor(matrix * scale)
        query_matrix = np.floor(query_matrix * scale)
    results = []
    # Overflow is safe to ignore: a bound that overflows prunes nothing.
    with np.errstate(over="ignore", invalid="ignore"):
        columnar_shard = ColumnarShard(matrix)
        for query_id, query in zip(queries["vec_id"].to_numpy(), query_matrix):
            rows = columnar_shard.survivors(query, k + 1)
            rows = rows[ids[rows] != query_id][::-1]
            scores = _inner_products(
                matrix[rows], query, are_integers=scale is not None
            )
            top_k = np.argsort(scores, kind="stable")[::-1][:k]
            results.append(
                (np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k])
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _inner_products(
    matrix: np.ndarray, query: np.ndarray, are_integers: bool
) -> np.ndarray:
    products = matrix * query
    if not are_integers:
        return products.sum(axis=1)
    if np.abs(products).sum(axis=1).max(initial=0) < 2**53:
        return products.sum(axis=1).astype(np.int64)
    to_bigint = np.frompyfunc(int, 1, 1)
    return np.clip(to_bigint(matrix) @ to_bigint(query), _LONG.min, _LONG.max).astype(
        np.int64
    )
