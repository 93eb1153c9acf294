import numpy as np
import pytest

from starcast.llm.common import vectors as tiles
from starcast.llm.exact_search import ColumnarShard, exact_top_k
from starcast.llm.graph_search import (
    GraphIndexSettings,
    build_index,
    recall,
    search_index,
)
from tests.compare import assert_same_rows
from tests.llm import brute_force, corpus

INVALID_VECTOR_ROWS = [
    (900, None),
    (901, [1, None]),
    (902, [np.nan, 1]),
    (903, [-np.inf, 1]),
    (None, [1, 1]),
]


def make_unit_vectors(count: int, dimensions: int, seed: int = 0) -> np.ndarray:
    points = np.random.default_rng(seed).normal(size=(count, dimensions))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_exact_search_matches_brute_force_over_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(tiles, "QUERY_BLOCK_ROWS", 20)
    points = make_unit_vectors(600, 18) * np.linspace(0.01, 3, 600)[:, None]
    points[::3] = points[599]
    valid_vectors = dict(enumerate(points)) | {
        700: [],
        710: [0, 0],
        720: [9.0],
        730: [3e5, -1e6, 1 / 3],
    }
    vectors_df = corpus.vectors(
        spark,
        [*valid_vectors.items(), *INVALID_VECTOR_ROWS, (720, [9.0]), (720, [1.0])],
    )
    vectors_df = corpus.with_clashing_columns(vectors_df)
    actual = exact_top_k(
        vectors_df, vectors_df.filter("vec_id % 10 < 1"), 5, scale=256, shard_rows=150
    )
    query_ids = [vec_id for vec_id in valid_vectors if vec_id % 10 == 0]
    assert_same_rows(
        actual,
        brute_force.find_top_k(
            valid_vectors, query_ids, 5, brute_force.integer_product
        ),
    )


def test_scores_are_exact_beyond_double_precision_and_saturate_at_long_max(spark):
    vectors_df = corpus.vectors(
        spark, enumerate([[2**30, 1], [2**30, 1], [2**30, 2], [1e200, 0]])
    )
    actual = (
        exact_top_k(vectors_df, vectors_df.filter("vec_id = 0"), 5, scale=1)
        .orderBy("rank")
        .collect()
    )
    assert [row[2:] for row in actual] == [
        (3, 2**63 - 1),
        (2, 2**60 + 2),
        (1, 2**60 + 1),
    ]


def test_bounds_prune_nearly_all_candidates():
    points = make_unit_vectors(5000, 64)
    candidates = ColumnarShard(points).survivors(points[0], 5)
    assert (
        set(np.argsort(points @ points[0])[-5:]) <= set(candidates)
        and len(candidates) < 10
    )


def test_graph_search_has_high_recall_with_a_dense_cluster(spark):
    points = make_unit_vectors(9000, 64)
    points[::3] = points[0] + 1e-3 * make_unit_vectors(3000, 64, seed=1)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors_df = corpus.vectors(spark, enumerate(points))
    queries = vectors_df.filter("vec_id % 20 = 0")
    index = build_index(vectors_df)
    assert (
        recall(search_index(index, queries, 5), exact_top_k(vectors_df, queries, 5))
        > 0.95
    )
    nodes = index.select("vec_ids", "neighbours").collect()
    assert sorted(vec_id for node in nodes for vec_id in node.vec_ids) == list(
        range(9000)
    )
    assert max(len(node.neighbours) for node in nodes) <= GraphIndexSettings.degree + 1


def test_graph_search_handles_duplicates_ties_and_invalid_rows(spark, tmp_path):
    points = make_unit_vectors(300, 8) * 7
    points[::3] = points[0]
    valid_vectors = dict(enumerate(points)) | {310: [2.0]}
    edge_cases = [*INVALID_VECTOR_ROWS, (310, [2.0]), (320, [0, 0]), (330, [])]
    vectors_df = corpus.with_clashing_columns(
        corpus.vectors(spark, [*valid_vectors.items(), *edge_cases])
    )
    build_index(vectors_df, GraphIndexSettings(shard_rows=100)).write.parquet(
        str(tmp_path / "index")
    )
    index = spark.read.parquet(str(tmp_path / "index"))
    actual = search_index(index, vectors_df.filter("vec_id % 10 = 0"), 5)
    query_ids = [vec_id for vec_id in valid_vectors if vec_id % 10 == 0]
    assert_same_rows(
        actual, brute_force.find_top_k(valid_vectors, query_ids, 5, brute_force.cosine)
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_both_searches_return_all_candidates_when_fewer_than_k(spark, count):
    vectors_df = corpus.vectors(spark, enumerate(make_unit_vectors(count, 4)))
    assert exact_top_k(vectors_df, vectors_df, 5).count() == count * (count - 1)
    assert search_index(build_index(vectors_df), vectors_df, 5).count() == count * (
        count - 1
    )
