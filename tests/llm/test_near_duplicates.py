import random

import pytest

from starcast.llm.common import components
from starcast.llm.near_duplicates import (
    Similarity,
    crowds,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm import brute_force, corpus


def apply_random_edits(words: list[str], num_edits: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    edited_words = list(words)
    for _ in range(num_edits):
        edited_words[rng.randrange(len(edited_words))] = f"edit{rng.randrange(10**9)}"
    return edited_words


def make_rows_with_shuffled_ids(texts: list[list[str]]) -> list[tuple]:
    ids = random.Random(0).sample(range(-1000, 10**6), len(texts))
    return list(zip(ids, map(" ".join, texts)))


@pytest.fixture
def visits(monkeypatch):
    """Record how many documents are sent to another block for comparison."""
    counts, original_visits = [], crowds.Crowd.visits

    def spy_visits(crowd, groups):
        visits_df = original_visits(crowd, groups)
        counts.append(visits_df.count())
        return visits_df

    monkeypatch.setattr(crowds.Crowd, "visits", spy_visits)
    return counts


def test_groups_match_brute_force_for_varied_cluster_shapes(
    spark, monkeypatch, visits, either_scale
):
    monkeypatch.setattr(crowds, "BLOCK_DOCUMENTS", 16)
    base, boilerplate, chain = (corpus.words(n, n) for n in (150, 80, 500))
    texts = [apply_random_edits(base, 2 + n % 3, n) for n in range(300)]
    texts += [boilerplate + corpus.words(n % 30, n) for n in range(150)]
    texts += [chain[start : start + 100] for start in range(0, 400, 7)]
    for size in range(25):
        texts += [
            apply_random_edits(corpus.words(40 + 9 * size, size), n % 3, (size, n))
            for n in range(size)
        ]
    rows = make_rows_with_shuffled_ids(texts) + list(
        enumerate(corpus.EDGE_CASE_TEXTS * 2, 2**40)
    )
    groups_df = near_duplicate_groups(corpus.documents(spark, rows), Similarity(0.85))
    assert_same_rows(groups_df, brute_force.find_near_duplicate_rows(rows, "0.85"))
    assert visits[0] > 0


def test_threshold_is_exact_and_case_folding_is_ascii_only(spark):
    first = corpus.words(104, 1)
    second = corpus.words(104, 2)
    long_doc = corpus.words(120_000, 3)
    texts = [
        first,
        first[:84],
        second,
        second[:83],
        long_doc,
        long_doc[9000:],
        long_doc[:40_000],
    ]
    rows = list(enumerate([*map(" ".join, texts), "A  b", "a\tB", "É", "é", "a b c"]))
    groups_df = near_duplicate_groups(corpus.documents(spark, rows)).orderBy("doc_id")
    assert [row.component_id for row in groups_df.collect()] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        7,
        9,
        10,
        11,
    ]


def test_large_groups_and_shared_boilerplate_avoid_pair_explosion(spark, visits):
    base = corpus.words(150, "base")
    boilerplate = corpus.words(100, "boilerplate")
    texts = [apply_random_edits(base, n % 3, n) for n in range(9000)]
    texts += [boilerplate + corpus.words(15, n, 10**9) for n in range(6000)]
    groups_df = near_duplicate_groups(
        corpus.documents(spark, make_rows_with_shuffled_ids(texts))
    )
    assert groups_df.filter("kept").count() == 1 + 6000
    assert visits[0] < 100


def test_keeps_one_unmodified_row_per_group(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A b"),
        (3, "c"),
        (3, "d"),
        (4, "d"),
        (5, "c"),
        (6, None),
    ]
    docs = corpus.documents(spark, [*rows, (7, ""), (None, "a b"), (None, "a b")])
    deduplicated_df = drop_near_duplicates(corpus.with_clashing_columns(docs))
    expected = [
        (1, "a b"),
        (3, "d"),
        (5, "c"),
        (6, None),
        (7, ""),
        (None, "a b"),
        (None, "a b"),
    ]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)
    corpus.assert_extra_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(corpus.documents(spark, [])).collect() == []


def test_rejects_sketch_size_too_small_for_threshold():
    with pytest.raises(ValueError):
        Similarity(threshold=0.3, sketch_size=8)


def test_connected_components_by_contraction_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(components, "MAX_EDGES_PER_TASK", 200)
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(600)] + [(5000, n) for n in range(1000, 2000)]
    edges += [
        (rng.randrange(3000, 3900), rng.randrange(3900, 4900)) for _ in range(800)
    ]
    components_df = components.connected_components(
        make_df(spark, edges, "left long, right long")
    )
    assert_same_rows(
        components_df, brute_force.label_connected_components(edges).items()
    )
