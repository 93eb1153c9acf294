import random

import pytest

from starcast.llm.common import rows as row_rules
from starcast.llm.substrings import remove_repeated_passages
from starcast.workspace import materialize
from tests.compare import assert_same_rows
from tests.llm import brute_force, corpus


def assert_matches_brute_force(spark, rows, window):
    result = remove_repeated_passages(corpus.documents(spark, rows), window).collect()
    actual = [
        (row.doc_id, " ".join(brute_force.split(row.text)), *row[2:4]) for row in result
    ]
    expected = [
        (
            doc_id,
            " ".join(kept_tokens),
            total := len(brute_force.split(text)),
            total - len(kept_tokens),
        )
        for (doc_id, text), kept_tokens in zip(
            rows, brute_force.remove_duplicate_substrings(rows, window)
        )
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("window", [1, 6])
def test_matches_brute_force_on_random_texts_with_small_vocabulary(
    spark, window, either_scale
):
    rng = random.Random(window)
    rows = [
        (n - 50, " ".join(corpus.words(rng.randrange(60), n, 4))) for n in range(200)
    ]
    assert_matches_brute_force(
        spark, rows + list(enumerate(corpus.EDGE_CASE_TEXTS * 2, 2**40)), window
    )


def test_handles_frequent_passage_and_very_long_text(spark):
    passage = corpus.words(70, "passage")
    long_doc = corpus.words(150_000, "long")
    texts = [
        corpus.words(20, n) + passage + corpus.words(9, -n) for n in range(1, 3000)
    ]
    texts += [
        long_doc,
        long_doc[1000:90_000] + passage,
        ["a"] * 30_000,
        ["a"] * 49,
        ["a"] * 50,
    ]
    assert_matches_brute_force(spark, list(enumerate(map(" ".join, texts))), 50)


def test_merges_removed_intervals_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c d . e f g"),
        (2, "x  y\na b c d e f g\tz\n\nb c d "),
        (3, "A b c p q r p q r"),
        (4, None),
        (5, "a\tb\nc"),
    ]
    result = (
        remove_repeated_passages(corpus.documents(spark, rows), 3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [
        rows[0][1],
        "x  y\nz ",
        rows[2][1],
        None,
        "",
    ]
    assert [list(map(tuple, row.removed)) for row in result] == [
        [],
        [(2, 9), (10, 13)],
        [],
        [],
        [(0, 3)],
    ]


def test_handles_duplicate_and_null_ids(spark, either_scale):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "x a b"),
        (2, "b c y z"),
        (2, "b c y z"),
        (3, "p q"),
    ]
    assert_matches_brute_force(spark, [*rows, (None, "a b"), (None, "p q")], 2)


def test_distinguishes_words_that_collide_under_plain_polynomial_hash(spark):
    word = "".join("ab"[n.bit_count() % 2] for n in range(2**14))
    rows = [(1, word), (2, word.translate(str.maketrans("ab", "ba")))]
    assert_matches_brute_force(spark, rows, 1)


def test_accepts_empty_input_and_preserves_extra_columns(spark, nothing_fits_broadcast):
    assert remove_repeated_passages(corpus.documents(spark, [])).collect() == []
    docs = corpus.with_clashing_columns(
        corpus.documents(spark, [(1, "a b"), (2, "a b")])
    )
    corpus.assert_extra_columns_preserved(remove_repeated_passages(docs, 2))


@pytest.mark.parametrize("filter_bits", [131, 1_000_003])
def test_detects_single_shared_window_at_any_offset(spark, monkeypatch, filter_bits):
    monkeypatch.setattr(row_rules, "ID_FILTER_BITS", filter_bits)
    sources = [corpus.words(90, n) for n in range(41)]
    excerpts = [
        corpus.words(n % 3, -n) + source[n : n + 50] for n, source in enumerate(sources)
    ]
    texts = [*sources, *excerpts, sources[0][:49], corpus.words(70, "alone")]
    assert_matches_brute_force(
        spark, [(7 * n - 99, " ".join(t)) for n, t in enumerate(texts)], 50
    )
