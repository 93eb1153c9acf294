from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from starcast.llm import mixing, queries
from starcast.llm.mixing import (
    OTHER_SOURCES,
    compute_capped_weights,
    mix_sources,
    select_mixture,
)
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm import corpus


def make_source_docs(spark, doc_counts: dict):
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return make_df(spark, enumerate(sources), "doc_id long, source string").repartition(
        3
    )


def assert_proportional_mix(slot_sources: list, weights: dict) -> None:
    """Assert that after every slot, each source is less than one block from its exact share."""
    total_weight = sum(weights.values())
    block_counts = Counter()
    for num_slots, source in enumerate(slot_sources, start=1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[s] - Fraction(w * num_slots, total_weight)) < 1
            for s, w in weights.items()
        )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from([0, 1, 1, 1, 2, 3, 7, 40]), min_size=1, max_size=12))
def test_schedule_matches_arbitrary_weights_within_one_block(shares):
    schedule = mixing.earliest_deadline_first(shares)
    source_by_slot = {
        slot: source for source, slots in enumerate(schedule) for slot in slots
    }
    assert_proportional_mix(
        [source_by_slot[slot] for slot in range(sum(shares))], dict(enumerate(shares))
    )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from([0, 1, 1, 1, 2, 3, 7, 40]), min_size=1, max_size=12))
def test_schedule_can_resume_at_any_slot(shares):
    stop = 2 * sum(shares)
    full_schedule = mixing.earliest_deadline_first(shares, stop=stop)
    for start in range(stop):
        expected_counts = [
            sum(slot < start for slot in slots) for slots in full_schedule
        ]
        assert mixing.count_blocks_before(shares, start) == expected_counts


def test_converts_weights_to_exact_integer_shares():
    assert mixing.to_integer_shares([0.5, 0.3, 0.2, 0]) == [5, 3, 2, 0]
    assert mixing.to_integer_shares([10**7, 1]) == [10**7, 1]
    assert Fraction(*mixing.to_integer_shares([2**0.5, 1])) == Fraction(
        "1.4142135623730951"
    )
    with pytest.raises(ValueError):
        mixing.to_integer_shares([1, -1])


def test_schedule_matches_large_weights_within_one_block_over_multiple_periods(spark):
    weights = {"a": 200_003, "b": 70_001, "rare": 1}
    period = sum(weights.values())
    source_expr = f"CASE WHEN id < 3 THEN 'rare' WHEN id < {3 + 3 * weights['a']} THEN 'a' ELSE 'b' END"
    docs = spark.range(3 * period).selectExpr(
        "id AS doc_id", f"{source_expr} AS source"
    )
    pdf = mix_sources(docs, weights, block_size=1).toArrow().sort_by("slot").to_pandas()
    assert pdf.selected.all() and np.array_equal(pdf.slot, np.arange(3 * period))
    for name, weight in weights.items():
        cumulative_blocks = (pdf.source == name).cumsum()
        source_pdf = pdf[pdf.source == name]
        assert (
            abs(cumulative_blocks * period - (pdf.slot + 1) * weight) < period
        ).all()
        assert (source_pdf.target_weight == weight / period).all()
        assert (source_pdf.release == source_pdf.block * period // weight).all()
        assert (
            source_pdf.deadline == -(-(source_pdf.block + 1) * period // weight)
        ).all()


def test_slot_ranges_match_full_schedule_when_period_exceeds_64_bits(
    spark, either_scale, monkeypatch
):
    monkeypatch.setattr(mixing, "_SLOTS_PER_RANGE", 97)
    weights = {"a": 2**70, "b": 3**43, "c": 5**27, "absent": 7**22}
    doc_counts = {"a": 900, "b": 200, "c": 6, "absent": 0}
    full_schedule = dict(
        zip(weights, mixing.earliest_deadline_first(list(weights.values()), stop=3000))
    )
    mixed_df = mix_sources(make_source_docs(spark, doc_counts), weights, block_size=1)
    expected = [
        (name, block, slot, slot < full_schedule["absent"][0])
        for name, count in doc_counts.items()
        for block, slot in enumerate(full_schedule[name][:count])
    ]
    assert_same_rows(mixed_df.select("source", "block", "slot", "selected"), expected)


def test_selected_rows_match_weights_until_a_source_is_exhausted(spark, either_scale):
    docs = make_source_docs(
        spark, {"hot": 3000, "books": 120, None: 200, "x": 50, "y": 50, "spam": 9}
    )
    weights = {"hot": 5, "books": 3, None: 1, OTHER_SOURCES: 1, "spam": 0}
    rows = mix_sources(docs, weights).collect()
    selected = sorted(
        (row for row in rows if row.selected), key=lambda row: row.position
    )
    assert sorted(row.doc_id for row in rows) == list(range(3429))
    assert [row.position for row in selected] == list(range(len(selected)))
    assert all(
        row.release <= row.slot < row.deadline for row in rows if row.source != "spam"
    )
    assert all(row.slot is None for row in rows if row.source == "spam")
    assert sum(row.source == "books" for row in selected) == 120
    assert_proportional_mix(
        [r.source if r.source in weights else OTHER_SOURCES for r in selected[::4]],
        weights,
    )
    assert_same_rows(mix_sources(docs.repartition(5), weights), rows)


def test_supports_weighting_by_token_count(spark):
    token_count = F.expr(
        "CASE WHEN doc_id = 0 THEN NULL WHEN source = 'long' THEN 90 ELSE 10 END"
    )
    docs = make_source_docs(spark, {"long": 500, "short": 900}).withColumn(
        "tokens", token_count
    )
    mixed_df = select_mixture(
        docs, {"long": 1, "short": 1}, block_size=200, size=F.col("tokens")
    )
    tokens_by_source = dict(mixed_df.groupBy("source").sum("tokens").collect())
    assert (
        tokens_by_source["short"] == 9000
        and abs(tokens_by_source["long"] - 9000) < 200 + 90
    )


def test_caps_dominant_source_and_pools_small_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MIN_NAMED_SHARE", 0.05)
    docs = make_source_docs(spark, {"hot": 70, "a": 16, None: 10, "t1": 2, "t2": 2})
    assert compute_capped_weights(docs) == {
        "a": 16,
        "hot": 25,
        None: 10,
        OTHER_SOURCES: 4,
    }


def test_selects_all_rows_of_sources_under_the_cap(spark, tmp_path):
    small_sources = {f"s{index}": index % 5 + 1 for index in range(2000)}
    docs = make_source_docs(spark, {"hot": 3000} | small_sources)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for selected_df in (
        corpus_pipeline.mix_to_target_weights(spark, docs, str(tmp_path)),
        queries.mixing_schedule(spark, str(tmp_path)).where("selected"),
    ):
        counts = Counter(row.source for row in selected_df.collect())
        assert (
            len(small_sources.keys() - counts.keys()),
            (Counter(small_sources) - counts).total(),
        ) == (0, 0)
        assert counts["hot"] == pytest.approx(0.05 * 9000, abs=2 * mixing.BLOCK_SIZE)


def test_handles_duplicate_rows_extra_columns_and_empty_input(spark):
    rows = [(1, "a"), (1, "a"), (None, "b"), (None, "b")]
    docs = corpus.with_clashing_columns(
        make_df(spark, rows, "doc_id long, source string")
    )
    mixed_df = select_mixture(docs, compute_capped_weights(docs), block_size=1)
    assert mixed_df.columns == docs.columns
    assert [row.source for row in mixed_df.collect()] == ["a", "b", "a", "b"]
    corpus.assert_extra_columns_preserved(mixed_df)
    corpus.assert_extra_columns_preserved(
        mix_sources(docs, {"a": 1}), "block", "position"
    )
    assert (
        select_mixture(docs.limit(0), compute_capped_weights(docs.limit(0))).collect()
        == []
    )
