"""Test sketch-based estimates against exact counts."""

from collections import Counter, defaultdict

import numpy as np

from starcast.jobs.prediction import TrainingData
from starcast.operators import sketches
from starcast.plans.catalog import build_equivalent_sql, get_named_queries
from starcast.sources.schemas import TIPS
from tests.builders import make_df, tip
from tests.compare import assert_same_rows

QUERIES = get_named_queries()


def test_approx_distinct_tippers_is_within_tolerance(spark, data_dir, database):
    user_ids_by_group = defaultdict(list)
    for business_id, user_id, *_ in database.execute(
        build_equivalent_sql("complete_tips")
    ).fetchall():
        user_ids_by_group["business", business_id].append(user_id)
        user_ids_by_group["all", ""].append(user_id)
    rows = QUERIES["approx_distinct_tippers"](spark, data_dir).collect()
    assert len(rows) == len(user_ids_by_group)
    for grain, business_id, tip_count, estimate in rows:
        exact_count = len(set(user_ids_by_group[grain, business_id]))
        assert tip_count == len(user_ids_by_group[grain, business_id])
        assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_null_and_empty_user_ids_count_once_each(spark):
    tips_df = make_df(
        spark, [tip("b", None), tip("b", ""), tip("b", "u", likes=None)] * 2, TIPS
    )
    expected = [("business", "b", 4, 2), ("all", "", 4, 2)]
    assert_same_rows(sketches.approx_distinct_tippers(tips_df), expected)


def test_empty_input_returns_grand_total_row(spark):
    assert_same_rows(
        sketches.approx_distinct_tippers(make_df(spark, [], TIPS)), [("all", "", 0, 0)]
    )


def test_hot_ids_are_exactly_those_meeting_frequency_threshold(
    spark, data_dir, database
):
    pairs = database.execute("SELECT user_id, business_id FROM train_pairs").fetchall()
    counts = Counter(
        entity_key for ids in pairs for entity_key in zip(("user", "business"), ids)
    )
    expected = [
        (kind, entity_id, count, len(pairs))
        for (kind, entity_id), count in counts.items()
        if entity_id is not None and count * 1000 >= len(pairs)
    ]
    assert_same_rows(QUERIES["approx_hot_ids"](spark, data_dir), expected)


def test_finds_id_at_threshold_with_long_tail_across_partitions(spark):
    pairs_df = spark.range(0, 200_000, 1, 16).selectExpr(
        "if(id % 1000 = 0, 'borderline', string(id)) AS user_id",
        "string(NULL) AS business_id",
    )
    assert_same_rows(
        sketches.find_hot_ids(pairs_df), [("user", "borderline", 200, 200_000)]
    )
