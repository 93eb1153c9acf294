import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.history import compute_prior_totals
from starcast.operators.joins import (
    find_common_members,
    join_lookup_tables,
    pinned,
    tiled_join,
)
from starcast.operators.sizing import repartition_across_cores
from starcast.workspace import materialize
from tests.builders import get_executed_plan, make_df, count_shuffle_rows
from tests.compare import assert_same_rows

ROW_COUNT = 30_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows share a hot key and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 5000) END AS key"
    return spark.range(ROW_COUNT).selectExpr("id AS line_no", key_expr)


@pytest.fixture
def table(spark):
    return spark.range(-1, 4000).selectExpr(
        "if(id < 0, 'hot', string(id)) AS key", "id AS value"
    )


def get_largest_partition_share(df: DataFrame) -> float:
    sizes = [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("either_scale")
@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_plain_join(facts, table, how):
    expected = facts.join(table, "key", how)
    assert_same_rows(
        join_lookup_tables(facts, {"key": table}, how).select(*expected.columns),
        expected,
    )


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_lookup_join_distributes_hot_and_null_keys_evenly(facts, table):
    assert get_largest_partition_share(facts.join(table, "key", "left")) > 1 / 3
    assert (
        get_largest_partition_share(join_lookup_tables(facts, {"key": table})) < 1.5 / 8
    )


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_hot_key_matches_across_integer_widths(spark):
    facts = spark.range(1000).selectExpr("id AS line_no", "7L AS key")
    table = spark.range(10).selectExpr("int(id) AS key", "id AS value")
    assert join_lookup_tables(facts, {"key": table}, "inner").count() == 1000


def test_repartitions_large_single_file_but_not_tiny_one(spark):
    def make_single_file_df(row_count: int) -> DataFrame:
        return materialize(
            spark.range(0, row_count, 1, 1).selectExpr("md5(string(id)) AS text")
        )

    cores = spark.sparkContext.defaultParallelism
    assert get_largest_partition_share(
        repartition_across_cores(make_single_file_df(ROW_COUNT))
    ) == pytest.approx(1 / cores, rel=0.01)
    assert (
        get_largest_partition_share(repartition_across_cores(make_single_file_df(10)))
        == 1
    )


def test_small_table_is_broadcast_without_salting(facts, table):
    plan = get_executed_plan(join_lookup_tables(facts, {"key": table}))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_pinned_facts_are_evenly_partitioned_and_not_reshuffled(spark, facts, table):
    with pinned(facts.dropna(), "key", ["line_no"]) as pinned_facts:
        joined = pinned_facts.join(table)
        assert_same_rows(
            joined.select("key", "line_no", "value"), facts.join(table, "key")
        )
        assert get_largest_partition_share(joined) < 1.5 / 8
        plan_above_cache_scan = get_executed_plan(joined).split("InMemoryTableScan")[0]
        assert "Exchange" not in plan_above_cache_scan
    assert not pinned_facts.facts.is_cached


@pytest.mark.usefixtures("either_scale")
def test_tiled_join_matches_plain_join_and_balances_partitions(spark):
    def make_join_side(id_column: str, unmatched_key: str) -> DataFrame:
        key_expr = (
            f"if(id < 150, 'hot', if(id < 200, '{unmatched_key}', string(id % 40)))"
        )
        return spark.range(300).selectExpr(
            f"nullif({key_expr}, '7') AS key", f"id AS {id_column}"
        )

    left = make_join_side("a", "only left")
    right = make_join_side("b", "only right")
    tiled = tiled_join(left, right, "key", "a", "b", tile_rows=10)
    assert_same_rows(tiled, left.join(right, "key"))
    assert get_largest_partition_share(tiled) < 1.75 / 8


@pytest.mark.usefixtures("either_scale")
def test_find_common_members_matches_set_intersection(spark):
    rng = random.Random(1)
    sizes = [60, 0, 1, 5, 5, 20]
    left = {owner: rng.sample(range(60), size) for owner, size in enumerate(sizes)}
    right = {owner: rng.sample(range(60), size) for owner, size in enumerate(sizes)}
    pairs = [(a, b) for a in range(7) for b in range(7)]

    def make_members_df(members_by_owner: dict, key: str) -> DataFrame:
        rows = [
            (owner, member, -owner)
            for owner in members_by_owner
            for member in members_by_owner[owner]
        ]
        return make_df(spark, rows, f"{key} int, member int, of_{key} int")

    pairs_df = make_df(spark, pairs, "a int, b int")
    actual = find_common_members(
        pairs_df,
        make_members_df(left, "a"),
        make_members_df(right, "b"),
        ("a", "b"),
        "member",
    )
    assert_same_rows(
        actual.select("a", "b", "member", "of_a", "of_b"),
        [
            (a, b, m, -a, -b)
            for a, b in pairs
            for m in {*left.get(a, ())} & {*right.get(b, ())}
        ],
    )


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_prior_totals_span_partitions_and_exclude_tied_timestamps(spark):
    rng = random.Random(2)
    events = [(rng.choice("aabbbbbbcd"), rng.randrange(200), n) for n in range(800)]
    totals = compute_prior_totals(
        make_df(spark, events, "key string, time int, amount int"), "key", "time"
    )
    expected = {
        (key, time, sum(amount for k, t, amount in events if k == key and t < time))
        for key, time, _ in events
    }
    assert_same_rows(totals, expected)
    assert get_largest_partition_share(totals.filter("key = 'b'")) < 1


def test_small_batch_does_not_shuffle_large_lookup_table(spark):
    table = materialize(
        spark.range(500_000).selectExpr("id AS key", "md5(string(id)) AS value")
    )
    batch = make_df(
        spark, [(1, 7), (2, 7), (3, -1), (4, None)], "line_no long, key long"
    )
    joined = join_lookup_tables(batch, {"key": table})
    assert count_shuffle_rows(joined) < 10
    assert [row.value is None for row in joined.orderBy("line_no").collect()] == [
        0,
        0,
        1,
        1,
    ]
