"""Test that fit concurrency is limited by the memory available for cached examples."""

import threading
from datetime import datetime

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from starcast.models import backtest, trees
from starcast.operators.sizing import cache_bytes
from starcast.sources.schemas import REVIEWS, TIPS
from tests.builders import make_df
from tests.compare import assert_same_rows

STUMP_SETTINGS = trees.TreeSettings(tree_count=1, max_depth=1)


@pytest.fixture
def examples(spark):
    df = spark.range(60).selectExpr(
        "id AS line_no",
        "string(id) AS user_id",
        "'b' AS business_id",
        "id % 5 + 1D AS label",
    )
    return df.withColumn(
        "features", array_to_vector(F.expr("array(label, line_no % 7)"))
    )


def limit_memory_to_one_fit(monkeypatch, module) -> None:
    fit_lock = threading.Lock()

    def fit_exclusively(*args):
        assert fit_lock.acquire(blocking=False), "two fits ran at once"
        try:
            return trees.fit_trees(*args)
        finally:
            fit_lock.release()

    monkeypatch.setattr(trees, "cache_bytes", lambda spark: 1000)
    monkeypatch.setattr(module, "fit_trees", fit_exclusively)


def test_small_fits_run_concurrently_and_large_fits_sequentially(spark):
    assert trees.max_concurrent_fits(spark, 10_000, 70) >= 8
    assert trees.max_concurrent_fits(spark, cache_bytes(spark) // 500, 70) == 1


def test_backtest_fits_years_sequentially_when_memory_is_limited(spark, monkeypatch):
    ids = {"user_id": "u", "business_id": "b"}
    reviews = [
        {
            **ids,
            "review_id": f"r{n}",
            "stars": n % 5 + 1.0,
            "posted_at": datetime(year, 1, n + 1),
        }
        for n, year in enumerate([2015, 2016, 2017] * 8)
    ]
    limit_memory_to_one_fit(monkeypatch, backtest)
    report = backtest.run_yearly_backtest(
        make_df(spark, reviews, REVIEWS), make_df(spark, [], TIPS), STUMP_SETTINGS
    )
    assert_same_rows(report.select("test_year", "train_rows"), [(2016, 8), (2017, 16)])
