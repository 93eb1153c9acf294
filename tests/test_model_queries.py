"""Test the named queries that fit models on the dirty, skewed dataset, with fewer trees for speed."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from starcast.models.trees import PRODUCTION_TREES
from starcast.plans.catalog import build_equivalent_sql, has_sql, get_named_queries
from starcast.plans.prediction import queries as prediction_queries
from starcast.plans.streams import queries as stream_queries
from tests.builders import open_database, run_queries_concurrently

QUERY_NAMES = [
    *(
        n
        for n, query in get_named_queries().items()
        if query.__module__ == prediction_queries.__name__
    ),
    "latent_factor_predictions",
    "stream_score_pairs",
]


@pytest.fixture(scope="module")
def run(spark, awkward_dir):
    small_settings = replace(PRODUCTION_TREES, tree_count=2, max_depth=3)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            prediction_queries,
            "PRODUCTION_TREES",
            replace(small_settings, tree_count=10),
        )
        patch.setattr(prediction_queries, "SHORT_TREES", small_settings)
        patch.setattr(stream_queries, "SHORT_TREES", small_settings)
        results = run_queries_concurrently(
            spark, [n for n in QUERY_NAMES if not has_sql(n)], awkward_dir
        )
    return lambda name: results[name].result().toPandas()


@pytest.fixture(scope="module")
def sql(awkward_dir):
    database = open_database(awkward_dir)
    return lambda name: database.execute(build_equivalent_sql(name)).df()


@pytest.fixture(scope="module")
def asked(sql) -> pd.DataFrame:
    pairs = sql("labelled_pairs").query("pair_table == 'test_pairs'")
    return pairs.sort_values("line_no", ignore_index=True)


@pytest.fixture(scope="module")
def constant_rmse(sql, asked) -> float:
    return rmse(asked.label - sql("rated_train_pairs").label.mean())


def rmse(residuals: pd.Series) -> float:
    return (residuals**2).mean() ** 0.5


def get_ordered_ids(df: pd.DataFrame) -> list:
    return df.sort_values("line_no")[
        ["line_no", "user_id", "business_id"]
    ].values.tolist()


@pytest.mark.parametrize(
    "name",
    [
        "neural_rating_model",
        "latent_factor_predictions",
        "stream_score_pairs",
    ],
)
def test_model_predicts_every_pair_and_beats_mean_baseline(
    run, asked, constant_rmse, name
):
    result = run(name).sort_values("line_no", ignore_index=True)
    predictions = result.prediction.astype(float)
    assert get_ordered_ids(result) == get_ordered_ids(asked)
    assert predictions.between(1, 5).all()
    assert (
        result.groupby(["user_id", "business_id"], dropna=False)
        .prediction.nunique()
        .max()
        == 1
    )
    assert rmse(asked.label - predictions) < constant_rmse


def test_scores_every_line_of_pair_files_with_valid_header(run, sql):
    result = run("score_with_saved_model")
    assert get_ordered_ids(result) == get_ordered_ids(
        sql("read_pair_files").query("status != 'bad_header'")
    )
    assert result.prediction.equals(result.raw_score.clip(1, 5))


def test_evaluated_lists_match_recommendations(run):
    recommended = (
        run("top_businesses_per_user")
        .sort_values("list_rank")
        .groupby("user_id")
        .business_id
    )
    evaluated = run("evaluate_recommendations").set_index("user_id").model_list
    assert (
        len(evaluated)
        and evaluated.map(list).to_dict().items()
        <= recommended.agg(list).to_dict().items()
    )


def test_model_with_lower_rmse_is_served(run, sql, constant_rmse):
    result = run("retrain_and_promote_model").set_index("model")
    is_promoted = result.test_rmse.candidate < result.test_rmse.current
    assert result.is_served.to_dict() == {
        "current": not is_promoted,
        "candidate": is_promoted,
    }
    assert result.mu.current == sql("global_mean_rating").mu[0] != result.mu.candidate
    assert (result.test_rmse < constant_rmse).all()


def test_backtest_is_empty_for_single_year_of_reviews(run):
    assert run("backtest_rating_model").empty
