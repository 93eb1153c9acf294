"""Test the rating model and downstream jobs using held-out accuracy and brute-force references."""

import csv
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from starcast.jobs import prediction, tables
from starcast.jobs.promotion import retrain_and_promote
from starcast.models.backtest import run_yearly_backtest
from starcast.models.neural import NeuralModel
from starcast.models.stages import build_rating_pipeline
from starcast.models.trees import (
    PRODUCTION_TREES,
    RatingModel,
    TreeSettings,
    repartition_for_training,
)
from starcast.operators.features import FeatureSpace
from starcast.operators.pairs import labelled_pairs, select_rated_pairs
from starcast.plans.catalog import build_equivalent_sql
from starcast.sources.inputs import InputFolder
from starcast.sources.schemas import (
    BUSINESSES,
    JSON_LINES,
    REVIEWS,
    TEST_PAIRS,
    TIPS,
    TRAIN_PAIRS,
)
from starcast.sources.store import Store
from starcast.streaming.runner import await_all, read_stream
from starcast.streaming.scoring import score_pair_stream
from starcast.workspace import materialize
from tests.builders import (
    business,
    make_raw_line,
    make_df,
    pair,
    settings,
    write_lines,
    write_parquet,
)
from tests.compare import assert_same_rows

SMALL_TREE_SETTINGS = TreeSettings(tree_count=6)


@pytest.fixture(scope="module")
def training(inputs):
    return prediction.TrainingData.build(inputs)


@pytest.fixture(scope="module")
def model(training):
    return training.fit(SMALL_TREE_SETTINGS)


@pytest.fixture(scope="module")
def model_path(spark, model, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("model"))
    model.save(spark, path)
    return path


@pytest.fixture(scope="module")
def asked(inputs, training):
    return materialize(
        training.tables.examples(labelled_pairs(inputs.read(TEST_PAIRS)))
    )


@pytest.fixture(scope="module")
def rated(asked):
    return asked.filter("label IS NOT NULL")


@pytest.fixture(scope="module")
def check_predictions(asked, training):
    """Return a function that validates predictions for the test pairs.

    Each row must have one prediction in [1, 5], duplicate pairs must get the same prediction,
    and the RMSE must be lower than that of the training-mean baseline.
    """
    labels = dict(asked.select("line_no", "label").collect())
    train_mean = training.examples.agg(F.avg("label")).first()[0]

    def check(rows: list) -> None:
        assert sorted(row.line_no for row in rows) == sorted(labels)
        assert all(1 <= row.prediction <= 5 for row in rows)
        pairs = {(row.user_id, row.business_id) for row in rows}
        assert len(
            {(row.user_id, row.business_id, row.prediction) for row in rows}
        ) == len(pairs)
        labels_and_predictions = [(labels[row.line_no], row.prediction) for row in rows]
        y_true, y_pred = np.array(
            [item for item in labels_and_predictions if item[0] is not None]
        ).T
        assert rmse(y_true, y_pred) < rmse(y_true, train_mean)

    return check


def rmse(labels, predictions) -> float:
    return float(np.sqrt(np.mean((np.asarray(labels) - predictions) ** 2)))


def scores(model: RatingModel, examples) -> list[tuple]:
    return sorted(
        map(tuple, model.score(examples).select("line_no", "prediction").collect())
    )


@pytest.mark.usefixtures("spark")
def test_production_hyperparameters():
    estimator = PRODUCTION_TREES.estimator()
    assert (estimator.getMaxIter(), estimator.getMaxDepth()) == (500, 7)
    assert (estimator.getSubsamplingRate(), estimator.getFeatureSubsetStrategy()) == (
        0.7,
        "0.7",
    )
    assert (PRODUCTION_TREES.learning_rate, estimator.getMinInstancesPerNode()) == (
        0.05,
        3,
    )


def test_second_tree_scales_residual_by_learning_rate(spark):
    """The first stump fits the dominant feature, leaving residuals of +/-1 for the second."""
    rows = [
        (10.0 * a + 2.0 * b, Vectors.dense(a, b)) for a in (0, 1) for b in (0, 1)
    ] * 3
    stump_settings = TreeSettings(
        tree_count=2, max_depth=1, row_share=1.0, feature_share=1.0
    )
    gbt_model = stump_settings.estimator().fit(
        spark.createDataFrame(rows, ["label", "features"])
    )
    assert gbt_model.predict(Vectors.dense(0, 1)) == pytest.approx(
        1 + stump_settings.learning_rate
    )


def test_tree_model_beats_mean_baseline(model, asked, check_predictions):
    check_predictions(model.score(asked).collect())


def test_ml_pipeline_predicts_from_raw_pairs(inputs, check_predictions):
    pipeline_model = build_rating_pipeline(inputs.site(), SMALL_TREE_SETTINGS).fit(
        select_rated_pairs(inputs.read(TRAIN_PAIRS))
    )
    check_predictions(pipeline_model.transform(inputs.read(TEST_PAIRS)).collect())


def test_model_is_independent_of_row_order(model, training, asked):
    shuffled_df = materialize(training.examples.repartition(5, "user_id"))
    refitted_model = RatingModel.fit(shuffled_df, model.space, SMALL_TREE_SETTINGS)
    assert_same_rows(scores(refitted_model, asked), scores(model, asked))


def test_fit_on_pairs_matches_fit_on_examples(inputs, model, training, asked):
    pairs_model = prediction.fit_on_pairs(
        training.tables, inputs.read(TRAIN_PAIRS), SMALL_TREE_SETTINGS
    )
    assert pairs_model.settings == model.settings
    assert_same_rows(scores(pairs_model, asked), scores(model, asked))


def test_model_is_independent_of_parallelism_and_broadcast_threshold(
    spark, training, asked, monkeypatch
):
    exploded_line_no = F.expr("explode(sequence(line_no * 4, line_no * 4 + 3))")
    replicated_df = training.examples.withColumn("line_no", exploded_line_no)
    results = []
    for parallelism, threshold in ((2, "-1"), (64, "1g")):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            results.append(
                scores(
                    RatingModel.fit(
                        replicated_df, training.tables.space, SMALL_TREE_SETTINGS
                    ),
                    asked,
                )
            )
    assert_same_rows(*results)


def test_empty_training_set_raises(training):
    with pytest.raises(ValueError, match="no rated examples"):
        repartition_for_training(training.examples.filter("false"))


def test_interrupted_save_preserves_existing_model(
    spark, model, model_path, asked, monkeypatch
):
    monkeypatch.setattr(Store, "publish", lambda store: store)
    replace(model, space=FeatureSpace(1.0, ())).save(spark, model_path)
    loaded_model = RatingModel.load(spark, model_path)
    assert (loaded_model.space, loaded_model.settings) == (model.space, model.settings)
    assert scores(loaded_model, asked) == scores(model, asked)


def test_pair_files_are_scored_with_saved_feature_space(
    spark, model, model_path, awkward_dir, tmp_path
):
    """The input folder's global mean and vocabulary differ from those used in training."""
    write_lines(
        tmp_path / "in" / "a.csv", ["user_id,business_id", "u1,b1", "nobody,nowhere"]
    )
    write_lines(
        tmp_path / "in" / "b.csv", ["stars,business_id,user_id", "x,b1,u1", "5,,"]
    )
    write_lines(tmp_path / "in" / "c.csv", ["user,business", "u1,b1"])
    inputs = InputFolder(spark, awkward_dir)
    output_path = str(tmp_path / "out")
    scored_df = prediction.score_pair_files(
        model_path, inputs, str(tmp_path / "in"), output_path
    )
    known_score, unknown_score, duplicate_score, null_id_score = [
        row.raw_score for row in sorted(scored_df.collect())
    ]

    mu = model.space.mu
    default_features = [
        mu if name in ("u_average_stars", "b_stars") else 0
        for name in model.space.names()
    ]
    assert known_score == duplicate_score
    assert (
        unknown_score
        == null_id_score
        == model.trees.predict(Vectors.dense(default_features))
    )
    [part_file] = (tmp_path / "out" / "file_name=b.csv").glob("part-*")
    assert list(csv.reader(part_file.read_text().splitlines()))[2] == [
        "",
        "",
        f"{unknown_score:.2f}",
    ]
    quarantined_df = Store.open(spark, output_path + prediction.QUARANTINE_SUFFIX).read(
        "quarantined_files"
    )
    assert {row.file_name for row in quarantined_df.collect()} == {"c.csv"}


def test_streaming_scores_match_batch_scores(
    spark, model, model_path, training, asked, tmp_path
):
    features_path = tables.publish_feature_tables(
        training.tables, tmp_path / "features"
    ).root
    pairs = [
        row.asDict()
        for row in asked.select("line_no", "user_id", "business_id").collect()
    ]
    source_dir = tmp_path / "arrivals"
    store_path = str(tmp_path / "scores")
    for file_index in range(2):
        write_parquet(
            source_dir / f"{file_index}.parquet", pairs[file_index::2], TEST_PAIRS
        )
        stream_df = read_stream(spark, str(source_dir), TEST_PAIRS)
        await_all(score_pair_stream(stream_df, model_path, features_path, store_path))
    predictions_df = (
        Store.open(spark, store_path)
        .read("predictions")
        .select("line_no", "prediction")
    )
    assert sorted(map(tuple, predictions_df.collect())) == scores(model, asked)

    tables.publish_feature_tables(
        replace(training.tables, space=FeatureSpace(1.0, ())), features_path
    )
    with pytest.raises(ValueError, match="global mean and vocabulary"):
        score_pair_stream(stream_df, model_path, features_path, store_path)


@pytest.fixture(scope="module")
def every_candidate(spark, model, training, database) -> tuple[dict, dict]:
    """Return each user's home city and all their candidates as (negated score, business ID)."""
    profiles = (
        database.execute(build_equivalent_sql("current_businesses"))
        .df()
        .set_index("business_id")
    )
    city_by_business = (
        profiles.city.str.strip(" ").str.lower().replace("", None).dropna().to_dict()
    )
    is_open = (profiles.is_open == 1).to_dict()
    visited_by_user = defaultdict(set)
    for _, user_id, business_id, _ in database.execute(
        build_equivalent_sql("rated_train_pairs")
    ).fetchall():
        if user_id is not None and business_id in city_by_business:
            visited_by_user[user_id].add(business_id)
    home_cities = {
        user_id: Counter(
            sorted(city_by_business[business_id] for business_id in visited_ids)
        ).most_common(1)[0][0]
        for user_id, visited_ids in visited_by_user.items()
    }
    candidates = [
        pair(user_id, business_id)
        for user_id, home_city in home_cities.items()
        for business_id in city_by_business
        if city_by_business[business_id] == home_city
        and is_open[business_id]
        and business_id not in visited_by_user[user_id]
    ]
    scored_df = model.score(
        training.tables.examples(make_df(spark, candidates, TEST_PAIRS))
    )
    candidates_by_user = defaultdict(list)
    for user_id, business_id, score in scored_df.select(
        "user_id", "business_id", "prediction"
    ).collect():
        candidates_by_user[user_id].append((-score, business_id))
    return home_cities, candidates_by_user


def test_ranking_metrics_match_brute_force(
    inputs, model, rated, every_candidate, database, tmp_path
):
    profiles = database.execute(build_equivalent_sql("current_businesses")).df()
    review_counts = dict(zip(profiles.business_id, profiles.review_count))
    relevant_pairs = set(
        map(
            tuple, rated.filter("label >= 4").select("user_id", "business_id").collect()
        )
    )

    def compute_hits_and_ndcg(recommended: list, relevant: set) -> tuple:
        discounts = 1 / np.log2(np.arange(2, 12))
        hits = [
            rank
            for rank, business_id in enumerate(recommended)
            if business_id in relevant
        ]
        return len(hits), float(
            discounts[hits].sum() / discounts[: len(relevant)].sum()
        )

    expected = []
    for user_id, candidates in every_candidate[1].items():
        ranked = [business_id for _, business_id in sorted(candidates)]
        if relevant := {
            business_id
            for business_id in ranked
            if (user_id, business_id) in relevant_pairs
        }:
            by_popularity = sorted(
                ranked,
                key=lambda business_id: (-review_counts[business_id], business_id),
            )
            metrics = *compute_hits_and_ndcg(
                ranked[:10], relevant
            ), *compute_hits_and_ndcg(by_popularity[:10], relevant)
            expected.append(
                (user_id, len(ranked), len(relevant), ranked[:10], *metrics)
            )
    test_file = inputs.parquet_path(TEST_PAIRS)
    store = prediction.publish_list_evaluation(model, inputs, test_file, tmp_path)
    assert_same_rows(store.read("list_evaluation"), expected)
    mean_metrics = np.mean([row[4:] for row in expected], axis=0).tolist()
    assert_same_rows(
        store.read("list_evaluation_summary"), [(len(expected), *mean_metrics)]
    )


def test_candidate_is_promoted_only_if_better(spark, inputs, training, model, tmp_path):
    """The initially served model is trained on inverted ratings."""
    served_model_path = str(tmp_path / "model")
    store_path = str(tmp_path / "store")
    inverted_df = training.examples.withColumn("label", 6 - F.col("label"))
    RatingModel.fit(inverted_df, model.space, TreeSettings(tree_count=2)).save(
        spark, served_model_path
    )
    tables.build_feature_store(inputs, inputs.read(TEST_PAIRS), store_path, model.space)
    outlier = business("giant", review_count=10**12, stars=1.0)
    lines_df = make_df(spark, [make_raw_line("business.json", outlier)], JSON_LINES)

    def retrain() -> list:
        test_file = inputs.parquet_path(TEST_PAIRS)
        return retrain_and_promote(
            inputs, lines_df, test_file, served_model_path, store_path
        ).collect()

    current, candidate = retrain()
    served_model = RatingModel.load(spark, served_model_path)
    assert (current.is_served, current.mu) == (False, model.space.mu)
    assert (
        candidate.is_served
        and served_model.space.mu == candidate.mu == pytest.approx(1, abs=1e-5)
    )
    assert (
        prediction.rescore(served_model, spark, store_path).read("predictions").count()
        > 0
    )

    current, second_candidate = retrain()
    assert (current.is_served, second_candidate.is_served, second_candidate.mu) == (
        True,
        False,
        candidate.mu,
    )
    assert (
        RatingModel.load(spark, served_model_path).trees.uid == served_model.trees.uid
    )


def test_backtest_trains_only_on_prior_years(spark):
    ratings = [(2018, "u1", 2.0)] * 8 + [
        (2020, "u1", 5.0),
        (2020, "u2", 5.0),
        (2021, "u2", 2.6),
    ]
    reviews = [
        (f"r{i}", user_id, "b", stars, None, 0, 0, 0, datetime(year, 12, 31))
        for i, (year, user_id, stars) in enumerate(ratings)
    ]
    empty_tips_df = make_df(spark, [], TIPS)
    report = run_yearly_backtest(
        make_df(spark, reviews[::-1] * 2, REVIEWS), empty_tips_df, SMALL_TREE_SETTINGS
    ).collect()
    assert_same_rows(
        [row[:5] for row in report], [(2020, 8, 2, 1, 3.0), (2021, 10, 1, 0, 0.0)]
    )
    assert report[0].model_rmse == pytest.approx(3)
    assert (
        run_yearly_backtest(
            make_df(spark, [], REVIEWS), empty_tips_df, SMALL_TREE_SETTINGS
        ).collect()
        == []
    )


def test_neural_model_beats_mean_baseline(training, asked, check_predictions):
    neural_model = NeuralModel.fit(repartition_for_training(training.examples))
    check_predictions(neural_model.score(asked.drop("label")).collect())
