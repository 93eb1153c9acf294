"""Training, scoring and evaluation of the rating model, its baseline and alternative models.

The prediction job, the training job and the error curve train the full 500-tree production model,
and the adaptive search may use as many trees. The other queries compare or inspect models, and
train the same model type with ``SHORT_TREES``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.ratings import round_to_output_precision
from starcast.jobs import prediction, promotion
from starcast.jobs.prediction import TrainingData
from starcast.jobs.tables import (
    build_feature_store,
    derive_feature_tables,
    scoring_examples,
)
from starcast.models.backtest import run_yearly_backtest
from starcast.models.neural import NeuralModel
from starcast.models.trees import (
    PRODUCTION_TREES,
    SHORT_TREES,
    RatingModel,
    repartition_for_training,
)
from starcast.operators import profiles
from starcast.operators.features import FeatureTables
from starcast.operators.pairs import (
    PAIR_ROW_COLUMNS,
    labelled_pairs,
    select_rated_pairs,
)
from starcast.sources.inputs import InputFolder
from starcast.sources.schemas import (
    BUSINESSES,
    CSV_LINES,
    JSON_LINES,
    REVIEWS,
    TEST_PAIRS,
    TIPS,
    TRAIN_PAIRS,
)
from starcast.workspace import materialize, new_scratch_path


def train_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the production model, and return a summary of the reloaded model."""
    model_path = new_scratch_path(spark, "model")
    return prediction.train_model(
        InputFolder(spark, data_dir), model_path, PRODUCTION_TREES
    )


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model, then load it to score the incoming pair files."""
    inputs, training = _prepare_training_data(spark, data_dir)
    model_path = new_scratch_path(spark, "model")
    output_path = new_scratch_path(spark, "predictions")
    training.fit(SHORT_TREES).save(spark, model_path)
    return prediction.score_pair_files(
        model_path, inputs, inputs.parquet_path(CSV_LINES), output_path
    )


def retrain_and_promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain after an incremental batch, compare with the saved model and report which is served."""
    model_path = new_scratch_path(spark, "model")
    store_path = new_scratch_path(spark, "feature_store")
    inputs, training = _prepare_with_store(spark, data_dir, store_path)
    training.fit(SHORT_TREES).save(spark, model_path)
    lines = inputs.read(JSON_LINES)
    test_path = inputs.parquet_path(TEST_PAIRS)
    return promotion.retrain_and_promote(
        inputs, lines, test_path, model_path, store_path
    )


def top_businesses_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user's top ten open, unrated home-city businesses by predicted rating."""
    inputs, feature_tables, model = _prepare_model(spark, data_dir)
    path = new_scratch_path(spark, "recommendations")
    store = prediction.publish_recommendations(model, inputs, path, feature_tables)
    return store.read("recommendations")


def evaluate_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate top-ten recommendations and a most-reviewed baseline on users' liked test pairs."""
    inputs, feature_tables, model = _prepare_model(spark, data_dir)
    test_path = inputs.parquet_path(TEST_PAIRS)
    path = new_scratch_path(spark, "list_evaluation")
    store = prediction.publish_list_evaluation(
        model, inputs, test_path, path, feature_tables
    )
    return store.read("list_evaluation")


def backtest_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the error on each year's reviews of a tree model trained only on earlier data."""
    inputs = InputFolder(spark, data_dir)
    return run_yearly_backtest(inputs.read(REVIEWS), inputs.read(TIPS), SHORT_TREES)


def neural_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each test pair with a neural network trained on the tree model's features."""
    inputs, training = _prepare_training_data(spark, data_dir)
    model = NeuralModel.fit(repartition_for_training(training.examples))
    return model.score(_build_scoring_examples(inputs, training)).select(
        *PAIR_ROW_COLUMNS, "prediction"
    )


def _prepare_training_data(
    spark: SparkSession, data_dir: str
) -> tuple[InputFolder, TrainingData]:
    inputs = InputFolder(spark, data_dir)
    return inputs, TrainingData.build(inputs)


def _prepare_model(
    spark: SparkSession, data_dir: str
) -> tuple[InputFolder, FeatureTables, RatingModel]:
    inputs = InputFolder(spark, data_dir)
    feature_tables = FeatureTables.build(inputs.site()).materialized()
    return (
        inputs,
        feature_tables,
        prediction.fit_on_pairs(feature_tables, inputs.read(TRAIN_PAIRS), SHORT_TREES),
    )


def _prepare_with_store(
    spark: SparkSession, data_dir: str, store_path: str
) -> tuple[InputFolder, TrainingData]:
    """Publish a feature store and reuse its profiles for training to avoid recomputing them."""
    inputs = InputFolder(spark, data_dir)
    store = build_feature_store(inputs, inputs.read(TEST_PAIRS), store_path)
    return inputs, TrainingData.of(
        derive_feature_tables(store), inputs.read(TRAIN_PAIRS)
    )


def _build_scoring_examples(inputs: InputFolder, training: TrainingData) -> DataFrame:
    return scoring_examples(training.tables, inputs.read(TEST_PAIRS))


def _build_test_examples(inputs: InputFolder, training: TrainingData) -> DataFrame:
    return training.tables.examples(select_rated_pairs(inputs.read(TEST_PAIRS)))


def _score_test_examples(inputs: InputFolder, training: TrainingData) -> DataFrame:
    return training.fit(SHORT_TREES).score(_build_test_examples(inputs, training))


def _predict_rounded_baseline(
    inputs: InputFolder, mu: float | None = None
) -> DataFrame:
    scored = prediction.score_baseline(
        inputs, labelled_pairs(inputs.read(TEST_PAIRS)), mu
    )
    return scored.withColumn(
        "prediction", round_to_output_precision(F.col("prediction"))
    )
