"""Retrain after a delivery, and promote the new model only if it outperforms the current one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.jobs.deliveries import apply_delivery, ingest_delivery
from starcast.jobs.prediction import TrainingData
from starcast.jobs.tables import derive_feature_tables, migrate_feature_space
from starcast.models.trees import RatingModel
from starcast.operators.errors import rmse
from starcast.operators.features import FeatureSpace, FeatureTables
from starcast.operators.pairs import select_rated_pairs
from starcast.operators.records import union_by_name
from starcast.sources.inputs import InputFolder, open_pairs
from starcast.sources.json_records import classify_lines
from starcast.sources.schemas import BUSINESSES, TRAIN_PAIRS

# The latest candidate is saved in this subfolder of the served model, even if it isn't promoted.
CANDIDATE_FOLDER = "candidate"

_REPORT_SCHEMA = (
    "model string, mu double, vocabulary array<string>, train_rows bigint, test_rows bigint, "
    "test_rmse double, is_served boolean"
)


def retrain_and_promote(
    inputs: InputFolder,
    lines: DataFrame,
    test_file: str,
    model_path: str,
    store_path: str,
) -> DataFrame:
    """Merge a delivery into a feature store, retrain, and compare against the served model.

    The candidate uses the served model's hyperparameters, with a refitted global mean and
    vocabulary. Both models are evaluated on ``test_file`` using features from the merged records.
    The candidate is promoted to the latest version under ``model_path`` only if its RMSE is
    strictly lower, and the store's examples are then rebuilt in its feature space. Every step is
    safe to rerun after an interruption.

    Returns one row for the ``current`` model and one for the ``candidate``.
    """
    spark = inputs.spark
    current = RatingModel.load(spark, model_path)
    classified = classify_lines(lines, other_names=inputs.other_names)
    ingest_delivery(lines, store_path, classified=classified)
    store = apply_delivery(lines, store_path, classified=classified)

    business_records = union_by_name(
        inputs.read(BUSINESSES), store.read(BUSINESSES.name)
    )
    space = FeatureSpace.fit(business_records, current=store.read("business_profiles"))
    training_data = TrainingData.of(
        derive_feature_tables(store, space=space), inputs.read(TRAIN_PAIRS)
    )
    candidate = training_data.fit(current.settings)
    candidate.save(spark, f"{model_path}/{CANDIDATE_FOLDER}")

    test_pairs = select_rated_pairs(open_pairs(spark, test_file))
    train_count = training_data.examples.count()

    def evaluate_model(model: RatingModel, tables: FeatureTables) -> tuple:
        # Round so that floating-point noise from summation order can't promote an equal model.
        metric_exprs = F.count("*"), F.round(rmse(), 12)
        metrics = model.score(tables.examples(test_pairs)).agg(*metric_exprs).first()
        return model.space.mu, list(model.space.vocabulary), train_count, *metrics

    current_result = evaluate_model(
        current, derive_feature_tables(store, space=current.space)
    )
    candidate_result = evaluate_model(candidate, training_data.tables)
    should_promote = (
        candidate_result[-1] is not None and candidate_result[-1] < current_result[-1]
    )
    if should_promote:
        candidate.save(spark, model_path)
    migrate_feature_space(store, space if should_promote else current.space)
    return spark.createDataFrame(
        [
            ("current", *current_result, not should_promote),
            ("candidate", *candidate_result, should_promote),
        ],
        _REPORT_SCHEMA,
    )
