"""Jobs that train the rating model and write predictions."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.jobs.tables import (
    EXAMPLE_COLUMNS,
    load_pair_files,
    quarantine_training_rows,
    read_feature_space,
)
from starcast.models.recommendations import Candidates, evaluate_lists, recommend
from starcast.models.trees import (
    PRODUCTION_TREES,
    RatingModel,
    TreeSettings,
    default_partitions,
)
from starcast.operators import profiles
from starcast.operators.baseline import add_baseline_predictions
from starcast.operators.errors import error_distribution, rmse
from starcast.operators.features import FeatureTables
from starcast.operators.pairs import (
    PAIR_KEY,
    PAIR_ROW_COLUMNS,
    labelled_pairs,
    select_rated_pairs,
    unrated_pairs,
)
from starcast.sources import prediction_csv
from starcast.sources.inputs import InputFolder, load_lines, open_pairs
from starcast.sources.pair_files import read_pair_csv
from starcast.sources.schemas import BUSINESSES, TRAIN_PAIRS, USERS
from starcast.sources.store import Replace, Store, Upsert
from starcast.workspace import run_concurrently, materialize

# Invalid rows are quarantined in a store at the job's output path plus this suffix.
QUARANTINE_SUFFIX = ".set_aside"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingData:
    """Materialized feature tables and labelled training examples."""

    tables: FeatureTables
    examples: DataFrame

    @classmethod
    def build(cls, inputs: InputFolder) -> "TrainingData":
        """Fit the global mean and the vocabulary, and build one example per rated pair."""
        return cls.of(FeatureTables.build(inputs.site()), inputs.read(TRAIN_PAIRS))

    @classmethod
    def of(cls, tables: FeatureTables, pairs: DataFrame) -> "TrainingData":
        """Build one example per rated pair from the given feature tables."""
        tables = tables.materialized()
        examples = tables.examples(select_rated_pairs(pairs))
        return cls(tables, materialize(examples.select(*EXAMPLE_COLUMNS)))

    def fit(self, settings: TreeSettings) -> RatingModel:
        """Train a model on all examples."""
        return RatingModel.fit(self.examples, self.tables.space, settings)


def fit_on_pairs(
    tables: FeatureTables, pairs: DataFrame, settings: TreeSettings
) -> RatingModel:
    """Train the same model as ``TrainingData.fit`` without materializing single-use examples."""
    rated_pairs = select_rated_pairs(pairs)
    num_partitions = settings.partitions or default_partitions(rated_pairs.count())
    resolved_settings = replace(settings, partitions=num_partitions)
    return RatingModel.fit(
        tables.examples(rated_pairs), tables.space, resolved_settings
    )


def predict_ratings(
    inputs: InputFolder,
    test_file: str,
    output: str,
    settings: TreeSettings = PRODUCTION_TREES,
    single_file: bool = False,
) -> DataFrame:
    """Train on the input folder's ratings, score ``test_file`` and write the prediction CSV.

    Returns the scored pairs. Incomplete records and unrated training rows are quarantined.
    """
    prediction_csv.check_replaceable(inputs.spark, output)
    pairs = open_pairs(inputs.spark, test_file).select(*PAIR_ROW_COLUMNS)
    training_data = TrainingData.build(inputs)
    model, quarantine_store = run_concurrently(
        inputs.spark,
        lambda: training_data.fit(settings),
        lambda: _open_quarantine_store(inputs, output).stage(
            *quarantine_training_rows(inputs)
        ),
    )
    scored = model.score(training_data.tables.examples(pairs))
    scored = materialize(scored.select(*PAIR_ROW_COLUMNS, "prediction"))
    prediction_csv.write_predictions(scored, output, single_file)
    quarantine_store.publish()
    return scored


def train_model(
    inputs: InputFolder, model_path: str, settings: TreeSettings = PRODUCTION_TREES
) -> DataFrame:
    """Fit and save the model. Returns a one-row summary of the model reloaded from storage."""
    training_data = TrainingData.build(inputs)
    training_data.fit(settings).save(inputs.spark, model_path)
    model = RatingModel.load(inputs.spark, model_path)
    unrated_count = unrated_pairs(inputs.read(TRAIN_PAIRS)).count()
    return model.score(training_data.examples).agg(
        F.count("*").alias("train_rows"),
        F.lit(unrated_count).cast("bigint").alias("unrated_rows"),
        F.lit(model.trees.numFeatures).alias("feature_count"),
        F.lit(list(model.space.vocabulary)).cast("array<string>").alias("vocabulary"),
        F.lit(model.space.mu).alias("mu"),
        F.lit(model.trees.getNumTrees).alias("tree_count"),
        F.stddev_pop("label").alias("label_stddev"),
        rmse().alias("train_rmse"),
    )


def score_pair_files(
    model_path: str, inputs: InputFolder, pair_files: str, output: str
) -> DataFrame:
    """Score CSV files of pairs with a saved model, writing separate predictions for each file.

    Uses the saved trees, global mean and vocabulary without refitting. Files with an invalid header
    are logged and quarantined next to the output. Returns the scored pairs.
    """
    spark = inputs.spark
    prediction_csv.check_replaceable(spark, output)
    model, pair_store = run_concurrently(
        spark,
        lambda: RatingModel.load(spark, model_path),
        lambda: load_pair_files(
            load_lines(spark, pair_files), _open_quarantine_store(inputs, output).root
        ),
    )
    invalid_headers = pair_store.read("quarantined_files").filter("is_header")
    invalid_count, sample_file = invalid_headers.agg(
        F.count("*"), F.min("file_name")
    ).first()
    if invalid_count:
        log.warning(
            "Bad header in %d file(s), such as %s; see %s.",
            invalid_count,
            sample_file,
            pair_store.root,
        )
    examples = FeatureTables.build(inputs.site(), model.space).examples(
        pair_store.read("pairs")
    )
    scored = model.score(examples).select(
        "line_no", "file_name", *PAIR_KEY, "raw_score", "prediction"
    )
    scored = materialize(scored)
    prediction_csv.write_predictions_per_file(scored, output)
    return scored


def rescore(model: RatingModel, spark: SparkSession, path: str) -> Store:
    """Refresh a feature store's ``predictions`` table from its scoring examples.

    Only ``pairs_to_rescore`` are scored and upserted. A full refresh runs instead if the stored
    predictions are missing or were produced by a different model.
    """
    store = Store.open(spark, path)
    model.check_space(read_feature_space(store))

    def score_examples(examples: DataFrame) -> DataFrame:
        return model.score(examples).select(*PAIR_ROW_COLUMNS, "prediction")

    if (
        "predictions" not in store.tables
        or store.properties.get("scored_by") != model.trees.uid
    ):
        change = Replace("predictions", score_examples(store.read("scoring_examples")))
    elif "pairs_to_rescore" in store.tables:
        pending = store.read(
            "scoring_examples", store.read("pairs_to_rescore").select("line_no")
        )
        change = Upsert("predictions", score_examples(pending), "line_no")
    else:
        return store
    store = store.stage(change).without("pairs_to_rescore")
    return store.with_properties(scored_by=model.trees.uid).publish()


def score_baseline(
    inputs: InputFolder, pairs: DataFrame, mu: float | None = None
) -> DataFrame:
    """Add baseline ``raw_score`` and ``prediction``. Pass ``mu`` to reuse a known global mean."""
    businesses = inputs.read(BUSINESSES)
    return add_baseline_predictions(
        pairs,
        profiles.user_profiles(inputs.read(USERS)),
        profiles.business_profiles(businesses),
        profiles.compute_global_mean(businesses) if mu is None else mu,
    )


def predict_baseline(
    inputs: InputFolder, test_file: str, output: str, single_file: bool = False
) -> DataFrame:
    """Write the prediction CSV using only stored average ratings. Returns the scored pairs."""
    pairs = open_pairs(inputs.spark, test_file).select(*PAIR_ROW_COLUMNS)
    scored = materialize(score_baseline(inputs, pairs))
    prediction_csv.write_predictions(scored, output, single_file)
    return scored


def evaluate_prediction_file(
    spark: SparkSession, predictions_path: str, test_file: str
) -> DataFrame:
    """Compute the RMSE and error distribution of a prediction CSV against its test CSV.

    Rows are joined on line number because pairs may repeat. Evaluation fails unless both files
    list the same pairs in the same order.
    """
    predictions, test_pairs = run_concurrently(
        spark,
        lambda: read_pair_csv(spark, predictions_path, "prediction"),
        lambda: labelled_pairs(read_pair_csv(spark, test_file)),
    )
    pair_expr = "struct(user_id, business_id)"
    joined = test_pairs.selectExpr("line_no", "label", f"{pair_expr} AS asked").join(
        predictions.selectExpr(
            "line_no", "double(prediction)", f"{pair_expr} AS written"
        ),
        "line_no",
        "full",
    )
    error_message = F.format_string(
        "Row %d names different pairs in the two files.", "line_no"
    )
    matched = joined.filter(
        F.isnull(F.assert_true(F.equal_null("asked", "written"), error_message))
    )
    return error_distribution(matched).select(
        "bucket", "pairs", "share", "total_pairs", "rmse"
    )


def publish_recommendations(
    model: RatingModel,
    inputs: InputFolder,
    path: str,
    tables: FeatureTables | None = None,
) -> Store:
    """Overwrite the ``recommendations`` table with each user's top unvisited businesses.

    Pass ``tables`` to reuse feature tables already built in the model's feature space.
    """
    tables = tables or FeatureTables.build(inputs.site(), model.space)
    rated_pairs = select_rated_pairs(inputs.read(TRAIN_PAIRS))
    recommendations = recommend(model, tables, rated_pairs, inputs.read(BUSINESSES))
    return (
        Store.open(inputs.spark, path)
        .stage(Replace("recommendations", recommendations))
        .publish()
    )


def publish_list_evaluation(
    model: RatingModel,
    inputs: InputFolder,
    test_file: str,
    path: str,
    tables: FeatureTables | None = None,
) -> Store:
    """Evaluate recommendations and a popularity baseline on the ratings in ``test_file``.

    The baseline recommends the most reviewed businesses. Publishes per-user metrics as
    ``list_evaluation`` and their means as ``list_evaluation_summary``.
    """
    tables = tables or FeatureTables.build(inputs.site(), model.space)
    candidates = Candidates.find(
        select_rated_pairs(inputs.read(TRAIN_PAIRS)), inputs.read(BUSINESSES)
    )
    test_pairs = select_rated_pairs(open_pairs(inputs.spark, test_file))
    change = Replace(
        "list_evaluation", evaluate_lists(model, tables, candidates, test_pairs)
    )
    store = Store.open(inputs.spark, path).stage(change)
    metrics = ("model_hits", "model_ndcg", "popular_hits", "popular_ndcg")
    summary = store.read("list_evaluation").agg(
        F.count("*").alias("users"),
        *[F.avg(name).alias(f"mean_{name}") for name in metrics],
    )
    return store.stage(Replace("list_evaluation_summary", summary)).publish()


def _open_quarantine_store(inputs: InputFolder, output: str) -> Store:
    return Store.open(inputs.spark, output.rstrip("/") + QUARANTINE_SUFFIX)
