"""Predict users' star ratings for businesses and maintain the supporting tables."""

import argparse
import logging
import re
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import SparkSession

from starcast.jobs import deliveries, prediction, promotion, tables, tuning
from starcast.models.trees import PRODUCTION_TREES, RatingModel, TreeSettings
from starcast.models.tuning import search_space
from starcast.operators.features import FeatureSpace, FeatureTables
from starcast.plans.catalog import get_named_queries
from starcast.session import build_session
from starcast.sources import schemas
from starcast.sources.inputs import InputFolder, load_lines, open_pairs
from starcast.sources.json_records import FieldAliases
from starcast.sources.store import Store
from starcast.streaming import records, scoring
from starcast.streaming.runner import await_all, read_stream
from starcast.workspace import scratch_scope

TABLE_JOBS = {
    "user-profiles": tables.build_user_profiles,
    "business-profiles": tables.build_business_profiles,
    "checkin-summary": tables.build_checkin_summary,
    "tip-statistics": tables.build_tip_statistics,
    "business-activity": tables.build_business_activity,
    "vocabulary": tables.build_vocabulary,
    "business-features": tables.build_business_features,
    "training-examples": tables.build_training_examples,
    "validation-report": tables.validate_inputs,
}
RECORD_STREAMS = {
    "tips": (schemas.TIPS, records.maintain_tip_statistics),
    "users": (schemas.USERS, records.maintain_user_profiles),
    "businesses": (schemas.BUSINESSES, records.maintain_vocabulary),
    "json-lines": (schemas.JSON_LINES, records.route_json_lines),
}

ARGUMENTS = {
    "folder": {"help": "folder of raw files or Parquet tables"},
    "test_file": {"help": "CSV of pairs with a header, or a .parquet table"},
    "pair_files": {
        "help": "file, folder or glob of pair CSVs, or a .parquet table of their lines"
    },
    "delivery": {
        "help": "folder of JSON-lines files, or a .parquet table of their lines"
    },
    "output": {"help": "where the predictions go"},
    "predictions": {"help": "a prediction file or folder"},
    "model": {"help": "folder of the saved model"},
    "store": {"help": "folder of the stored tables"},
    "features": {"help": "store made by publish-features"},
    "source": {"help": "folder in which Parquet files arrive"},
    "table": {"choices": list(TABLE_JOBS)},
    "kind": {"choices": list(RECORD_STREAMS)},
    "name": {
        "choices": sorted(get_named_queries()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "--model": {"help": "use this saved model's global mean and vocabulary"},
    "--trees": {
        "type": int,
        "help": "number of trees, if not 500; for search, the most to try",
    },
    "--tuned": {
        "metavar": "STORE",
        "help": "use the best settings that tune or search stored",
    },
    "--trials": {
        "type": int,
        "default": tuning.SEARCH_TRIALS,
        "help": "total number of trials",
    },
    "--strict": {
        "action": "store_true",
        "help": "stop on a bad line and publish nothing",
    },
    "--interval": {"help": "keep running, with a batch every '1 minute' or so"},
    "--save": {
        "metavar": "PATH",
        "help": "write the whole result as Parquet, to a new path",
    },
}


def predict(spark: SparkSession, args: Namespace) -> None:
    """Train, score and write the CSV: one file if the output ends in .csv, else a folder."""
    inputs = _get_input_folder(spark, args)
    single_file = args.output.endswith(".csv")
    settings = _get_tree_settings(spark, args)
    prediction.predict_ratings(
        inputs, args.test_file, args.output, settings, single_file
    )


def baseline(spark: SparkSession, args: Namespace) -> None:
    """Write the prediction CSV using only stored average ratings."""
    inputs = _get_input_folder(spark, args)
    single_file = args.output.endswith(".csv")
    prediction.predict_baseline(inputs, args.test_file, args.output, single_file)


def evaluate(spark: SparkSession, args: Namespace) -> None:
    """Print the RMSE and error distribution of a prediction file."""
    prediction.evaluate_prediction_file(spark, args.predictions, args.test_file).show()


def train(spark: SparkSession, args: Namespace) -> None:
    """Fit the model and save it with the artifacts needed for scoring."""
    inputs = _get_input_folder(spark, args)
    prediction.train_model(inputs, args.model, _get_tree_settings(spark, args)).show(
        truncate=0, vertical=True
    )


def score(spark: SparkSession, args: Namespace) -> None:
    """Score pair files with a saved model, writing separate predictions for each file."""
    inputs = _get_input_folder(spark, args)
    prediction.score_pair_files(args.model, inputs, args.pair_files, args.output)


def recommend(spark: SparkSession, args: Namespace) -> None:
    """Store each user's top ten unvisited businesses."""
    model = RatingModel.load(spark, args.model)
    prediction.publish_recommendations(
        model, _get_input_folder(spark, args), args.store
    )


def evaluate_lists(spark: SparkSession, args: Namespace) -> None:
    """Print ranking metrics for recommendations, evaluated against a test file's ratings."""
    model = RatingModel.load(spark, args.model)
    inputs = _get_input_folder(spark, args)
    store = prediction.publish_list_evaluation(
        model, inputs, args.test_file, args.store
    )
    store.read("list_evaluation_summary").show()


def retrain(spark: SparkSession, args: Namespace) -> None:
    """Merge a delivery into a feature store, retrain, and promote the new model if it is better."""
    inputs = _get_input_folder(spark, args)
    lines = load_lines(spark, args.delivery)
    promotion.retrain_and_promote(
        inputs, lines, args.test_file, args.model, args.store
    ).show()


def tune(spark: SparkSession, args: Namespace) -> None:
    """Cross-validate a grid of depths and learning rates, and store the best settings."""
    examples = prediction.TrainingData.build(_get_input_folder(spark, args)).examples
    base_settings = replace(
        PRODUCTION_TREES, tree_count=args.trees or PRODUCTION_TREES.tree_count
    )
    tuning.tune_grid(examples, args.store, base_settings).read("grid_results").orderBy(
        "cv_rmse"
    ).show()


def search(spark: SparkSession, args: Namespace) -> None:
    """Run an adaptive hyperparameter search, resuming from stored trials, and store the best."""
    examples = prediction.TrainingData.build(_get_input_folder(spark, args)).examples
    space = search_space(args.trees or PRODUCTION_TREES.tree_count)
    store = tuning.search_settings(examples, args.store, space, args.trials)
    tuning.trial_report(store).show(args.trials)


def build(spark: SparkSession, args: Namespace) -> None:
    """Build and store a table derived from the inputs."""
    TABLE_JOBS[args.table](_get_input_folder(spark, args), args.store)


def build_feature_store(spark: SparkSession, args: Namespace) -> None:
    """Store scoring examples with the profile and activity tables that deliveries update."""
    inputs = _get_input_folder(spark, args)
    pairs = open_pairs(spark, args.test_file)
    tables.build_feature_store(
        inputs, pairs, args.store, _load_feature_space(spark, args)
    )


def publish_features(spark: SparkSession, args: Namespace) -> None:
    """Store the features of all users and businesses, for stream-scores."""
    site = _get_input_folder(spark, args).site()
    tables.publish_feature_tables(
        FeatureTables.build(site, _load_feature_space(spark, args)), args.store
    )


def load_pairs(spark: SparkSession, args: Namespace) -> None:
    """Load pair files into one typed table, and quarantine files with an invalid header."""
    tables.load_pair_files(load_lines(spark, args.pair_files), args.store)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load a delivery into typed tables, and quarantine its invalid lines."""
    lines = load_lines(spark, args.delivery)
    deliveries.ingest_delivery(lines, args.store, args.strict, _get_field_aliases(args))


def apply_delivery(spark: SparkSession, args: Namespace) -> None:
    """Merge a delivery into the stored profiles, activity and scoring examples."""
    deliveries.apply_delivery(
        load_lines(spark, args.delivery), args.store, _get_field_aliases(args)
    )


def rescore(spark: SparkSession, args: Namespace) -> None:
    """Update a feature store's predictions, scoring only the pairs affected by deliveries."""
    prediction.rescore(RatingModel.load(spark, args.model), spark, args.store)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update stored tables from a stream of records."""
    table, start_stream = RECORD_STREAMS[args.kind]
    if table is schemas.JSON_LINES:
        start_stream = partial(start_stream, other_names=_get_field_aliases(args))
    await_all(
        start_stream(read_stream(spark, args.source, table), args.store, args.interval)
    )


def stream_scores(spark: SparkSession, args: Namespace) -> None:
    """Score pairs as they arrive."""
    pairs = read_stream(spark, args.source, schemas.TEST_PAIRS)
    await_all(
        scoring.score_pair_stream(
            pairs, args.model, args.features, args.store, args.interval
        )
    )


def stream_errors(spark: SparkSession, args: Namespace) -> None:
    """Monitor the baseline's monthly error as reviews arrive."""
    reviews = read_stream(spark, args.source, schemas.REVIEWS)
    profiles = map(
        _get_input_folder(spark, args).read, (schemas.USERS, schemas.BUSINESSES)
    )
    await_all(
        scoring.monitor_monthly_error(reviews, *profiles, args.store, args.interval)
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of Parquet tables, and show its first rows or save it."""
    result = get_named_queries()[args.name](spark, args.folder)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


COMMANDS: dict[Callable[[SparkSession, Namespace], None], tuple[str, ...]] = {
    predict: ("folder", "test_file", "output", "--trees", "--tuned"),
    baseline: ("folder", "test_file", "output"),
    evaluate: ("predictions", "test_file"),
    train: ("folder", "model", "--trees", "--tuned"),
    score: ("model", "folder", "pair_files", "output"),
    recommend: ("model", "folder", "store"),
    evaluate_lists: ("model", "folder", "test_file", "store"),
    retrain: ("model", "folder", "delivery", "test_file", "store"),
    tune: ("folder", "store", "--trees"),
    search: ("folder", "store", "--trees", "--trials"),
    build: ("table", "folder", "store"),
    build_feature_store: ("folder", "test_file", "store", "--model"),
    publish_features: ("folder", "store", "--model"),
    load_pairs: ("pair_files", "store"),
    ingest: ("delivery", "store", "--strict"),
    apply_delivery: ("delivery", "store"),
    rescore: ("model", "store"),
    stream: ("kind", "source", "store", "--interval"),
    stream_scores: ("source", "model", "features", "store", "--interval"),
    stream_errors: ("source", "folder", "store", "--interval"),
    query: ("name", "folder", "--save"),
}


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse CLI arguments into a namespace whose ``command`` is called as (spark, args)."""
    parser = argparse.ArgumentParser(prog="starcast", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--field",
        action="append",
        default=[],
        type=_field_name,
        metavar="FILE:FIELD=NAME",
        help="what a JSON file calls a declared field, such as checkin.json:time_slots=time",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    with build_session(settings=spark_conf) as spark, scratch_scope(spark):
        args.command(spark, args)


def _field_name(option: str) -> tuple[str, str, str]:
    if match := re.fullmatch(r"([^:]+):(\w+)=(.+)", option):
        return match.groups()
    raise argparse.ArgumentTypeError(f"{option} isn't of the form FILE:FIELD=NAME")


def _get_field_aliases(args: Namespace) -> FieldAliases:
    aliases: dict[str, dict[str, str]] = {}
    for file_name, field_name, alias in args.field:
        aliases.setdefault(file_name, {})[field_name] = alias
    return aliases


def _get_input_folder(spark: SparkSession, args: Namespace) -> InputFolder:
    return InputFolder(spark, args.folder, _get_field_aliases(args))


def _get_tree_settings(spark: SparkSession, args: Namespace) -> TreeSettings:
    settings = (
        tuning.best_settings(spark, args.tuned) if args.tuned else PRODUCTION_TREES
    )
    return replace(settings, tree_count=args.trees or settings.tree_count)


def _load_feature_space(spark: SparkSession, args: Namespace) -> FeatureSpace | None:
    return (
        tables.read_feature_space(Store.open(spark, args.model)) if args.model else None
    )
