"""Queries that run each streaming job on one Parquet source table and return its stored output."""

from pyspark.sql import DataFrame, SparkSession
from starcast.jobs.prediction import TrainingData
from starcast.jobs.tables import publish_feature_tables
from starcast.models.trees import SHORT_TREES
from starcast.sources.inputs import InputFolder
from starcast.sources.schemas import (
    BUSINESSES,
    JSON_LINES,
    REVIEWS,
    TEST_PAIRS,
    TIPS,
    USERS,
    Table,
)
from starcast.sources.store import Store
from starcast.streaming import records, scoring
from starcast.streaming.runner import await_all, read_stream
from starcast.workspace import run_concurrently, new_scratch_path


def stream_tip_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update per-business tip statistics from a stream of tips."""
    path = new_scratch_path(spark, "tip_stream")
    await_all(records.maintain_tip_statistics(_stream(spark, data_dir, TIPS), path))
    return Store.open(spark, path).read("tip_statistics")


def stream_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update user profiles from a stream of possibly out-of-order records."""
    path = new_scratch_path(spark, "user_stream")
    await_all(records.maintain_user_profiles(_stream(spark, data_dir, USERS), path))
    return Store.open(spark, path).read("user_profiles")


def stream_attribute_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update attribute support and vocabulary indexes from streamed businesses."""
    path = new_scratch_path(spark, "business_stream")
    await_all(records.maintain_vocabulary(_stream(spark, data_dir, BUSINESSES), path))
    return records.read_attribute_support(Store.open(spark, path))


def stream_score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a model and feature tables, then append predictions for a stream of pairs."""
    model_path, features_path, output_path = (
        new_scratch_path(spark, name) for name in ("model", "features", "scores")
    )
    training = TrainingData.build(InputFolder(spark, data_dir))
    run_concurrently(
        spark,
        lambda: training.fit(SHORT_TREES).save(spark, model_path),
        lambda: publish_feature_tables(training.tables, features_path),
    )
    pairs = _stream(spark, data_dir, TEST_PAIRS)
    await_all(scoring.score_pair_stream(pairs, model_path, features_path, output_path))
    return Store.open(spark, output_path).read("predictions")


def stream_monthly_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the baseline's error per review month from a stream of reviews."""
    inputs = InputFolder(spark, data_dir)
    path = new_scratch_path(spark, "review_stream")
    reviews = _stream(spark, data_dir, REVIEWS)
    users = inputs.read(USERS)
    businesses = inputs.read(BUSINESSES)
    await_all(scoring.monitor_monthly_error(reviews, users, businesses, path))
    return (
        Store.open(spark, path)
        .read("monthly_error")
        .select(*scoring.MONTHLY_ERROR_COLUMNS)
    )


def _stream(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return read_stream(spark, InputFolder(spark, data_dir).parquet_path(table), table)
