"""Feature tables and feature statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.jobs import tables
from starcast.operators.features import FeatureSpace, FeatureTables, unpack_vector
from starcast.operators.pairs import select_rated_pairs, select_pairs_without_labels
from starcast.operators.records import union_by_name
from starcast.sources.inputs import InputFolder
from starcast.sources.schemas import TEST_PAIRS, TRAIN_PAIRS
from starcast.workspace import new_scratch_path


def training_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one labelled example per rated training pair, unpacked from its stored vector."""
    path = new_scratch_path(spark, "training_examples")
    store = tables.build_training_examples(InputFolder(spark, data_dir), path)
    return unpack_vector(
        store.read("training_examples"), tables.read_feature_space(store)
    )


def scoring_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one unlabelled example per test pair, unpacked from its stored vector."""
    inputs = InputFolder(spark, data_dir)
    path = new_scratch_path(spark, "scoring_examples")
    store = tables.build_scoring_examples(inputs, inputs.read(TEST_PAIRS), path)
    return unpack_vector(
        store.read("scoring_examples"), tables.read_feature_space(store)
    )


def business_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table for all businesses with a profile or any activity."""
    path = new_scratch_path(spark, "business_features")
    store = tables.build_business_features(InputFolder(spark, data_dir), path)
    return store.read("business_features")


def _build_training_examples(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, FeatureSpace]:
    inputs = InputFolder(spark, data_dir)
    features = FeatureTables.build(inputs.site())
    return (
        features.examples(select_rated_pairs(inputs.read(TRAIN_PAIRS))),
        features.space,
    )
