"""Candidate features that the model does not currently use."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import history, profiles
from starcast.operators.pairs import select_rated_pairs, rating_matrix
from starcast.sources.inputs import InputFolder
from starcast.sources.schemas import (
    BUSINESSES,
    REVIEWS,
    TEST_PAIRS,
    TIPS,
    TRAIN_PAIRS,
    USERS,
)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time averages and tip counts, using only data from before each review."""
    inputs = InputFolder(spark, data_dir)
    return history.compute_point_in_time_features(
        inputs.read(REVIEWS), inputs.read(TIPS)
    )
