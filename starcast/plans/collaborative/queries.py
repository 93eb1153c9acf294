"""Collaborative filtering on the rating matrix alone, without side features."""

from pyspark.sql import DataFrame, SparkSession

from starcast.models import biases
from starcast.models.factors import FactorModel
from starcast.operators.pairs import select_rated_pairs, rating_matrix
from starcast.sources.inputs import InputFolder
from starcast.sources.schemas import TEST_PAIRS, TRAIN_PAIRS
from starcast.workspace import materialize


def rating_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit user and business rating biases jointly with ridge regression."""
    return biases.fit_rating_biases(_load_rating_matrix(InputFolder(spark, data_dir)))


def latent_factor_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test pair's rating from user and business biases and latent factors."""
    inputs = InputFolder(spark, data_dir)
    return FactorModel.fit(_load_rating_matrix(inputs)).predict(inputs.read(TEST_PAIRS))


def _load_rating_matrix(inputs: InputFolder) -> DataFrame:
    return materialize(rating_matrix(select_rated_pairs(inputs.read(TRAIN_PAIRS))))
