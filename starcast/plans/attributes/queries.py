"""Encoding of raw business attributes as numeric feature vectors."""

from pyspark.sql import DataFrame, SparkSession

from starcast.jobs import tables
from starcast.operators import attributes, profiles
from starcast.operators.pairs import select_rated_pairs
from starcast.sources.inputs import InputFolder
from starcast.sources.schemas import BUSINESSES, TRAIN_PAIRS
from starcast.workspace import new_scratch_path


def attribute_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode attributes into one typed and encoded row per business and attribute."""
    return attributes.explode_attributes(_load_business_profiles(spark, data_dir))


def attribute_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count businesses per attribute name."""
    return attributes.compute_attribute_frequency(
        _load_business_profiles(spark, data_dir)
    )


def attribute_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the indexed vocabulary of attributes frequent enough to use as features."""
    path = new_scratch_path(spark, "vocabulary")
    return tables.build_vocabulary(InputFolder(spark, data_dir), path).read(
        "attribute_vocabulary"
    )


def attribute_sparse_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero values of vocabulary attributes as a sparse matrix."""
    businesses = _load_business_profiles(spark, data_dir)
    return attributes.build_sparse_attribute_values(
        businesses, attributes.learn_vocabulary(businesses)
    )


def attribute_dense_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dense vector for each business, with one element per vocabulary attribute."""
    businesses = _load_business_profiles(spark, data_dir)
    vectors = attributes.add_attribute_vector(
        businesses, attributes.learn_vocabulary(businesses)
    )
    return vectors.select("business_id", "attribute_values")


def attribute_encoding_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count businesses per attribute value that has no encoding rule and defaults to 0."""
    return attributes.find_encoding_gaps(_load_business_profiles(spark, data_dir))


def attribute_rating_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean ratings of businesses where each vocabulary attribute is true, false or absent."""
    businesses = _load_business_profiles(spark, data_dir)
    rated_pairs = select_rated_pairs(InputFolder(spark, data_dir).read(TRAIN_PAIRS))
    return attributes.compute_rating_lift(
        businesses, rated_pairs, attributes.learn_vocabulary(businesses)
    )


def _load_business_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.business_profiles(InputFolder(spark, data_dir).read(BUSINESSES))
