"""Derive labels, rating matrices and validation folds from user-business pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.ratings import FALLBACK_MEAN_RATING, parse_rating

PAIR_KEY = ("user_id", "business_id")
PAIR_ROW_COLUMNS = ("line_no", *PAIR_KEY)


def labelled_pairs(pairs: DataFrame) -> DataFrame:
    """Return all pairs with ``stars`` parsed as ``label``, or null if not a finite number."""
    return pairs.select(*PAIR_ROW_COLUMNS, parse_rating(F.col("stars")).alias("label"))


def select_pairs_without_labels(pairs: DataFrame) -> DataFrame:
    """Return all pairs with ``label`` set to null. ``stars`` is optional and never read."""
    return pairs.select(*PAIR_ROW_COLUMNS, F.lit(None).cast("double").alias("label"))


def select_rated_pairs(pairs: DataFrame) -> DataFrame:
    """Return the pairs that have a rating, including duplicates and rows with null IDs."""
    return labelled_pairs(pairs).filter(F.isnotnull("label"))


def unrated_pairs(pairs: DataFrame) -> DataFrame:
    """Return the unmodified input rows whose ``stars`` is not a finite number."""
    return pairs.filter(F.isnull(parse_rating(F.col("stars"))))


def drop_null_ids(pairs: DataFrame) -> DataFrame:
    """Drop rows with a null ``user_id`` or ``business_id``."""
    return pairs.filter("user_id IS NOT NULL AND business_id IS NOT NULL")


def rating_matrix(rated_pairs: DataFrame) -> DataFrame:
    """Deduplicate to one ``rating`` per user and business, keeping the last by ``line_no``."""
    return (
        drop_null_ids(rated_pairs)
        .groupBy(*PAIR_KEY)
        .agg(F.max_by("label", "line_no").alias("rating"))
    )


def mean_rating(ratings: DataFrame) -> float:
    """Return the mean of a rating matrix, or ``FALLBACK_MEAN_RATING`` if it is empty."""
    mean = ratings.agg(F.avg("rating")).first()[0]
    return FALLBACK_MEAN_RATING if mean is None else mean


def assign_pair_fold(num_folds: int) -> Column:
    """Hash each pair to a fold in ``[0, num_folds)``, so duplicates can't leak across folds."""
    return F.pmod(F.xxhash64(*PAIR_KEY), F.lit(num_folds))


def is_validation_fold(num_folds: int = 5) -> Column:
    """Return whether a pair belongs to the held-out validation fold."""
    return assign_pair_fold(num_folds) == 0


def split_for_validation(
    df: DataFrame, num_folds: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Split rows into training and validation sets, holding out one fold for validation."""
    is_validation = is_validation_fold(num_folds)
    return df.filter(~is_validation), df.filter(is_validation)
