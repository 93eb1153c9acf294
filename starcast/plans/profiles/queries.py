"""Current profiles, user engagement and the global mean rating."""

from pyspark.sql import DataFrame, SparkSession

from starcast.jobs import tables
from starcast.operators import profiles
from starcast.sources.inputs import InputFolder
from starcast.sources.schemas import BUSINESSES, USERS
from starcast.workspace import new_scratch_path


def business_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of each business's latest complete record."""
    path = new_scratch_path(spark, "business_profiles")
    store = tables.build_business_profiles(InputFolder(spark, data_dir), path)
    return store.read("business_profiles")


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of each user's latest complete record, with tenure and list lengths."""
    path = new_scratch_path(spark, "user_profiles")
    return tables.build_user_profiles(InputFolder(spark, data_dir), path).read(
        "user_profiles"
    )


def user_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's log tenure, reviews per day, and fans and useful votes per review."""
    users = profiles.user_profiles(InputFolder(spark, data_dir).read(USERS))
    return profiles.add_engagement_metrics(users).select(
        "user_id", *profiles.ENGAGEMENT_COLUMNS
    )


def global_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review-weighted mean of business stars, used to impute missing averages."""
    return profiles.compute_global_mean_summary(
        InputFolder(spark, data_dir).read(BUSINESSES)
    )
