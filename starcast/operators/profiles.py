"""Build the latest profile for each user and business, and compute the global mean rating."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.arithmetic import safe_ratio
from starcast.functions.dates import TENURE_REFERENCE_DATE, tenure_days
from starcast.functions.json_values import allow_duplicate_keys, array_length
from starcast.functions.ratings import FALLBACK_MEAN_RATING
from starcast.operators.records import filter_complete_rows, get_latest_complete_rows
from starcast.sources.schemas import BUSINESSES, USERS

USER_PROFILE_NUMERIC_COLUMNS = (
    "average_stars",
    "review_count",
    "fans",
    "funny",
    "cool",
    "useful",
    "elite_years",
    "tenure_days",
    "compliment_funny",
    "compliment_cool",
    "compliment_photos",
    "compliment_writer",
    "compliment_hot",
    "compliment_note",
    "friend_count",
)
ENGAGEMENT_COLUMNS = (
    "log_tenure",
    "reviews_per_day",
    "fans_per_review",
    "useful_per_review",
)


def business_profiles(businesses: DataFrame) -> DataFrame:
    """Return each business's latest complete record, without merging or modifying values."""
    return get_latest_complete_rows(
        businesses, BUSINESSES, "review_count", "stars", "is_open", "attributes"
    )


def user_profiles(users: DataFrame, as_of: date = TENURE_REFERENCE_DATE) -> DataFrame:
    """Return each user's latest complete record, with tenure, elite years and friend count.

    ``elite`` and ``friends`` are counted only if they are JSON arrays; comma-separated text gives 0.
    """

    def array_length_or_zero(col_name: str) -> Column:
        return F.coalesce(array_length(F.col(col_name)), F.lit(0))

    enriched_users = allow_duplicate_keys(users).withColumns(
        {
            "elite_years": array_length_or_zero("elite"),
            "tenure_days": tenure_days(F.col("member_since"), as_of),
            "friend_count": array_length_or_zero("friends"),
        }
    )
    return get_latest_complete_rows(
        enriched_users, USERS, *USER_PROFILE_NUMERIC_COLUMNS
    )


def add_engagement_metrics(profiles: DataFrame) -> DataFrame:
    """Add the four ``ENGAGEMENT_COLUMNS`` to user profiles."""
    return profiles.withColumns(
        {
            "log_tenure": F.log1p("tenure_days"),
            "reviews_per_day": safe_ratio("review_count", "tenure_days"),
            "fans_per_review": safe_ratio("fans", "review_count"),
            "useful_per_review": safe_ratio("useful", "review_count"),
        }
    )


def compute_global_mean_summary(businesses: DataFrame) -> DataFrame:
    """Return a single row with ``mu``, the mean of business stars weighted by review count.

    All complete records are included, even those superseded by a later version.
    """
    total_reviews = F.coalesce(F.sum("review_count"), F.lit(0))
    weighted_stars = F.sum(F.col("stars") * F.col("review_count"))
    mu = F.when(total_reviews > 0, weighted_stars / total_reviews).otherwise(
        FALLBACK_MEAN_RATING
    )
    return filter_complete_rows(businesses, BUSINESSES).agg(
        mu.alias("mu"),
        total_reviews.alias("total_reviews"),
        F.count("*").alias("business_rows"),
    )


def compute_global_mean(businesses: DataFrame) -> float:
    """Return the global mean rating, used as the default for unknown users and businesses."""
    return compute_global_mean_summary(businesses).first().mu
