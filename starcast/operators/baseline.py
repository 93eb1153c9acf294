"""Baseline predictions from stored average ratings, used as the model's fallback and benchmark."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.ratings import clip_rating
from starcast.operators.joins import join_lookup_tables


def compute_baseline_score(mu: float) -> Column:
    """Return ``u_average_stars + b_stars - mu``, imputing null averages with the global mean."""
    return (
        F.coalesce("u_average_stars", F.lit(mu)) + F.coalesce("b_stars", F.lit(mu)) - mu
    )


def add_baseline_predictions(
    pairs: DataFrame,
    user_profiles: DataFrame,
    business_profiles: DataFrame,
    mu: float,
    spread_by: Sequence[str] = ("line_no",),
) -> DataFrame:
    """Add ``raw_score`` and the clipped ``prediction`` to every pair."""
    average_lookups = {
        "user_id": user_profiles.selectExpr(
            "user_id", "average_stars AS u_average_stars"
        ),
        "business_id": business_profiles.selectExpr("business_id", "stars AS b_stars"),
    }
    return (
        join_lookup_tables(pairs, average_lookups, spread_by=spread_by)
        .select(*pairs.columns, compute_baseline_score(mu).alias("raw_score"))
        .withColumn("prediction", clip_rating(F.col("raw_score")))
    )
