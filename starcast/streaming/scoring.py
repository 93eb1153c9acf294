"""Streaming queries that score incoming records against static tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starcast.functions.ratings import round_to_output_precision
from starcast.jobs.tables import read_feature_tables
from starcast.models.trees import RatingModel
from starcast.operators import profiles
from starcast.operators.baseline import add_baseline_predictions
from starcast.operators.history import select_timestamped_ratings
from starcast.operators.pairs import PAIR_ROW_COLUMNS
from starcast.operators.records import union_by_name
from starcast.sources.store import Append, Replace, Store
from starcast.streaming.runner import flag_new_groups, write_to_store
from starcast.workspace import run_concurrently, materialize

# Minimum absolute error, in stars, that counts as a large error.
LARGE_ERROR_THRESHOLD = 2.0

MONTHLY_ERROR_COLUMNS = ("month_start", "review_count", "rmse", "large_errors")

_MONTHLY_TOTAL_COLUMNS = ("review_count", "squared_error", "large_errors")


def score_pair_stream(
    pairs_df: DataFrame,
    model_path: str,
    features_path: str,
    path: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Score each incoming pair and append the result to ``predictions``.

    The saved model and the published feature tables are loaded once, when the stream starts.
    """
    spark = pairs_df.sparkSession
    model = RatingModel.load(spark, model_path)
    feature_tables = read_feature_tables(Store.open(spark, features_path))
    model.check_space(feature_tables.space)

    def score_batch(store: Store, batch_df: DataFrame) -> Store:
        scored_df = model.score(feature_tables.examples(materialize(batch_df)))
        output_columns = (
            *PAIR_ROW_COLUMNS,
            "user_known",
            "business_known",
            "prediction",
        )
        return store.stage(Append("predictions", scored_df.select(*output_columns)))

    return [
        write_to_store(
            pairs_df.select(*PAIR_ROW_COLUMNS),
            path,
            "predictions",
            score_batch,
            interval=interval,
        )
    ]


def monitor_monthly_error(
    reviews_df: DataFrame,
    users_df: DataFrame,
    businesses_df: DataFrame,
    path: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Maintain ``monthly_error``, the baseline model's error metrics by review month.

    Every review is retained in state, so duplicates count once however far apart they arrive.
    Running totals are stored per month, so a late review updates the month it was posted in.
    """
    user_averages_df = profiles.user_profiles(users_df).select(
        "user_id", "average_stars"
    )
    business_averages_df = profiles.business_profiles(businesses_df).select(
        "business_id", "stars"
    )
    baseline_inputs = run_concurrently(
        reviews_df.sparkSession,
        lambda: materialize(user_averages_df),
        lambda: materialize(business_averages_df),
        lambda: profiles.compute_global_mean(businesses_df),
    )

    def update_monthly_error(store: Store, batch_df: DataFrame) -> Store:
        # Materialize first: reading a stateful batch twice would run its state store twice.
        new_reviews_df = materialize(batch_df.filter("is_new"))
        scored_df = add_baseline_predictions(
            new_reviews_df, *baseline_inputs, spread_by=["review_id"]
        )
        abs_error = F.abs(
            F.col("label") - round_to_output_precision(F.col("prediction"))
        )
        errors_df = scored_df.select(
            F.trunc(F.to_date("posted_at"), "month").alias("month_start"),
            F.lit(1).alias("review_count"),
            (abs_error**2).alias("squared_error"),
            (abs_error >= LARGE_ERROR_THRESHOLD).cast("int").alias("large_errors"),
        )
        if "monthly_error" in store.tables:
            errors_df = union_by_name(errors_df, store.read("monthly_error"))
        totals_df = errors_df.groupBy("month_start").agg(
            *[F.sum(c).alias(c) for c in _MONTHLY_TOTAL_COLUMNS]
        )
        # With one row per month, the table is small enough to rewrite in full.
        metrics_df = totals_df.selectExpr(
            "*", "sqrt(squared_error / review_count) AS rmse"
        )
        return store.stage(Replace("monthly_error", metrics_df))

    ratings_df = select_timestamped_ratings(reviews_df)
    flagged_df = flag_new_groups(ratings_df, ratings_df.columns)
    return [
        write_to_store(
            flagged_df, path, "monthly_error", update_monthly_error, "update", interval
        )
    ]
