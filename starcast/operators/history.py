"""Compute point-in-time features from review and tip history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.functions.arithmetic import is_finite
from starcast.operators.activity import deduplicate_reviews
from starcast.operators.joins import join_lookup_tables
from starcast.operators.records import filter_complete_rows, union_by_name
from starcast.sources.schemas import TIPS
from starcast.workspace import run_concurrently, materialize

PRIOR_FEATURE_COLUMNS = (
    "user_prior_count",
    "user_prior_mean",
    "business_prior_count",
    "business_prior_mean",
    "business_prior_tips",
)


def select_timestamped_ratings(reviews: DataFrame) -> DataFrame:
    """Select reviews with a timestamp and finite stars (as ``label``), keeping duplicates."""
    valid_reviews = reviews.filter(F.isnotnull("posted_at") & is_finite(F.col("stars")))
    return valid_reviews.selectExpr(
        "review_id", "user_id", "business_id", "posted_at", "stars AS label"
    )


def compute_point_in_time_features(
    reviews: DataFrame, tips: DataFrame, *extra_exprs: str
) -> DataFrame:
    """Compute each timestamped review's rating and tip statistics from strictly earlier events.

    ``extra_exprs`` are additional SQL expressions over the review's IDs and ``posted_at``.
    """
    ratings = materialize(
        deduplicate_reviews(
            select_timestamped_ratings(reviews),
            "user_id",
            "business_id",
            "posted_at",
            "label",
        )
    )

    def select_rating_events(entity: str) -> DataFrame:
        return ratings.selectExpr(
            f"{entity}_id",
            "posted_at",
            f"1 AS {entity}_prior_count",
            f"label AS {entity}_prior_sum",
        )

    tip_events = (
        filter_complete_rows(tips, TIPS)
        .filter(F.isnotnull("posted_at"))
        .selectExpr("business_id", "posted_at", "1 AS business_prior_tips")
    )
    user_totals, business_totals = run_concurrently(
        reviews.sparkSession,
        lambda: compute_prior_totals(
            select_rating_events("user"), "user_id", "posted_at"
        ),
        lambda: compute_prior_totals(
            union_by_name(select_rating_events("business"), tip_events),
            "business_id",
            "posted_at",
        ),
    )
    prior_lookups = {
        ("user_id", "posted_at"): user_totals,
        ("business_id", "posted_at"): business_totals,
    }
    return join_lookup_tables(
        ratings, prior_lookups, spread_by=["review_id"]
    ).selectExpr(
        "review_id",
        "user_id",
        "business_id",
        "label",
        "user_prior_count",
        "try_divide(user_prior_sum, user_prior_count) AS user_prior_mean",
        "business_prior_count",
        "try_divide(business_prior_sum, business_prior_count) AS business_prior_mean",
        "business_prior_tips",
        *extra_exprs,
    )


def compute_prior_totals(events: DataFrame, key_col: str, time_col: str) -> DataFrame:
    """For each key and timestamp, sum all other columns over the key's strictly earlier events.

    A window partitioned by key would put a hot key's entire history in one task. Instead, events
    are range-partitioned by key and time. Running sums are computed within each partition, and a
    key that spans partitions is offset by its totals from the preceding ones.
    """
    measure_cols = [name for name in events.columns if name not in (key_col, time_col)]
    sum_exprs = [F.sum(name).alias(name) for name in measure_cols]
    # Materialize because range boundaries are sampled and could change on recomputation.
    partitioned = materialize(
        events.groupBy(key_col, time_col)
        .agg(*sum_exprs)
        .repartitionByRange(key_col, time_col)
        .withColumn("slice", F.spark_partition_id())
    )

    def sum_preceding(name: str, partition_cols: list[str], order_col: str):
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        total = F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1))
        return F.coalesce(total, F.lit(0))

    # Only a partition's last key can span into the next, so each broadcast has few rows per partition.
    boundary_keys = (
        partitioned.groupBy("slice").agg(F.max(key_col).alias(key_col)).select(key_col)
    )
    offsets = (
        partitioned.join(F.broadcast(boundary_keys), key_col, "left_semi")
        .groupBy(key_col, "slice")
        .agg(*sum_exprs)
        .select(
            key_col,
            "slice",
            *[
                sum_preceding(n, [key_col], "slice").alias(f"carried_{n}")
                for n in measure_cols
            ],
        )
    )
    totals = {
        name: sum_preceding(name, [key_col, "slice"], time_col)
        + F.coalesce(f"carried_{name}", F.lit(0))
        for name in measure_cols
    }
    with_offsets = partitioned.join(F.broadcast(offsets), [key_col, "slice"], "left")
    return with_offsets.withColumns(totals).select(key_col, time_col, *measure_cols)
