"""Per-business summaries of check-ins, photos, tips and reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.arithmetic import finite_or_null, safe_ratio
from starcast.operators.records import (
    filter_complete_rows,
    get_latest_complete_rows,
    full_outer_join_all,
    union_by_name,
    left_join_stored,
)
from starcast.sources.schemas import CHECKINS, PHOTOS, TIPS

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
WEEKEND = ("Sat", "Sun")

TIP_SUM_COLUMNS = ("tip_count", "tip_total_likes", "tip_total_length")
TIP_STATISTIC_COLUMNS = (
    "tip_count",
    "tip_avg_likes",
    "tip_total_likes",
    "tip_avg_length",
    "tip_unique_users",
)
ACTIVITY_STATISTIC_COLUMNS = (
    "checkin_total",
    "checkin_avg",
    "photo_count",
    *TIP_STATISTIC_COLUMNS,
)

_TIME_SLOT_PATTERN = rf"\A({'|'.join(WEEKDAYS)})-([01]?[0-9]|2[0-3])\z"
_CHECKIN_COLUMNS = ("slot_count", "checkin_total", "checkin_avg")
_ADDITIVE_COLUMNS = ("photo_count", *TIP_SUM_COLUMNS, "tip_unique_users")


def checkin_total() -> Column:
    """Sum the check-ins across a record's ``time_slots``; 0 if the map is empty."""
    return F.expr(
        "aggregate(map_values(time_slots), 0L, (total, count) -> total + count)"
    )


def checkin_summary(checkins: DataFrame) -> DataFrame:
    """Return total and mean check-ins per recorded slot from each business's latest complete row."""
    return get_latest_complete_rows(
        checkins,
        CHECKINS,
        F.size("time_slots").cast("bigint").alias("slot_count"),
        checkin_total().alias("checkin_total"),
    ).select(
        "business_id",
        "slot_count",
        "checkin_total",
        safe_ratio("checkin_total", "slot_count").alias("checkin_avg"),
    )


def compute_checkin_patterns(checkins: DataFrame) -> DataFrame:
    """Compute each business's weekend share of check-ins, peak day and peak hour.

    Slots not formatted like ``Fri-20`` only count towards ``other_total``. Ties go to the earliest
    day or hour, and all three metrics are null unless the valid slots contain check-ins.
    """
    slots = (
        get_latest_complete_rows(checkins, CHECKINS, "time_slots")
        .select("business_id", F.explode_outer("time_slots").alias("slot", "visits"))
        .withColumn("day", F.regexp_extract("slot", _TIME_SLOT_PATTERN, 1))
        .withColumn(
            "hour", F.regexp_extract("slot", _TIME_SLOT_PATTERN, 2).try_cast("int")
        )
    )

    def sum_visits(condition: str) -> Column:
        return F.expr(f"sum(visits) FILTER (WHERE {condition})")

    def argmax(array_col: str) -> Column:
        return (F.array_position(array_col, F.array_max(array_col)) - 1).cast("int")

    totals = slots.groupBy("business_id").agg(
        F.coalesce(sum_visits("day != ''"), F.lit(0)).alias("valid_total"),
        F.coalesce(sum_visits("day = ''"), F.lit(0)).alias("other_total"),
        F.coalesce(sum_visits(f"day IN {WEEKEND}"), F.lit(0)).alias("weekend_total"),
        F.array(*[sum_visits(f"day = '{day}'") for day in WEEKDAYS]).alias("by_day"),
        F.array(*[sum_visits(f"hour = {hour}") for hour in range(24)]).alias("by_hour"),
    )
    has_visits = F.col("valid_total") > 0
    return totals.select(
        "business_id",
        "valid_total",
        "other_total",
        F.when(has_visits, F.try_divide("weekend_total", "valid_total")).alias(
            "weekend_share"
        ),
        F.when(has_visits, F.get(F.lit(list(WEEKDAYS)), argmax("by_day"))).alias(
            "peak_day"
        ),
        F.when(has_visits, argmax("by_hour")).alias("peak_hour"),
    )


def photo_counts(photos: DataFrame) -> DataFrame:
    """Count photo rows per business, including duplicate and null photo ids."""
    grouped = filter_complete_rows(photos, PHOTOS).groupBy("business_id")
    return grouped.agg(F.count("*").alias("photo_count"))


def build_tip_sum_aggregates() -> list[Column]:
    """Build the ``TIP_SUM_COLUMNS`` aggregates: tip count, likes and text length in code points."""
    aggregates = (F.count("*"), F.sum("likes"), F.sum(F.length("text")))
    return [
        agg.alias(name) for agg, name in zip(aggregates, TIP_SUM_COLUMNS, strict=True)
    ]


def aggregate_tips_by_business_user(tips: DataFrame) -> DataFrame:
    """Compute ``TIP_SUM_COLUMNS`` over the complete tips, per business and user.

    Grouping by user first reduces skew from hot businesses and treats null user ids as one user.
    """
    return (
        filter_complete_rows(tips, TIPS)
        .groupBy("business_id", "user_id")
        .agg(*build_tip_sum_aggregates())
    )


def aggregate_tips_by_business(
    user_tip_totals: DataFrame, is_new_user: Column | None = None
) -> DataFrame:
    """Roll up per-user tip totals by business. ``is_new_user`` limits which rows count as users."""
    user_count = F.count("*") if is_new_user is None else F.count_if(is_new_user)
    return user_tip_totals.groupBy("business_id").agg(
        *[F.sum(name).alias(name) for name in TIP_SUM_COLUMNS],
        user_count.alias("tip_unique_users"),
    )


def add_tip_averages(totals: DataFrame) -> DataFrame:
    """Add mean likes and mean length to tip totals."""
    return totals.withColumns(
        {
            "tip_avg_likes": safe_ratio("tip_total_likes", "tip_count"),
            "tip_avg_length": safe_ratio("tip_total_length", "tip_count"),
        }
    )


def tip_statistics(tips: DataFrame) -> DataFrame:
    """Compute ``TIP_STATISTIC_COLUMNS`` for each business. Tips are not deduplicated."""
    totals = add_tip_averages(
        aggregate_tips_by_business(aggregate_tips_by_business_user(tips))
    )
    return totals.select("business_id", *TIP_STATISTIC_COLUMNS)


def business_activity(
    checkins: DataFrame, photos: DataFrame, user_tip_totals: DataFrame
) -> DataFrame:
    """Compute ``ACTIVITY_STATISTIC_COLUMNS`` per business with any activity, filling nulls with 0.

    The sums behind the averages are kept so that ``merge_activity`` can update them incrementally.
    """
    summaries = (
        checkin_summary(checkins),
        photo_counts(photos),
        aggregate_tips_by_business(user_tip_totals),
    )
    return add_tip_averages(full_outer_join_all("business_id", *summaries).fillna(0))


def flag_new_tip_users(user_tip_totals: DataFrame, known_pairs: DataFrame) -> DataFrame:
    """Add ``is_new``, which is true if the business and user are not in ``known_pairs``."""
    # A struct join key is null-safe, so null user ids match each other.
    join_key = "struct(business_id, user_id) AS tipper"
    known_keys = known_pairs.selectExpr(join_key, "true AS seen")
    joined = left_join_stored(
        user_tip_totals.selectExpr("*", join_key), known_keys, "tipper"
    )
    return joined.select(*user_tip_totals.columns, F.isnull("seen").alias("is_new"))


def merge_activity(
    stored: DataFrame,
    checkins: DataFrame,
    photos: DataFrame,
    flagged_tip_totals: DataFrame,
) -> DataFrame:
    """Return updated ``business_activity`` rows for only the businesses in the incoming batch.

    Incoming check-ins replace the stored values; photos and tips are added to them.
    """
    incoming = full_outer_join_all(
        "business_id",
        checkin_summary(checkins),
        photo_counts(photos),
        aggregate_tips_by_business(flagged_tip_totals, F.col("is_new")),
    )
    existing = stored.join(incoming, "business_id", "left_semi")
    combined = union_by_name(
        existing.withColumn("age", F.lit(1)), incoming.withColumn("age", F.lit(0))
    )
    checkin_age = F.when(F.isnotnull("slot_count"), F.col("age"))
    merged = combined.groupBy("business_id").agg(
        *[F.min_by(name, checkin_age).alias(name) for name in _CHECKIN_COLUMNS],
        *[F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS],
    )
    return add_tip_averages(merged.fillna(0))


def deduplicate_reviews(reviews: DataFrame, *columns: Column | str) -> DataFrame:
    """Select distinct ``review_id`` and ``columns``. Assumes rows sharing an id are identical."""
    return reviews.select("review_id", *columns).distinct()


def compute_review_statistics(reviews: DataFrame) -> DataFrame:
    """Aggregate review counts, stars, length, votes and the latest review date per business."""
    unique_reviews = deduplicate_reviews(
        reviews,
        "business_id",
        "user_id",
        finite_or_null(F.col("stars")).alias("stars"),
        F.length("text").alias("length"),
        F.expr("coalesce(useful, 0) + coalesce(funny, 0) + coalesce(cool, 0) AS votes"),
        F.to_date("posted_at").alias("day"),
    )
    return unique_reviews.groupBy("business_id").agg(
        F.count("*").alias("review_count"),
        F.count_distinct("user_id").alias("reviewer_count"),
        F.avg("stars").alias("mean_stars"),
        F.stddev_pop("stars").alias("stddev_stars"),
        F.avg("length").alias("avg_length"),
        F.sum("votes").alias("total_votes"),
        F.max("day").alias("last_review_date"),
    )
