"""Per-business activity aggregates, and text features from reviews and tips."""

from pyspark.sql import DataFrame, SparkSession

from starcast.jobs import tables
from starcast.models import text
from starcast.operators import activity, sketches
from starcast.sources.inputs import InputFolder
from starcast.sources.schemas import CHECKINS, PHOTOS, REVIEWS, TIPS
from starcast.workspace import new_scratch_path


def checkin_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total check-ins and mean check-ins per time slot for each business."""
    path = new_scratch_path(spark, "checkin_summary")
    return tables.build_checkin_summary(InputFolder(spark, data_dir), path).read(
        "checkin_summary"
    )


def checkin_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekend check-in share, busiest weekday and busiest hour for each business."""
    return activity.compute_checkin_patterns(
        InputFolder(spark, data_dir).read(CHECKINS)
    )


def photo_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count photos for each business that has at least one."""
    return activity.photo_counts(InputFolder(spark, data_dir).read(PHOTOS))


def tip_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tip count, likes, length and distinct authors per business."""
    path = new_scratch_path(spark, "tip_statistics")
    return tables.build_tip_statistics(InputFolder(spark, data_dir), path).read(
        "tip_statistics"
    )


def approx_distinct_tippers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct tip authors per business and overall."""
    return sketches.approx_distinct_tippers(InputFolder(spark, data_dir).read(TIPS))


def review_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review counts, stars, length, votes and latest date per business."""
    return activity.compute_review_statistics(
        InputFolder(spark, data_dir).read(REVIEWS)
    )


def tip_sentiment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each business's tip sentiment in stars, using a model trained on review text."""
    inputs = InputFolder(spark, data_dir)
    return text.tip_sentiment(inputs.read(REVIEWS), inputs.read(TIPS))


def review_topic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's and business's topic mixture, learned from reviews and tips."""
    inputs = InputFolder(spark, data_dir)
    return text.compute_topic_mixtures(inputs.read(REVIEWS), inputs.read(TIPS))
