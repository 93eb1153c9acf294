"""Approximate aggregations using bounded-memory sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.records import filter_complete_rows, union_by_name
from starcast.sources.schemas import TIPS

# 2^14 HyperLogLog registers give a standard error of about 0.8%; small sets are kept exactly.
DISTINCT_SKETCH_BITS = 14
HOT_ID_SHARE = 0.001


def approx_distinct_tippers(tips: DataFrame) -> DataFrame:
    """Count tips and estimate distinct users, per business and overall.

    A null user ID counts as one distinct user. The overall row merges the per-business sketches,
    so the tips are read once.
    """
    # Hash the IDs first, because sketches ignore nulls and empty strings.
    per_business = (
        filter_complete_rows(tips, TIPS)
        .groupBy("business_id")
        .agg(
            F.count("*").alias("tip_count"),
            F.hll_sketch_agg(F.xxhash64("user_id"), DISTINCT_SKETCH_BITS).alias(
                "users"
            ),
        )
    )
    overall = per_business.agg(
        F.lit("").alias("business_id"),
        F.coalesce(F.sum("tip_count"), F.lit(0)).alias("tip_count"),
        F.hll_union_agg("users").alias("users"),
    )
    sketches = union_by_name(
        per_business.withColumn("grain", F.lit("business")),
        overall.withColumn("grain", F.lit("all")),
    )
    return sketches.select(
        "grain",
        "business_id",
        "tip_count",
        F.hll_sketch_estimate("users").alias("approx_users"),
    )


def find_hot_ids(pairs: DataFrame, min_share: float = HOT_ID_SHARE) -> DataFrame:
    """Find the user and business IDs that account for at least ``min_share`` of the rows.

    A frequent-items sketch yields at most ``1 / min_share`` candidates of each kind, with no false
    negatives. Only the candidates are counted, so the long tail of IDs is never shuffled.
    """
    ids = pairs.selectExpr("user_id AS user", "business_id AS business")
    candidates = (
        ids.freqItems(ids.columns, min_share)
        .selectExpr(
            "explode(map('user', user_freqItems, 'business', business_freqItems))"
        )
        .selectExpr("key AS kind", "explode(value) AS entity_id")
    )
    return (
        ids.unpivot([], ids.columns, "kind", "entity_id")
        .join(F.broadcast(candidates), ["kind", "entity_id"], "left_semi")
        .groupBy("kind", "entity_id")
        .agg(F.count("*").alias("approx_count"))
        .withColumn("total_rows", pairs.agg(F.count("*")).scalar())
        .filter(F.try_divide("approx_count", "total_rows") >= min_share)
    )
