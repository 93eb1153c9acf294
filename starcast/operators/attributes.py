"""Build a vocabulary and numeric feature vectors from business profile attributes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.functions.attributes import (
    parse_attribute_map,
    encode_attributes,
    encode_attribute,
    get_unrecognized_value,
    get_vocabulary_values,
)
from starcast.functions.json_values import allow_duplicate_keys, get_json_type

# Minimum fraction of businesses that must have an attribute for it to become a feature.
MIN_SUPPORT = 0.15

_PRESENCE_CATEGORIES = ("nonzero", "zero", "absent")


def attribute_values(profiles: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per profile and top-level ``attribute``, with its ``value`` as a variant."""
    # A plain explode would parse the JSON twice, because Spark adds a non-empty filter before it.
    entries = F.explode_outer(parse_attribute_map(F.col("attributes"))).alias(
        "attribute", "value"
    )
    return (
        allow_duplicate_keys(profiles)
        .select(*passthrough_cols, entries)
        .filter(F.isnotnull("attribute"))
    )


def explode_attributes(profiles: DataFrame) -> DataFrame:
    """Return one row per business and attribute, with its JSON ``kind`` and ``encoded`` value."""
    value = F.col("value")
    return attribute_values(profiles, "business_id").select(
        "business_id",
        "attribute",
        get_json_type(value).alias("kind"),
        encode_attribute(value).alias("encoded"),
    )


def add_attribute_count(profiles: DataFrame) -> DataFrame:
    """Add ``attribute_count``, the number of distinct attribute names, or 0 if there are none."""
    count = F.greatest(F.size(parse_attribute_map(F.col("attributes"))), F.lit(0)).cast(
        "bigint"
    )
    return allow_duplicate_keys(profiles).withColumn("attribute_count", count)


def compute_attribute_frequency(profiles: DataFrame) -> DataFrame:
    """Return the count and fraction of profiles that have each attribute, regardless of value."""
    profile_count = profiles.agg(F.count("*")).scalar()
    by_attribute = attribute_values(profiles).groupBy("attribute")
    counts = by_attribute.agg(F.count("*").alias("business_count"))
    return counts.withColumn("share", F.try_divide("business_count", profile_count))


def index_vocabulary(
    frequency: DataFrame, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Filter attributes by minimum support and assign zero-based indices in code point order.

    The unpartitioned window is safe: at most (mean attributes per business) / ``min_support``
    attributes can qualify, regardless of the number of businesses.
    """
    idx = F.row_number().over(Window.orderBy("attribute")) - 1
    return frequency.filter(F.col("share") >= min_support).select(
        "attribute", idx.alias("idx"), "business_count"
    )


def learn_vocabulary(
    profiles: DataFrame, min_support: float = MIN_SUPPORT
) -> tuple[str, ...]:
    """Return the attribute names that ``index_vocabulary`` would select, in index order."""
    frequent_attributes = compute_attribute_frequency(profiles).filter(
        F.col("share") >= min_support
    )
    return tuple(sorted(row.attribute for row in frequent_attributes.collect()))


def add_attribute_vector(profiles: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Add ``attribute_values``, one number per vocabulary entry. Missing and false encode as 0."""
    vector = encode_attributes(F.col("attributes"), vocabulary)
    return allow_duplicate_keys(profiles).withColumn("attribute_values", vector)


def build_sparse_attribute_values(
    profiles: DataFrame, vocabulary: Sequence[str]
) -> DataFrame:
    """Return the non-zero entries of the business-by-vocabulary matrix."""
    return (
        _explode_vocabulary_values(
            profiles, vocabulary, encode_attributes(F.col("attributes"), vocabulary)
        )
        .filter(F.col("value") != 0)
        .select("business_id", "idx", "attribute", F.col("value").alias("encoded"))
    )


def find_encoding_gaps(
    profiles: DataFrame, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Return the vocabulary attribute values that no encoding rule covers, with their frequency.

    ``share`` is relative to the number of businesses that have the attribute.
    """
    gaps = (
        attribute_values(profiles)
        .groupBy("attribute", get_unrecognized_value(F.col("value")).alias("raw_value"))
        .agg(F.count("*").alias("business_count"))
        .filter(F.isnotnull("raw_value"))
    )
    # Safe to broadcast: the support threshold bounds the row count (see index_vocabulary).
    attribute_counts = compute_attribute_frequency(profiles).filter(
        F.col("share") >= min_support
    )
    attribute_counts = F.broadcast(
        attribute_counts.selectExpr("attribute", "business_count AS holders")
    )
    return gaps.join(attribute_counts, "attribute").selectExpr(
        "attribute", "raw_value", "business_count", "business_count / holders AS share"
    )


def compute_rating_lift(
    profiles: DataFrame, rated_pairs: DataFrame, vocabulary: Sequence[str]
) -> DataFrame:
    """Aggregate ratings by vocabulary attribute and presence: ``nonzero``, ``zero`` or ``absent``.

    Ratings are pre-aggregated per business, so businesses with many ratings do not cause skew.
    """
    rating_totals = rated_pairs.groupBy("business_id").agg(
        F.count("*").alias("ratings"), F.sum("label").alias("rating_sum")
    )
    presence_categories = F.transform(
        get_vocabulary_values(F.col("attributes"), vocabulary),
        lambda value: F.when(value.isNull(), "absent")
        .when(encode_attribute(value) == 0, "zero")
        .otherwise("nonzero"),
    )
    exploded = _explode_vocabulary_values(
        profiles.join(rating_totals, "business_id", "left"),
        vocabulary,
        presence_categories,
    )

    def build_presence_stats(presence: str) -> Column:
        rating_count, rating_sum = (
            F.when(F.col("value") == presence, F.col(name))
            for name in ("ratings", "rating_sum")
        )
        return F.struct(
            F.lit(presence).alias("presence"),
            F.coalesce(F.sum(rating_count), F.lit(0)).alias("rating_count"),
            F.count(rating_count).alias("business_count"),
            F.try_divide(F.sum(rating_sum), F.sum(rating_count)).alias("mean_rating"),
        )

    stats = exploded.groupBy("attribute").agg(
        F.array(*map(build_presence_stats, _PRESENCE_CATEGORIES)).alias("groups")
    )
    return stats.select("attribute", F.inline("groups"))


def _explode_vocabulary_values(
    profiles: DataFrame, vocabulary: Sequence[str], values: Column
) -> DataFrame:
    """Explode ``values``, an array aligned with ``vocabulary``, to a row per profile and entry."""
    attribute_names = F.lit(list(vocabulary)).cast("array<string>")
    return (
        allow_duplicate_keys(profiles)
        .select("*", F.posexplode_outer(values).alias("idx", "value"))
        .filter(F.isnotnull("idx"))
        .withColumn("attribute", F.get(attribute_names, "idx"))
    )
