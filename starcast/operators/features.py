"""Define the model's features and join them to user-business pairs.

Features are computed once per user and once per business, so each pair needs only two lookups.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.arithmetic import safe_ratio
from starcast.operators import activity, attributes, profiles
from starcast.operators.joins import join_lookup_tables
from starcast.sources.inputs import SourceTables
from starcast.workspace import run_concurrently, map_concurrently, materialize

_USER_NUMERIC_COLUMNS = (
    *profiles.USER_PROFILE_NUMERIC_COLUMNS,
    *profiles.ENGAGEMENT_COLUMNS,
)

# Array column with one feature per vocabulary entry.
ATTRIBUTE_VECTOR_COLUMN = "attribute_values"

# Feature columns grouped by source, in vector order.
FEATURE_GROUPS = {
    "user": tuple(f"u_{name}" for name in _USER_NUMERIC_COLUMNS),
    "business": ("b_review_count", "b_stars", "b_is_open"),
    "attributes": (ATTRIBUTE_VECTOR_COLUMN,),
    "checkins": (
        "checkin_total",
        "checkin_avg",
        "checkin_total_per_review",
        "checkin_total_per_star",
        "checkin_avg_per_review",
        "checkin_avg_per_star",
    ),
    "photos": ("photo_count",),
    "tips": activity.TIP_STATISTIC_COLUMNS,
}
FEATURE_COLUMNS = tuple(name for group in FEATURE_GROUPS.values() for name in group)
USER_COLUMNS = FEATURE_GROUPS["user"]
BUSINESS_COLUMNS = FEATURE_COLUMNS[len(USER_COLUMNS) :]


@dataclass(frozen=True)
class FeatureSpace:
    """Fitted parameters needed to build examples. Training and scoring must use the same ones."""

    mu: float
    vocabulary: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        businesses: DataFrame,
        min_support: float = attributes.MIN_SUPPORT,
        current: DataFrame | None = None,
    ) -> "FeatureSpace":
        """Learn the global mean rating and the attribute vocabulary from business records.

        Pass precomputed business profiles as ``current`` to avoid recomputing them.
        """
        current = profiles.business_profiles(businesses) if current is None else current
        return cls(
            *run_concurrently(
                businesses.sparkSession,
                lambda: profiles.compute_global_mean(businesses),
                lambda: attributes.learn_vocabulary(current, min_support),
            )
        )

    @classmethod
    def from_dict(cls, data: dict) -> "FeatureSpace":
        """Deserialize ``to_dict`` output, raising ``ValueError`` if the feature list differs."""
        feature_space = cls(data["mu"], tuple(data["vocabulary"]))
        if data["features"] != feature_space.names():
            raise ValueError(
                "The saved feature order differs from this version's; build it again."
            )
        return feature_space

    def to_dict(self) -> dict:
        """The global mean, the vocabulary and the feature order, as JSON values."""
        return {
            "mu": self.mu,
            "vocabulary": list(self.vocabulary),
            "features": self.names(),
        }

    def names(self, columns: Sequence[str] = FEATURE_COLUMNS) -> list[str]:
        """Return the feature names for ``columns`` in order, expanding the attribute vector."""
        attribute_names = [f"attr_{name}" for name in self.vocabulary]
        return [
            name
            for column in columns
            for name in (
                attribute_names if column == ATTRIBUTE_VECTOR_COLUMN else [column]
            )
        ]

    def filled(self, columns: Sequence[str]) -> list[str]:
        """Return SQL that fills nulls with cold-start defaults: ``mu`` for mean stars, else 0."""
        mu_sql = f"double('{self.mu!r}')"
        defaults = {
            "u_average_stars": mu_sql,
            "b_stars": mu_sql,
            ATTRIBUTE_VECTOR_COLUMN: f"array_repeat(0D, {len(self.vocabulary)})",
        }
        return [
            f"coalesce({name}, {defaults.get(name, '0D')}) AS {name}"
            for name in columns
        ]


@dataclass(frozen=True)
class FeatureTables:
    """Feature lookup tables for all known users and businesses."""

    space: FeatureSpace
    users: DataFrame
    businesses: DataFrame

    @classmethod
    def build(
        cls, sources: SourceTables, feature_space: FeatureSpace | None = None
    ) -> "FeatureTables":
        """Build the tables from raw records. Pass a saved ``feature_space`` to skip fitting."""
        business_profiles = profiles.business_profiles(sources.businesses)
        if feature_space is None:
            business_profiles = materialize(business_profiles)
            feature_space = FeatureSpace.fit(
                sources.businesses, current=business_profiles
            )
        tips_by_business_user = activity.aggregate_tips_by_business_user(sources.tips)
        return cls(
            feature_space,
            user_features(profiles.user_profiles(sources.users)),
            business_features(
                business_profiles,
                activity.business_activity(
                    sources.checkins, sources.photos, tips_by_business_user
                ),
                feature_space,
            ),
        )

    def materialized(self) -> "FeatureTables":
        """Return a copy with both tables materialized, for reuse across multiple sets of pairs."""
        spark = self.users.sparkSession
        users, businesses = map_concurrently(
            spark, materialize, [self.users, self.businesses]
        )
        return replace(self, users=users, businesses=businesses)

    def examples(self, pairs: DataFrame) -> DataFrame:
        """Build one example per pair, including duplicates and pairs with unknown or null IDs.

        Adds the ``FEATURE_COLUMNS``, the same values as a ``features`` vector, and flags for
        whether each ID has a profile. Spark prunes any columns the caller doesn't select.
        """
        joined = join_lookup_tables(
            pairs, {"user_id": self.users, "business_id": self.businesses}
        )
        return joined.selectExpr(
            *pairs.columns,
            "u_average_stars IS NOT NULL AS user_known",
            "coalesce(has_profile, false) AS business_known",
            *self.space.filled(FEATURE_COLUMNS),
        ).withColumn("features", build_feature_vector())


def user_features(user_profiles: DataFrame) -> DataFrame:
    """Return ``user_id`` and the ``USER_COLUMNS`` for each user profile."""
    return profiles.add_engagement_metrics(user_profiles).selectExpr(
        "user_id", *[f"double({name}) AS u_{name}" for name in _USER_NUMERIC_COLUMNS]
    )


def business_features(
    business_profiles: DataFrame,
    business_activity: DataFrame,
    feature_space: FeatureSpace,
) -> DataFrame:
    """Return the ``BUSINESS_COLUMNS`` for every business that has a profile or any activity.

    Nulls are imputed before the check-in ratios are computed, so a business without a profile
    keeps its check-ins, divided by 1 (per review) and by the global mean (per star).
    """
    profile_features = attributes.add_attribute_vector(
        business_profiles, feature_space.vocabulary
    ).selectExpr(
        "business_id",
        "review_count AS b_review_count",
        "stars AS b_stars",
        "is_open AS b_is_open",
        ATTRIBUTE_VECTOR_COLUMN,
    )
    imputed = profile_features.join(
        business_activity, "business_id", "full"
    ).selectExpr(
        "business_id",
        "b_stars IS NOT NULL AS has_profile",
        *feature_space.filled(
            [
                *FEATURE_GROUPS["business"],
                ATTRIBUTE_VECTOR_COLUMN,
                *activity.ACTIVITY_STATISTIC_COLUMNS,
            ]
        ),
    )
    checkin_ratios = {
        f"{checkin_col}_per_{unit}": safe_ratio(checkin_col, divisor)
        for checkin_col in ("checkin_total", "checkin_avg")
        for unit, divisor in (("review", "b_review_count"), ("star", "b_stars"))
    }
    return imputed.withColumns(checkin_ratios).selectExpr(
        "business_id", "has_profile", *BUSINESS_COLUMNS
    )


def build_feature_array(columns: Sequence[str] = FEATURE_COLUMNS) -> Column:
    """Combine feature columns into one array, flattening the attribute vector at its position."""
    if ATTRIBUTE_VECTOR_COLUMN not in columns:
        return F.array(*columns)
    attribute_idx = columns.index(ATTRIBUTE_VECTOR_COLUMN)
    before = ", ".join(columns[:attribute_idx])
    after = ", ".join(columns[attribute_idx + 1 :])
    return F.expr(f"concat(array({before}), {ATTRIBUTE_VECTOR_COLUMN}, array({after}))")


def build_feature_vector() -> Column:
    """Return the output of ``build_feature_array`` as an unscaled Spark ML vector."""
    return array_to_vector(build_feature_array())


def unpack_vector(examples: DataFrame, feature_space: FeatureSpace) -> DataFrame:
    """Replace the ``features`` vector with the named ``FEATURE_COLUMNS``."""
    feature_exprs, offset = [], 0
    for name in FEATURE_COLUMNS:
        width = len(feature_space.names([name]))
        if name == ATTRIBUTE_VECTOR_COLUMN:
            feature_exprs.append(f"slice(features, {offset + 1}, {width}) AS {name}")
        else:
            feature_exprs.append(f"features[{offset}] AS {name}")
        offset += width
    passthrough_cols = [name for name in examples.columns if name != "features"]
    return examples.withColumn("features", vector_to_array("features")).selectExpr(
        *passthrough_cols, *feature_exprs
    )
