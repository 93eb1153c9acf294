"""Jobs that transform the inputs into stored tables.

Each job publishes its tables and rejected rows as one new version of the store at ``path``.
Several jobs may share a store; ``deliveries.apply_delivery`` then keeps all its tables up to date.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators import activity, attributes, profiles, quality
from starcast.operators.features import (
    FeatureSpace,
    FeatureTables,
    business_features,
    user_features,
)
from starcast.operators.pairs import (
    PAIR_ROW_COLUMNS,
    select_rated_pairs,
    select_pairs_without_labels,
    unrated_pairs,
)
from starcast.operators.records import filter_rejected_rows, union_by_name
from starcast.sources import pair_files
from starcast.sources.inputs import InputFolder
from starcast.sources.schemas import (
    BUSINESSES,
    CHECKINS,
    PHOTOS,
    RECORD_TABLES,
    TIPS,
    TRAIN_PAIRS,
    USERS,
    Table,
)
from starcast.sources.store import Replace, Store
from starcast.workspace import run_concurrently

EXAMPLE_COLUMNS = (*PAIR_ROW_COLUMNS, "label", "features")


def build_user_profiles(inputs: InputFolder, path: str) -> Store:
    """Publish ``user_profiles``."""
    profiles_df = profiles.user_profiles(inputs.read(USERS))
    return _publish(inputs, path, Replace("user_profiles", profiles_df), USERS)


def build_business_profiles(inputs: InputFolder, path: str) -> Store:
    """Publish ``business_profiles``."""
    profiles_df = profiles.business_profiles(inputs.read(BUSINESSES))
    return _publish(inputs, path, Replace("business_profiles", profiles_df), BUSINESSES)


def build_checkin_summary(inputs: InputFolder, path: str) -> Store:
    """Publish ``checkin_summary``."""
    summary_df = activity.checkin_summary(inputs.read(CHECKINS))
    return _publish(inputs, path, Replace("checkin_summary", summary_df), CHECKINS)


def build_tip_statistics(inputs: InputFolder, path: str) -> Store:
    """Publish ``tip_statistics``."""
    stats_df = activity.tip_statistics(inputs.read(TIPS))
    return _publish(inputs, path, Replace("tip_statistics", stats_df), TIPS)


def build_vocabulary(inputs: InputFolder, path: str) -> Store:
    """Publish ``attribute_vocabulary``."""
    frequency_df = attributes.compute_attribute_frequency(
        profiles.business_profiles(inputs.read(BUSINESSES))
    )
    vocabulary_df = attributes.index_vocabulary(frequency_df)
    return _publish(inputs, path, Replace("attribute_vocabulary", vocabulary_df))


def build_business_activity(inputs: InputFolder, path: str) -> Store:
    """Publish ``business_activity``, plus ``tippers`` to keep its distinct counts exact."""
    return _stage_activity(Store.open(inputs.spark, path), inputs).publish()


def build_business_features(inputs: InputFolder, path: str) -> Store:
    """Publish ``business_features`` with the global mean and vocabulary that they rest on."""
    businesses_df = inputs.read(BUSINESSES)
    space = FeatureSpace.fit(businesses_df)
    activity_df = activity.business_activity(
        inputs.read(CHECKINS),
        inputs.read(PHOTOS),
        activity.aggregate_tips_by_business_user(inputs.read(TIPS)),
    )
    features_df = business_features(
        profiles.business_profiles(businesses_df), activity_df, space
    )
    return (
        _open_store_with_space(inputs, path, space)
        .stage(Replace("business_features", features_df))
        .publish()
    )


def publish_feature_tables(tables: FeatureTables, path: str) -> Store:
    """Publish ``user_features`` and ``business_features`` for use in streaming scoring."""
    store = Store.open(tables.users.sparkSession, path)
    store = store.with_properties(space=tables.space.to_dict())
    return store.stage(
        Replace("user_features", tables.users),
        Replace("business_features", tables.businesses),
    ).publish()


def build_training_examples(inputs: InputFolder, path: str) -> Store:
    """Publish ``training_examples``, one labelled feature vector per rated training pair."""
    tables = FeatureTables.build(inputs.site())
    examples_df = tables.examples(select_rated_pairs(inputs.read(TRAIN_PAIRS))).select(
        *EXAMPLE_COLUMNS
    )
    changes = [
        Replace("training_examples", examples_df),
        *quarantine_training_rows(inputs),
    ]
    return _open_store_with_space(inputs, path, tables.space).stage(*changes).publish()


def build_scoring_examples(
    inputs: InputFolder,
    pairs_df: DataFrame,
    path: str,
    space: FeatureSpace | None = None,
) -> Store:
    """Publish ``scoring_examples``, one vector per pair, in a saved model's ``space`` if given."""
    tables = FeatureTables.build(inputs.site(), space)
    return _publish_scoring_examples(
        _open_store_with_space(inputs, path, tables.space), tables, pairs_df
    )


def build_feature_store(
    inputs: InputFolder,
    pairs_df: DataFrame,
    path: str,
    space: FeatureSpace | None = None,
) -> Store:
    """Publish ``scoring_examples`` with the profile and activity tables that deliveries update."""
    site = inputs.site()
    profile_changes = [
        Replace("user_profiles", profiles.user_profiles(site.users)),
        Replace("business_profiles", profiles.business_profiles(site.businesses)),
        *set_aside(inputs, USERS, BUSINESSES),
    ]
    store, space = run_concurrently(
        inputs.spark,
        lambda: _stage_activity(
            Store.open(inputs.spark, path), inputs, *profile_changes
        ),
        lambda: space or FeatureSpace.fit(site.businesses),
    )
    store = store.with_properties(space=space.to_dict())
    return _publish_scoring_examples(store, derive_feature_tables(store), pairs_df)


def load_pair_files(lines_df: DataFrame, path: str) -> Store:
    """Publish readable CSV files as ``pairs`` and the rest as ``quarantined_files``."""
    pairs_df = pair_files.parse_pair_lines(lines_df).filter(
        F.col("status") != pair_files.STATUS_BAD_HEADER
    )
    quarantined_df = pair_files.select_bad_header_file_lines(lines_df)
    store = Store.open(lines_df.sparkSession, path)
    return store.stage(
        Replace("pairs", pairs_df), Replace("quarantined_files", quarantined_df)
    ).publish()


def validate_inputs(inputs: InputFolder, path: str) -> Store:
    """Publish the ``flagged_rows`` of every check, and their counts as ``validation_report``."""
    table_checks = [
        quality.TableChecks(inputs.read(table), table)
        for table in quality.VALIDATED_TABLES
    ]
    flagged_df = union_by_name(*[checks.flagged() for checks in table_checks])
    store = Store.open(inputs.spark, path).stage(Replace("flagged_rows", flagged_df))
    totals_df = union_by_name(*[checks.totals() for checks in table_checks])
    report_df = quality.validation_report(totals_df, store.read("flagged_rows"))
    return store.stage(Replace("validation_report", report_df)).publish()


def read_feature_space(store: Store) -> FeatureSpace:
    """The global mean and vocabulary that the store's features were built with."""
    return FeatureSpace.from_dict(store.properties["space"])


def read_feature_tables(store: Store) -> FeatureTables:
    """Read the tables written by ``publish_feature_tables``."""
    return FeatureTables(
        read_feature_space(store),
        store.read("user_features"),
        store.read("business_features"),
    )


def derive_feature_tables(
    store: Store, pairs_df: DataFrame | None = None, space: FeatureSpace | None = None
) -> FeatureTables:
    """Compute features from the current profiles and activity of a ``build_feature_store`` store.

    If ``pairs_df`` (a materialized table of pairs) is given, only its users and businesses are
    computed. If ``space`` is given, it overrides the store's global mean and vocabulary.
    """

    def read_table(table: str, key: str) -> DataFrame:
        return store.read(
            table, None if pairs_df is None else pairs_df.select(key).distinct()
        )

    space = space or read_feature_space(store)
    business_profiles_df = read_table("business_profiles", "business_id")
    return FeatureTables(
        space,
        user_features(read_table("user_profiles", "user_id")),
        business_features(
            business_profiles_df, read_table("business_activity", "business_id"), space
        ),
    )


def migrate_feature_space(store: Store, space: FeatureSpace) -> Store:
    """Rebuild a feature store's examples for a model with a different global mean or vocabulary."""
    if read_feature_space(store) == space:
        return store
    migrated_store = store.with_properties(space=space.to_dict())
    pairs_df = store.read("scoring_examples").select(*PAIR_ROW_COLUMNS)
    return _publish_scoring_examples(
        migrated_store, derive_feature_tables(migrated_store), pairs_df
    )


def scoring_examples(tables: FeatureTables, pairs_df: DataFrame) -> DataFrame:
    """Build unlabelled examples in the schema used for storage."""
    return tables.examples(select_pairs_without_labels(pairs_df)).select(
        *EXAMPLE_COLUMNS
    )


def set_aside(inputs: InputFolder, *tables: Table) -> list[Replace]:
    """Return changes that write each table's incomplete rows to ``rejected_<table>``."""
    return [
        Replace(
            f"rejected_{table.name}", filter_rejected_rows(inputs.read(table), table)
        )
        for table in tables
    ]


def quarantine_training_rows(inputs: InputFolder) -> list[Replace]:
    """Return changes that quarantine incomplete records and ``unrated_pairs`` from training."""
    unrated_change = Replace("unrated_pairs", unrated_pairs(inputs.read(TRAIN_PAIRS)))
    return [unrated_change, *set_aside(inputs, *RECORD_TABLES)]


def _publish(
    inputs: InputFolder, path: str, change: Replace, *source_tables: Table
) -> Store:
    return (
        Store.open(inputs.spark, path)
        .stage(change, *set_aside(inputs, *source_tables))
        .publish()
    )


def _publish_scoring_examples(
    store: Store, tables: FeatureTables, pairs_df: DataFrame
) -> Store:
    """Replace ``scoring_examples`` and drop the predictions made for the previous examples."""
    store = store.stage(Replace("scoring_examples", scoring_examples(tables, pairs_df)))
    return store.without("predictions", "pairs_to_rescore").publish()


def _open_store_with_space(
    inputs: InputFolder, path: str, space: FeatureSpace
) -> Store:
    return Store.open(inputs.spark, path).with_properties(space=space.to_dict())


def _stage_activity(
    store: Store, inputs: InputFolder, *extra_changes: Replace
) -> Store:
    tippers_change = Replace(
        "tippers", activity.aggregate_tips_by_business_user(inputs.read(TIPS))
    )
    store = store.stage(
        tippers_change, *extra_changes, *set_aside(inputs, CHECKINS, PHOTOS, TIPS)
    )
    activity_df = activity.business_activity(
        inputs.read(CHECKINS), inputs.read(PHOTOS), store.read("tippers")
    )
    return store.stage(Replace("business_activity", activity_df))
