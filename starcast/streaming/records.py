"""Streaming queries that maintain profiles, aggregates and typed tables.

No watermarks are used, so late records are never dropped and results match the batch job regardless
of arrival order or micro-batch boundaries. Each entry point starts its queries and returns them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starcast.jobs.deliveries import stage_routed_lines
from starcast.operators import activity, attributes, profiles
from starcast.operators.records import (
    filter_complete_rows,
    filter_rejected_rows,
    union_by_name,
)
from starcast.sources.json_records import FieldAliases, classify_lines
from starcast.sources.schemas import BUSINESSES, TIPS, USERS, Table
from starcast.sources.store import Append, Replace, Store, Upsert
from starcast.streaming.runner import (
    flag_new_groups,
    get_progress_property_name,
    start,
    write_to_store,
)
from starcast.workspace import materialize

REJECTED_TIPS_FOLDER = "rejected_tip_stream"


def maintain_tip_statistics(
    tips: DataFrame, path: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Upsert statistics into ``tip_statistics`` for businesses whose tips changed.

    State holds one small row per business and one key per (business, user) pair rather than a set
    of users, which spreads a hot business across all state partitions. Rejected tips are appended
    to the Parquet folder ``REJECTED_TIPS_FOLDER``. Aggregation starts from empty state, so a table
    built by a batch job raises ``FileExistsError``.
    """
    initial_store = Store.open(tips.sparkSession, path)
    if (
        "tip_statistics" in initial_store.tables
        and get_progress_property_name("tips") not in initial_store.properties
    ):
        raise FileExistsError(
            f"{path} holds tip statistics that this stream didn't count."
        )
    # Explode each tip into two grouping sets: (business) and (business, user).
    exploded_df = (
        filter_complete_rows(tips, TIPS)
        .withColumn("per_user", F.explode(F.lit([False, True])))
        .withColumn("user_id", F.expr("if(per_user, user_id, NULL)"))
    )
    groups_df = flag_new_groups(
        exploded_df,
        ["business_id", "per_user", "user_id"],
        *activity.build_tip_sum_aggregates(),
    )

    def upsert_batch(store: Store, batch_df: DataFrame) -> Store:
        totals_df = batch_df.groupBy("business_id").agg(
            *[
                F.expr(f"sum(if(per_user, 0, {name})) AS {name}")
                for name in activity.TIP_SUM_COLUMNS
            ],
            F.expr("count_if(per_user AND is_new) AS tip_unique_users"),
        )
        if "tip_statistics" in store.tables:
            totals_df = _add_unique_user_counts(materialize(totals_df), store)
        updates_df = activity.add_tip_averages(totals_df).select(
            "business_id", *activity.TIP_STATISTIC_COLUMNS
        )
        return store.stage(Upsert("tip_statistics", updates_df, "business_id"))

    rejected_writer = filter_rejected_rows(tips, TIPS).writeStream.format("parquet")
    rejected_writer = rejected_writer.option("path", f"{path}/{REJECTED_TIPS_FOLDER}")
    return [
        write_to_store(groups_df, path, "tips", upsert_batch, "update", interval),
        start(rejected_writer, path, "rejected_tips", interval),
    ]


def maintain_user_profiles(
    users: DataFrame, path: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Upsert into ``user_profiles``, ignoring records superseded by a higher ``line_no``.

    The stored table is the only state, so the stream can continue from a table built by a batch
    job. Deliveries are ordered after the entire record table, so a streamed record never
    overwrites a delivered one.
    """

    def upsert_batch(store: Store, batch_df: DataFrame) -> Store:
        updates_df = _filter_newer_than_stored(
            store, "user_profiles", profiles.user_profiles(batch_df), USERS
        )
        return store.stage(
            Upsert("user_profiles", updates_df, USERS.key),
            _quarantine_rejected_rows(batch_df, USERS),
        )

    return [
        write_to_store(users, path, "user_profiles", upsert_batch, interval=interval)
    ]


def maintain_vocabulary(
    businesses: DataFrame, path: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Upsert into ``business_profiles`` and publish ``attribute_vocabulary`` with every batch.

    ``attribute_counts`` is maintained incrementally: an update retracts the attributes of the record
    it replaces, and other profiles are reparsed only if another job has modified them. The store's
    ``vocabulary_changed`` property indicates whether the last batch changed the vocabulary, in
    which case the model must be retrained.
    """

    def upsert_batch(base_store: Store, batch_df: DataFrame) -> Store:
        if base_store.properties.get("counted_profiles") != base_store.tables.get(
            "business_profiles"
        ):
            base_store = base_store.without("attribute_counts")
        incoming_df = profiles.business_profiles(batch_df)
        updates_df = materialize(
            _filter_newer_than_stored(
                base_store, "business_profiles", incoming_df, BUSINESSES
            )
        )
        deltas_df = materialize(_compute_profile_deltas(base_store, updates_df))
        store = base_store.stage(
            Upsert("business_profiles", updates_df, BUSINESSES.key),
            Upsert(
                "attribute_counts",
                _compute_updated_attribute_counts(base_store, deltas_df),
                "attribute",
            ),
            _quarantine_rejected_rows(batch_df, BUSINESSES),
        )
        previous_count = (
            base_store.properties["profile_count"]
            if "attribute_counts" in base_store.tables
            else 0
        )
        profile_count = previous_count + (
            deltas_df.agg(F.sum("change")).first()[0] or 0
        )
        share = F.try_divide("business_count", F.lit(profile_count))
        frequency_df = store.read("attribute_counts").withColumn("share", share)
        store = store.stage(
            Replace("attribute_vocabulary", attributes.index_vocabulary(frequency_df))
        )
        vocabulary = sorted(
            row.attribute for row in store.read("attribute_vocabulary").collect()
        )
        return store.with_properties(
            counted_profiles=store.tables["business_profiles"],
            profile_count=profile_count,
            vocabulary=vocabulary,
            vocabulary_changed=vocabulary != base_store.properties.get("vocabulary"),
        )

    return [
        write_to_store(businesses, path, "vocabulary", upsert_batch, interval=interval)
    ]


def read_attribute_support(store: Store) -> DataFrame:
    """Return the nonzero attribute counts from ``maintain_vocabulary``, with vocabulary indexes if any."""
    vocabulary_df = store.read("attribute_vocabulary").select("attribute", "idx")
    profile_count = F.lit(store.properties["profile_count"]).cast("bigint")
    return (
        store.read("attribute_counts")
        .filter(F.col("business_count") > 0)
        .join(vocabulary_df, "attribute", "left")
        .select(
            "attribute", "business_count", profile_count.alias("profile_count"), "idx"
        )
    )


def route_json_lines(
    lines_df: DataFrame,
    path: str,
    interval: str | None = None,
    other_names: FieldAliases | None = None,
) -> list[StreamingQuery]:
    """Append valid records to one typed table per file, and all other lines to ``quarantine``."""

    def route_batch(store: Store, batch_df: DataFrame) -> Store:
        return stage_routed_lines(
            store, classify_lines(batch_df, other_names=other_names)
        )

    return [
        write_to_store(lines_df, path, "json_lines", route_batch, interval=interval)
    ]


def _add_unique_user_counts(totals_df: DataFrame, store: Store) -> DataFrame:
    stored_df = store.read("tip_statistics", totals_df.select("business_id"))
    stored_counts_df = stored_df.selectExpr(
        "business_id", "tip_unique_users AS known_users"
    )
    unique_user_count = F.expr("tip_unique_users + coalesce(known_users, 0)")
    return totals_df.join(stored_counts_df, "business_id", "left").withColumn(
        "tip_unique_users", unique_user_count
    )


def _filter_newer_than_stored(
    store: Store, table_name: str, incoming_df: DataFrame, table: Table
) -> DataFrame:
    """Keep incoming rows that have a new key or a higher ``line_no`` than the stored row.

    A stored profile with a null ``line_no`` came from a delivery and always takes precedence.
    """
    if table_name not in store.tables:
        return incoming_df
    incoming_df = materialize(incoming_df)
    stored_df = store.read(table_name, incoming_df.select(table.key)).select(
        table.key, "line_no"
    )
    is_superseded = F.expr(
        f"stored_id = {table.key} AND coalesce(stored_line_no >= line_no, true)"
    )
    return incoming_df.join(
        stored_df.toDF("stored_id", "stored_line_no"), is_superseded, "left_anti"
    )


def _compute_profile_deltas(base_store: Store, updates_df: DataFrame) -> DataFrame:
    """Return the profiles to add to (``change`` = 1) or retract from (``change`` = -1) the counts."""
    signed_dfs = [(updates_df, 1)]
    if "business_profiles" in base_store.tables:
        signed_dfs.append(
            (base_store.read("business_profiles", updates_df.select("business_id")), -1)
        )
        if "attribute_counts" not in base_store.tables:
            signed_dfs.append((base_store.read("business_profiles"), 1))
    return union_by_name(
        *[df.withColumn("change", F.lit(sign)) for df, sign in signed_dfs]
    )


def _compute_updated_attribute_counts(
    base_store: Store, profile_deltas_df: DataFrame
) -> DataFrame:
    """Return the updated ``business_count`` of each attribute affected by the profile deltas."""

    def get_attribute_deltas(sign: int) -> DataFrame:
        values_df = attributes.attribute_values(
            profile_deltas_df.filter(F.col("change") == sign)
        )
        return values_df.select("attribute", F.lit(sign).alias("business_count"))

    def sum_counts(*dfs: DataFrame) -> DataFrame:
        return (
            union_by_name(*dfs)
            .groupBy("attribute")
            .agg(F.expr("sum(business_count) business_count"))
        )

    deltas_df = sum_counts(get_attribute_deltas(1), get_attribute_deltas(-1))
    if "attribute_counts" not in base_store.tables:
        return deltas_df
    deltas_df = materialize(deltas_df)
    return sum_counts(
        deltas_df, base_store.read("attribute_counts", deltas_df.select("attribute"))
    )


def _quarantine_rejected_rows(batch_df: DataFrame, table: Table) -> Append:
    return Append(f"rejected_{table.name}", filter_rejected_rows(batch_df, table))
