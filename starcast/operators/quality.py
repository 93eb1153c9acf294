"""Data quality reports on rejected, superseded or zero-filled rows and IDs without a profile."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.dates import parse_date
from starcast.functions.json_values import allow_duplicate_keys, array_length
from starcast.functions.ratings import MAX_RATING, MIN_RATING, parse_rating
from starcast.operators.joins import join_lookup_tables
from starcast.operators.pairs import PAIR_KEY, labelled_pairs, drop_null_ids
from starcast.operators.records import filter_complete_rows, is_complete, union_by_name
from starcast.sources.inputs import SourceTables
from starcast.sources.schemas import (
    BUSINESSES,
    CHECKINS,
    COUNT_MAP,
    NUMBER,
    RECORD_TABLES,
    TEST_PAIRS,
    TIPS,
    TRAIN_PAIRS,
    USERS,
    Field,
    Table,
)
from starcast.workspace import materialize

VALIDATED_TABLES = (TRAIN_PAIRS, TEST_PAIRS, USERS, BUSINESSES, CHECKINS, TIPS)
VERSIONED_TABLES = (USERS, BUSINESSES, CHECKINS)

# Name of the lookup table derived from each of RECORD_TABLES, in the same order.
LOOKUP_NAMES = (
    "user_profiles",
    "business_profiles",
    "checkin_summary",
    "photo_counts",
    "tip_statistics",
)

_KEEP_NULLS_JSON_OPTIONS = {"ignoreNullFields": "false"}


class TableChecks:
    """Independent data quality checks for a single input table."""

    def __init__(self, rows: DataFrame, table: Table):
        self._rows = rows
        self._table = table
        build_checks = _build_record_checks if table.key else _build_pair_checks
        self._annotated, self._checks = build_checks(rows, table)

    def flagged(self) -> DataFrame:
        """Return one row per input row and failed check, with the input row serialized as JSON."""
        failed_checks = [
            F.when(condition, name) for name, condition in self._checks.items()
        ]
        # A plain explode would evaluate each check twice, because Spark adds a filter before it.
        check_name = F.explode_outer(F.array_compact(F.array(*failed_checks))).alias(
            "check_name"
        )
        return (
            self._annotated.select("*", check_name)
            .filter(F.isnotnull("check_name"))
            .select(
                F.lit(self._table.name).alias("table_name"),
                "check_name",
                F.to_json(
                    F.struct(*self._rows.columns), _KEEP_NULLS_JSON_OPTIONS
                ).alias("row"),
            )
        )

    def totals(self) -> DataFrame:
        """Return one row per check, with the total number of rows evaluated."""
        return self._rows.agg(F.count("*").alias("total_rows")).select(
            F.lit(self._table.name).alias("table_name"),
            F.explode(F.lit(list(self._checks))).alias("check_name"),
            "total_rows",
        )


def validation_report(totals: DataFrame, flagged: DataFrame) -> DataFrame:
    """Return flagged and total row counts per table and check, including checks with no failures."""
    return (
        union_by_name(totals, flagged.select("table_name", "check_name"))
        .groupBy("table_name", "check_name")
        .agg(
            F.count_if(F.isnull("total_rows")).alias("flagged_rows"),
            F.sum("total_rows").alias("total_rows"),
        )
    )


def find_conflicting_versions(records: DataFrame, table: Table) -> DataFrame:
    """Find IDs with multiple complete records, and flag those that differ in any used field.

    Records are compared by digest to avoid shuffling large friend lists and attribute maps.
    """
    digest = F.sha2(
        F.to_json(F.struct(*map(_canonicalize_field, table.used_fields))), 256
    )
    return (
        filter_complete_rows(records, table)
        .withColumn("digest", digest)
        .groupBy(
            F.lit(table.name).alias("table_name"), F.col(table.key).alias("entity_id")
        )
        .agg(
            F.count("*").alias("versions"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("kept_line_no"),
            (F.min("digest") != F.max("digest")).alias("conflicting"),
        )
        .filter(F.col("versions") > 1)
    )


def find_unknown_ids(
    sources: SourceTables, train_pairs: DataFrame, test_pairs: DataFrame
) -> DataFrame:
    """Find user and business IDs that are referenced by pairs or activity but have no profile.

    ``was_rejected`` is true if all of an ID's records were incomplete, and false if it has none.
    """
    referencing_tables = {
        "train_rows": train_pairs,
        "test_rows": test_pairs,
        "tip_rows": sources.tips,
        "photo_rows": sources.photos,
        "checkin_rows": sources.checkins,
    }
    profile_sources = ((sources.users, USERS), (sources.businesses, BUSINESSES))
    reference_counts = _count_id_references(
        {
            **referencing_tables,
            "records": union_by_name(
                *[rows.select(table.key) for rows, table in profile_sources]
            ),
            "profiles": union_by_name(
                *[_select_valid_ids(rows, table) for rows, table in profile_sources]
            ),
        }
    )
    return reference_counts.filter(
        F.isnotnull("entity_id")
        & (F.col("profiles") == 0)
        & (F.greatest(*referencing_tables) > 0)
    ).select(
        "kind",
        "entity_id",
        *referencing_tables,
        (F.col("records") > 0).alias("was_rejected"),
    )


def find_near_miss_ids(
    pairs: DataFrame, users: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Find unknown IDs in pairs that match a profile ID after trimming and lowercasing.

    These pairs are scored as cold starts, although they probably refer to that profile.
    ``suggested_id`` is null if multiple profiles match.
    """
    profile_ids = union_by_name(
        _select_valid_ids(users, USERS), _select_valid_ids(businesses, BUSINESSES)
    )
    reference_counts = _count_id_references(
        {"pair_rows": pairs, "profiles": profile_ids}
    )
    reference_counts = materialize(
        reference_counts.withColumn("loose_id", F.lower(F.trim("entity_id")))
    )
    candidates = (
        reference_counts.filter(F.col("profiles") > 0)
        .groupBy("kind", "loose_id")
        .agg(
            F.count("*").alias("fitting_profiles"), F.min("entity_id").alias("first_id")
        )
    )
    unknown_ids = reference_counts.filter(F.col("profiles") == 0)
    return join_lookup_tables(
        unknown_ids, {("kind", "loose_id"): candidates}, "inner", ["entity_id"]
    ).selectExpr(
        "kind",
        "entity_id",
        "pair_rows",
        "fitting_profiles",
        "if(fitting_profiles = 1, first_id, NULL) AS suggested_id",
    )


def find_duplicate_pairs(train_pairs: DataFrame, test_pairs: DataFrame) -> DataFrame:
    """Find pairs duplicated within or across the train and test sets, with their rating range.

    A pair in both sets is data leakage that understates the test error. Conflicting ratings
    indicate irreducible label noise.
    """
    all_pairs = union_by_name(
        labelled_pairs(train_pairs).withColumn("is_train", F.lit(True)),
        labelled_pairs(test_pairs).withColumn("is_train", F.lit(False)),
    )
    return (
        drop_null_ids(all_pairs)
        .groupBy(*PAIR_KEY)
        .agg(
            F.count_if("is_train").alias("train_rows"),
            F.count_if(~F.col("is_train")).alias("test_rows"),
            F.min("label").alias("lowest_rating"),
            F.max("label").alias("highest_rating"),
        )
        .filter("train_rows + test_rows > 1")
    )


def compute_lookup_coverage(
    sources: SourceTables, pair_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the pairs that match or fall back to defaults, for each pair table and lookup."""
    lookups = dict(zip(LOOKUP_NAMES, RECORD_TABLES, strict=True))
    known_ids = {
        name: _select_valid_ids(records, table)
        for (name, table), records in zip(lookups.items(), sources, strict=True)
    }

    def build_coverage_stats(pair_table: str, lookup_name: str) -> Column:
        kind_filter = f"kind = '{_get_entity_kind(lookups[lookup_name].key)}'"
        unmatched_filter = (
            f"{kind_filter} AND entity_id IS NOT NULL AND {lookup_name} = 0"
        )

        def count_pairs_sql(condition: str) -> str:
            return f"coalesce(sum({pair_table}) FILTER (WHERE {condition}), 0)"

        return F.expr(f"""struct(
                '{pair_table}' AS pair_table,
                '{lookup_name}' AS lookup,
                {count_pairs_sql(f"{kind_filter} AND {lookup_name} > 0")} AS matched_pairs,
                {count_pairs_sql(f"{kind_filter} AND entity_id IS NULL")} AS null_id_pairs,
                {count_pairs_sql(unmatched_filter)} AS unmatched_pairs,
                count_if({unmatched_filter} AND {pair_table} > 0) AS unmatched_ids)""")

    report = F.array(
        *[
            build_coverage_stats(pair_table, name)
            for pair_table in pair_tables
            for name in lookups
        ]
    )
    reference_counts = _count_id_references({**pair_tables, **known_ids})
    return reference_counts.agg(report.alias("report")).select(F.inline("report"))


def _select_valid_ids(records: DataFrame, table: Table) -> DataFrame:
    return filter_complete_rows(records, table).select(table.key)


def _count_id_references(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows of each source per ``kind`` and ``entity_id``, including null IDs.

    A single aggregation over the union of all sources avoids one join per source.
    """

    def extract_references(source_idx: int, rows: DataFrame) -> DataFrame:
        map_entries = ", ".join(
            f"'{_get_entity_kind(key)}', {key}"
            for key in PAIR_KEY
            if key in rows.columns
        )
        return rows.selectExpr(
            f"explode(map({map_entries})) AS (kind, entity_id)",
            f"{source_idx} AS source",
        )

    count_exprs = [
        F.expr(f"count_if(source = {source_idx}) AS {name}")
        for source_idx, name in enumerate(sources)
    ]
    references = union_by_name(
        *[
            extract_references(source_idx, rows)
            for source_idx, rows in enumerate(sources.values())
        ]
    )
    return references.groupBy("kind", "entity_id").agg(*count_exprs)


def _build_record_checks(
    rows: DataFrame, table: Table
) -> tuple[DataFrame, dict[str, Column]]:
    checks = {"incomplete": ~is_complete(table)}
    if table in VERSIONED_TABLES:
        latest_versions = _aggregate_duplicate_keys(
            filter_complete_rows(rows, table),
            [table.key],
            F.max("line_no").alias("kept"),
        )
        rows = join_lookup_tables(rows, {table.key: latest_versions})
        checks["replaced"] = is_complete(table) & (F.col("line_no") < F.col("kept"))
    if table is USERS:
        rows = allow_duplicate_keys(rows)
        elite_count, friend_count = (
            array_length(F.col(name)) for name in ("elite", "friends")
        )
        checks["bad_date"] = F.isnull(parse_date(F.col("member_since")))
        checks["not_a_list"] = F.isnull(elite_count) | F.isnull(friend_count)
    return rows, checks


def _build_pair_checks(
    rows: DataFrame, _table: Table
) -> tuple[DataFrame, dict[str, Column]]:
    rating = parse_rating(F.col("stars"))
    first_occurrences = _aggregate_duplicate_keys(
        drop_null_ids(rows), list(PAIR_KEY), F.min("line_no").alias("first")
    )
    return join_lookup_tables(rows, {PAIR_KEY: first_occurrences}), {
        "null_id": F.isnull("user_id") | F.isnull("business_id"),
        "unrated": F.isnull(rating),
        "out_of_range": ~rating.between(MIN_RATING, MAX_RATING),
        "repeated_pair": F.col("line_no") > F.col("first"),
    }


def _aggregate_duplicate_keys(
    rows: DataFrame, key_cols: list[str], agg_expr: Column
) -> DataFrame:
    """Return ``agg_expr`` for duplicate keys only, which keeps the subsequent join small."""
    aggregated = rows.groupBy(*key_cols).agg(agg_expr, F.count("*").alias("copies"))
    return aggregated.filter(F.col("copies") > 1).drop("copies")


def _canonicalize_field(field: Field) -> Column:
    """Normalize a field so that values serialize to the same JSON if and only if they are equal."""
    value = F.col(field.name)
    if field.kind == COUNT_MAP:
        value = F.sort_array(F.map_entries(value))
    elif field.kind == NUMBER:
        value = value + 0.0  # Normalize -0.0 to 0.0.
    return value.alias(field.name)


def _get_entity_kind(key_col: str) -> str:
    return key_col.removesuffix("_id")
