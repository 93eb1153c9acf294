"""Validation, deduplication, upsert and join helpers shared by all record tables."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.sources.schemas import COUNT_MAP, NUMBER, Field, Table

# A single column name or a composite key.
Key = str | tuple[str, ...]


def key_columns(key: Key) -> tuple[str, ...]:
    """Return the key's column names as a tuple."""
    return (key,) if isinstance(key, str) else key


def is_complete(table: Table) -> Column:
    """Check that no required field is null, NaN, infinite or a map with a null count."""
    return reduce(and_, map(_has_valid_value, table.required_fields))


def filter_complete_rows(df: DataFrame, table: Table) -> DataFrame:
    """Return the rows that have a valid value in every required field."""
    return df.filter(is_complete(table))


def filter_rejected_rows(df: DataFrame, table: Table) -> DataFrame:
    """Return the incomplete rows, listing their missing or invalid fields in ``missing_fields``."""
    missing = [
        F.when(~_has_valid_value(field), field.name) for field in table.required_fields
    ]
    return df.filter(~is_complete(table)).withColumn(
        "missing_fields", F.array_compact(F.array(*missing))
    )


def get_latest_complete_rows(
    df: DataFrame, table: Table, *columns: Column | str
) -> DataFrame:
    """Return the key, ``line_no`` and ``columns`` of the latest complete row for each key.

    The columns are projected before the shuffle, so large fields they summarise are not shuffled.
    """
    complete_df = filter_complete_rows(df, table).select(table.key, "line_no", *columns)
    return get_latest_per_key(complete_df, table.key)


def get_latest_per_key(df: DataFrame, key: str, order_by: str = "line_no") -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``order_by`` value.

    ``order_by`` must be unique within a key. Uses an aggregate rather than a window so that
    partial aggregation reduces hot keys before the shuffle.
    """
    aggs = [
        F.expr(f"max_by({name}, {order_by}) AS {name}")
        for name in df.columns
        if name != key
    ]
    return df.groupBy(key).agg(*aggs)


def upsert_by_key(stored_df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates_df`` into ``stored_df``, replacing the rows with a matching key."""
    unchanged_df = stored_df.join(updates_df.select(key), key, "left_anti")
    return unchanged_df.unionByName(updates_df).select(*stored_df.columns)


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` with ``keys_df``, using all columns of ``keys_df`` as the join key."""
    return df.join(keys_df, keys_df.columns, "left_semi").select(df.columns)


def left_join_stored(new_df: DataFrame, stored_df: DataFrame, key: str) -> DataFrame:
    """Left-join new rows with a much larger stored table. Both must be unique on ``key``.

    Spark can't broadcast the left side of a left join, so it would shuffle the whole table. A
    semi-join first lets it broadcast the new keys, if they are within the broadcast threshold.
    """
    return new_df.join(filter_by_keys(stored_df, new_df.select(key)), key, "left")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def full_outer_join_all(key: Key, *dfs: DataFrame) -> DataFrame:
    """Full-outer-join DataFrames in a single shuffle. Each must be unique on ``key``."""
    union_df = union_by_name(*dfs)
    value_columns = [name for name in union_df.columns if name not in key_columns(key)]
    aggs = [F.expr(f"any_value({name}, true) AS {name}") for name in value_columns]
    return union_df.groupBy(*key_columns(key)).agg(*aggs)


def _has_valid_value(field: Field) -> Column:
    condition = f"{field.name} IS NOT NULL"
    if field.kind == NUMBER:
        condition += f" AND abs({field.name}) < double('inf')"
    elif field.kind == COUNT_MAP:
        condition += (
            f" AND forall(map_values({field.name}), count -> count IS NOT NULL)"
        )
    return F.expr(condition)
