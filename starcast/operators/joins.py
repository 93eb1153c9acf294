"""Skew-resistant joins for data in which one key accounts for a large fraction of the rows.

Each join first checks whether one side fits Spark's broadcast threshold, making skew harmless.
Otherwise, hot keys are salted across multiple tasks. Both strategies produce the same result.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.operators.records import Key, key_columns, union_by_name, filter_by_keys
from starcast.operators.sizing import is_broadcastable, choose_partition_count
from starcast.workspace import materialize

# A key is hot if its row count exceeds this fraction of the average partition size.
HOT_KEY_LOAD_THRESHOLD = 0.25
# Maximum number of keys to salt. Any other key has under 1 / MAX_HOT_KEYS of the rows and is
# joined normally, relying on Spark's adaptive skew handling.
MAX_HOT_KEYS = 1000
# Target number of rows from each side in one tile of a many-to-many join.
TILE_ROWS = 1000

_SALT_COLUMN = "_salt"
_MAX_TRACKED_KEYS = 10 * MAX_HOT_KEYS
# Salt buckets are hash-partitioned, so they must be small to balance across partitions.
_SPLITS_PER_PARTITION = 32


@dataclass(frozen=True)
class Salting:
    """Salting plan that distributes the hot keys of a join on ``columns`` across tasks.

    ``salts`` maps the ``key_hash`` of each hot key to its number of salt buckets.
    """

    columns: tuple[str, ...]
    key_hash: str = ""
    salts: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def detect(cls, facts: DataFrame, join_keys: Sequence[Key]) -> list["Salting"]:
        """Detect each join key's hot values in one pass over ``facts``, using bounded sketches."""
        num_partitions = choose_partition_count(facts)
        hash_exprs = [_build_key_hash_sql(facts, key) for key in join_keys]
        sketches = [
            F.expr(f"approx_top_k({sql}, {MAX_HOT_KEYS}, {_MAX_TRACKED_KEYS})")
            for sql in hash_exprs
        ]
        row_count, *top_key_counts = (
            facts.coalesce(num_partitions).agg(F.count("*"), *sketches).first()
        )
        avg_partition_rows = row_count / num_partitions

        def compute_salt_counts(key_counts: list) -> dict[int, int]:
            loads = {
                key_hash: count / avg_partition_rows for key_hash, count in key_counts
            }
            return {
                key_hash: math.ceil(load * _SPLITS_PER_PARTITION)
                for key_hash, load in loads.items()
                if load > HOT_KEY_LOAD_THRESHOLD
            }

        return list(
            map(
                cls,
                map(key_columns, join_keys),
                hash_exprs,
                map(compute_salt_counts, top_key_counts),
            )
        )

    @property
    def join_columns(self) -> list[str]:
        """Columns for joining the outputs of ``spread`` and ``replicated``."""
        return [*self.columns, _SALT_COLUMN] if self.salts else list(self.columns)

    def spread(self, facts: DataFrame, hash_cols: Sequence[str]) -> DataFrame:
        """Salt hot-key rows by hashing ``hash_cols``, which keeps task retries deterministic."""
        if not self.salts:
            return facts
        return facts.withColumn(
            _SALT_COLUMN, F.pmod(F.hash(*hash_cols), self._salt_count())
        )

    def replicated(self, lookup: DataFrame) -> DataFrame:
        """Replicate each hot-key row once per salt value."""
        if not self.salts:
            return lookup
        return lookup.withColumn(
            _SALT_COLUMN, F.explode(F.sequence(F.lit(0), self._salt_count() - 1))
        )

    def _salt_count(self) -> Column:
        hot_hashes = ", ".join(f"{value}L" for value in self.salts)
        salt_counts = ", ".join(map(str, self.salts.values()))
        # The IN check is constant-time, so keys that aren't hot skip the linear map lookup.
        salt_count_sql = f"map_from_arrays(array({hot_hashes}), array({salt_counts}))[{self.key_hash}]"
        return F.expr(f"if({self.key_hash} IN ({hot_hashes}), {salt_count_sql}, 1)")


def join_lookup_tables(
    facts: DataFrame,
    lookups: Mapping[Key, DataFrame],
    how: str = "left",
    spread_by: Sequence[str] = ("line_no",),
) -> DataFrame:
    """Join ``facts`` to each of ``lookups``, which have a small, bounded number of rows per key.

    Null keys never match, and are salted like any other key if they are hot. ``spread_by`` lists
    the ``facts`` columns that distinguish rows with the same key. Spark can't broadcast the left
    side of a left join, so when ``facts`` is small, large lookup tables are first filtered to its
    keys to avoid shuffling them in full.
    """
    facts_broadcastable = is_broadcastable(facts)
    large_lookup_keys = [
        key for key, lookup in lookups.items() if not is_broadcastable(lookup)
    ]
    salting_by_key = (
        dict(zip(large_lookup_keys, Salting.detect(facts, large_lookup_keys)))
        if large_lookup_keys and not facts_broadcastable
        else {}
    )
    joined = facts
    for key, lookup in lookups.items():
        if facts_broadcastable and key in large_lookup_keys and how == "left":
            lookup = filter_by_keys(
                lookup, F.broadcast(facts.select(*key_columns(key)))
            )
        salting = salting_by_key.get(key, Salting(key_columns(key)))
        joined = salting.spread(joined, spread_by).join(
            salting.replicated(lookup), salting.join_columns, how
        )
        if salting.salts:
            joined = joined.drop(_SALT_COLUMN)
    return joined


@dataclass(frozen=True)
class PartitionedFacts:
    """A fact table pre-partitioned by join key, so repeated joins shuffle only the lookup side."""

    facts: DataFrame
    salting: Salting

    def join(self, lookup: DataFrame) -> DataFrame:
        """Inner join the facts to a lookup table that has one row per key."""
        salted_lookup = self.salting.replicated(lookup).hint("merge")
        return self.facts.join(salted_lookup, self.salting.join_columns)


@contextmanager
def pinned(
    facts: DataFrame, join_key: str, spread_by: Sequence[str]
) -> Iterator[PartitionedFacts]:
    """Salt, partition, sort and cache ``facts`` for the duration of an iterative computation.

    ``facts`` should be materialized so that Spark can recompute lost partitions cheaply.
    """
    salting = (
        Salting((join_key,))
        if is_broadcastable(facts)
        else Salting.detect(facts, [join_key])[0]
    )
    cached_facts = (
        salting.spread(facts, spread_by)
        .repartition(choose_partition_count(facts), *salting.join_columns)
        .sortWithinPartitions(*salting.join_columns)
        .persist()
    )
    try:
        # Populate the cache first; only then can later plans reuse its partitioning and ordering.
        cached_facts.count()
        yield PartitionedFacts(cached_facts, salting)
    finally:
        cached_facts.unpersist()


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    join_key: Key,
    left_id: str,
    right_id: str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Perform a many-to-many inner join, splitting large keys into tiles.

    On each side, the rows of a large key are split into blocks of about ``tile_rows`` by hashing
    ``left_id`` or ``right_id``, and each pair of blocks becomes a separate join key. The partition
    count is set explicitly because input size is a poor predictor of output size.
    """
    key_cols = list(key_columns(join_key))
    num_partitions = choose_partition_count(left)
    if is_broadcastable(right):
        return left.repartition(num_partitions, *key_cols, left_id).join(
            F.broadcast(right), key_cols
        )

    def count_blocks(side: str) -> Column:
        return F.ceil(F.count(side) / tile_rows).cast("int").alias(f"{side}_blocks")

    tagged_keys = union_by_name(
        left.select(*key_cols, F.lit(True).alias("_left")),
        right.select(*key_cols, F.lit(True).alias("_right")),
    )
    block_counts = tagged_keys.groupBy(*key_cols).agg(
        count_blocks("_left"), count_blocks("_right")
    )
    multi_block_keys = materialize(
        block_counts.filter(F.greatest("_left_blocks", "_right_blocks") > 1)
    )

    def assign_tiles(
        df: DataFrame, id_col: str, side: str, other_side: str
    ) -> DataFrame:
        with_block_counts = join_lookup_tables(
            df, {join_key: multi_block_keys}, spread_by=[id_col]
        )
        return (
            with_block_counts.fillna(1, ["_left_blocks", "_right_blocks"])
            .filter(F.col(f"{other_side}_blocks") > 0)
            .withColumn(side, F.pmod(F.hash(id_col), F.col(f"{side}_blocks")))
            .withColumn(
                other_side,
                F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)),
            )
            .drop("_left_blocks", "_right_blocks")
            .repartition(num_partitions, *key_cols, "_left", "_right")
        )

    left_tiles = assign_tiles(left, left_id, "_left", "_right")
    right_tiles = assign_tiles(right, right_id, "_right", "_left")
    return left_tiles.join(right_tiles, [*key_cols, "_left", "_right"]).drop(
        "_left", "_right"
    )


def find_common_members(
    pairs: DataFrame,
    left: DataFrame,
    right: DataFrame,
    key_cols: tuple[str, str],
    member_col: str,
) -> DataFrame:
    """Return one row per pair and ``member_col`` value shared by both of the pair's keys.

    ``pairs`` must be unique on ``key_cols``. ``left`` lists the members of the first key and
    ``right`` those of the second; their other columns are passed through. Each pair expands its
    smaller member set and probes the larger, so a huge set is never expanded to match a small one.
    All three inputs are scanned multiple times and should be cheap to read.
    """
    left_key, right_key = key_cols
    member_counts = {
        left_key: left.groupBy(left_key).agg(F.count("*").alias("_left_size")),
        right_key: right.groupBy(right_key).agg(F.count("*").alias("_right_size")),
    }
    tagged_pairs = materialize(
        join_lookup_tables(pairs, member_counts, "inner", key_cols).select(
            *pairs.columns,
            (F.col("_left_size") <= F.col("_right_size")).alias("_walk_left"),
        )
    )

    def intersect_members(
        condition: Column,
        smaller_key: str,
        smaller: DataFrame,
        larger_key: str,
        larger: DataFrame,
    ):
        candidates = tiled_join(
            tagged_pairs.filter(condition).drop("_walk_left"),
            smaller,
            smaller_key,
            larger_key,
            member_col,
        )
        if not is_broadcastable(larger):
            # Materialize because hot key detection requires an extra pass.
            candidates = materialize(candidates)
        return join_lookup_tables(
            candidates, {(larger_key, member_col): larger}, "inner", [smaller_key]
        )

    return intersect_members(
        F.col("_walk_left"), left_key, left, right_key, right
    ).unionByName(
        intersect_members(~F.col("_walk_left"), right_key, right, left_key, left)
    )


def _build_key_hash_sql(facts: DataFrame, join_key: Key) -> str:
    """Build SQL to hash the join key, cast to the ``facts`` types so both sides hash alike."""
    dtypes = dict(facts.dtypes)
    cast_exprs = ", ".join(
        f"try_cast({name} AS {dtypes[name]})" for name in key_columns(join_key)
    )
    return f"xxhash64({cast_exprs})"
