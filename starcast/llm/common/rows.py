"""Helpers for pass-through columns, deduplication, Bloom filtering and stratified sampling."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.llm.common.runtime import stored

# Maximum number of classes for a classifier. This bounds the broadcast size during sampling.
MAX_CLASSES = 300
# Size of the filter that `split_by_bloom_filter` broadcasts. A prime spreads strided ids evenly.
ID_FILTER_BITS = 16_777_213

_HASH_RANGE = 2**62


@dataclass(frozen=True)
class Passengers:
    """Aliases a DataFrame's pass-through columns to avoid name collisions inside an operator."""

    names: Sequence[str]
    aliases: Sequence[str]

    @classmethod
    def board(
        cls, df: DataFrame, *required_cols: str
    ) -> tuple[DataFrame, "Passengers"]:
        """Alias all columns except ``required_cols``; return the result and the name mapping."""
        aliases = [
            name if name in required_cols else f"_passenger_{index}"
            for index, name in enumerate(df.columns)
        ]
        return df.toDF(*aliases), cls(df.columns, aliases)

    def alight(self, df: DataFrame, *result_cols: str) -> DataFrame:
        """Restore the original columns and append ``result_cols``, replacing any of that name."""
        alias_pairs = zip(self.aliases, self.names)
        name_by_alias = {
            alias: name
            for alias, name in alias_pairs
            if name.lower() not in result_cols
        }
        return df.select(*name_by_alias, *result_cols).toDF(
            *name_by_alias.values(), *result_cols
        )


def deduplicate_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Keep the row with the greatest ``value`` for each ``key``. Rows with a null key are all kept.

    Duplicates are detected from the key column alone, so a table without any isn't shuffled.
    """
    aliased_df, passthrough = Passengers.board(df, key, value)
    keyed_df = aliased_df.filter(F.col(key).isNotNull())
    if keyed_df.groupBy(key).count().filter("count > 1").isEmpty():
        return df
    row_struct = F.struct(*aliased_df.columns)
    max_row = F.max_by(
        row_struct, F.struct(value, F.xxhash64(row_struct.cast("string")))
    )
    deduplicated_df = keyed_df.groupBy(key).agg(max_row.alias("_row")).select("_row.*")
    return passthrough.alight(
        stored(deduplicated_df.unionByName(aliased_df.filter(F.col(key).isNull())))
    )


def build_bloom_filter(ids: DataFrame, key: str) -> DataFrame:
    """Materialize a bounded-size Bloom filter on integer ``key``. False positives are possible."""
    word_index, bit_mask = _bloom_bit_position(key)
    return stored(
        ids.groupBy(word_index.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    )


def split_by_bloom_filter(
    df: DataFrame, key: str, bloom_filter_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches on integer ``key`` and non-matches, without a shuffle."""
    word_index, bit_mask = _bloom_bit_position(key)
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0)
    return tuple(
        df.join(F.broadcast(bloom_filter_df), is_set, how) for how in ("semi", "anti")
    )


def sample_per_class(
    df: DataFrame, label_col: str, item_col: str, size: int
) -> DataFrame:
    """Sample up to ``size`` distinct ``item_col`` values per ``label_col``, with 1-based ``rank``.

    The items with the smallest hashes are selected, so the sample doesn't depend on partitioning.
    Each class is pre-filtered to a small multiple of ``size`` rows before the shuffle.
    """
    items_df = df.select(label_col, item_col).dropna()
    counts_df = stored(
        items_df.groupBy(label_col)
        .agg(F.approx_count_distinct(item_col).alias("_items"))
        .coalesce(1)
    )
    if counts_df.count() > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} distinct values.")
    hash_fraction = (
        F.pmod(F.xxhash64(item_col, label_col), F.lit(_HASH_RANGE)) / _HASH_RANGE
    )
    candidates_df = items_df.join(F.broadcast(counts_df), label_col).filter(
        hash_fraction * F.col("_items") < 1.5 * size + 100
    )
    rank = F.row_number().over(
        Window.partitionBy(label_col).orderBy(hash_fraction, item_col)
    )
    ranked_df = (
        candidates_df.select(label_col, item_col).distinct().withColumn("rank", rank)
    )
    return ranked_df.filter(F.col("rank") <= size)


def _bloom_bit_position(key: str) -> tuple[Column, Column]:
    bit_index = f"pmod(bigint({key}), {ID_FILTER_BITS})"
    return F.expr(f"{bit_index} div 64"), F.expr(
        f"shiftleft(1L, int({bit_index} % 64))"
    )
