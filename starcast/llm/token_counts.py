"""Exact token counts, computed entirely map-side with a two-tier lookup of pre-token lengths."""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.common.arrays import lengths_to_offsets, to_binary_array
from starcast.llm.common.pretokens import (
    Encoder,
    HashTable,
    PreTokens,
    broadcast_tokenizer,
    get_worker_cache,
)
from starcast.llm.common.runtime import map_batches, map_columns, stored
from starcast.llm.common.texts import Texts
from starcast.operators.sizing import repartition_across_cores
from starcast.workspace import scratch_scope

# Number of slots in each worker's cache, at 12 bytes per slot.
CACHE_SLOTS = 2**22
# Longer pre-tokens are only cached on the workers, which bounds a summary's size in bytes.
MAX_FREQUENT_BYTES = 32
# Approximate number of full summaries merged by one task.
SUMMARIES_PER_MERGE = 64

_SUMMARY_SCHEMA = "pretoken binary, count long"
# A summary may grow to this multiple of its target size before it is pruned.
_SUMMARY_SIZE_FACTOR = 4


def count_tokens(
    docs: DataFrame, tokenizer_file: str, table_size: int = 2**17
) -> DataFrame:
    """Return ``docs`` with ``n_tokens``, the number of tokens in each full ``text``.

    No special tokens are added, and nothing is truncated or padded. A special token inside a text
    counts as one token. A null or empty text has zero tokens. Rows are counted independently,
    regardless of id.

    Each pre-token's token count is looked up in a broadcast table of up to ``table_size`` frequent
    pre-tokens from ``docs``, falling back to the worker's cache and then to the tokenizer. The
    table is only an optimisation: its contents never affect the counts.
    """
    spark = docs.sparkSession
    docs = repartition_across_cores(docs)
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)
    frequent_pretokens = find_frequent_pretokens(docs, tokenizer, table_size)[
        "pretoken"
    ]
    lookup_table = spark.sparkContext.broadcast(
        _build_token_count_table(frequent_pretokens, Encoder(tokenizer.value))
    )
    token_count = map_columns(
        partial(_count_batch_tokens, tokenizer, lookup_table), "long", F.col("text")
    )
    return docs.withColumn("n_tokens", token_count)


def find_frequent_pretokens(
    docs: DataFrame, tokenizer: Broadcast, size: int
) -> pa.Table:
    """Return up to ``size`` rows of ``pretoken`` and ``count`` for ``docs``, most frequent first.

    Each task reduces its texts to one Misra-Gries summary, and the materialised summaries are
    tree-merged without a shuffle (Agarwal et al., 2012). With ``n`` pre-tokens in total, counts are
    underestimated by at most ``n / (size + 1)``, so any pre-token more frequent than that is found.
    """
    with scratch_scope(docs.sparkSession):
        summarise = partial(_summarise_partition, tokenizer, size)
        summaries = stored(map_batches(docs.select("text"), summarise, _SUMMARY_SCHEMA))
        while (
            num_tasks := math.ceil(summaries.count() / size / SUMMARIES_PER_MERGE)
        ) > 1:
            merged = map_batches(
                summaries.coalesce(num_tasks),
                partial(_merge_summaries, size),
                _SUMMARY_SCHEMA,
            )
            summaries = stored(merged)
        summary = map_batches(
            summaries.coalesce(1), partial(_merge_summaries, size), _SUMMARY_SCHEMA
        ).toArrow()
    return summary.sort_by([("count", "descending"), ("pretoken", "ascending")])


class _TokenCountCache:
    def __init__(self, encoder: Encoder):
        self.encoder = encoder
        self._table = HashTable(CACHE_SLOTS)

    def lengths(self, pretokens: PreTokens, indices: np.ndarray) -> np.ndarray:
        """Return token counts for the pre-tokens at ``indices``, encoding each uncached one once."""
        hashes = pretokens.hashes[indices]
        lengths = self._table.get(hashes)
        misses = np.flatnonzero(lengths < 0)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        new_lengths, _ = self.encoder.encode(
            pretokens.strings(indices[misses[first_indices]])
        )
        self._table.put(new_hashes, new_lengths)
        lengths[misses] = new_lengths[inverse]
        return lengths


def _count_batch_tokens(
    tokenizer: Broadcast, lookup_table: Broadcast, column: pa.Array
) -> pa.Array:
    cache = get_worker_cache(_TokenCountCache, tokenizer)
    counts = np.zeros(len(column), np.int64)
    for rows, texts in Texts.slices(column):
        pretokens = cache.encoder.split(texts)
        lengths = lookup_table.value.get(pretokens.hashes)
        misses = np.flatnonzero(lengths < 0)
        lengths[misses] = cache.lengths(pretokens, misses)
        counts[rows] = np.diff(lengths_to_offsets(lengths)[pretokens.offsets])
    return pa.array(counts)


def _build_token_count_table(pretokens: pa.ChunkedArray, encoder: Encoder) -> HashTable:
    table = HashTable(4 * len(pretokens) + 1)
    for rows, texts in Texts.slices(pretokens):
        strings = [
            pretoken.decode(errors="replace")
            for pretoken in pretokens[rows].to_pylist()
        ]
        lengths, _ = encoder.encode(strings)
        table.put(texts.span_hashes(texts.offsets[:-1], texts.offsets[1:]), lengths)
    return table


def _summarise_partition(
    tokenizer: Broadcast, size: int, batches: Iterator[pa.RecordBatch]
):
    encoder = get_worker_cache(_TokenCountCache, tokenizer).encoder
    slices = (texts for batch in batches for _, texts in Texts.slices(batch["text"]))
    return _merge_summaries(
        size, (_count_pretokens(encoder.split(texts)) for texts in slices)
    )


def _count_pretokens(pretokens: PreTokens) -> pa.RecordBatch:
    is_short = np.diff(pretokens.bounds) <= MAX_FREQUENT_BYTES
    counts = (
        to_binary_array(pretokens.bounds, pretokens.texts.data)
        .filter(is_short)
        .value_counts()
    )
    return pa.record_batch(counts.flatten(), ["pretoken", "count"])


def _merge_summaries(
    size: int, summaries: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pending, num_rows = [], 0
    for summary in summaries:
        pending.append(summary)
        num_rows += len(summary)
        if num_rows > _SUMMARY_SIZE_FACTOR * size:
            pending = _prune_summaries(pending, size)
            num_rows = size
    if pending:
        yield from _prune_summaries(pending, size)


def _prune_summaries(
    summaries: list[pa.RecordBatch], size: int
) -> list[pa.RecordBatch]:
    """Sum counts per pre-token, subtract the ``size + 1``-th largest, and keep positive counts."""
    by_pretoken = pa.Table.from_batches(summaries).group_by(
        "pretoken", use_threads=False
    )
    totals = by_pretoken.aggregate([("count", "sum")])
    counts = totals["count_sum"].to_numpy()
    if len(counts) > size:
        counts = counts - np.partition(counts, -size - 1)[-size - 1]
    decremented = pa.table({"pretoken": totals["pretoken"], "count": counts})
    return decremented.filter(counts > 0).to_batches()
