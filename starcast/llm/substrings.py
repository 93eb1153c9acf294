"""Deduplicate passages across documents (Lee et al., 2022) using Rabin-Karp hashes."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.common import arrays
from starcast.llm.common.rows import (
    Passengers,
    build_bloom_filter,
    split_by_bloom_filter,
)
from starcast.llm.common.runtime import map_batches, map_columns, map_groups, stored
from starcast.llm.common.texts import Texts, Words
from starcast.operators.joins import join_lookup_tables
from starcast.operators.sizing import repartition_across_cores

# Windows are hash-partitioned into one bucket per this many bytes of text, to bound task memory.
TEXT_BYTES_PER_BUCKET = 2**22
# Number of windows a map task buffers and deduplicates locally before the shuffle.
WINDOWS_PER_BATCH = 2**19

# A window is identified by two independent hashes: `route` is the partition key that selects its
# bucket, and `fingerprint` distinguishes it within that bucket.
_WINDOW_DTYPE = np.dtype([("fingerprint", "<i8"), ("route", "<u8"), ("doc_id", "<i8")])
_OCCURRENCE_DTYPE = np.dtype(
    [("fingerprint", "<i8"), ("doc_id", "<i8"), ("is_repeat", "?")]
)
_PACKED_SCHEMA = "bucket long, sightings binary"
_INTERVALS_TYPE = "array<struct<start: long, end: long>>"
_REMOVAL_SCHEMA = (
    f"text string, n_words long, n_removed long, removed {_INTERVALS_TYPE}"
)


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove the words of every window that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly, and a window is ``window``
    consecutive words. Duplicates are detected on the original input, so the first occurrence of a
    passage is kept. Repeats within a single document are ignored.

    Every input row is returned, with ``text`` unchanged apart from the removals, plus ``n_words``
    (the original word count), ``n_removed``, and ``removed``: the maximal intervals of removed
    words, zero-based and end-exclusive.

    A null text stays null and has no words. Rows that share an id are processed independently and
    are not deduplicated against each other. A row with a null id is left unchanged and causes no
    removals from other rows.

    Windows are compared by hash. The probability that a window collides with another in its bucket
    is below 2**-43 at any corpus size, because the number of buckets grows with the corpus.
    """
    rows, passthrough = Passengers.board(docs, "doc_id", "text")
    rows = repartition_across_cores(rows)
    repeats = stored(find_repeated_windows(rows, window))
    candidates, unchanged = split_by_bloom_filter(
        rows, "doc_id", build_bloom_filter(repeats, "doc_id")
    )
    joined = join_lookup_tables(candidates, {"doc_id": repeats}, spread_by=["text"])
    removal = map_columns(
        partial(_cut, window), _REMOVAL_SCHEMA, F.col("text"), F.col("fingerprints")
    )
    cleaned = joined.withColumn("_cut", removal).drop("text").select("*", "_cut.*")
    unchanged = unchanged.select(
        "*",
        map_columns(_count_words, "long", F.col("text")).alias("n_words"),
        F.lit(0).cast("long").alias("n_removed"),
        F.array().cast(_INTERVALS_TYPE).alias("removed"),
    )
    combined = cleaned.select(*unchanged.columns).union(unchanged)
    return passthrough.alight(combined, "n_words", "n_removed", "removed")


def find_repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return, per ``doc_id``, the ``fingerprints`` of windows that also occur under a smaller id.

    Documents without such windows are omitted.

    Equal windows have the same anchor, and neighbouring windows usually share one. The much smaller
    set of anchors is compared first, and only documents that share one have their windows shuffled.

    Windows are packed by bucket for the shuffle, at about nine bytes each. Each batch is
    deduplicated map-side, so a passage found in most documents reaches its bucket only once per
    batch. The repeats are shuffled back in the same format, bucketed by document.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    sizes = stored(texts.select("doc_id", F.octet_length("text").alias("bytes")))

    buckets = _bucket_count(
        sizes, TEXT_BYTES_PER_BUCKET * (_anchor_candidate_count(window) + 1) // 2
    )
    scatter = partial(
        _scatter_to_buckets,
        partial(_select_anchors, window),
        partial(_pack_anchor_occurrences, buckets),
    )
    candidate_ids = map_groups(
        map_batches(texts, scatter, _PACKED_SCHEMA),
        "bucket",
        _find_docs_sharing_anchors,
        "doc_id long",
    )
    bloom_filter = build_bloom_filter(candidate_ids, "doc_id")
    texts, sizes = (
        split_by_bloom_filter(df, "doc_id", bloom_filter)[0] for df in (texts, sizes)
    )

    buckets = _bucket_count(sizes, TEXT_BYTES_PER_BUCKET)
    scatter = partial(
        _scatter_to_buckets,
        partial(_fingerprint_windows, window),
        partial(_pack_first_occurrences, buckets),
    )
    by_window = map_batches(texts, scatter, _PACKED_SCHEMA)
    by_document = map_groups(
        by_window, "bucket", partial(_find_repeat_occurrences, buckets), _PACKED_SCHEMA
    )
    return map_groups(
        by_document,
        "bucket",
        _group_by_document,
        "doc_id long, fingerprints array<long>",
    )


def _bucket_count(sizes: DataFrame, bytes_per_bucket: int) -> int:
    text_bytes = sizes.agg(F.sum("bytes")).first()[0] or 0
    return max(
        sizes.sparkSession.sparkContext.defaultParallelism,
        text_bytes // bytes_per_bucket,
    )


def _window_starts(
    words: Words, window: int, wanted=True
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and the text index of each window in the ``wanted`` texts."""
    counts = np.maximum(words.counts - window + 1, 0) * wanted
    return arrays.concat_ranges(words.offsets[:-1], counts), arrays.parent_indices(
        counts
    )


def _fingerprint_windows(window: int, words: Words, doc_ids: np.ndarray) -> np.ndarray:
    starts, text_indices = _window_starts(words, window)
    windows = np.empty(len(starts), _WINDOW_DTYPE)
    windows["fingerprint"] = words.window_hashes(starts, window, seed=0).view(np.int64)
    windows["route"] = words.window_hashes(starts, window, seed=1)
    windows["doc_id"] = doc_ids[text_indices]
    return windows


def _anchor_candidate_count(window: int) -> int:
    """Return the number of candidate anchors per window. Each spans two thirds of the window."""
    return max(window // 3, 1)


def _select_anchors(window: int, words: Words, doc_ids: np.ndarray) -> np.ndarray:
    """Select each window's minimum-hash n-gram as its anchor (winnowing; Schleimer et al., 2003)."""
    num_candidates = _anchor_candidate_count(window)
    num_compared = 1
    ngram_size = window - num_candidates + 1
    min_hashes = words.window_hashes(
        np.arange(len(words.hashes) - ngram_size + 1), ngram_size, seed=0
    )
    while num_compared < num_candidates:
        step = min(num_compared, num_candidates - num_compared)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        num_compared = num_compared + step
    starts, text_indices = _window_starts(words, window)
    run_starts = np.flatnonzero(arrays.run_start_mask(min_hashes[starts], text_indices))
    anchors = np.empty(len(run_starts), _WINDOW_DTYPE)
    anchors["route"] = min_hashes[starts[run_starts]]
    anchors["fingerprint"] = anchors["route"].view(np.int64)
    anchors["doc_id"] = doc_ids[text_indices[run_starts]]
    return anchors


def _scatter_to_buckets(
    extract_fn: Callable, pack_fn: Callable, batches: Iterator[pa.RecordBatch]
):
    pending, count = [], 0
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        for rows, texts in Texts.slices(batch["text"]):
            pending.append(extract_fn(Words.of(texts), doc_ids[rows]))
            count += len(pending[-1])
            if count >= WINDOWS_PER_BATCH:
                yield pack_fn(np.concatenate(pending))
                pending, count = [], 0
    if count:
        yield pack_fn(np.concatenate(pending))


def _pack_anchor_occurrences(buckets: int, anchors: np.ndarray) -> pa.RecordBatch:
    """Pack a batch's distinct anchors and the distinct documents that share an anchor within it."""
    anchors, is_first, is_shared = _group_anchors(anchors)
    candidate_ids = arrays.distinct(anchors["doc_id"][is_shared])
    candidates = np.zeros(len(candidate_ids), _WINDOW_DTYPE)
    candidates["doc_id"] = candidate_ids
    return _pack_with_repeats(anchors.compress(is_first), candidates, buckets)


def _find_docs_sharing_anchors(bucket: pa.Table) -> pa.Table:
    occurrences = _unpack_occurrences(bucket)
    unresolved, _, is_shared = _group_anchors(
        occurrences.compress(~occurrences["is_repeat"])
    )
    doc_ids = np.r_[
        unresolved["doc_id"][is_shared], occurrences["doc_id"][occurrences["is_repeat"]]
    ]
    return pa.table({"doc_id": arrays.distinct(doc_ids)})


def _group_anchors(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted anchors, a first-occurrence mask, and a mask of those shared across ids."""
    anchors = anchors.take(np.argsort(anchors["fingerprint"]))
    is_first = arrays.run_start_mask(anchors["fingerprint"])
    _, is_repeat = _find_min_doc_ids(anchors["doc_id"], is_first)
    has_repeat = np.logical_or.reduceat(is_repeat, np.flatnonzero(is_first))
    return anchors, is_first, has_repeat[np.cumsum(is_first) - 1]


def _pack_first_occurrences(buckets: int, windows: np.ndarray) -> pa.RecordBatch:
    """Pack a batch of windows. Known repeats need no further check and are bucketed by document."""
    windows = windows.take(np.argsort(windows["fingerprint"]))
    is_first = arrays.run_start_mask(windows["fingerprint"], windows["route"])
    first_seen = windows.compress(is_first)
    first_seen["doc_id"], is_repeat = _find_min_doc_ids(windows["doc_id"], is_first)
    return _pack_with_repeats(
        first_seen, _deduplicate_per_document(windows[is_repeat]), buckets
    )


def _pack_with_repeats(
    first_seen: np.ndarray, repeats: np.ndarray, buckets: int
) -> pa.RecordBatch:
    occurrences = np.empty(len(first_seen) + len(repeats), _OCCURRENCE_DTYPE)
    occurrences["fingerprint"] = np.r_[
        first_seen["fingerprint"], repeats["fingerprint"]
    ]
    occurrences["doc_id"] = np.r_[first_seen["doc_id"], repeats["doc_id"]]
    occurrences["is_repeat"] = np.arange(len(occurrences)) >= len(first_seen)
    return _pack_occurrences(
        occurrences,
        np.r_[first_seen["route"], _document_partition_keys(repeats)],
        buckets,
    )


def _find_repeat_occurrences(buckets: int, bucket: pa.Table) -> pa.Table:
    occurrences = _unpack_occurrences(bucket)
    unresolved = occurrences.compress(~occurrences["is_repeat"])
    unresolved = unresolved.take(np.argsort(unresolved["fingerprint"]))
    _, is_repeat = _find_min_doc_ids(
        unresolved["doc_id"], arrays.run_start_mask(unresolved["fingerprint"])
    )
    repeats = np.concatenate(
        [unresolved[is_repeat], occurrences[occurrences["is_repeat"]]]
    )
    return pa.table(
        _pack_occurrences(repeats, _document_partition_keys(repeats), buckets)
    )


def _group_by_document(bucket: pa.Table) -> pa.Table:
    repeats = _deduplicate_per_document(_unpack_occurrences(bucket))
    doc_starts = np.flatnonzero(arrays.run_start_mask(repeats["doc_id"]))
    fingerprints = arrays.to_list_array(
        np.r_[doc_starts, len(repeats)], repeats["fingerprint"].copy()
    )
    return pa.table(
        {"doc_id": repeats["doc_id"][doc_starts], "fingerprints": fingerprints}
    )


def _find_min_doc_ids(
    doc_ids: np.ndarray, is_first: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum id per run of equal windows, and a mask of windows with a larger id."""
    min_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_first))
    return min_ids, doc_ids > min_ids[np.cumsum(is_first) - 1]


def _deduplicate_per_document(windows: np.ndarray) -> np.ndarray:
    windows = windows.take(np.lexsort([windows["fingerprint"], windows["doc_id"]]))
    return windows.compress(
        arrays.run_start_mask(windows["doc_id"], windows["fingerprint"])
    )


def _document_partition_keys(windows: np.ndarray) -> np.ndarray:
    return arrays.mix64(windows["doc_id"].astype(np.uint64))


def _pack_occurrences(
    occurrences: np.ndarray, partition_keys: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Serialise to one row per bucket, sorted by id and byte-transposed so ids compress well."""
    bucket_ids = (partition_keys % np.uint64(buckets)).view(np.int64)
    order = np.argsort(bucket_ids << 32 | occurrences["doc_id"] & 0xFFFFFFFF)
    bucket_starts = np.flatnonzero(arrays.run_start_mask(bucket_ids[order]))
    record_bytes = (
        occurrences.take(order).view(np.uint8).reshape(-1, _OCCURRENCE_DTYPE.itemsize)
    )
    blobs = pa.array(
        [part.T.tobytes() for part in np.split(record_bytes, bucket_starts)[1:]],
        pa.binary(),
    )
    return pa.record_batch(
        {"bucket": bucket_ids[order[bucket_starts]], "sightings": blobs}
    )


def _unpack_occurrences(bucket: pa.Table) -> np.ndarray:
    byte_planes = [
        np.frombuffer(blob.as_buffer(), np.uint8).reshape(
            _OCCURRENCE_DTYPE.itemsize, -1
        )
        for blob in bucket["sightings"]
    ]
    return (
        np.ascontiguousarray(np.hstack(byte_planes).T).view(_OCCURRENCE_DTYPE).ravel()
    )


def _count_words(column: pa.Array) -> pa.Array:
    return pa.array(
        np.concatenate([texts.word_counts() for _, texts in Texts.slices(column)])
    )


def _cut(window: int, column: pa.Array, fingerprints: pa.Array) -> pa.Array:
    parts = []
    for rows, texts in Texts.slices(column):
        words = Words.of(texts)
        text_indices, starts, ends = _find_removal_intervals(
            words, window, fingerprints[rows]
        )
        text_starts = words.offsets[text_indices]
        intervals = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )
        interval_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        nullable_indices = pa.array(
            np.arange(len(texts)), mask=np.asarray(column[rows].is_null())
        )
        fields = {
            "text": _remove_intervals(texts, words, text_indices, starts, ends)
            .to_arrow()
            .take(nullable_indices),
            "n_words": words.counts,
            "n_removed": np.diff(
                arrays.lengths_to_offsets(ends - starts)[interval_offsets]
            ),
            "removed": arrays.to_list_array(interval_offsets, intervals),
        }
        parts.append(pa.record_batch(fields).to_struct_array())
    return pa.concat_arrays(parts)


def _find_removal_intervals(words: Words, window: int, fingerprints: pa.Array):
    """Merge repeated windows into maximal word intervals, as (text indices, starts, ends)."""

    def composite_keys(hashes: np.ndarray, indices: np.ndarray) -> np.ndarray:
        return hashes.view(np.uint64) + indices.view(np.uint64) * arrays.GOLDEN_RATIO_64

    counts, repeated_hashes = arrays.from_list_array(fingerprints)
    starts, text_indices = _window_starts(words, window, wanted=counts > 0)
    is_repeated = arrays.contains(
        np.sort(composite_keys(repeated_hashes, arrays.parent_indices(counts))),
        composite_keys(words.window_hashes(starts, window, seed=0), text_indices),
    )
    starts = starts[is_repeated]
    text_indices = text_indices[is_repeated]
    is_run_start = arrays.run_start_mask(text_indices)
    is_run_start[1:] |= np.diff(starts) > window
    return (
        text_indices[is_run_start],
        starts[is_run_start],
        starts[np.roll(is_run_start, -1)] + window,
    )


def _remove_intervals(texts: Texts, words: Words, text_indices, starts, ends) -> Texts:
    """Delete each interval with its trailing whitespace (leading, at the end of a text)."""
    is_at_end = ends == words.offsets[text_indices + 1]
    is_proper_suffix = is_at_end & (starts > words.offsets[text_indices])
    start_bytes = np.where(
        is_proper_suffix, words.ends[starts - 1], words.starts[starts]
    )
    end_bytes = np.where(
        is_at_end, words.ends[ends - 1], words.starts.take(ends, mode="clip")
    )
    removed_indices = arrays.concat_ranges(start_bytes, end_bytes - start_bytes)
    offsets = texts.offsets - np.searchsorted(removed_indices, texts.offsets)
    return Texts(np.delete(texts.data, removed_indices), offsets)
