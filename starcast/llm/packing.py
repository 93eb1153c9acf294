"""Pack documents into training sequences, placing similar documents next to each other."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.common import arrays
from starcast.llm.common.ordering import add_global_offsets
from starcast.llm.common.pretokens import (
    Encoder,
    HashTable,
    broadcast_tokenizer,
    get_worker_cache,
)
from starcast.llm.common.runtime import map_batches
from starcast.llm.common.texts import Texts, Words
from starcast.operators.sizing import repartition_across_cores

# Per-worker pre-token cache limits: hash table slots, and token ids held before it is cleared.
CACHE_SLOTS = 2**22
CACHE_IDS = 2**24

_LENGTH_BITS = 6
_IDS_PER_BATCH = 2**20
_ENCODED_SCHEMA = (
    "doc_id long, text_hash long, curve_key long, doc_tokens long, ids binary"
)
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "curve_key long, ids binary"
)


@dataclass(frozen=True)
class HilbertCurve:
    """A Hilbert curve over a grid with ``dimensions`` axes and ``2**bits`` cells per axis."""

    dimensions: int = 6
    bits: int = 10

    def __post_init__(self):
        if not 0 < self.dimensions * self.bits < 64:
            raise ValueError("A curve key must have between 1 and 63 bits.")

    def keys(self, texts: Texts) -> np.ndarray:
        """Return each text's Hilbert index. Texts with similar words tend to get nearby keys."""
        return self.distances(self.cells(texts))

    def cells(self, texts: Texts) -> np.ndarray:
        """Return each text's grid coordinates, with one row per axis.

        Each text is represented by the square roots of its hashed term frequencies, which form a
        unit vector. Each axis is a random projection with signs taken from the word hashes. The
        projections are roughly standard normal, so a logistic function maps them evenly to cells.
        """
        words = Words.of(texts.ascii_lower())
        text_indices = arrays.parent_indices(words.counts).view(np.uint64)
        terms, counts = np.unique(
            text_indices << 32 | words.hashes >> 32, return_counts=True
        )
        text_indices = (terms >> 32).view(np.int64)
        weights = np.sqrt(counts / words.counts[text_indices])
        signs = arrays.mix64(terms << 32).view(np.int64)
        totals = np.bincount(text_indices, weights, len(texts))
        projections = [
            2 * np.bincount(text_indices, weights * (signs >> axis & 1), len(texts))
            - totals
            for axis in range(self.dimensions)
        ]
        quantiles = (1 + np.tanh(0.85 * np.array(projections))) / 2
        return np.minimum((quantiles * 2**self.bits).astype(np.int64), 2**self.bits - 1)

    def distances(self, cells: np.ndarray) -> np.ndarray:
        """Return each cell's distance along the curve (Skilling, 2004)."""
        axes = cells.copy()
        for level in reversed(range(1, self.bits)):
            low_bits_mask = (1 << level) - 1
            for axis in axes:
                is_bit_set = (axis >> level & 1).astype(bool)
                swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_bits_mask)
                axes[0] ^= np.where(is_bit_set, low_bits_mask, swap_mask)
                axis ^= swap_mask
        key = np.zeros(axes.shape[1], np.int64)
        for level in reversed(range(self.bits)):
            for axis in axes:
                # The interleaved bits are a Gray code, decoded here as they are appended.
                key = key << 1 | (key ^ axis >> level) & 1
        return key


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 2048,
    curve: HilbertCurve = HilbertCurve(),
) -> DataFrame:
    """Concatenate all documents' token ids in ``curve`` order and split them into sequences.

    ``end_id`` is appended to each document. Every sequence except the last is full. The result has
    one row per piece, the part of a document that falls in one sequence:

    - ``doc_id``, ``doc_tokens`` (the document's token count, including ``end_id``), ``curve_key``;
    - ``start`` in the document, ``length``, and the ``ids``, as little-endian unsigned 32-bit
      integers that a data loader can map directly;
    - ``sequence_id``, zero-based in curve order, and ``offset`` within that sequence.

    A null or empty text yields only ``end_id``. Rows with duplicate or null ids are packed too.
    Ties on the curve are broken by id and then by text hash, so the result doesn't depend on the
    input's partitioning or row order.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    texts = docs.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")
    )
    encoded = map_batches(
        repartition_across_cores(texts),
        partial(_encode_batches, tokenizer, end_id, curve),
        _ENCODED_SCHEMA,
    )
    with_offsets = add_global_offsets(
        encoded, ["curve_key", "doc_id", "text_hash"], "doc_tokens"
    )
    return map_batches(with_offsets, partial(_cut, sequence_length), _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids``, ``doc_ids`` and ``offsets``.

    ``length`` is the token count before padding. A sequence whose length is a power of two is
    already hardware-friendly and isn't padded.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id"))).alias("pieces"),
    )
    padded_bytes = F.expr(
        f"int(4 * if(bit_count(length) = 1, length, {sequence_length}))"
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.rpad("ids", padded_bytes, F.lit(pad_id.to_bytes(4, "little"))).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


class TokenIdCache:
    """Caches token ids in a pool, with a hash table of each pre-token's offset and length."""

    def __init__(self, encoder: Encoder):
        self.encoder = encoder
        self._clear()

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and each text's offsets into them."""
        pretokens = self.encoder.split(texts)
        if self._used > CACHE_IDS * 0.9:
            self._clear()
        entries = self._table.get(pretokens.hashes)
        starts = entries >> _LENGTH_BITS
        lengths = entries & (2**_LENGTH_BITS - 1)

        misses = np.flatnonzero(entries < 0)
        new_hashes, first_indices, inverse = np.unique(
            pretokens.hashes[misses], True, True
        )
        new_lengths, new_ids = self.encoder.encode(
            pretokens.strings(misses[first_indices])
        )
        new_starts = self._append(new_ids) + arrays.lengths_to_offsets(new_lengths)[:-1]
        cacheable = (new_lengths < 2**_LENGTH_BITS) & (new_starts < CACHE_IDS)
        self._table.put(
            new_hashes[cacheable], (new_starts << _LENGTH_BITS | new_lengths)[cacheable]
        )
        starts[misses], lengths[misses] = new_starts[inverse], new_lengths[inverse]

        ids = self._pool[arrays.concat_ranges(starts, lengths)]
        return ids, arrays.lengths_to_offsets(lengths)[pretokens.offsets]

    def _append(self, ids: np.ndarray) -> int:
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._pool):
            self._pool = np.resize(self._pool, self._used)
        self._pool[start : self._used] = ids
        return start

    def _clear(self) -> None:
        self._table = HashTable(CACHE_SLOTS)
        self._pool = np.empty(CACHE_IDS, _token_id_dtype(self.encoder.vocabulary_size))
        self._used = 0


def _token_id_dtype(vocabulary_size: int) -> np.dtype:
    return np.dtype("<u2" if vocabulary_size <= 2**16 else "<u4")


def _encode_batches(
    tokenizer: Broadcast,
    end_id: int,
    curve: HilbertCurve,
    batches: Iterator[pa.RecordBatch],
):
    cache = get_worker_cache(TokenIdCache, tokenizer)
    id_dtype = _token_id_dtype(max(cache.encoder.vocabulary_size, end_id + 1))
    for batch in batches:
        for rows, texts in Texts.slices(batch["text"]):
            ids, offsets = cache.encode(texts)
            ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            columns = {
                "doc_id": batch["doc_id"][rows],
                "text_hash": batch["text_hash"][rows],
                "curve_key": curve.keys(texts),
                "doc_tokens": np.diff(offsets),
                "ids": arrays.to_binary_array(offsets, ids),
            }
            yield pa.record_batch(columns)


def _cut(sequence_length: int, batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        offsets = arrays.lengths_to_offsets(batch["doc_tokens"].to_numpy())
        for rows in arrays.iter_row_slices(offsets, _IDS_PER_BATCH, len(batch)):
            yield _split_into_pieces(batch[rows], sequence_length)


def _split_into_pieces(docs: pa.RecordBatch, sequence_length: int) -> pa.RecordBatch:
    doc_lengths = docs["doc_tokens"].to_numpy()
    doc_starts = docs["position"].to_numpy()
    doc_ends = doc_starts + doc_lengths
    piece_counts = (doc_ends - 1) // sequence_length - doc_starts // sequence_length + 1
    doc_indices = arrays.parent_indices(piece_counts)
    sequence_ids = arrays.concat_ranges(doc_starts // sequence_length, piece_counts)
    starts = np.maximum(doc_starts[doc_indices], sequence_ids * sequence_length)
    lengths = (
        np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * sequence_length) - starts
    )
    id_bytes = b"".join(docs["ids"].to_pylist())
    ids = np.frombuffer(id_bytes, f"<u{len(id_bytes) // doc_lengths.sum()}").astype(
        "<u4"
    )
    columns = {
        "doc_id": docs["doc_id"].take(doc_indices),
        "start": starts - doc_starts[doc_indices],
        "length": lengths,
        "doc_tokens": doc_lengths[doc_indices],
        "sequence_id": sequence_ids,
        "offset": starts - sequence_ids * sequence_length,
        "curve_key": docs["curve_key"].take(doc_indices),
        "ids": arrays.to_binary_array(arrays.lengths_to_offsets(lengths), ids),
    }
    return pa.record_batch(columns)
