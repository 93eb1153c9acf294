"""Hashed character n-grams of lower-cased text, for the linear classifiers."""

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from itertools import batched

import numpy as np

from starcast.llm.common.arrays import parent_indices
from starcast.llm.common.texts import Texts

_SPACE = ord(" ")
# Odd multipliers: the first is the rolling hash base, the second mixes the hash into the top bits.
_ROLL = np.uint32(0x01000193)
_SPREAD = np.uint32(0x9E3779B1)
_CHUNK_CHARACTERS = 2**17
_CHUNKS_PER_MERGE = 32


def ngram_counts(
    texts: Texts,
    ngram_sizes: range,
    hash_bits: int,
    hash_mask: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count each text's distinct n-grams; return per-text offsets, sorted hashes and counts.

    Hashes are ``hash_bits`` wide (at most 22); the boolean ``hash_mask`` selects which to count.
    Each run of characters other than letters and combining marks collapses to one space, and each
    text is padded with a space on both sides, so n-grams capture word boundaries.
    """
    keys = counts = None
    for chunks in batched(
        _ngram_hashes(texts, ngram_sizes, hash_bits), _CHUNKS_PER_MERGE
    ):
        chunk_keys = [
            (row_indices << hash_bits | hashes)[
                ... if hash_mask is None else hash_mask.take(hashes)
            ]
            for row_indices, hashes in chunks
        ]
        new_keys, new_counts = np.unique(np.concatenate(chunk_keys), return_counts=True)
        if keys is not None:
            new_keys, key_indices = np.unique(
                np.r_[keys, new_keys], return_inverse=True
            )
            new_counts = np.bincount(key_indices, np.r_[counts, new_counts]).astype(
                np.int64
            )
        keys, counts = new_keys, new_counts
    offsets = np.searchsorted(
        keys >> hash_bits, np.arange(len(texts) + 1, dtype=np.uint32)
    )
    return offsets, keys & (2**hash_bits - 1), counts


def _ngram_hashes(
    texts: Texts, ngram_sizes: range, hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    code_points, row_indices = _folded(texts)
    for start in range(0, len(code_points), _CHUNK_CHARACTERS):
        chunk_slice = slice(start, start + _CHUNK_CHARACTERS + ngram_sizes[-1] - 1)
        chunk = code_points[chunk_slice]
        chunk_rows = row_indices[chunk_slice]
        rolling_hashes = np.ones(min(len(chunk), _CHUNK_CHARACTERS), np.uint32)
        for size in range(1, ngram_sizes[-1] + 1):
            last_chars = chunk[size - 1 : size - 1 + len(rolling_hashes)]
            rolling_hashes = rolling_hashes[: len(last_chars)] * _ROLL + last_chars
            if size in ngram_sizes:
                start_rows = chunk_rows[: len(last_chars)]
                in_same_row = (
                    start_rows == chunk_rows[size - 1 : size - 1 + len(last_chars)]
                )
                yield start_rows[in_same_row], (
                    rolling_hashes[in_same_row] * _SPREAD
                ) >> (32 - hash_bits)


def _folded(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    content = texts.data.tobytes()
    offsets = texts.offsets.tolist()
    padded = [
        f" {content[start:end].decode(errors='replace')} "
        for start, end in zip(offsets, offsets[1:])
    ]
    code_points = _build_char_fold_table()[
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    ]
    row_indices = parent_indices(np.fromiter(map(len, padded), np.int64)).astype(
        np.uint32
    )
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= keep_mask[:-1] | (row_indices[1:] != row_indices[:-1])
    keep_mask[0] = True
    return code_points[keep_mask], row_indices[keep_mask]


@cache
def _build_char_fold_table() -> np.ndarray:
    def fold_char(char: str) -> int:
        return ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else _SPACE

    return np.fromiter(
        (fold_char(chr(code_point)) for code_point in range(sys.maxunicode + 1)),
        np.uint32,
    )
