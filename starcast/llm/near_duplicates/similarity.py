"""Shingle sets, bottom-k sketches and the Jaccard similarity test for near-duplicates."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from starcast.llm.common import arrays
from starcast.llm.common.runtime import map_columns
from starcast.llm.common.texts import Texts, Words

_SKETCH_TYPE = pa.struct(
    {"size": pa.int64(), "digest": pa.binary(), "sketch": pa.list_(pa.int64())}
)


@dataclass(frozen=True)
class Similarity:
    """Two texts match if their shingle sets have a Jaccard index of at least ``threshold``.

    Text is split into words on ASCII whitespace, and A to Z are lowercased. A shingle is the 64-bit
    hash of ``shingle_words`` consecutive words, or of all the words in a shorter text. A sketch is
    a set's ``sketch_size`` smallest hashes. Sketch filtering misses a pair exactly at the threshold
    with probability at most ``miss_chance``, and never adds false positives to the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketch_size: int = 64
    miss_chance: float = 1e-9

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and self.shingle_words > 0 and self.min_shared > 0
        ):
            raise ValueError(
                "The threshold must be in (0, 1], with a sketch large enough for it."
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), for exact integer comparisons."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    @property
    def min_shared(self) -> int:
        """The minimum number of values that a matching pair shares in a full union sketch.

        A matching pair falls below this bound with probability at most ``miss_chance``.
        """
        size, p = self.sketch_size, self.threshold
        binomial_pmf = (
            math.comb(size, n) * p**n * (1 - p) ** (size - n) for n in range(size + 1)
        )
        return sum(cdf <= self.miss_chance for cdf in accumulate(binomial_pmf))

    def links(self, intersection_size, left_size, right_size):
        """Return whether the set sizes meet the Jaccard threshold. Accepts columns or arrays."""
        numerator, denominator = self.ratio
        return (
            intersection_size * (numerator + denominator)
            >= (left_size + right_size) * numerator
        )

    def needed(self, sketch_length: Column) -> Column:
        """Return the minimum overlap that a sketch of ``sketch_length`` values needs to match."""
        return F.ceil(sketch_length * self.min_shared / self.sketch_size)

    def may_link(self, left: Column, right: Column) -> Column:
        """Return whether enough of the smallest values in two sketches' union occur in both."""
        union = F.slice(F.sort_array(F.array_union(left, right)), 1, self.sketch_size)
        intersection = F.array_intersect(union, F.array_intersect(left, right))
        return F.size(intersection) >= self.needed(F.size(union))

    def sketch(self, text: Column) -> Column:
        """Return a struct of the shingle set's ``size``, full-set ``digest`` and ``sketch``."""
        return map_columns(
            self._sketches, "size long, digest binary, sketch array<long>", text
        )

    def shingles(self, text: Column) -> Column:
        """Return the full shingle set as a sorted array."""
        return map_columns(self._whole_sets, "array<long>", text)

    def _sets(self, column: pa.Array) -> Iterator[np.ndarray]:
        for _, texts in Texts.slices(column):
            words = Words.of(texts.ascii_lower())
            widths = np.clip(words.counts, 1, self.shingle_words)
            counts = words.counts - widths + 1
            starts = arrays.concat_ranges(words.offsets[:-1], counts)
            hashes = words.window_hashes(
                starts, np.repeat(widths, counts), seed=0
            ).view(np.int64)
            yield from map(
                arrays.distinct,
                np.split(hashes, arrays.lengths_to_offsets(counts)[1:-1]),
            )

    def _sketches(self, column: pa.Array) -> pa.Array:
        rows = [
            (
                len(hashes),
                xxhash.xxh3_128_digest(hashes),
                hashes[: self.sketch_size].copy(),
            )
            for hashes in self._sets(column)
        ]
        return pa.array(rows, _SKETCH_TYPE)

    def _whole_sets(self, column: pa.Array) -> pa.Array:
        return pa.array(list(self._sets(column)), pa.list_(pa.int64()))
