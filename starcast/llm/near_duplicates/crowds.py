"""Exact similarity join for documents that consist largely of high-frequency shingles.

These documents are either near-duplicates in a large group or mostly boilerplate. Generating all
pairs from their posting lists would be quadratic. Instead, they are partitioned into blocks of
bounded size, and a task reduces each block to a spanning forest. A document then probes another
block only if exact bounds allow a match there with a document it is not already connected to.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.common import arrays
from starcast.llm.common.components import local_components
from starcast.llm.common.runtime import map_groups, stored
from starcast.llm.near_duplicates.similarity import Similarity
from starcast.operators.joins import join_lookup_tables, tiled_join
from starcast.operators.records import union_by_name

# Approximate shingle and document limits for a block, and for each batch of documents probing it.
BLOCK_SHINGLES = 2**19
BLOCK_DOCUMENTS = 2**10

_SHINGLES_PER_PRODUCT = 2**11


@dataclass(frozen=True)
class Crowd:
    """Documents dominated by high-frequency shingles, partitioned into blocks for comparison.

    ``members`` has the columns ``doc_id``, ``size``, ``shingles``, ``leader`` and ``block``.
    """

    members: DataFrame
    similarity: Similarity

    @classmethod
    def gather(
        cls, docs: DataFrame, shingle_sets: DataFrame, similarity: Similarity
    ) -> "Crowd":
        """Partition documents into blocks by leader.

        The leader of a posting list is its document with the highest centrality. Each document is
        assigned the most frequent leader among its posting lists. In a group of near-duplicates,
        that is the document closest to the original.
        """
        postings = docs.selectExpr(
            "doc_id", "size", "centrality", "explode(common) AS value"
        )
        most_central = F.max_by("doc_id", F.struct("centrality", "doc_id")).alias(
            "leader"
        )
        leaders = stored(postings.groupBy("value").agg(most_central))
        doc_leaders = stored(
            join_lookup_tables(postings, {"value": leaders}, "inner", ["doc_id"])
            .groupBy("doc_id", "size")
            .agg(F.mode("leader", deterministic=True).alias("leader"))
        )
        return cls(
            stored(
                _split_into_blocks(doc_leaders, "leader", "block").join(
                    shingle_sets, "doc_id"
                )
            ),
            similarity,
        )

    def links_within_blocks(self) -> DataFrame:
        """Return the spanning forest edges of each block.

        Each block's leader is included in the comparison, to connect blocks that share a leader.
        """
        leader_tiles = self.members.selectExpr(
            "leader AS doc_id", "block AS tile"
        ).distinct()
        leaders = leader_tiles.join(self.members.select("doc_id", "shingles"), "doc_id")
        return self._links(
            self.members.selectExpr("doc_id", "block AS tile", "shingles"), leaders
        )

    def links_between_blocks(self, components: DataFrame) -> DataFrame:
        """Return cross-block edges that, together with ``components``, connect all matching pairs."""
        probes = stored(
            _split_into_blocks(stored(self.visits(components)), "block", "tile")
        )
        shingle_sets = self.members.select("doc_id", "shingles")
        probe_docs = join_lookup_tables(
            probes.select("doc_id", "tile"), {"doc_id": shingle_sets}, "inner", ["tile"]
        )
        block_docs = self.members.join(
            probes.select("block", "tile").distinct(), "block"
        )
        return self._links(block_docs.select("doc_id", "tile", "shingles"), probe_docs)

    def visits(self, components: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``size`` and each other ``block`` where it may have a new match.

        A matching pair shares a shingle that is in both prefixes. If the pair spans two components,
        at least one of its documents is outside the largest component for that shingle, so only
        those documents need to probe other blocks.
        """
        prefixes = stored(self._prefixes(components))
        size_bounds = F.min("size").alias("size"), F.max("reach").alias("reach")
        shingle_stats = stored(
            prefixes.groupBy("shingle", "component")
            .agg(F.count("*").alias("count"), *size_bounds)
            .groupBy("shingle")
            .agg(F.max_by("component", F.struct("count", "component")), *size_bounds)
            .toDF("shingle", "largest", "host_size", "host_reach")
        )
        size_filter = "host_size <= reach AND size <= host_reach"
        probe_prefixes = stored(
            join_lookup_tables(
                prefixes, {"shingle": shingle_stats}, "inner", ["doc_id"]
            )
            .filter(f"component != largest AND {size_filter}")
            .select(prefixes.columns)
        )
        only_component = F.when(
            F.min("component") == F.max("component"), F.min("component")
        )
        block_stats = stored(
            prefixes.groupBy("shingle", "block")
            .agg(only_component, *size_bounds)
            .toDF("shingle", "host", "host_component", "host_size", "host_reach")
        )
        return (
            tiled_join(probe_prefixes, block_stats, "shingle", "doc_id", "host")
            .filter(
                f"host != block AND NOT host_component <=> component AND {size_filter}"
            )
            .selectExpr("doc_id", "size", "host AS block")
            .distinct()
        )

    def _prefixes(self, components: DataFrame) -> DataFrame:
        """Return each document's prefix shingles, for prefix filtering across blocks.

        A prefix shingle could be the rarest one shared with a match in another block. The number of
        shingles remaining from that position bounds the overlap, so ``reach`` is the maximum size
        of such a match. A document with too many shingles absent from other blocks has no prefix.
        Counts are pre-aggregated per block, so a shingle common to all duplicates is shuffled only
        once per block.
        """
        shingle_sets = self.members.select("block", "doc_id", "shingles")
        counts = stored(
            map_groups(
                shingle_sets,
                "block",
                _count_shingles,
                "block long, shingle long, count long",
            )
        )
        cross_block_counts = stored(
            counts.groupBy("shingle")
            .agg(F.sum("count").alias("count"), F.count("*").alias("blocks"))
            .filter("blocks > 1")
            .drop("blocks")
        )
        shared = join_lookup_tables(
            counts.drop("count"), {"shingle": cross_block_counts}, "inner", ["block"]
        )
        labelled = shingle_sets.join(
            components.toDF("doc_id", "component"), "doc_id", "left"
        ).withColumn("component", F.coalesce("component", "doc_id"))
        schema = "shingle long, doc_id long, size long, block long, component long, reach long"
        compute_prefixes = partial(_compute_block_prefixes, self.similarity)
        return map_groups(
            union_by_name(labelled, shared), "block", compute_prefixes, schema
        )

    def _links(self, block_docs: DataFrame, probe_docs: DataFrame) -> DataFrame:
        build_forest = partial(_build_spanning_forest, self.similarity)
        return map_groups(
            block_docs.unionByName(probe_docs),
            "tile",
            build_forest,
            "left long, right long",
        )


def _split_into_blocks(docs: DataFrame, key: str, name: str) -> DataFrame:
    """Hash each ``key``'s documents into block-sized buckets, with the bucket id in ``name``."""
    total_size = F.sum(F.greatest("size", F.lit(BLOCK_SHINGLES // BLOCK_DOCUMENTS)))
    bucket_counts = docs.groupBy(key).agg(
        F.ceil(total_size / BLOCK_SHINGLES).alias("parts")
    )
    bucket_id = F.xxhash64(key, F.pmod(F.xxhash64("doc_id", key), F.col("parts")))
    return (
        join_lookup_tables(docs, {key: bucket_counts}, "inner", ["doc_id"])
        .withColumn(name, bucket_id)
        .drop("parts")
    )


def _count_shingles(block: pa.Table) -> pa.Table:
    shingles, counts = np.unique(
        arrays.from_list_array(block["shingles"])[1], return_counts=True
    )
    block_ids = pa.repeat(block["block"][0], len(shingles))
    return pa.table({"block": block_ids, "shingle": shingles, "count": counts})


def _compute_block_prefixes(similarity: Similarity, block: pa.Table) -> pa.Table:
    """Compute the prefix shingles of each document in a block.

    ``block`` has one row per document, plus one row per shingle that also occurs in other blocks.
    """
    docs = block.filter(block["doc_id"].is_valid())
    shared = block.filter(block["shingle"].is_valid()).select(["shingle", "count"])
    shared_shingles, counts = (
        column.to_numpy() for column in shared.sort_by("shingle").columns
    )
    sizes, shingles = arrays.from_list_array(docs["shingles"])
    is_shared = arrays.contains(shared_shingles, shingles)
    doc_indices, shingles = arrays.parent_indices(sizes)[is_shared], shingles[is_shared]
    frequencies = counts[np.searchsorted(shared_shingles, shingles)]
    rarest_first = shingles[np.lexsort([shingles, frequencies, doc_indices])]

    numerator, denominator = similarity.ratio
    remaining = np.searchsorted(doc_indices, doc_indices, "right") - np.arange(
        len(doc_indices)
    )
    in_prefix = remaining * denominator >= sizes[doc_indices] * numerator
    doc_indices = doc_indices[in_prefix]
    columns = {
        "shingle": rarest_first[in_prefix],
        "size": sizes[doc_indices],
        "reach": remaining[in_prefix] * (numerator + denominator) // numerator
        - sizes[doc_indices],
        **{
            name: docs[name].take(doc_indices)
            for name in ("doc_id", "block", "component")
        },
    }
    return pa.table(columns)


def _build_spanning_forest(similarity: Similarity, tile: pa.Table) -> pa.Table:
    """Compare a tile's full shingle sets exactly and return at most one edge per document."""
    ids = tile["doc_id"].to_numpy()
    sizes, shingles = arrays.from_list_array(tile["shingles"])
    order = np.argsort(shingles)
    is_first = arrays.run_start_mask(shingles[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    rows = arrays.parent_indices(sizes)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1

    overlaps = np.zeros((len(ids), len(ids)))
    splits = np.flatnonzero(arrays.run_start_mask(columns // _SHINGLES_PER_PRODUCT))[1:]
    for chunk_rows, chunk_columns in zip(
        np.split(rows, splits), np.split(columns % _SHINGLES_PER_PRODUCT, splits)
    ):
        membership = np.zeros((len(ids), chunk_columns.max(initial=0) + 1), np.float32)
        membership[chunk_rows, chunk_columns] = 1
        overlaps += membership @ membership.T
    adjacency = np.triu(similarity.links(overlaps, sizes[:, None], sizes), 1)
    roots = ids[local_components(len(ids), *np.nonzero(adjacency))]
    return pa.table({"left": roots[roots != ids], "right": ids[roots != ids]})
