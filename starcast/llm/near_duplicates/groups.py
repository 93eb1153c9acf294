"""Group near-duplicates via posting lists, sketch filtering, exact verification and components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.common.components import connected_components
from starcast.llm.common.rows import Passengers, deduplicate_by_key
from starcast.llm.common.runtime import stored, materialize_result
from starcast.llm.near_duplicates.crowds import Crowd
from starcast.llm.near_duplicates.similarity import Similarity
from starcast.operators.joins import join_lookup_tables
from starcast.operators.sizing import repartition_across_cores

# Posting lists up to this length are expanded directly into pairs. Documents that could match
# through longer lists alone go to `Crowd`, which searches them exactly without enumerating pairs.
MAX_SHORT_POSTING_LIST = 16


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the document's connected component of matches, and
    ``kept`` is true for the document with that id. Every match is verified on the full shingle sets.

    A text that is null or has no words has no shingles and never matches. Rows with the same id are
    deduplicated, keeping the text that sorts last. A row with a null id never matches and is kept.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    texts = deduplicate_by_key(texts, "doc_id", "text")
    return materialize_result(
        docs.sparkSession, lambda: _assign_duplicate_groups(texts, similarity)
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return one unmodified row for each document that ``near_duplicate_groups`` keeps."""
    rows, passthrough = Passengers.board(
        deduplicate_by_key(docs, "doc_id", "text"), "doc_id", "text"
    )
    texts = rows.select(F.col("doc_id").cast("long"), "text")
    duplicates = materialize_result(
        docs.sparkSession,
        lambda: _assign_duplicate_groups(texts, similarity)
        .filter("NOT kept")
        .select("doc_id", "kept"),
    )
    flagged = join_lookup_tables(rows, {"doc_id": duplicates}, spread_by=["text"])
    return passthrough.alight(flagged.filter("kept IS NULL"))


def _assign_duplicate_groups(texts: DataFrame, similarity: Similarity) -> DataFrame:
    sketched = repartition_across_cores(texts).select(
        "doc_id", similarity.sketch(F.col("text")).alias("set")
    )
    sketches = stored(sketched.select("doc_id", "set.*"))
    # Deduplicate identical shingle sets, keeping the smallest id. Partial aggregation does most of
    # this before the shuffle.
    unique_sketches = stored(
        sketches.filter("size > 0 AND doc_id IS NOT NULL")
        .groupBy("digest", "size")
        .agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"))
    )
    components = _find_components(texts, unique_sketches, similarity).toDF(
        "doc_id", "component"
    )
    component_by_digest = stored(
        unique_sketches.join(components, "doc_id", "left").select(
            "digest", F.coalesce("component", "doc_id").alias("component")
        )
    )
    members = join_lookup_tables(
        sketches.drop("sketch"), {"digest": component_by_digest}, spread_by=["doc_id"]
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return members.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _find_components(
    texts: DataFrame, unique_sketches: DataFrame, similarity: Similarity
) -> DataFrame:
    """Find connected components: verify the likeliest pairs, then only those still unconnected."""
    candidate_sketches = stored(_find_candidate_sketches(unique_sketches, similarity))
    candidate_pairs = stored(find_candidate_pairs(candidate_sketches, similarity))
    high_frequency_docs = candidate_sketches.filter("size(common) >= needed")
    candidate_ids = high_frequency_docs.select("doc_id").union(
        candidate_pairs.selectExpr("explode(array(left, right))")
    )
    shingle_sets = stored(
        texts.join(stored(candidate_ids.distinct()), "doc_id", "left_semi").select(
            "doc_id", similarity.shingles(F.col("text")).alias("shingles")
        )
    )
    block_matcher = Crowd.gather(high_frequency_docs, shingle_sets, similarity)

    initial_pairs = candidate_pairs.groupBy("right").agg(F.min("left").alias("left"))
    components = connected_components(
        _verify_pairs(initial_pairs, shingle_sets, similarity).union(
            block_matcher.links_within_blocks()
        )
    )
    remaining_pairs = candidate_pairs.join(
        initial_pairs, ["left", "right"], "left_anti"
    )
    unconnected_pairs = _join_pair_values(remaining_pairs, components).filter(
        F.coalesce("left_value", "left") != F.coalesce("right_value", "right")
    )
    new_edges = _verify_pairs(unconnected_pairs, shingle_sets, similarity).union(
        block_matcher.links_between_blocks(components)
    )
    return connected_components(new_edges.union(components))


def _find_candidate_sketches(
    unique_sketches: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the sketches that share enough values with other sketches to possibly match.

    ``rare`` and ``common`` hold a sketch's values with short and long posting lists respectively.
    ``centrality`` increases with the length of those lists.
    """
    postings = unique_sketches.select("doc_id", F.explode("sketch").alias("value"))
    posting_counts = stored(postings.groupBy("value").count().filter("count > 1"))
    is_rare = F.col("count") <= MAX_SHORT_POSTING_LIST
    shared_values = (
        join_lookup_tables(postings, {"value": posting_counts}, "inner", ["doc_id"])
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.when(is_rare, F.col("value"))).alias("rare"),
            F.collect_list(F.when(~is_rare, F.col("value"))).alias("common"),
            F.sum(F.floor(F.log2("count"))).alias("centrality"),
        )
    )
    return (
        shared_values.join(unique_sketches.drop("digest"), "doc_id")
        .withColumn("needed", similarity.needed(F.size("sketch")))
        .filter("size(rare) + size(common) >= needed")
    )


def find_candidate_pairs(
    candidate_sketches: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return pairs ``left < right`` that share a short posting list and pass the union-sketch test."""
    member = F.struct("doc_id", F.size("common").alias("common"), "needed").alias(
        "member"
    )
    posting_lists = (
        candidate_sketches.select(F.explode("rare").alias("value"), member)
        .groupBy("value")
        .agg(F.sort_array(F.collect_list("member")).alias("members"))
        .groupBy("members")
        .count()
    )
    overlapping_pairs = (
        posting_lists.select(
            "members", "count", F.posexplode("members").alias("place", "b")
        )
        .select(
            F.explode(F.slice("members", 1, F.col("place"))).alias("a"), "b", "count"
        )
        .filter("a.common < a.needed OR b.common < b.needed")
        .groupBy("a", "b")
        .agg(F.sum("count").alias("overlap"))
        .filter("overlap + least(a.common, b.common) >= greatest(a.needed, b.needed)")
        .selectExpr("a.doc_id AS left", "b.doc_id AS right")
    )
    with_sketches = _join_pair_values(
        overlapping_pairs, candidate_sketches.select("doc_id", "sketch")
    )
    passes_sketch_test = similarity.may_link(F.col("left_value"), F.col("right_value"))
    return with_sketches.filter(passes_sketch_test).select("left", "right")


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    set_columns = "left_value", "right_value"
    sizes = (
        F.size(column).cast("long")
        for column in (F.array_intersect(*set_columns), *set_columns)
    )
    return (
        _join_pair_values(pairs, shingle_sets)
        .filter(similarity.links(*sizes))
        .select("left", "right")
    )


def _join_pair_values(pairs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left-join an (id, value) lookup table to both sides of each pair.

    Pairs come from short posting lists, which bounds the number of pairs per join key.
    """
    joined = pairs.select("left", "right")
    for side in ("left", "right"):
        joined = joined.join(lookup.toDF(side, f"{side}_value"), on=side, how="left")
    return joined
