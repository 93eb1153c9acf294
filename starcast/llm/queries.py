"""Corpus operators with their production settings, exposed as functions of (spark, data_dir).

``data_dir`` contains the Parquet tables ``documents``, ``embeddings`` and ``labels``. Each query
covers every row of its input table and replaces large outputs with digests.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.common.pretokens import tokenizer_path
from starcast.llm.exact_search import exact_top_k
from starcast.llm.graph_search import build_index, search_index
from starcast.llm.language import identify_languages, train_language_model
from starcast.llm.licences import scan_licences
from starcast.llm.mixing import BLOCK_SIZE, compute_capped_weights, mix_sources
from starcast.llm.near_duplicates import Similarity, near_duplicate_groups
from starcast.llm.packing import pack_documents
from starcast.llm.substrings import remove_repeated_passages
from starcast.llm.token_counts import count_tokens
from starcast.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model

COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_LENGTH = 2048
TOXICITY_THRESHOLD = 0.7
NUM_NEIGHBOURS = 5
# Both searches use the vectors whose id is a multiple of this value as queries.
QUERY_ID_STEP = 50


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence, if any, and all licences detected in it."""
    scanned = scan_licences(read_table(spark, data_dir, "documents"))
    best_match = F.get("licences", 0)
    return scanned.select(
        "doc_id",
        *(best_match[field].alias(field) for field in ("licence", "terms", "dice")),
        F.size("licences").alias("n_licences"),
        F.array_join("licences.licence", ",").alias("all_licences"),
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's top five inner products, flooring components to multiples of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings")
    return exact_top_k(
        vectors, _select_query_vectors(vectors), NUM_NEIGHBOURS, scale=256
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, tokenizer_path(COUNTING_TOKENIZER)).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > SEQUENCE_LENGTH).alias("over_limit"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify each document's toxicity. ``held_out`` rows are not used in training."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, fit_toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in a training sequence and a checksum of its ids."""
    return pack_for_training(read_table(spark, data_dir, "documents")).drop("ids")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. ``held_out`` rows are not used in training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, folds=5)
    model = train_language_model(docs.filter(~held_out))
    return identify_languages(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's five approximate nearest neighbours by cosine, using a graph index."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(vectors), _select_query_vectors(vectors), NUM_NEIGHBOURS
    )


def mixing_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mixed stream with capped source weights."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, compute_capped_weights(docs, block_size=BLOCK_SIZE))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate 50-word windows, and hash the remaining text."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    single_spaced = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[\t-\r ]{2,}|[\t-\r]", " "
    )
    digest = F.sha2(F.trim(single_spaced), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (Jaccard 0.85) and whether to keep it."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), Similarity(0.85)
    )


def get_reference_sql(name: str) -> str:
    """Return the brute-force DuckDB reference SQL for the query ``name``."""
    return (
        resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier, holding out a third of the labels for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_toxicity_holdout())
    return train_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` with the production settings and add the CRC-32 of each piece's ids."""
    tokenizer_file = tokenizer_path(PACKING_TOKENIZER)
    pieces = pack_documents(docs, tokenizer_file, END_OF_DOCUMENT_ID, SEQUENCE_LENGTH)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(*pieces.columns[:3], checksum, *pieces.columns[3:])


def _select_query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0)


def _is_toxicity_holdout() -> Column:
    return _in_fold(1, folds=3)


def _in_fold(fold: int, folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold
