"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of (spark, docs, data_dir). All but the last return documents with the
input columns preserved. ``data_dir`` contains the ``documents`` and ``labels`` tables.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm import queries
from starcast.llm.common.rows import Passengers
from starcast.llm.common.runtime import materialize_result
from starcast.llm.mixing import BLOCK_SIZE, compute_capped_weights, select_mixture
from starcast.llm.near_duplicates import drop_near_duplicates
from starcast.llm.substrings import remove_repeated_passages
from starcast.llm.toxicity import drop_toxic
from starcast.session import build_session


def filter_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null text is scored as an empty string."""
    return drop_toxic(
        docs, queries.fit_toxicity_model(spark, data_dir), queries.TOXICITY_THRESHOLD
    )


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingles, Jaccard 0.8).

    Rows that share an id are deduplicated. Rows with no id or no words are always kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words seen in an earlier document, and update ``n_chars``.

    Documents that lose all their words are dropped. Those with nothing removed, including null
    ones, are unchanged.
    """
    rows, passthrough = Passengers.board(docs, "doc_id", "text", "n_chars")
    cleaned = remove_repeated_passages(rows).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn(
            "n_chars", F.expr("if(n_removed > 0, length(text), n_chars)")
        )
    return passthrough.alight(cleaned)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Interleave the sources, downsampling overrepresented ones to their target weights.

    Null is treated as its own source, and duplicate rows are counted separately.
    """
    return select_mixture(docs, compute_capped_weights(docs, block_size=BLOCK_SIZE))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences. Null or empty text yields only the EOS token."""
    return queries.pack_for_training(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, data_dir))
    return docs


def main() -> None:
    """Run the pipeline in its own Spark session and write the packed output to a new path."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="where the packed pieces go, as Parquet")
    args = parser.parse_args()
    with build_session("starcast-corpus") as spark:
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
