"""Sentiment and topic features learned from the full text of reviews and tips."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import HashingTF, NGram, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.arithmetic import is_finite
from starcast.functions.ratings import FALLBACK_MEAN_RATING, clip_rating
from starcast.models.themes import Themes
from starcast.operators.activity import deduplicate_reviews
from starcast.operators.records import filter_complete_rows, union_by_name
from starcast.operators.sizing import repartition_across_cores
from starcast.sources.schemas import TIPS
from starcast.workspace import materialize

# A run of letters, marks and digits in any script, or a single symbol such as an emoji.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+|\p{So}"
HASH_BUCKETS = 2**17


@dataclass(frozen=True)
class SentimentSettings:
    """Hyperparameters for the ridge regression of stars on hashed unigrams and bigrams."""

    penalty: float = 1.0
    iterations: int = 20


@dataclass(frozen=True)
class TopicSettings:
    """Hyperparameters for full-batch latent Dirichlet allocation over hashed words.

    Words found in more than ``max_text_share`` of the documents are dropped as uninformative. This
    needs no stop-word list, so it works in any language. Training uses one partition per
    ``texts_per_partition`` documents, up to one per core; this does not affect the fitted topics.
    """

    topics: int = 8
    min_texts: int = 2
    max_text_share: float = 0.2
    iterations: int = 30
    texts_per_partition: int = 10_000
    listed_words: int = 8
    seed: int = 42


def tip_sentiment(
    reviews: DataFrame,
    tips: DataFrame,
    settings: SentimentSettings = SentimentSettings(),
) -> DataFrame:
    """Regress stars on review text, then average the predicted stars of each business's tips.

    ``review_stars``, the mean stars of the business's own reviews, is included for comparison.
    """
    valid_reviews = reviews.filter(F.isnotnull("text") & is_finite(F.col("stars")))
    unique_reviews = deduplicate_reviews(valid_reviews, "business_id", "stars", "text")
    train_df = materialize(
        _with_ngram_vectors(unique_reviews).select("business_id", "stars", "phrases")
    )
    scored = _with_ngram_vectors(
        filter_complete_rows(repartition_across_cores(tips), TIPS)
    )
    if train_df.isEmpty():
        scored = scored.withColumn("prediction", F.lit(FALLBACK_MEAN_RATING))
    else:
        regression = LinearRegression(
            featuresCol="phrases",
            labelCol="stars",
            solver="l-bfgs",
            regParam=settings.penalty,
            maxIter=settings.iterations,
        )
        scored = regression.fit(train_df).transform(scored)
    scores = scored.select(
        "business_id", clip_rating(F.col("prediction")).alias("score")
    )
    return (
        union_by_name(scores, train_df.select("business_id", "stars"))
        .groupBy("business_id")
        .agg(
            F.count("score").alias("tip_count"),
            F.avg("stars").alias("review_stars"),
            F.avg("score").alias("tip_sentiment"),
        )
        .filter(F.col("tip_count") > 0)
    )


def compute_topic_mixtures(
    reviews: DataFrame, tips: DataFrame, settings: TopicSettings = TopicSettings()
) -> DataFrame:
    """Fit topics on all reviews and tips, and return the mean mixture per user and per business.

    Each mixture sums to 1. Documents with no in-vocabulary words don't affect it; an entity with
    only such documents gets a uniform mixture and a null ``main_topic``. Identical texts from the
    same user and business are deduplicated for training, but each one counts in the mixtures.
    """
    columns = ("user_id", "business_id", "text")
    texts = union_by_name(
        deduplicate_reviews(reviews.filter(F.isnotnull("text")), *columns).select(
            *columns
        ),
        filter_complete_rows(tips, TIPS).select(*columns),
    )
    unique_texts = materialize(
        texts.groupBy(*columns).agg(F.count("*").alias("repeats"))
    )
    doc_topics, topic_words = _fit_topics(
        repartition_across_cores(unique_texts).withColumn("words", _tokenize()),
        settings,
    )
    entity_expr = (
        "explode(map('user', user_id, 'business', business_id)) AS (kind, entity_id)"
    )
    entity_weights = doc_topics.selectExpr(entity_expr, "repeats", "weights").filter(
        F.isnotnull("entity_id")
    )
    words = F.lit(topic_words).cast("array<array<string>>")
    mixtures = _average_mixtures(entity_weights, settings.topics)
    return mixtures.withColumn("main_topic_words", F.get(words, "main_topic"))


def _fit_topics(
    documents: DataFrame, settings: TopicSettings
) -> tuple[DataFrame, list[list[str]]]:
    """Fit LDA and return the documents with their topic ``weights``, and each topic's top words."""
    counts = F.unwrap_udt("counts")
    bow_columns = counts["indices"].alias("buckets"), counts["values"].cast(
        "array<int>"
    ).alias("uses")
    hashed = _hash_terms(documents, "words").select(
        "user_id", "business_id", "repeats", *bow_columns
    )
    corpus = materialize(hashed)
    doc_count = corpus.count()
    doc_buckets = corpus.select(F.explode("buckets").alias("bucket"))
    bucket_counts = doc_buckets.groupBy("bucket").count().toArrow()
    doc_freq = np.bincount(
        bucket_counts["bucket"], bucket_counts["count"], HASH_BUCKETS
    )
    max_doc_freq = max(settings.max_text_share * doc_count, settings.min_texts)
    vocab_mask = (settings.min_texts <= doc_freq) & (doc_freq <= max_doc_freq)
    if not vocab_mask.any():
        return corpus.withColumn("weights", F.lit([0.0] * settings.topics)), []
    # Each task emits a partial sum per word, so more tasks than cores only add to the shuffle.
    cores = corpus.sparkSession.sparkContext.defaultParallelism
    coalesced = corpus.coalesce(
        min(doc_count // settings.texts_per_partition + 1, cores)
    )
    model = Themes.fit(
        coalesced, vocab_mask, settings.topics, settings.iterations, settings.seed
    )
    doc_topics = model.weigh(corpus)
    top_buckets = model.leading_buckets(settings.listed_words)
    bucket_to_word = _most_frequent_words(documents, sum(top_buckets, []))
    return doc_topics, [
        [bucket_to_word[bucket] for bucket in topic] for topic in top_buckets
    ]


def _most_frequent_words(documents: DataFrame, buckets: list[int]) -> dict[int, str]:
    """Map each of a small list of hash ``buckets`` to the most frequent word that hashes to it."""
    word_counts = (
        documents.select(F.explode("words").alias("word")).groupBy("word").count()
    )
    hashed = _hash_terms(word_counts.withColumn("words", F.array("word")), "words")
    word_buckets = hashed.withColumn("bucket", F.unwrap_udt("counts").indices[0])
    grouped = word_buckets.filter(F.col("bucket").isin(buckets)).groupBy("bucket")
    return dict(grouped.agg(F.expr("min_by(word, struct(-count, word))")).collect())


def _hash_terms(df: DataFrame, input_col: str) -> DataFrame:
    return HashingTF(
        inputCol=input_col, outputCol="counts", numFeatures=HASH_BUCKETS
    ).transform(df)


def _average_mixtures(entity_weights: DataFrame, num_topics: int) -> DataFrame:
    sums = [f"sum(repeats * weights[{topic}])" for topic in range(num_topics)]
    totals = entity_weights.groupBy("kind", "entity_id").agg(
        F.sum("repeats").alias("text_count"),
        F.expr(f"array({', '.join(sums)}) AS sums"),
        F.expr(f"{' + '.join(sums)} AS total"),
    )
    return totals.selectExpr(
        "kind",
        "entity_id",
        "text_count",
        f"transform(sums, sum -> coalesce(try_divide(sum, total), 1 / {num_topics})) AS topic_mixture",
        "if(total > 0, int(array_position(sums, array_max(sums))) - 1, NULL) AS main_topic",
    )


def _tokenize() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)


def _with_ngram_vectors(df: DataFrame) -> DataFrame:
    """Add ``phrases``: unigram and bigram counts, L1-normalised so that length doesn't matter.

    Bigrams distinguish "not good" from "good". Hashing keeps every word without a vocabulary.
    """
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(
        df.withColumn("words", _tokenize())
    )
    term_counts = _hash_terms(
        with_bigrams.withColumn("terms", F.concat("words", "pairs")), "terms"
    )
    return Normalizer(p=1.0, inputCol="counts", outputCol="phrases").transform(
        term_counts
    )
