"""Toxicity scoring with naive Bayes-weighted character n-grams (Wang and Manning, 2012)."""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.common.arrays import lengths_to_offsets, parent_indices
from starcast.llm.common.logistic import fit_logistic, sigmoid
from starcast.llm.common.ngrams import ngram_counts
from starcast.llm.common.rows import sample_per_class
from starcast.llm.common.runtime import map_columns, map_groups, stored
from starcast.llm.common.texts import Texts
from starcast.operators.sizing import repartition_across_cores
from starcast.sources import filesystem
from starcast.workspace import scratch_scope

NGRAM_SIZES = range(4, 8)
HASH_BITS = 22
# Approximate number of texts per training shard. Each shard is counted and fitted by one task.
SHARD_ROWS = 4000

# An n-gram only contributes once its count exceeds this multiple of its expected clean-text count.
_ALLOWANCE = 3
# The hash space is bounded, so a fixed number of tasks each compute their local top-k n-grams.
_RANKING_TASKS = 6


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters for the toxicity classifier.

    ``rows_per_class`` caps the sample of labelled documents, whose ids are broadcast.
    ``max_features`` caps the number of n-grams; those most associated with toxic texts are kept.
    """

    rows_per_class: int = 20_000
    max_features: int = 4096
    smoothing: float = 1.0
    penalty: float = 1.0


@dataclass(frozen=True)
class NgramFeatures:
    """A model's hashed n-gram features, sorted by hash.

    ``ratios`` are their log-count ratios, comparing document frequency in toxic and clean texts.
    ``clean_rates`` are their occurrences per byte of clean text.
    """

    hashes: np.ndarray
    ratios: np.ndarray
    clean_rates: np.ndarray

    def vectors(self, column: pa.Array) -> Iterator[tuple]:
        """Yield each slice's rows and its CSR feature vectors as offsets, indices and values.

        Each value is the n-gram's log-count ratio times the log of its excess over the count
        allowed for a clean text of the same length. This keeps length alone from raising the
        score, while still detecting a toxic passage in a long document.
        """
        feature_mask = np.zeros(2**HASH_BITS, bool)
        feature_mask[self.hashes.astype(np.int64)] = True
        for rows, texts in Texts.slices(column):
            offsets, hashes, counts = ngram_counts(
                texts, NGRAM_SIZES, HASH_BITS, feature_mask
            )
            indices = np.searchsorted(self.hashes, hashes)
            expected = self.clean_rates[indices] * np.repeat(
                np.diff(texts.offsets), np.diff(offsets)
            )
            excess = np.log2((1 + counts) / (1 + _ALLOWANCE * expected))
            has_excess = excess > 0
            values = self.ratios[indices[has_excess]] * excess[has_excess]
            yield rows, lengths_to_offsets(has_excess)[offsets], indices[
                has_excess
            ], values


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with one weight for each of its ``ngrams``."""

    ngrams: NgramFeatures
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that ``text`` is toxic. Null or empty texts use only the bias."""
        return map_columns(self._scores, "double", text)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        filesystem.write_text(
            spark, path, json.dumps(asdict(self), default=np.ndarray.tolist)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by ``save``."""
        saved = json.loads(filesystem.read_text(spark, path))
        ngrams = NgramFeatures(
            **{name: np.array(values) for name, values in saved["ngrams"].items()}
        )
        return cls(ngrams, np.array(saved["weights"]), saved["bias"])

    def _scores(self, column: pa.Array) -> pa.Array:
        margins = np.full(len(column), self.bias)
        for rows, offsets, indices, values in self.ngrams.vectors(column):
            text_indices = parent_indices(np.diff(offsets))
            margins[rows] += np.bincount(
                text_indices, self.weights[indices] * values, len(offsets) - 1
            )
        return pa.array(sigmoid(margins))


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train a classifier on the ``docs`` whose ``toxic`` value in ``labels`` is 0 or 1.

    A logistic regression with balanced class weights is fitted to the scaled n-grams of each shard
    of the sample, and the coefficients are averaged.

    Other label values, and labels without a matching document, are ignored. An id or text with
    conflicting labels counts once, as toxic. If either class has no examples, every text gets the
    same score: the smoothed fraction of toxic examples, or 0.5 if there are no examples at all.
    """
    with scratch_scope(docs.sparkSession):
        return _fit(
            stored(_sample_labelled_docs(docs, labels, settings.rows_per_class)),
            settings,
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 for the ``text`` of every row, regardless of id."""
    return repartition_across_cores(docs).withColumn(
        "toxicity", model.score(F.col("text"))
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    return repartition_across_cores(docs).filter(model.score(F.col("text")) < threshold)


def _fit(sample: DataFrame, settings: ToxicitySettings) -> ToxicityModel:
    num_toxic, num_clean = sample.selectExpr(
        "count_if(toxic = 1)", "count_if(toxic = 0)"
    ).first()
    num_shards = (num_toxic + num_clean) // SHARD_ROWS + 1
    sample = sample.withColumn("shard", F.pmod(F.xxhash64("text"), F.lit(num_shards)))
    ngrams = NgramFeatures(*np.zeros((3, 0)))
    if num_toxic and num_clean:
        ngrams = select_ngram_features(sample, num_toxic, num_clean, settings)
    if not len(ngrams.hashes):
        return ToxicityModel(
            ngrams, np.zeros(0), float(np.log((num_toxic + 1) / (num_clean + 1)))
        )

    class_weights = (num_toxic + num_clean) / 2 / np.array([num_clean, num_toxic])
    if num_toxic <= SHARD_ROWS // 4:
        # Too few toxic examples to split across shards, so replicate them to every shard.
        shard_expr = (
            f"explode(if(toxic = 1, sequence(0L, {num_shards - 1}), array(shard)))"
        )
        sample = sample.withColumn("shard", F.expr(shard_expr))
        class_weights[1] /= num_shards
    fit_fn = partial(_fit_shard, ngrams, class_weights, settings.penalty)
    shard_models = map_groups(
        sample, "shard", fit_fn, "shard long, weights array<double>"
    ).toArrow()
    weights = np.mean(shard_models.sort_by("shard")["weights"].to_pylist(), axis=0)
    return ToxicityModel(ngrams, weights[:-1], float(weights[-1]))


def select_ngram_features(
    sample: DataFrame, num_toxic: int, num_clean: int, settings: ToxicitySettings
) -> NgramFeatures:
    """Select the n-grams most associated with the sample's toxic texts, ranked by chi-squared."""
    clean_bytes = (
        sample.filter("toxic = 0").agg(F.sum(F.octet_length("text"))).first()[0]
    )
    schema = "hash long, toxic int, clean int, clean_uses int"
    counts = map_groups(sample, "shard", _count_shard_ngrams, schema)
    totals = counts.groupBy("hash").sum(*counts.columns[1:]).toDF(*counts.columns)
    toxic_freq = F.col("toxic") / num_toxic
    clean_freq = F.col("clean") / num_clean
    overall_freq = (F.col("toxic") + F.col("clean")) / (num_toxic + num_clean)
    association = F.try_divide(
        (toxic_freq - clean_freq) ** 2, overall_freq * (1 - overall_freq)
    )
    prior = 2 * settings.smoothing / (num_toxic + num_clean)
    top_ngrams = (
        totals.filter(toxic_freq > clean_freq)
        .coalesce(_RANKING_TASKS)
        .orderBy(association.desc(), "hash")
        .limit(settings.max_features)
        .select(
            "hash",
            F.log((toxic_freq + prior) / (clean_freq + prior)),
            (F.col("clean_uses") + settings.smoothing) / (clean_bytes + 1),
        )
    )
    return NgramFeatures(
        *(column.to_numpy() for column in top_ngrams.toArrow().sort_by("hash").columns)
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, rows_per_class: int
) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("toxic").try_cast("int")).filter(
        "toxic IN (0, 1)"
    )
    matched_labels = stored(
        valid_labels.distinct().join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = sample_per_class(matched_labels, "toxic", "doc_id", rows_per_class)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"), F.max("toxic").alias("toxic"))
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )


def _count_shard_ngrams(shard: pa.Table) -> pa.Table:
    """Count each n-gram's toxic and clean documents, and its total occurrences in clean ones."""
    totals = np.zeros((3, 2**HASH_BITS), np.int32)
    labels = shard["toxic"].to_numpy()
    for rows, texts in Texts.slices(shard["text"]):
        offsets, hashes, counts = ngram_counts(texts, NGRAM_SIZES, HASH_BITS)
        is_toxic = np.repeat(labels[rows] == 1, np.diff(offsets))
        for total, increments in zip(totals, (is_toxic, ~is_toxic, counts * ~is_toxic)):
            np.add.at(total, hashes, increments.astype(np.int32))
    seen_hashes = np.flatnonzero(totals.any(axis=0))
    return pa.table(
        [seen_hashes, *totals[:, seen_hashes]], ["hash", "toxic", "clean", "clean_uses"]
    )


def _fit_shard(
    ngrams: NgramFeatures, class_weights: np.ndarray, penalty: float, shard: pa.Table
) -> pa.Table:
    shard = shard.sort_by("text")
    parts = [
        (np.diff(offsets), *rest) for _, offsets, *rest in ngrams.vectors(shard["text"])
    ]
    labels = shard["toxic"].to_numpy()
    weights = fit_logistic(
        *map(np.concatenate, zip(*parts)),
        labels,
        class_weights[labels],
        len(ngrams.hashes),
        penalty,
    )
    return pa.table({"shard": shard["shard"][:1], "weights": [weights]})
