"""Latent Dirichlet allocation by expectation maximisation (Asuncion et al., 2009).

Spark ML's EM optimiser keeps documents and words in a graph, and shuffles every document's topic
mixture in every iteration. Here documents are never shuffled. Each iteration broadcasts the topics
and aggregates the expected word counts, whose size is bounded by the number of hash buckets.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Just above 1, the lower bound for EM, so that even a short document can have one dominant topic.
CONCENTRATION = 1.1

# Updates to each document's topic mixture: per training iteration, and for final inference.
_FIT_STEPS = 5
_FINAL_STEPS = 30


@dataclass(frozen=True)
class Themes:
    """LDA model. ``counts`` is the topic-word matrix over the hash buckets set in ``is_telling``.

    Documents are bags of words: distinct hash ``buckets``, with their term counts in ``uses``.
    """

    is_telling: np.ndarray
    counts: np.ndarray

    @classmethod
    def fit(
        cls,
        corpus: DataFrame,
        vocab_mask: np.ndarray,
        num_topics: int,
        iterations: int,
        seed: int,
    ) -> "Themes":
        """Fit by batch EM, scanning the whole materialized ``corpus`` in every iteration."""
        rng = np.random.default_rng(seed)
        model = cls(vocab_mask, rng.exponential(size=(num_topics, vocab_mask.sum())))
        for _ in range(iterations):
            model = cls(vocab_mask, model._expected_counts(corpus))
        return model

    def weigh(self, corpus: DataFrame) -> DataFrame:
        """Add topic ``weights`` that sum to 1, or zeros for documents with no vocabulary words."""
        e_step = _make_e_step(self._broadcast(corpus), _FINAL_STEPS)
        num_topics = len(self.counts)
        prior = CONCENTRATION

        @F.arrow_udf("array<double>")
        def infer_weights(buckets: pa.Array, term_counts: pa.Array) -> pa.Array:
            mixtures = np.zeros((len(buckets), num_topics))
            for doc_indices, _, expected_counts in e_step(buckets, term_counts):
                totals = expected_counts.sum(axis=1) + prior
                mixtures[doc_indices] = (totals / totals.sum(axis=0)).T
            offsets = np.arange(0, mixtures.size + 1, num_topics, dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, mixtures.ravel())

        return corpus.withColumn("weights", infer_weights("buckets", "uses"))

    def leading_buckets(self, count: int) -> list[list[int]]:
        """Return the hash buckets of each topic's ``count`` most probable words."""
        order = np.argsort(-self.counts, axis=1, kind="stable")[:, :count]
        return np.flatnonzero(self.is_telling)[order].tolist()

    def _broadcast(self, corpus: DataFrame) -> Broadcast:
        """Broadcast each bucket's word id (-1 if excluded) and the topic-word probabilities."""
        # Unused buckets must not contribute to the prior, or it would dominate a small corpus.
        smoothed = self.counts + (CONCENTRATION - 1) * self.is_telling.mean()
        bucket_to_word_id = np.where(self.is_telling, self.is_telling.cumsum() - 1, -1)
        topic_word_probs = smoothed / smoothed.sum(axis=1, keepdims=True)
        return corpus.sparkSession.sparkContext.broadcast(
            (bucket_to_word_id, topic_word_probs)
        )

    def _expected_counts(self, corpus: DataFrame) -> np.ndarray:
        broadcast_model = self._broadcast(corpus)
        shape = self.counts.shape
        e_step = _make_e_step(broadcast_model, _FIT_STEPS)
        topic_columns = [f"theme_{topic}" for topic in range(shape[0])]

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(shape)
            for batch in batches:
                for _, word_ids, expected_counts in e_step(
                    batch["buckets"], batch["uses"]
                ):
                    for total, topic_counts in zip(totals, expected_counts):
                        np.add.at(total, word_ids.ravel(), topic_counts.ravel())
            seen_ids = np.flatnonzero(totals.any(axis=0))
            yield pa.record_batch(
                [seen_ids, *totals.take(seen_ids, axis=1)], ["word", *topic_columns]
            )

        schema = ", ".join(["word long", *(f"{name} double" for name in topic_columns)])
        partial_sums = corpus.select("buckets", "uses").mapInArrow(
            aggregate_partition, schema
        )
        word_ids, *sums = (
            partial_sums.groupBy("word").sum(*topic_columns).toArrow().columns
        )
        broadcast_model.destroy()
        counts = np.zeros(shape)
        counts[:, word_ids.to_numpy()] = [column.to_numpy() for column in sums]
        return counts


def _make_e_step(broadcast_model: Broadcast, steps: int) -> Callable:
    """Return an E-step function that computes expected topic counts for a batch of documents.

    Documents with the same number of distinct vocabulary words are processed as one block. For each
    block it yields the row indices, the word ids shaped (position, document), and the expected
    counts shaped (topic, position, document). It is a closure so that it can run on executors that
    don't have this library installed.
    """
    prior = CONCENTRATION - 1

    def e_step(
        buckets: pa.Array, term_counts: pa.Array
    ) -> Iterator[tuple[np.ndarray, ...]]:
        bucket_to_word_id, topic_word_probs = broadcast_model.value
        word_ids = bucket_to_word_id[buckets.flatten().to_numpy()]
        in_vocab = np.flatnonzero(word_ids >= 0)
        word_ids = word_ids[in_vocab]
        word_counts = term_counts.flatten().to_numpy()[in_vocab].astype(float)
        starts = np.searchsorted(
            in_vocab, np.r_[0, buckets.value_lengths().to_numpy().cumsum()]
        )
        lengths = np.diff(starts)
        for length in np.unique(lengths[lengths > 0]):
            doc_indices = np.flatnonzero(lengths == length)
            positions = starts[doc_indices] + np.arange(length)[:, None]
            likelihoods = topic_word_probs.take(word_ids[positions], axis=1)
            counts = word_counts[positions]
            doc_topic_counts = np.zeros((len(topic_word_probs), len(doc_indices)))
            for _ in range(steps):
                mixtures = doc_topic_counts + prior
                scales = counts / np.einsum("kwt,kt->wt", likelihoods, mixtures)
                doc_topic_counts = mixtures * np.einsum(
                    "kwt,wt->kt", likelihoods, scales
                )
            likelihoods *= mixtures[:, None]
            likelihoods *= scales
            yield doc_indices, word_ids[positions], likelihoods

    return e_step
