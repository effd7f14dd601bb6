"""Score documents for toxicity using positive-unlabelled (PU) learning.

Reports identify toxic documents but rarely clean ones. Given the fraction of toxic documents, the class
*prior*, the risk on clean text can still be estimated: it is the risk on unlabelled text minus the
contribution of toxic text. A flexible model can drive that estimate below zero by overfitting the
positives, so it is clamped at zero (Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk
Estimator", 2017).

The classifier is linear over binary features (``cues``): words and prefixes far more common in the positives
than in the corpus. Using presence rather than frequency gives an insult the same weight at any text length.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    lit,
    log,
    pmod,
    sequence,
    xxhash64,
)

from foliotrail.llm.arrays import GOLDEN_RATIO_64, Ragged, iter_chunk_slices, from_lists
from foliotrail.llm.execution import (
    PortableBroadcast,
    filter_by_id,
    select_id_and_text,
    limit_arrow_batch_size,
    map_batches,
    map_chunks,
    sanitize_text,
)
from foliotrail.llm.words import split_normalized_words
from foliotrail.relational.joins import broadcast_if_small
from foliotrail.sources.scratch import materialise, scratch_scope

# Each word yields a term for the whole word and one per prefix length, since stems vary in length.
_STEM_BYTES = np.arange(3, 9)
_PREFILTER_BITS = 23


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and hyperparameters for training.

    All positive and unlabelled documents are used. They are partitioned into bags, one classifier is trained
    per bag in its own task, and the classifiers are averaged. A bag holds up to about ``bag_rows``
    unlabelled documents and ``max_examples`` positives. Every term found in multiple positives is evaluated
    on all of them, and needs a log-likelihood ratio of at least ``min_evidence`` to become a feature.
    """

    max_examples: int = 20_000
    bag_rows: int = 50_000
    min_evidence: float = 8.0
    sparsity: float = 1e-5
    learning_rate: float = 0.1
    steps: int = 300


def _extract_terms(texts: pa.Array) -> Ragged:
    """Return each text's terms: every word's hash followed by its prefixes."""
    words = split_normalized_words(texts)
    terms = np.column_stack([words.hashes().values, words.beginnings(_STEM_BYTES)])
    return Ragged(terms.ravel().view(np.int64), terms.shape[1] * words.offsets)


def _find_term_indices(texts: pa.Array, vocabulary: np.ndarray) -> Ragged:
    """Return the distinct indices of the ``vocabulary`` terms present in each text."""
    terms = _extract_terms(texts)
    indices = (
        pc.index_in(terms.values, value_set=pa.array(vocabulary))
        .fill_null(-1)
        .to_numpy()
    )
    return Ragged(indices, terms.offsets).where(indices >= 0).as_sets()


def _margins(features: Ragged, weights: np.ndarray) -> np.ndarray:
    """Compute each document's linear margin. The last element of ``weights`` is the bias."""
    return (
        np.bincount(features.owners(), weights[features.values], len(features.sizes))
        + weights[-1]
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


class Sample(NamedTuple):
    """Distinct feature sets and their document counts."""

    cues: Ragged
    counts: np.ndarray

    def risk_as_clean(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean sigmoid loss and gradient for the clean label. The toxic-label loss is ``1 - loss``."""
        losses = _sigmoid(_margins(self.cues, weights))
        sample_weights = self.counts / self.counts.sum()
        margin_grads = sample_weights * losses * (1 - losses)
        weight_grads = np.bincount(
            self.cues.values, margin_grads[self.cues.owners()], len(weights) - 1
        )
        return sample_weights @ losses, np.append(weight_grads, margin_grads.sum())


def train(
    positives: Sample,
    unlabelled: Sample,
    n_features: int,
    prior: float,
    training: TrainingConfig,
) -> np.ndarray:
    """Minimise the non-negative PU risk with Adam; return the non-negative feature weights, then the bias."""
    weights = np.append(np.zeros(n_features), math.log(prior / (1 - prior)))
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, training.steps + 1):
        positive_risk, positive_grad = positives.risk_as_clean(weights)
        unlabelled_risk, unlabelled_grad = unlabelled.risk_as_clean(weights)
        negative_risk = unlabelled_risk - prior * positive_risk
        negative_grad = unlabelled_grad - prior * positive_grad
        # A risk estimate below zero indicates overfitting, so use this step to push it back up.
        gradient = (
            negative_grad - prior * positive_grad
            if negative_risk >= 0
            else -negative_grad
        )
        gradient[:-1] += training.sparsity
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        weights -= (
            training.learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-12)
        )
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    """Linear toxicity classifier. ``weights`` holds one weight per feature in ``cues``, followed by the bias."""

    cues: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1 based only on the full ``text``. Empty text gets the lowest possible score."""
        return limit_arrow_batch_size(docs).withColumn("score", self._score())

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, preserving all columns."""
        return limit_arrow_batch_size(docs).where(self._score() < threshold)

    def _score(self) -> Column:
        @arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            margins = [
                _margins(_find_term_indices(texts[rows], self.cues), self.weights)
                for rows in iter_chunk_slices(texts)
            ]
            return pa.array(_sigmoid(np.concatenate(margins)))

        return score_texts(sanitize_text())


def _hash_to_slots(terms: np.ndarray) -> np.ndarray:
    return (terms.view(np.uint64) * GOLDEN_RATIO_64 >> 64 - _PREFILTER_BITS).view(
        np.int64
    )


def _sieve(terms: DataFrame) -> np.ndarray:
    """Build a fixed-size, single-hash Bloom filter on ``term``. More terms only raise the false positive rate."""

    def to_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"slot": _hash_to_slots(batch["term"].to_numpy())})
            for batch in batches
        )

    bloom_filter = np.zeros(1 << _PREFILTER_BITS, bool)
    bloom_filter[
        map_batches(terms.select("term"), to_slots, "slot long")
        .distinct()
        .toArrow()["slot"]
        .to_numpy()
    ] = True
    return bloom_filter


def _compute_document_frequencies(
    texts: DataFrame, bloom_filter: PortableBroadcast[np.ndarray] | None = None
) -> DataFrame:
    """Return each ``term`` and its document frequency (``holders``), optionally prefiltered by ``bloom_filter``."""

    def extract_term_sets(column: pa.Array) -> np.ndarray:
        terms = _extract_terms(column).as_sets().values
        return (
            terms
            if bloom_filter is None
            else terms[bloom_filter.value.take(_hash_to_slots(terms))]
        )

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for column in (batch["text"] for batch in batches if len(batch)):
            terms, doc_freqs = np.unique_counts(
                np.concatenate(
                    [
                        extract_term_sets(column[rows])
                        for rows in iter_chunk_slices(column)
                    ]
                )
            )
            yield pa.record_batch({"term": terms, "holders": doc_freqs})

    counts = map_batches(texts.select("text"), count_terms, "term long, holders long")
    return counts.groupBy("term").agg(F.sum("holders").alias("holders"))


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Deduplicate on ``text``, comparing full texts only for rows that share a hash."""
    hashed = texts.select("text", xxhash64("text").alias("hash"))
    duplicate_hashes = broadcast_if_small(
        materialise(
            hashed.groupBy("hash").count().where(col("count") > 1).select("hash")
        )
    )
    deduplicated = (
        hashed.join(duplicate_hashes, "hash", "left_semi").select("text").distinct()
    )
    return (
        hashed.join(duplicate_hashes, "hash", "left_anti")
        .select("text")
        .unionByName(deduplicated)
    )


def _select_features(
    texts: DataFrame, positives: DataFrame, n_toxic: float, training: TrainingConfig
) -> np.ndarray:
    """Select statistically significant terms that occur mostly in toxic texts, assuming ``n_toxic`` toxic rows.

    Texts are deduplicated first, since a duplicate adds no evidence about which of its words are toxic.
    """
    # Computed before deduplication, like the prior: duplicates change the toxic fraction but not the labelling rate.
    toxic_per_positive = n_toxic / max(positives.count(), 1)
    texts = _deduplicate_texts(texts)
    positives = _deduplicate_texts(positives)
    candidates = materialise(
        _compute_document_frequencies(positives)
        .toDF("term", "observed")
        .where(col("observed") > 1)
    )
    bloom_filter = PortableBroadcast(texts.sparkSession, _sieve(candidates))
    positive_rate = col("observed") / col("holders")
    lift = positive_rate * (texts.count() / max(positives.count(), 1))
    log_likelihood_ratio = col("observed") * (log(lift) - 1 + 1 / lift)
    is_feature = (
        (lift > 1)
        & (positive_rate * toxic_per_positive >= 0.5)
        & (log_likelihood_ratio >= training.min_evidence)
    )
    features = (
        candidates.join(_compute_document_frequencies(texts, bloom_filter), "term")
        .where(is_feature)
        .select("term")
        .toArrow()
    )
    bloom_filter.destroy()
    return np.sort(features["term"].to_numpy())


def _build_bags(texts: DataFrame, features: np.ndarray, n_bags: int) -> DataFrame:
    """Hash documents into bags and count each bag's documents per feature set. Most have the empty set."""

    def extract_features(chunk: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "bag": chunk["bag"],
                "cues": _find_term_indices(chunk["text"], features).to_lists(),
            }
        )

    bagged = texts.select(
        pmod(xxhash64("doc_id", "text"), lit(n_bags)).alias("bag"), "text"
    )
    feature_sets = (
        map_chunks(bagged, extract_features, "bag long, cues array<int>")
        .groupBy("bag", "cues")
        .count()
    )
    return feature_sets.withColumn("order", xxhash64("cues"))


def _as_sample(bag: pa.Table) -> Sample:
    bag = bag.sort_by("order")
    return Sample(from_lists(bag["cues"]), bag["count"].to_numpy())


def _fit_weights(
    texts: DataFrame,
    positives: DataFrame,
    n_docs: int,
    features: np.ndarray,
    prior: float,
    training: TrainingConfig,
) -> np.ndarray:
    """Train one classifier per bag and average each feature's weight over the bags whose positives contain it.

    Positives and texts are partitioned separately. The side that needs fewer partitions replicates each one
    to the same number of bags.
    """
    partition_counts = math.ceil(positives.count() / training.max_examples), math.ceil(
        n_docs / training.bag_rows
    )
    n_bags = min(partition_counts) * math.ceil(
        max(partition_counts) / min(partition_counts)
    )

    def group_by_bag(df: DataFrame, min_partitions: int) -> GroupedData:
        n_partitions = (
            min_partitions if min_partitions == min(partition_counts) else n_bags
        )
        bag_ids = explode(sequence("bag", lit(n_bags - 1), lit(n_partitions)))
        return (
            _build_bags(df, features, n_partitions)
            .withColumn("bag", bag_ids)
            .groupBy("bag")
        )

    def fit_bag(positive_rows: pa.Table, unlabelled_rows: pa.Table) -> pa.Table:
        if not (len(positive_rows) and len(unlabelled_rows)):
            return pa.table({"index": np.arange(0), "weight": np.zeros(0)})
        positive_sample = _as_sample(positive_rows)
        weights = train(
            positive_sample, _as_sample(unlabelled_rows), len(features), prior, training
        )
        trained_indices = np.union1d(positive_sample.cues.values, [len(features)])
        return pa.table({"index": trained_indices, "weight": weights[trained_indices]})

    bags = group_by_bag(positives, partition_counts[0]).cogroup(
        group_by_bag(texts, partition_counts[1])
    )
    mean_weights = (
        bags.applyInArrow(fit_bag, "index long, weight double")
        .groupBy("index")
        .avg("weight")
        .toArrow()
    )
    return mean_weights.sort_by("index")[1].to_numpy()


@scratch_scope()
def fit_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model with ``docs`` as unlabelled data and those whose ``doc_id`` is in ``confirmed`` as positives.

    ``prior`` is the fraction of toxic documents in ``docs``. Null, duplicate or unknown confirmed ids have
    no effect. Texts are deduplicated for feature selection, but every occurrence counts when fitting weights.
    If there are no positives, or they share no features, the model scores every text at the prior.
    """
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    texts = select_id_and_text(docs)
    positives = materialise(filter_by_id(texts, confirmed, keep=True))
    n_docs = texts.count()
    features = _select_features(texts, positives, prior * n_docs, training)
    if not len(features):
        return ToxicityModel(features, np.array([math.log(prior / (1 - prior))]))
    return ToxicityModel(
        features, _fit_weights(texts, positives, n_docs, features, prior, training)
    )
