"""Toxicity classifier trained with non-negative positive-unlabelled (PU) learning.

Unlabelled text contains both classes, so treating it as negative overestimates the negative risk by the class prior
times the loss of the positives when labelled negative. The estimator of Kiryo et al. (2017) subtracts that term and
reverses the gradient whenever the corrected risk falls below zero, which only overfitting can cause.

The model is linear over binary features of hashed words and stems, and is trained with that paper's sigmoid loss.
Weights are constrained to be non-negative, so clean text around a toxic passage cannot lower its score.

Training uses all unlabelled text. It is split into random shards, each task fits a classifier on one shard plus the
positive examples, and the classifiers' parameters are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, explode, lit, pmod, xxhash64

from studyloom.llm.descent import adam, sigmoid
from studyloom.llm.expressions import decodable_text
from studyloom.llm.rows import bounded_sample
from studyloom.llm.word_features import text_features
from studyloom.operators.staging import stage_and_count


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Attributes:
        max_positives: Maximum number of positive examples used to fit the weights.
        texts_per_shard: Approximate number of unlabelled texts per classifier, which bounds task memory.
        min_evidence: Minimum log likelihood ratio (toxic indicator versus neutral word) for a feature to be
            selected.
        penalty: L2 regularization strength, in units of positive examples.
        steps: Number of gradient steps.
    """

    max_positives: int = 20_000
    texts_per_shard: int = 50_000
    min_evidence: float = 4.0
    penalty: float = 0.03
    steps: int = 300


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model: ``features`` in ascending order, their ``weights``, and ``bias``, the logit when none is present."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    how: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on confirmed toxic documents and their source corpus, where ``prior`` is the corpus's toxic fraction.

    Both inputs need ``text`` and ``doc_id``, which is used only for sampling and sharding. Null texts are treated as
    empty and duplicate rows are counted separately. If either input is empty or the prior is 0, the model scores
    every text as 0.
    """
    spark = positives.sparkSession
    text = decodable_text().alias("text")
    positives, n_positives = stage_and_count(positives.select("doc_id", text))
    unlabelled, n_unlabelled = unlabelled.select("doc_id", text), unlabelled.count()
    if not (n_positives and n_unlabelled and prior):
        return ToxicityModel(np.zeros(0, np.int32), np.zeros(0), -math.inf)

    sample = bounded_sample(
        positives,
        how.max_positives,
        n_positives,
        _feature_lists(spark).alias("features"),
    )
    counts = (
        sample.select(explode("features").alias("feature")).groupBy("feature").count()
    )
    # Each positive example adds at most -log(prior) of evidence, so prune rarer features before scanning the corpus.
    counts = (
        counts.filter(col("count") * -math.log(prior) >= how.min_evidence)
        .toArrow()
        .sort_by("feature")
    )
    features = counts["feature"].to_numpy()
    positive_counts = counts["count"].to_numpy()
    labelled_rate = min(n_positives, how.max_positives) / n_unlabelled
    evidence = _log_likelihood_ratio(
        positive_counts,
        _document_frequencies(unlabelled, features),
        labelled_rate,
        prior,
    )
    selected_features = features[evidence >= how.min_evidence]

    feature_indices = _feature_lists(spark, selected_features).alias("cues")
    positive_examples = bounded_sample(
        positives, how.max_positives, n_positives, feature_indices
    ).toArrow()["cues"]
    shard = pmod(
        xxhash64("doc_id", "text"), lit(math.ceil(n_unlabelled / how.texts_per_shard))
    )
    sharded = (
        unlabelled.select(shard.alias("shard"), feature_indices)
        .groupBy("shard", "cues")
        .count()
    )
    weights, bias = _fit_and_average_shards(
        positive_examples, sharded, len(selected_features), prior, how
    )
    return ToxicityModel(selected_features[weights > 0], weights[weights > 0], bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity ``score`` from 0 to 1, and ``predicted`` (1 if the score is at least 0.5).

    The score depends only on the full text; null or empty text gets the model's lowest score. Rows are scored
    independently, so null and duplicate ids pass through. Other columns are ignored, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.features, model.weights)
    )
    bias = model.bias

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        features, weights = broadcast_model.value
        logits = [
            bias
            + weights[_feature_indices(text_features(text.as_py()), features)].sum()
            for text in texts
        ]
        return pa.array(sigmoid(np.array(logits)))

    scored = docs.select("doc_id", score(decodable_text()).alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def fit_weights(
    positives: pa.ChunkedArray,
    unlabelled: pa.Table,
    n_features: int,
    prior: float,
    how: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize the non-negative PU risk.

    Each example is a list of feature indices. ``unlabelled`` holds each distinct list in ``cues``, with its ``count``.
    """
    pos_matrix = _ExampleMatrix(positives, np.ones(len(positives)), n_features)
    unl_matrix = _ExampleMatrix(
        unlabelled["cues"], unlabelled["count"].to_numpy(), n_features
    )
    l2_penalty = np.append(
        np.full(n_features, how.penalty * prior / len(positives)), 0.0
    )

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        # The sigmoid loss is the score for a negative label and 1 - score for a positive label.
        (pos_score, pos_grad), (unl_score, unl_grad) = pos_matrix.mean_score(
            params
        ), unl_matrix.mean_score(params)
        neg_risk = unl_score - prior * pos_score
        neg_grad = unl_grad - prior * pos_grad
        return l2_penalty * params + (
            -neg_grad if neg_risk < 0 else neg_grad - prior * pos_grad
        )

    initial_params = np.append(np.ones(n_features), math.log(prior))
    fitted = adam(
        compute_gradient,
        initial_params,
        how.steps,
        rate=0.1,
        lowest=np.append(np.zeros(n_features), -np.inf),
    )
    return fitted[:-1], float(fitted[-1])


class _ExampleMatrix:
    """Sparse binary feature matrix with rows weighted by count and an implicit last column of ones for the bias."""

    def __init__(
        self, examples: pa.ChunkedArray, counts: np.ndarray, n_features: int
    ) -> None:
        examples = examples.combine_chunks()
        self._rows = examples.value_parent_indices().to_numpy()
        self._columns = examples.flatten().to_numpy()
        self._shares = counts / counts.sum()
        self._n_features = n_features

    def mean_score(self, params: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the weighted mean score and its gradient with respect to ``params``."""
        scores = sigmoid(
            np.bincount(self._rows, params[self._columns], len(self._shares))
            + params[-1]
        )
        logit_grads = scores * (1 - scores) * self._shares
        weight_grads = np.bincount(
            self._columns, logit_grads[self._rows], self._n_features
        )
        return (scores * self._shares).sum(), np.append(weight_grads, logit_grads.sum())


def _fit_and_average_shards(
    positives: pa.ChunkedArray,
    sharded: DataFrame,
    n_features: int,
    prior: float,
    how: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Run :func:`fit_weights` on each shard and average the weights and biases."""
    broadcast_positives = sharded.sparkSession.sparkContext.broadcast(positives)

    def fit_shard(shard: pa.Table) -> pa.Table:
        # Sort to make floating-point sums deterministic, so a retried task produces the same weights.
        params = np.append(
            *fit_weights(
                broadcast_positives.value,
                shard.sort_by("order"),
                n_features,
                prior,
                how,
            )
        )
        return pa.table({"place": np.arange(len(params)), "value": params})

    shards = sharded.withColumn("order", xxhash64("cues")).groupBy("shard")
    fitted = shards.applyInArrow(fit_shard, "place long, value double")
    means = (
        fitted.groupBy("place")
        .agg(avg("value").alias("value"))
        .toArrow()
        .sort_by("place")["value"]
        .to_numpy()
    )
    return means[:-1], float(means[-1])


def _log_likelihood_ratio(
    positive_counts: np.ndarray,
    corpus_counts: np.ndarray,
    labelled_rate: float,
    prior: float,
) -> np.ndarray:
    """Return each feature's log likelihood ratio of occurring only in toxic texts versus being neutral."""
    p_neutral = min(labelled_rate, 0.5)
    p_toxic = min(labelled_rate / prior, 0.9)
    unlabelled_counts = np.maximum(corpus_counts - positive_counts, 0)
    return positive_counts * math.log(
        p_toxic / p_neutral
    ) + unlabelled_counts * math.log((1 - p_toxic) / (1 - p_neutral))


def _feature_indices(features: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Return the indices of ``features`` in the sorted ``vocabulary``, dropping out-of-vocabulary features."""
    indices = np.searchsorted(vocabulary, features)
    in_bounds = indices < len(vocabulary)
    return indices[in_bounds][vocabulary[indices[in_bounds]] == features[in_bounds]]


def _feature_lists(spark: SparkSession, vocabulary: np.ndarray | None = None) -> Column:
    """Return a column with the features of ``text``, or their indices in ``vocabulary`` if one is given."""
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)

    @arrow_udf("array<int>")
    def extract_features(texts: pa.Array) -> pa.Array:
        hashed = (text_features(text.as_py()) for text in texts)
        examples = (
            hashed
            if broadcast_vocab.value is None
            else (_feature_indices(x, broadcast_vocab.value) for x in hashed)
        )
        return pa.array(
            [values.astype(np.int32) for values in examples], pa.list_(pa.int32())
        )

    return extract_features("text")


def _document_frequencies(texts: DataFrame, features: np.ndarray) -> np.ndarray:
    """Count the texts that contain each feature, pre-aggregating within each partition."""
    broadcast_features = texts.sparkSession.sparkContext.broadcast(features)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(broadcast_features.value), np.int64)
        for batch in batches:
            for text in batch["text"]:
                counts[
                    _feature_indices(
                        text_features(text.as_py()), broadcast_features.value
                    )
                ] += 1
        indices = np.flatnonzero(counts)
        yield pa.record_batch({"place": indices, "n": counts[indices]})

    totals = (
        texts.mapInArrow(count_features, "place long, n long")
        .groupBy("place")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return np.bincount(
        totals["place"].to_numpy(), totals["n"].to_numpy(), len(features)
    )
