"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Updates follow McMahan et al. (2013), with per-feature learning rates and an L1 penalty that keeps the
model sparse. Each task trains on its own shard of the labelled documents, and the weights are averaged.
Each word contributes both token and word-shape features, so all-caps text, symbol sequences and
repeated words are recognised even for words not seen in training.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    explode,
    expr,
    lit,
    sequence,
    xxhash64,
)

from loadbay.llm.documents import (
    column,
    select_ids_and_bytes,
    text_bytes,
    limit_arrow_batch_size,
)
from loadbay.operators.ordering import top_n_rows
from loadbay.operators.snapshots import create_snapshot
from loadbay.runtime import register_module_by_value

register_module_by_value(__name__)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BIAS = 0


def _get_byte_shape(byte: int) -> int:
    """Map uppercase letters to ``A``, other letters to ``a`` and digits to ``0``. Keep whitespace and punctuation."""
    character = chr(byte)
    if byte >= 0x80 or character.islower():
        return ord("a")
    return (
        ord("A") if character.isupper() else ord("0") if character.isdigit() else byte
    )


_SHAPES = bytes(map(_get_byte_shape, range(256)))


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the quality model.

    ``max_rows`` limits the number of labelled documents used, and larger inputs are sampled deterministically.
    Each of ``n_shards`` tasks trains on up to ``max_rows / n_shards`` examples, starting at its own offset and
    wrapping around. The number of models to average is therefore constant, and shards overlap when there are
    few examples. A model has at most ``2 ** feature_bits`` weights. The rest are standard FTRL parameters.
    """

    max_rows: int = 48_000
    n_shards: int = 12
    feature_bits: int = 20
    max_ngram: int = 2
    epochs: int = 4
    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01


@dataclass(frozen=True)
class QualityModel:
    """A sparse logistic regression model, stored as feature indices and their non-zero weights."""

    features: np.ndarray
    weights: np.ndarray
    training: TrainingConfig

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability of label 1 for the full text. Null or blank text is scored on the bias alone."""
        limit_arrow_batch_size(spark)
        broadcast_model = spark.sparkContext.broadcast((self.features, self.weights))
        training = self.training

        @arrow_udf("double")
        def quality_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights = np.zeros(2**training.feature_bits)
            weights[broadcast_model.value[0]] = broadcast_model.value[1]
            for texts in batches:
                vectors = (
                    _extract_sparse_features(text, training)
                    for text in texts.to_pylist()
                )
                yield pa.array(
                    [
                        _sigmoid(weights[features] @ values)
                        for features, values in vectors
                    ],
                    pa.float64(),
                )

        # Mark the UDF as nondeterministic so that filtering on the score does not evaluate it twice.
        return quality_score.asNondeterministic()(text_bytes(text))

    def scored(
        self,
        documents: DataFrame,
        text_column: str = "text",
        score_column: str = "score",
    ) -> DataFrame:
        """Add ``score_column`` to the documents, replacing any existing column of that name."""
        return documents.withColumn(
            score_column, self.score(documents.sparkSession, column(text_column))
        )

    def accepted(
        self, documents: DataFrame, threshold: float, text_column: str = "text"
    ) -> DataFrame:
        """Return the documents that score at least ``threshold``, with their columns unchanged."""
        return documents.where(
            self.score(documents.sparkSession, column(text_column)) >= threshold
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a binary classifier on documents labelled 0 or 1, using only their text.

    Null labels and labels without a matching document are ignored. Multiple labels for an id are averaged,
    and each duplicate document row counts as an example. With no examples (such as an empty table), every
    score is 0.5. Very long texts are loaded into memory in full, and other columns are ignored. The same rows
    give the same model regardless of partitioning.
    """
    ids_df = documents.select(column(id_column).cast("long").alias("doc_id"))
    valid_labels_df = (
        labels.select(
            column(id_column).cast("long").alias("doc_id"),
            column(label_column).cast("double").alias("y"),
        )
        .where("y BETWEEN 0 AND 1")
        .groupBy("doc_id")
        .agg(avg("y").alias("y"))
        .join(ids_df, "doc_id", "semi")
    )
    sample = create_snapshot(
        top_n_rows(
            valid_labels_df,
            [xxhash64("doc_id"), col("doc_id")],
            training.max_rows,
            "place",
        )
    )
    offset_in_shard = expr(
        f"pmod(place - shard * {sample.n_rows}L div {training.n_shards}, {max(sample.n_rows, 1)})"
    )
    sharded_df = sample.rows.withColumn(
        "shard", explode(sequence(lit(0), lit(training.n_shards - 1)))
    )
    sharded_df = sharded_df.where(
        offset_in_shard < math.ceil(training.max_rows / training.n_shards)
    )
    examples_df = select_ids_and_bytes(documents, id_column, text_column).join(
        broadcast(sharded_df), "doc_id"
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        vectors = [
            _extract_sparse_features(text.as_py(), training) for text in shard["text"]
        ]
        weights = fit_ftrl_proximal(
            vectors, shard["y"].to_numpy(), training, shard["shard"][0].as_py()
        )
        features = np.flatnonzero(weights)
        return pa.table(
            {"feature": features.astype(np.int32), "weight": weights[features]}
        )

    # Sum as decimals so that the result does not depend on aggregation order.
    weight_sums = (
        examples_df.groupBy("shard")
        .applyInArrow(train_shard, "feature int, weight double")
        .groupBy("feature")
        .agg(
            F.sum(col("weight").cast("decimal(24, 12)")).cast("double").alias("weight")
        )
        .toArrow()
    )
    return QualityModel(
        weight_sums["feature"].to_numpy(),
        weight_sums["weight"].to_numpy() / training.n_shards,
        training,
    )


def fit_ftrl_proximal(
    vectors: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    training: TrainingConfig,
    seed: int = 0,
) -> np.ndarray:
    """Return the weights after ``epochs`` shuffled passes of FTRL-Proximal over the sparse vectors."""
    z = np.zeros(2**training.feature_bits)
    squared_grad_sums = np.zeros(2**training.feature_bits)

    def compute_weights(z_values: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z_values, -training.l1, training.l1) - z_values
        return soft_thresholded / (
            (training.beta + grad_norms) / training.alpha + training.l2
        )

    rng = np.random.default_rng(seed)
    for _ in range(training.epochs):
        for example_index in rng.permutation(len(vectors)):
            features, values = vectors[example_index]
            active_z = z[features]
            active_squared_sums = squared_grad_sums[features]
            grad_norms = np.sqrt(active_squared_sums)
            weights = compute_weights(active_z, grad_norms)
            gradient = (
                _sigmoid(weights @ values) - labels[example_index]
            ) * values.astype(np.float64)
            active_squared_sums += gradient**2
            z[features] = (
                active_z
                + gradient
                - (np.sqrt(active_squared_sums) - grad_norms) / training.alpha * weights
            )
            squared_grad_sums[features] = active_squared_sums
    return compute_weights(z, np.sqrt(squared_grad_sums))


def _extract_sparse_features(
    text: bytes, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct feature indices and their values, ``sqrt(feature count / word count)``."""
    word_hashes = _word_hashes(text.lower())
    char_classes = np.frombuffer(b" " + text.translate(_SHAPES), np.uint8)
    shape_hashes = (
        _word_hashes(char_classes[1:][char_classes[1:] != char_classes[:-1]].tobytes())
        + _HASH_MULTIPLIER
    )
    shape_hashes[1:] += word_hashes[1:] == word_hashes[:-1]

    ngram_hashes = []
    for tokens in (word_hashes, shape_hashes):
        hashes = tokens * _HASH_MULTIPLIER
        for length in range(1, training.max_ngram + 1):
            ngram_hashes.append(hashes)
            hashes = (
                (hashes[:-1] >> np.uint64(7)) + tokens[length:]
            ) * _HASH_MULTIPLIER
    buckets = (
        np.concatenate(ngram_hashes) >> np.uint64(64 - training.feature_bits)
    ).astype(np.int32)
    features, counts = np.unique(buckets[buckets != _BIAS], return_counts=True)
    values = np.sqrt(counts / max(len(word_hashes), 1))
    return np.append(np.int32(_BIAS), features), np.append(1, values).astype(np.float32)


def _word_hashes(text: bytes) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, text.split())), "<u8")


def _sigmoid(margin: float) -> float:
    return 1 / (1 + math.exp(-max(margin, -35.0)))
