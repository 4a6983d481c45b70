"""Score documents with supervised subword embeddings.

The model follows fastText (Joulin et al., "Bag of Tricks for Efficient Text Classification", 2016):
the embeddings of a text's hashed words and character n-grams are averaged and fed to a softmax.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from gaugeline.llm.batches import iter_chunks, sum_partition_arrays, make_text_udf
from gaugeline.llm.columns import text_or_empty
from gaugeline.llm.execution import materialise
from gaugeline.llm.subwords import SubwordFeatures
from gaugeline.skew.ranking import get_first_row_per_key
from gaugeline.workspace import staging_scope

_NUM_CLASSES = 2


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``sample_rows`` labelled documents are used.

    In each epoch, ``shards`` tasks run SGD on their partition of the sample and the resulting
    models are averaged. The learning rate decays linearly from ``learning_rate`` to zero.
    """

    sample_rows: int = 12_000
    epochs: int = 4
    shards: int = 4
    learning_rate: float = 1.0
    bucket_bits: int = 18
    dimensions: int = 8
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A weight matrix with one embedding per hash bucket, then one output row per class."""

    weights: np.ndarray

    @classmethod
    def untrained(cls, config: TrainingConfig) -> QualityModel:
        """Initialise small random embeddings and opposite output weights a unit distance apart."""
        rng = np.random.default_rng(config.seed)
        shape = (2**config.bucket_bits + _NUM_CLASSES, config.dimensions)
        weights = rng.uniform(-0.01, 0.01, shape).astype(np.float32)
        weights[-_NUM_CLASSES:] = np.outer(
            [-0.5, 0.5], weights[-1] / np.linalg.norm(weights[-1])
        )
        return cls(weights)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a model written by ``save``."""
        weights, dimensions = spark.read.parquet(path).first()
        return cls(np.frombuffer(weights, np.float32).reshape(-1, dimensions))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet table."""
        row = {
            "weights": [self.weights.tobytes()],
            "dimensions": [self.weights.shape[1]],
        }
        spark.createDataFrame(pa.table(row)).write.parquet(path)

    @property
    def bucket_bits(self) -> int:
        return (len(self.weights) - _NUM_CLASSES).bit_length() - 1

    def margins(self) -> np.ndarray:
        """Return each bucket's contribution to the class 1 log odds.

        The model is linear up to the logits, so its layers collapse to one value per bucket.
        """
        return self.weights[:-_NUM_CLASSES] @ (self.weights[-1] - self.weights[-2])

    def learn(
        self,
        buckets: np.ndarray,
        feature_weights: np.ndarray,
        label: float,
        rate: float,
    ) -> None:
        """Apply one SGD step on the cross-entropy loss of a single text.

        The embedding and output updates are both normalised, so a long text with tiny feature
        weights moves its mean embedding as far as a short text does.
        """
        output_weights = self.weights[-_NUM_CLASSES:]
        embeddings = self.weights.take(buckets, axis=0)
        hidden = feature_weights @ embeddings
        logits = output_weights @ hidden
        exp_logits = np.exp(logits - logits.max())
        error = exp_logits / exp_logits.sum() - np.array([1 - label, label], np.float32)
        step = rate * error
        self.weights[buckets] = embeddings - np.outer(
            feature_weights / (feature_weights @ feature_weights), step @ output_weights
        )
        output_weights -= np.outer(step, hidden / (len(hidden) + hidden @ hidden))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model on ``labels``, which has ``doc_id`` and a ``label`` of 0 or 1.

    Sampling and ordering use a hash of the id, so training is deterministic. The full text is the
    only model input. Null labels and ids are ignored, multiple labels for an id are averaged, and
    documents are deduplicated by id. With no training examples, every score is close to 0.5.
    """
    model = QualityModel.untrained(config)
    sample_df = (
        labels.select("doc_id", col("label").cast("double"))
        .dropna()
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .withColumn("draw", xxhash64(lit(config.seed), "doc_id"))
        .orderBy("draw", "doc_id")
        .limit(config.sample_rows)
    )
    labelled_df = docs.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
    with staging_scope():
        examples = materialise(
            docs.sparkSession,
            lambda: get_first_row_per_key(labelled_df, ["doc_id"], ["text"]),
        )
        if num_examples := examples.count():
            for epoch in range(config.epochs):
                model = _train_epoch(model, examples, num_examples, epoch, config)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, based only on the full text.

    Null and empty texts are scored as having no words. Identical texts get identical scores.
    """
    broadcast_margins = docs.sparkSession.sparkContext.broadcast(model.margins())
    bucket_bits = model.bucket_bits

    def score_batch(texts: pa.Array) -> pa.Array:
        log_odds = SubwordFeatures.of(texts, bucket_bits).means(broadcast_margins.value)
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

    return docs.withColumn(
        "score", make_text_udf(lambda: score_batch, "double")(text_or_empty())
    )


def _train_epoch(
    model: QualityModel,
    examples: DataFrame,
    num_examples: int,
    epoch: int,
    config: TrainingConfig,
) -> QualityModel:
    broadcast_weights = examples.sparkSession.sparkContext.broadcast(model.weights)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        local_model = QualityModel(broadcast_weights.value.copy())
        steps = 0
        for chunk in iter_chunks(batches):
            features = SubwordFeatures.of(chunk["text"], local_model.bucket_bits)
            for row_idx, label in enumerate(chunk["label"].to_pylist()):
                progress = (
                    epoch + min(1, steps * config.shards / num_examples)
                ) / config.epochs
                local_model.learn(
                    *features.shares(row_idx),
                    label,
                    config.learning_rate * (1 - progress),
                )
                steps += 1
        return local_model.weights * (steps / num_examples)

    sharded_df = (
        examples.withColumn("draw", xxhash64(lit(epoch), "draw"))
        .repartitionById(config.shards, F.hash("draw"))
        .sortWithinPartitions("draw")
    )
    averaged_weights = sum_partition_arrays(
        sharded_df, train_partition, like=model.weights
    )
    broadcast_weights.destroy()
    return QualityModel(averaged_weights)
