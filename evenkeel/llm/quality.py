"""A quality classifier based on supervised subword embeddings.

Words, word bigrams and within-word character n-grams are hashed to learned embeddings. A document is represented
by the mean of its embeddings, which a softmax layer classifies (Joulin et al., "Bag of Tricks for Efficient
Text Classification", 2017). Case and punctuation are preserved because they help identify low-quality text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.documents import sample_labelled_documents
from evenkeel.llm.texts import (
    GOLDEN_RATIO_64,
    Words,
    hash_char_ngrams,
    count_features,
    mix64,
    chunk_texts,
    slice_text_batches,
)

NGRAM_SIZES = range(3, 6)
HASH_BITS = 17

# Minimum number of SGD updates per epoch. Small samples are repeated to reach it.
_MIN_UPDATES = 5000


def _extract_subword_features(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and feature hashes. Every text gets feature 0, whose weight in the mean encodes its length."""
    row_indices = np.arange(len(texts))
    yield row_indices, np.zeros(len(texts), np.uint32)
    words = Words.of(texts, lower=False)
    row_indices = np.repeat(row_indices, words.counts)
    hashes = words.hashes()
    yield row_indices, (hashes >> (64 - HASH_BITS)).astype(np.uint32)
    # Bigrams are hashed by the difference of their word hashes, so all bigrams of a repeated word share one feature.
    same_row = row_indices[1:] == row_indices[:-1]
    yield row_indices[1:][same_row], (
        mix64(np.diff(hashes)[same_row] + GOLDEN_RATIO_64) >> (64 - HASH_BITS)
    ).astype(np.uint32)
    yield from hash_char_ngrams(
        texts, NGRAM_SIZES, HASH_BITS, lower=False, within_words=True
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


@dataclass(frozen=True)
class QualityModel:
    """Model parameters: an embedding per hashed feature and a weight vector for each of classes 0 and 1."""

    embeddings: np.ndarray
    classes: np.ndarray

    def score(self, text: str | Column = "text") -> Column:
        """Return the probability that the full text belongs to class 1. Null texts are scored as empty strings."""
        # The output layer is linear, so per-feature logits can be precomputed and then averaged.
        feature_logits = (self.classes @ self.embeddings.T).astype(np.float64)

        def predict_proba(texts: pa.Array) -> np.ndarray:
            logit_sums = np.zeros((2, len(texts)))
            n_features = np.zeros(len(texts))
            for row_indices, hashes in _extract_subword_features(texts):
                row_starts = np.flatnonzero(
                    np.diff(row_indices, prepend=row_indices[:1] + 1)
                )
                logit_sums[:, row_indices[row_starts]] += np.add.reduceat(
                    feature_logits.take(hashes, axis=1), row_starts, axis=1
                )
                n_features[row_indices[row_starts]] += np.diff(
                    row_starts, append=len(row_indices)
                )
            return _softmax(logit_sums / n_features)[1]

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [[], *(predict_proba(texts[chunk]) for chunk in chunk_texts(texts))]
                )
            )

        return F.arrow_udf(score_batch, "double")(text)


def _step(
    model: QualityModel,
    features: np.ndarray,
    weights: np.ndarray,
    label: int,
    rate: float,
) -> None:
    """Update the model in place with one SGD step on a single document's cross-entropy loss."""
    embeddings = model.embeddings.take(features, axis=0)
    doc_embedding = weights @ embeddings
    logit_grad = _softmax(model.classes @ doc_embedding)
    logit_grad[label] -= 1
    # Normalise the update so that the document embedding's step size is independent of the number of features.
    model.embeddings[features] = embeddings - np.outer(
        weights * (rate / (weights @ weights)), logit_grad @ model.classes
    )
    model.classes[:] -= rate * np.outer(logit_grad, doc_embedding)


def _train_partition(
    start: QualityModel, rate: float, repeats: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train a copy of the ``start`` model on one partition, and yield the row count and updated parameters."""
    model = QualityModel(start.embeddings.copy(), start.classes.copy())
    n_rows = 0
    rng = np.random.default_rng(0)
    for batch in slice_text_batches(batches):
        row_indices, features, counts = count_features(
            _extract_subword_features(batch["text"]), HASH_BITS
        )
        weights = (counts / np.bincount(row_indices, counts)[row_indices]).astype(
            np.float32
        )
        offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
        labels = batch["label"].to_numpy()
        for row in rng.permutation(len(batch) * repeats) % len(batch):
            row_slice = slice(offsets[row], offsets[row + 1])
            _step(model, features[row_slice], weights[row_slice], labels[row], rate)
        n_rows += len(batch)
    yield pa.record_batch(
        {
            "n_rows": [n_rows],
            "parameters": [np.vstack([model.embeddings, model.classes]).tobytes()],
        }
    )


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 20_000,
    dimensions: int = 8,
    epochs: int = 3,
    learning_rate: float = 0.3,
) -> QualityModel:
    """Train a quality classifier on the documents labelled 0 or 1 in the ``label`` column of ``labels``.

    Uses at most ``max_rows`` labelled documents, without truncation; see ``sample_labelled_documents`` for null
    and duplicate handling. Each epoch runs stochastic gradient descent on every partition of the sample
    independently, then averages the models. If no documents are labelled, every text scores 0.5.
    """
    binary_labels = labels.select(
        "doc_id", F.col(label).cast("boolean").cast("int").alias("label")
    )
    sample = sample_labelled_documents(docs, binary_labels, "label", max_rows)
    class_weights = np.random.default_rng(0).normal(size=(2, dimensions)) / math.sqrt(
        dimensions
    )
    model = QualityModel(
        np.zeros((1 << HASH_BITS, dimensions), np.float32),
        class_weights.astype(np.float32),
    )
    n_rows = sample.count()
    for epoch in range(epochs if n_rows else 0):
        train_fn = partial(
            _train_partition,
            model,
            learning_rate * (1 - epoch / epochs),
            math.ceil(_MIN_UPDATES / n_rows),
        )
        results = sample.mapInArrow(
            train_fn, "n_rows long, parameters binary"
        ).collect()
        mean_params = sum(
            np.frombuffer(result.parameters, np.float32) * (result.n_rows / n_rows)
            for result in results
        )
        model = QualityModel(
            *np.split(mean_params.reshape(-1, dimensions), [1 << HASH_BITS])
        )
    return model
