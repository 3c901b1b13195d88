"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning, "Baselines and Bigrams" (2012). Scaling by the ratios reduces the effective
penalty on class-specific n-grams, so a few offensive words can determine a text's classification.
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
from evenkeel.llm.tasks import Batches, map_batches, map_values
from evenkeel.llm.texts import (
    hash_char_ngrams,
    count_features,
    from_byte_buffer,
    expand_runs,
    to_byte_buffer,
    chunk_texts,
    slice_text_batches,
)
from evenkeel.operators.rows import apply_per_group
from evenkeel.runtime import materialize

NGRAM_SIZES = range(3, 7)
HASH_BITS = 21
# Chi-squared critical value for one degree of freedom at p = 0.05.
CHI2_CRITICAL_VALUE = 3.84

# An n-gram's strength (saturated count) reaches half its maximum at 1 + text bytes / this value occurrences.
_HALF_STRENGTH_BYTES = 2000
_FULL_STRENGTH = 255
_ENTRY_DTYPE = np.dtype([("column", "<i4"), ("strength", "u1")])
# Approximate bytes of entries per training task. Larger samples are fitted in partitions and the weights averaged.
PART_BYTES = 64 << 20
_TRAINING_STEPS = 1500
_BATCH_ROWS = 128
_LEARNING_RATE = 2.0
_L1_PENALTY = 0.7


def _char_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return hash_char_ngrams(
        texts, NGRAM_SIZES, HASH_BITS, lower=True, within_words=False
    )


def _saturated_counts(
    texts: pa.Array, features: Iterator[tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, ...]:
    """Return rows, features and saturated counts from 0 to 1, down-weighting isolated occurrences in long texts."""
    rows, features, counts = count_features(features, HASH_BITS)
    n_bytes = np.diff(to_byte_buffer(texts)[1])
    return rows, features, counts / (counts + 1 + n_bytes[rows] / _HALF_STRENGTH_BYTES)


def _build_sparse_rows(
    texts: pa.Array, ngrams: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``_ENTRY_DTYPE`` entries and row offsets per chunk, with one entry for each of ``ngrams`` in a text."""
    hash_to_column = np.zeros(1 << HASH_BITS, np.int32)
    is_selected = np.zeros(1 << HASH_BITS, bool)
    hash_to_column[ngrams], is_selected[ngrams] = np.arange(len(ngrams)), True

    def extract_features(chunk: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for rows, hashes in _char_ngrams(chunk):
            matches = np.flatnonzero(is_selected.take(hashes))
            yield rows[matches], hash_to_column[hashes[matches]]

    for chunk in (texts[chunk_slice] for chunk_slice in chunk_texts(texts)):
        rows, columns, strengths = _saturated_counts(chunk, extract_features(chunk))
        entries = np.rec.fromarrays(
            [columns, np.ceil(strengths * _FULL_STRENGTH)], dtype=_ENTRY_DTYPE
        )
        yield entries, np.searchsorted(rows, np.arange(len(chunk) + 1))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed n-grams and their log-odds weights per unit of strength, with the log-count ratios already applied."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: str | Column = "text") -> Column:
        """Return the probability that the full, untruncated text is toxic. Null or empty text uses only the bias."""

        def compute_margins(entries: np.ndarray, offsets: np.ndarray) -> np.ndarray:
            terms = entries["strength"] * self.weights[entries["column"]]
            return np.bincount(
                expand_runs(np.diff(offsets))[0], terms, len(offsets) - 1
            )

        def predict_toxicity(texts: pa.Array) -> pa.Array:
            margins = np.concatenate(
                [
                    [],
                    *(
                        compute_margins(*rows)
                        for rows in _build_sparse_rows(texts, self.grams)
                    ),
                ]
            )
            return pa.array(_sigmoid(margins + self.bias))

        return map_values(text, predict_toxicity, "double")


def _sum_ngram_weights(batches: Batches) -> Batches:
    """Sum each n-gram's strength over a partition, separately for clean and toxic texts."""
    counts = np.zeros((2, 1 << HASH_BITS))
    for batch in slice_text_batches(batches):
        rows, ngrams, strengths = _saturated_counts(
            batch["text"], _char_ngrams(batch["text"])
        )
        np.add.at(
            counts.ravel(),
            batch["label"].to_numpy()[rows] << HASH_BITS | ngrams,
            strengths,
        )
    seen = np.flatnonzero(counts.any(axis=0))
    # Quantise to integers so the totals do not depend on summation order.
    clean, toxic = np.ceil(counts[:, seen] * _FULL_STRENGTH).astype(np.int64)
    yield pa.record_batch({"gram": seen, "clean": clean, "toxic": toxic})


def _select_significant_ngrams(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the columns of a class-by-n-gram table that are significant by a G-test, and their log-count ratios."""
    totals = counts.sum(axis=1, keepdims=True) + 1.0
    class_shares = totals / totals.sum()
    expected = class_shares * counts.sum(axis=0)
    g_statistic = 2 * (counts * np.log(np.where(counts > 0, counts / expected, 1))).sum(
        axis=0
    )
    significant = np.flatnonzero(g_statistic >= CHI2_CRITICAL_VALUE)
    # Smooth in proportion to class size so rare n-grams are not biased towards the minority class.
    rates = (counts[:, significant] + class_shares) / totals
    return significant, np.log(rates[1] / rates[0])


def _fit_logistic(
    ratios: np.ndarray, penalty: float, _: dict, examples: pa.Table
) -> dict:
    """Fit L1 logistic regression on strengths times ``ratios`` with mini-batch FTRL (follow the regularised leader)."""
    examples = examples.sort_by("place")
    (data, offsets), labels = (
        to_byte_buffer(examples["entries"].combine_chunks()),
        examples["label"].to_numpy(),
    )
    entries = data.view(_ENTRY_DTYPE)
    offsets = offsets // _ENTRY_DTYPE.itemsize
    sizes = np.diff(offsets)
    scales = ratios / _FULL_STRENGTH
    bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    weights, linear_acc, grad_sq_sum = np.zeros((3, len(scales)))
    for step, rows in enumerate(
        np.random.default_rng(0).integers(
            len(labels), size=(_TRAINING_STEPS, _BATCH_ROWS)
        ),
        1,
    ):
        row, entry_index = expand_runs(sizes[rows])
        batch = entries.take(offsets[rows][row] + entry_index)
        columns = batch["column"].astype(np.intp)
        strengths = batch["strength"]
        errors = (
            _sigmoid(
                np.bincount(row, (weights * scales)[columns] * strengths, _BATCH_ROWS)
                + bias
            )
            - labels[rows]
        )
        gradient = (
            np.bincount(columns, errors[row] * strengths, len(scales))
            * scales
            / _BATCH_ROWS
        )
        prev_norm = np.sqrt(grad_sq_sum)
        grad_sq_sum = grad_sq_sum + gradient**2
        linear_acc += (
            np.sqrt(grad_sq_sum) - prev_norm
        ) * weights / _LEARNING_RATE - gradient
        thresholded = np.sign(linear_acc) * np.maximum(
            np.abs(linear_acc) - step * penalty, 0
        )
        weights = _LEARNING_RATE * thresholded / (1 + np.sqrt(grad_sq_sum))
        bias -= _LEARNING_RATE * float(errors.mean())
    return {
        "n_rows": [len(labels)],
        "bias": bias,
        "weights": (weights * scales).tobytes(),
    }


def compute_log_count_ratios(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-grams that discriminate between a sample's labels, and their naive Bayes log-count ratios."""
    counts = map_batches(
        sample, _sum_ngram_weights, "gram long, clean long, toxic long"
    ).groupBy("gram")
    counts = (
        counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .toArrow()
        .sort_by("gram")
    )
    significant, ratios = _select_significant_ngrams(
        np.array([counts["clean"].to_numpy(), counts["toxic"].to_numpy()])
        / _FULL_STRENGTH
    )
    return counts["gram"].to_numpy()[significant], ratios


def train_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = 20_000
) -> ToxicityModel:
    """Train a toxicity model on the documents labelled 0 or 1 in the ``label`` column of ``labels``.

    Uses at most ``max_rows`` labelled documents, untruncated; see ``sample_labelled_documents`` for null and
    duplicate handling. Executors count n-grams, vectorise each text as a sparse row over all significant n-grams,
    and fit on those rows. Only the L1 penalty determines which of them the model keeps. With a single class, every
    text is predicted as that class. With no labelled documents, every text scores 0. Other columns are not read.
    """
    binary_labels = labels.select(
        "doc_id", F.col(label).cast("boolean").cast("int").alias("label")
    )
    sample = sample_labelled_documents(
        docs, binary_labels, "label", max_rows
    ).withColumn("place", F.xxhash64("text"))
    ngrams, ratios = compute_log_count_ratios(sample)

    def vectorize_texts(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            rows = _build_sparse_rows(batch["text"], ngrams)
            packed = [
                from_byte_buffer(
                    entries.view(np.uint8), _ENTRY_DTYPE.itemsize * offsets
                )
                for entries, offsets in rows
            ]
            yield batch.drop_columns("text").append_column(
                "entries", pa.concat_arrays(packed).cast(pa.binary())
            )

    examples = materialize(
        map_batches(sample, vectorize_texts, "label int, place long, entries binary")
    )
    n_examples, n_bytes = examples.agg(
        F.count("*"), F.sum(F.octet_length("entries") + _ENTRY_DTYPE.itemsize)
    ).first()
    if not n_examples:
        return ToxicityModel(ngrams, ratios, -np.inf)
    partitioned = examples.withColumn(
        "part", F.pmod("place", F.lit(math.ceil(n_bytes / PART_BYTES)))
    )
    fit = partial(_fit_logistic, ratios, _L1_PENALTY / n_examples)
    partition_models = apply_per_group(
        partitioned, ["part"], fit, "n_rows long, bias double, weights binary"
    )
    _, n_rows, biases, weights = zip(*sorted(partition_models.collect()))
    weights = np.average(
        [np.frombuffer(buffer) for buffer in weights], axis=0, weights=n_rows
    )
    return ToxicityModel(
        ngrams[weights != 0],
        weights[weights != 0],
        float(np.average(biases, weights=n_rows)),
    )
