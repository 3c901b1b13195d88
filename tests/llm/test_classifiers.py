"""Test that both text classifiers match reference implementations, learn synthetic patterns and handle edge cases."""

import math
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from evenkeel.llm import quality, toxicity
from evenkeel.llm.documents import sample_labelled_documents
from evenkeel.llm.quality import QualityModel, train_quality
from evenkeel.llm.texts import GOLDEN_RATIO_64, Words, mix64
from evenkeel.llm.toxicity import compute_log_count_ratios, train_toxicity
from evenkeel.operators.rows import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, table

LABELS_SCHEMA = "doc_id long, mark int"
# Made-up insults.
TOXIC_WORDS = ["Grobnik", "snarfle", "blörg"]


def rude(no):
    words = random_text(no, 30 + no % 200).split()
    rng = random.Random(no)
    for _ in range(2 + len(words) // 60):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(TOXIC_WORDS) + rng.choice(["", "s", "ish"]),
        )
    return " ".join(words)


def junk(no):
    words = random_text(no, 20 + no % 100).split()
    return [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(word for word in words[:6] for _ in range(12)),
    ][no % 3]


def scores(model, docs):
    return dict(docs.select("doc_id", model.score()).collect())


@pytest.mark.parametrize(
    ("train", "marked", "mark"), [(train_toxicity, rude, 1), (train_quality, junk, 0)]
)
def test_held_out_accuracy_with_noisy_labels(spark, train, marked, mark):
    true_labels = [mark if i % 5 == 0 else 1 - mark for i in range(900)]
    texts = [
        marked(i) if label == mark else random_text(i, 20 + i % 200)
        for i, label in enumerate(true_labels)
    ]
    docs = documents(
        spark,
        [
            *texts,
            *EDGE_CASE_TEXTS,
            random_text(0, 200_000),
            " ".join(map(marked, range(0, 3000, 3))),
        ],
    )
    labels = [
        (i, 1 - label if i % 97 == 0 else label)
        for i, label in enumerate(true_labels[:600])
    ]
    labels = create_local_df(
        spark, [*labels, labels[1], (2, None), (None, 1)], LABELS_SCHEMA
    )

    actual = scores(train(docs, labels, "mark"), docs)
    assert sum((actual[i] >= 0.5) == true_labels[i] for i in range(600, 900)) >= 291
    assert all(0 <= score <= 1 for score in actual.values())
    assert actual[900] == actual[901]
    assert [round(actual[len(actual) - offset]) for offset in (2, 1)] == [
        1 - mark,
        mark,
    ]
    assert scores(
        train(docs.repartition(5), labels, "mark"), docs.coalesce(1)
    ) == pytest.approx(actual, abs=1e-12)


@pytest.mark.parametrize(
    ("train", "unlearned"), [(train_toxicity, 0.0), (train_quality, 0.5)]
)
def test_handles_empty_labels_single_class_and_empty_corpus(spark, train, unlearned):
    docs = table(spark, [(1, None), (1, None), (2, "a b c"), (None, "d")])
    labels = create_local_df(spark, [(1, 1)], LABELS_SCHEMA)
    assert set(scores(train(docs, labels.limit(0), "mark"), docs).values()) == {
        unlearned
    }
    assert all(
        score > 0.5 for score in scores(train(docs, labels, "mark"), docs).values()
    )
    assert scores(train(table(spark, []), labels, "mark"), table(spark, [])) == {}


def test_sample_is_bounded_and_drawn_from_existing_documents(spark):
    labels = create_local_df(spark, [(i, i % 2) for i in range(5000)], LABELS_SCHEMA)
    sample, repartitioned_sample = (
        sample_labelled_documents(
            documents(spark, map(str, range(900)), n), labels, "mark", 50
        ).collect()
        for n in (1, 4)
    )
    assert sample == repartitioned_sample
    assert len(sample) == 50
    assert all(int(row.text) % 2 == row.label for row in sample)


@cache
def gram_hash(gram, bits):
    value = 0
    for character in gram:
        value = ((value ^ value >> 15) + max(ord(character), 32)) * 0x9E3779B1 % 2**32
    return value >> (32 - bits)


def char_ngrams(text, sizes):
    return [text[i : i + size] for size in sizes for i in range(len(text) - size + 1)]


def reference_ngram_weights(text):
    counts = Counter(
        gram_hash(gram, 21)
        for gram in char_ngrams(f" {text or ''} ".lower(), range(3, 7))
    )
    return {
        gram: count / (count + 1 + len((text or "").encode()) / 2000)
        for gram, count in counts.items()
    }


def test_toxicity_ratios_and_scores_match_reference_without_ngram_limit(
    spark, monkeypatch
):
    # Toxic texts use a separate synthetic vocabulary, which yields thousands of discriminative n-grams.
    rng = random.Random(0)
    toxic_vocab = ["".join(rng.choices("abcdefghijklmnö", k=9)) for _ in range(250)]
    texts = [
        (
            random_text(i, 60)
            if i % 4
            else " ".join([random_text(i, 20), *rng.choices(toxic_vocab, k=40)])
        )
        for i in range(500)
    ]
    docs = documents(spark, texts + EDGE_CASE_TEXTS)
    labels = create_local_df(
        spark, [(i, int(i % 4 == 0)) for i in range(400)], LABELS_SCHEMA
    )
    counts = defaultdict(lambda: np.zeros(2))
    for i, text in enumerate(texts[:400]):
        for gram, weight in reference_ngram_weights(text).items():
            counts[gram][int(i % 4 == 0)] += weight
    totals = sum(counts.values()) + 1
    priors = totals / totals.sum()

    def g_statistic(observed):
        return 2 * sum(
            count * math.log(count / (prior * observed.sum()))
            for count, prior in zip(observed, priors)
            if count
        )

    ratios = dict(
        zip(
            *compute_log_count_ratios(
                sample_labelled_documents(docs, labels, "mark", 400)
            )
        )
    )
    # Each task rounds its sums up to a multiple of 1/255, which can push a borderline n-gram across the significance threshold.
    assert {
        gram for gram, observed in counts.items() if g_statistic(observed) > 4.1
    } <= ratios.keys()
    assert ratios.keys() <= {
        gram for gram, observed in counts.items() if g_statistic(observed) > 3.6
    }
    assert len(ratios) > 5000
    expected_ratios = [
        np.diff(np.log((counts[gram] + priors) / totals))[0] for gram in ratios
    ]
    assert list(ratios.values()) == pytest.approx(expected_ratios, abs=0.02)

    model = train_toxicity(docs, labels, "mark")
    weights = dict(zip(model.grams, model.weights))
    actual = scores(model, docs)
    assert weights.keys() < ratios.keys()
    for i, text in list(enumerate(texts + EDGE_CASE_TEXTS))[400:]:
        margin = sum(
            weights.get(gram, 0) * math.ceil(255 * value)
            for gram, value in reference_ngram_weights(text).items()
        )
        assert actual[i] == pytest.approx(1 / (1 + math.exp(-margin - model.bias)))
    assert all((actual[i] > 0.5) == (i % 4 == 0) for i in range(400, 500))

    monkeypatch.setattr(toxicity, "PART_BYTES", 600_000)
    partitioned_scores = scores(train_toxicity(docs, labels, "mark"), docs)
    assert min(partitioned_scores[i] for i in range(400, 500, 4)) > 10 * max(
        partitioned_scores[i] for i in range(400, 500) if i % 4
    )


def reference_features(text):
    words = [
        word
        for word in "".join(max(character, " ") for character in text or "").split(" ")
        if word
    ]
    hashes = [
        Words.of(pa.array([word]), lower=False).hashes()
        for word in (text or "").encode().split()
    ]
    bigrams = [
        mix64(second - first + GOLDEN_RATIO_64) for first, second in pairwise(hashes)
    ]
    subwords = [
        gram_hash(gram, 17)
        for word in words
        for gram in char_ngrams(f" {word} ", range(3, 6))
    ]
    return [0, *(int(hashed[0] >> 47) for hashed in hashes + bigrams), *subwords]


def predict_probabilities(model, features):
    exp_logits = np.exp(model.classes @ model.embeddings[features].mean(axis=0))
    return exp_logits / exp_logits.sum()


def test_quality_score_is_softmax_of_averaged_embeddings(spark):
    rng = np.random.default_rng(0)
    texts = [*EDGE_CASE_TEXTS, *map(junk, range(6)), random_text(0, 300), "la la"]
    model = QualityModel(rng.normal(size=(1 << 17, 4)), rng.normal(0, 3, (2, 4)))
    expected = {
        doc_id: predict_probabilities(model, reference_features(text))[1]
        for doc_id, text in enumerate(texts)
    }
    assert scores(model, documents(spark, texts)) == pytest.approx(expected)


def test_quality_sgd_step_matches_numerical_gradient():
    rng = np.random.default_rng(0)
    features = [0, 2, 2, 2, 5]
    model = QualityModel(rng.normal(size=(6, 3)), rng.normal(size=(2, 3)))

    def numerical_gradient(parameters):
        gradient = np.zeros_like(parameters)
        for index in np.ndindex(parameters.shape):
            for delta in 1e-6, -1e-6:
                parameters[index] += delta
                gradient[index] -= math.log(
                    predict_probabilities(model, features)[1]
                ) / (2 * delta)
                parameters[index] -= delta
        return gradient

    feature_weights = np.array([0.2, 0.6, 0.2])
    expected_embeddings = model.embeddings - 0.1 / (
        feature_weights @ feature_weights
    ) * numerical_gradient(model.embeddings)
    expected_classes = model.classes - 0.1 * numerical_gradient(model.classes)
    quality._step(model, np.array([0, 2, 5]), feature_weights, label=1, rate=0.1)
    assert (model.embeddings, model.classes) == (
        pytest.approx(expected_embeddings),
        pytest.approx(expected_classes),
    )
