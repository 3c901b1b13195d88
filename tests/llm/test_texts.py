"""Test vectorised word splitting, n-grams and shingles against pure Python implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from evenkeel.llm.sketches import (
    SimilarityConfig,
    compute_fast_sketches,
    hash_shingles,
    extract_shingles,
)
from evenkeel.llm.texts import Words, hash_char_ngrams, count_features, chunk_by_size

PIECES = [
    " ",
    " ",
    " ",
    "\n",
    "\x0b",
    "\x00",
    "a",
    "A",
    "b",
    "é",
    "É",
    "\u00a0",
    "😀",
    "abcdefgh",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(PIECES), max_size=40).map("".join),
    min_size=1,
    max_size=6,
)


@settings(deadline=None)
@given(TEXTS)
def test_splits_and_hashes_words(texts):
    expected = [(text or "").encode().lower().split() for text in texts]
    words = Words.of(pa.array(["ahead", *texts], pa.string())[1:])
    tokens = words.spelled().to_pylist()
    hashes = words.hashes().tolist()
    assert tokens == [word for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert (
        len(set(zip(tokens, hashes, strict=True)))
        == len(set(tokens))
        == len(set(hashes))
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashing_preserves_set_overlap(texts, width):
    rows, hashes = hash_shingles(pa.array(texts, pa.string()), width)
    expected = [extract_shingles((text or "").encode(), width) for text in texts]
    hashed = [hashes[rows == row].tolist() for row in range(len(texts))]
    assert list(map(len, hashed)) == list(map(len, expected))
    assert [len(set(doc_hashes) & set(hashed[0])) for doc_hashes in hashed] == [
        len(shingles & expected[0]) for shingles in expected
    ]


@settings(deadline=None)
@given(TEXTS, st.booleans())
def test_char_ngrams_do_not_cross_text_boundaries(texts, within_words):
    ((rows, hashes),) = hash_char_ngrams(
        pa.array(texts, pa.string()), range(4, 5), 32, False, within_words
    )
    padded = [re.sub(r"[\x00-\x20]", " ", f" {text or ''} ") for text in texts]
    ngrams = [
        (row, text[i : i + 4])
        for row, text in enumerate(padded)
        for i in range(len(text) - 3)
    ]
    ngrams = [
        (row, ngram)
        for row, ngram in ngrams
        if not (within_words and " " in ngram[1:-1])
    ]
    assert rows.tolist() == [row for row, _ in ngrams]
    assert len(
        {(ngram, ngram_hash) for (_, ngram), ngram_hash in zip(ngrams, hashes)}
    ) == len({ngram for _, ngram in ngrams})


def test_feature_counts_are_independent_of_chunk_size(monkeypatch):
    texts = pa.array(["ab é😀 abab " * 40, None, "x", "ba" * 99])
    expected = count_features(hash_char_ngrams(texts, range(3, 7), 21, True, True), 21)
    monkeypatch.setattr("evenkeel.llm.texts.CHARACTERS_AT_ONCE", 5)
    assert np.array_equal(
        count_features(hash_char_ngrams(texts, range(3, 7), 21, True, True), 21),
        expected,
    )


def test_chunks_are_bounded_and_cover_all_rows():
    assert [
        (chunk.start, chunk.stop)
        for chunk in chunk_by_size(np.array([2, 3, 9, 0, 5, 1]), 5)
    ] == [(0, 2), (2, 3), (3, 5), (5, 6)]


def test_sketches_are_dense_unbiased_and_low_variance():
    rng = np.random.default_rng(0)
    n_pairs = 400
    config = SimilarityConfig()
    for n_common, n_extra in (3, 1), (30, 10), (900, 300):
        elements = rng.integers(
            2**64, size=(n_pairs, n_common + n_extra), dtype=np.uint64
        )
        left, right = (
            compute_fast_sketches(
                np.repeat(np.arange(n_pairs), size),
                elements[:, :size].ravel(),
                n_pairs,
                config.n_bins,
            )
            for size in (n_common, n_common + n_extra)
        )
        matching_bins = (left == right).sum(axis=1)
        assert left.max() < np.iinfo(np.uint64).max
        assert abs(matching_bins.mean() / config.n_bins - 0.75) < 0.01
        assert matching_bins.var() < 1.1 * config.n_bins * 0.75 * 0.25
        assert matching_bins.min() > config.least_agreement()
