"""Word shingling and fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from evenkeel.llm.texts import (
    GOLDEN_RATIO_64,
    Words,
    expand_runs,
    mix64,
    sizes_to_offsets,
)

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair at the threshold shares no band with probability ``(1 - threshold ** band_size) ** bands``: 2.5e-7
    with the defaults, and 7e-10 at a similarity of 0.8. ``screen_risk`` bounds the probability that such a pair
    is filtered out before comparison because its sketches match in too few bins.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 40
    band_size: int = 4
    screen_risk: float = 1e-8

    @property
    def n_bins(self) -> int:
        return self.bands * self.band_size

    def least_agreement(self) -> int:
        """Return the minimum number of matching bins to require, for a false negative rate within ``screen_risk``."""
        n, threshold = self.n_bins, self.percent / 100
        cdf = accumulate(
            math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k)
            for k in range(n + 1)
        )
        return sum(probability <= self.screen_risk for probability in cdf)


def extract_shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ``width``-word shingles, ASCII-lowercased. Shorter texts have one, or none if wordless."""
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 64-bit hash of each shingle (see ``extract_shingles``), sorted by row and hash."""
    words = Words.of(texts)
    word_counts = words.counts
    # Zero-pad each text so that one with fewer than ``width`` words still produces a single shingle.
    pad_offsets = np.arange(len(texts)) * width
    padded_hashes = np.zeros(words.offsets[-1] + (len(texts) + 1) * width, np.uint64)
    padded_hashes[
        np.arange(words.offsets[-1]) + np.repeat(pad_offsets, word_counts)
    ] = words.hashes()
    window_hashes = padded_hashes[:-width]
    for shift in range(1, width):
        window_hashes = (
            window_hashes ^ (window_hashes >> 29)
        ) * GOLDEN_RATIO_64 + padded_hashes[shift : shift - width]

    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    row_indices, positions = expand_runs(shingle_counts)
    hashes = window_hashes[(words.offsets[:-1] + pad_offsets)[row_indices] + positions]
    for start, end in pairwise(sizes_to_offsets(shingle_counts)):
        hashes[start:end].sort()
    is_distinct = (positions == 0) | (hashes != np.roll(hashes, 1))
    return row_indices[is_distinct], hashes[is_distinct]


def compute_fast_sketches(
    row_indices: np.ndarray, hashes: np.ndarray, n_rows: int, n_bins: int
) -> np.ndarray:
    """Sketch each row's set. Two sketches match in a bin with probability equal to the sets' Jaccard similarity.

    Each of the first ``n_bins`` rounds hashes every element to a bin and a value, and a bin keeps the minimum
    value from the earliest round that hits it. Each of the next ``n_bins`` rounds assigns all elements to one
    bin, so no bin stays empty. A row is skipped once all its bins are filled, which takes one round for large sets.
    """
    sketches = np.full((n_rows, n_bins), _EMPTY_BIN)
    round_bits = (2 * n_bins).bit_length()
    for round_idx, seed in enumerate(
        mix64(np.arange(1, 2 * n_bins + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
    ):
        if not len(row_indices):
            break
        round_hashes = mix64(hashes ^ seed)
        bins = (
            ((round_hashes & 0xFFFFFFFF) * n_bins >> 32).view(np.int64)
            if round_idx < n_bins
            else round_idx - n_bins
        )
        np.minimum.at(
            sketches.ravel(),
            row_indices * n_bins + bins,
            round_hashes >> round_bits | round_idx << (64 - round_bits),
        )
        row_starts = np.flatnonzero(np.diff(row_indices, prepend=-1))
        has_empty_bin = np.repeat(
            sketches[row_indices[row_starts]].max(axis=1) == _EMPTY_BIN,
            np.diff(row_starts, append=len(row_indices)),
        )
        row_indices = row_indices[has_empty_bin]
        hashes = hashes[has_empty_bin]
    return sketches


def compute_band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH key per band of each sketch. Values are salted with their bin index, so bands don't share keys."""
    salted_hashes = mix64(
        sketches + np.arange(sketches.shape[1], dtype=np.uint64) * GOLDEN_RATIO_64
    )
    return salted_hashes.reshape(len(sketches), n_bands, -1).sum(axis=2).view(np.int64)
