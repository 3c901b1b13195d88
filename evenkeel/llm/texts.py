"""Words and character n-grams of many texts at once, as NumPy arrays inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
# N-grams are hashed for so many characters at a time, and counted in so many such lots, however long a text is.
CHARACTERS_AT_ONCE, _LOTS_AT_ONCE = 1 << 16, 64
WHITE_SPACE = b" \t\n\x0b\x0c\r"

# A row counts for at least this much, which bounds the rows of a slice as well as its bytes.
_ROW_BYTES = 256
# The constants of the SplitMix64 generator, and the 32-bit golden ratio for multiplicative hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where runs of these sizes begin when laid end to end, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of runs of these sizes, its run and its place in that run."""
    run = np.repeat(np.arange(len(sizes)), sizes)
    return run, np.arange(len(run)) - sizes_to_offsets(sizes)[run]


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into stretches whose sizes add up to ``limit`` at most. A larger element stands alone."""
    bounds, first = sizes_to_offsets(sizes), 0
    while first < len(sizes):
        end = max(
            first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        )
        yield slice(first, end)
        first = end


def chunk_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Stretches of whole texts of about ``limit`` bytes."""
    return chunk_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, limit
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about ``limit`` bytes of ``text``, so that working arrays stay small."""
    for batch in batches:
        for rows in chunk_texts(batch["text"], limit):
            yield batch[rows]


def as_bytes(texts: pa.Array) -> pa.Array:
    """The UTF-8 bytes of the texts, with null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets of the texts in them."""
    texts = as_bytes(texts)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of ``laid_out``, without a copy."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _pad_with_spaces(texts: pa.Array) -> pa.Array:
    space = pa.scalar(b" ", pa.large_binary())
    nothing = pa.scalar(b"", pa.large_binary())
    return pc.binary_join_element_wise(space, as_bytes(texts), space, nothing)


@dataclass(frozen=True)
class Words:
    """The words of several texts. Text ``i`` has the words from ``offsets[i]`` up to ``offsets[i + 1]``."""

    data: bytes
    in_word: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = True
    ) -> Words:
        """Split at ASCII ``separators``, which must include the space. ``lower`` folds A-Z only."""
        data, offsets = to_byte_buffer(_pad_with_spaces(texts))
        # The spaces at the end let every word be read in whole blocks of eight bytes.
        data = (data.tobytes().lower() if lower else data.tobytes()) + b" " * 8
        in_word = np.frombuffer(
            data.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = edges[::2].copy()
        return cls(
            data,
            in_word,
            starts,
            edges[1::2] - starts,
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spelled(self) -> pa.Array:
        """Each word's bytes."""
        return from_byte_buffer(
            np.frombuffer(self.data, np.uint8)[self.in_word],
            sizes_to_offsets(self.lengths),
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        n_blocks = (self.lengths + 7) >> 3
        word, place = expand_runs(n_blocks)
        at_every_byte = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        surplus_bits = 8 * np.maximum(8 * place + 8 - self.lengths[word], 0)
        blocks = at_every_byte[self.starts[word] + 8 * place] << surplus_bits.view(
            np.uint64
        )
        sums = np.cumsum(
            mix64(
                blocks
                + (64 * place + surplus_bits + 1).view(np.uint64) * GOLDEN_RATIO_64
            )
        )
        return np.diff(sums[np.cumsum(n_blocks) - 1], prepend=np.uint64(0))


def hash_char_ngrams(
    texts: pa.Array, sizes: range, bits: int, lower: bool, within_words: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """In lots of bounded size, the row and the hash below ``2 ** bits`` of every run of ``sizes`` characters.

    White space reads as a space, and a text has one at both ends. With ``within_words`` a space may only
    be a run's first or last character, where it marks the edge of a word.
    """
    decoded = [
        text.decode(errors="replace") for text in _pad_with_spaces(texts).to_pylist()
    ]
    decoded = [text.lower() for text in decoded] if lower else decoded
    all_points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
    all_rows = np.repeat(
        np.arange(len(decoded), dtype=np.uint32), [len(text) for text in decoded]
    )
    for start in range(0, len(all_points), CHARACTERS_AT_ONCE):
        stretch = slice(start, start + CHARACTERS_AT_ONCE + sizes.stop)
        points = np.maximum(all_points[stretch], ord(" "))
        rows = all_rows[stretch]
        hashes = points * _GOLDEN_RATIO_32
        whole = np.ones(len(points), bool)
        for size in range(2, sizes.stop):
            hashes = (
                (hashes ^ (hashes >> 15))[:-1] + points[size - 1 :]
            ) * _GOLDEN_RATIO_32
            whole = whole[:-1] & (rows[size - 1 :] == rows[: len(hashes)])
            if within_words and size > 2:
                whole &= points[size - 2 : -1] != ord(" ")
            if size in sizes:
                places = np.flatnonzero(whole[:CHARACTERS_AT_ONCE])
                yield rows.take(places), hashes.take(places) >> (32 - bits)


def count_features(
    features: Iterator[tuple[np.ndarray, np.ndarray]], bits: int
) -> tuple[np.ndarray, ...]:
    """The distinct pairs of row and hash, in that order, and how often each occurs."""
    keys, counts = np.zeros((2, 0), np.int64)
    while lots := list(islice(features, _LOTS_AT_ONCE)):
        more = np.concatenate(
            [rows.astype(np.int64) << bits | hashes for rows, hashes in lots]
        )
        more, n_more = np.unique(
            more.astype(np.min_scalar_type(more.max(initial=0))), return_counts=True
        )
        if len(keys):
            more, places = np.unique(
                np.concatenate([keys, more.astype(np.int64)]), return_inverse=True
            )
            n_more = np.bincount(places, np.concatenate([counts, n_more])).astype(
                np.int64
            )
        keys, counts = more.astype(np.int64), n_more
    return keys >> bits, keys & ((1 << bits) - 1), counts
