"""Reduce a corpus, in a single scan, to the excerpts around word shingles that occur in another table."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.tasks import Batches, map_batches, map_values
from evenkeel.llm.texts import GOLDEN_RATIO_64, Words, expand_runs, slice_text_batches

# All non-alphanumeric ASCII bytes.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Maximum Bloom filter size in 64-bit cells. A fuller filter has more false positives, but never false negatives.
MAX_FILTER_CELLS = 1 << 22
_BITS_PER_SHINGLE = 4


def _runs(words: Words, max_width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width up to ``max_width`` with the rolling hash of the n-gram of that width starting at each word."""
    word_hashes = ngram_hashes = words.hashes()
    for width in range(1, max_width + 1):
        yield width, ngram_hashes
        ngram_hashes = (ngram_hashes ^ (ngram_hashes >> 29))[
            :-1
        ] * GOLDEN_RATIO_64 + word_hashes[width:]


def _bloom_cell_indices(hashes: np.ndarray, n_cells: int) -> np.ndarray:
    return ((hashes >> 32) * n_cells >> 32).view(np.int64)


def _bloom_bit_masks(hashes: np.ndarray) -> np.ndarray:
    return reduce(
        np.bitwise_or, (1 << (hashes >> 6 * i & 63) for i in range(_BITS_PER_SHINGLE))
    ).view(np.int64)


def iter_shingles(
    words: Words, shingle_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield every shingle's text index, position and hash, by width. A text with too few words is a single shingle."""
    for width, hashes in _runs(words, shingle_words):
        text_idx, position = expand_runs(
            (words.counts - width + 1)
            * (np.minimum(words.counts, shingle_words) == width)
        )
        yield text_idx, position, hashes[words.offsets[text_idx] + position]


def _emit_filter_entries(shingle_words: int, n_cells: int, batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        for _, _, hashes in iter_shingles(
            Words.of(batch["text"], SEPARATORS), shingle_words
        ):
            yield pa.record_batch(
                {
                    "cell": _bloom_cell_indices(hashes, n_cells),
                    "bits": _bloom_bit_masks(hashes),
                }
            )


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(Words.of(texts, SEPARATORS).counts)


@dataclass(frozen=True)
class ShingleBloomFilter:
    """A Bloom filter of word shingles with the given ``widths``. ``most_words`` is the longest text's word count."""

    cells: np.ndarray
    widths: list[int]
    most_words: int

    @classmethod
    def of(cls, texts: DataFrame, shingle_words: int) -> ShingleBloomFilter:
        """Build a filter from ``texts``. A text with fewer than ``shingle_words`` words is a single shorter shingle."""
        word_counts = texts.select(map_values("text", _count_words, "long").alias("n"))
        widths = F.collect_set(
            F.when(F.col("n") > 0, F.least("n", F.lit(shingle_words)))
        )
        n_words, max_words, widths = word_counts.agg(
            F.sum("n"), F.max("n"), widths
        ).first()
        cells = np.zeros(min(8 * (n_words or 1), MAX_FILTER_CELLS), np.int64)
        entries = map_batches(
            texts,
            partial(_emit_filter_entries, shingle_words, len(cells)),
            "cell long, bits long",
        )
        nonzero_cells = (
            entries.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
        )
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        return cls(cells, widths, max_words or 0)

    def _hits(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted start positions of the n-grams that pass the filter, and their hashes."""
        hits = [np.zeros((2, 0), np.int64)]
        for width, hashes in _runs(words, max(self.widths, default=0)):
            if width in self.widths:
                cell_bits = self.cells.take(
                    _bloom_cell_indices(hashes, len(self.cells))
                )
                positions = np.flatnonzero(cell_bits)
                positions = positions[
                    _bloom_bit_masks(hashes[positions]) & ~cell_bits[positions] == 0
                ]
                hits.append(np.array([positions, hashes[positions].view(np.int64)]))
        hits = np.hstack(hits)
        return tuple(hits[:, np.argsort(hits[0], kind="stable")])

    def _cut(self, reach: int, batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            words = Words.of(batch["text"], SEPARATORS)
            hits, hashes = self._hits(words)
            rows = np.searchsorted(words.offsets, hits, "right") - 1
            starts = np.maximum(hits - reach, words.offsets[rows])
            ends = np.minimum(hits + reach, words.offsets[rows + 1])
            is_new_excerpt = starts >= np.append(0, ends)[:-1]
            rows = rows[is_new_excerpt]
            starts = starts[is_new_excerpt]
            last_words = ends[np.roll(is_new_excerpt, -1)] - 1
            spans = zip(
                words.starts[starts],
                words.starts[last_words] + words.lengths[last_words],
            )
            fields = [
                starts - words.offsets[rows],
                pa.array([words.data[slice(*span)] for span in spans], pa.binary()),
            ]
            fields.append(
                pa.ListArray.from_arrays(
                    np.flatnonzero(np.append(is_new_excerpt, True)).astype(np.int32),
                    hashes,
                )
            )
            excerpts = pa.StructArray.from_arrays(
                fields, ["first_word", "text", "shingles"]
            )
            excerpts = pa.ListArray.from_arrays(
                np.searchsorted(rows, range(len(batch) + 1)).astype(np.int32), excerpts
            )
            yield batch.drop_columns("text").append_column(
                "n_words", words.counts
            ).append_column("excerpts", excerpts)

    def excerpts(self, docs: DataFrame, reach: int) -> DataFrame:
        """Replace ``text`` with ``n_words`` and ``excerpts`` covering all words within ``reach`` of a shingle's start.

        Excerpts do not overlap. Each has its ``text`` with A-Z lowercased, the index of its ``first_word``, and the
        hashes of all its ``shingles`` that passed the filter.
        """
        added_schema = "n_words long, excerpts array<struct<first_word long, text binary, shingles array<long>>>"
        return map_batches(
            docs,
            partial(self._cut, reach),
            f"{docs.drop('text').schema.toDDL()}, {added_schema}",
        )
