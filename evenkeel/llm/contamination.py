"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

A *probe* is a benchmark item, or a sliding window of its words, represented as a set of word shingles. A document
span of the same length contains the probe if it has enough of those shingles. Such a span must include one of the
probe's rarest shingles, its *prefix*, so only prefix shingles are joined (Xiao et al., "Efficient similarity joins
for near duplicate detection", 2008). Words are dictionary-encoded rather than hashed, so results are exact.

The corpus is scanned once, regardless of benchmark size: a span without a benchmark shingle cannot match, so later
stages only process the excerpts around those shingles, in *buckets* of bounded size (the ``lot`` column). Prefixes
are selected by corpus-wide shingle frequency and joined with each bucket's shingles. This routes every probe to only
the buckets that may contain it, where a task filters and verifies the candidates. Both sides remain DataFrames, and
a shingle is joined once per bucket no matter how frequent it is in the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.documents import text_or_empty
from evenkeel.llm.excerpts import SEPARATORS, ShingleBloomFilter, iter_shingles
from evenkeel.llm.tasks import Batches, map_batches
from evenkeel.llm.texts import (
    Words,
    from_byte_buffer,
    expand_runs,
    sizes_to_offsets,
    chunk_by_size,
    slice_text_batches,
)
from evenkeel.runtime import (
    lookup_join,
    materialize,
    repartition_for_compute,
    get_parallelism,
)

BUCKET_BYTES = 2 << 20

_MAX_WORKING_CELLS = 1 << 19
_PASSAGE_TYPE = "struct<start long, end long, item_id string, verbatim boolean>"


@dataclass(frozen=True)
class _MatchConfig:
    window_words: int | None
    containment: float
    shingle_words: int


def _find_in_sorted(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or -1 if it is absent."""
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)


def _pack_ngrams(word_ids: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Pack n-grams of word ids into fixed-width byte strings that can be sorted and compared."""
    return (
        word_ids[starts[:, None] + np.arange(width)]
        .astype(np.int32)
        .view(f"S{4 * width}")[:, 0]
    )


class _Probes:
    """An inverted index of deduplicated probes with one shingle ``width``. ``number_of`` maps each input to its id.

    A probe covers ``n_words`` words from a start offset in the items' words. It is indexed by its prefix: its rarest
    shingles, one more than a matching span may be missing. Prefix shingles absent from the corpus are then dropped.
    """

    def __init__(
        self,
        items: _BenchmarkItems,
        starts: np.ndarray,
        n_words: np.ndarray,
        width: int,
    ):
        input_idx, position = expand_runs(n_words)
        probe_keys = from_byte_buffer(
            items.words[starts[input_idx] + position].view(np.uint8),
            items.words.itemsize * sizes_to_offsets(n_words),
        )
        self.width = width
        self.number_of = probe_keys.dictionary_encode().indices.to_numpy()
        probe_item_pairs = np.unique(
            [self.number_of, np.searchsorted(items.offsets, starts, "right") - 1],
            axis=1,
        )
        self._n_items = np.bincount(probe_item_pairs[0])
        self._items = probe_item_pairs[1]
        self._item_starts = sizes_to_offsets(self._n_items)

        unique_idx = np.unique(self.number_of, return_index=True)[1]
        starts = starts[unique_idx]
        self._lengths = n_words[unique_idx] - width + 1
        self._starts = sizes_to_offsets(self._lengths)
        probe, position = expand_runs(self._lengths)
        self.codes, self._sequences = np.unique(
            _pack_ngrams(items.words, starts[probe] + position, width),
            return_inverse=True,
        )
        self._members, first_idx = np.unique(
            probe * len(self.codes) + self._sequences, return_index=True
        )
        probe = probe[first_idx]
        position = position[first_idx]
        shingle = self._sequences[first_idx]
        sizes = np.bincount(probe)
        frequency = items.frequencies[starts[probe] + position]
        self._needed = np.maximum(
            np.ceil(items.rule.containment * sizes - 1e-9), 1
        ).astype(np.int64)

        prefix = np.lexsort((position, frequency, probe))[
            expand_runs(sizes)[1] <= (sizes - self._needed)[probe]
        ]
        prefix = prefix[frequency[prefix] > 0]
        self._prefix_sizes = np.bincount(probe[prefix], minlength=len(sizes))
        self._prefix_places = position[prefix]
        self._postings = probe[prefix[np.argsort(shingle[prefix], kind="stable")]]
        self._n_postings = np.bincount(shingle[prefix], minlength=len(self.codes))
        self._posting_starts = sizes_to_offsets(self._n_postings)
        self._n_stretches = np.bincount(
            shingle[prefix], self._lengths[probe[prefix]], len(self.codes)
        ).astype(np.int64)

    def prefixes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each prefix shingle, the index of its input probe and its position within that probe."""
        input_idx, prefix_idx = expand_runs(self._prefix_sizes[self.number_of])
        return (
            input_idx,
            self._prefix_places[
                sizes_to_offsets(self._prefix_sizes)[self.number_of[input_idx]]
                + prefix_idx
            ],
        )

    def shingles(self, word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the id of the probe shingle that starts at each document word, or -1 if there is none."""
        in_vocabulary = np.append(word_ids >= 0, np.zeros(self.width, bool))
        starts = np.flatnonzero(
            reduce(
                np.logical_and,
                (
                    in_vocabulary[shift : len(word_ids) + shift]
                    for shift in range(self.width)
                ),
            )
        )
        shingle_ids = _find_in_sorted(
            self.codes, _pack_ngrams(word_ids, starts, self.width)
        )
        starts = starts[shingle_ids >= 0]
        shingle_ids = shingle_ids[shingle_ids >= 0]
        in_bounds = (
            starts + self.width <= offsets[np.searchsorted(offsets, starts, "right")]
        )
        shingles = np.full(len(word_ids), -1, np.int32)
        shingles[starts[in_bounds]] = shingle_ids[in_bounds]
        return shingles

    def _candidates(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield (probe, start, length in shingles) rows for spans passing the prefix, length and positional filters."""
        hit_positions = np.flatnonzero(shingles >= 0)
        for chunk in chunk_by_size(
            self._n_stretches[shingles[hit_positions]], _MAX_WORKING_CELLS
        ):
            hit, posting_idx = expand_runs(
                self._n_postings[shingles[hit_positions[chunk]]]
            )
            position = hit_positions[chunk][hit]
            probe = self._postings[
                self._posting_starts[shingles[position]] + posting_idx
            ]
            doc = np.searchsorted(offsets, position, "right") - 1
            doc_start = offsets[doc]
            doc_end = offsets[doc + 1] - self.width + 1
            length = np.minimum(self._lengths[probe], doc_end - doc_start)
            # Length filter: the document must be long enough. Spans stay within it and cover the hit.
            min_start = np.maximum(position - length + 1, doc_start)
            max_start = np.minimum(position, doc_end - length)
            hit, shift = expand_runs(
                (max_start - min_start + 1) * (length >= self._needed[probe])
            )
            probe = probe[hit]
            start = min_start[hit] + shift
            length = length[hit]
            # Positional filter: enough positions in the span must have a shingle from any of the probes.
            max_overlap = np.searchsorted(
                hit_positions, start + length
            ) - np.searchsorted(hit_positions, start)
            yield np.unique(
                np.column_stack([probe, start, length])[
                    max_overlap >= self._needed[probe]
                ],
                axis=0,
            )

    def _verify(self, shingles: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        probe, start, length = candidates.T
        row, position = expand_runs(length)
        span_shingles = shingles[start[row] + position]
        member_idx = np.where(
            span_shingles >= 0,
            _find_in_sorted(
                self._members, probe[row] * len(self.codes) + span_shingles
            ),
            -1,
        )
        distinct_hits = np.unique(
            (row * len(self._members) + member_idx)[member_idx >= 0]
        )
        is_contained = (
            np.bincount(distinct_hits // len(self._members), minlength=len(probe))
            >= self._needed[probe]
        )
        n_aligned = np.bincount(
            row, span_shingles == self._sequences[self._starts[probe[row]] + position]
        )
        row, item_offset = expand_runs(self._n_items[probe] * is_contained)
        spans = np.column_stack(
            [n_aligned == self._lengths[probe], start, start + length + self.width - 1]
        )
        return np.column_stack(
            [self._items[self._item_starts[probe[row]] + item_offset], spans[row]]
        )

    def matches(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield (item, verbatim, start, end) rows for the half-open word ranges that contain an item's probes."""
        shingles = self.shingles(word_ids, offsets)
        for candidates in self._candidates(shingles, offsets):
            for chunk in chunk_by_size(
                candidates[:, 2] + self._n_items[candidates[:, 0]], _MAX_WORKING_CELLS
            ):
                yield _merged(self._verify(shingles, candidates[chunk]))


def _merged(matches: np.ndarray) -> np.ndarray:
    """Merge overlapping matches that have the same item and verbatim flag."""
    if not len(matches):
        return matches
    item, verbatim, start, end = matches[np.lexsort(matches.T[::-1])].T
    group_offset = (2 * item + verbatim) * (end.max() + 1)
    first_idx = np.flatnonzero(
        np.append(
            True,
            (start + group_offset)[1:]
            >= np.maximum.accumulate(end + group_offset)[:-1],
        )
    )
    return np.column_stack(
        [
            item[first_idx],
            verbatim[first_idx],
            start[first_idx],
            np.maximum.reduceat(end, first_idx),
        ]
    )


def _flatten_lists(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the parent row index of each list element, and the flattened elements."""
    return expand_runs(pc.list_value_length(lists).to_numpy())[0], lists.flatten()


class _BenchmarkItems:
    """A task-local batch of benchmark items: their word ids, and the ``counted`` shingle starting at each word."""

    def __init__(self, items: pa.RecordBatch, rule: _MatchConfig):
        words = Words.of(items["text"], SEPARATORS)
        encoded = words.spelled().dictionary_encode()
        self.rule = rule
        self.vocabulary = encoded.dictionary
        self.words = encoded.indices.to_numpy()
        self.offsets = words.offsets
        self.probe_words = np.minimum(words.counts, rule.window_words or words.counts)
        self.hashes, self.frequencies = np.zeros((2, len(self.words)), np.int64)
        item, shingle_counts = _flatten_lists(items["counted"])
        position, shingle, frequency = (
            field.to_numpy() for field in shingle_counts.flatten()
        )
        (
            self.hashes[self.offsets[item] + position],
            self.frequencies[self.offsets[item] + position],
        ) = (shingle, frequency)

    def probes(
        self, item: np.ndarray, start: np.ndarray
    ) -> Iterator[tuple[np.ndarray, _Probes]]:
        """Yield (input indices, probes) for the given items and start words, in chunks of bounded size."""
        n_words = self.probe_words[item]
        widths = np.minimum(n_words, self.rule.shingle_words)
        for width in np.unique(widths).tolist():
            same_width = np.flatnonzero(widths == width)
            for indices in (
                same_width[chunk]
                for chunk in chunk_by_size(n_words[same_width], _MAX_WORKING_CELLS)
            ):
                yield indices, _Probes(
                    self,
                    self.offsets[item[indices]] + start[indices],
                    n_words[indices],
                    width,
                )


def _emit_shingles(rule: _MatchConfig, batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        for item, position, hashes in iter_shingles(
            Words.of(batch["text"], SEPARATORS), rule.shingle_words
        ):
            yield pa.record_batch(
                {
                    "item": batch["item"].take(item),
                    "place": position,
                    "shingle": hashes.view(np.int64),
                }
            )


def _emit_prefixes(rule: _MatchConfig, batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        items = _BenchmarkItems(batch, rule)
        item, start = expand_runs(np.diff(items.offsets) - items.probe_words + 1)
        for indices, probes in items.probes(item, start):
            input_idx, position = probes.prefixes()
            probe_item = item[indices[input_idx]]
            probe_start = start[indices[input_idx]]
            shingles = items.hashes[items.offsets[probe_item] + probe_start + position]
            yield pa.record_batch(
                {
                    "item": batch["item"].take(probe_item),
                    "start": probe_start,
                    "shingle": shingles,
                }
            )


def _match_passages(
    excerpts: pa.RecordBatch,
    words: Words,
    routed_items: pa.RecordBatch,
    rule: _MatchConfig,
) -> pa.RecordBatch:
    items, (item, starts) = _BenchmarkItems(routed_items, rule), _flatten_lists(
        routed_items["starts"]
    )
    word_ids = pc.index_in(words.spelled(), items.vocabulary).fill_null(-1).to_numpy()
    matches = [np.empty((0, 4), np.int64)]
    for _, probes in items.probes(item, starts.to_numpy()):
        matches.extend(probes.matches(word_ids, words.offsets))
    item, verbatim, start, end = _merged(np.concatenate(matches)).T
    excerpt = np.searchsorted(words.offsets, start, "right") - 1
    doc_offset = words.offsets[excerpt] - excerpts["first_word"].to_numpy()[excerpt]
    fields = [
        start - doc_offset,
        end - doc_offset,
        routed_items["item_id"].take(item),
        verbatim > 0,
    ]
    passages = pa.StructArray.from_arrays(
        fields, ["start", "end", "item_id", "verbatim"]
    )
    return pa.record_batch(
        {"document": excerpts["document"].take(excerpt), "passage": passages}
    )


def _search_buckets(rule: _MatchConfig, batches: Batches) -> Batches:
    """Buffer each bucket's excerpts and stream its items against them. Rows must be sorted by ``turn``."""

    def split_by_sort_key(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        boundaries = np.flatnonzero(
            np.diff(batch["turn"].to_numpy(), prepend=-1, append=-1)
        )
        return (batch[start:end] for start, end in pairwise(boundaries))

    segments = (segment for batch in batches for segment in split_by_sort_key(batch))
    for sort_key, group in groupby(
        segments, lambda segment: segment["turn"][0].as_py()
    ):
        if sort_key % 2 == 0:
            excerpts = pa.concat_batches(group)
            words = Words.of(excerpts["text"], SEPARATORS)
        else:
            yield from (
                _match_passages(excerpts, words, routed_items, rule)
                for routed_items in slice_text_batches(group)
            )


def _route_items_to_buckets(
    items: DataFrame, excerpts: DataFrame, rule: _MatchConfig
) -> DataFrame:
    """Replicate each item to every bucket that has one of its prefix shingles, with the ``starts`` of those probes."""
    bucket_shingles = materialize(
        excerpts.select("lot", F.explode("shingles").alias("shingle"))
        .groupBy("lot", "shingle")
        .count()
    )
    frequencies = bucket_shingles.groupBy("shingle").agg(
        F.sum("count").alias("frequency")
    )
    shingles = map_batches(
        items, partial(_emit_shingles, rule), "item long, place long, shingle long"
    )
    shingle_counts = lookup_join(shingles, frequencies, ["shingle"], ["item"]).groupBy(
        "item"
    )
    shingle_counts = shingle_counts.agg(
        F.collect_list(F.struct("place", "shingle", "frequency")).alias("counted")
    )
    candidate_items = materialize(items.join(shingle_counts, "item"))
    prefixes = map_batches(
        candidate_items,
        partial(_emit_prefixes, rule),
        "item long, start long, shingle long",
    )
    routes = (
        prefixes.join(bucket_shingles, "shingle")
        .groupBy("item", "lot")
        .agg(F.collect_set("start").alias("starts"))
    )
    return routes.join(candidate_items, "item").drop("item")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int | None = None,
    containment: float = 0.8,
    shingle_words: int = 5,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the sorted ``passages`` that match ``benchmark`` for each document.

    ``benchmark`` has the columns ``item_id`` and ``text``. Words are split on non-alphanumeric ASCII, with A-Z
    lowercased. Each window of ``window_words`` consecutive words in an item is a probe; a shorter item, or every item
    if it is None, is a single probe. A span must contain at least the fraction ``containment`` of a probe's shingles.

    A passage merges an item's overlapping spans, from word ``start`` to ``end`` (exclusive), and has its ``item_id``
    as a string. Passages that match the item word for word are flagged ``verbatim`` and listed separately.

    Longer shingles produce fewer excerpts, while shorter ones are more robust to edits. ``bucket_bytes`` only affects
    partitioning. Null texts and texts without words match nothing, on either side, and texts are never truncated. Null
    ids are reported as null. Rows with the same id and text are deduplicated. Other columns are not read.
    """
    if (
        not 0 < containment <= 1
        or shingle_words < 1
        or (window_words is not None and window_words < 1)
    ):
        raise ValueError(
            "containment must lie above 0 and up to 1, and windows and shingles have at least one word."
        )
    rule = _MatchConfig(
        window_words, containment, min(shingle_words, window_words or shingle_words)
    )
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().cast("binary").alias("text")
    ).distinct()
    items = materialize(items.withColumn("item", F.monotonically_increasing_id()))
    bloom_filter = ShingleBloomFilter.of(items, rule.shingle_words)
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty(),
    )
    doc_excerpts = materialize(
        bloom_filter.excerpts(texts, reach=window_words or bloom_filter.most_words)
    )
    doc_key = F.struct("doc_id", "text_hash", "n_words").alias("document")
    excerpts = doc_excerpts.select(doc_key, F.inline("excerpts"))

    n_bytes = excerpts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(
        get_parallelism(docs.sparkSession), math.ceil(n_bytes / bucket_bytes)
    )
    excerpts = excerpts.withColumn(
        "lot", F.pmod(F.xxhash64("document", "first_word"), F.lit(n_buckets))
    )
    sides = [excerpts.drop("shingles"), _route_items_to_buckets(items, excerpts, rule)]
    excerpt_side, item_side = (
        df.withColumn("turn", 2 * F.col("lot") + side) for side, df in enumerate(sides)
    )
    buckets = repartition_for_compute(
        excerpt_side.unionByName(item_side, allowMissingColumns=True), "lot"
    ).sortWithinPartitions("turn")
    schema = f"{buckets.select('document').schema.toDDL()}, passage {_PASSAGE_TYPE}"
    matches = map_batches(buckets, partial(_search_buckets, rule), schema)
    passages = matches.unionByName(
        doc_excerpts.select(doc_key), allowMissingColumns=True
    )
    doc_passages = passages.groupBy("document").agg(
        F.sort_array(F.collect_set("passage")).alias("passages")
    )
    return doc_passages.select("document.doc_id", "document.n_words", "passages")
