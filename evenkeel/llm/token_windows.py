"""Task-local, window-by-window alignment of two tokenisations of the same bytes.

An *anchor* is a byte offset at which both tokenisations end a token and start a space-prefixed one.
No link or group crosses an anchor, so the window between two anchors, usually one word, can be aligned
independently. Windows repeat often, so their alignments are cached by token ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from evenkeel.llm.texts import (
    GOLDEN_RATIO_64,
    from_byte_buffer,
    to_byte_buffer,
    mix64,
    sizes_to_offsets,
)

# The cache is cleared when it exceeds this many windows, or this many bytes of windows and alignments.
MEMO_WINDOWS, MEMO_BYTES = 200_000, 32 << 20
MEMO_SLOT_BITS = 20
# An id pair is packed into one integer, with the second id in this many low bits.
ID_BITS = 22
# Bit flags marking a link as the last one of its A token or of its B token.
CLOSES_A, CLOSES_B = 1, 2

_ID_BYTES = 4
_SENTINEL_ID = pa.scalar(b"\xff" * _ID_BYTES, pa.large_binary())


class Vocabulary:
    """Lookup tables indexed by token id. In group notation, ``terminator`` follows this side's last id."""

    def __init__(self, token_bytes: Sequence[bytes], terminator: str):
        if len(token_bytes) > 1 << ID_BITS:
            raise ValueError(
                f"A vocabulary may have {1 << ID_BITS} ids, not {len(token_bytes)}."
            )
        self.spellings = pa.array(token_bytes, pa.large_binary())
        self.lengths = np.array([len(token) for token in token_bytes], np.int32)
        self.hashes = mix64(
            np.arange(len(token_bytes), dtype=np.uint64) + GOLDEN_RATIO_64
        ).astype(np.int32)
        self.is_space_marked = np.array(
            [token.startswith(b" ") for token in token_bytes]
        )
        notations = [
            f"{token_id}{delimiter}"
            for token_id in range(len(token_bytes))
            for delimiter in (",", terminator)
        ]
        self.notations = pa.array(notations, pa.large_binary())


@dataclass(frozen=True)
class Tokens:
    """The concatenated token ``ids`` of several texts or windows, delimited by ``offsets``."""

    vocabulary: Vocabulary
    ids: np.ndarray
    offsets: np.ndarray

    def spelled(self) -> pa.Array:
        """Decode each text's tokens to bytes."""
        data, token_offsets = to_byte_buffer(self.vocabulary.spellings.take(self.ids))
        return from_byte_buffer(data, token_offsets[self.offsets])

    def only(self, mask: np.ndarray) -> Tokens:
        """Keep the tokens of the texts selected by ``mask``; the other texts become empty."""
        counts = np.diff(self.offsets)
        return Tokens(
            self.vocabulary,
            self.ids[np.repeat(mask, counts)],
            sizes_to_offsets(counts * mask),
        )

    def byte_offsets(self) -> np.ndarray:
        return sizes_to_offsets(self.vocabulary.lengths.take(self.ids))

    def packed(self, boundaries: np.ndarray) -> pa.Array:
        """Pack the ids between consecutive boundaries as little-endian 32-bit integers."""
        return from_byte_buffer(
            self.ids.astype("<i4", copy=False).view(np.uint8), _ID_BYTES * boundaries
        )

    def unpacked(self, packed: pa.Array) -> Tokens:
        data, offsets = to_byte_buffer(packed)
        return Tokens(self.vocabulary, data.view("<i4"), offsets // _ID_BYTES)


def _find_window_anchors(a: Tokens, b: Tokens) -> list[np.ndarray]:
    """Return each side's window start indices, plus the end index. A text's first token always starts a window."""
    byte_offsets, candidate_masks = [], []
    for side in a, b:
        byte_offsets.append(side.byte_offsets())
        candidate_masks.append(
            np.append(side.vocabulary.is_space_marked.take(side.ids), True)
        )
        candidate_masks[-1][side.offsets] = True
    side_counts = np.zeros(byte_offsets[0][-1] + 1, np.uint8)
    candidates = [np.flatnonzero(mask) for mask in candidate_masks]
    for offsets, indices in zip(byte_offsets, candidates):
        side_counts[offsets[indices]] += 1
    return [
        indices[side_counts[offsets[indices]] == 2]
        for offsets, indices in zip(byte_offsets, candidates)
    ]


def _align_windows(a: Tokens, b: Tokens) -> pa.RecordBatch:
    """Return one row per window with its linked id ``pairs``, their ``closes`` flags, ``n_groups`` and ``groups``."""
    a_offsets = a.byte_offsets()
    b_offsets = b.byte_offsets()
    is_a_end, is_b_end = np.zeros((2, a_offsets[-1] + 1), bool)
    is_a_end[a_offsets[1:]] = is_b_end[b_offsets[1:]] = True
    # Each span between consecutive token ends, from either side, is the overlap of exactly one token pair.
    link_ends = np.flatnonzero(is_a_end | is_b_end)
    closes_a = is_a_end[link_ends]
    closes_b = is_b_end[link_ends]
    a_index, b_index, group_index = (
        sizes_to_offsets(closes) for closes in (closes_a, closes_b, closes_a & closes_b)
    )
    pairs = a.ids[a_index[:-1]].astype(np.int64) << ID_BITS | b.ids[b_index[:-1]]
    link_offsets = np.searchsorted(link_ends, a_offsets[a.offsets], "right")

    notations = [a.vocabulary.notations.take(2 * a.ids + closes_b[closes_a])]
    notations.append(b.vocabulary.notations.take(2 * b.ids + closes_a[closes_b]))
    sort_order = np.argsort(
        np.concatenate([group_index[:-1][closes_a], group_index[:-1][closes_b]]),
        kind="stable",
    )
    text, token_offsets = to_byte_buffer(pa.concat_arrays(notations).take(sort_order))
    return pa.record_batch(
        {
            "pairs": from_byte_buffer(
                pairs.view(np.uint8), pairs.itemsize * link_offsets
            ),
            "closes": from_byte_buffer(
                (CLOSES_A * closes_a + CLOSES_B * closes_b).astype(np.uint8),
                link_offsets,
            ),
            "n_groups": np.diff(group_index[link_offsets]),
            "groups": from_byte_buffer(text, token_offsets[a.offsets + b.offsets]),
        }
    )


@dataclass(frozen=True)
class Alignments:
    """Per-text serialised ``groups``, ``n_groups`` and ``n_links``, plus the concatenated links of all texts.

    For each link, ``pairs`` holds its packed ids and ``closes`` flags the tokens that end with it.
    """

    groups: pa.Array
    n_groups: np.ndarray
    n_links: np.ndarray
    pairs: np.ndarray
    closes: np.ndarray

    def positions(self, side: int) -> np.ndarray:
        """Return each link's token position within its text, for side ``CLOSES_A`` or ``CLOSES_B``."""
        token_indices = sizes_to_offsets(self.closes & side > 0)
        return token_indices[:-1] - np.repeat(
            token_indices[sizes_to_offsets(self.n_links)[:-1]], self.n_links
        )


class WindowAlignmentCache:
    """Aligns texts from cached window alignments, computing only the cache misses.

    A window's ids hash to a slot, which points to a cached window. A hit requires all ids to match,
    so hash collisions cost time but do not affect the result.
    """

    def __init__(self):
        self.n_aligned = 0
        self._forget()

    def _forget(self) -> None:
        self._slots, self._known = np.zeros(1 << MEMO_SLOT_BITS, np.int32), []

    def _look_up(
        self, a: Tokens, b: Tokens, a_anchors: np.ndarray, b_anchors: np.ndarray
    ) -> pa.RecordBatch:
        if any(
            len(cached) > MEMO_WINDOWS or cached.nbytes > MEMO_BYTES
            for cached in self._known
        ):
            self._forget()
        a_windows = a.packed(a_anchors)
        b_windows = b.packed(b_anchors)
        keys = pc.binary_join_element_wise(a_windows, b_windows, _SENTINEL_ID)
        hashes = np.diff(
            sizes_to_offsets(a.vocabulary.hashes.take(a.ids)).take(a_anchors)
        )
        slots = hashes & ((1 << MEMO_SLOT_BITS) - 1)
        cache_indices = self._slots.take(slots)
        misses = np.arange(len(keys))
        n_cached = sum(map(len, self._known))
        if n_cached:
            misses = pc.indices_nonzero(
                pc.not_equal(self._known[0]["key"].take(cache_indices), keys)
            ).to_numpy()

        encoded = keys.take(misses).dictionary_encode()
        key_indices = encoded.indices.to_numpy()
        unique_misses = np.empty(len(encoded.dictionary), np.int64)
        unique_misses[key_indices] = misses
        cache_indices[misses] = self._slots[slots[misses]] = n_cached + key_indices
        aligned = _align_windows(
            a.unpacked(a_windows.take(unique_misses)),
            b.unpacked(b_windows.take(unique_misses)),
        )
        self._known = [
            pa.concat_batches(
                [*self._known, aligned.append_column("key", encoded.dictionary)]
            )
        ]
        self.n_aligned += len(unique_misses)
        return self._known[0].drop_columns("key").take(cache_indices)

    def align(self, a: Tokens, b: Tokens) -> Alignments:
        """Align two tokenisations. Both must decode to the same bytes for each text."""
        a_anchors, b_anchors = _find_window_anchors(a, b)
        windows = self._look_up(a, b, a_anchors, b_anchors)
        window_offsets = np.searchsorted(a_anchors, a.offsets)
        (text, text_offsets), (pairs, pair_offsets) = to_byte_buffer(
            windows["groups"]
        ), to_byte_buffer(windows["pairs"])
        pairs = pairs.view(np.int64)
        return Alignments(
            groups=pc.binary_slice(
                from_byte_buffer(text, text_offsets[window_offsets]), 0, -1
            ),
            n_groups=np.diff(
                sizes_to_offsets(windows["n_groups"].to_numpy())[window_offsets]
            ),
            n_links=np.diff(pair_offsets[window_offsets]) // pairs.itemsize,
            pairs=pairs,
            closes=to_byte_buffer(windows["closes"])[0],
        )
