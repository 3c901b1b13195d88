"""Wavelet matrix over one shard's token ids ("The wavelet matrix", Information Systems 47, 2015)."""

from __future__ import annotations

import numpy as np

from evenkeel.llm.texts import sizes_to_offsets

_BLOCK_BITS = 512
_ID_BATCH_SIZE = 1 << 18
_WORD_OFFSETS = np.arange(0, _BLOCK_BITS, 64)


def _bit_plane_size_bytes(length: int) -> int:
    """Return a bit plane's size in bytes, padded to whole blocks with room for the position one past the end."""
    return (length // _BLOCK_BITS + 1) * _BLOCK_BITS // 8


def _locate_ranks(
    counts: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row of counts, return the index of the bucket containing the given rank and the rank within it."""
    is_before = np.cumsum(counts, axis=1, dtype=np.int16) <= ranks[:, None]
    return is_before.sum(axis=1), ranks - (counts * is_before).sum(
        axis=1, dtype=np.int64
    )


class BitPlane:
    """A bit vector supporting rank and select, with an overhead of one counter per 512 bits."""

    def __init__(self, packed: np.ndarray, length: int):
        self._blocks = packed.view("<u8").reshape(-1, len(_WORD_OFFSETS))
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._blocks).sum(axis=1))
        self._length = length
        self.n_zeros = length - int(self._ones_before[-1])

    def unpack(self) -> np.ndarray:
        return np.unpackbits(
            self._blocks.view(np.uint8), count=self._length, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._blocks.ravel()[positions >> 6] >> (positions & 63).astype(np.uint64)
            & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of ones before each position."""
        block, bit_offset = np.divmod(positions, _BLOCK_BITS)
        prefix_bits = np.clip(bit_offset[:, None] - _WORD_OFFSETS, 0, 64).astype(
            np.uint64
        )
        ones = np.bitwise_count(self._blocks[block] << (64 - prefix_bits))
        return self._ones_before[block] + ones.sum(axis=1, dtype=np.int64)

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ranks."""
        block_ranks = (
            self._ones_before
            if bit
            else np.arange(len(self._ones_before)) * _BLOCK_BITS - self._ones_before
        )
        block = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self._blocks[block] if bit else ~self._blocks[block]
        word, ranks = _locate_ranks(np.bitwise_count(words), ranks - block_ranks[block])
        bits = np.unpackbits(
            np.take_along_axis(words, word[:, None], 1).view(np.uint8),
            axis=1,
            bitorder="little",
        )
        return block * _BLOCK_BITS + word * 64 + _locate_ranks(bits, ranks)[0]

    def follow(self, bits: np.ndarray | bool, positions: np.ndarray) -> np.ndarray:
        """Map positions with the given bits to the next plane, where zeros are ordered before ones."""
        ones = self.rank(positions)
        return np.where(bits, self.n_zeros + ones, positions - ones)


class WaveletMatrix:
    """An id sequence that supports access, count and locate queries without decoding.

    Ids are encoded as their index in ``alphabet``, most frequent first. This uses only as many planes as the
    shard's distinct ids require, and leaves the upper planes sparse, so they compress well.
    """

    def __init__(self, packed: bytes, alphabet: np.ndarray, length: int):
        self.packed = packed
        self.alphabet = alphabet
        self.length = length
        self._planes = [
            BitPlane(row, length)
            for row in np.frombuffer(packed, np.uint8).reshape(
                -1, _bit_plane_size_bytes(length)
            )
        ]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        # NumPy uses 64-bit indices to count, gather and select, so process the ids in batches to limit memory use.
        batches = [
            slice(start, start + _ID_BATCH_SIZE)
            for start in range(0, len(ids) + 1, _ID_BATCH_SIZE)
        ]
        counts = sum(
            np.bincount(ids[batch], minlength=int(ids.max(initial=0)) + 1)
            for batch in batches
        )
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes = np.concatenate([id_to_code[ids[batch]] for batch in batches])
        planes = []
        depth = max(len(alphabet) - 1, 1).bit_length()
        for level in reversed(range(depth)):
            bits = codes & (1 << level) != 0
            planes.append(
                np.packbits(bits, bitorder="little")
                .tobytes()
                .ljust(_bit_plane_size_bytes(len(ids)), b"\0")
            )
            codes = np.concatenate(
                [
                    codes[batch].compress(mask[batch])
                    for mask in (~bits, bits)
                    for batch in batches
                ]
            )
        return cls(b"".join(planes), alphabet.astype(np.int32), len(ids))

    def decode(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's permutation in turn."""
        codes = np.zeros(self.length, np.min_scalar_type(len(self.alphabet)))
        for level, plane in enumerate(reversed(self._planes)):
            bits = plane.unpack()
            restored = np.empty_like(codes)
            restored[np.flatnonzero(~bits)] = codes[: plane.n_zeros]
            restored[np.flatnonzero(bits)] = codes[plane.n_zeros :] | (1 << level)
            codes = restored
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            bits = plane.at(positions)
            codes = codes << 1 | bits
            positions = plane.follow(bits, positions)
        return self.alphabet[codes]

    def _descend(self, token_id: int, start: int, end: int) -> tuple[list[bool], range]:
        """Return an id's code bits and the range its occurrences in ``[start, end)`` map to after the last plane."""
        codes = np.flatnonzero(self.alphabet == token_id)
        if not len(codes):
            return [], range(0)
        bits = [
            bool(codes[0] >> level & 1) for level in reversed(range(len(self._planes)))
        ]
        bounds = np.array([start, end])
        for plane, bit in zip(self._planes, bits):
            bounds = plane.follow(bit, bounds)
        return bits, range(*bounds)

    def count(self, token_id: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of an id in ``[start, end)``."""
        return len(
            self._descend(token_id, start, self.length if end is None else end)[1]
        )

    def locate(self, token_id: int) -> np.ndarray:
        """Return all positions of an id in ascending order."""
        bits, match_range = self._descend(token_id, 0, self.length)
        positions = np.arange(match_range.start, match_range.stop)
        for plane, bit in zip(reversed(self._planes), reversed(bits)):
            positions = plane.select(bit, positions - bit * plane.n_zeros)
        return positions
