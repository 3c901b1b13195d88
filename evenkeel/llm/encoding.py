"""Encode texts as token ids within a task, with a word cache so that the tokenizer only runs on cache misses."""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from evenkeel.llm.texts import (
    GOLDEN_RATIO_64,
    as_bytes,
    from_byte_buffer,
    to_byte_buffer,
    mix64,
    sizes_to_offsets,
    chunk_texts,
)

# Cache capacity: log2 of the number of 24-byte slots, and the number of token ids. Keys are pieces of up to 15 bytes.
CACHE_SLOT_BITS = 20
CACHED_IDS = 1 << 23
_KEY_BYTES = 15
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)

# Character classes for byte-level pre-tokenization. Splitting around an unknown character is left to the tokenizer.
_UNKNOWN, _SPACE, _BREAK, _LETTER, _DIGIT, _SIGN = range(6)
# A byte-level vocabulary maps visible bytes to themselves, and all other bytes to code points starting at 256.
_IS_VISIBLE_BYTE = np.array(
    [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _IS_VISIBLE_BYTE, np.arange(256), 255 + np.cumsum(~_IS_VISIBLE_BYTE)
).astype("<u2")
# This byte never occurs in UTF-8, so it can delimit multiple words in a single model call.
_DIVIDER, _WORDS_PER_CALL = 0xFF, 16


def _is_plain_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Return whether this is plain byte-level BPE, where a text's ids are the concatenation of its words' ids."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab(False)
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
            or model.ignore_merges
        )
        and vocabulary.keys() >= set(pre_tokenizer.alphabet())
        and sum(chr(_DIVIDER) in token for token in vocabulary) == 1
    )


def _build_char_class_table(pre_tokenizer: pre_tokenizers.PreTokenizer) -> np.ndarray:
    """Build a lookup table from two leading bytes to character class by pre-tokenizing 1- and 2-byte characters."""
    char_classes = np.zeros((256, 256), np.uint8)
    for character in map(chr, range(0x21, 0x800)):
        for char_class, reference_char in (_LETTER, "a"), (_DIGIT, "0"), (_SIGN, "!"):
            if (
                len(
                    pre_tokenizer.pre_tokenize_str(
                        reference_char + character + reference_char
                    )
                )
                == 1
            ):
                char_classes[tuple(character.encode())] = char_class
    char_classes[ord("'")], char_classes[ord(" ")], char_classes[list(b"\t\n\r")] = (
        _UNKNOWN,
        _SPACE,
        _BREAK,
    )
    return char_classes.ravel()


def _find_piece_boundaries(char_classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where a byte-level tokenizer splits regardless of context, plus the end offset."""
    is_word_char = char_classes >= _LETTER
    is_whitespace = (char_classes == _SPACE) | (char_classes == _BREAK)
    is_boundary = np.zeros(len(char_classes) + 1, bool)
    is_boundary[offsets] = True
    # Split before the last whitespace character preceding a word. It becomes part of the word only if it is a space.
    is_boundary[:-2] |= is_whitespace[:-1] & is_word_char[1:] & ~is_boundary[1:-1]
    is_boundary[1:-1] |= (char_classes[:-1] == _BREAK) & is_word_char[1:]
    is_boundary[1:-1] |= (
        is_word_char[:-1]
        & (char_classes[1:] != char_classes[:-1])
        & (char_classes[1:] != _UNKNOWN)
    )
    return np.flatnonzero(is_boundary)


def _ask(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Run the tokenizer and return the concatenated token ids and the token count of each text."""
    ids_per_text = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]
    return np.fromiter(chain.from_iterable(ids_per_text), np.int32), np.array(
        [len(ids) for ids in ids_per_text], np.int64
    )


def _decode_texts(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in as_bytes(texts).to_pylist()]


class _WordCache:
    """Splits texts into pieces, usually single words, and caches recent pieces' token ids in a fixed-size table."""

    def __init__(self, tokenizer: Tokenizer):
        # Disable the model's own cache: it would store the same words, and outlives the tokenizer in a reused worker.
        tokenizer.model._resize_cache(0)
        self._tokenizer = tokenizer
        self._model_alone = Tokenizer(tokenizer.model)
        self._kind_of = _build_char_class_table(tokenizer.pre_tokenizer)
        self._id_type = np.min_scalar_type(max(tokenizer.get_vocab().values()))
        self._forget(CACHED_IDS)

    def _forget(self, capacity: int) -> None:
        # Each slot is three uint64s: two for a piece's bytes and length, and one for the offset and count of its ids.
        self._slots = np.zeros((1 << CACHE_SLOT_BITS, 3), np.uint64)
        self._ids, self._n_ids = np.empty(capacity, self._id_type), 0

    def _kinds(self, data: np.ndarray) -> np.ndarray:
        char_classes = self._kind_of.take(
            np.ndarray(len(data), ">u2", data.tobytes() + b"  ", strides=1)
        )
        continuation_idx = np.flatnonzero(data >> 6 == 2)
        char_classes[continuation_idx] = char_classes[continuation_idx - 1]
        return char_classes

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode like ``_ask``, but skip pre-tokenization because the words are already split."""
        data, offsets = to_byte_buffer(words)
        byte_level_text = (
            _BYTE_TO_UNICODE[np.insert(data, offsets[1:], _DIVIDER)]
            .tobytes()
            .decode("utf-16-le")
        )
        bounds = [
            *(offsets + np.arange(len(offsets)))[:-1:_WORDS_PER_CALL].tolist(),
            len(byte_level_text),
        ]
        ids, _ = _ask(
            self._model_alone,
            [byte_level_text[start:end] for start, end in zip(bounds, bounds[1:])],
        )
        is_delimiter = ids == self._tokenizer.token_to_id(chr(_DIVIDER))
        return ids[~is_delimiter], np.diff(np.flatnonzero(is_delimiter), prepend=-1) - 1

    def _learn(self, pieces: pa.Array) -> np.ndarray:
        """Encode distinct pieces, store their token ids, and return each piece's packed offset and count."""
        data, offsets = to_byte_buffer(pieces)
        is_word = np.minimum.reduceat(self._kinds(data), offsets[:-1]) != _UNKNOWN
        encoded_words = self._encode_words(pieces.filter(is_word))
        encoded_others = _ask(self._tokenizer, _decode_texts(pieces.filter(~is_word)))
        entries = np.empty(len(pieces), np.uint64)
        for mask, (ids, counts) in (is_word, encoded_words), (~is_word, encoded_others):
            entries[mask] = (self._n_ids + sizes_to_offsets(counts)[:-1]) << 32 | counts
            self._ids[self._n_ids : self._n_ids + len(ids)] = ids
            self._n_ids += len(ids)
        return entries

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text. Texts must be valid UTF-8."""
        if self._n_ids + len(data) > len(self._ids):
            self._forget(max(CACHED_IDS, len(data)))
        boundaries = _find_piece_boundaries(self._kinds(data), offsets)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        uint64_windows = np.ndarray(
            len(data) + 8, "<u8", data.tobytes() + bytes(16), strides=1
        )
        head = uint64_windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        tail = uint64_windows[starts + 8] & _LOW_BYTE_MASKS[:-1].take(
            lengths - 8, mode="clip"
        )
        tail |= np.minimum(lengths, _KEY_BYTES + 1).view(np.uint64) << 56
        slots = (mix64(head + tail * GOLDEN_RATIO_64) >> (64 - CACHE_SLOT_BITS)).view(
            np.int64
        )

        cached_head, cached_tail, entries = self._slots.take(slots, axis=0).T
        misses = np.flatnonzero(
            (cached_head != head) | (cached_tail != tail) | (lengths > _KEY_BYTES)
        )
        missed_pieces = (
            from_byte_buffer(data, boundaries).take(misses).dictionary_encode()
        )
        entries[misses] = self._learn(missed_pieces.dictionary)[
            missed_pieces.indices.to_numpy()
        ]
        self._slots[slots[misses]] = np.column_stack(
            [head[misses], tail[misses], entries[misses]]
        )

        cache_offsets, counts = np.divmod(entries.astype(np.int64), 1 << 32)
        token_offsets = sizes_to_offsets(counts)
        ids = self._ids.take(
            np.repeat(cache_offsets - token_offsets[:-1], counts)
            + np.arange(token_offsets[-1])
        )
        return ids, np.diff(token_offsets[np.searchsorted(boundaries, offsets)])


class Encoder:
    """Produces the same token ids as the tokenizer does for whole texts, without added special tokens or truncation.

    Most words in a corpus are repeats, so with byte-level BPE their ids are served from a cache. The cache is
    bypassed for other tokenizers, and for texts that contain a special token or are not valid UTF-8.
    A special token's string in a text is encoded as that token, unless ``special_as_text`` is set.
    """

    def __init__(self, tokenizer_json: str, special_as_text: bool = False):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_as_text
        self._special = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._cache = (
            _WordCache(self._tokenizer)
            if _is_plain_byte_level_bpe(self._tokenizer)
            else None
        )

    def spellings(self) -> list[bytes]:
        """Return the raw bytes of each token in a byte-level vocabulary, indexed by token id."""
        unicode_to_byte = dict(zip(_BYTE_TO_UNICODE.tolist(), range(256)))
        vocabulary = self._tokenizer.get_vocab()
        token_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, token_id in vocabulary.items():
            token_bytes[token_id] = token.translate(unicode_to_byte).encode(
                "latin-1", errors="replace"
            )
        return token_bytes

    def _encode_some(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        def is_cacheable(text: bytes) -> bool:
            is_valid_utf8 = (
                text.isascii() or text.decode(errors="replace").encode() == text
            )
            return is_valid_utf8 and not any(token in text for token in self._special)

        if self._cache and all(map(is_cacheable, as_bytes(texts).to_pylist())):
            return self._cache.encode(*to_byte_buffer(texts))
        return _ask(self._tokenizer, _decode_texts(texts))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offset of each text within them."""
        ids, counts = zip(
            _ask(self._tokenizer, []),
            *(self._encode_some(texts[chunk]) for chunk in chunk_texts(texts)),
        )
        return np.concatenate(ids, dtype=np.int32), sizes_to_offsets(
            np.concatenate(counts)
        )
