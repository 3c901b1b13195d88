"""Test that token shards exactly reproduce the tokenizer's output for whole texts."""

import os
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from evenkeel.llm import encoding
from evenkeel.llm.token_shards import TokenShards
from evenkeel.llm.wavelet import WaveletMatrix
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, table

PIECES = [
    *" \n\t.,'!1aZéß×µ\u00a0\u0085\u3000\x1c\x00😀語",
    "  ",
    " the",
    "'re",
    "'s",
    "\r\n",
    "<|endoftext|>",
    "<|",
]
PIECES += [*"ÿжλ٣²\u0301\x0b", "\n\n", "...", "fourteen_bytes", "fourteenletter"]
TEXTS = st.lists(
    st.none() | st.text() | st.lists(st.sampled_from(PIECES), max_size=30).map("".join),
    max_size=5,
)


def tokenizer_file(name="byte_bpe_50k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@settings(deadline=None)
@given(
    st.sampled_from([1, 2, 3, 256, 257, 70_000]),
    st.sampled_from([1, 63, 64, 511, 512, 513, 3000]),
    st.integers(0, 99),
)
def test_wavelet_matrix_queries_match_raw_sequence(vocab_size, length, seed):
    rng = np.random.default_rng(seed)
    ids = rng.integers(vocab_size, size=length, dtype=np.int32)
    original = WaveletMatrix.build(ids)
    matrix = WaveletMatrix(original.packed, original.alphabet, length)
    assert np.array_equal(matrix.decode(), ids)
    assert np.array_equal(matrix.access(np.arange(length)), ids)
    start, end = sorted(rng.integers(length + 1, size=2))
    for token_id in ids[0], ids[-1], 0, vocab_size:
        assert matrix.count(token_id, start, end) == np.sum(ids[start:end] == token_id)
        assert np.array_equal(matrix.locate(token_id), np.flatnonzero(ids == token_id))


def test_wavelet_matrix_with_more_than_sixteen_bit_planes():
    ids = np.random.default_rng(0).permutation(300_000).astype(np.int32)
    assert np.array_equal(WaveletMatrix.build(ids).decode(), ids)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(encoding, "CACHE_SLOT_BITS", 5)
    monkeypatch.setattr(encoding, "CACHED_IDS", 200)
    encoder = encoding.Encoder(Path(tokenizer_file(name)).read_text())
    tokenizer = Tokenizer.from_file(tokenizer_file(name))

    @settings(deadline=None, max_examples=1500)
    @given(TEXTS)
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected

    assert_matches_tokenizer()


def test_invalid_utf8_is_decoded_as_replacement_characters():
    # Deliberately corrupted for the test.
    ids, _ = encoding.Encoder(Path(tokenizer_file()).read_text()).encode(
        pa.array([b"a\xffb \xc3"])
    )
    assert (
        ids.tolist()
        == Tokenizer.from_file(tokenizer_file()).encode("a\ufffdb \ufffd").ids
    )


def test_round_trip_random_access_counts_and_occurrences(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(i, 40 * i) for i in range(30)),
        random_text(0, 60_000),
        "! and !",
    ]
    rows = [
        (None, "no id"),
        (-3, "twice"),
        (-3, "twice"),
        *((10 * i, text) for i, text in enumerate(texts)),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    output_dir = str(tmp_path / "tokens")
    encoded = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for _, text in rows
    ]
    starts = list(accumulate(map(len, encoded), initial=0))
    stream = np.concatenate(encoded)

    TokenShards.write(
        table(spark, rows[::-1]),
        output_dir,
        tokenizer_file(),
        end_id=0,
        shard_bytes=20_000,
    )
    shards = TokenShards(spark, output_dir)
    assert (
        len(list(Path(output_dir).glob("*.zstd.parquet")))
        == spark.read.parquet(output_dir).count()
        > 8
    )
    assert [
        (*row[:3], np.frombuffer(row.ids, "<u4").tolist())
        for row in shards.documents().orderBy("start").collect()
    ] == [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(rows, starts, encoded)
    ]
    positions = [0, 5, 20_000, len(stream) - 1]
    assert dict(shards.tokens_at([-1, *positions, len(stream)]).collect()) == {
        pos: stream[pos] for pos in positions
    }
    assert dict(shards.counts([0, 266, 50_000]).collect()) == {
        token_id: np.sum(stream == token_id) for token_id in (0, 266, 50_000)
    }
    assert sorted(map(tuple, shards.occurrences(0).collect())) == [
        (start + offset, doc_id, offset)
        for (doc_id, _), start, ids in zip(rows, starts, encoded)
        for offset in np.flatnonzero(np.array(ids) == 0)
    ]


def test_write_handles_empty_input_and_rejects_existing_path(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    assert (
        TokenShards.write(table(spark, []), output_dir, tokenizer_file(), 0)
        .documents()
        .count()
        == 0
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        TokenShards.write(table(spark, []), output_dir, tokenizer_file(), 0)
