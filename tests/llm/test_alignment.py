"""Test cached window alignment against a byte-level reference alignment of whole texts."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from evenkeel.llm import alignment, queries, token_windows
from evenkeel.llm.alignment import (
    align_tokens,
    project_token_values,
    explode_links,
    link_tokens,
    count_token_pairs,
    with_link_support,
)
from evenkeel.llm.token_windows import Tokens, Vocabulary, WindowAlignmentCache
from evenkeel.runtime import materialize_as_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, table
from tests.support import assert_rows_equal, read_table_rows

PIECES = [
    " ",
    "  ",
    "\n",
    "\t",
    "the",
    " unbelievably",
    "'s",
    "1234",
    "é",
    "漢字",
    "😀",
    "...",
    " ",
    "\x00",
    "A",
]
SPECIAL_TEXTS = [
    "a<|endoftext|>b",
    "<s> <unk> </s> <0x41>",
    "low ▁ block",
    " lead",
    "trail  ",
    " " * 40,
    "�",
]


def tokenizer_files():
    return [
        os.path.join(os.environ["TOKENIZER_DIR"], name)
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    ]


@cache
def tokenizers():
    a = Tokenizer.from_file(tokenizer_files()[0])
    b = SentencePieceProcessor(model_file=tokenizer_files()[1])
    a.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }
    a_bytes = {
        token_id: bytes(map(char_to_byte.get, token))
        for token, token_id in a.get_vocab().items()
    }
    b_bytes = [
        (
            bytes([int(piece[3:5], 16)])
            if b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in enumerate(map(b.id_to_piece, range(len(b))))
    ]
    return a, b, a_bytes, b_bytes


def reference_alignment(text):
    """Return the token IDs from both tokenizers, the alignment groups and the linked ID pairs."""
    a, b, *vocabs = tokenizers()
    encodings = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text or "")
    token_bytes = [
        [vocab[token_id] for token_id in ids] for vocab, ids in zip(vocabs, encodings)
    ]
    if not text or any(
        b"".join(tokens) != f" {text}".encode() for tokens in token_bytes
    ):
        return [], [], [], []
    token_at_byte = [
        [pos for pos, token in enumerate(tokens) for _ in token]
        for tokens in token_bytes
    ]
    links = [
        (encodings[0][a_pos], encodings[1][b_pos])
        for a_pos, b_pos in dict.fromkeys(zip(*token_at_byte))
    ]
    a_ends, b_ends = (
        {end: n for n, end in enumerate(accumulate(map(len, tokens), initial=0))}
        for tokens in token_bytes
    )
    boundaries = [(n, b_ends[end]) for end, n in a_ends.items() if end in b_ends]
    groups = [
        (encodings[0][start[0] : end[0]], encodings[1][start[1] : end[1]])
        for start, end in zip(boundaries, boundaries[1:])
    ]
    return *encodings, groups, links


def reference_rows(rows):
    aligned = [(doc_id, *reference_alignment(text)) for doc_id, text in rows]
    counts = Counter(pair for *_, links in aligned for pair in set(links))
    max_counts = defaultdict(int)
    for (a_id, _), n_docs in counts.items():
        max_counts[a_id] = max(max_counts[a_id], n_docs)
    return [
        {
            "doc_id": doc_id,
            "n_a": len(a_ids),
            "n_b": len(b_ids),
            "n_groups": len(groups),
            "n_links": len(links),
            "groups": ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
            "n_best": sum(counts[pair] == max_counts[pair[0]] for pair in links),
            "count_sum": sum(counts[pair] for pair in links),
        }
        for doc_id, a_ids, b_ids, groups, links in aligned
    ]


@pytest.fixture(scope="module")
def odd_corpus(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *SPECIAL_TEXTS,
        *("".join(rng.choices(PIECES, k=n_pieces)) for n_pieces in range(1, 80)),
    ]
    rows = list(enumerate([*texts, random_text(0, 120_000), "ab" * 20_000]))
    rows += [(None, "no id"), (-1, "same"), (-1, "same"), (-1, "b")]
    return rows, materialize_as_table(
        align_tokens(table(spark, rows), *tokenizer_files())
    )


@pytest.mark.parametrize("max_broadcast", [10**6, 60, 0])
def test_alignment_and_support_match_reference(
    odd_corpus, no_broadcasts, max_broadcast
):
    rows, aligned = odd_corpus
    assert_rows_equal(
        with_link_support(aligned, count_token_pairs(aligned), max_broadcast),
        reference_rows(rows),
    )


@pytest.mark.parametrize("max_broadcast", [30, 200])
def test_broadcasts_most_frequent_pairs_within_limit(
    odd_corpus, monkeypatch, max_broadcast
):
    (_, aligned), original, broadcast_counts = (
        odd_corpus,
        alignment._with_local_support,
        [],
    )

    def spy(df, frequent_pairs):
        broadcast_counts.extend(row.n_docs for row in frequent_pairs.collect())
        return original(df, frequent_pairs)

    monkeypatch.setattr(alignment, "_with_local_support", spy)
    with_link_support(aligned, count_token_pairs(aligned), max_broadcast)
    assert 0 < len(broadcast_counts) <= max_broadcast
    assert (
        sorted(broadcast_counts)
        == sorted(row.n_docs for row in count_token_pairs(aligned).collect())[
            -len(broadcast_counts) :
        ]
    )


def test_links_explode_to_rows_and_unknown_pairs_have_zero_support(odd_corpus):
    rows, aligned = odd_corpus
    links = explode_links(
        aligned.where("doc_id = 60").select("doc_id", "links")
    ).collect()
    assert {(row.a_id, row.b_id): row.n_links for row in links} == Counter(
        reference_alignment(dict(rows)[60])[3]
    )
    supported = with_link_support(
        aligned, count_token_pairs(aligned.where("doc_id IS NULL"))
    ).where("count_sum > 0")
    assert [(row.doc_id, row.n_best, row.count_sum) for row in supported.collect()] == [
        (None, 2, 2)
    ]


def test_link_positions_and_projected_values_match_byte_alignment(spark, odd_corpus):
    rows, expected = odd_corpus[0], []
    for doc_id, text in rows:
        a_ids, b_ids, *_ = reference_alignment(text)
        sides = zip(tokenizers()[2:], (a_ids, b_ids))
        by_byte = list(
            zip(
                *(
                    [pos for pos, token_id in enumerate(ids) for _ in vocab[token_id]]
                    for vocab, ids in sides
                )
            )
        )
        first_b, first_a = dict(reversed(by_byte)), {b: a for a, b in reversed(by_byte)}
        links = [{"a": a, "b": b} for a, b in dict.fromkeys(by_byte)]
        on_a = [b_ids[first_b[a]] for a in sorted(first_b)]
        on_b = [a_ids[first_a[b]] for b in sorted(first_a)]
        expected.append(
            {
                "doc_id": doc_id,
                "a_ids": a_ids,
                "b_ids": b_ids,
                "links": links,
                "on_a": on_a,
                "on_b": on_b,
            }
        )
    linked = link_tokens(table(spark, rows), *tokenizer_files())
    assert_rows_equal(
        linked.withColumns(
            {
                "on_a": project_token_values("b_ids", to="a"),
                "on_b": project_token_values("a_ids"),
            }
        ),
        expected,
    )


def test_projects_missing_values_as_null_and_handles_empty_input(spark):
    linked = link_tokens(table(spark, [(1, "the 1234")]), *tokenizer_files())
    assert linked.select(project_token_values(F.lit(["word"]))).first()[0] == [
        "word",
        *[None] * 5,
    ]
    assert link_tokens(table(spark, [(1, None)]), *tokenizer_files()).collect() == [
        (1, [], [], [])
    ]
    assert link_tokens(table(spark, []), *tokenizer_files()).collect() == []
    with pytest.raises(ValueError, match="sides"):
        project_token_values("tags", to="c")


def test_handles_invalid_utf8_and_empty_input(spark):
    # These bytes are deliberately invalid UTF-8.
    invalid_df = documents(spark, ["x"]).withColumn(
        "text", F.lit(b"caf\xe9 au lait").cast("string")
    )
    assert [
        tuple(row) for row in align_tokens(invalid_df, *tokenizer_files()).collect()
    ] == [(0, 0, 0, 0, 0, "", b"")]
    empty_df = align_tokens(documents(spark, []), *tokenizer_files())
    assert with_link_support(empty_df, count_token_pairs(empty_df)).collect() == []


@pytest.mark.parametrize(("memo_windows", "n_aligned"), [(100, 2), (1, 4)])
def test_caches_windows_and_splits_only_at_shared_boundaries(
    monkeypatch, memo_windows, n_aligned
):
    monkeypatch.setattr(token_windows, "MEMO_WINDOWS", memo_windows)
    a = Tokens(
        Vocabulary([b" new", b" york", b" is"], "|"),
        np.array([0, 1, 2, 2, 0, 1]),
        np.array([0, 3, 3, 6]),
    )
    b = Tokens(
        Vocabulary([b" ne", b"w york", b" is"], ";"),
        np.array([0, 1, 2, 2, 0, 1]),
        np.array([0, 3, 3, 6]),
    )
    window_cache = WindowAlignmentCache()
    for _ in range(2):
        result = window_cache.align(a, b)
        assert result.groups.to_pylist() == [b"0,1|0,1;2|2", b"", b"2|2;0,1|0,1"]
        assert (result.n_groups.tolist(), result.n_links.tolist()) == (
            [2, 0, 2],
            [4, 0, 4],
        )
    assert window_cache.n_aligned == n_aligned


def test_cache_slot_collisions_are_resolved_by_token_ids(monkeypatch):
    monkeypatch.setattr(token_windows, "MEMO_SLOT_BITS", 0)
    a = Tokens(Vocabulary([b" ab", b" c"], "|"), np.array([0, 0, 1]), np.array([0, 3]))
    b = Tokens(
        Vocabulary([b" a", b"b", b" ab", b" c"], ";"),
        np.array([0, 1, 2, 3]),
        np.array([0, 4]),
    )
    window_cache = WindowAlignmentCache()
    for _ in range(3):
        assert window_cache.align(a, b).groups.to_pylist() == [b"0|0,1;0|2;1|3"]


def test_query_matches_reference_on_sample_documents(spark, sample_dir):
    expected = reference_rows(
        [
            (row["doc_id"], row["text"])
            for row in read_table_rows(sample_dir, "documents")
        ]
    )
    for row in expected:
        groups = row.pop("groups")
        row["groups_sha256"] = groups and hashlib.sha256(groups.encode()).hexdigest()
    assert_rows_equal(queries.token_alignment(spark, sample_dir), expected)
