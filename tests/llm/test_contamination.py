"""Test the prefix-filtered join against a brute-force comparison of every probe with every document window."""

import random
import re

import pytest

from evenkeel.llm import excerpts
from evenkeel.llm.contamination import find_contamination
from evenkeel.operators.rows import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    replace_words,
    random_text,
    table,
)

BENCHMARK_ITEMS = [(i, random_text(i, 8 + 3 * i, vocabulary=40)) for i in range(11)]
BENCHMARK_ITEMS += [
    (11, "Solo"),
    (12, "Two, words"),
    (13, "la " * 12),
    (14, BENCHMARK_ITEMS[5][1]),
    (14, "É b c d"),
    (None, "no id here"),
]
BENCHMARK_ITEMS += [(15, None), (16, "?!"), BENCHMARK_ITEMS[0], (17, "x y z x y x y z")]


def split_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def reference_passages(text, window_words, containment, shingle_words):
    words, matches = split_words(text), set()
    for item_id, item in (
        (item_id, split_words(text))
        for item_id, text in BENCHMARK_ITEMS
        if split_words(text)
    ):
        length = min(window_words or len(item), len(item))

        def shingles(tokens, width=min(length, shingle_words)):
            return {
                tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)
            }

        windows = [
            (start, words[start : start + length])
            for start in range(max(len(words) - length + 1, 1))
        ]
        windows = [(start, window, shingles(window)) for start, window in windows]
        for probe in (item[i : i + length] for i in range(len(item) - length + 1)):
            probe_shingles = shingles(probe)
            matches.update(
                (str(item_id), window == probe, start, start + len(window))
                for start, window, window_shingles in windows
                if len(probe_shingles & window_shingles)
                >= containment * len(probe_shingles)
            )
    merged = []
    for item_id, verbatim, start, end in sorted(matches):
        if merged and merged[-1][:2] == [item_id, verbatim] and start < merged[-1][3]:
            merged[-1][3] = max(merged[-1][3], end)
        else:
            merged.append([item_id, verbatim, start, end])
    return merged


def make_contaminated_corpus():
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "SOLO",
        "two",
        "words",
        "two-words é b c d É B c d",
        "la " * 30,
        "la la la",
    ]
    for i in range(60):
        item = rng.choice(BENCHMARK_ITEMS[:11])[1].split()
        start = rng.randrange(len(item) // 2)
        leaked_text = replace_words(
            " ".join(item[start : start + rng.randint(7, 40)]),
            *rng.sample(range(40), rng.randint(0, 2)),
        )
        texts.append(
            f"{random_text(i + 50, rng.choice([0, 30]), 40)} {leaked_text.upper()}. {random_text(i + 200, i % 3 * 9, 40)}"
        )
    return [
        *texts,
        "No id here",
        "x y x y z x y z",
        random_text(99, 3000, 40) + " " + BENCHMARK_ITEMS[3][1],
    ]


@pytest.mark.parametrize(
    ("rule", "lot_bytes", "filter_cells"),
    [
        ((10, 1.0, 7), 10**6, 10**6),
        ((10, 1.0, 3), 500, 20),
        ((None, 0.75, 3), 10**6, 10**6),
        ((10, 0.5, 3), 10**6, 10**6),
        ((4, 1.0, 5), 10**6, 1),
    ],
)
def test_passages_match_brute_force_reference(
    spark, monkeypatch, rule, lot_bytes, filter_cells
):
    monkeypatch.setattr(excerpts, "MAX_FILTER_CELLS", filter_cells)
    texts = make_contaminated_corpus()
    benchmark = create_local_df(spark, BENCHMARK_ITEMS, "item_id long, text string")
    actual = index_by_id(
        find_contamination(documents(spark, texts), benchmark, *rule, lot_bytes)
    )
    for doc_id, text in enumerate(texts):
        passages = sorted(
            [str(passage.item_id), passage.verbatim, passage.start, passage.end]
            for passage in actual[doc_id].passages
        )
        assert (actual[doc_id].n_words, passages) == (
            len(split_words(text)),
            reference_passages(text, *rule),
        )
    assert sum(bool(row.passages) for row in actual.values()) > 10


def test_handles_long_texts_duplicate_rows_and_empty_input(spark):
    benchmark = create_local_df(spark, BENCHMARK_ITEMS, "item_id long, text string")
    docs = table(spark, [(1, "solo"), (1, "solo"), (None, "q " * 2_000_000 + "solo")])
    actual = index_by_id(find_contamination(docs, benchmark))
    assert {
        doc_id: [passage.start for passage in row.passages]
        for doc_id, row in actual.items()
    } == {1: [0], None: [2_000_000]}
    assert [
        row.passages for row in find_contamination(docs, benchmark.limit(0)).collect()
    ] == [[], []]
    assert find_contamination(table(spark, []), benchmark).count() == 0


def test_excerpts_keep_only_words_around_matching_shingles(spark):
    bloom_filter = excerpts.ShingleBloomFilter.of(
        documents(spark, ["A b c d", random_text(1, 2000)]).select("text"), 3
    )
    docs = documents(
        spark,
        [
            f"{random_text(2, 50)} x y, B C D; z {random_text(3, 50)}",
            random_text(4, 50),
        ],
    ).select("doc_id", "text")
    assert sorted(
        bloom_filter.excerpts(docs, reach=3)
        .select("doc_id", "n_words", "excerpts.first_word")
        .collect()
    ) == [
        (0, 106, [49]),
        (1, 50, []),
    ]
