"""Test near-duplicate detection against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest

from evenkeel.llm.components import find_connected_components
from evenkeel.llm.near_duplicates import _NearDuplicateSearch, near_duplicates
from evenkeel.operators.rows import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    random_text,
    table,
)


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(texts):
    shingle_sets = []
    for text in texts:
        words = re.findall(
            r"[^\x20\x09-\x0d]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingle_sets.append(
            {" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {""}
        )
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, left), (j, right) in pairs
        if left and 100 * len(left & right) >= 75 * len(left | right)
    ]
    return [
        (i, len(shingle_sets[i]), root, i == root)
        for i, root in reference_components(range(len(shingle_sets)), edges).items()
    ]


def make_adversarial_corpus():
    rng = random.Random(0)
    base = random_text(1, 120)
    passage = random_text(2, 60)
    variants = [
        replace_words(base, *rng.sample(range(120), rng.randint(0, 5)))
        for _ in range(70)
    ]
    # Each text in the chain is a near duplicate of its immediate neighbours only.
    chain = [
        " ".join(random_text(3, 400).split()[start : start + 74])
        for start in range(0, 300, 10)
    ]
    # A shared passage fills the LSH buckets with documents of which only a few are near duplicates.
    boilerplate = [
        f"{passage} {random_text(100 + i, rng.randint(6, 40))}" for i in range(90)
    ]
    boilerplate += [replace_words(text, 62) for text in boilerplate[:6]]
    borderline = [
        "a b c d e f g",
        "A B C D E F G h",
        "p q r s t u",
        "p q r s t u v",
        "É b",
        "é b",
        "X",
        "x\t",
    ]
    long_texts = [
        random_text(4, 30_000),
        replace_words(random_text(4, 30_000), 29_999),
        random_text(4, 20_000),
    ]
    texts = [
        *variants,
        *chain,
        *boilerplate,
        *borderline,
        *long_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "la " * 50,
        "la " * 5,
        "la " * 4,
    ]
    rng.shuffle(texts)
    return texts


def test_components_match_brute_force(spark):
    texts = make_adversarial_corpus()
    assert sorted(
        map(tuple, near_duplicates(documents(spark, texts)).collect())
    ) == brute_force_clusters(texts)


def test_small_tiles_and_salted_joins_match_brute_force(spark, no_broadcasts):
    texts = make_adversarial_corpus()
    assert sorted(
        map(tuple, near_duplicates(documents(spark, texts, 7), block_docs=2).collect())
    ) == brute_force_clusters(texts)


def test_handles_duplicate_rows_and_null_ids(spark):
    text = random_text(0, 60)
    rows = [
        (5, text),
        (5, text),
        (7, replace_words(text, 0)),
        (7, replace_words(text, 0)),
        (7, None),
        (None, text),
        (-1, "alone"),
    ]
    assert sorted(map(tuple, near_duplicates(table(spark, rows)).collect())) == [
        (-1, 1, -1, True),
        (5, 56, 5, True),
        (5, 56, 5, True),
        (7, 0, 7, True),
        (7, 56, 5, False),
        (7, 56, 5, False),
    ]


def test_handles_empty_input(spark):
    assert near_duplicates(table(spark, [])).count() == 0


def test_connected_components_of_chains_stars_and_random_edges(spark):
    rng = random.Random(1)
    shuffled = rng.sample(range(100, 160), 60)
    edges = [
        *zip(range(40), range(1, 41)),
        *zip(shuffled, shuffled[1:]),
        *((299, leaf) for leaf in range(200, 260)),
    ]
    edges += [rng.sample(range(300, 420), 2) for _ in range(70)]
    edges_df = create_local_df(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, parent long"
    )
    expected = [
        (node, root)
        for node, root in reference_components(range(420), edges).items()
        if node != root
    ]
    assert sorted(map(tuple, find_connected_components(edges_df).collect())) == expected


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the number of document rows assigned to tiles in each search step."""
    row_counts = []
    original_links = _NearDuplicateSearch._links
    monkeypatch.setattr(
        _NearDuplicateSearch,
        "_links",
        lambda search, tiles: row_counts.append(tiles.count())
        or original_links(search, tiles),
    )
    return row_counts


def test_large_cluster_with_outliers_is_not_reprocessed_per_band(spark, tile_rows):
    base = random_text(0, 300)
    texts = [replace_words(base, pos) for pos in range(300)] + [
        replace_words(base, *range(i, 300, 25)) for i in range(3)
    ]
    assert sorted(
        map(tuple, near_duplicates(documents(spark, texts)).collect())
    ) == brute_force_clusters(texts)
    assert sum(tile_rows) < 3 * len(texts)


def test_sparse_cluster_is_merged_without_comparing_all_blocks(spark, tile_rows):
    # Only about one pair in five meets the similarity threshold, so most documents do not match their first anchor.
    rng, base = random.Random(0), random_text(0, 120)
    texts = [replace_words(base, *rng.sample(range(120), 2)) for _ in range(1000)]
    assert sorted(
        map(tuple, near_duplicates(documents(spark, texts), block_docs=16).collect())
    ) == brute_force_clusters(texts)
    assert sum(tile_rows) < 15 * len(texts)


def test_duplicate_pairs_with_shared_boilerplate_scale_linearly(spark, tile_rows):
    passage, row_totals = random_text(0, 60), []
    for n_pairs in 750, 3000:
        originals = (f"{passage} {random_text(i + 1, 60)}" for i in range(n_pairs))
        texts = [
            variant for text in originals for variant in (text, replace_words(text, 90))
        ]
        actual = (
            near_duplicates(documents(spark, texts), block_docs=16)
            .select("doc_id", "component_id")
            .collect()
        )
        assert sorted(actual) == [(i, i - i % 2) for i in range(len(texts))]
        row_totals.append(sum(tile_rows))
        tile_rows.clear()
    assert row_totals[1] < 4.4 * row_totals[0]


def test_prefix_filtering_keeps_pairs_at_the_threshold(spark):
    # Each 90-shingle text has a Jaccard similarity of exactly 0.75 with one longer text.
    # The 89 shingles shared by all texts are not enough to match a longer text.
    passage = random_text(0, 93)
    texts = [
        f"{passage} {random_text(i + 1, n_suffix_words)}"
        for n_suffix_words, n_texts in ((31, 40), (1, 3))
        for i in range(n_texts)
    ]
    expected = brute_force_clusters(texts)
    assert [root for _, _, root, _ in expected[:4]] == [0, 0, 0, 3]
    assert (
        sorted(
            map(tuple, near_duplicates(documents(spark, texts), block_docs=8).collect())
        )
        == expected
    )
