"""Test exact deduplication against an in-memory reference that groups documents by text."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from evenkeel.llm.exact_duplicates import find_exact_duplicates, md5_bytes
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, table

LONG_TEXT = random_text(0, 200_000)
ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            *["hot"] * 60,
            "Hot",
            "hot ",
            "é",
            "e\u0301",
            LONG_TEXT,
            LONG_TEXT,
            LONG_TEXT + ".",
            "x",
        ]
    )
]
ROWS += [
    (900, "twice"),
    (900, "twice"),
    (900, "same id"),
    (None, "hot"),
    (None, "no id"),
]


def assert_deduplicated(spark, keep, content_hash):
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[text or ""].append(doc_id)
    expected = Counter()
    for text, ids in ids_by_text.items():
        canonical_id = {"smallest": min, "largest": max}[keep](
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        expected.update(
            (
                doc_id,
                canonical_id,
                len(ids),
                doc_id is not None and doc_id == canonical_id,
                len(text),
            )
            for doc_id in ids
        )
    length_col = F.coalesce(F.length("text"), F.lit(0)).alias("hash")
    assert (
        Counter(
            map(
                tuple,
                find_exact_duplicates(
                    table(spark, ROWS), keep, [length_col], content_hash
                ).collect(),
            )
        )
        == expected
    )


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_groups_identical_texts(spark, keep):
    assert_deduplicated(spark, keep, md5_bytes)


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, no_broadcasts):
    assert_deduplicated(spark, "smallest", lambda content: F.length(content) % 3)


def test_handles_empty_input_and_rejects_invalid_arguments(spark):
    assert find_exact_duplicates(table(spark, [])).count() == 0
    with pytest.raises(ValueError, match="keep must be"):
        find_exact_duplicates(table(spark, []), keep="newest")
    with pytest.raises(ValueError, match="named kept"):
        find_exact_duplicates(table(spark, []), carry=["kept"])
