"""Helpers for building small synthetic corpora, including edge cases that every operator must handle."""

import random

from pyspark.sql import functions as F

from evenkeel.operators.rows import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "\x00",
    "😀 Ünï ÇÖDÉ\u00a0\u2028İ",
    "two\r\nlines",
]

# Column names that the operators also use, added to test inputs to expose name collisions.
CLASHING_NAMES = """
    score label size shard slot salt _salt hash row node parent copies rate rejected_id document n_tokens bucket
    component tile n_words passages findings kept dotted.name tree leaf root proof place owner line lines batch
    dropped links groups""".split()


def random_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_words(text, *positions):
    """Replace the words at the given positions with words that occur nowhere else."""
    return " ".join(
        f"new{i}x{sum(positions)}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def table(spark, rows, n_partitions=3):
    """Create a DataFrame from (doc_id, text) rows, with extra columns that collide with operator column names."""
    docs = create_local_df(spark, rows, "doc_id bigint, text string").repartition(
        n_partitions
    )
    return docs.select("*", *(F.lit("other").alias(name) for name in CLASHING_NAMES))


def documents(spark, texts, n_partitions=3):
    """Create a documents DataFrame from texts, with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), n_partitions)


def index_by_id(df):
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
