"""Test k-d tree sharding against a recursive sort-based reference, and check that shards are balanced."""

import math
import random

import pytest
from pyspark.sql import functions as F

from evenkeel.llm.kd_shards import assign_kd_shards
from evenkeel.operators.rows import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, table
from tests.support import group_rows, collect_rows


def shard_points(spark, rows, **shard_options):
    points = create_local_df(spark, rows, "doc_id long, x double, y double, size long")
    return collect_rows(
        assign_kd_shards(
            points, [F.col("x"), F.col("y")], F.col("size"), **shard_options
        )
    )


def reference_shards(rows, n_shards):
    spans = {
        axis: max(row[axis] for row in rows) - min(row[axis] for row in rows)
        for axis in (1, 2)
    }
    shard_bytes = sum(row[3] for row in rows) / n_shards

    def split(node_rows, start_shard, end_shard, byte_offset):
        if end_shard - start_shard == 1:
            return {row[0]: start_shard for row in node_rows}
        axis = max(
            spans,
            key=lambda dim: (
                max(row[dim] for row in node_rows) - min(row[dim] for row in node_rows)
            )
            / spans[dim],
        )
        node_rows, mid_shard = (
            sorted(node_rows, key=lambda row: row[axis]),
            (start_shard + end_shard) // 2,
        )
        prefix_sums = [
            sum(row[3] for row in node_rows[:i]) for i in range(len(node_rows) + 1)
        ]
        split_index = min(
            range(len(prefix_sums)),
            key=lambda i: abs(byte_offset + prefix_sums[i] - mid_shard * shard_bytes),
        )
        return split(
            node_rows[:split_index], start_shard, mid_shard, byte_offset
        ) | split(
            node_rows[split_index:],
            mid_shard,
            end_shard,
            byte_offset + prefix_sums[split_index],
        )

    return split(rows, 0, n_shards, 0)


def check_slots(assignments):
    for rows in group_rows(assignments, "shard").values():
        assert sorted(row["slot"] for row in rows) == list(range(len(rows)))


def test_splits_at_exact_weighted_median_of_widest_dimension(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, rng.lognormvariate(0, 5), rng.gauss(1e9, 1), rng.randint(1, 99))
        for doc_id in range(500)
    ]
    target_bytes = math.ceil(sum(row[3] for row in rows) / 7)
    assignments = shard_points(spark, rows, target_bytes=target_bytes)
    assert {row["doc_id"]: row["shard"] for row in assignments} == reference_shards(
        rows, 7
    )
    check_slots(assignments)


def test_identical_texts_share_a_shard_unless_group_is_oversized(spark, no_broadcasts):
    texts = [
        *EDGE_CASE_TEXTS,
        *[random_text(i, 5 + i % 9) for i in range(300)] * 2,
        *[random_text(0, 8)] * 300,
    ]
    size = F.octet_length("text") + 8
    text = F.col("text")
    assignments = collect_rows(
        assign_kd_shards(
            documents(spark, texts),
            [size],
            size,
            n_shards=5,
            group=text,
            carry=["text"],
        )
    )
    shard_sizes = [
        sum(row["size"] for row in rows)
        for rows in group_rows(assignments, "shard").values()
    ]
    assert len(assignments) == len(texts)
    assert shard_sizes == pytest.approx([sum(shard_sizes) / 5] * 5, rel=0.04)
    assert [
        text
        for text, rows in group_rows(assignments, "text").items()
        if len(group_rows(rows, "shard")) > 1
    ] == [random_text(0, 8)]
    assert all(
        row["group_split"] == (row["text"] == random_text(0, 8)) for row in assignments
    )
    check_slots(assignments)


def test_isolates_oversized_text_and_rejects_column_name_collision(spark):
    docs = documents(
        spark, [random_text(0, 200_000), *(random_text(i, 9) for i in range(20))]
    )
    size = F.length("text")
    assignments = collect_rows(assign_kd_shards(docs, [size], size, n_shards=2))
    assert sorted(map(len, group_rows(assignments, "shard").values())) == [1, 20]
    with pytest.raises(ValueError, match="named size"):
        assign_kd_shards(docs, [size], size, n_shards=2, carry=["size"])


def test_handles_invalid_values_and_more_shards_than_rows(spark):
    rows = [
        (1, None, 1.0, 5),
        (None, math.nan, 1.0, None),
        (3, math.inf, 1.0, -4),
        (4, 2.0, 1.0, 10**12),
    ] * 2
    assignments = shard_points(spark, rows, n_shards=4)
    assert sorted(row["size"] for row in assignments) == [
        0,
        0,
        0,
        0,
        5,
        5,
        10**12,
        10**12,
    ]
    assert {row["shard"] for row in assignments} <= set(range(4))
    check_slots(assignments)


def test_handles_empty_input_and_requires_target_bytes_or_n_shards(spark):
    size = F.length("text")
    assert assign_kd_shards(table(spark, []), [size], size, n_shards=3).count() == 0
    with pytest.raises(ValueError, match="target_bytes or n_shards"):
        assign_kd_shards(table(spark, []), [size], size)
