"""Helpers for document DataFrames, shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.runtime import broadcast_if_small, materialize

SAMPLE_PARTITIONS = 8


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def uniform(*columns: str | Column) -> Column:
    """Return a hash-based pseudorandom number in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def build_passthrough_struct(
    docs: DataFrame, carry: Sequence[str | Column], output_columns: Sequence[str]
) -> Column:
    """Pack ``doc_id`` and the ``carry`` columns into a ``row`` struct. Raise if output column names would collide."""
    names = [
        name.lower()
        for name in (*docs.select("doc_id", *carry).columns, *output_columns)
    ]
    if duplicate_names := sorted({name for name in names if names.count(name) > 1}):
        raise ValueError(
            f"The result has columns of its own named {', '.join(duplicate_names)}; carry them under an alias."
        )
    return F.struct("doc_id", *carry).alias("row")


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``doc_id`` is not in ``rejected``. The anti join is null-safe."""
    rejected_ids = broadcast_if_small(
        rejected.select(F.col("doc_id").alias("rejected_id"))
    )
    return docs.join(
        rejected_ids,
        docs["doc_id"].eqNullSafe(rejected_ids["rejected_id"]),
        "left_anti",
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample ``text`` and ``label`` from up to ``max_rows`` labelled documents into ``SAMPLE_PARTITIONS`` partitions.

    Rows are in pseudorandom order. Sampling depends only on the ids, and only the sampled texts are shuffled. Null ids
    and labels are ignored. Identical texts are deduplicated, and conflicting labels resolve to the maximum.
    """
    doc_labels = labels.select("doc_id", F.col(label_col).alias("label")).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    doc_labels = materialize(
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    # Downsample first to keep the final sort small, regardless of the number of partitions.
    downsampled = doc_labels.where(
        uniform("doc_id") * doc_labels.count() < 2 * max_rows + 100
    )
    sampled_labels = downsampled.orderBy(uniform("doc_id"), "doc_id").limit(max_rows)
    sample = docs.select("doc_id", text_or_empty()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample = sample.groupBy("text").agg(F.max("label").alias("label"))
    partition_id = F.pmod(F.xxhash64("text"), F.lit(SAMPLE_PARTITIONS)).cast("int")
    return materialize(
        sample.repartitionById(SAMPLE_PARTITIONS, partition_id).sortWithinPartitions(
            F.xxhash64("text")
        )
    )
