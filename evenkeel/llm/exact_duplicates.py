"""Exact deduplication: find documents whose texts are byte-for-byte identical."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.documents import build_passthrough_struct, text_or_empty
from evenkeel.runtime import broadcast_if_small, materialize, salt

_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def md5_bytes(content: Column) -> Column:
    """Return the 128-bit MD5 digest. Collision resistance is not needed, as hash matches are always verified."""
    return F.unhex(F.md5(content))


def find_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    carry: Sequence[str | Column] = (),
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id`` (the id retained for its text), ``group_size``, ``kept`` and ``carry`` per row.

    Rows are grouped by ``content_hash``. A row with a unique hash needs no text comparison. The remaining
    rows are regrouped by their bytes, which resolves hash collisions. Groups are only aggregated or joined
    on a salted key, so arbitrarily skewed groups are safe.

    ``keep`` selects the "smallest" or "largest" id. Texts are not normalised, and null equals the empty string.
    Repeated rows each count towards ``group_size`` and produce identical output rows. A row with a null id is never
    kept. Texts are never truncated. Other input columns may have any name, but ``carry`` columns must not collide
    with an output column.
    """
    if keep not in _KEEP_AGGREGATES:
        raise ValueError(
            f"keep must be one of {sorted(_KEEP_AGGREGATES)}, not {keep!r}."
        )
    content = text_or_empty().cast("binary")
    hashed = docs.select(
        build_passthrough_struct(docs, carry, ["keep_id", "group_size", "kept"]),
        content.alias("content"),
        content_hash(content).alias("hash"),
        salt(docs.sparkSession, "doc_id").alias("salt"),
    )
    group_aggs = [
        F.count("*").alias("group_size"),
        F.collect_set("salt").alias("salts"),
    ]
    exploded_salt = F.explode("salts").alias("salt")

    by_hash = materialize(
        hashed.groupBy("hash").agg(F.first("row").alias("row"), *group_aggs)
    )
    singletons = by_hash.where("group_size = 1").select(
        "row", F.col("row.doc_id").alias("keep_id"), "group_size"
    )
    duplicate_hashes = broadcast_if_small(
        by_hash.where("group_size > 1").select("hash", exploded_salt)
    )

    candidates = materialize(
        hashed.join(duplicate_hashes, ["hash", "salt"], "left_semi")
    )
    by_content = candidates.groupBy("hash", "content").agg(
        _KEEP_AGGREGATES[keep]("row.doc_id").alias("keep_id"), *group_aggs
    )
    by_content = by_content.select(
        "hash", "content", "keep_id", "group_size", exploded_salt
    )
    verified = candidates.join(
        by_content.hint("merge"), ["hash", "salt", "content"]
    ).select(singletons.columns)

    is_kept = F.coalesce(F.col("row.doc_id") == F.col("keep_id"), F.lit(False)).alias(
        "kept"
    )
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in hashed.schema["row"].dataType.names[1:]
    ]
    return singletons.unionByName(verified).select(
        "row.doc_id", "keep_id", "group_size", is_kept, *passthrough_cols
    )
