"""Near-duplicate clustering using fast similarity sketches, LSH banding and verification on the full shingle sets.

Candidate pairs are never materialized. Documents are grouped into *tiles* of bounded size; a task compares
the documents in a tile and emits only the edges that merge two connected components:

1. Documents with identical shingle sets are deduplicated, with the smallest id as their representative.
2. Each document is compared with an *anchor*, a document with a smaller id that shares a band with it. This
   connects most of a near-duplicate cluster of any size in linear work. Remaining hot buckets are reshuffled
   into new tiles for as long as that connects enough of their documents.
3. Buckets with more than one block of unconnected documents, typically caused by shared boilerplate, are
   re-bucketed by each document's rarest shingles (prefix filtering). This loses no edges and separates
   documents that have only the boilerplate in common.
4. Buckets that still contain several components are compared exhaustively, skipping pairs within the largest
   component. Buckets with the same largest component are merged if that saves work, so a cluster is not
   reprocessed for each band. Bucket size is never capped: every pair that shares a band is either connected
   or rejected as too dissimilar.

The corpus is scanned twice: once to compute sketches, and once to fetch the texts that share a band with another.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import compress, count, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.llm.components import find_connected_components
from evenkeel.llm.documents import text_or_empty
from evenkeel.llm.sketches import (
    SimilarityConfig,
    compute_band_keys,
    compute_fast_sketches,
    hash_shingles,
    extract_shingles,
)
from evenkeel.llm.tasks import Batches, map_batches
from evenkeel.llm.texts import to_byte_buffer, sizes_to_offsets, slice_text_batches
from evenkeel.runtime import (
    Lookup,
    broadcast_if_small,
    lookup_join,
    materialize,
    materialize_as_table,
)

BLOCK_DOCS = 256
# A document's weight in its block grows by one per this many shingles, which bounds a tile's size in bytes.
_SHINGLES_PER_DOC = 1000
# A bucket is hot if its unconnected documents fill more than this many blocks, and is reduced before the exhaustive
# comparison. Reshuffling continues while each round leaves at most this fraction of them unconnected.
_CROWDED_BLOCKS, _WORTH_ANOTHER_TURN = 8, 0.9
_SKETCH_SLICE_BYTES = 2 << 20
_OUTPUT_ROWS = 10_000


def _compute_sketches(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for batch in slice_text_batches(batches, _SKETCH_SLICE_BYTES):
        row_indices, hashes = hash_shingles(batch["text"], similarity.shingle_words)
        sizes = np.bincount(row_indices, minlength=len(batch))
        sketches = compute_fast_sketches(
            row_indices, hashes, len(batch), similarity.n_bins
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "set_hash": [
                    xxhash.xxh3_128_digest(hashes[start:end])
                    for start, end in pairwise(sizes_to_offsets(sizes))
                ],
                # Two bytes per bin are enough: collisions only add false-positive candidates.
                "sketch": [sketch.tobytes() for sketch in sketches.astype(np.uint16)],
            }
        )


def _emit_lsh_buckets(bands: int, batches: Batches) -> Batches:
    """Emit each document's LSH buckets. Within a batch, a bucket's smallest id is the ``leader`` of the others."""
    for batch in (batch.sort_by("doc_id") for batch in batches if len(batch)):
        keys = compute_band_keys(
            to_byte_buffer(batch["sketch"])[0].view(np.uint16).reshape(len(batch), -1),
            bands,
        ).ravel()
        _, first_idx, bucket_idx, sizes = np.unique(
            keys, return_index=True, return_inverse=True, return_counts=True
        )
        ids = np.repeat(batch["doc_id"].to_numpy(), bands)
        yield pa.record_batch(
            {
                "bucket": keys,
                "doc_id": ids,
                "weight": np.repeat(
                    1 + batch["n_shingles"].to_numpy() // _SHINGLES_PER_DOC, bands
                ),
                "leader": pa.array(
                    ids[first_idx[bucket_idx]],
                    mask=first_idx[bucket_idx] == np.arange(len(keys)),
                ),
                "is_shared": sizes[bucket_idx] > 1,
            }
        )


def _screen_candidates(least_agreement: int, members: list[dict]) -> Iterator[dict]:
    """Return the tile members whose sketch is similar to that of a member in a different component."""
    sketches = np.frombuffer(
        b"".join(member["sketch"] for member in members), np.uint16
    ).reshape(len(members), -1)
    components = np.array([member["component"] for member in members])
    is_candidate = np.zeros(len(members), bool)
    for i in range(len(members)):
        if not is_candidate[i]:
            others = np.flatnonzero(components != components[i])
            matches = others[
                (sketches[others] == sketches[i]).sum(axis=1) >= least_agreement
            ]
            is_candidate[matches], is_candidate[i] = True, len(matches) > 0
    return (
        {name: member[name] for name in ("tile", "doc_id", "component")}
        for member in compress(members, is_candidate)
    )


def _verify_candidates(
    similarity: SimilarityConfig, members: list[dict]
) -> Iterator[dict]:
    """Yield the edges that merge a tile's components, using exact Jaccard similarity on unhashed shingles."""
    # A text with no words can only get here by sharing its id with another text.
    members = [member for member in members if member["text"].strip()]
    shingle_ids: dict[tuple[bytes, ...], int] = {}
    shingle_sets = [
        [
            shingle_ids.setdefault(shingle, len(shingle_ids))
            for shingle in extract_shingles(member["text"], similarity.shingle_words)
        ]
        for member in members
    ]
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    offsets = sizes_to_offsets(sizes)
    components = np.array([member["component"] for member in members])
    for i in range(len(members) - 1):
        rest = slice(i + 1, len(members))
        if (components[rest] == components[i]).all():
            return
        in_doc = np.zeros(len(shingle_ids), bool)
        in_doc[shingle_sets[i]] = True
        overlap = np.add.reduceat(
            in_doc[shingles[offsets[i + 1] :]],
            offsets[rest] - offsets[i + 1],
            dtype=np.int64,
        )
        is_match = 100 * overlap >= similarity.percent * (
            sizes[i] + sizes[rest] - overlap
        )
        root, *others = np.unique(
            np.append(components[rest][is_match], components[i])
        ).tolist()
        components[np.isin(components, others)] = root
        yield from ({"node": other, "parent": root} for other in others)


def _apply_per_tile(
    df: DataFrame, func: Callable[[list[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each tile's rows. Most tiles are tiny, so many of them share an Arrow batch."""

    def process_partition(batches: Batches) -> Batches:
        tiles = groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("tile")
        )
        results = (result for _, members in tiles for result in func(list(members)))
        while chunk := list(islice(results, _OUTPUT_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk)

    return map_batches(
        df.repartition("tile").sortWithinPartitions("tile", "doc_id"),
        process_partition,
        schema,
    )


def _find_shared_buckets(distinct_docs: DataFrame, bands: int) -> DataFrame:
    """Return the members of multi-document buckets, each with a smaller member id as its ``anchor`` if one exists.

    Only leaders, one per batch, are partitioned by the bucket key alone. The other members are partitioned by
    their leader too, which avoids skew even if one bucket holds most of the documents.
    """
    schema = "bucket long, doc_id long, weight long, leader long, is_shared boolean"
    members = map_batches(distinct_docs, partial(_emit_lsh_buckets, bands), schema)
    window = Window.partitionBy("bucket", "leader")
    anchor = F.coalesce("leader", F.min("doc_id").over(window))
    is_shared = F.count("*").over(window) > 1
    members = members.withColumns(
        {"anchor": anchor, "is_shared": F.col("is_shared") | is_shared}
    )
    return materialize(
        members.where("is_shared").select("bucket", "doc_id", "weight", "anchor")
    )


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Keep members of multi-component buckets, adding the weight ``inside`` and ``outside`` the ``largest`` one."""
    component_weights = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    buckets = component_weights.groupBy("bucket").agg(
        F.max(F.struct("weight", "component"))["component"].alias("largest"),
        F.max("weight").alias("inside"),
        (F.sum("weight") - F.max("weight")).alias("outside"),
    )
    members = members.select("bucket", "doc_id", "component", "weight")
    return materialize_as_table(
        lookup_join(members, buckets.where("outside > 0"), ["bucket"], ["doc_id"])
    )


def _merge_buckets(members: DataFrame) -> DataFrame:
    """Merge buckets that have the same largest component, unless that would increase the number of comparisons."""
    docs = members.groupBy("largest", "doc_id", "component", "weight").agg(
        F.expr("sum(inside + outside) AS met")
    )
    outside_weight = F.when(
        F.col("component") != F.col("largest"), F.col("weight")
    ).otherwise(0)
    groups = docs.groupBy("largest").agg(
        F.sum(F.col("weight") - outside_weight).alias("inside"),
        F.sum(outside_weight).alias("outside"),
        F.sum(outside_weight * F.col("met").cast("double")).alias("pairs_apart"),
    )
    groups = Lookup(
        groups.where("outside * double(inside + outside) <= pairs_apart").drop(
            "pairs_apart"
        ),
        ["largest"],
    )
    merged = groups.join(docs.drop("met"), ["doc_id"]).withColumn(
        "bucket", F.xxhash64("largest")
    )
    return groups.join(members, ["doc_id"], "left_anti").unionByName(merged)


class _NearDuplicateSearch:
    """Runs the search stages over the ``texts`` and ``sketches`` of the documents that share an LSH bucket."""

    def __init__(
        self,
        texts: DataFrame,
        sketches: DataFrame,
        similarity: SimilarityConfig,
        block_docs: int,
    ):
        self._texts = texts
        self._sketches = sketches
        self._similarity = similarity
        self._block_docs = block_docs

    def _n_blocks(self, weight: Column) -> Column:
        return F.ceil(weight / self._block_docs)

    def _with_texts(self, df: DataFrame) -> DataFrame:
        return self._texts.join(broadcast_if_small(df), "doc_id")

    def _links(self, tiles: DataFrame) -> DataFrame:
        """Return verified edges between components in each tile. Only texts that pass sketch screening are sent to tiles."""
        screen = partial(_screen_candidates, self._similarity.least_agreement())
        candidates = _apply_per_tile(
            tiles.join(self._sketches, "doc_id"),
            screen,
            "tile long, doc_id long, component long",
        )
        return _apply_per_tile(
            self._with_texts(candidates),
            partial(_verify_candidates, self._similarity),
            "node long, parent long",
        )

    def _anchor_links(self, members: DataFrame, iteration: int) -> DataFrame:
        """Return edges from tiles that each hold an anchor and one block of the documents whose smallest anchor it is."""
        followers = members.where("anchor != doc_id").groupBy("doc_id")
        followers = materialize(
            followers.agg(
                F.min("anchor").alias("anchor"), F.max("weight").alias("weight")
            )
        )
        anchors = followers.groupBy("anchor").agg(
            self._n_blocks(F.sum("weight")).alias("n_blocks")
        )
        tile = F.xxhash64(
            "anchor", F.pmod(F.xxhash64("doc_id", F.lit(iteration)), F.col("n_blocks"))
        ).alias("tile")
        tiles = lookup_join(
            followers, anchors.where("n_blocks > 1"), ["anchor"], ["doc_id"], "left"
        )
        tiles = tiles.select(
            tile, F.explode(F.array("doc_id", "anchor")).alias("doc_id")
        ).distinct()
        return self._links(tiles.withColumn("component", F.col("doc_id")))

    def _by_rarest_shingles(self, members: DataFrame) -> DataFrame:
        """Re-bucket documents by prefix filtering, with one bucket for each of a document's rarest shingles.

        With shingles ordered rarest first, the first shingle that two near-duplicates share must come early enough
        for it and the remaining ones to reach the overlap their set sizes require. No edges are therefore lost,
        while boilerplate shared by many documents sorts last and generates no candidates.
        """
        shingle_words = self._similarity.shingle_words
        threshold_pct = self._similarity.percent

        def explode_shingles(batches: Batches) -> Batches:
            for batch in slice_text_batches(batches):
                row_indices, hashes = hash_shingles(batch["text"], shingle_words)
                exploded = (
                    batch.select(["doc_id", "component"])
                    .take(row_indices)
                    .append_column("size", np.bincount(row_indices)[row_indices])
                )
                yield exploded.append_column("shingle", hashes.view(np.int64))

        texts = self._with_texts(members.select("doc_id", "component").distinct())
        shingles = materialize_as_table(
            map_batches(
                texts,
                explode_shingles,
                "doc_id long, component long, size long, shingle long",
            )
        )
        # Shingles found in only one component cannot produce an edge, so they are treated as the rarest.
        is_shared = (F.min("component") < F.max("component")).alias("is_shared")
        shared = (
            shingles.groupBy("shingle")
            .agg(F.count("*").alias("holders"), is_shared)
            .where("is_shared")
        )
        by_frequency_desc = Window.partitionBy("doc_id").orderBy(
            F.desc("holders"), "shingle"
        )
        ranked = lookup_join(shingles, shared, ["shingle"], ["doc_id"])
        n_left = F.col("n_left")
        size = F.col("size")
        ranked = ranked.withColumn(
            "n_left", F.row_number().over(by_frequency_desc).cast("long")
        )
        prefixes = materialize(
            ranked.where(100 * n_left >= threshold_pct * size).withColumnRenamed(
                "shingle", "bucket"
            )
        )

        def can_match(other_size: Column) -> Column:
            return (100 + threshold_pct) * n_left >= threshold_pct * (size + other_size)

        # In a matching pair, the smaller set could match one of its own size, and the larger the smallest such set.
        min_sizes = (
            prefixes.where(can_match(size))
            .groupBy("bucket")
            .agg(F.min(size).alias("smallest"))
        )
        candidates = lookup_join(prefixes, min_sizes, ["bucket"], ["doc_id"]).where(
            can_match(F.col("smallest"))
        )
        return candidates.selectExpr(
            "bucket",
            "doc_id",
            "component",
            f"1 + size div {_SHINGLES_PER_DOC} AS weight",
        )

    def _remaining_links(self, members: DataFrame) -> DataFrame:
        """Return edges from tiles that pair each block outside a bucket's largest component with every other block."""
        n_inside = self._n_blocks(F.col("inside"))
        n_outside = self._n_blocks(F.col("outside"))
        # Blocks outside the largest component are numbered from 0 upwards, those inside from -1 downwards.
        is_inside = F.col("component") == F.col("largest")
        doc_hash = F.xxhash64("doc_id")
        own_block = F.when(is_inside, -1 - F.pmod(doc_hash, n_inside)).otherwise(
            F.pmod(doc_hash, n_outside)
        )
        other_blocks = F.sequence(
            F.when(is_inside, 0).otherwise(-n_inside), n_outside - 1
        )
        block_pairs = (
            _merge_buckets(members)
            .withColumn("own", own_block)
            .withColumn("other", F.explode(other_blocks))
            .where("own != other")
        )
        tile = F.xxhash64(
            "bucket", F.least("own", "other"), F.greatest("own", "other")
        ).alias("tile")
        return self._links(block_pairs.select(tile, "doc_id", "component"))

    def roots(self, members: DataFrame) -> DataFrame:
        """Map each non-root ``node`` to its ``parent``, the smallest id in its connected component."""
        roots = find_connected_components(self._anchor_links(members, 0))
        prev_n_unconnected = math.inf
        is_hot = F.col("outside") > _CROWDED_BLOCKS * self._block_docs
        for iteration in count(1):
            members = members.join(
                broadcast_if_small(roots.toDF("doc_id", "parent")), "doc_id", "left"
            )
            members = _filter_unresolved_buckets(
                members.withColumn("component", F.coalesce("parent", "doc_id"))
            )
            hot_members = members.where(is_hot)
            n_unconnected = hot_members.where("component != largest").count()
            if not 0 < n_unconnected <= _WORTH_ANOTHER_TURN * prev_n_unconnected:
                break
            edges = self._anchor_links(
                hot_members.withColumnRenamed("largest", "anchor"), iteration
            )
            roots = find_connected_components(roots.unionByName(edges))
            prev_n_unconnected = n_unconnected
        is_large = F.col("outside") > self._block_docs
        if n_unconnected or members.where(is_large).count():
            refined = self._by_rarest_shingles(members.where(is_large))
            members = _filter_unresolved_buckets(
                materialize(
                    refined.unionByName(
                        members.where(~is_large).select(refined.columns)
                    )
                )
            )
        return find_connected_components(
            roots.unionByName(self._remaining_links(members))
        )


def near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the document's connected component. Two documents are linked if their
    word shingle sets have a Jaccard similarity of at least ``similarity.percent``. Words are split on ASCII
    whitespace, with A-Z lowercased. A text shorter than one shingle forms a single shingle; a null or blank text
    has none and is never linked. ``block_docs`` only affects how the work is partitioned.

    Documents are identified by id: rows with a null id are dropped, duplicate rows each get the same result, and
    different texts with the same id may connect their near-duplicates through it. Texts of any length are compared
    in full, with long ones placed in tiles of fewer documents. Other columns are not read.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    ).dropna()
    schema = "doc_id long, n_shingles long, set_hash binary, sketch binary"
    sketched = materialize(
        map_batches(texts, partial(_compute_sketches, similarity), schema)
    )

    duplicate_sets = sketched.where("n_shingles > 0").groupBy("set_hash")
    duplicate_sets = (
        duplicate_sets.agg(F.min("doc_id").alias("node"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    doc_nodes = lookup_join(sketched, duplicate_sets, ["set_hash"], ["doc_id"], "left")
    doc_nodes = materialize(
        doc_nodes.select(
            "doc_id", "n_shingles", "sketch", F.coalesce("node", "doc_id").alias("node")
        )
    )
    distinct_docs = doc_nodes.where("n_shingles > 0 AND node = doc_id")

    members = _find_shared_buckets(distinct_docs, similarity.bands)
    candidate_ids = broadcast_if_small(members.select("doc_id").distinct())
    candidate_sketches = materialize(
        distinct_docs.select("doc_id", "sketch").join(
            candidate_ids, "doc_id", "left_semi"
        )
    )
    candidate_texts = materialize(texts.join(candidate_ids, "doc_id", "left_semi"))
    roots = _NearDuplicateSearch(
        candidate_texts, candidate_sketches, similarity, block_docs
    ).roots(members)

    component = F.coalesce(F.when(F.col("n_shingles") > 0, F.col("parent")), "node")
    return lookup_join(doc_nodes, roots, ["node"], ["doc_id"], "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
    )
