"""Token alignment between two tokenizers, for transferring labels, logits or embeddings across vocabularies.

Side A is a byte-level BPE from the ``tokenizers`` library and side B is a SentencePiece model. Two tokens are
*linked* if their byte spans overlap, and the token boundaries shared by both sides split a text into *groups*.
The document frequency of each linked id pair determines the best B token for each A token.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from evenkeel.llm.documents import text_or_empty
from evenkeel.llm.encoding import Encoder
from evenkeel.llm.tasks import Batches, map_batches
from evenkeel.llm.texts import (
    as_bytes,
    count_features,
    from_byte_buffer,
    to_byte_buffer,
    sizes_to_offsets,
    slice_text_batches,
)
from evenkeel.llm.token_windows import (
    CLOSES_A,
    CLOSES_B,
    ID_BITS,
    Alignments,
    Tokens,
    Vocabulary,
    WindowAlignmentCache,
)
from evenkeel.runtime import (
    MAX_BROADCAST_BYTES,
    lookup_join,
    materialize,
    materialize_as_table,
)

# Record layout of the binary ``links`` column: an id pair and the number of links between them in the text.
LINK_DTYPE = np.dtype([("a_id", "<i4"), ("b_id", "<i4"), ("n_links", "<i4")])
MAX_BROADCAST_PAIRS = MAX_BROADCAST_BYTES // 17

_ALIGNMENT_SCHEMA = (
    "n_a long, n_b long, n_groups long, n_links long, groups string, links binary"
)
_LINKED_TOKENS_SCHEMA = (
    "a_ids array<int>, b_ids array<int>, links array<struct<a int, b int>>"
)
# Alignment needs on the order of a hundred bytes of working memory per byte of text.
_SLICE_BYTES = 1 << 18
_BYTE_PIECE_PATTERN = re.compile("<0x([0-9A-F]{2})>")
_SPACE_MARK = "▁"


def _piece_to_bytes(piece: str) -> bytes:
    byte_match = _BYTE_PIECE_PATTERN.fullmatch(piece)
    return (
        bytes.fromhex(byte_match[1])
        if byte_match
        else piece.replace(_SPACE_MARK, " ").encode()
    )


class _TokenizerPair:
    """Task-local instances of both tokenizers."""

    def __init__(self, a_definition: str, b_model: bytes):
        self._a = Encoder(a_definition, special_as_text=True)
        self._b = SentencePieceProcessor(model_proto=b_model)
        self._a_vocabulary = Vocabulary(self._a.spellings(), "|")
        self._b_vocabulary = Vocabulary(
            [_piece_to_bytes(self._b.id_to_piece(i)) for i in range(len(self._b))], ";"
        )

    def encode(self, texts: pa.Array) -> tuple[Tokens, Tokens]:
        """Tokenise each full text on both sides. A text that fails to round-trip on either side gets no tokens."""
        texts = as_bytes(texts)
        prefixed = pc.binary_join_element_wise(
            pa.scalar(b"", texts.type), texts, pa.scalar(b" ", texts.type)
        )
        a = Tokens(self._a_vocabulary, *self._a.encode(prefixed))
        piece_ids = [
            self._b.encode(text.decode(errors="replace"), return_type="numpy")
            for text in texts.to_pylist()
        ]
        b = Tokens(
            self._b_vocabulary,
            np.concatenate(piece_ids),
            sizes_to_offsets(list(map(len, piece_ids))),
        )
        round_trips = pc.binary_length(texts).to_numpy() > 0
        for side in a, b:
            round_trips &= pc.equal(side.spelled(), prefixed).to_numpy(
                zero_copy_only=False
            )
        return a.only(round_trips), b.only(round_trips)


def _iter_aligned_slices(
    a_definition: str, b_model: bytes, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, Tokens, Tokens, Alignments]]:
    tokenizers, cache = None, WindowAlignmentCache()
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        tokenizers = tokenizers or _TokenizerPair(a_definition, b_model)
        a, b = tokenizers.encode(batch["text"])
        yield batch, a, b, cache.align(a, b)


def _map_texts(
    docs: DataFrame,
    a_file: str,
    b_file: str,
    batch_fn: Callable[..., Batches],
    columns: str,
) -> DataFrame:
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    batch_fn = partial(
        batch_fn, Path(a_file).read_text(encoding="utf-8"), Path(b_file).read_bytes()
    )
    return map_batches(
        texts, batch_fn, f"{texts.drop('text').schema.toDDL()}, {columns}"
    )


def _align_texts(a_definition: str, b_model: bytes, batches: Batches) -> Batches:
    for batch, a, b, alignments in _iter_aligned_slices(a_definition, b_model, batches):
        row_indices = np.repeat(np.arange(len(batch)), alignments.n_links)
        row_indices, pairs, n_links = count_features(
            iter([(row_indices, alignments.pairs)]), 2 * ID_BITS
        )
        links = np.rec.fromarrays(
            [*np.divmod(pairs, 1 << ID_BITS), n_links], dtype=LINK_DTYPE
        )
        offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_a": np.diff(a.offsets),
                "n_b": np.diff(b.offsets),
                "n_groups": alignments.n_groups,
                "n_links": alignments.n_links,
                "groups": alignments.groups.cast(pa.string()),
                "links": from_byte_buffer(
                    links.view(np.uint8), LINK_DTYPE.itemsize * offsets
                ).cast(pa.binary()),
            }
        )


def align_tokens(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Align the tokens of both tokenizers for each document.

    Returns ``doc_id``, the token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``groups`` and ``links``.
    ``groups`` lists all ids in order, as in ``a1,a2|b1;a3|b2,b3``. ``links`` holds one ``LINK_DTYPE`` record per
    distinct id pair; use ``explode_links`` to unpack it.

    A encodes the text with a leading space; B adds that space itself. Special tokens are not added, and
    special-token strings in the input are treated as plain text.

    Null or empty texts produce no tokens, nor do texts that fail to round-trip byte for byte through either
    tokenizer, such as those containing invalid UTF-8 or U+2581. Texts are never truncated. Rows are processed
    independently and without a shuffle, so ids may be null or duplicated. Only ``doc_id`` and ``text`` are read,
    and empty input produces empty output.
    """
    return _map_texts(docs, a_file, b_file, _align_texts, _ALIGNMENT_SCHEMA)


def _compute_link_positions(
    a_definition: str, b_model: bytes, batches: Batches
) -> Batches:
    for batch, a, b, alignments in _iter_aligned_slices(a_definition, b_model, batches):
        positions = [
            alignments.positions(side).astype(np.int32) for side in (CLOSES_A, CLOSES_B)
        ]
        links = pa.ListArray.from_arrays(
            sizes_to_offsets(alignments.n_links),
            pa.StructArray.from_arrays(positions, ["a", "b"]),
        )
        a_ids, b_ids = (
            pa.ListArray.from_arrays(side.offsets, side.ids) for side in (a, b)
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "a_ids": a_ids, "b_ids": b_ids, "links": links}
        )


def link_tokens(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Return ``doc_id``, ``a_ids``, ``b_ids`` and all ``links`` in text order for each document.

    Each link holds the zero-based positions ``a`` and ``b`` of its two tokens. The rules of ``align_tokens``
    apply; a text with no tokens produces three empty arrays.
    """
    return _map_texts(
        docs, a_file, b_file, _compute_link_positions, _LINKED_TOKENS_SCHEMA
    )


def project_token_values(values: str | Column, to: str = "b") -> Column:
    """Project an array of per-token values, such as tags or a loss mask, from the other side onto side ``to``.

    Applies to the output of ``link_tokens``. Each target token takes the value of the source token that contains
    its first byte, or null if ``values`` is too short.
    """
    if to not in ("a", "b"):
        raise ValueError(f"The sides are a and b, not {to!r}.")
    first_links = F.filter(
        "links", lambda link, i: ~link[to].eqNullSafe(F.get("links", i - 1)[to])
    )
    return F.transform(
        first_links, lambda link: F.get(values, link["a" if to == "b" else "b"])
    )


def _unpack_links(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated link records of all rows, and each row's offset into them."""
    data, offsets = to_byte_buffer(batch["links"])
    return data.view(LINK_DTYPE), offsets // LINK_DTYPE.itemsize


def _pack_id_pairs(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return a_ids.astype(np.int64) << ID_BITS | b_ids


def explode_links(aligned: DataFrame) -> DataFrame:
    """Explode ``links`` into one row per ``a_id`` and ``b_id`` pair, with its ``n_links``.

    Other columns are repeated on every output row, so select only the ones you need first.
    """

    def explode_batches(batches: Batches) -> Batches:
        for batch in batches:
            links, offsets = _unpack_links(batch)
            exploded = batch.drop_columns("links").take(
                np.repeat(np.arange(len(batch)), np.diff(offsets))
            )
            for name in LINK_DTYPE.names:
                exploded = exploded.append_column(name, links[name])
            yield exploded

    df = aligned.drop("n_links")
    return map_batches(
        df,
        explode_batches,
        f"{df.drop('links').schema.toDDL()}, a_id int, b_id int, n_links int",
    )


def _count_pairs(batches: Batches) -> Batches:
    for batch in batches:
        links, _ = _unpack_links(batch)
        pairs, n_docs = np.unique(
            _pack_id_pairs(links["a_id"], links["b_id"]), return_counts=True
        )
        a_ids, b_ids = np.array(np.divmod(pairs, 1 << ID_BITS), np.int32)
        yield pa.record_batch({"a_id": a_ids, "b_id": b_ids, "n_docs": n_docs})


def count_token_pairs(aligned: DataFrame) -> DataFrame:
    """Return the document frequency ``n_docs`` of each linked ``a_id`` and ``b_id`` pair.

    ``is_best`` marks the most frequent pair for each ``a_id``, including ties.
    """
    counts = map_batches(
        aligned.select("links"), _count_pairs, "a_id int, b_id int, n_docs long"
    )
    counts = counts.groupBy("a_id", "b_id").agg(F.sum("n_docs").alias("n_docs"))
    return counts.withColumn(
        "is_best", F.col("n_docs") == F.max("n_docs").over(Window.partitionBy("a_id"))
    )


def _add_support(
    pairs: np.ndarray, values: dict[str, np.ndarray], batches: Batches
) -> Batches:
    for batch in batches:
        links, offsets = _unpack_links(batch)
        link_keys = _pack_id_pairs(links["a_id"], links["b_id"])
        pair_indices = np.searchsorted(pairs, link_keys)
        is_matched = pairs[pair_indices] == link_keys
        result = batch.drop_columns("links")
        n_links = links["n_links"] * is_matched
        unmatched = np.flatnonzero(~is_matched)
        for name, per_pair in values.items():
            result = result.append_column(
                name,
                np.diff(sizes_to_offsets(n_links * per_pair[pair_indices])[offsets]),
            )
        unmatched_links = from_byte_buffer(
            links[unmatched].view(np.uint8),
            LINK_DTYPE.itemsize * np.searchsorted(unmatched, offsets),
        )
        yield result.append_column("links", unmatched_links.cast(pa.binary()))


def _with_local_support(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add support columns by map-side lookup in a bounded table of pair counts, keeping only unmatched ``links``."""
    table = counts.toArrow().sort_by([("a_id", "ascending"), ("b_id", "ascending")])
    pairs = np.append(
        _pack_id_pairs(table["a_id"].to_numpy(), table["b_id"].to_numpy()),
        1 << 2 * ID_BITS,
    )
    values = {
        "n_best": np.append(table["is_best"], False),
        "count_sum": np.append(table["n_docs"], 0),
    }
    schema = f"{aligned.drop('links').schema.toDDL()}, n_best long, count_sum long, links binary"
    return map_batches(aligned, partial(_add_support, pairs, values), schema)


def _find_broadcast_min_count(counts: DataFrame, max_pairs: int) -> int:
    """Return the smallest power-of-two ``n_docs`` threshold that keeps at most ``max_pairs`` pairs, or 0 if all fit."""
    if counts.count() <= max_pairs:
        return 0
    log2_buckets = sorted(
        counts.groupBy(F.length(F.bin("n_docs"))).count().collect(), reverse=True
    )
    running_totals = accumulate(n_pairs for _, n_pairs in log2_buckets)
    return next(
        1 << n_bits
        for (n_bits, _), total in zip(log2_buckets, running_totals)
        if total > max_pairs
    )


def with_link_support(
    aligned: DataFrame, counts: DataFrame, max_broadcast: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace ``links`` with ``n_best`` (number of best-pair links) and ``count_sum`` (``n_docs`` summed over links).

    ``counts`` is the output of ``count_token_pairs`` for this corpus or another; missing pairs count as 0. Up to
    ``max_broadcast`` of the most frequent pairs are broadcast, which resolves most links map-side. Only the links
    of rarer pairs are shuffled and joined to their counts. The result does not depend on ``max_broadcast``.
    """
    counts = materialize(counts)
    min_count = _find_broadcast_min_count(counts, max_broadcast)
    df = _with_local_support(aligned, counts.where(F.col("n_docs") >= min_count))
    if not min_count:
        return df.drop("links")

    # Ids may be null or duplicated, so add a surrogate key and materialise it to keep it stable.
    df = materialize_as_table(df.withColumn("_row", F.monotonically_increasing_id()))
    rare_counts = counts.where(F.col("n_docs") < min_count)
    rare_links = lookup_join(
        explode_links(df.select("_row", "links")),
        rare_counts,
        ["a_id", "b_id"],
        ["_row"],
    )
    per_link = {"n_best": F.col("is_best").cast("long"), "count_sum": F.col("n_docs")}
    sums = F.struct(
        *(
            F.sum(F.col("n_links") * value).alias(name)
            for name, value in per_link.items()
        )
    )
    df = df.drop("links").join(
        rare_links.groupBy("_row").agg(sums.alias("_rare")), "_row", "left"
    )
    totals = {
        name: F.col(name) + F.coalesce(F.col("_rare")[name], F.lit(0))
        for name in per_link
    }
    return df.withColumns(totals).drop("_row", "_rare")
