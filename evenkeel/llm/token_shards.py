"""Storage for a tokenised corpus as compressed wavelet matrices, with one file per shard.

Each shard is a single-row, Zstandard-compressed Parquet file containing the bit planes, the alphabet and the
document boundaries. This lets Spark write to any supported storage system, commit each task's output exactly
once, and read shard sizes without loading the bit planes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.llm.documents import text_or_empty
from evenkeel.llm.encoding import Encoder
from evenkeel.llm.tasks import Batches, map_batches, release_memory
from evenkeel.llm.texts import from_byte_buffer, sizes_to_offsets, slice_text_batches
from evenkeel.llm.wavelet import WaveletMatrix
from evenkeel.operators.series import Series
from evenkeel.runtime import materialize

SHARD_TEXT_BYTES = 8 << 20
TASK_TEXT_BYTES = 64 << 20
_SLICE_BYTES = 1 << 18

# ``part`` is the id of the partition that wrote the shard; ``part_offset`` is the shard's token offset within it.
_SHARD_SCHEMA = """
    part long, part_offset long, n_tokens long, doc_ids array<long>, doc_offsets array<long>,
    alphabet array<int>, planes binary"""


def _encode_shards(
    definition: str, end_id: int, shard_bytes: int, batches: Batches
) -> Iterator[list[tuple]]:
    """Tokenise batches and yield each shard as a list of (doc ids, token ids, per-document token counts) slices."""
    encoder, slices, n_bytes = None, [], 0
    for batch in slice_text_batches(batches, min(shard_bytes, _SLICE_BYTES)):
        if slices and n_bytes + batch["text"].nbytes > shard_bytes:
            yield slices
            slices, n_bytes = [], 0
        encoder = encoder or Encoder(definition)
        token_ids, offsets = encoder.encode(batch["text"])
        token_ids = np.insert(token_ids, offsets[1:], end_id)
        # Copy ``doc_id`` so that the batch's text buffers can be freed.
        doc_ids = pa.concat_arrays([batch["doc_id"]])
        slices.append(
            (
                doc_ids,
                token_ids.astype(np.min_scalar_type(token_ids.max())),
                np.diff(offsets) + 1,
            )
        )
        n_bytes += batch["text"].nbytes
    if slices:
        yield slices


def _build_shards(
    definition: str, end_id: int, shard_bytes: int, batches: Batches
) -> Batches:
    token_offset = 0
    for slices in _encode_shards(definition, end_id, shard_bytes, batches):
        doc_ids, token_ids, token_counts = zip(*slices)
        release_memory()
        doc_ids = pa.concat_arrays(doc_ids)
        matrix = WaveletMatrix.build(np.concatenate(token_ids))
        yield pa.record_batch(
            {
                "part": [TaskContext.get().partitionId()],
                "part_offset": [token_offset],
                "n_tokens": [matrix.length],
                "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                "doc_offsets": [sizes_to_offsets(np.concatenate(token_counts))],
                "alphabet": [matrix.alphabet],
                "planes": [matrix.packed],
            }
        )
        token_offset += matrix.length


def _range_partition_by_bytes(df: DataFrame, shard_bytes: int) -> DataFrame:
    """Range-partition and sort rows, balancing bytes per partition. Bounds come from a narrow table of ids and sizes."""
    df = df.withColumn("text_hash", F.xxhash64("text"))
    sort_key = F.struct("doc_id", "text_hash")
    sizes = materialize(
        df.select(sort_key.alias("place"), (F.octet_length("text") + 8).alias("size"))
    )
    n_bytes = sizes.agg(F.sum("size")).first()[0] or 1
    # Larger tasks get more word cache hits, so use only as many as the core count or data size requires.
    parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_bytes / shard_bytes),
    )
    partition_bytes, bounds = min(n_bytes // parallelism + 1, TASK_TEXT_BYTES), []
    if partition_bytes <= n_bytes:
        cumulative_sizes = (
            Series.of(sizes, [], ["place.doc_id", "place.text_hash"])
            .sums_so_far(end="size")
            .rows()
        )
        boundary_rows = cumulative_sizes.where(
            f"end div {partition_bytes} > (end - size) div {partition_bytes}"
        )
        bounds = [
            bound
            for _, bound in sorted(
                boundary_rows.select("end", F.to_json("place")).collect()
            )
        ]

    def binary_search_step(index: Column, stride: Column) -> Column:
        bounds_array = F.from_json(
            F.lit(f"[{','.join(bounds)}]"), "array<struct<doc_id long, text_hash long>>"
        )
        return F.when(
            F.get(bounds_array, index + stride - 1) < sort_key, index + stride
        ).otherwise(index)

    partition_id = F.aggregate(
        F.lit([1 << bit for bit in range(len(bounds).bit_length(), -1, -1)]),
        F.lit(0),
        binary_search_step,
    )
    return df.repartitionById(len(bounds) + 1, partition_id).sortWithinPartitions(
        "doc_id", "text_hash"
    )


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: pa.Array
    doc_offsets: np.ndarray
    matrix: WaveletMatrix


class TokenShards:
    """A directory of token shards. Positions are zero-based token offsets into the whole corpus."""

    def __init__(self, spark: SparkSession, path: str):
        self._files = spark.read.schema(_SHARD_SCHEMA).parquet(path)
        part_sizes = sorted(
            self._files.groupBy("part").agg(F.sum("n_tokens")).collect()
        )
        self._part_starts = dict(
            zip(
                (part for part, _ in part_sizes),
                accumulate((size for _, size in part_sizes), initial=0),
            )
        )

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_file: str,
        end_id: int,
        shard_bytes: int = SHARD_TEXT_BYTES,
    ) -> TokenShards:
        """Tokenise each text in full, append ``end_id`` and write shards in ``doc_id`` order to a new directory.

        A shard holds whole documents totalling up to ``shard_bytes`` of text; a longer text gets its own shard.
        A null or empty text is encoded as just ``end_id``. Every row is written: null ids sort first, and rows
        with duplicate ids are ordered by text hash. An empty table produces a directory with no shards. Only
        the ``doc_id`` and ``text`` columns are read.
        """
        partitioned = _range_partition_by_bytes(
            docs.select(F.col("doc_id").cast("long"), text_or_empty()), shard_bytes
        )
        build_fn = partial(
            _build_shards,
            Path(tokenizer_file).read_text(encoding="utf-8"),
            end_id,
            shard_bytes,
        )
        shards = map_batches(partitioned, build_fn, _SHARD_SCHEMA)
        shards.write.options(compression="zstd", maxRecordsPerFile=1).parquet(path)
        return cls(docs.sparkSession, path)

    def _ask(
        self, shards: DataFrame, query_fn: Callable[[_Shard], dict], schema: str
    ) -> DataFrame:
        part_starts = self._part_starts

        def query_shards(batches: Batches) -> Batches:
            for row in (row for batch in batches for row in batch.to_struct_array()):
                start = part_starts[row["part"].as_py()] + row["part_offset"].as_py()
                alphabet = row["alphabet"].values.to_numpy()
                doc_offsets = row["doc_offsets"].values.to_numpy()
                matrix = WaveletMatrix(
                    row["planes"].as_py(), alphabet, row["n_tokens"].as_py()
                )
                yield pa.record_batch(
                    query_fn(_Shard(start, row["doc_ids"].values, doc_offsets, matrix))
                )

        return map_batches(shards, query_shards, schema)

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed little-endian int32)."""

        def decode(shard: _Shard) -> dict:
            token_id_bytes = (
                shard.matrix.decode().astype("<i4", copy=False).view(np.uint8)
            )
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.doc_offsets[:-1],
                "n_tokens": np.diff(shard.doc_offsets),
                "ids": from_byte_buffer(token_id_bytes, 4 * shard.doc_offsets).cast(
                    pa.binary()
                ),
            }

        return self._ask(
            self._files, decode, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the ``token_id`` at each in-range ``position``, reading only the relevant partitions."""
        unique_positions = np.unique(np.array(positions, np.int64))
        part_indices = set(
            np.searchsorted(list(self._part_starts.values()), unique_positions, "right")
            - 1
        )
        parts = [
            part
            for index, part in enumerate(self._part_starts)
            if index in part_indices
        ]

        def lookup_tokens(shard: _Shard) -> dict:
            shard_positions = unique_positions[
                (unique_positions >= shard.start)
                & (unique_positions < shard.start + shard.matrix.length)
            ]
            return {
                "position": shard_positions,
                "token_id": shard.matrix.access(shard_positions - shard.start),
            }

        return self._ask(
            self._files.where(F.col("part").isin(parts)),
            lookup_tokens,
            "position long, token_id int",
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return ``n_occurrences`` for each ``token_id``, using two rank queries per bit plane of each shard."""
        unique_ids = np.unique(np.array(token_ids, np.int32))

        def count_tokens(shard: _Shard) -> dict:
            return {
                "token_id": unique_ids,
                "n": np.array(
                    [shard.matrix.count(token_id) for token_id in unique_ids], np.int64
                ),
            }

        shard_counts = self._ask(self._files, count_tokens, "token_id int, n long")
        return shard_counts.groupBy("token_id").agg(F.sum("n").alias("n_occurrences"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every ``position`` of a token, with its ``doc_id`` and its offset in that document (``place``)."""

        def locate(shard: _Shard) -> dict:
            local_positions = shard.matrix.locate(token_id)
            doc_indices = (
                np.searchsorted(shard.doc_offsets, local_positions, "right") - 1
            )
            offsets_in_doc = local_positions - shard.doc_offsets[doc_indices]
            return {
                "position": shard.start + local_positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "place": offsets_in_doc,
            }

        matching_shards = self._files.where(F.array_contains("alphabet", token_id))
        return self._ask(
            matching_shards, locate, "position long, doc_id long, place long"
        )
