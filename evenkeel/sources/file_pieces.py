"""Split large delimited files into size-bounded chunks, one per row, that the whole-file parsers can process.

A file's first chunk is its *head*: the leading lines, which include the header. Each later chunk prepends the head to
its own block of lines, so the same dialect is detected. ``n_repeated`` is the number of prepended lines, and
``n_skipped`` is the number of lines in the file between the head and the block.

Tasks read the file by byte range in two passes: one to count lines and check the encoding, and one to build the
chunks. Only one metadata row per range is materialized.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.functions.delimited import HEADER_SEARCH_LINES
from evenkeel.runtime import materialize
from evenkeel.sources.line_ranges import (
    byte_ranges,
    find_line_start,
    count_read_tasks,
    iter_blocks_in_range,
)
from evenkeel.sources.listing import Tree

_RANGE_STATS_SCHEMA = "path string, size bigint, split bigint, end bigint, n_lines bigint, is_utf8 boolean"
_CHUNK_SCHEMA = "path string, content binary, n_skipped bigint"


def as_single_chunks(files: DataFrame) -> DataFrame:
    """Add chunk metadata to rows whose content starts at the first line of the file."""
    return files.withColumns({"n_repeated": F.lit(0), "n_skipped": F.lit(0)})


def first_chunks(files: DataFrame) -> DataFrame:
    """Return one row per file, containing at least its head, whether or not ``files`` is chunked."""
    return files.where("n_repeated = 0") if "n_repeated" in files.columns else files


def read_chunks(tree: Tree, files: DataFrame) -> DataFrame:
    """Read the listed files as chunks with ``path``, ``content``, ``n_repeated`` and ``n_skipped``.

    A file containing any invalid UTF-8 is treated as Latin-1. All of its chunks are transcoded to UTF-8 for consistency.
    """
    file_window = Window.partitionBy("path")
    ranges = byte_ranges(files).mapInArrow(
        partial(_count_lines, tree), _RANGE_STATS_SCHEMA
    )
    n_skipped = F.sum("n_lines").over(file_window.orderBy("split")) - F.col("n_lines")
    ranges = ranges.withColumns(
        {"n_skipped": n_skipped, "is_utf8": F.bool_and("is_utf8").over(file_window)}
    )
    ranges = materialize(ranges.repartition(count_read_tasks(files), "path", "split"))

    head_chunks = ranges.where("split = 0").mapInArrow(
        partial(_read_head_chunks, tree), _CHUNK_SCHEMA
    )
    remaining_chunks = ranges.mapInArrow(
        partial(_read_remaining_chunks, tree), _CHUNK_SCHEMA
    )
    chunk_metadata = {
        "n_repeated": F.lit(HEADER_SEARCH_LINES),
        "n_skipped": F.col("n_skipped").cast("int"),
    }
    return as_single_chunks(head_chunks).unionByName(
        remaining_chunks.withColumns(chunk_metadata)
    )


def _opened(
    tree: Tree, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[dict, bytes, Iterator[bytes]]]:
    """Yield each byte range with its file's head and the blocks of subsequent lines that start within the range."""
    filesystem, resolve_path = tree.open()
    for row in (row for batch in batches for row in batch.to_pylist()):
        with filesystem.open_input_file(resolve_path(row["path"])) as file:
            head_end = 0
            for _ in range(HEADER_SEARCH_LINES):
                head_end = find_line_start(file, head_end + 1, row["size"])
            # Normalize line endings: a trailing CR would merge with the LF of a following blank line.
            head = b"".join(
                line + b"\n" for line in file.read_at(head_end, 0).splitlines()
            )
            yield row, head, iter_blocks_in_range(
                file, max(row["split"], head_end), row["end"], row["size"]
            )


def _is_utf8(content: bytes) -> bool:
    return content.isascii() or content.decode(errors="replace").encode() == content


def _count_lines(
    tree: Tree, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row, head, blocks in _opened(tree, batches):
        line_counts, utf8_flags = zip(
            *(
                (len(block.splitlines()), _is_utf8(block))
                for block in chain([head], blocks)
            )
        )
        yield pa.RecordBatch.from_pylist(
            [row | {"n_lines": sum(line_counts[1:]), "is_utf8": all(utf8_flags)}]
        )


def _build_chunk_batch(row: dict, content: bytes, n_skipped: int) -> pa.RecordBatch:
    utf8_content = content if row["is_utf8"] else content.decode("latin-1").encode()
    return pa.record_batch(
        {"path": [row["path"]], "content": [utf8_content], "n_skipped": [n_skipped]}
    )


def _read_head_chunks(
    tree: Tree, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row, head, _ in _opened(tree, batches):
        yield _build_chunk_batch(row, head, 0)


def _read_remaining_chunks(
    tree: Tree, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row, head, blocks in _opened(tree, batches):
        n_skipped = row["n_skipped"]
        for block in blocks:
            yield _build_chunk_batch(row, head + block, n_skipped)
            n_skipped += len(block.splitlines())
