"""Read lines in parallel by byte range, from files of any size and name.

Each range reads the lines that start within it, continuing past its end to complete the last one. Every line is
therefore read exactly once, even if a range boundary falls in the middle of a CRLF.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.runtime import file_bytes, get_parallelism
from evenkeel.sources.listing import TASK_BYTES, Tree

_LINES_SCHEMA = "path string, split bigint, position bigint, content binary"
_LINE_BREAK = re.compile(rb"\r\n?|\n")
_PROBE_BYTES, _STRETCH_BYTES = 1 << 12, 1 << 20


def count_read_tasks(files: DataFrame) -> int:
    """Return the number of tasks to use for reading ``files``, based on their total size."""
    total_bytes = files.agg(F.sum("size")).first()[0] or 0
    return max(get_parallelism(files.sparkSession), math.ceil(total_bytes / TASK_BYTES))


def byte_ranges(files: DataFrame) -> DataFrame:
    """Split files into byte ranges across partitions: ``path``, file ``size``, ``split`` (start offset) and ``end``."""
    range_bytes = file_bytes(files.sparkSession)
    starts = F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes))
    ranges = files.where("size > 0").select(
        "path", "size", F.explode(starts).alias("split")
    )
    return ranges.withColumn("end", F.col("split") + range_bytes).repartition(
        count_read_tasks(files), "path", "split"
    )


def read_raw_lines(tree: Tree, files: DataFrame) -> DataFrame:
    """Read each line's undecoded ``content`` with its ``path``, ``split`` and ``position`` within the split."""
    return byte_ranges(files).mapInArrow(partial(_read_ranges, tree), _LINES_SCHEMA)


def _read_ranges(
    tree: Tree, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, to_fs_path = tree.open()
    for path, size, start, end in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        lines_read = 0
        with filesystem.open_input_file(to_fs_path(path)) as file:
            for lines in iter_lines_in_range(file, start, end, size):
                yield pa.record_batch(
                    {
                        "path": pa.repeat(path, len(lines)),
                        "split": np.full(len(lines), start),
                        "position": lines_read + np.arange(len(lines)),
                        "content": pa.array(lines, pa.binary()),
                    }
                )
                lines_read += len(lines)


def iter_lines_in_range(
    file: pa.NativeFile, start: int, end: int, size: int
) -> Iterator[list[bytes]]:
    """Yield batches of the lines that start in ``[start, end)``. Bytes beyond ``size`` are ignored."""
    return map(bytes.splitlines, iter_blocks_in_range(file, start, end, size))


def iter_blocks_in_range(
    file: pa.NativeFile, start: int, end: int, size: int
) -> Iterator[bytes]:
    """Yield the lines that start in ``[start, end)`` as line-aligned byte blocks, including line breaks."""
    end = min(end, size)
    block_start = find_line_start(file, start, end)
    while block_start < end:
        block_end = find_line_start(file, min(block_start + _STRETCH_BYTES, end), size)
        yield file.read_at(block_end - block_start, block_start)
        block_start = block_end


def find_line_start(file: pa.NativeFile, offset: int, limit: int) -> int:
    """Return the first line start at or after ``offset``, or ``limit`` if there is none before it."""
    if offset == 0:
        return 0
    for probe_start in range(offset - 1, limit, _PROBE_BYTES):
        # Read one extra byte to detect a CRLF that spans two probes.
        match = _LINE_BREAK.search(
            file.read_at(min(_PROBE_BYTES + 1, limit - probe_start), probe_start)
        )
        if match and match.start() < _PROBE_BYTES:
            return probe_start + match.end()
    return limit
