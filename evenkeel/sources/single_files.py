"""Write a single sorted file of any size, without any one task sorting, formatting or holding all of the data.

Rows are range-partitioned, and each partition is sorted and written as a part file in the shared scratch directory.
The part files are then concatenated as bytes. On a mounted file system, tasks copy them in parallel, each to the
offset given by the total size of the preceding parts, so task retries are idempotent. Other stores support only
sequential writes, so one task streams the parts of each file, or the driver does if executors cannot open the store.
"""

from __future__ import annotations

import math
import os
import shutil
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, Row, Window
from pyspark.sql import functions as F

from evenkeel.operators.rows import create_local_df
from evenkeel.runtime import (
    Lookup,
    new_scratch_path,
    repartition_for_compute,
    get_parallelism,
)
from evenkeel.sources.listing import Tree, file_name
from evenkeel.sources.storage import Storage

PART_ROWS = 1_000_000
MERGED_CSV = "whole.csv"

_MOUNTED = "file:"
_BUFFER_BYTES = 8 << 20


def write_lines(
    lines: DataFrame, order_by: Sequence[str], path: str, opening: Sequence[str] = ()
) -> None:
    """Write a new UTF-8 file with the header lines in ``opening``, then the ``line`` column sorted by ``order_by``."""
    folder, _, name = path.rpartition("/")
    if Storage(lines.sparkSession, path).exists(path):
        raise FileExistsError(path)
    sorted_df = _range_partition(lines, order_by, lines.count() / PART_ROWS).select(
        "line"
    )
    _write_and_merge(
        sorted_df,
        DataFrameWriter.text,
        folder,
        name,
        "".join(f"{line}\n" for line in opening),
    )


def write_csv_per_key(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    folder: str,
    part_rows: int = PART_ROWS,
    **dialect,
) -> None:
    """Write exactly one sorted CSV file with a header for each key, to ``<folder>/<key>=<value>/``.

    A key with up to ``part_rows`` rows fits in one part file, which is written directly to its destination. Keys must
    not be null, and column names must not need quoting. ``rows`` is read several times, so materialize it first.
    """
    dialect |= {"lineSep": "\n", "partitionBy": key, "format": "csv"}
    large_keys = Lookup(
        rows.groupBy(key).count().where(F.col("count") > part_rows), [key]
    )
    small_df = repartition_for_compute(
        large_keys.join(rows, order_by, "left_anti"), key
    ).sortWithinPartitions(key, *order_by)
    small_df.write.save(folder, header=True, maxRecordsPerFile=0, **dialect)
    if n_rows := large_keys.table.agg(F.sum("count")).first()[0]:
        large_df = _range_partition(
            large_keys.join(rows, order_by, "left_semi"),
            [key, *order_by],
            n_rows / part_rows,
        )
        header = dialect.get("sep", ",").join(large_df.drop(key).columns)
        _write_and_merge(
            large_df,
            partial(DataFrameWriter.save, **dialect),
            folder,
            MERGED_CSV,
            f"{header}\n",
        )


def _range_partition(
    rows: DataFrame, order_by: Sequence[str], min_partitions: float
) -> DataFrame:
    n_partitions = max(get_parallelism(rows.sparkSession), math.ceil(min_partitions))
    return rows.repartitionByRange(n_partitions, *order_by).sortWithinPartitions(
        *order_by
    )


def _write_and_merge(
    sorted_df: DataFrame, write_fn: Callable, folder: str, name: str, opening: str
) -> None:
    """Write part files with ``write_fn``, then merge those of each subdirectory into ``<folder>/<subdir>/<name>``."""
    spark = sorted_df.sparkSession
    scratch_dir = new_scratch_path(sorted_df.sparkSession, "parts")
    write_fn(sorted_df.write.option("maxRecordsPerFile", 0), scratch_dir)
    scratch_storage = Storage(spark, scratch_dir)
    target_storage = Storage(spark, folder)
    target_storage.make_folder(folder)
    source = Tree.at(spark, scratch_dir)
    destination = Tree.at(spark, folder)
    if source:
        parts_df = source.files(spark, recursive=True)
    else:
        parts_df = create_local_df(
            spark,
            scratch_storage.file_sizes(scratch_dir, recursive=True),
            "path string, size bigint",
        )

    scratch_dir = scratch_storage.qualified(scratch_dir)
    folder = target_storage.qualified(folder)
    subdir = F.regexp_replace(
        F.substr("path", F.lit(len(scratch_dir) + 1)), r"/[^/]*\z", ""
    )
    target = F.concat(F.lit(folder), subdir, F.lit(f"/{name}"))
    part_number = F.split(file_name(), "-")[1].cast("int")
    parts_df = parts_df.where(file_name().startswith("part-")).withColumns(
        {"target": target, "number": part_number}
    )
    if scratch_dir.startswith(_MOUNTED) and folder.startswith(_MOUNTED):
        offset = F.sum("size").over(
            Window.partitionBy("target").orderBy("number")
        ) - F.col("size")
        repartition_for_compute(parts_df.withColumn("offset", offset), "path").foreach(
            partial(_write_part_at_offset, opening.encode())
        )
        return
    sorted_paths = F.sort_array(F.collect_list(F.struct("number", "path")))[
        "path"
    ].alias("parts")
    files_df = parts_df.groupBy("target").agg(sorted_paths)
    if source and destination and not destination.levels:
        repartition_for_compute(files_df, "target").foreach(
            partial(_concat_parts, source, destination, opening.encode())
        )
    else:
        for file in files_df.toLocalIterator():
            target_storage.join(file.target, opening.encode(), file.parts)


def _concat_parts(source: Tree, destination: Tree, opening: bytes, file: Row) -> None:
    (source_fs, resolve_source), (target_fs, resolve_target) = (
        source.open(),
        destination.open(),
    )
    target_fs.create_dir(os.path.dirname(resolve_target(file.target)))
    with target_fs.open_output_stream(
        resolve_target(file.target), compression=None
    ) as out_stream:
        out_stream.write(opening)
        for path in file.parts:
            with source_fs.open_input_file(resolve_source(path)) as in_stream:
                shutil.copyfileobj(in_stream, out_stream, _BUFFER_BYTES)


def _write_part_at_offset(opening: bytes, part: Row) -> None:
    source, target = (path.removeprefix(_MOUNTED) for path in (part.path, part.target))
    os.makedirs(os.path.dirname(target), exist_ok=True)
    # Open the target without truncating it, because other tasks write to it concurrently.
    with open(source, "rb") as in_stream, open(
        os.open(target, os.O_WRONLY | os.O_CREAT, 0o666), "wb"
    ) as out_stream:
        if part.offset == 0:
            out_stream.write(opening)
        out_stream.seek(len(opening) + part.offset)
        shutil.copyfileobj(in_stream, out_stream, _BUFFER_BYTES)
