"""List and read files on the executors, including hidden files.

Spark's built-in readers hold every path on the driver, and skip empty files and names that start with a dot or an
underscore. This module represents a listing as a DataFrame instead: one job lists each directory level through
Arrow filesystems, with a few directories per task. The driver only inspects the root.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import takewhile

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.operators.rows import create_local_df
from evenkeel.runtime import materialize, repartition_for_compute, get_parallelism
from evenkeel.sources.storage import Storage

TASK_BYTES = 64 << 20

_ENTRIES_SCHEMA = (
    "path string, is_file boolean, size bigint, modificationTime timestamp"
)
_WILDCARD = re.compile(r"[*?\[{\\]")
# Hadoop writes a checksum file next to each file on a mounted filesystem, and omits it from its own listings.
_CHECKSUM_FILE = re.compile(r"\..*\.crc", re.DOTALL)


def file_name() -> Column:
    return F.substring_index("path", "/", -1)


@dataclass(frozen=True)
class Tree:
    """A directory tree matching a glob: the ``root`` before the first wildcard, and a regex for each level below.

    Paths use Spark's format. Executors open the root through ``url``.
    """

    root: str
    url: str
    levels: tuple[str, ...]

    @classmethod
    def at(cls, spark: SparkSession, pattern: str) -> Tree | None:
        """Build the tree for a glob, or return None if Arrow cannot open the root or per-level matching won't work."""
        storage = Storage(spark, pattern)
        segments = pattern.rstrip("/").split("/")
        prefix = list(
            takewhile(lambda segment: not _WILDCARD.search(segment), segments)
        )
        root = "/".join([*prefix, "."])
        levels = tuple(map(storage.expression_for, segments[len(prefix) :]))
        if None in levels or not storage.exists(root):
            return None
        tree = cls(
            storage.qualified(root).rstrip("/"),
            storage.real_url(root).replace("s3a:", "s3:", 1),
            levels,
        )
        try:
            return tree if tree._root_info().type != fs.FileType.NotFound else None
        except (pa.ArrowException, OSError):
            return None

    def files(self, spark: SparkSession, recursive: bool = False) -> DataFrame:
        """List ``path``, ``size`` and ``modificationTime`` for matching files and files in matching directories."""
        info = self._root_info()
        entries = create_local_df(
            spark, [(self.root, info.is_file, info.size, info.mtime)], _ENTRIES_SCHEMA
        )
        for level in self.levels:
            entries = self._inside(entries).where(
                file_name().rlike(rf"(?s)\A(?:{level})\z")
            )
        listings = [entries, self._inside(entries)]
        while recursive and listings[-1].where("NOT is_file").count():
            listings.append(self._inside(listings[-1]))
        return reduce(DataFrame.union, listings).where("is_file").drop("is_file")

    def with_content(self, files: DataFrame, should_read: Column) -> DataFrame:
        """Add ``content`` for the files that match ``should_read``, with a partition count based on total size.

        The files are only read if a downstream step uses the column.
        """

        def read_files(paths: pa.Array) -> pa.Array:
            filesystem, to_fs_path = self.open()

            def read_bytes(path: str) -> bytes:
                with filesystem.open_input_file(to_fs_path(path)) as file:
                    return file.read()

            return pa.array(
                [path and read_bytes(path) for path in paths.to_pylist()], pa.binary()
            )

        total_bytes = files.agg(F.sum("size")).first()[0] or 0
        partitioned = files.repartition(
            max(
                get_parallelism(files.sparkSession), math.ceil(total_bytes / TASK_BYTES)
            ),
            "path",
        )
        return partitioned.withColumn(
            "content",
            F.arrow_udf(read_files, "binary")(F.when(should_read, F.col("path"))),
        )

    def open(self) -> tuple[fs.FileSystem, Callable[[str], str]]:
        """Return the Arrow filesystem and a function that maps paths under the root to paths on that filesystem."""
        filesystem, base_path = fs.FileSystem.from_uri(self.url)
        return filesystem, lambda path: base_path + path.removeprefix(self.root)

    def _root_info(self) -> fs.FileInfo:
        filesystem, to_fs_path = self.open()
        return filesystem.get_file_info(to_fs_path(self.root))

    def _inside(self, entries: DataFrame) -> DataFrame:
        """List the immediate children of the directories in ``entries``."""

        def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, to_fs_path = self.open()
            for folder in (
                path for batch in batches for path in batch["path"].to_pylist()
            ):
                children = filesystem.get_file_info(fs.FileSelector(to_fs_path(folder)))
                children = [
                    info
                    for info in children
                    if info.type in (fs.FileType.File, fs.FileType.Directory)
                ]
                children = [
                    info
                    for info in children
                    if not _CHECKSUM_FILE.fullmatch(info.base_name)
                ]
                yield pa.record_batch(
                    {
                        "path": pa.array(
                            [f"{folder}/{info.base_name}" for info in children],
                            pa.string(),
                        ),
                        "is_file": pa.array(
                            [info.is_file for info in children], pa.bool_()
                        ),
                        "size": pa.array([info.size for info in children], pa.int64()),
                        "modificationTime": pa.array(
                            [info.mtime for info in children], pa.timestamp("us", "UTC")
                        ),
                    }
                )

        folders = repartition_for_compute(
            entries.where("NOT is_file").select("path"), "path"
        )
        return materialize(folders.mapInArrow(list_folders, _ENTRIES_SCHEMA))
