"""Read CSV files from storage into the schemas of the ``report_files`` and ``bar_files`` tables.

Every file produces a row, so that a job can report the files it skips and why. Whole-file reads are limited to
2 GB. For larger files, use ``read_in_chunks``, ``large_sheets`` or ``report_folders``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.errors import NoUsableInputError
from evenkeel.operators.rows import create_local_df
from evenkeel.runtime import (
    broadcast_if_small,
    file_bytes,
    materialize,
    new_scratch_path,
)
from evenkeel.sources.file_pieces import as_single_chunks, read_chunks
from evenkeel.sources.listing import Tree
from evenkeel.sources.reports import FOLDER, MASTER
from evenkeel.sources.storage import Storage

_RAW_COLUMNS = ("path", "modificationTime", "content")


def _path_part(position_from_end: int) -> Column:
    return F.split_part(F.col("path"), F.lit("/"), F.lit(-position_from_end))


def read_raw(spark: SparkSession, pattern: str, recursive: bool = False) -> DataFrame:
    """Read the ``path``, ``modificationTime`` and ``content`` of a file, or of the files in a folder.

    Both listing and reading run on the executors. ``content`` is null for empty files, dotfiles, and non-CSV files
    whose name starts with an underscore.
    """
    tree = Tree.at(spark, pattern)
    if tree is None:
        return _read_through_hadoop(spark, pattern, recursive)
    return tree.with_content(
        list_input_files(spark, tree, pattern, recursive), is_data_file()
    ).select(*_RAW_COLUMNS)


def read_in_chunks(spark: SparkSession, pattern: str, suffix: str = "") -> DataFrame:
    """Read the ``path`` and ``file_bytes`` of a file or a folder's files, chunking large ones (see ``file_pieces``).

    Files whose names don't end with ``suffix`` are listed without content. On storage that only Spark's built-in
    readers can access, each file is a single chunk.
    """
    tree = Tree.at(spark, pattern)
    has_suffix = F.col("path").endswith(suffix)
    if tree is None:
        files = _read_through_hadoop(spark, pattern, recursive=False)
        return as_single_chunks(
            files.select(
                "path", F.when(has_suffix, F.col("content")).alias("file_bytes")
            )
        )
    listing = list_input_files(spark, tree, pattern, recursive=False)
    should_read = is_data_file() & has_suffix
    is_large = should_read & (F.col("size") > file_bytes(spark))
    chunks = as_single_chunks(
        tree.with_content(listing.where(~is_large), should_read).select(
            "path", "content"
        )
    )
    if listing.where(is_large).count():
        chunks = chunks.unionByName(read_chunks(tree, listing.where(is_large)))
    return chunks.withColumnRenamed("content", "file_bytes")


def list_input_files(
    spark: SparkSession, tree: Tree, pattern: str, recursive: bool
) -> DataFrame:
    """List the files in the tree for ``pattern``. Raises ``NoUsableInputError`` if there are none."""
    files = tree.files(spark, recursive)
    if not files.count():
        raise NoUsableInputError(f"There are no files at {pattern}.")
    return files


def is_data_file() -> Column:
    """Match non-empty files that are not hidden. CSV files with a leading underscore don't count as hidden."""
    return (F.col("size") > 0) & _path_part(1).rlike(r"(?s)\A(?:[^._]|_.*\.csv\z)")


def _read_through_hadoop(
    spark: SparkSession, pattern: str, recursive: bool
) -> DataFrame:
    """Fallback for ``read_raw`` on storage that only Spark's built-in readers can access.

    CSV files that Spark skips because of their names are read from temporary copies.
    """
    storage = Storage(spark, pattern)
    sizes = dict(storage.file_sizes(pattern, recursive))
    if not sizes:
        raise NoUsableInputError(f"There are no files at {pattern}.")
    listing = create_local_df(spark, sizes.items(), "path string, size bigint")
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", recursive)
    files = reader.load(pattern).select(*_RAW_COLUMNS)

    skipped_files = materialize(listing.join(files, "path", "left_anti"))
    has_data = (F.col("size") > 0) & _path_part(1).rlike(r"\A[^.].*\.csv\z")
    if paths_to_copy := [row.path for row in skipped_files.where(has_data).collect()]:
        scratch_dir = new_scratch_path(spark, "raw-files")
        for index, path in enumerate(paths_to_copy):
            storage.copy(path, f"{scratch_dir}/{index}")
        path_lookup = broadcast_if_small(
            create_local_df(spark, enumerate(paths_to_copy), "number int, path string")
        )
        copies = (
            reader.load(scratch_dir)
            .withColumn("number", _path_part(1).cast("int"))
            .drop("path")
        )
        files = files.unionByName(
            copies.join(path_lookup, "number").select(*_RAW_COLUMNS)
        )
    return files.unionByName(
        skipped_files.where(~has_data).select("path"), allowMissingColumns=True
    )


def as_report_files(raw: DataFrame, portfolio_id: Column, layout: Column) -> DataFrame:
    """Map raw files to the ``report_files`` schema. A non-numeric ``portfolio_id`` becomes null."""
    portfolio_id = portfolio_id.try_cast("bigint")
    is_unmatched = layout.isNull() | portfolio_id.isNull()
    return raw.select(
        F.xxhash64("path").alias("file_id"),
        portfolio_id.alias("portfolio_id"),
        layout.alias("layout"),
        F.when(is_unmatched, F.col("path")).otherwise(_path_part(1)).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("exported_at"),
        F.col("content").alias("file_bytes"),
    )


def read_master_sheet(
    spark: SparkSession, path: str, portfolio_id: int = 1
) -> DataFrame:
    """Read a single portfolio's master sheet."""
    return as_report_files(read_raw(spark, path), F.lit(portfolio_id), F.lit(MASTER))


def in_strategy_folder(raw: DataFrame, portfolio_id: int = 1) -> DataFrame:
    """Map raw files to ``report_files``, treating each as one strategy's report for the given portfolio."""
    return as_report_files(raw, F.lit(portfolio_id), F.lit(FOLDER))


def in_portfolio_tree(raw: DataFrame) -> DataFrame:
    """Map raw files at ``<id>/master.csv`` and ``<id>/strategies/<strategy>.csv`` to ``report_files``.

    Any other file has a null ``layout``. Files without a layout or portfolio use their full path as ``file_name``.
    """
    in_folder = _path_part(2) == "strategies"
    return as_report_files(
        raw,
        portfolio_id=F.when(in_folder, _path_part(3)).otherwise(_path_part(2)),
        layout=F.when(in_folder, FOLDER).when(_path_part(1) == "master.csv", MASTER),
    )


def read_strategy_folder(
    spark: SparkSession, path: str, portfolio_id: int = 1
) -> DataFrame:
    """Read a single portfolio's folder, which contains one report per strategy."""
    return in_strategy_folder(read_raw(spark, path), portfolio_id)


def read_portfolio_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read the portfolios stored as ``<id>/master.csv`` and ``<id>/strategies/<strategy>.csv`` under ``root``."""
    return in_portfolio_tree(read_raw(spark, root, recursive=True))


def read_chart_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read a chart export, or a folder of them, in chunks. The symbol is the file name without its extension."""
    return read_in_chunks(spark, path, ".csv").select(
        F.xxhash64("path").alias("bar_file_id"),
        F.regexp_replace(_path_part(1), r"\.csv\z", "").alias("symbol"),
        _path_part(1).alias("file_name"),
        "file_bytes",
        "n_repeated",
        "n_skipped",
    )
