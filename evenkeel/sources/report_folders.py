"""Read folders of trade reports with files of any size.

Small files are read whole. Large files are read as lines in parallel, and their rows in the files DataFrame hold
only their first lines. The same rules then determine each file's header and column roles, or the reason to skip it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.functions.delimited import BYTE_ORDER_MARK
from evenkeel.runtime import file_bytes, lookup_join, materialize
from evenkeel.sources import raw_files, reports
from evenkeel.sources.delimited import split_cells
from evenkeel.sources.large_sheets import read_lines_by_range, collect_head_lines
from evenkeel.sources.listing import Tree

# Maps raw files to the ``report_files`` schema based on their paths.
PathResolver = Callable[[DataFrame], DataFrame]


def read_reports(
    spark: SparkSession,
    pattern: str,
    resolve_paths: PathResolver,
    recursive: bool = False,
    decimal_mark: str = ",",
) -> tuple[DataFrame, DataFrame]:
    """Return the validated records of the current reports, and a DataFrame with one row per file.

    Large files that are not reports, such as archives, are listed but not opened. On storage that only Spark's
    built-in readers can access, every file is read whole.
    """
    tree = Tree.at(spark, pattern)
    if tree is None:
        files = resolve_paths(raw_files.read_raw(spark, pattern, recursive))
        return (
            _read_whole_files(reports.get_current_reports(files), decimal_mark),
            files,
        )
    listing = raw_files.list_input_files(spark, tree, pattern, recursive)
    is_large = raw_files.is_data_file() & (F.col("size") > file_bytes(spark))
    files = resolve_paths(
        tree.with_content(listing.where(~is_large), raw_files.is_data_file())
    )
    if not listing.where(is_large).count():
        return (
            _read_whole_files(reports.get_current_reports(files), decimal_mark),
            files,
        )

    lines, file_heads = _read_large_files(tree, listing.where(is_large), resolve_paths)
    files = files.withColumn("is_large", F.lit(False)).unionByName(
        file_heads.withColumn("is_large", F.lit(True))
    )
    current = reports.get_current_reports(files)
    layouts = reports.resolve_column_roles(current.where("is_large")).withColumn(
        "n_columns", F.size("column_names")
    )
    lines = lookup_join(
        lines, layouts.drop("lines", "column_names"), ["file_id"], ["line_no"]
    )
    records = reports.validate_cells(
        split_cells(lines.where("line_no > header_line")), decimal_mark
    )
    return _read_whole_files(current.where("NOT is_large"), decimal_mark).unionByName(
        records
    ), files.drop("is_large")


def _read_whole_files(files: DataFrame, decimal_mark: str) -> DataFrame:
    return reports.validate_records(files, decimal_mark).withColumn(
        "line_no", F.col("line_no").cast("bigint")
    )


def _read_large_files(
    tree: Tree, files: DataFrame, resolve_paths: PathResolver
) -> tuple[DataFrame, DataFrame]:
    """Return the lines of the report files, and all ``files`` with their content limited to the first lines."""
    files = files.withColumn("file_id", F.xxhash64("path"))
    report_ids = reports.add_report_names(
        resolve_paths(files.withColumn("content", F.lit(b"")))
    ).select("file_id")
    lines, _ = read_lines_by_range(tree, files.join(report_ids, "file_id", "left_semi"))
    # The lines are already decoded, using the encoding detected from the whole file.
    # Prepend a BOM so that a file whose first lines are blank is not treated as empty.
    content = F.concat(F.lit(BYTE_ORDER_MARK), F.array_join("lines", "\n")).cast(
        "binary"
    )
    return lines, materialize(
        resolve_paths(
            files.join(collect_head_lines(lines), "file_id", "left").withColumn(
                "content", content
            )
        )
    )
