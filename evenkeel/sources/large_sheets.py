"""Distributed reader for master sheets of any size, using the same parsing rules as for small sheets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenkeel.errors import NoUsableInputError
from evenkeel.functions.delimited import (
    BYTE_ORDER_MARK,
    HEADER_SEARCH_LINES,
    find_alias_index,
    decode,
)
from evenkeel.runtime import (
    Lookup,
    broadcast_if_small,
    materialize,
    new_scratch_path,
    materialize_as_table,
)
from evenkeel.sources import reports
from evenkeel.sources.delimited import cell_at, detect_header, split_cells
from evenkeel.sources.line_ranges import read_raw_lines
from evenkeel.sources.listing import Tree
from evenkeel.sources.storage import Storage

# Accepted header names for the portfolio column of a multi-portfolio sheet.
PORTFOLIO_ALIASES = ("carteira", "portfolio", "portfolio_id")


def _read_sheet_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read the lines of the single non-empty file at ``path``.

    Spark skips hidden files, so these are read directly on the executors, falling back to a temporary copy.
    """
    storage = Storage(spark, path)
    non_empty_files = [
        file for file, size in storage.file_sizes(path, recursive=False) if size
    ]
    if len(non_empty_files) != 1:
        raise NoUsableInputError(
            f"A master sheet is one file, but there are {len(non_empty_files)} with any content at {path}."
        )
    if not non_empty_files[0].rpartition("/")[2].startswith(("_", ".")):
        return _lines_from_text(spark.read.text(path))
    if tree := Tree.at(spark, path):
        return read_lines_by_range(tree, tree.files(spark))
    copy_path = f"{new_scratch_path(spark, 'sheet')}/sheet.csv"
    storage.copy(non_empty_files[0], copy_path)
    return _lines_from_text(spark.read.text(copy_path))


def _lines_from_text(text_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    metadata_columns = [
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split",
    ]
    raw = text_df.selectExpr(
        "binary(value) AS content",
        *metadata_columns,
        "monotonically_increasing_id() AS position",
    )
    return _decode_and_number_lines(raw)


def read_lines_by_range(tree: Tree, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Read files by byte range, returning lines (``file_id``, ``line_no``, ``line``) and each file's ``path``."""
    lines, paths = _decode_and_number_lines(read_raw_lines(tree, files))
    has_bom = (F.col("line_no") == 0) & F.col("line").startswith(BYTE_ORDER_MARK)
    return (
        lines.withColumn(
            "line", F.when(has_bom, F.substr("line", F.lit(2))).otherwise(F.col("line"))
        ),
        paths,
    )


def _decode_and_number_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the decoded lines (``file_id``, ``line_no``, ``line``) and each file's ``path``.

    Each file's encoding and each split's line number offset are derived from per-split aggregates.
    """
    raw = materialize_as_table(raw.withColumn("file_id", F.xxhash64("path")))
    splits = raw.groupBy("file_id", "path", "split").agg(
        F.count("*").alias("n_lines"),
        F.min("position").alias("first_position"),
        F.bool_and(F.is_valid_utf8(F.col("content").cast("string"))).alias("is_utf8"),
    )
    splits = materialize(splits)
    by_file = Window.partitionBy("file_id")
    split_offsets = splits.select(
        "file_id",
        "split",
        (
            F.sum("n_lines").over(by_file.orderBy("split"))
            - F.col("n_lines")
            - F.col("first_position")
        ).alias("shift"),
        F.when(F.bool_and("is_utf8").over(by_file), "utf-8")
        .otherwise("latin-1")
        .alias("charset"),
    )
    lines = raw.join(broadcast_if_small(split_offsets), ["file_id", "split"]).select(
        "file_id",
        (F.col("position") + F.col("shift")).alias("line_no"),
        decode(F.col("content"), F.col("charset")).alias("line"),
    )
    return lines, splits.select("file_id", "path").distinct()


def collect_head_lines(lines: DataFrame) -> DataFrame:
    """Collect the first ``lines`` of each ``file_id``, in order, for header detection."""
    head_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))[
        "line"
    ].alias("lines")
    return (
        lines.where(F.col("line_no") < HEADER_SEARCH_LINES)
        .groupBy("file_id")
        .agg(head_lines)
    )


def _detect_layouts(lines: DataFrame, files: DataFrame) -> Lookup:
    """Detect each sheet's header, delimiter and column roles from its first lines."""
    sheets = collect_head_lines(lines).join(files, "file_id")
    sheets = sheets.withColumns(
        {"layout": F.lit(reports.MASTER), "file_name": F.col("path")}
    )
    header_info = [
        reports.columns_found(),
        F.size("column_names").alias("n_columns"),
        find_alias_index(F.col("column_names"), PORTFOLIO_ALIASES).alias(
            "portfolio_column"
        ),
    ]
    layouts = (
        reports.with_column_roles(detect_header(sheets))
        .select("*", *header_info)
        .drop("lines", "column_names")
    )
    return Lookup(layouts, ["file_id"])


def _validate_lines(
    lines: DataFrame, layouts: Lookup, portfolio_col: Column, decimal_mark: str
) -> DataFrame:
    records = split_cells(
        layouts.join(lines, ["line_no"]).where("line_no > header_line")
    )
    return reports.validate_cells(
        records.withColumn("portfolio_id", portfolio_col.try_cast("bigint")),
        decimal_mark,
    )


def parse_sheet_records(
    text_df: DataFrame, portfolio_id: Column, decimal_mark: str = ","
) -> DataFrame:
    """Parse and validate sheets loaded with ``spark.read.text``. ``portfolio_id`` may reference their ``path``."""
    lines, files = _lines_from_text(text_df)
    return _validate_lines(
        lines, _detect_layouts(lines, files), portfolio_id, decimal_mark
    )


def read_sheet_records(
    spark: SparkSession,
    path: str,
    portfolio_id: int | None = None,
    decimal_mark: str = ",",
) -> DataFrame:
    """Read a sheet's records in the format of ``reports.validate_records``, with file-wide line numbers.

    All trades are assigned to ``portfolio_id``. If it is None, each line must have a numeric portfolio ID.
    Raises ``NoUsableInputError`` if the file or a required column is missing.
    """
    lines, files = _read_sheet_lines(spark, path)
    layouts = _detect_layouts(lines, files)
    layout = layouts.table.first()
    if layout is None:
        raise NoUsableInputError(f"{path} has no lines.")
    if layout.status != "ok" or (
        portfolio_id is None and layout.portfolio_column is None
    ):
        missing_role = (
            "portfolio" if layout.status == "ok" else layout.status.removeprefix("no_")
        )
        raise NoUsableInputError(
            f"{path} has no {missing_role} column. Its columns are: {layout.columns_found}."
        )
    portfolio_col = (
        cell_at(F.col("portfolio_column"))
        if portfolio_id is None
        else F.lit(portfolio_id)
    )
    return _validate_lines(lines, layouts, portfolio_col, decimal_mark)
