"""Parse raw delimited files into records, detecting the dialect of each file.

Each file is a row with a ``file_bytes`` column; its other columns pass through to the records. A large file may be
split across several rows (see ``file_pieces``) and yields the same records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.functions import delimited
from evenkeel.operators.rows import with_pushdown_barrier
from evenkeel.runtime import repartition_for_compute
from evenkeel.sources.file_pieces import first_chunks

# Files are parsed in chunks of lines, so that a very large file is distributed across many tasks.
LINES_PER_CHUNK = 1_000

PREVIEW_RECORDS = 3
INTEGER_PATTERN = r"\A *[-+]?\d++ *\z"
FLOAT_PATTERN = r"\A *[-+]?(\d++\.?\d*+|\.\d++) *\z"


def sniff_format(
    files: DataFrame,
    min_separators: int = delimited.HEADER_MIN_SEPARATORS,
    whole: bool = True,
) -> DataFrame:
    """Replace ``file_bytes`` with ``charset``, ``lines``, ``header_line``, ``delimiter`` and ``column_names``.

    If ``whole`` is False, only the first lines of each file are decoded.
    """
    content = F.coalesce("file_bytes", F.lit(b""))
    files = with_pushdown_barrier(files, charset=delimited.detect_charset(content))
    lines = delimited.decode_lines(
        content if whole else delimited.extract_head_bytes(content), F.col("charset")
    )
    return detect_header(
        with_pushdown_barrier(files, lines=lines).drop("file_bytes"), min_separators
    )


def detect_header(
    files: DataFrame, min_separators: int = delimited.HEADER_MIN_SEPARATORS
) -> DataFrame:
    """Add ``header_line``, ``delimiter`` and ``column_names`` to files already decoded into ``lines``."""
    header = F.get("lines", F.col("header_line"))
    files = with_pushdown_barrier(
        files, header_line=delimited.find_header_index(F.col("lines"), min_separators)
    )
    files = with_pushdown_barrier(files, delimiter=delimited.detect_delimiter(header))
    return with_pushdown_barrier(
        files, column_names=delimited.column_names(header, F.col("delimiter"))
    )


def split_records(sniffed_files: DataFrame, file_key: str) -> DataFrame:
    """Return one row per non-blank line after the header, with ``line_no``, ``line``, ``cells`` and ``shape``."""
    first_data_line, n_skipped = F.col("header_line") + 1, F.lit(0)
    if "n_repeated" in sniffed_files.columns:
        first_data_line, n_skipped = F.greatest(first_data_line, "n_repeated"), F.col(
            "n_skipped"
        )

    def build_chunk(start: Column) -> Column:
        lines = F.slice("lines", start + 1, LINES_PER_CHUNK)
        return F.struct(
            (start + n_skipped).alias("bundle_start"), lines.alias("bundle")
        )

    chunks = F.transform(
        F.sequence(first_data_line, F.size("lines"), F.lit(LINES_PER_CHUNK)),
        build_chunk,
    )
    chunked = sniffed_files.select(
        "*", F.size("column_names").alias("n_columns"), F.inline(chunks)
    )
    return split_cells(
        repartition_for_compute(
            chunked.drop("lines", "column_names"), file_key, "bundle_start"
        )
        .select("*", F.posexplode("bundle").alias("position", "line"))
        .withColumn("line_no", F.col("bundle_start") + F.col("position"))
        .drop("bundle", "position")
    )


def split_cells(lines: DataFrame) -> DataFrame:
    """Drop blank lines and split each remaining ``line`` into ``cells`` on its ``delimiter``.

    ``shape`` compares the cell count with ``n_columns``: ``ok`` if equal, ``padded`` if fewer, ``too_long`` if more.
    """
    lines = lines.where(F.trim("line") != "")
    n_extra_cells = F.size("cells") - F.col("n_columns")
    return with_pushdown_barrier(
        lines, cells=delimited.split_fields(F.col("line"), F.col("delimiter"))
    ).withColumn(
        "shape",
        F.when(n_extra_cells == 0, "ok")
        .when(n_extra_cells < 0, "padded")
        .otherwise("too_long"),
    )


def cell_at(index: Column) -> Column:
    """Return a record's cell at a zero-based index, or null if the cell is empty or the index is out of range."""
    cell = F.get("cells", index)
    return F.when(cell != "", cell)


def _padded_cells() -> Column:
    return F.transform(
        F.array_repeat(F.lit(0), F.col("n_columns")), lambda _, index: cell_at(index)
    )


def padded_records(files: DataFrame, file_key: str) -> DataFrame:
    """Return records with one field per column. Short lines are padded with nulls; overlong lines get null ``fields``."""
    return split_records(sniff_format(files), file_key).select(
        file_key,
        "line_no",
        F.size("cells").alias("field_count"),
        F.col("shape").alias("status"),
        F.when(F.col("shape") != "too_long", _padded_cells()).alias("fields"),
    )


def audit_schemas(files: DataFrame, file_key: str) -> DataFrame:
    """Profile each file's columns for review before a run: non-null count, inferred type and first values."""
    chunk_metadata_cols = [
        name for name in ("n_repeated", "n_skipped") if name in files.columns
    ]
    files, value = files.select(file_key, "file_bytes", *chunk_metadata_cols), F.col(
        "value"
    )
    counts = {
        "n_records": F.count("*"),
        "n_filled": F.count(value),
        "n_integers": F.count_if(value.rlike(INTEGER_PATTERN)),
        "n_floats": F.count_if(value.rlike(FLOAT_PATTERN)),
    }

    def build_preview(values: Column) -> Column:
        return F.slice(F.sort_array(values), 1, PREVIEW_RECORDS).alias("preview")

    profiles = (
        split_records(sniff_format(files), file_key)
        .where(F.col("shape") != "too_long")
        .select(
            file_key,
            "bundle_start",
            "line_no",
            F.posexplode(_padded_cells()).alias("column_no", "value"),
        )
        .groupBy(file_key, "bundle_start", "column_no")
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            build_preview(F.collect_list(F.struct("line_no", value))),
        )
        .groupBy(file_key, "column_no")
        .agg(
            *[F.sum(name).alias(name) for name in counts],
            build_preview(F.flatten(F.collect_list("preview"))),
        )
    )
    inferred_type = (
        F.when(F.col("n_filled") == 0, "empty")
        .when(F.col("n_integers") == F.col("n_filled"), "integer")
        .when(F.col("n_floats") == F.col("n_filled"), "float")
        .otherwise("text")
    )
    return (
        sniff_format(first_chunks(files), whole=False)
        .select(
            file_key, F.posexplode("column_names").alias("column_no", "column_name")
        )
        .join(profiles, [file_key, "column_no"], "left")
        .fillna(0, list(counts))
        .select(
            file_key,
            "column_no",
            "column_name",
            "n_records",
            "n_filled",
            inferred_type.alias("inferred_type"),
            F.coalesce("preview.value", F.array()).alias("first_values"),
        )
    )
