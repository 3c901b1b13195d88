"""Parse chart exports: CSV files of price bars with indicators computed by the charting tool.

``files`` always has the columns of the ``bar_files`` table. Large files may be split into chunks (see ``file_pieces``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.delimited import find_alias_index
from evenkeel.functions.text import parse_bar_time, parse_number
from evenkeel.sources.delimited import cell_at, sniff_format, split_records
from evenkeel.sources.file_pieces import first_chunks

# Maps each output column to its header in the export. Only the open price is optional.
COLUMN_TO_HEADER = {
    "bar_time": "time",
    "open_price": "open",
    "high_price": "high",
    "low_price": "low",
    "close_price": "close",
    "ma_9": "9_period",
    "ma_20": "20_period",
    "k": "k",
    "d": "d",
}
REQUIRED_HEADERS = [header for header in COLUMN_TO_HEADER.values() if header != "open"]


def _missing_headers(extra_required: Sequence[str] = ()) -> Column:
    return F.array_except(
        F.lit([*REQUIRED_HEADERS, *extra_required]), F.col("column_names")
    )


def parse_bar_exports(
    files: DataFrame, with_extras: bool = False, reserved: Sequence[str] = ()
) -> DataFrame:
    """Parse each record of every valid file into a typed bar. ``has_open`` flags files that have an open price column.

    ``with_extras`` adds ``extras``, a map from each additional header in the file to its raw value, sorted by header.
    Empty and ``reserved`` headers are excluded, and duplicate headers resolve to the leftmost column.
    """
    headers = F.col("column_names")
    index_cols = {
        f"at_{name}": find_alias_index(headers, [header])
        for name, header in COLUMN_TO_HEADER.items()
    }
    valid_files = (
        sniff_format(files)
        .where(F.size(_missing_headers()) == 0)
        .withColumns(index_cols)
    )
    parsers = dict.fromkeys(COLUMN_TO_HEADER, parse_number) | {
        "bar_time": parse_bar_time
    }
    parsed_cols = {
        name: parse(cell_at(F.col(f"at_{name}"))) for name, parse in parsers.items()
    }
    if with_extras:
        extra_headers = F.sort_array(
            F.array_except(headers, F.lit(["", *COLUMN_TO_HEADER.values(), *reserved]))
        )
        extra_indices = F.transform(
            extra_headers,
            lambda header: (F.array_position(headers, header) - 1).cast("int"),
        )
        valid_files = valid_files.withColumn(
            "at_extras", F.map_from_arrays(extra_headers, extra_indices)
        )
        parsed_cols["extras"] = F.transform_values(
            "at_extras", lambda _, index: cell_at(index)
        )
    return (
        split_records(valid_files, "bar_file_id")
        .where(F.col("shape") != "too_long")
        .select(
            "bar_file_id",
            "line_no",
            "symbol",
            *[value.alias(name) for name, value in parsed_cols.items()],
            F.isnotnull("at_open_price").alias("has_open"),
        )
    )


def find_skipped_exports(
    files: DataFrame, extra_required: Sequence[str] = ()
) -> DataFrame:
    """Return the skipped files, with the required columns that each is missing."""
    missing_columns = F.array_join(_missing_headers(extra_required), ", ").alias(
        "missing_columns"
    )
    checked_files = sniff_format(first_chunks(files), whole=False).select(
        "bar_file_id", "symbol", "file_name", missing_columns
    )
    return checked_files.where(F.col("missing_columns") != "")
