"""Expressions for parsing delimited text whose encoding, header line and delimiter vary by file.

Spark's CSV reader supports one dialect per read. These expressions take the dialect from a column,
so a single pass handles any mix of files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The header is the first line within the search range that has enough commas or enough semicolons.
HEADER_SEARCH_LINES = 15
HEADER_MIN_SEPARATORS = 3

# Candidate delimiters, in tie-break order.
DELIMITERS = (",", ";", "\t", "|")

BYTE_ORDER_MARK = "\ufeff"

# Matches a delimiter followed by a quoted or unquoted field. The semicolon is a placeholder for the delimiter.
FIELD_PATTERN = r';(?:"((?:[^"]++|"")*+)"(?=;|\z)|([^;]*+))'


def detect_charset(content: Column) -> Column:
    """Return ``utf-8`` if the bytes are valid UTF-8, otherwise ``latin-1``, which can decode any byte."""
    return F.when(F.is_valid_utf8(content.cast("string")), "utf-8").otherwise("latin-1")


def decode(content: Column, charset: Column) -> Column:
    return F.when(charset == "latin-1", F.decode(content, "ISO-8859-1")).otherwise(
        content.cast("string")
    )


def extract_head_bytes(content: Column) -> Column:
    """Return a prefix of the file's bytes that covers at least the lines searched for the header."""
    return F.substring_index(content.cast("string"), "\n", HEADER_SEARCH_LINES).cast(
        "binary"
    )


def decode_lines(content: Column, charset: Column) -> Column:
    """Decode a file into lines, keeping blank lines and stripping any leading byte-order mark."""
    bom = BYTE_ORDER_MARK.encode()
    has_bom = (charset == "utf-8") & F.startswith(content, F.lit(bom))
    text = decode(
        F.when(has_bom, F.substr(content, F.lit(len(bom) + 1))).otherwise(content),
        charset,
    )
    for line_break in ("\r\n", "\r"):
        text = F.replace(text, F.lit(line_break), F.lit("\n"))
    return F.split(text, "\n")


def _count_occurrences(line: Column, character: str) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(character)))


def find_header_index(
    lines: Column, min_separators: int = HEADER_MIN_SEPARATORS
) -> Column:
    """Return the zero-based index of the header in ``lines``, or 0 if none is detected."""
    looks_like_header = F.transform(
        F.slice(lines, 1, HEADER_SEARCH_LINES),
        lambda line: F.greatest(
            _count_occurrences(line, ","), _count_occurrences(line, ";")
        )
        >= min_separators,
    )
    return F.greatest(F.array_position(looks_like_header, True) - 1, F.lit(0)).cast(
        "int"
    )


def detect_delimiter(header: Column) -> Column:
    """Return the most frequent delimiter in the header line."""
    counts = F.array(
        *[_count_occurrences(header, delimiter) for delimiter in DELIMITERS]
    )
    return F.element_at(
        F.lit(list(DELIMITERS)),
        F.array_position(counts, F.array_max(counts)).cast("int"),
    )


def split_fields(line: Column, delimiter: Column) -> Column:
    """Split a line into fields. Quoted fields may contain delimiters and doubled quotes.

    Quotes only escape delimiters if they enclose a whole field, so an unmatched quote cannot consume the line.
    """
    escaped_delimiter = F.concat(F.lit("\\"), delimiter)
    # A line never contains a newline, so it is a safe placeholder for delimiters outside quotes.
    field_pattern = F.replace(F.lit(FIELD_PATTERN), F.lit(";"), escaped_delimiter)
    newline_delimited = F.substr(
        F.regexp_replace(F.concat(delimiter, line), field_pattern, "\n$1$2"), F.lit(2)
    )
    unquoted_fields = F.split(
        F.replace(newline_delimited, F.lit('""'), F.lit('"')), "\n"
    )
    return F.when(line.contains('"'), unquoted_fields).otherwise(
        F.split(line, escaped_delimiter)
    )


def column_names(header: Column, delimiter: Column) -> Column:
    """Return the trimmed, lower-cased header fields, or an empty array for an empty header."""
    names = F.transform(
        split_fields(header, delimiter),
        lambda name: F.lower(F.regexp_replace(name, r"(?U)\A\s+|\s+\z", "")),
    )
    return F.when(header != "", names).otherwise(F.array().cast("array<string>"))


def find_alias_index(names: Column, aliases: Sequence[str]) -> Column:
    """Return the zero-based index in ``names`` of the first matching alias, or null if none matches."""
    indices = [
        F.when(F.array_contains(names, alias), F.array_position(names, alias) - 1)
        for alias in aliases
    ]
    return F.coalesce(*indices).cast("int")
