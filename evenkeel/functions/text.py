"""Parse the text fields of exported reports into typed values. Malformed text gives null, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from evenkeel.functions.numeric import AMOUNT_TYPE, finite_or_null

# Accounting format: the numeric part, and the parentheses that denote a negative amount.
AMOUNT_PATTERN = r"[-+]?\d*\.?\d+"
ACCOUNTING_NEGATIVE_PATTERN = r"\([^()]*\)"
# The last dot or comma, if exactly one or two digits follow it.
DECIMAL_SEPARATOR_PATTERN = r"([.,])\d\d?(?!\d)[^.,]*+\z"

# Trade dates: day-first or ISO, with an optional time, in the years 1678 to 2261.
YEAR_PATTERN = r"(?:167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01])"
HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
TRADE_TIME_PATTERN = rf"\A(?:\d\d?([/.-])\d\d?\1{YEAR_PATTERN}|{YEAR_PATTERN}-\d\d-\d\d)(?:[ T]{HOUR_MINUTE_PATTERN}(?::[0-5]\d)?)?\z"
DAY_FIRST_DATE_PATTERN = r"\A(\d\d?)([/.-])(\d\d?)\2(\d{4})"

# Chart exports: ISO timestamps with an optional UTC offset, and numbers with a decimal point.
BAR_TIME_PATTERN = rf"\A(?!0000)(\d{{4}}-\d\d-\d\d(?:[ T]{HOUR_MINUTE_PATTERN}:[0-5]\d)?)(?:Z|[-+]{HOUR_MINUTE_PATTERN})?\z"
UTC_OFFSET_PATTERN = rf"[-+]{HOUR_MINUTE_PATTERN}\z"
PLAIN_NUMBER_PATTERN = r"\A[-+]?(\d++\.?\d*+|\.\d++)([eE][-+]?\d++)?\z"


def parse_amount(text: Column, decimal_mark: str = ",") -> Column:
    """Parse the first number in accounting text such as ``(R$ 1.234,56)``, negating it if parenthesised.

    The other mark is always treated as a thousands separator, so with a decimal comma ``12.5`` is 125. A
    sign only applies if it directly precedes the number. The amount audit reports rows misparsed this way.
    """
    thousands_mark = {",": ".", ".": ","}[decimal_mark]
    normalised = F.translate(text, f'{decimal_mark}{thousands_mark}"()', ".")
    number = F.regexp_extract(normalised, AMOUNT_PATTERN, 0).try_cast(AMOUNT_TYPE)
    return F.when(
        text.contains("(") & text.rlike(ACCOUNTING_NEGATIVE_PATTERN), -number
    ).otherwise(number)


def infer_decimal_separator(text: Column) -> Column:
    """Infer the decimal mark of an amount like ``1,234.5`` or ``(8,00)``. Return null if ambiguous, as in ``1.234``."""
    return F.nullif(F.regexp_extract(text, DECIMAL_SEPARATOR_PATTERN, 1), F.lit(""))


def parse_trade_time(text: Column) -> Column:
    """Parse a day-first or ISO date with an optional time. ``03/04/2022`` is always 3 April."""
    text = F.trim(text)
    iso_text = F.regexp_replace(text, DAY_FIRST_DATE_PATTERN, "$4-$3-$1")
    return F.when(text.rlike(TRADE_TIME_PATTERN), iso_text.try_cast("timestamp_ntz"))


def parse_bar_time(text: Column) -> Column:
    """Parse an ISO date or timestamp, converting to UTC if it has an offset. The session time zone is ignored."""
    text = F.trim(text)
    local_time = F.regexp_extract(text, BAR_TIME_PATTERN, 1).try_cast("timestamp_ntz")
    offset = F.right(text, F.lit(6)).try_cast("interval hour to minute")
    return F.when(text.rlike(UTC_OFFSET_PATTERN), local_time - offset).otherwise(
        local_time
    )


def parse_number(text: Column) -> Column:
    """Parse a finite number with an optional sign, decimal point and exponent."""
    text = F.trim(text)
    return F.when(
        text.rlike(PLAIN_NUMBER_PATTERN), finite_or_null(text.try_cast("double"))
    )
