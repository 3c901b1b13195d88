"""Parse and validate trade reports: master sheets with all strategies, and folders with one file per strategy.

``files`` always has the schema of the ``report_files`` table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.functions.delimited import find_alias_index
from evenkeel.functions.numeric import AMOUNT_TYPE, money_or_zero
from evenkeel.functions.text import (
    infer_decimal_separator,
    parse_amount,
    parse_trade_time,
)
from evenkeel.operators.rows import with_pushdown_barrier
from evenkeel.runtime import broadcast_if_small, lookup_join, materialize
from evenkeel.settings import PER_FILE
from evenkeel.sources.delimited import cell_at, sniff_format, split_records

MASTER, FOLDER = "master", "folder"

# Accepted header names for each column role, in priority order.
ROLE_ALIASES = {
    "amount_column": ("resultado", "result_dia", "lucro", "p/l", "diário l."),
    "date_column": ("data", "abertura", "date"),
    "strategy_column": ("arquivo", "estratégia", "strategy"),
}

# Record validation outcomes, in evaluation order.
OUTCOMES = ("unusable", "too_long", "bad_date", "no_strategy", "kept")
# Only applies to files read from storage, where a folder name or a multi-portfolio sheet's row may lack a numeric ID.
NO_PORTFOLIO = "no_portfolio"

# Exports with the same values for these keys are versions of the same report.
REPORT_KEYS = ("portfolio_id", "layout", "report_name")
LEDGER_SCHEMA = f"""
    file_id bigint, line_no int, portfolio_id bigint, layout string, strategy string,
    opened_at timestamp_ntz, pnl {AMOUNT_TYPE}"""


def _is_master() -> Column:
    return F.col("layout") == MASTER


def _strategy_from_file_name() -> Column:
    return F.replace(F.col("file_name"), F.lit(".csv"))


def _is_report() -> Column:
    """Match master sheets, and non-hidden ``.csv`` files directly inside a strategy folder."""
    name = F.col("file_name")
    in_folder = (
        (F.col("layout") == FOLDER)
        & name.endswith(".csv")
        & ~name.contains("/")
        & ~name.startswith(".")
    )
    return _is_master() | in_folder


def add_report_names(files: DataFrame) -> DataFrame:
    """Filter to reports with a portfolio ID and add ``report_name``: the strategy, or empty for a master sheet."""
    report_name = F.when(_is_master(), "").otherwise(_strategy_from_file_name())
    return files.where(_is_report() & F.isnotnull("portfolio_id")).withColumn(
        "report_name", report_name
    )


def get_latest_exports(reports: DataFrame) -> DataFrame:
    """Return each report's keys with the ``file_id`` of its latest export."""
    return reports.groupBy(*REPORT_KEYS).agg(F.max("file_id").alias("file_id"))


def _superseded_export_ids(files: DataFrame) -> DataFrame:
    """Return the IDs of superseded exports. There are usually few, so they can be broadcast to avoid a shuffle."""
    exports = add_report_names(files).withColumn(
        "newest", F.max("file_id").over(Window.partitionBy(*REPORT_KEYS))
    )
    return broadcast_if_small(exports.where("file_id < newest").select("file_id"))


def get_current_reports(files: DataFrame) -> DataFrame:
    """Return the latest export of each report. There is no fallback to an older one if the latest is unusable."""
    return add_report_names(files).join(
        _superseded_export_ids(files), "file_id", "left_anti"
    )


def resolve_column_roles(files: DataFrame, whole: bool = True) -> DataFrame:
    """Detect each file's format and column roles. If ``whole`` is False, only the first lines are decoded."""
    return with_column_roles(sniff_format(files, whole=whole))


def with_column_roles(sniffed: DataFrame) -> DataFrame:
    """Add the indexes of each file's amount, date and strategy columns, and a ``status`` flagging a missing one."""
    role_indexes = {
        role: find_alias_index(F.col("column_names"), aliases)
        for role, aliases in ROLE_ALIASES.items()
    }
    status = (
        F.when(F.col("amount_column").isNull(), "no_amount")
        .when(F.col("date_column").isNull(), "no_date")
        .when(_is_master() & F.col("strategy_column").isNull(), "no_strategy")
        .otherwise("ok")
    )
    return sniffed.withColumns(role_indexes).withColumn("status", status)


def validate_records(files: DataFrame, decimal_mark: str = ",") -> DataFrame:
    """Parse every record in ``files`` and add its validation ``outcome``. Only rejected records retain ``line``.

    ``amount`` is ``amount_text`` parsed with ``decimal_mark``. With ``PER_FILE``, the mark is inferred for each file
    by majority vote: a point if more trades suggest a point than a comma, and a comma otherwise.
    """
    return validate_cells(
        split_records(resolve_column_roles(files), "file_id"), decimal_mark
    )


def validate_cells(records: DataFrame, decimal_mark: str = ",") -> DataFrame:
    """Like ``validate_records``, for lines already split into cells and joined with their file's column roles."""
    records = with_pushdown_barrier(
        records,
        date_text=cell_at(F.col("date_column")),
        amount_text=cell_at(F.col("amount_column")),
        strategy=F.when(_is_master(), cell_at(F.col("strategy_column"))).otherwise(
            _strategy_from_file_name()
        ),
    )
    outcome = (
        F.when(F.col("status") != "ok", "unusable")
        .when(F.col("shape") == "too_long", "too_long")
        .when(F.col("opened_at").isNull(), "bad_date")
        .when(F.col("strategy").isNull(), "no_strategy")
        .when(F.col("portfolio_id").isNull(), NO_PORTFOLIO)
        .otherwise("kept")
    )
    validated = with_pushdown_barrier(
        records, opened_at=parse_trade_time(F.col("date_text"))
    ).select(
        "file_id",
        "line_no",
        "portfolio_id",
        "layout",
        "strategy",
        "opened_at",
        "amount_text",
        "shape",
        outcome.alias("outcome"),
        F.when(outcome != "kept", F.col("line")).alias("line"),
    )
    should_infer = decimal_mark == PER_FILE
    with_marks = (
        _with_inferred_decimal_marks(validated)
        if should_infer
        else validated.withColumn("decimal_mark", F.lit(decimal_mark))
    )
    point_amount, comma_amount = (
        parse_amount(F.col("amount_text"), mark) for mark in ".,"
    )
    return with_marks.withColumn(
        "amount",
        F.when(F.col("decimal_mark") == ".", point_amount).otherwise(comma_amount),
    )


def _with_inferred_decimal_marks(records: DataFrame) -> DataFrame:
    records = materialize(records)
    inferred_mark = infer_decimal_separator(F.col("amount_text"))
    margin = F.count_if(inferred_mark == ".") - F.count_if(inferred_mark == ",")
    point_files = (
        records.where(F.col("outcome") == "kept")
        .groupBy("file_id")
        .agg(margin.alias("lead"))
        .where("lead > 0")
    )
    marks = point_files.select("file_id", F.lit(".").alias("decimal_mark"))
    return lookup_join(records, marks, ["file_id"], ["line_no"], "left").fillna(
        ",", ["decimal_mark"]
    )


def get_valid_trades(records: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Build the ledger from validated records. Trades with a missing or unparseable amount get a ``pnl`` of 0."""
    pnl = F.coalesce("amount", F.lit(0)).cast(AMOUNT_TYPE).alias("pnl")
    valid = records.where(F.col("outcome") == "kept")
    return valid.select(
        "file_id",
        "line_no",
        "portfolio_id",
        "layout",
        "strategy",
        "opened_at",
        pnl,
        *extra_columns,
    )


def restated_trades(records: DataFrame) -> DataFrame:
    """Build the ledger from validated records, adding ``ingested_pnl`` as parsed with the default decimal comma.

    ``is_changed`` flags trades where ``pnl`` and ``ingested_pnl`` differ. ``is_doubtful`` flags those whose amount
    suggests a different decimal mark than the one used for their file.
    """
    amount_text = F.col("amount_text")
    ingested_pnl = (
        F.coalesce(parse_amount(amount_text), F.lit(0))
        .cast(AMOUNT_TYPE)
        .alias("ingested_pnl")
    )
    is_doubtful = F.coalesce(
        infer_decimal_separator(amount_text) != F.col("decimal_mark"), F.lit(False)
    ).alias("is_doubtful")
    trades = get_valid_trades(
        records, amount_text, "decimal_mark", ingested_pnl, is_doubtful
    )
    return trades.withColumn("is_changed", F.col("pnl") != F.col("ingested_pnl"))


def dropped_lines(records: DataFrame) -> DataFrame:
    """Return the records that failed validation, with the rejection reason and the original line."""
    rejected = records.where(F.col("outcome") != "kept")
    return rejected.select(
        "file_id", "line_no", "portfolio_id", F.col("outcome").alias("reason"), "line"
    )


def report_trades(files: DataFrame, decimal_mark: str = ",") -> DataFrame:
    """Return the typed ledger for all current reports."""
    return get_valid_trades(validate_records(get_current_reports(files), decimal_mark))


def skipped_reports(files: DataFrame) -> DataFrame:
    """Return the skipped files, with the reason and the columns detected in each."""
    reason = (
        F.when(F.isnotnull("layout") & F.isnull("portfolio_id"), NO_PORTFOLIO)
        .when(F.isnull("layout") | ~_is_report(), "not_a_report")
        .when(F.col("is_replaced"), "replaced")
        .when(F.col("is_empty"), "empty")
        .otherwise(F.col("status"))
    )
    return (
        resolve_column_roles(
            files.withColumn(
                "is_empty", F.coalesce(F.length("file_bytes"), F.lit(0)) == 0
            ),
            whole=False,
        )
        .join(
            _superseded_export_ids(files).withColumn("is_replaced", F.lit(True)),
            "file_id",
            "left",
        )
        .select(
            "file_id",
            "portfolio_id",
            "layout",
            "file_name",
            reason.alias("reason"),
            columns_found(),
        )
        .where(F.col("reason") != "ok")
    )


def columns_found() -> Column:
    return F.array_join("column_names", ", ").alias("columns_found")


def reconcile_line_counts(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return each file's record counts by validation outcome, and the total P&L of its valid records."""
    is_valid = F.col("outcome") == "kept"
    counts = {
        "n_records": F.count("*"),
        **{outcome: F.count_if(F.col("outcome") == outcome) for outcome in OUTCOMES},
        "padded": F.count_if(is_valid & (F.col("shape") == "padded")),
        "zeroed_amounts": F.count_if(is_valid & F.col("amount").isNull()),
    }
    file_stats = records.groupBy("file_id").agg(
        *[count.alias(name) for name, count in counts.items()],
        F.sum(F.when(is_valid, F.col("amount"))).alias("total_pnl"),
    )
    return (
        resolve_column_roles(files, whole=False)
        .select("file_id", "status")
        .join(file_stats, "file_id", "left")
        .fillna(0, list(counts))
        .withColumn("total_pnl", money_or_zero("total_pnl"))
    )


def parse_sheet_rows(sheet_rows: DataFrame) -> DataFrame:
    """Add ``opened_at``, ``pnl`` and ``is_parsed`` to sheet rows that are already split into cells."""
    typed = with_pushdown_barrier(
        sheet_rows, opened_at=parse_trade_time(F.col("date_text"))
    )
    return with_amounts(typed)


def with_amounts(sheet_rows: DataFrame, decimal_mark: str = ",") -> DataFrame:
    """Add ``pnl`` and ``is_parsed``. ``pnl`` defaults to 0 if ``amount_text`` cannot be parsed."""
    return (
        with_pushdown_barrier(
            sheet_rows, amount=parse_amount(F.col("amount_text"), decimal_mark)
        )
        .withColumns(
            {
                "pnl": F.coalesce("amount", F.lit(0)).cast(AMOUNT_TYPE),
                "is_parsed": F.isnotnull("amount"),
            }
        )
        .drop("amount")
    )
