"""Queries that parse, clean and ingest raw trade reports and chart exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.functions.text import parse_trade_time
from evenkeel.operators.ledger import DAY_KEYS, STRATEGY_KEYS
from evenkeel.runtime import new_scratch_path
from evenkeel.sources import delimited, reports
from evenkeel.sources.master_sheets import compile_master_sheets
from evenkeel.sources.outputs import Output
from evenkeel.sources.tables import read_table
from evenkeel.studies import ingest, runner


def _load_report_files(
    spark: SparkSession, data_dir: str, layout: str | None = None
) -> DataFrame:
    files = read_table(spark, data_dir, "report_files")
    return files.where(F.col("layout") == layout) if layout else files


def report_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the encoding, header line, delimiter and normalised column names of each report file."""
    dialects = delimited.sniff_format(_load_report_files(spark, data_dir), whole=False)
    return dialects.select(
        "file_id", "charset", "header_line", "delimiter", "column_names"
    )


def report_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each report line into fields, padding lines with too few fields and rejecting those with too many."""
    return delimited.padded_records(_load_report_files(spark, data_dir), "file_id")


def report_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the amount, date and strategy columns of each report, and flag any that are missing."""
    resolved = reports.resolve_column_roles(
        _load_report_files(spark, data_dir), whole=False
    )
    return resolved.select("file_id", *reports.ROLE_ALIASES, "status")


def report_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each report's columns with their types and first values, for checking settings before a run."""
    return delimited.audit_schemas(_load_report_files(spark, data_dir), "file_id")


def bar_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each chart export's columns with their types and first values, for choosing model inputs."""
    return delimited.audit_schemas(
        read_table(spark, data_dir, "bar_files"), "bar_file_id"
    )


def skipped_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List skipped files with the reason: not a report, superseded by a newer export, empty or missing a column."""
    return reports.skipped_reports(_load_report_files(spark, data_dir))


def dropped_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rejected lines of current reports with the reason and raw text, so they can be corrected."""
    return reports.dropped_lines(
        reports.validate_records(
            reports.get_current_reports(_load_report_files(spark, data_dir))
        )
    )


def clean_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each sheet row's accounting-formatted amount, defaulting to 0 if it is missing or invalid."""
    return reports.with_amounts(read_table(spark, data_dir, "sheet_rows")).select(
        "sheet_row_id", "pnl", "is_parsed"
    )


def clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each sheet row's day-first or ISO date into a timestamp, and flag whether it is valid."""
    opened_at = parse_trade_time(F.col("date_text")).alias("opened_at")
    parsed = read_table(spark, data_dir, "sheet_rows").select("sheet_row_id", opened_at)
    return parsed.withColumn("is_valid", F.isnotnull("opened_at"))


def master_sheet_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each portfolio's latest master sheet into a typed ledger, saved with the skipped files and rejected lines."""
    files = _load_report_files(spark, data_dir, reports.MASTER)
    return ingest.run_report_ingest(
        files, output_dir or new_scratch_path(spark, "master-ledger")
    ).drop("layout")


def strategy_folder_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each portfolio's per-strategy reports into a typed ledger, saved with the skipped files and rejected lines."""
    files = _load_report_files(spark, data_dir, reports.FOLDER)
    return ingest.run_report_ingest(
        files, output_dir or new_scratch_path(spark, "folder-ledger")
    ).drop("layout")


def report_returns_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each portfolio's zero-filled daily PnL matrix from its master sheet, falling back to its report folder."""
    report_input = ingest.ReportInput.of_files(_load_report_files(spark, data_dir))
    Output(spark, output_dir or new_scratch_path(spark, "report-matrix")).publish(
        **report_input.left_out()
    )
    return report_input.results.matrix().select(*DAY_KEYS, "layout", "t", "pnl")


def bar_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest chart exports into a typed table of bars and indicators, saved with the list of skipped files."""
    return ingest.run_bar_ingest(
        read_table(spark, data_dir, "bar_files"),
        output_dir or new_scratch_path(spark, "bars"),
    )


def compile_master_sheet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compile each portfolio's report folder into a master sheet, then reload it and aggregate its trades."""
    trades = reports.report_trades(_load_report_files(spark, data_dir, reports.FOLDER))
    reloaded_trades = compile_master_sheets(
        trades, output_dir or new_scratch_path(spark, "master-sheets")
    )
    return ingest.trade_totals(reloaded_trades, *STRATEGY_KEYS)


def ingest_line_accounting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each report file's accepted lines, dropped lines by reason, and amounts that defaulted to 0."""
    files = _load_report_files(spark, data_dir)
    return ingest.run_line_reconciliation(
        files, output_dir or new_scratch_path(spark, "line-accounts")
    )


def ledger_restatement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings_file: str | None = None,
) -> DataFrame:
    """Detect each report's decimal separator, reload the ledger with it, and report the change in each strategy's profit."""
    return runner.run_mode(
        spark,
        "restate",
        settings_file,
        data_dir,
        output_dir or new_scratch_path(spark, "restated"),
    )
