"""Ingest raw files into typed Parquet tables, recording all rejected lines and skipped files."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.functions.numeric import money_sum
from evenkeel.operators.ledger import DailyResults
from evenkeel.runtime import materialize
from evenkeel.sources import reports
from evenkeel.sources.bar_exports import parse_bar_exports, find_skipped_exports
from evenkeel.sources.large_sheets import read_sheet_records
from evenkeel.sources.outputs import Output
from evenkeel.sources.raw_files import in_portfolio_tree, in_strategy_folder
from evenkeel.sources.report_folders import read_reports


def run_report_ingest(files: DataFrame, folder: str) -> DataFrame:
    """Ingest the current reports. Publishes ``ledger``, ``dropped_lines`` and ``skipped_files``."""
    records = materialize(reports.validate_records(reports.get_current_reports(files)))
    return Output(files.sparkSession, folder, "parquet").publish_and_reload(
        ledger=reports.get_valid_trades(records),
        dropped_lines=reports.dropped_lines(records),
        skipped_files=reports.skipped_reports(files),
    )


def run_sheet_ingest(
    spark: SparkSession, path: str, folder: str, portfolio_id: int | None = None
) -> DataFrame:
    """Ingest a desk or portfolio master sheet of any size. Publishes ``ledger`` and ``dropped_lines``."""
    records = materialize(read_sheet_records(spark, path, portfolio_id))
    return Output(spark, folder, "parquet").publish_and_reload(
        ledger=reports.get_valid_trades(records).drop("file_id", "layout"),
        dropped_lines=reports.dropped_lines(records).drop("file_id"),
    )


def run_bar_ingest(files: DataFrame, folder: str) -> DataFrame:
    """Ingest chart exports. Publishes ``bars`` and ``skipped_files``."""
    output = Output(files.sparkSession, folder, "parquet")
    return output.publish_and_reload(
        bars=parse_bar_exports(files).drop("has_open"),
        skipped_files=find_skipped_exports(files),
    )


def run_line_reconciliation(files: DataFrame, folder: str) -> DataFrame:
    """Reconcile line counts for all files, including superseded ones. Publishes ``accounts`` and ``quarantine``."""
    records = materialize(reports.validate_records(files))
    return Output(files.sparkSession, folder, "parquet").publish_and_reload(
        accounts=reports.reconcile_line_counts(files, records),
        quarantine=reports.dropped_lines(records),
    )


def daily_results(files: DataFrame, decimal_mark: str = ",") -> DailyResults:
    """Return each portfolio's daily results from its master sheet, falling back to its report folder."""
    return ReportInput.of_files(files, decimal_mark).results


@dataclass(frozen=True)
class ReportInput:
    """Input to a trade report job: validated ``records``, plus the source ``files`` for multi-file inputs."""

    records: DataFrame
    files: DataFrame | None = None

    @classmethod
    def of_files(cls, files: DataFrame, decimal_mark: str = ",") -> ReportInput:
        """Build the input from the latest export of each report."""
        return cls(
            reports.validate_records(reports.get_current_reports(files), decimal_mark),
            files,
        )

    @classmethod
    def of_sheet(
        cls,
        spark: SparkSession,
        path: str,
        portfolio_id: int | None = None,
        decimal_mark: str = ",",
    ) -> ReportInput:
        """Read a single master sheet of any size, covering a whole desk or one portfolio."""
        return cls(
            materialize(read_sheet_records(spark, path, portfolio_id, decimal_mark))
        )

    @classmethod
    def of_folder(
        cls,
        spark: SparkSession,
        path: str,
        portfolio_id: int = 1,
        decimal_mark: str = ",",
    ) -> ReportInput:
        """Read a portfolio folder containing one report of any size per strategy."""
        layout_resolver = partial(in_strategy_folder, portfolio_id=portfolio_id)
        return cls(
            *read_reports(spark, path, layout_resolver, decimal_mark=decimal_mark)
        )

    @classmethod
    def of_tree(
        cls, spark: SparkSession, root: str, decimal_mark: str = ","
    ) -> ReportInput:
        """Read ``<id>/master.csv`` and ``<id>/strategies/<strategy>.csv`` files of any size under ``root``."""
        return cls(
            *read_reports(
                spark,
                root,
                in_portfolio_tree,
                recursive=True,
                decimal_mark=decimal_mark,
            )
        )

    @cached_property
    def results(self) -> DailyResults:
        return DailyResults.of_reports(reports.get_valid_trades(self.records))

    def left_out(self) -> dict[str, DataFrame]:
        """Return ``dropped_lines`` for a single sheet, otherwise ``skipped_files`` and ``portfolios_without_data``."""
        if self.files is None:
            return {
                "dropped_lines": reports.dropped_lines(self.records).drop("file_id")
            }
        file_counts = (
            self.files.groupBy("portfolio_id")
            .agg(F.count("*").alias("n_files"))
            .dropna()
        )
        empty_portfolios = file_counts.join(
            self.results.calendars, "portfolio_id", "left_anti"
        )
        return {
            "skipped_files": reports.skipped_reports(self.files),
            "portfolios_without_data": empty_portfolios,
        }


def run_restatement(intake: ReportInput, folder: str) -> DataFrame:
    """Restate the ledger using the input's decimal marks and report the effect on each strategy's PnL.

    Publishes ``strategies`` with one row per file and strategy, the restated ``ledger``, and ``trades_to_check``:
    trades that changed or appear to use a different decimal mark than their file, with line numbers and raw amounts.
    """
    trades = materialize(reports.restated_trades(intake.records))
    strategy_totals = trades.groupBy(
        "file_id", "strategy", "portfolio_id", "layout", "decimal_mark"
    ).agg(
        F.count("*").alias("n_trades"),
        F.count_if("is_changed").alias("changed_trades"),
        F.count_if("is_doubtful").alias("doubtful_trades"),
        money_sum("ingested_pnl").alias("ingested_pnl"),
        money_sum("pnl").alias("restated_pnl"),
    )
    return Output(trades.sparkSession, folder, "parquet").publish_and_reload(
        strategies=strategy_totals,
        ledger=trades.select(reports.get_valid_trades(intake.records).columns),
        trades_to_check=trades.where("is_changed OR is_doubtful").withColumnRenamed(
            "pnl", "restated_pnl"
        ),
    )


def trade_totals(trades: DataFrame, *keys: str) -> DataFrame:
    """Return the trade count, total PnL and time range, grouped by ``keys``."""
    return trades.groupBy(*keys).agg(
        F.count("*").alias("n_trades"),
        money_sum("pnl").alias("total_pnl"),
        F.min("opened_at").alias("first_opened_at"),
        F.max("opened_at").alias("last_opened_at"),
    )
