"""Queries that optimise allocations from the live ledger or raw reports, and review current allocations."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from evenkeel.operators.ledger import DailyResults, aggregate_daily_pnl
from evenkeel.operators.weights import get_latest_weights
from evenkeel.runtime import new_scratch_path
from evenkeel.settings import LOT_BUDGET, AllocationLimits
from evenkeel.sources.tables import read_table
from evenkeel.studies import allocations, runner
from evenkeel.studies.ingest import ReportInput

_LIMITS = AllocationLimits(budget=LOT_BUDGET)


def _load_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    return DailyResults.unbroken(
        aggregate_daily_pnl(read_table(spark, data_dir, "trades"))
    ).histories()


def _load_reports(
    spark: SparkSession, data_dir: str, decimal_mark: str = ","
) -> ReportInput:
    return ReportInput.of_files(
        read_table(spark, data_dir, "report_files"), decimal_mark
    )


def _load_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_weights(read_table(spark, data_dir, "strategy_weights"))


def capped_allocation_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    decimal_mark: str = ",",
) -> DataFrame:
    """Compute and save capped weights for every portfolio from raw trade reports."""
    output_path = output_dir or new_scratch_path(spark, "capped-study")
    return allocations.run_capped_study(
        _load_reports(spark, data_dir, decimal_mark), output_path, _LIMITS
    )


def lot_allocation_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    decimal_mark: str = ",",
) -> DataFrame:
    """Compute each portfolio's Pareto front from raw trade reports, and save its most linear solution as integer lots."""
    output_path = output_dir or new_scratch_path(spark, "lot-study")
    return allocations.run_lot_study(
        _load_reports(spark, data_dir, decimal_mark), output_path
    )


def saved_allocation_review(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run both allocation studies, and rebuild capital curves, trends and shares from their saved outputs."""
    report_input = _load_reports(spark, data_dir)
    output_path = output_dir or new_scratch_path(spark, "saved-review")

    def run_review(mode: str) -> DataFrame:
        summary = allocations.run_saved_review(
            report_input, f"{output_path}/{mode}", f"{output_path}/{mode}/review"
        )
        return summary.select(F.lit(mode).alias("mode"), "*")

    allocations.run_capped_study(report_input, f"{output_path}/capped", _LIMITS)
    allocations.run_lot_study(report_input, f"{output_path}/lots")
    return run_review("capped").union(run_review("lots"))


def allocation_review_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the current weights to the report folders, and save equity, trend, residuals, shares and correlations."""
    output_path = output_dir or new_scratch_path(spark, "allocation-review")
    files = read_table(spark, data_dir, "report_files")
    return allocations.run_allocation_review(
        files, _load_weights(spark, data_dir), output_path
    )


def frontier_review_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report a saved frontier's maximum Sharpe point and the capital curve of the saved weights on the master sheet."""
    output_path = output_dir or new_scratch_path(spark, "frontier-review")
    frontier = read_table(spark, data_dir, "frontier_points")
    allocations.save_frontier(
        frontier, _load_weights(spark, data_dir), f"{output_path}/saved"
    )
    return allocations.run_frontier_review(
        read_table(spark, data_dir, "report_files"), f"{output_path}/saved", output_path
    )


def study_runner(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings_file: str | None = None,
) -> DataFrame:
    """Simulate a restart: run the three studies, interrupt after the first, resume, and count the saved output."""
    output_path = output_dir or new_scratch_path(spark, "studies")
    jobs = runner.load_jobs(
        ["signal", "capped", "lots"], settings_file, data_dir, output_path
    )
    with closing(
        runner.run_jobs(spark, jobs, f"{output_path}/progress")
    ) as interrupted_run:
        next(interrupted_run)
    return runner.summarise(
        spark, list(runner.run_jobs(spark, jobs, f"{output_path}/progress"))
    )
