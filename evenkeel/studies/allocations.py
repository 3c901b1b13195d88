"""Allocation jobs: optimize weights or lots from trade reports, and review existing allocations.

Each job publishes its tables as CSV under ``folder``, overwriting its previous output, and returns
its main table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.errors import NoUsableInputError
from evenkeel.functions.numeric import MONEY_TYPE, money_sum
from evenkeel.operators import allocation, equity, strategies
from evenkeel.operators.candidates import check_budget
from evenkeel.operators.fronts import select_max_sharpe_points
from evenkeel.operators.ledger import (
    STRATEGY_KEYS,
    DailyResults,
    assign_column_indices,
    aggregate_daily_pnl,
)
from evenkeel.operators.weights import (
    ACTIVE_WEIGHT_THRESHOLD,
    REPORT_WEIGHT_THRESHOLD,
    active_weights,
    rank_allocation_shares,
)
from evenkeel.runtime import materialize
from evenkeel.settings import AllocationLimits, LotSettings
from evenkeel.sources import reports
from evenkeel.sources.outputs import Output
from evenkeel.sources.tables import SCHEMAS
from evenkeel.studies.ingest import ReportInput

WEIGHTS_SCHEMA = """
    portfolio_id bigint, strategy string, status string, optimal_weight double, is_active boolean,
    score double, linearity_r2 double"""
LOTS_SCHEMA = f"""
    portfolio_id bigint, strategy string, status string, lots int, total_profit {MONEY_TYPE}, linearity_r2 double"""
HELD_WEIGHTS_SCHEMA = "portfolio_id bigint, strategy string, weight double"

MAX_DISPLAYED_SOLUTIONS = 5


def _require_daily_results(intake: ReportInput) -> DailyResults:
    if intake.results.calendars.isEmpty():
        raise NoUsableInputError(
            "No report holds a usable trade. Check the files' headers, names and paths."
        )
    return intake.results


def run_capped_study(
    intake: ReportInput, folder: str, limits: AllocationLimits = AllocationLimits()
) -> DataFrame:
    """Optimize capped weights for the slope and linearity of each portfolio's equity curve.

    Publishes ``weights`` for every strategy, ``active_weights`` with the final R-squared, and the
    inputs excluded during ingestion.
    """
    results = _require_daily_results(intake)
    is_active = (F.col("optimal_weight") > ACTIVE_WEIGHT_THRESHOLD).alias("is_active")
    solutions = allocation.capped_weights(results.histories(), limits)
    weights = materialize(
        solutions.select(
            *STRATEGY_KEYS,
            "status",
            "optimal_weight",
            is_active,
            "score",
            "linearity_r2",
        )
    )
    Output(results.days.sparkSession, folder).publish(
        weights=weights,
        active_weights=weights.where("is_active").select(
            *STRATEGY_KEYS, "optimal_weight", "linearity_r2"
        ),
        **intake.left_out(),
    )
    return weights


def run_lot_study(
    intake: ReportInput, folder: str, settings: LotSettings = LotSettings()
) -> DataFrame:
    """Search each portfolio's Pareto front of profit versus linearity and select the most linear solution.

    Publishes ``lots`` for every strategy, the full ``fronts``, their ``straightest_solutions``, a
    ``summary`` of front size and allocated lots, and the inputs excluded during ingestion.
    """
    results = _require_daily_results(intake)
    fronts = materialize(allocation.lot_fronts(results.histories(), settings))
    column_indices = assign_column_indices(
        results.days.select(*STRATEGY_KEYS).distinct()
    )
    status = (
        F.when(F.isnull("solution_no"), allocation.INFEASIBLE)
        .otherwise(allocation.OK)
        .alias("status")
    )
    lots = materialize(
        column_indices.join(
            fronts.where("solution_no = 1"), "portfolio_id", "left"
        ).select(
            *STRATEGY_KEYS,
            status,
            F.get("lots", "column_no").alias("lots"),
            "total_profit",
            "linearity_r2",
        )
    )
    check_budget(lots, settings.budget)

    serialized_fronts = fronts.withColumn("lots", F.to_json("lots"))
    front_sizes = fronts.groupBy("portfolio_id").agg(F.count("*").alias("front_size"))
    Output(results.days.sparkSession, folder).publish(
        lots=lots,
        fronts=serialized_fronts,
        straightest_solutions=serialized_fronts.where(
            F.col("solution_no") <= MAX_DISPLAYED_SOLUTIONS
        ),
        summary=front_sizes.join(
            lots.groupBy("portfolio_id").agg(F.sum("lots").alias("lots_allocated")),
            "portfolio_id",
        ),
        **intake.left_out(),
    )
    return lots


def load_saved_allocation(spark: SparkSession, study_folder: str) -> DataFrame:
    """Load the latest saved weights or lots as a ``weight`` per strategy, for solved portfolios only."""
    study_output = Output(spark, study_folder)
    if study_output.holds("active_weights"):
        df = study_output.read("weights", WEIGHTS_SCHEMA).withColumnRenamed(
            "optimal_weight", "weight"
        )
    elif study_output.holds("lots"):
        df = study_output.read("lots", LOTS_SCHEMA).withColumn(
            "weight", F.col("lots").cast("double")
        )
    else:
        raise NoUsableInputError(
            f"{study_folder} holds no saved allocation. Run the capped or the lot study into it first."
        )
    return df.where(F.col("status") == allocation.OK).select(*STRATEGY_KEYS, "weight")


def run_saved_review(intake: ReportInput, study_folder: str, folder: str) -> DataFrame:
    """Rebuild each capital curve from a study's saved allocation without rerunning the optimization.

    Publishes a ``summary`` with one row per strategy, the daily ``capital_curves`` with trend and residuals,
    the ``active_strategies`` by descending weight, and their ``correlations``.
    """
    results = intake.results
    spark = intake.results.days.sparkSession
    weights = materialize(load_saved_allocation(spark, study_folder))
    total_weights = weights.groupBy("portfolio_id").agg(
        F.sum("weight").alias("total_weight")
    )
    curves = materialize(
        equity.build_equity_curves(results, weights).join(total_weights, "portfolio_id")
    )
    max_residual = F.max(F.abs("residual")).alias("max_residual")
    linear_fits = equity.compute_linearity(
        curves, max_residual, F.max("total_weight").alias("total")
    )
    strategy_pnl = results.days.groupBy(*STRATEGY_KEYS).agg(
        money_sum("pnl").alias("strategy_pnl")
    )
    summary = weights.join(strategy_pnl, STRATEGY_KEYS, "left").join(
        linear_fits, "portfolio_id", "left"
    )
    return Output(spark, folder).publish_and_reload(
        summary=summary.select(
            *STRATEGY_KEYS,
            F.col("weight").alias("optimal_weight"),
            (F.col("weight") / F.col("total") * 100).alias("share_pct"),
            *(
                "strategy_pnl",
                "n_days",
                "total_profit",
                "slope",
                "intercept",
                "linearity_r2",
                "max_residual",
            ),
        ),
        capital_curves=curves.select(*equity.CURVE_COLUMNS),
        active_strategies=rank_allocation_shares(weights, REPORT_WEIGHT_THRESHOLD).drop(
            "is_reported"
        ),
        correlations=strategies.compute_strategy_correlations(results, weights),
    )


def run_allocation_review(
    files: DataFrame, weights: DataFrame, folder: str
) -> DataFrame:
    """Rebuild each portfolio's equity curve from its folder-layout reports and current ``weights``.

    Publishes ``curves``, ``shares``, ``correlations`` and ``skipped_files``.
    """
    folder_reports = files.where(F.col("layout") == reports.FOLDER)
    results = DailyResults.on_own_spans(
        aggregate_daily_pnl(reports.report_trades(folder_reports))
    )
    return Output(files.sparkSession, folder).publish_and_reload(
        curves=equity.build_equity_curves(results, weights).select(
            *equity.CURVE_COLUMNS
        ),
        shares=rank_allocation_shares(weights),
        correlations=strategies.compute_strategy_correlations(results, weights),
        skipped_files=reports.skipped_reports(folder_reports),
    )


def save_frontier(frontier: DataFrame, weights: DataFrame, folder: str) -> None:
    """Save a risk frontier and its selected weights in the format that ``run_frontier_review`` expects."""
    Output(frontier.sparkSession, folder).publish(frontier=frontier, weights=weights)


def run_frontier_review(files: DataFrame, saved_folder: str, folder: str) -> DataFrame:
    """Compare a saved frontier's maximum Sharpe point with the saved weights' performance on the master sheet.

    Publishes ``summary``, ``active_strategies`` and ``capital_curves``.
    """
    saved_output = Output(files.sparkSession, saved_folder)
    weights = saved_output.read("weights", HELD_WEIGHTS_SCHEMA)
    max_sharpe_points = select_max_sharpe_points(
        saved_output.read("frontier", SCHEMAS["frontier_points"])
    )
    daily_pnl = aggregate_daily_pnl(
        reports.report_trades(files.where(F.col("layout") == reports.MASTER))
    )
    curves = materialize(
        equity.build_equity_curves(DailyResults.unbroken(daily_pnl), weights)
    )
    summary = (
        equity.compute_linearity(curves)
        .join(max_sharpe_points, "portfolio_id", "left")
        .join(
            active_weights(weights, REPORT_WEIGHT_THRESHOLD)
            .groupBy("portfolio_id")
            .count(),
            "portfolio_id",
            "left",
        )
        .select(
            "portfolio_id",
            F.col("point_id").alias("best_point_id"),
            F.col("sharpe_ratio").alias("best_sharpe"),
            F.coalesce("count", F.lit(0)).cast("int").alias("active_strategies"),
            "n_days",
            "total_profit",
            "slope",
            "intercept",
            "linearity_r2",
        )
    )
    return Output(files.sparkSession, folder).publish_and_reload(
        summary=summary,
        active_strategies=rank_allocation_shares(weights, REPORT_WEIGHT_THRESHOLD).drop(
            "is_reported"
        ),
        capital_curves=curves.select(*equity.CURVE_COLUMNS),
    )
