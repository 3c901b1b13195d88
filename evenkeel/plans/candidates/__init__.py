"""Queries that round, score and select candidate allocations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.functions.numeric import MONEY_TYPE
from evenkeel.operators import candidates, fronts
from evenkeel.operators.candidates import CANDIDATE_KEYS, negated_volatility, rounded_r2
from evenkeel.operators.layers import with_pareto_layers
from evenkeel.operators.ledger import DailyResults, aggregate_daily_pnl
from evenkeel.operators.series import Series
from evenkeel.runtime import new_scratch_path
from evenkeel.sources.outputs import Output
from evenkeel.sources.tables import read_table
from evenkeel.studies.allocations import MAX_DISPLAYED_SOLUTIONS

_SCORED_COLUMNS = [*CANDIDATE_KEYS, "total_profit", "linearity_r2"]


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DailyResults]:
    daily_pnl = aggregate_daily_pnl(read_table(spark, data_dir, "trades"))
    return read_table(spark, data_dir, "candidate_weights"), DailyResults.unbroken(
        daily_pnl
    )


def _load_feasible_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return candidates.evaluate_candidates(*_inputs(spark, data_dir)).where(
        "is_feasible"
    )


def _load_pareto_front(spark: SparkSession, data_dir: str) -> Series:
    scored = _load_feasible_candidates(spark, data_dir).select(*_SCORED_COLUMNS)
    return fronts.mark_pareto_front(scored, F.col("total_profit"), rounded_r2()).where(
        F.col("on_front")
    )


def integer_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each candidate's weights to integer lots that sum exactly to the budget."""
    return candidates.round_to_lots(
        read_table(spark, data_dir, "candidate_weights")
    ).drop("budget")


def score_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's historical total profit and linearity after rounding to integer lots."""
    scored = candidates.with_objectives(
        candidates.evaluate_candidates(*_inputs(spark, data_dir))
    )
    return scored.select(
        *_SCORED_COLUMNS, "is_feasible", "profit_objective", "linearity_objective"
    )


def pareto_front(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's non-dominated candidates on profit and linearity."""
    return (
        _load_pareto_front(spark, data_dir)
        .with_totals(front_size=F.count("*"))
        .rows()
        .select(*_SCORED_COLUMNS, "front_size")
    )


def top_solutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most linear candidates on each Pareto front, with their shortfall from its highest profit."""
    front = _load_pareto_front(spark, data_dir).with_totals(
        top_profit=F.max("total_profit")
    )
    ranked = front.reordered([rounded_r2().desc(), "candidate_id"]).numbered().rows()
    return ranked.where(F.col("row_no") < MAX_DISPLAYED_SOLUTIONS).select(
        "portfolio_id",
        (F.col("row_no") + 1).cast("int").alias("solution_rank"),
        "candidate_id",
        "total_profit",
        "linearity_r2",
        (F.col("top_profit") - F.col("total_profit"))
        .cast(MONEY_TYPE)
        .alias("profit_given_up"),
    )


def best_candidate_lots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select each portfolio's most linear profitable candidate, validate it against the budget, then save and reload it."""
    output = Output(spark, output_dir or new_scratch_path(spark, "best-lots"))
    return output.publish_and_reload(
        allocation=candidates.get_best_allocation(*_inputs(spark, data_dir))
    )


def budget_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each portfolio's best candidate for each of several lot budgets."""
    metrics = candidates.evaluate_candidates(
        *_inputs(spark, data_dir), budgets=(5, 10, 21, 25, 50)
    )
    return candidates.select_best_candidates(metrics).withColumnRenamed(
        "candidate_id", "best_candidate_id"
    )


def best_sharpe_solution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point with the highest Sharpe ratio on each portfolio's supplied frontier."""
    return fronts.select_max_sharpe_points(
        read_table(spark, data_dir, "frontier_points")
    )


def candidate_risk_frontier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each feasible candidate's return, volatility, Sharpe ratio and drawdown, and save the efficient frontier."""
    risk_metrics = (
        fronts.mark_pareto_front(
            _load_feasible_candidates(spark, data_dir),
            F.col("total_profit"),
            negated_volatility(),
        )
        .rows()
        .withColumnRenamed("on_front", "on_frontier")
        .select(
            *CANDIDATE_KEYS,
            "expected_return",
            "volatility",
            "sharpe_ratio",
            "max_drawdown",
            "on_frontier",
        )
    )
    output = Output(spark, output_dir or new_scratch_path(spark, "risk-frontier"))
    output.publish(frontier=risk_metrics.where("on_frontier").drop("on_frontier"))
    return risk_metrics


def four_objective_front(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-dominated candidates across profit, linearity, volatility and drawdown."""
    metrics = _load_feasible_candidates(spark, data_dir).select(
        *_SCORED_COLUMNS, "volatility", "max_drawdown"
    )
    return fronts.find_multi_objective_front(
        metrics,
        [
            F.col("total_profit"),
            rounded_r2(),
            negated_volatility(),
            -F.col("max_drawdown"),
        ],
    )


def pareto_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all feasible candidates to successive Pareto fronts, with later fronts serving as fallbacks."""
    scored = _load_feasible_candidates(spark, data_dir).select(*_SCORED_COLUMNS)
    return with_pareto_layers(scored, F.col("total_profit"), rounded_r2())
