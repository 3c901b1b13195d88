"""Round candidate allocations to whole lots and evaluate them against the ledger."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.errors import ValidationError
from evenkeel.functions.numeric import MONEY_TYPE
from evenkeel.kernels import curves
from evenkeel.operators.ledger import STRATEGY_KEYS, DailyResults
from evenkeel.operators.rows import GroupBatcher, cross_join_constants, apply_per_group
from evenkeel.operators.series import Series
from evenkeel.runtime import get_max_group_rows, materialize
from evenkeel.settings import (
    LOT_BUDGET,
    INFEASIBLE_PENALTY,
    R2_DECIMALS,
    VOLATILITY_DECIMALS,
)

CANDIDATE_KEYS = ["portfolio_id", "candidate_id"]

# Raw weights have four decimal places. Scale them to integers so that remainders compare exactly.
WEIGHT_SCALE = 10_000

# Approximate cell limit for each equity curve matrix built within a task.
MAX_BATCH_CELLS = 200_000

_METRICS_SCHEMA = f"""
    candidate_id bigint, budget int, strategies_used int, total_profit {MONEY_TYPE}, max_drawdown {MONEY_TYPE},
    linearity_r2 double, volatility double"""


def round_to_lots(
    candidates: DataFrame, budgets: Sequence[int] = (LOT_BUDGET,)
) -> DataFrame:
    """Round each candidate to ``lots`` that sum to each budget, using the largest remainder method.

    Null and negative weights count as 0, and ties are broken by strategy name, descending.
    A candidate with no positive weight gets null lots.
    """
    units = (F.greatest("raw_weight", F.lit(0)) * WEIGHT_SCALE).cast("long")
    divmod_cols = {
        "whole": F.expr("(units * budget) div nullif(all_units, 0)"),
        "remainder": F.expr("(units * budget) % nullif(all_units, 0)"),
    }
    extra_lot = (F.col("row_no") < F.col("budget") - F.col("handed_out")).cast("int")
    return (
        Series.of(candidates.withColumn("units", units), CANDIDATE_KEYS, ["strategy"])
        .with_totals(all_units=F.sum("units"))
        .map(
            lambda df: cross_join_constants(df, budget=budgets).withColumns(divmod_cols)
        )
        .reordered([F.desc("remainder"), F.desc("strategy")], within=["budget"])
        .with_totals(handed_out=F.sum("whole"))
        .numbered()
        .rows()
        .select(
            *CANDIDATE_KEYS,
            "budget",
            "strategy",
            (F.col("whole") + extra_lot).cast("int").alias("lots"),
        )
    )


def evaluate_candidates(
    candidates: DataFrame, results: DailyResults, budgets: Sequence[int] = (LOT_BUDGET,)
) -> DataFrame:
    """Compute profit, linearity and risk metrics for each candidate and budget, using whole lots.

    Joining candidates to days would explode the row count. Instead, each portfolio's candidates are
    split into bounded batches, and each batch gets one copy of every strategy history it references.
    """
    batcher = GroupBatcher(
        candidates,
        ["portfolio_id"],
        max(get_max_group_rows(candidates.sparkSession) // len(budgets), 1),
    )
    histories = batcher.copy(
        results.histories().select(*STRATEGY_KEYS, "history"), ["strategy"]
    )
    position = F.struct(
        "candidate_id", "budget", F.coalesce("lots", F.lit(0)).alias("lots")
    )
    holdings = (
        batcher.deal(round_to_lots(candidates, budgets), ["candidate_id"])
        .groupBy(*STRATEGY_KEYS, "batch")
        .agg(F.collect_list(position).alias("holders"))
        .join(histories, [*STRATEGY_KEYS, "batch"], "left")
        .join(
            batcher.copy(results.calendars, ["portfolio_id"]),
            ["portfolio_id", "batch"],
            "left",
        )
    )
    has_lots = F.col("strategies_used") > 0
    has_enough_days = F.col("n_days") > 1
    masked_cols = {
        name: F.when(has_lots, F.col(name)) for name in ("total_profit", "max_drawdown")
    }
    masked_cols |= {
        name: F.when(has_lots & has_enough_days, F.col(name))
        for name in ("linearity_r2", "volatility")
    }
    return (
        apply_per_group(
            holdings,
            ["portfolio_id", "batch", "n_days"],
            _evaluate_batch,
            _METRICS_SCHEMA,
        )
        .withColumns(masked_cols)
        .withColumn(
            "is_feasible", F.isnotnull("linearity_r2") & (F.col("total_profit") > 0)
        )
        .withColumn(
            "expected_return", F.col("total_profit").cast("double") / F.col("n_days")
        )
        .withColumn("sharpe_ratio", F.try_divide("expected_return", "volatility"))
        .drop("batch", "n_days")
    )


def _evaluate_batch(key: dict, strategies: pa.Table) -> dict:
    positions = strategies["holders"].combine_chunks()
    strategy_idx = pc.list_parent_indices(positions).to_numpy()
    candidate_ids, budgets, lots = (
        column.to_numpy() for column in positions.flatten().flatten()
    )
    order = np.lexsort((budgets, candidate_ids))
    strategy_idx = strategy_idx[order]
    candidate_ids = candidate_ids[order]
    budgets = budgets[order]
    lots = lots[order]
    is_first = np.concatenate(
        [
            [True],
            (candidate_ids[1:] != candidate_ids[:-1]) | (budgets[1:] != budgets[:-1]),
        ]
    )
    curve_idx = np.cumsum(is_first) - 1
    # Pad calendars too short for a linear fit; the caller nulls out the metrics that depend on their length.
    ticks = curves.build_daily_tick_matrix(
        strategies["history"], max(key["n_days"] or 0, 2), budgets.max()
    )

    chunk_metrics = []
    chunk_size = max(MAX_BATCH_CELLS // max(ticks.shape), 1)
    for start in range(0, curve_idx[-1] + 1, chunk_size):
        chunk = slice(*np.searchsorted(curve_idx, [start, start + chunk_size]))
        lot_matrix = np.zeros((curve_idx[chunk][-1] - start + 1, len(ticks)), np.int64)
        lot_matrix[curve_idx[chunk] - start, strategy_idx[chunk]] = lots[chunk]
        daily_pnl = lot_matrix.astype(ticks.dtype) @ ticks
        equity = np.cumsum(daily_pnl, axis=1)
        risk_metrics = (
            curves.max_drawdown(equity),
            curves.r_squared(equity),
            curves.volatility(daily_pnl),
        )
        chunk_metrics.append(
            (np.count_nonzero(lot_matrix, axis=1), equity[:, -1].copy(), *risk_metrics)
        )
    strategies_used, profit, drawdown, r2, volatility = map(
        np.concatenate, zip(*chunk_metrics)
    )
    return {
        "candidate_id": candidate_ids[is_first],
        "budget": budgets[is_first],
        "strategies_used": strategies_used,
        "total_profit": curves.ticks_to_decimal(profit),
        "max_drawdown": curves.ticks_to_decimal(drawdown),
        "linearity_r2": r2,
        "volatility": volatility / curves.TICKS_PER_UNIT,
    }


def with_objectives(metrics: DataFrame) -> DataFrame:
    """Add the profit and linearity objectives to minimise. Infeasible candidates get a fixed penalty."""
    objectives = {
        "profit_objective": -F.col("total_profit").cast("double"),
        "linearity_objective": 1 - F.col("linearity_r2"),
    }
    return metrics.withColumns(
        {
            name: F.when(F.col("is_feasible"), value).otherwise(INFEASIBLE_PENALTY)
            for name, value in objectives.items()
        }
    )


def rounded_r2() -> Column:
    """Return R-squared rounded so that floating-point error does not affect comparisons."""
    return F.round("linearity_r2", R2_DECIMALS)


def negated_volatility() -> Column:
    """Return volatility rounded for comparison and negated so that higher is better."""
    return -F.round("volatility", VOLATILITY_DECIMALS)


def select_best_candidates(metrics: DataFrame) -> DataFrame:
    """Select the best feasible candidate per portfolio and budget: highest R-squared, highest profit, then lowest ID."""
    sort_key = F.struct(-rounded_r2(), -F.col("total_profit"), "candidate_id")
    details = F.struct(
        "candidate_id", "total_profit", "linearity_r2", "strategies_used"
    )
    return (
        metrics.groupBy("portfolio_id", "budget")
        .agg(
            F.count_if("is_feasible").alias("n_feasible"),
            F.min_by(details, F.when(F.col("is_feasible"), sort_key)).alias("best"),
        )
        .select("portfolio_id", "budget", "n_feasible", "best.*")
    )


def get_best_allocation(
    candidates: DataFrame, results: DailyResults, budget: int = LOT_BUDGET
) -> DataFrame:
    """Return each portfolio's best candidate as lots per strategy, with 0 for traded strategies that it omits."""
    best = select_best_candidates(
        evaluate_candidates(candidates, results, [budget])
    ).where("n_feasible > 0")
    best = materialize(best.select(*CANDIDATE_KEYS, "total_profit", "linearity_r2"))
    best_lots = round_to_lots(
        candidates.join(best, CANDIDATE_KEYS, "left_semi"), [budget]
    ).select(*STRATEGY_KEYS, "lots")
    default_lots = (
        results.days.select(*STRATEGY_KEYS).distinct().withColumn("lots", F.lit(0))
    )
    allocation = materialize(
        best_lots.unionByName(default_lots)
        .groupBy(*STRATEGY_KEYS)
        .agg(F.max("lots").alias("lots"))
        .join(best, "portfolio_id")
    )
    check_budget(allocation, budget)
    return allocation


def check_budget(allocation: DataFrame, budget: int) -> None:
    """Raise ``ValidationError`` if any portfolio's lots do not sum to the budget."""
    mismatch = (
        allocation.groupBy("portfolio_id")
        .agg(F.sum("lots").alias("lots"))
        .where(F.col("lots") != budget)
        .first()
    )
    if mismatch:
        raise ValidationError(
            f"Portfolio {mismatch.portfolio_id} holds {mismatch.lots} lots instead of {budget}."
        )
