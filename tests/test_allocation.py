"""Check that optimised allocations satisfy their constraints, report correct metrics and hold up to brute force."""

from datetime import date
from functools import cache
from itertools import permutations

import numpy as np
import pytest

from evenkeel.errors import NoUsableInputError
from evenkeel.kernels.capped import optimise_weights
from evenkeel.kernels.curves import Moments
from evenkeel.operators.ledger import aggregate_daily_pnl
from evenkeel.plans import allocation
from evenkeel.settings import AllocationLimits
from evenkeel.sources.tables import read_table
from evenkeel.studies.allocations import (
    run_capped_study,
    run_lot_study,
    load_saved_allocation,
)
from evenkeel.studies.ingest import ReportInput
from tests import plain_curves, plain_reader
from tests.plain_curves import compute_equity, fit_line, profit, score
from tests.support import (
    assert_rows_equal,
    group_rows,
    published_tables,
    collect_rows,
    read_published_csv,
    sql_rows,
    read_table_rows,
)


@cache
def ledger_matrices(data_dir):
    return plain_curves.build_matrices(sql_rows(data_dir, "returns_matrix"))


def group_by_portfolio(result_df, sort_column):
    return group_rows(
        sorted(collect_rows(result_df), key=lambda row: row[sort_column]),
        "portfolio_id",
    )


def score_lower_bound(weights, ticks):
    """Return a lower bound on the convex score, derived from its tangent plane at ``weights``."""
    equities = compute_equity(np.eye(len(ticks)), ticks)
    slopes, intercepts, _, _ = fit_line(equities)
    residuals = (
        equities - intercepts[:, None] - np.outer(slopes, np.arange(ticks.shape[1]))
    )
    current_score = score(weights, ticks)
    net_changes = equities[:, -1] - equities[:, 0]
    gradient = (
        2 * residuals @ (weights @ residuals) / ticks.shape[1] - current_score * slopes
    ) / (weights @ slopes + 1e-6)

    def dual_bound(multiplier):
        return (
            current_score
            - gradient @ weights
            + 4.2 * np.sort(gradient - multiplier * net_changes)[:5].sum()
        )

    low = 0.0
    high = 1e3 * np.abs(gradient).max() / np.abs(net_changes).max()
    for _ in range(100):
        left = (2 * low + high) / 3
        right = (low + 2 * high) / 3
        low, high = (
            (left, high) if dual_bound(left) < dual_bound(right) else (low, right)
        )
    return max(dual_bound(low), 0)


def check_capped(weights, ticks):
    weights = np.array(weights)
    equal_weights = np.full(len(ticks), 21 / len(ticks))
    assert (
        weights.min() >= 0
        and weights.max() <= 4.2
        and weights.sum() == pytest.approx(21, abs=1e-9)
    )
    if ticks.shape[1] == 1:
        return
    top_slope_weights = np.zeros(len(ticks))
    top_slope_weights[
        np.argsort(
            -fit_line(compute_equity(np.eye(len(ticks)), ticks))[0].round(9),
            kind="stable",
        )[:5]
    ] = 4.2
    assert (
        score(weights, ticks)
        <= min(score(equal_weights, ticks), score(top_slope_weights, ticks))
        * (1 + 1e-9)
        + 1e-6
    )
    curve = compute_equity(equal_weights, ticks)
    if fit_line(curve)[0] > 1e-9 and curve[-1] > curve[0] + 1e-9:
        assert (
            score(weights, ticks) - score_lower_bound(weights, ticks)
            <= 1e-5 * score(equal_weights, ticks) + 1e-6
        )


def check_capped_table(result_df, matrices):
    portfolios = group_by_portfolio(result_df, "strategy")
    assert portfolios.keys() == matrices.keys()
    for portfolio_id, (strategies, ticks) in matrices.items():
        rows = portfolios[portfolio_id]
        weights = [row["optimal_weight"] for row in rows]
        ((status, reported_score, r2),) = {
            (row["status"], row["score"], row["linearity_r2"]) for row in rows
        }
        assert [row["strategy"] for row in rows] == strategies
        if len(strategies) < 5:
            assert (status, reported_score, r2, set(weights)) == (
                "infeasible",
                None,
                None,
                {None},
            )
        else:
            check_capped(weights, ticks)
            assert (status, reported_score) == (
                "ok",
                pytest.approx(score(weights, ticks), rel=1e-9, abs=1e-6),
            )
            assert r2 == (
                pytest.approx(fit_line(compute_equity(weights, ticks))[3])
                if ticks.shape[1] > 1
                else None
            )


@pytest.mark.parametrize("seed", range(10))
def test_capped_weights_on_ill_conditioned_inputs(seed):
    rng = np.random.default_rng(seed)
    for _ in range(40):
        shape = rng.integers(5, 25), rng.choice([2, 3, 5, 12, 60, 300])
        scales = 10 ** rng.uniform(2, rng.choice([3, 9]), (shape[0], 1))
        ticks = np.rint(
            rng.normal(rng.choice([-0.2, 0, 0.05, 0.5]), 1, shape)
            * scales
            * (rng.random(shape) < 0.7)
        )
        ticks[1] = rng.choice([-1, 0, 1]) * ticks[0]
        if rng.random() < 0.4:
            ticks[:, -1] -= np.rint(ticks.sum(axis=1) * rng.uniform(0.3, 1.6, shape[0]))
        check_capped(optimise_weights(Moments(ticks), AllocationLimits(21)), ticks)


def test_capped_study(spark, data_dir, tmp_path):
    result_df = allocation.capped_allocation_study(spark, data_dir, str(tmp_path))
    check_capped_table(
        result_df, plain_curves.build_matrices(plain_reader.preferred_matrix(data_dir))
    )
    assert len(read_published_csv(tmp_path, "weights")) == result_df.count()
    assert (
        len(read_published_csv(tmp_path, "active_weights"))
        == result_df.where("optimal_weight > 0.001").count()
    )


def test_capped_study_budget_defaults_to_25_and_rerun_overwrites_output(
    spark, awkward_dir, tmp_path
):
    files_df = read_table(spark, awkward_dir, "report_files").where("portfolio_id = 2")
    for limits, budget in ((), 25), ((AllocationLimits(10, 0.5),), 10):
        run_capped_study(ReportInput.of_files(files_df), tmp_path, *limits)
        assert sum(
            float(row["optimal_weight"])
            for row in read_published_csv(tmp_path, "weights")
        ) == pytest.approx(budget)


@pytest.mark.parametrize("study", [run_capped_study, run_lot_study])
def test_studies_raise_without_usable_report(spark, awkward_dir, tmp_path, study):
    with pytest.raises(NoUsableInputError):
        study(
            ReportInput.of_files(
                read_table(spark, awkward_dir, "report_files").where("portfolio_id = 5")
            ),
            tmp_path,
        )


def can_profit(ticks):
    return ticks.shape[1] > 1 and ticks.sum(axis=1).max() > 0


def check_solution(row, lots, ticks):
    assert len(lots) == len(ticks) and min(lots) >= 0 and sum(lots) == 21
    assert row["total_profit"] == profit(lots, ticks) > 0
    assert row["linearity_r2"] == pytest.approx(
        fit_line(compute_equity(lots, ticks))[3], abs=1e-9
    )


def check_max_linearity(row, lots, ticks):
    identity = np.eye(len(lots), dtype=int)
    neighbours = [
        lots - identity[src] + identity[dst]
        for src, dst in permutations(range(len(lots)), 2)
        if lots[src]
    ]
    candidates = np.array([*neighbours, *(21 * identity)])
    profitable = candidates[candidates @ ticks.sum(axis=1) > 0]
    assert (
        row["linearity_r2"]
        >= fit_line(compute_equity(profitable, ticks))[3].max() - 1e-9
    )


def get_objectives(row):
    return row["total_profit"], round(row["linearity_r2"], 9)


def test_lot_study(spark, data_dir, tmp_path):
    portfolios = group_by_portfolio(
        allocation.lot_allocation_study(spark, data_dir, str(tmp_path)), "strategy"
    )
    matrices = plain_curves.build_matrices(plain_reader.preferred_matrix(data_dir))
    assert portfolios.keys() == matrices.keys()
    for portfolio_id, (strategies, ticks) in matrices.items():
        rows = portfolios[portfolio_id]
        lots = [row["lots"] for row in rows]
        assert [row["strategy"] for row in rows] == strategies
        assert {row["status"] for row in rows} == {
            "ok" if can_profit(ticks) else "infeasible"
        }
        if can_profit(ticks):
            check_solution(rows[0], lots, ticks)
            check_max_linearity(rows[0], lots, ticks)
        else:
            assert {
                row[name]
                for row in rows
                for name in ("lots", "total_profit", "linearity_r2")
            } == {None}
    summary = read_published_csv(tmp_path, "summary")
    assert {row["lots_allocated"] for row in summary} == {"21"}
    assert len(read_published_csv(tmp_path, "straightest_solutions")) == sum(
        min(int(row["front_size"]), 5) for row in summary
    )


def read_held_weights(data_dir):
    weight_rows = sorted(
        read_table_rows(data_dir, "strategy_weights"), key=lambda row: row["weight_id"]
    )
    return {
        (row["portfolio_id"], row["strategy"]): (
            row["weight"] if np.isfinite(row["weight"] or np.nan) else 0
        )
        for row in weight_rows
    }


def test_allocation_review(spark, data_dir, tmp_path):
    cells = plain_reader.matrix(data_dir, "folder")
    weights = read_held_weights(data_dir)
    expected = []
    trade_days = {
        (cell["portfolio_id"], cell["t"]): cell["trade_day"] for cell in cells
    }
    for portfolio_id, (strategies, ticks) in plain_curves.build_matrices(cells).items():
        equity = compute_equity(
            [weights.get((portfolio_id, strategy), 0) for strategy in strategies], ticks
        )
        slope, intercept, *_ = fit_line(equity) if len(equity) > 1 else (None, None)
        for t, pnl in enumerate(np.diff(equity, prepend=0)):
            trend = None if slope is None else intercept + slope * t
            fit = {
                "trend": trend,
                "residual": None if trend is None else equity[t] - trend,
            }
            expected.append(
                {
                    "portfolio_id": portfolio_id,
                    "trade_day": trade_days[portfolio_id, t],
                    "t": t,
                    "pnl": pnl,
                    "equity": equity[t],
                    **fit,
                }
            )
    assert_rows_equal(
        allocation.allocation_review_report(spark, data_dir, str(tmp_path)),
        expected,
        1e-6,
    )
    assert published_tables(tmp_path) == {
        "curves",
        "shares",
        "correlations",
        "skipped_files",
    }


def test_frontier_review(spark, data_dir, tmp_path):
    weights = read_held_weights(data_dir)
    expected = []
    best_solutions = {
        row["portfolio_id"]: row for row in sql_rows(data_dir, "best_sharpe_solution")
    }
    for portfolio_id, (strategies, ticks) in plain_curves.build_matrices(
        plain_reader.matrix(data_dir, "master")
    ).items():
        equity = compute_equity(
            [weights.get((portfolio_id, strategy), 0) for strategy in strategies], ticks
        )
        slope, intercept, _, r2 = fit_line(equity) if len(equity) > 1 else [None] * 4
        expected.append(
            {
                "portfolio_id": portfolio_id,
                "best_point_id": best_solutions.get(portfolio_id, {}).get("point_id"),
                "best_sharpe": best_solutions.get(portfolio_id, {}).get("sharpe_ratio"),
                "active_strategies": sum(
                    pid == portfolio_id and weight > 0.01
                    for (pid, _), weight in weights.items()
                ),
                "n_days": len(equity),
                "total_profit": equity[-1],
                "slope": slope,
                "intercept": intercept,
                "linearity_r2": r2,
            }
        )
    assert_rows_equal(
        allocation.frontier_review_report(spark, data_dir, str(tmp_path)),
        expected,
        1e-6,
    )
    assert published_tables(tmp_path) == {
        "summary",
        "active_strategies",
        "capital_curves",
    }


def test_review_rebuilds_each_study_from_saved_output(spark, data_dir, tmp_path):
    with pytest.raises(NoUsableInputError, match="no saved allocation"):
        load_saved_allocation(spark, tmp_path)
    review_df = allocation.saved_allocation_review(spark, data_dir, str(tmp_path))
    expected = []
    matrices = plain_curves.build_matrices(plain_reader.preferred_matrix(data_dir))
    for mode, table, column in ("capped", "weights", "optimal_weight"), (
        "lots",
        "lots",
        "lots",
    ):
        feasible_rows = [
            row
            for row in read_published_csv(tmp_path / mode, table)
            if row["status"] == "ok"
        ]
        for portfolio_id, saved_rows in group_rows(
            sorted(feasible_rows, key=lambda row: row["strategy"]), "portfolio_id"
        ).items():
            (strategies, ticks), weights = matrices[int(portfolio_id)], [
                float(row[column]) for row in saved_rows
            ]
            equity = compute_equity(weights, ticks)
            curve_stats = dict.fromkeys(
                ["slope", "intercept", "linearity_r2", "max_residual"]
            )
            if len(equity) > 1:
                slope, intercept, *_ = fit_line(equity)
                residuals = equity - intercept - slope * np.arange(len(equity))
                curve_stats = dict(
                    zip(
                        curve_stats,
                        [
                            slope,
                            intercept,
                            float(saved_rows[0]["linearity_r2"]),
                            np.abs(residuals).max(),
                        ],
                    )
                )
            curve_stats |= {
                "mode": mode,
                "portfolio_id": int(portfolio_id),
                "n_days": len(equity),
                "total_profit": equity[-1],
            }
            expected += [
                curve_stats
                | {
                    "strategy": strategy,
                    "optimal_weight": weight,
                    "share_pct": 100 * weight / sum(weights),
                }
                | {"strategy_pnl": profit([1], strategy_ticks[None])}
                for strategy, weight, strategy_ticks in zip(
                    strategies, weights, ticks, strict=True
                )
            ]
        assert published_tables(tmp_path / mode / "review") == {
            "summary",
            "capital_curves",
            "active_strategies",
            "correlations",
        }
    assert_rows_equal(review_df, expected, 1e-6)


def make_synthetic_ticks(n_strategies):
    rng = np.random.default_rng(5)
    return (
        rng.normal(2, np.geomspace(3, 90, n_strategies)[:, None], (n_strategies, 80))
        * 10**4
    ).astype(np.int64)


def test_min_share_is_binding_and_solution_is_no_worse_than_grid_search():
    ticks = make_synthetic_ticks(3)
    limits = AllocationLimits(10, max_share=0.6, min_share=0.15)
    weights = optimise_weights(Moments(ticks), limits)
    assert (
        optimise_weights(Moments(ticks), AllocationLimits(10, 0.6)).min()
        < 1.5
        == weights.min()
    )
    assert weights.sum() == pytest.approx(10) and weights.max() <= 6
    grid_values = np.linspace(1.5, 6, 46)
    grid = [
        np.array([w1, w2, 10 - w1 - w2])
        for w1 in grid_values
        for w2 in grid_values
        if 4 <= w1 + w2 <= 8.5
    ]
    assert score(weights, ticks) <= min(score(point, ticks) for point in grid) * (
        1 + 1e-7
    )
    assert [limits.allow(n_strategies) for n_strategies in (1, 2, 6, 7)] == [
        False,
        True,
        True,
        False,
    ]
