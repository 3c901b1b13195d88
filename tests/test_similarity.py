"""Tests for strategy correlations, checked against the full correlation matrix."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from evenkeel.operators.ledger import DailyResults, aggregate_daily_pnl
from evenkeel.operators.rows import create_local_df
from evenkeel.operators.similarity import find_similar_strategies
from evenkeel.operators.strategies import compute_strategy_correlations
from evenkeel.operators.weights import get_latest_weights
from evenkeel.plans import ledger
from evenkeel.sources.tables import read_table
from tests.support import assert_rows_equal, group_rows, collect_rows, sql_rows

DAYS_SCHEMA = "portfolio_id bigint, strategy string, trade_day date, pnl decimal(38,4)"


def check_pairs(result_df, daily_rows):
    first_day, last_day = (
        agg(row["trade_day"] for row in daily_rows) for agg in (min, max)
    )
    series = {}
    for key, rows in group_rows(daily_rows, "portfolio_id", "strategy").items():
        values = np.zeros((last_day - first_day).days + 1)
        values[[(row["trade_day"] - first_day).days for row in rows]] = [
            row["pnl"] for row in rows
        ]
        if np.count_nonzero(values) >= 20 and np.ptp(values):
            series[key] = values
    keys = list(series)
    corr = np.corrcoef(list(series.values()))
    expected = {
        (*keys[i], *keys[j]): corr[i, j]
        for i, j in zip(*np.nonzero(corr >= 0.9))
        if keys[i][0] < keys[j][0]
    }

    rows = result_df.collect()
    actual = {row[:4]: row.correlation for row in rows}
    assert len(actual) == len(rows)
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
    assert len(actual) >= 0.98 * len(expected) > 0
    assert all(pair in actual for pair, value in expected.items() if value >= 0.97)


def test_finds_near_duplicate_strategies(spark, data_dir):
    check_pairs(
        ledger.similar_strategy_search(spark, data_dir),
        sql_rows(data_dir, "daily_pnl_upsert"),
    )


def test_handles_duplicate_clusters_and_pairs_near_threshold(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(3, 10, 600).round()
    pnl_series = [base * rng.integers(1, 9) for _ in range(30)] + [
        base + rng.normal(0, 3.2, 600).round() for _ in range(40)
    ]
    pnl_series += [rng.normal(50, 10, 600).round() for _ in range(20)] + [
        np.full(600, 7.0),
        base * (np.arange(600) < 19),
    ] * 2
    rows = [
        (i % 60, f"s{i}", date(2023, 1, 1) + timedelta(days=t), Decimal(pnl))
        for i, series in enumerate(pnl_series)
        for t, pnl in enumerate(series)
    ]
    daily_df = create_local_df(spark, rows, DAYS_SCHEMA)
    check_pairs(
        find_similar_strategies(daily_df, tile_strategies=8), collect_rows(daily_df)
    )


@pytest.mark.parametrize(
    ("level", "swing", "stray_days"),
    [(100_000, 0.01, []), (100_000, 0.002, []), (0, 9, [date(1700, 1, 1)])],
)
def test_correlation_is_accurate_with_low_relative_variance_or_outlier_date(
    spark, level, swing, stray_days
):
    rng = np.random.default_rng(3)
    pnl_series = level + swing * (
        rng.normal(size=300) + 0.18 * rng.normal(size=(2, 300))
    )
    rows = [
        (i, "s", date(2023, 1, 1) + timedelta(days=t), Decimal(f"{pnl:.4f}"))
        for i, series in enumerate(pnl_series)
        for t, pnl in enumerate(series)
    ]
    rows += [(2, "stray", day, Decimal(1)) for day in stray_days]
    (pair,) = find_similar_strategies(
        create_local_df(spark, rows, DAYS_SCHEMA)
    ).collect()
    n_padding_days = sum((date(2023, 1, 1) - day).days for day in stray_days)
    assert pair.correlation == pytest.approx(
        np.corrcoef(np.pad(pnl_series.round(4), [(0, 0), (n_padding_days, 0)]))[0, 1],
        abs=1e-9,
    )


def test_tiled_correlation_matrices_match_sql_reference(spark, awkward_dir):
    results = DailyResults.unbroken(
        aggregate_daily_pnl(read_table(spark, awkward_dir, "trades"))
    )
    weights_df = get_latest_weights(read_table(spark, awkward_dir, "strategy_weights"))
    assert_rows_equal(
        compute_strategy_correlations(results, weights_df, tile_strategies=3),
        sql_rows(awkward_dir, "strategy_correlation"),
    )
