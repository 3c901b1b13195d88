"""Check that every query with reference SQL returns the same rows as that SQL in DuckDB."""

import pytest

from evenkeel.plans.catalog import cross_check_sql, queries
from tests.support import assert_rows_equal, sql_rows

# These queries sum monetary amounts as doubles, so they need a looser tolerance than ratios.
MONEY_IN_DOUBLES = {
    "equity_curve",
    "equity_linearity",
    "rolling_linearity",
    "strategy_removal_impact",
    "stream_equity_monitor",
}

# These queries use a different execution path for large (skewed) groups.
SKEW_SPLIT_QUERIES = [
    "daily_chart_exports",
    "bar_features",
    "triple_barrier_labels",
    "labelled_features",
    "barrier_parameter_sweep",
    "oversold_zones",
    "feature_distribution_by_label",
    "bar_quality_audit",
    "precision_curve",
    "returns_matrix",
    "allocation_shares",
    "strategy_leaderboard",
    "pareto_front",
    "top_solutions",
    "budget_sweep",
    "candidate_risk_frontier",
    "four_objective_front",
]


def assert_matches_sql(spark, data_dir, name):
    tolerance = 1e-6 if name in MONEY_IN_DOUBLES else 1e-9
    expected = sql_rows(data_dir, name)
    assert expected
    assert_rows_equal(queries()[name](spark, data_dir), expected, tolerance)


@pytest.mark.parametrize("name", cross_check_sql())
def test_query_matches_sql(spark, data_dir, name):
    assert_matches_sql(spark, data_dir, name)


@pytest.mark.parametrize("name", SKEW_SPLIT_QUERIES)
def test_query_matches_sql_when_skewed_groups_are_split(
    spark, awkward_dir, tiny_groups, name
):
    assert_matches_sql(spark, awkward_dir, name)


@pytest.mark.parametrize(
    "name",
    [
        "score_candidates",
        "strategy_removal_impact",
        "align_strategies",
        "high_confidence_signals",
        "bar_store_upsert",
    ],
)
def test_query_matches_sql_with_salted_joins(
    spark, awkward_dir, tiny_groups, no_broadcasts, name
):
    assert_matches_sql(spark, awkward_dir, name)
