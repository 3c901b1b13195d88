"""Tests for the physical plan properties that determine how a job scales."""

import re

import pytest

from evenkeel.plans.catalog import queries

# Operators that join without a key, run in a single task, or evaluate Python UDFs row by row.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "SinglePartition",
    "BatchEvalPython",
)


@pytest.fixture
def plan_of(spark, sample_dir, capsys, monkeypatch):
    """Return a function that gets a query's plan, preceded by the plans of its checkpointed DataFrames."""
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def explain_query(name, mode="formatted"):
        monkeypatch.setattr(
            df_class,
            "checkpoint",
            lambda df: df.explain(mode) or original_checkpoint(df),
        )
        queries()[name](spark, sample_dir).explain(mode)
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    ("name", "n_shuffles", "needs_python"),
    [
        ("clean_amounts", 0, False),
        ("report_dialects", 0, False),
        ("report_records", 1, False),
        ("triple_barrier_labels", 1, False),
        ("barrier_parameter_sweep", 1, False),
        ("integer_lots", 1, False),
        ("daily_pnl", 2, False),
        ("drawdown_episodes", 2, False),
        ("bar_features", 1, True),
        # Spark loses the output partitioning after the feature step, so all downstream steps share one extra shuffle.
        ("oversold_zones", 2, True),
        ("feature_distribution_by_label", 2, True),
        ("feature_correlation", 2, True),
    ],
)
def test_plan_has_expected_shuffles_and_no_unscalable_operators(
    plan_of, name, n_shuffles, needs_python
):
    plan = plan_of(name)
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == n_shuffles
    assert ("InArrow" in plan) == needs_python
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize(
    "name", ["equity_linearity", "score_candidates", "model_head_to_head"]
)
def test_scans_prune_columns_and_push_down_filters(plan_of, name):
    plan = plan_of(name)
    read_schemas = " ".join(re.findall(r"ReadSchema: .*", plan))
    assert not [
        column
        for column in ("remark", "instrument", "received_at", "high_price")
        if column in read_schemas
    ]
    assert re.search(r"PushedFilters: .*IsNotNull\((opened_at|bar_time)\)", plan)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize(
    "name",
    [
        "equity_linearity",
        "returns_matrix",
        "score_candidates",
        "strategy_removal_impact",
    ],
)
def test_trades_are_scanned_once(plan_of, name):
    assert len(re.findall(r"Location: .*trades\.parquet", plan_of(name))) == 1


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("score_candidates", "portfolio_id"),
        ("budget_sweep", "portfolio_id"),
        ("cost_formula_by_portfolio", "portfolio_id"),
        ("high_confidence_signals", "model_name"),
    ],
)
def test_only_aggregates_are_shuffled_by_skewed_key_without_broadcasts(
    plan_of, no_broadcasts, name, key
):
    plan, detail_column_pattern = (
        plan_of(name, "simple"),
        r"\b(strategy|candidate_id|trade_day|cost_id|bar_time)#",
    )
    assert "Broadcast" not in plan
    for shuffle in re.finditer(
        rf"Exchange hashpartitioning\(({key}#\w+, )+\d+\)", plan
    ):
        shuffle_input = re.search(
            r"Aggregate\(keys?=\[.*?\]|Scan .*", plan[shuffle.end() :]
        )[0]
        assert not re.search(detail_column_pattern, shuffle_input)
