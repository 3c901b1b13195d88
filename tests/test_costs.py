"""Compare the linear cost models with a NumPy least-squares fit on the raw rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from evenkeel.operators.regression import random_split
from evenkeel.plans import costs
from evenkeel.sources.tables import read_table
from evenkeel.studies.costs import COST_FEATURES, run_cost_study
from tests.support import (
    assert_rows_equal,
    group_rows,
    collect_rows,
    read_published_csv,
    read_table_rows,
)


def read_complete_orders(data_dir):
    columns = (*COST_FEATURES, "total_cost")
    return [
        row
        for row in read_table_rows(data_dir, "execution_costs")
        if all(row[name] is not None and math.isfinite(row[name]) for name in columns)
    ]


def build_design_matrix(orders):
    return np.array(
        [[1, *[row[name] for name in COST_FEATURES]] for row in orders], float
    ), np.array([row["total_cost"] for row in orders])


def least_squares(orders):
    weights, _, rank, _ = np.linalg.lstsq(*build_design_matrix(orders))
    return weights if rank == 5 else None


def test_pooled_model(spark, data_dir):
    orders = read_complete_orders(data_dir)
    weights = least_squares(orders)
    ranks = [None, *(np.argsort(np.argsort(-weights[1:])) + 1)]
    expected = [
        {
            "parameter": name,
            "weight": weight,
            "weight_rank": rank,
            "n_orders": len(orders),
        }
        for name, weight, rank in zip(["intercept", *COST_FEATURES], weights, ranks)
    ]
    assert_rows_equal(costs.linear_cost_model(spark, data_dir), expected)


def test_model_per_portfolio(spark, data_dir):
    expected = []
    for portfolio_id, orders in group_rows(
        read_complete_orders(data_dir), "portfolio_id"
    ).items():
        weights, (x, y) = least_squares(orders), build_design_matrix(orders)
        fit = dict.fromkeys(
            ["intercept", *[f"w_{name}" for name in COST_FEATURES], "mae", "formula"]
        )
        if weights is not None:
            template = (
                "cost = {:z.4f} + ({:z.4f} * lots) + ({:z.4f} * notional_k)"
                " + ({:z.4f} * spread_bps) + ({:z.4f} * hold_minutes)"
            )
            fit = dict(
                zip(
                    fit,
                    [
                        *weights,
                        np.abs(y - x @ weights).mean(),
                        template.format(*weights),
                    ],
                )
            )
        expected.append({"portfolio_id": portfolio_id, "n_orders": len(orders), **fit})
    assert_rows_equal(costs.cost_formula_by_portfolio(spark, data_dir), expected, 1e-7)


def test_cost_study(spark, data_dir, tmp_path):
    result = collect_rows(costs.cost_model_study(spark, data_dir, str(tmp_path)))
    orders = read_complete_orders(data_dir)
    test_ids = {row["cost_id"] for row in result if row["is_test"]}
    assert len(test_ids) == math.ceil(len(orders) / 5)

    x, y = build_design_matrix(orders)
    test_mask = np.array([row["cost_id"] in test_ids for row in orders])
    predicted = x @ np.linalg.lstsq(x[~test_mask], y[~test_mask])[0]
    errors = (y - predicted)[test_mask]
    metrics = {
        "test_mae": np.abs(errors).mean(),
        "test_r2": 1 - (errors**2).mean() / y[test_mask].var(),
    }
    expected = [
        {
            "cost_id": row["cost_id"],
            "total_cost": row["total_cost"],
            "is_test": is_test,
            "predicted_cost": cost,
            **metrics,
        }
        for row, is_test, cost in zip(orders, test_mask, predicted)
    ]
    assert_rows_equal(result, expected)

    (summary,) = read_published_csv(tmp_path, "summary")
    n_incomplete = len(read_table_rows(data_dir, "execution_costs")) - len(orders)
    assert (
        int(summary["incomplete_orders"])
        == len(read_published_csv(tmp_path, "incomplete_orders"))
        == n_incomplete
    )
    assert summary["formula"].startswith("cost = ")
    assert [
        row["weight_rank"] for row in read_published_csv(tmp_path, "coefficients")
    ] == ["", "1", "2", "3", "4"]


@pytest.mark.parametrize(
    ("portfolio_id", "known"), [(4, []), (6, ["predicted_cost", "test_mae"])]
)
def test_cost_study_with_collinear_features_or_constant_target(
    spark, awkward_dir, tmp_path, portfolio_id, known
):
    orders_df = read_table(spark, awkward_dir, "execution_costs").where(
        F.col("portfolio_id") == portfolio_id
    )
    row = run_cost_study(orders_df, tmp_path).first()
    assert [
        name
        for name in ("predicted_cost", "test_mae", "test_r2")
        if row[name] is not None
    ] == known


@pytest.mark.parametrize("n_rows", [0, 1, 15, 16, 20_001])
def test_random_split_holds_out_lowest_20_percent_of_hashes_regardless_of_partitioning(
    spark, tiny_groups, n_rows
):
    df = spark.range(n_rows)
    expected_df = df.orderBy(F.xxhash64(F.lit(42), "id")).limit((n_rows + 4) // 5)
    assert_rows_equal(
        random_split(df.repartition(3), "id").where("is_test").select("id"), expected_df
    )


def test_cost_study_with_custom_target(spark, sample_dir, tmp_path):
    orders_df = read_table(spark, sample_dir, "execution_costs").withColumn(
        "fee", 2 + F.col("lots") * 0.5
    )
    row = run_cost_study(orders_df, tmp_path, features=["lots"], target="fee").first()
    assert row.predicted_cost == pytest.approx(row.fee)
    assert (
        read_published_csv(tmp_path, "summary")[0]["formula"]
        == "cost = 2.0000 + (0.5000 * lots)"
    )
