"""Linear models of execution cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from evenkeel.operators import regression
from evenkeel.runtime import new_scratch_path
from evenkeel.sources.tables import read_table
from evenkeel.studies import costs
from evenkeel.studies.costs import COST_COLUMN, COST_FEATURES


def _load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "execution_costs")


def linear_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a single cost model on all complete orders and rank its coefficients."""
    fit = regression.fit_linear(
        costs.filter_complete_orders(_load_orders(spark, data_dir)),
        COST_FEATURES,
        COST_COLUMN,
    )
    return regression.rank_coefficients(fit, COST_FEATURES).withColumnRenamed(
        "n_rows", "n_orders"
    )


def cost_formula_by_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a cost model for each portfolio and format it as a formula."""
    return costs.fit_portfolio_cost_models(
        _load_orders(spark, data_dir)
    ).withColumnRenamed("n_rows", "n_orders")


def cost_model_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each order's cost with a model fitted on 80% of the orders, and report the error on the holdout set."""
    return costs.run_cost_study(
        _load_orders(spark, data_dir),
        output_dir or new_scratch_path(spark, "cost-study"),
    )
