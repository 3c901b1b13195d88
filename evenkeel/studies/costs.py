"""Model order execution costs with linear regression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from evenkeel.operators import regression
from evenkeel.runtime import Lookup, materialize
from evenkeel.sources.outputs import Output

COST_FEATURES = ("lots", "notional_k", "spread_bps", "hold_minutes")
COST_COLUMN = "total_cost"


def filter_complete_orders(
    orders: DataFrame,
    features: Sequence[str] = COST_FEATURES,
    target: str = COST_COLUMN,
) -> DataFrame:
    return orders.where(regression.all_finite([*features, target]))


def _literal_columns(row: Row, prefix: str = "") -> dict[str, Column]:
    return {
        prefix + name: F.lit(value).cast("double")
        for name, value in row.asDict().items()
    }


def run_cost_study(
    orders: DataFrame,
    folder: str,
    features: Sequence[str] = COST_FEATURES,
    target: str = COST_COLUMN,
    test_fraction: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Fit a linear model of ``target`` on a random train/test split and return predictions with the test metrics.

    Publishes ``coefficients``, a ``summary`` with the formula, test metrics and number of excluded
    orders, and the excluded ``incomplete_orders``.
    """
    split_df = regression.random_split(
        filter_complete_orders(orders, features, target), "cost_id", test_fraction, seed
    )
    model = materialize(
        regression.fit_linear(split_df.where(~F.col("is_test")), features, target)
    )
    with_coefficients = split_df.withColumns(_literal_columns(model.first()))
    predictions = with_coefficients.withColumn(
        "predicted_cost", regression.linear_prediction(features)
    )
    test_metrics = regression.compute_regression_metrics(
        predictions.where("is_test"), target, "predicted_cost"
    )
    metric_cols = _literal_columns(test_metrics.first(), prefix="test_")

    incomplete_orders = orders.where(~regression.all_finite([*features, target]))
    summary = model.select(
        regression.format_formula(features).alias("formula"),
        F.col("n_rows").alias("train_orders"),
        incomplete_orders.agg(F.count("*")).scalar().alias("incomplete_orders"),
    )
    Output(orders.sparkSession, folder).publish(
        coefficients=regression.rank_coefficients(model, features)
        .sortWithinPartitions("weight_rank")
        .drop("n_rows"),
        summary=summary.withColumns(metric_cols),
        incomplete_orders=incomplete_orders,
    )
    return predictions.select(
        "cost_id", target, "is_test", "predicted_cost"
    ).withColumns(metric_cols)


def fit_portfolio_cost_models(
    orders: DataFrame,
    features: Sequence[str] = COST_FEATURES,
    target: str = COST_COLUMN,
) -> DataFrame:
    """Fit one cost model per portfolio and return it with its in-sample error metrics and formula string."""
    orders = filter_complete_orders(orders, features, target)
    models = Lookup(
        regression.fit_linear(orders, features, target, ["portfolio_id"]),
        ["portfolio_id"],
    )
    predictions = models.join(orders, ["cost_id"]).withColumn(
        "predicted_cost", regression.linear_prediction(features)
    )
    metrics = regression.compute_regression_metrics(
        predictions, target, "predicted_cost", ["portfolio_id"]
    ).drop("r2")
    return models.table.join(metrics, "portfolio_id").withColumn(
        "formula", regression.format_formula(features)
    )
