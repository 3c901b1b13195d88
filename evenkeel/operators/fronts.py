"""Pareto fronts: the non-dominated allocations of each portfolio.

One row dominates another if it is at least as high in every objective and strictly higher in one, so tied
rows are kept or dropped together. No pairwise self-join is used, and a portfolio can have any number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.kernels import dominance
from evenkeel.operators.rows import replicate_to_batch_pairs, assign_batches, map_groups
from evenkeel.operators.series import Series
from evenkeel.runtime import get_max_group_rows, materialize


def mark_pareto_front(
    df: DataFrame, first_objective: Column, second_objective: Column
) -> Series:
    """Add ``on_front``, which flags each portfolio's non-dominated candidates for two objectives.

    With rows sorted by the first objective descending, only an earlier row can dominate, and one does if and
    only if the best second objective so far beats the row's own. A running maximum is therefore enough.
    """
    objectives = F.struct(
        second_objective.alias("second"), first_objective.alias("first")
    )
    sort_order = [F.desc("aims.first"), F.desc("aims.second"), "candidate_id"]
    on_front = F.isnull("best_before") | (F.col("best_before") <= F.col("aims"))
    return (
        Series.of(
            materialize(df.withColumn("aims", objectives)), ["portfolio_id"], sort_order
        )
        .highest_before(best_before="aims")
        .with_columns({"on_front": on_front})
    )


def find_multi_objective_front(
    df: DataFrame, objectives: Sequence[Column]
) -> DataFrame:
    """Return each portfolio's non-dominated rows for any number of objectives.

    A large portfolio is first pruned within batches. The remaining points are rebatched and the batches
    compared pairwise. A point is on the front if it is non-dominated in every pair that includes its batch.
    """
    objective_cols = {
        f"aim_{index}": objective for index, objective in enumerate(objectives)
    }
    point_keys = ["portfolio_id", *objective_cols]

    def drop_dominated(points: DataFrame, *keys: str) -> DataFrame:
        def filter_group(group: pa.Table) -> pa.Table:
            ranks = [
                pc.rank(group[name], "descending", tiebreaker="dense").to_numpy()
                for name in point_keys[1:]
            ]
            return group.take(
                dominance.find_non_dominated(np.column_stack(ranks).astype(np.int32))
            )

        return map_groups(points, ["portfolio_id", *keys], filter_group, points.schema)

    portfolios = Series.of(
        materialize(df.withColumns(objective_cols)),
        ["portfolio_id"],
        list(objective_cols),
    )
    fronts = [] if portfolios.short is None else [drop_dominated(portfolios.short)]
    if portfolios.long is not None:
        batch_args = (
            ["portfolio_id"],
            list(objective_cols),
            get_max_group_rows(df.sparkSession),
        )
        pruned_df = drop_dominated(
            assign_batches(portfolios.long.select(*point_keys).distinct(), *batch_args),
            "batch",
        )
        pair_fronts = drop_dominated(
            replicate_to_batch_pairs(
                materialize(pruned_df.select(*point_keys)), *batch_args
            ),
            "low_batch",
            "high_batch",
        )
        non_dominated_df = (
            pair_fronts.groupBy(*point_keys, "n_batches")
            .count()
            .where("count = n_batches")
        )
        fronts.append(portfolios.long.join(non_dominated_df, point_keys, "left_semi"))
    return (fronts[0] if len(fronts) == 1 else fronts[0].unionByName(fronts[1])).drop(
        *objective_cols
    )


def select_max_sharpe_points(points: DataFrame) -> DataFrame:
    """Return each portfolio's point with the highest supplied Sharpe ratio, breaking ties by lowest ``point_id``."""
    sharpe_ratio = F.col("sharpe_ratio")
    first_point = F.min_by(
        F.struct("point_id", "volatility", "expected_return", sharpe_ratio), "point_id"
    )
    return (
        points.where(sharpe_ratio.isNotNull() & ~F.isnan(sharpe_ratio))
        .groupBy("portfolio_id", sharpe_ratio.alias("ratio"))
        .agg(first_point.alias("point"), F.count("*").alias("n_tied"))
        .groupBy("portfolio_id")
        .agg(
            F.max_by("point", "ratio").alias("point"),
            F.sum("n_tied").alias("n_points"),
            F.max_by("n_tied", "ratio").alias("n_tied"),
        )
        .select("portfolio_id", "point.*", "n_points", "n_tied")
    )
