"""Non-dominated sorting of allocations into Pareto layers on two objectives, with dominator counts.

Distinct points are ranked by each objective, with the other objective breaking ties. One point then dominates
another if and only if both its ranks, ``x`` and ``y``, are lower. A small portfolio is sorted in a single
task. A large one is partitioned into a grid whose strips hold a bounded number of points:

* dominators are counted directly within a point's two strips, and from cell totals outside them;
* layers are propagated across the grid one diagonal at a time, with each cell passing its neighbours only
  the staircase of boundary points needed to compute their layers.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.kernels import dominance
from evenkeel.operators.rows import apply_per_group, with_group_columns
from evenkeel.operators.series import Series
from evenkeel.runtime import get_max_group_rows, materialize, new_scratch_path

# Strip size as a multiple of the group row limit. Grid points are only a few integers each, so more of them fit.
STRIP_GROUPS = 32

_POINT_KEYS = ["portfolio_id", "first_aim", "second_aim"]
_CELL_KEYS = ["portfolio_id", "x_strip", "y_strip"]


def with_pareto_layers(
    df: DataFrame,
    first_objective: Column,
    second_objective: Column,
    strip_points: int | None = None,
) -> DataFrame:
    """Add ``layer`` (1 on the Pareto front) and the ``dominated_by`` count. Both objectives are maximised."""
    df = materialize(
        df.withColumns({"first_aim": first_objective, "second_aim": second_objective})
    )
    distinct_points = df.groupBy(*_POINT_KEYS).agg(F.count("*").alias("copies"))
    points = Series.of(
        distinct_points, ["portfolio_id"], [F.desc("first_aim"), F.desc("second_aim")]
    )
    ranked_dfs = []
    if points.short is not None:
        sort_order = [("first_aim", "descending"), ("second_aim", "descending")]
        schema = "layer int, dominated_by bigint"
        ranked_dfs.append(
            with_group_columns(
                points.short, points.keys, sort_order, _rank_portfolio_points, schema
            )
        )
    if points.long is not None:
        strip_points = strip_points or STRIP_GROUPS * get_max_group_rows(
            df.sparkSession
        )
        ranked_dfs.append(
            _rank_points_on_grid(replace(points, short=None), strip_points)
        )
    ranked_points = reduce(
        DataFrame.unionByName,
        [
            ranked_df.select(*_POINT_KEYS, "layer", "dominated_by")
            for ranked_df in ranked_dfs
        ],
    )
    return df.join(ranked_points, _POINT_KEYS).drop("first_aim", "second_aim")


def _rank_portfolio_points(points: pa.Table) -> dict:
    y = (
        pc.rank(points["second_aim"], "descending", tiebreaker="first")
        .to_numpy()
        .astype(np.int64)
    )
    return {
        "layer": dominance.longest_increasing_subsequence_lengths(y, np.zeros_like(y)),
        "dominated_by": dominance.sum_preceding_smaller_weights(
            y, points["copies"].to_numpy()
        ),
    }


def _rank_points_on_grid(points: Series, strip_points: int) -> DataFrame:
    ranked_by_first = points.numbered().with_columns({"x": F.col("row_no")})
    ranked_by_second = (
        ranked_by_first.reordered([F.desc("second_aim"), F.desc("first_aim")])
        .numbered()
        .rows()
    )
    grid = materialize(
        ranked_by_second.selectExpr(
            *_POINT_KEYS,
            "copies",
            "x",
            "row_no AS y",
            f"x div {strip_points} AS x_strip",
            f"row_no div {strip_points} AS y_strip",
            f"(n_rows - 1) div {strip_points} AS last_strip",
        )
    )
    cells = grid.drop("first_aim", "second_aim")
    join_keys = ["portfolio_id", "x"]
    return grid.join(_count_dominators(cells), join_keys).join(
        _propagate_layers(cells, strip_points), join_keys
    )


def _count_dominators(grid: DataFrame) -> DataFrame:
    def count_within_strip(
        strip_col: str, sort_col: str, compare_col: str
    ) -> DataFrame:
        def count_in_group(_: dict, points: pa.Table) -> dict:
            points = points.sort_by(sort_col)
            dominator_counts = dominance.sum_preceding_smaller_weights(
                points[compare_col].to_numpy(), points["copies"].to_numpy()
            )
            return {"x": points["x"], "found": dominator_counts}

        return apply_per_group(
            grid, ["portfolio_id", strip_col], count_in_group, "x bigint, found bigint"
        ).drop(strip_col)

    # 2D prefix sum: add each cell's total to the later cells in its x strip, then sum earlier x strips with a window.
    strip_window = Window.partitionBy("portfolio_id", "y_strip").orderBy("x_strip")
    preceding_window = strip_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_sums = (
        grid.groupBy(
            "portfolio_id", "x_strip", F.col("y_strip").alias("own_strip"), "last_strip"
        )
        .agg(F.sum("copies").alias("copies"))
        .withColumn("y_strip", F.explode(F.sequence("own_strip", "last_strip")))
        .groupBy(*_CELL_KEYS)
        .agg(
            F.sum(F.when(F.col("own_strip") < F.col("y_strip"), F.col("copies"))).alias(
                "ahead"
            )
        )
        .select(*_CELL_KEYS, F.sum("ahead").over(preceding_window).alias("found"))
    )
    return (
        grid.join(prefix_sums, _CELL_KEYS)
        .select("portfolio_id", "x", "found")
        .unionByName(count_within_strip("x_strip", sort_col="x", compare_col="y"))
        .unionByName(count_within_strip("y_strip", sort_col="y", compare_col="x_strip"))
        .groupBy("portfolio_id", "x")
        .agg(F.sum("found").alias("dominated_by"))
    )


def _propagate_layers(grid: DataFrame, strip_points: int) -> DataFrame:
    spark = grid.sparkSession
    scratch_dir = new_scratch_path(spark, "layers")
    unranked_df = grid.select(
        *_CELL_KEYS, "last_strip", "x", "y", F.lit(0).alias("layer")
    )
    by_diagonal = unranked_df.withColumn(
        "diagonal", F.col("x_strip") + F.col("y_strip")
    )
    by_diagonal.write.partitionBy("diagonal").parquet(f"{scratch_dir}/points")
    staged_df = spark.read.parquet(f"{scratch_dir}/points")
    schema = "to_x_strip bigint, to_y_strip bigint, x bigint, y bigint, layer int"

    boundary_df, paths = unranked_df.limit(0), []
    for diagonal in range(2 * grid.agg(F.max("last_strip")).first()[0] + 1):
        cells = (
            staged_df.where(F.col("diagonal") == diagonal)
            .drop("diagonal")
            .unionByName(boundary_df)
        )
        layers_df = apply_per_group(
            cells,
            [*_CELL_KEYS, "last_strip"],
            partial(_compute_cell_layers, strip_points),
            schema,
        )
        paths.append(f"{scratch_dir}/diagonal-{diagonal}")
        layers_df.write.parquet(paths[-1])
        boundary_df = (
            spark.read.schema(layers_df.schema)
            .parquet(paths[-1])
            .where("greatest(to_x_strip, to_y_strip) <= last_strip")
            .withColumns(
                {"x_strip": F.col("to_x_strip"), "y_strip": F.col("to_y_strip")}
            )
            .select(*unranked_df.columns)
        )
    return (
        spark.read.parquet(*paths)
        .where(F.isnull("to_x_strip"))
        .select("portfolio_id", "x", "layer")
    )


def _compute_cell_layers(strip_points: int, key: dict, points: pa.Table) -> dict:
    """Return a cell's own points with their layers, plus the staircase points to pass to its two neighbours."""
    x, y, known_layers = (
        column.to_numpy() for column in points.sort_by("x").select(["x", "y", "layer"])
    )
    layers = dominance.longest_increasing_subsequence_lengths(y, known_layers)
    x_strip, y_strip = key["x_strip"], key["y_strip"]
    outputs = [
        (np.flatnonzero(known_layers == 0), None, None),
        (
            dominance.find_staircase_points(y, layers, y_strip * strip_points),
            x_strip + 1,
            y_strip,
        ),
        (
            dominance.find_staircase_points(x, layers, x_strip * strip_points),
            x_strip,
            y_strip + 1,
        ),
    ]
    output_indices = np.concatenate([indices for indices, _, _ in outputs])
    return {
        "to_x_strip": [to_x for indices, to_x, _ in outputs for _ in indices],
        "to_y_strip": [to_y for indices, _, to_y in outputs for _ in indices],
        "x": x[output_indices],
        "y": y[output_indices],
        "layer": layers[output_indices],
    }
