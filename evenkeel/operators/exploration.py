"""Exploratory analysis of the labelled table: feature distributions, outcomes and redundancy."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from evenkeel.functions.numeric import stddev_or_null, finite_or_null
from evenkeel.operators.bars import is_oversold
from evenkeel.operators.rows import create_local_df
from evenkeel.operators.series import Series

# Columns of the correlation matrix, and the absolute correlation at which two inputs count as redundant.
CORRELATION_COLUMNS = (
    "z_score_200",
    "ma_spread",
    "k",
    "d",
    "k_velocity",
    "volatility_20",
    "label",
)
REDUNDANCY_THRESHOLD = 0.95

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_FACTOR = 1.5

# Accuracy for percentile_approx. Bounds the rank error at 0.05% of the rows.
SKETCH_ACCURACY = 2_000


def compare_oversold_outcomes(labelled: DataFrame) -> DataFrame:
    """Compute, per symbol and label, the lift of that label's frequency in oversold bars relative to all bars."""
    label_stats = labelled.groupBy("symbol", "label").agg(
        F.count("*").alias("n_rows"),
        F.avg("z_score_200").alias("mean_z"),
        F.count_if(is_oversold()).alias("oversold_rows"),
    )
    symbol_window = Window.partitionBy("symbol")
    share_cols = {
        "label_share": F.try_divide("n_rows", F.sum("n_rows").over(symbol_window)),
        "oversold_share": F.try_divide(
            "oversold_rows", F.sum("oversold_rows").over(symbol_window)
        ),
    }
    return label_stats.withColumns(share_cols).withColumn(
        "lift", F.try_divide("oversold_share", "label_share")
    )


def compute_boxplot_stats(labelled: Series, feature: str = "z_score_200") -> DataFrame:
    """Compute a feature's exact quartiles, whiskers and outlier counts per series and label.

    Quartiles are interpolated from row ranks, because Spark's exact percentile holds a whole group in memory.
    """
    value = F.col(feature)
    interpolation_bounds, quartiles = {}, {}
    for name, quantile in QUARTILES.items():
        position = quantile * (F.col("n_rows") - 1)
        interpolation_bounds[f"below_{name}"] = F.max(
            F.when(F.col("row_no") == F.floor(position), value)
        )
        interpolation_bounds[f"above_{name}"] = F.max(
            F.when(F.col("row_no") == F.ceil(position), value)
        )
        lower = F.col(f"below_{name}")
        upper = F.col(f"above_{name}")
        quartiles[name] = lower + (upper - lower) * (position - F.floor(position))

    q1, q3 = F.col("q1"), F.col("q3")
    is_inlier = value.between(
        q1 - WHISKER_IQR_FACTOR * (q3 - q1), q3 + WHISKER_IQR_FACTOR * (q3 - q1)
    )
    ranked = labelled.reordered([feature], within=["label"]).select(feature).numbered()
    return (
        ranked.with_totals(**interpolation_bounds)
        .with_columns(quartiles)
        .rows()
        .groupBy(*ranked.keys)
        .agg(
            F.count("*").alias("n_rows"),
            *[F.max(name).alias(name) for name in QUARTILES],
            F.min(F.least(F.when(is_inlier, value), q1)).alias("whisker_low"),
            F.max(F.greatest(F.when(is_inlier, value), q3)).alias("whisker_high"),
            F.count_if(~is_inlier).alias("n_outliers"),
        )
    )


def _compute_correlations(
    labelled: DataFrame, pairs: Sequence[tuple[str, str]], with_pooled: bool = False
) -> DataFrame:
    """Compute the correlation per symbol and column pair, optionally adding a pooled row per pair with a null symbol."""
    value_structs = ", ".join(
        f"({pair_no}, double({a}) AS a, double({b}) AS b)"
        for pair_no, (a, b) in enumerate(pairs)
    )
    name_structs = ", ".join(
        f"('{a}' AS feature_a, '{b}' AS feature_b)" for a, b in pairs
    )
    paired = labelled.selectExpr(
        "symbol", f"inline(array({value_structs})) AS (pair_no, a, b)"
    )
    keys = ["symbol", "pair_no"]
    # Spark's built-in corr raises an error on a constant column.
    correlation = finite_or_null(
        F.try_divide(F.covar_pop("a", "b"), stddev_or_null("a") * stddev_or_null("b"))
    )
    return (
        (
            paired.groupingSets([keys, ["pair_no"]], *keys)
            if with_pooled
            else paired.groupBy(*keys)
        )
        .agg(F.count("*").alias("n_rows"), correlation.alias("correlation"))
        .withColumn("names", F.expr(f"array({name_structs})[pair_no]"))
        .select("symbol", "names.*", "n_rows", "correlation")
    )


def compute_correlation_matrices(
    labelled: DataFrame, columns: Sequence[str] = CORRELATION_COLUMNS
) -> DataFrame:
    """Compute each symbol's Pearson correlation matrix in long format. Constant columns have null correlations."""
    symmetric_pairs = "array_distinct(array((feature_a, feature_b), (feature_b AS feature_a, feature_a AS feature_b)))"
    upper_triangle = _compute_correlations(
        labelled, list(combinations_with_replacement(columns, 2))
    )
    return upper_triangle.selectExpr(
        "symbol", f"inline({symmetric_pairs})", "n_rows", "correlation"
    )


def is_redundant(correlation_col: str = "correlation") -> Column:
    return F.coalesce(F.abs(correlation_col) >= REDUNDANCY_THRESHOLD, F.lit(False))


def compute_pairwise_redundancy(
    labelled: DataFrame, inputs: Sequence[str]
) -> DataFrame:
    """Measure redundancy between each pair of model inputs using pooled and per-symbol correlations."""
    pairs = list(combinations(sorted(inputs), 2))
    is_pooled = F.isnull("symbol")
    pairs_df = create_local_df(
        labelled.sparkSession, pairs, "feature_a string, feature_b string"
    )
    return (
        _compute_correlations(labelled, pairs, with_pooled=True)
        .unionByName(pairs_df, allowMissingColumns=True)
        .groupBy("feature_a", "feature_b")
        .agg(
            F.max(F.when(is_pooled, F.col("correlation"))).alias("pooled_correlation"),
            F.count_if(~is_pooled & F.isnotnull("correlation")).alias(
                "symbols_measured"
            ),
            F.count_if(~is_pooled & is_redundant()).alias("symbols_redundant"),
        )
        .withColumn("is_redundant", is_redundant("pooled_correlation"))
    )


def estimate_percentiles(
    grouped: GroupedData, value: Column, pcts: Sequence[int], *extra_aggs: Column
) -> DataFrame:
    """Return one row per group and ``pct`` with its ``estimate``, using quantile sketches merged across tasks."""
    sketch = F.percentile_approx(
        value.cast("double"), [pct / 100 for pct in pcts], SKETCH_ACCURACY
    )
    estimates = F.arrays_zip(
        F.lit(list(pcts)).alias("pct"), F.col("estimates").alias("estimate")
    )
    return (
        grouped.agg(*extra_aggs, sketch.alias("estimates"))
        .select("*", F.inline(estimates))
        .drop("estimates")
    )


def estimate_feature_percentiles(
    labelled: DataFrame, features: Sequence[str], pcts: Sequence[int]
) -> DataFrame:
    """Estimate each feature's percentiles by label, across all symbols."""
    grouped = labelled.unpivot("label", list(features), "feature", "value").groupBy(
        "label", "feature"
    )
    estimates = estimate_percentiles(
        grouped, F.col("value"), pcts, F.count("*").alias("n_rows")
    )
    return estimates.select("label", "feature", "pct", "n_rows", "estimate")
