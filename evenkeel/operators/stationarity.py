"""Distributed Augmented Dickey-Fuller (ADF) tests for multiple series of any length.

Each block of a long series is reduced to a small triangular R factor, and the factors are merged by
tree reduction. No task processes more than one block of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.kernels import unit_root
from evenkeel.operators.rows import apply_per_group
from evenkeel.operators.series import Series
from evenkeel.runtime import get_max_group_rows

TESTED_FEATURES = ("z_score_200", "ma_spread", "k")
MIN_OBSERVATIONS = 30
SIGNIFICANCE_LEVEL = 0.05

# Number of intermediate tree-reduction steps for long series, and the factors merged per group in each step.
MERGE_STEPS, MERGE_FAN_IN = 2, 256

_FACTOR_SCHEMA = "factor array<double>, opening_values array<double>"
_ADF_RESULT_SCHEMA = "used_lag int, adf_stat double, p_value double"


def run_stationarity_tests(
    series: Series, features: Sequence[str] = TESTED_FEATURES
) -> DataFrame:
    """Test each feature of each series for a unit root, selecting the lag order by AIC."""
    n_rows = F.col("n_rows")
    # Schwert's rule, capped so that the regression retains some degrees of freedom.
    max_lag = F.greatest(
        F.least(F.ceil(12 * F.pow(n_rows / 100, 0.25)), F.floor(n_rows / 2) - 2),
        F.lit(0),
    )
    keys = [*series.keys, "n_rows", "max_lag"]

    def run_on_short_series(rows: DataFrame) -> DataFrame:
        return apply_per_group(
            rows,
            keys,
            partial(_run_adf_on_series, features),
            f"feature string, {_ADF_RESULT_SCHEMA}",
        )

    def run_on_long_series(rows: DataFrame) -> DataFrame:
        block_size = f"greatest({get_max_group_rows(rows.sparkSession)}, max_lag + 1)"
        block_ids = F.expr(
            f"sequence(row_no div {block_size}, least(row_no + max_lag + 1, n_rows - 1) div {block_size})"
        )
        blocks = rows.withColumn("block", F.explode(block_ids))
        factorize = partial(_factorize_block, features)
        factors = apply_per_group(
            blocks, [*keys, "block"], factorize, f"feature string, {_FACTOR_SCHEMA}"
        )
        for _ in range(MERGE_STEPS):
            regrouped = factors.withColumn("block", F.expr(f"block div {MERGE_FAN_IN}"))
            factors = apply_per_group(
                regrouped, [*keys, "feature", "block"], _merge_factors, _FACTOR_SCHEMA
            )
        return apply_per_group(
            factors, [*keys, "feature"], _run_adf_on_merged_factors, _ADF_RESULT_SCHEMA
        )

    numbered = series.numbered().select(*features).with_columns({"max_lag": max_lag})
    results = numbered.map(run_on_short_series, on_long=run_on_long_series).rows()
    is_stationary = (F.col("p_value") <= SIGNIFICANCE_LEVEL).alias("is_stationary")
    return results.select(
        *series.keys,
        "feature",
        "n_rows",
        "used_lag",
        "adf_stat",
        "p_value",
        is_stationary,
    )


def _factorize_block(features: Sequence[str], key: dict, block: pa.Table) -> dict:
    columns = [column.to_numpy() for column in block.sort_by("row_no").select(features)]
    n_opening_values = 0 if key.get("block") else key["max_lag"] + 1
    return {
        "feature": list(features),
        "factor": [
            unit_root.reduce_to_r_factor(
                unit_root.build_regression_rows(values, key["max_lag"])
            ).ravel()
            for values in columns
        ],
        "opening_values": [values[:n_opening_values] for values in columns],
    }


def _merge_factors(key: dict, parts: pa.Table) -> dict:
    stacked, opening_values = (
        pc.list_flatten(parts[name]).to_numpy() for name in ("factor", "opening_values")
    )
    factor = unit_root.reduce_to_r_factor(stacked.reshape(-1, key["max_lag"] + 3))
    return {"factor": [factor.ravel()], "opening_values": [opening_values]}


def _run_adf_on_series(features: Sequence[str], key: dict, rows: pa.Table) -> dict:
    return {
        "feature": list(features),
        **_compute_adf_results(key, _factorize_block(features, key, rows)),
    }


def _run_adf_on_merged_factors(key: dict, parts: pa.Table) -> dict:
    return _compute_adf_results(key, _merge_factors(key, parts))


def _compute_adf_results(key: dict, factors: dict) -> dict:
    n_values, max_lag = key["n_rows"], key["max_lag"]
    results = {"used_lag": [], "adf_stat": [], "p_value": []}
    for flat_factor, opening_values in zip(
        factors["factor"], factors["opening_values"]
    ):
        factor = flat_factor.reshape(-1, max_lag + 3)
        lags = (
            unit_root.select_lag_by_aic(factor, n_values - 1 - max_lag)
            if n_values >= MIN_OBSERVATIONS
            else None
        )
        statistic = (
            None
            if lags is None
            else unit_root.compute_adf_statistic(factor, opening_values, lags, n_values)
        )
        results["used_lag"].append(lags)
        results["adf_stat"].append(statistic)
        results["p_value"].append(
            None if lags is None else unit_root.compute_p_value(statistic)
        )
    return results
