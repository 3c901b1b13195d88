"""Current strategy weights and allocation shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.numeric import finite_or_null
from evenkeel.operators.ledger import STRATEGY_KEYS
from evenkeel.operators.series import Series

# Weight thresholds above which a strategy is considered active and is shown in reports, respectively.
ACTIVE_WEIGHT_THRESHOLD = 0.001
REPORT_WEIGHT_THRESHOLD = 0.01


def get_latest_weights(weight_history: DataFrame) -> DataFrame:
    """Return each strategy's latest weight. A null or non-finite weight becomes 0, with no fallback to an older one."""
    weight = F.coalesce(finite_or_null(F.max_by("weight", "weight_id")), F.lit(0.0))
    return weight_history.groupBy(*STRATEGY_KEYS).agg(weight.alias("weight"))


def active_weights(
    weights: DataFrame, threshold: float = ACTIVE_WEIGHT_THRESHOLD
) -> DataFrame:
    return weights.where(F.col("weight") > threshold)


def rank_allocation_shares(
    weights: DataFrame, threshold: float = ACTIVE_WEIGHT_THRESHOLD
) -> DataFrame:
    """Rank each portfolio's active strategies by descending weight, with their percentage of the allocation."""
    weight = F.col("weight")
    return (
        Series.of(
            active_weights(weights, threshold),
            ["portfolio_id"],
            [weight.desc(), "strategy"],
        )
        .with_totals(total_weight=F.sum(weight))
        .numbered()
        .rows()
        .select(
            *STRATEGY_KEYS,
            weight,
            "total_weight",
            (weight / F.col("total_weight") * 100).alias("share_pct"),
            (F.col("row_no") + 1).cast("int").alias("weight_rank"),
            (weight > REPORT_WEIGHT_THRESHOLD).alias("is_reported"),
        )
    )
