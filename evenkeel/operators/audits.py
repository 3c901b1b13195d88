"""Data quality checks to run on the inputs before relying on downstream results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from evenkeel.functions.numeric import (
    AMOUNT_TYPE,
    MONEY_TYPE,
    all_not_null,
    money_sum,
    sum_where,
)
from evenkeel.functions.text import parse_amount
from evenkeel.operators.bars import BAR_VALUE_COLUMNS, build_bar_series
from evenkeel.operators.exploration import estimate_percentiles
from evenkeel.operators.ledger import DAY_KEYS, STRATEGY_KEYS, get_dated_trades
from evenkeel.runtime import materialize
from evenkeel.settings import AllocationLimits, FeatureWindows
from evenkeel.sources.reports import FOLDER, MASTER, with_amounts

# Patterns suggesting that an amount is not in decimal-comma format: a final dot that looks like a
# decimal point, and an ASCII or Unicode minus sign anywhere in the text.
DECIMAL_POINT_PATTERN = r"\.\d{1,2}(?!\d)[^.,]*+\z"
MINUS_SIGN_PATTERN = "[-−]"

LATE_UPLOAD_HOURS = 48
BUDGET_TOLERANCE = 1e-4


def find_misparsed_amounts(sheet_rows: DataFrame) -> DataFrame:
    """Return amounts that decimal-comma parsing probably gets wrong, with their value parsed using a decimal point."""
    text = F.col("amount_text")
    flags = {
        "is_unparsed": (F.trim(text) != "") & ~F.col("is_parsed"),
        "has_decimal_point": text.rlike(DECIMAL_POINT_PATTERN),
        "lost_sign": (F.col("pnl") > 0) & text.rlike(MINUS_SIGN_PATTERN),
    }
    point_pnl = F.coalesce(parse_amount(text, decimal_mark="."), F.lit(0)).cast(
        AMOUNT_TYPE
    )
    return (
        with_amounts(sheet_rows.where(text.isNotNull()))
        .withColumns(flags)
        .where(" OR ".join(flags))
        .select(
            "sheet_row_id",
            "portfolio_id",
            text,
            "pnl",
            point_pnl.alias("point_pnl"),
            *flags,
        )
    )


def reconcile_layouts(trades: DataFrame) -> DataFrame:
    """Return the days on which the master sheet and the folder disagree, for portfolios that have both."""
    layouts = {layout: F.col("layout") == layout for layout in (MASTER, FOLDER)}
    daily_totals = materialize(
        get_dated_trades(trades)
        .groupBy(*DAY_KEYS)
        .agg(
            *[
                F.count_if(is_layout).alias(f"{name}_trades")
                for name, is_layout in layouts.items()
            ],
            *[
                money_sum(F.when(is_layout, F.col("pnl"))).alias(f"{name}_pnl")
                for name, is_layout in layouts.items()
            ],
        )
    )
    min_counts = daily_totals.groupBy("portfolio_id").agg(
        F.least(F.sum("master_trades"), F.sum("folder_trades")).alias("fewest")
    )
    finding = (
        F.when(F.col("folder_trades") == 0, "only_master")
        .when(F.col("master_trades") == 0, "only_folder")
        .when(F.col("master_trades") != F.col("folder_trades"), "count_differs")
        .when(F.col("pnl_gap") != 0, "amount_differs")
    )
    return (
        daily_totals.join(min_counts.where("fewest > 0"), "portfolio_id", "left_semi")
        .withColumn(
            "pnl_gap", (F.col("master_pnl") - F.col("folder_pnl")).cast(MONEY_TYPE)
        )
        .withColumn("finding", finding)
        .where(F.isnotnull("finding"))
    )


def audit_ledger_quality(trades: DataFrame) -> DataFrame:
    """Count issues that could distort each portfolio's daily matrix: nulls, duplicates, late rows, name collisions."""
    copies = F.col("copies")
    metrics = {
        "n_rows": F.sum(copies),
        "null_strategy": sum_where(F.isnull("strategy"), "copies"),
        "null_time": sum_where(F.isnull("opened_at"), "copies"),
        "null_pnl": sum_where(F.isnull("pnl"), "copies"),
        "usable_rows": sum_where(all_not_null("strategy", "opened_at"), "copies"),
        "late_rows": sum_where(
            F.expr(f"received_at > opened_at + INTERVAL {LATE_UPLOAD_HOURS} HOURS"),
            "copies",
        ),
        "repeated_rows": F.sum(copies - 1),
        "repeated_pnl": money_sum(F.col("pnl") * (copies - 1).cast("decimal(17,0)")),
    }
    # Detect duplicates on all columns, using a hash in place of the long free-text remark.
    dedup_keys = [
        F.sha2(name, 256) if name == "remark" else name for name in trades.columns
    ]
    return (
        trades.groupBy(*dedup_keys)
        .agg(F.count("*").alias("copies"))
        .groupBy(*STRATEGY_KEYS)
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .groupBy("portfolio_id")
        .agg(
            *[F.sum(name).alias(name) for name in metrics],
            F.count("strategy").cast("int").alias("n_strategies"),
            (F.count("strategy") - F.count_distinct(F.lower(F.trim("strategy"))))
            .cast("int")
            .alias("name_clashes"),
        )
    )


def audit_bar_quality(deliveries: DataFrame) -> DataFrame:
    """Report per-symbol counts of received and dropped deliveries, and quality issues in the deduplicated bars."""
    delivery_stats = (
        deliveries.groupBy(
            "symbol", "bar_id", F.isnull("bar_time").alias("is_timeless")
        )
        .count()
        .groupBy("symbol")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.col("count") - 1).alias("redelivered"),
            F.count_if("is_timeless").alias("timeless"),
        )
    )

    def add_gap(bars: DataFrame, window: WindowSpec) -> DataFrame:
        return bars.withColumn(
            "gap_seconds",
            (F.col("bar_time") - F.lag("bar_time").over(window)).cast("long"),
        )

    checks = {
        "bad_close": F.isnull("close_price") | (F.col("close_price") <= 0),
        "inverted": F.col("high_price") < F.col("low_price"),
        "incomplete": ~all_not_null(*BAR_VALUE_COLUMNS),
    }
    bar_stats = (
        build_bar_series(deliveries)
        .sliding(add_gap, before=1)
        .rows()
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_bars"),
            *[F.count_if(condition).alias(name) for name, condition in checks.items()],
            F.max("gap_seconds").alias("longest_gap_seconds"),
        )
    )
    return (
        delivery_stats.join(bar_stats, "symbol", "left")
        .fillna(0, ["n_bars", *checks])
        .select(
            *delivery_stats.columns,
            "n_bars",
            F.expr("n_rows - redelivered - timeless - n_bars").alias("superseded"),
            *checks,
            "longest_gap_seconds",
            (F.col("n_bars") >= FeatureWindows().long).alias("has_warm_up"),
        )
    )


def check_allocation_limits(
    weights: DataFrame, traded_strategies: DataFrame, limits: AllocationLimits
) -> DataFrame:
    """Validate portfolio weights against the budget, the cap and the set of traded strategies."""
    weight = F.col("weight")
    checks = {
        "over_cap": weight > limits.cap,
        "negative_weights": weight < 0,
        "untraded": (weight != 0) & F.isnull("is_traded"),
        "unweighted": weight.isNull(),
    }
    matches_budget = F.abs(F.col("total_weight") - limits.budget) <= BUDGET_TOLERANCE
    return (
        weights.join(
            traded_strategies.withColumn("is_traded", F.lit(True)),
            STRATEGY_KEYS,
            "full",
        )
        .groupBy("portfolio_id")
        .agg(
            F.coalesce(F.sum(weight), F.lit(0.0)).alias("total_weight"),
            *[
                F.count_if(condition).cast("int").alias(name)
                for name, condition in checks.items()
            ],
        )
        .withColumn(
            "is_valid",
            matches_budget & F.expr("over_cap + negative_weights + untraded = 0"),
        )
    )


def estimate_trade_percentiles(trades: DataFrame, pcts: Sequence[int]) -> DataFrame:
    """Estimate percentiles of each portfolio's trade PnL, to detect outsized losses and data entry errors."""
    groups = get_dated_trades(trades).where(F.isnotnull("pnl")).groupBy("portfolio_id")
    exact_stats = {
        "n_trades": F.count("*"),
        "worst_pnl": F.min("pnl"),
        "best_pnl": F.max("pnl"),
    }
    estimates = estimate_percentiles(
        groups,
        F.col("pnl"),
        pcts,
        *[value.alias(name) for name, value in exact_stats.items()],
    )
    return estimates.select("portfolio_id", "pct", *exact_stats, "estimate")
