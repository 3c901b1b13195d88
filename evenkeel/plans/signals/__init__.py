"""Plans for feature engineering, labelling and exploratory analysis of the bar feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.operators import bars, exploration, labels
from evenkeel.operators.bars import BAR_KEYS, FEATURES
from evenkeel.operators.stationarity import run_stationarity_tests
from evenkeel.runtime import new_scratch_path
from evenkeel.settings import MODEL_INPUTS
from evenkeel.sources.tables import read_table
from evenkeel.studies import charts, signals


def _load_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_bars")


def daily_chart_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resample to daily bars, add moving averages and a stochastic oscillator, and save one chart export per symbol."""
    return charts.run_daily_exports(
        _load_price_bars(spark, data_dir),
        output_dir or new_scratch_path(spark, "daily-exports"),
    )


def bar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eight technical features per bar, covering return, deviation from the mean, momentum, volatility and range."""
    features = bars.with_features(
        bars.build_bar_series(_load_price_bars(spark, data_dir))
    )
    return features.rows().select(*BAR_KEYS, "close_price", *FEATURES)


def triple_barrier_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar by whether buying at its close gains 5% first, loses 4% first, or times out after seven bars."""
    touch_time = F.when(F.isnotnull("bars_to_touch"), F.col("settled_time")).alias(
        "touch_time"
    )
    labelled = labels.with_labels(
        bars.build_close_series(_load_price_bars(spark, data_dir))
    ).rows()
    return labelled.select(
        *BAR_KEYS,
        "close_price",
        "label",
        "bars_to_touch",
        touch_time,
        "horizon_complete",
    )


def labelled_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the labelled feature table with a chronological train/test split, save it as CSV and reload it."""
    return signals.save_labelled_features(
        _load_price_bars(spark, data_dir),
        output_dir or new_scratch_path(spark, "labelled"),
    )


def barrier_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's distribution of profits, losses and timeouts over a grid of barriers and horizons."""
    closes = bars.build_close_series(_load_price_bars(spark, data_dir))
    return labels.sweep_barriers(
        closes, profit_pcts=(3, 5, 10), loss_pcts=(2, 4), horizons=(3, 7, 14, 30)
    )


def oversold_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buy zones: consecutive bars that close more than 1.5 standard deviations below their 200-bar mean."""
    return bars.oversold_zones(
        bars.with_features(bars.build_bar_series(_load_price_bars(spark, data_dir)))
    )


def oversold_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the win rate of oversold bars with the baseline over all bars, per symbol."""
    return exploration.compare_oversold_outcomes(
        labels.build_labelled_table(_load_price_bars(spark, data_dir))
    )


def feature_distribution_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of the 200-bar z-score per symbol and label."""
    return exploration.compute_boxplot_stats(
        labels.build_labelled_series(_load_price_bars(spark, data_dir))
    )


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's correlation matrix of six features and the label."""
    return exploration.compute_correlation_matrices(
        labels.build_labelled_table(_load_price_bars(spark, data_dir))
    )


def redundant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise redundancy between model inputs, both across all symbols and per symbol."""
    return exploration.compute_pairwise_redundancy(
        labels.build_labelled_table(_load_price_bars(spark, data_dir)), MODEL_INPUTS
    )


def adf_stationarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ADF stationarity tests on each symbol's z-score, moving average spread and stochastic oscillator."""
    return run_stationarity_tests(
        labels.build_labelled_series(_load_price_bars(spark, data_dir))
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each model input by label, across all symbols."""
    labelled = labels.build_labelled_table(_load_price_bars(spark, data_dir))
    return exploration.estimate_feature_percentiles(
        labelled, MODEL_INPUTS, pcts=(1, 25, 50, 75, 99)
    )


def feature_exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and reload the labelled table, then report oversold bars, outcomes, redundancy and stationarity."""
    folder = output_dir or new_scratch_path(spark, "exploration")
    return signals.run_feature_exploration(
        labelled_features(spark, data_dir, f"{folder}/labelled"), folder
    )
