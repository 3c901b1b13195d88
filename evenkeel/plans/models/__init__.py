"""Plans that train, validate and apply the signal classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from evenkeel.operators import classifier
from evenkeel.operators.bars import BAR_KEYS, FEATURES
from evenkeel.operators.labels import build_labelled_table
from evenkeel.runtime import new_scratch_path
from evenkeel.sources.tables import read_table
from evenkeel.studies import runner, signals


def _load_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_bars")


def signal_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save labelled features from raw chart exports, with a classifier and a test report per file."""
    files = read_table(spark, data_dir, "bar_files")
    labelled = signals.run_signal_study(
        files, output_dir or new_scratch_path(spark, "signal-study")
    )
    key_cols = ["bar_file_id", "line_no", *BAR_KEYS]
    return labelled.select(
        *key_cols, "close_price", *FEATURES, "label", "is_test", "prediction"
    )


def extra_input_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute feature importances for one model per chart export, including the export's extra columns as inputs."""
    files = read_table(spark, data_dir, "bar_files")
    return signals.run_input_study(
        files, output_dir or new_scratch_path(spark, "input-study")
    )


def latest_export_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank chart exports by their latest bar's score, using a saved and reloaded model with its own inputs for each."""
    files = read_table(spark, data_dir, "bar_files")
    folder = output_dir or new_scratch_path(spark, "latest-exports")
    signals.save_export_models(files, f"{folder}/models")
    return signals.run_export_scoring(files, f"{folder}/models", folder)


def signal_trading_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings_file: str | None = None,
) -> DataFrame:
    """Fit a model per chart export and compare its equity curve on held-out bars, net of costs, with buy-and-hold."""
    folder = output_dir or new_scratch_path(spark, "trading-study")
    return runner.run_mode(spark, "trading", settings_file, data_dir, folder).drop(
        "bar_time"
    )


def boosted_signal_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model on all symbols and predict loss, timeout and profit probabilities for the held-out bars."""
    _, predictions = signals.fit_and_test(
        build_labelled_table(_load_price_bars(spark, data_dir))
    )
    return predictions


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the classifier's input features by split gain."""
    model, _ = signals.fit_and_test(
        build_labelled_table(_load_price_bars(spark, data_dir))
    )
    return classifier.importances(spark, model)


def per_symbol_classifiers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit one classifier per symbol, save a test report for each and return the predictions."""
    return signals.run_symbol_models(
        _load_price_bars(spark, data_dir),
        output_dir or new_scratch_path(spark, "symbol-models"),
    )


def walk_forward_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the classifier on each calendar year after training it only on earlier years."""
    return signals.run_walk_forward(
        _load_price_bars(spark, data_dir),
        output_dir or new_scratch_path(spark, "walk-forward"),
    )


def classifier_tuning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune depth, learning rate and boosting rounds on the validation set, then refit and test the best model."""
    return signals.run_tuning(
        _load_price_bars(spark, data_dir),
        output_dir or new_scratch_path(spark, "tuning"),
    )


def latest_bar_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank symbols by the profit probability of their latest bar, using a saved and reloaded model."""
    return signals.run_latest_scoring(
        _load_price_bars(spark, data_dir),
        output_dir or new_scratch_path(spark, "latest-bars"),
    )


def model_review_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and reload the labelled table, refit, and report the confusion matrix, importances and precision by threshold."""
    folder = output_dir or new_scratch_path(spark, "model-review")
    labelled = signals.save_labelled_features(
        _load_price_bars(spark, data_dir), f"{folder}/labelled"
    )
    return signals.run_model_review(labelled, folder)
