"""Plans that evaluate logged model scores against actual price outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.operators import evaluation
from evenkeel.operators.bars import BAR_KEYS, build_close_series
from evenkeel.operators.labels import with_labels
from evenkeel.runtime import new_scratch_path
from evenkeel.settings import HIGH_CONFIDENCE
from evenkeel.sources.tables import read_table
from evenkeel.studies.signals import run_backtest

_MODEL_KEYS = ["model_name"]


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.get_latest_scores(read_table(spark, data_dir, "signal_scores"))


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_labels(
        build_close_series(read_table(spark, data_dir, "price_bars"))
    ).rows()


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = _load_scores(spark, data_dir).join(
        _load_labels(spark, data_dir).select(*BAR_KEYS, "label"), list(BAR_KEYS)
    )
    return joined.withColumn("prediction", evaluation.predicted_label())


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall, F1 and support per class, plus its accuracy and averages."""
    return evaluation.classification_report(
        _load_labelled_scores(spark, data_dir), _MODEL_KEYS
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, which shows whether false buy signals end in a timeout or a loss."""
    return evaluation.confusion_matrix(
        _load_labelled_scores(spark, data_dir), _MODEL_KEYS
    ).select(
        *_MODEL_KEYS,
        "actual",
        "predicted",
        F.col("n_rows").alias("n_scores"),
        F.try_divide("n_rows", "predicted_rows").alias("share_of_predicted"),
    )


def threshold_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's buy signal count and precision at increasing confidence thresholds."""
    return evaluation.threshold_precision(
        _load_labelled_scores(spark, data_dir), _MODEL_KEYS
    )


def high_confidence_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buy signals above 60% confidence, with their entry prices and outcomes."""
    return evaluation.get_confident_signals(
        _load_scores(spark, data_dir), _load_labels(spark, data_dir), HIGH_CONFIDENCE
    )


def precision_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision-recall curve, flagging the lowest threshold at which most signals are profitable."""
    return evaluation.precision_curve(
        _load_labelled_scores(spark, data_dir), _MODEL_KEYS
    )


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed outcome frequencies."""
    return evaluation.calibration_curve(
        _load_labelled_scores(spark, data_dir), _MODEL_KEYS
    )


def model_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss, accuracy and agreement for each pair of models on the bars that both scored."""
    return evaluation.compare_models_pairwise(_load_labelled_scores(spark, data_dir))


def signal_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest confident buy signals with one account per model and symbol, returning trades and capital net of costs."""
    raw_scores, raw_bars = (
        read_table(spark, data_dir, name) for name in ("signal_scores", "price_bars")
    )
    return run_backtest(
        raw_scores, raw_bars, output_dir or new_scratch_path(spark, "backtest")
    )
