"""Signal research jobs: label price bars, train classifiers and build evaluation reports.

Each job publishes its tables as CSV under ``folder``, overwriting its previous output, and returns
its main table.
"""

from __future__ import annotations

import re
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.errors import SettingsError
from evenkeel.functions.numeric import stddev_or_null
from evenkeel.functions.text import parse_number
from evenkeel.operators import (
    backtest,
    classifier,
    evaluation,
    exploration,
    export_inputs,
    export_models,
    validation,
)
from evenkeel.operators.bars import BAR_KEYS, build_close_series, is_oversold
from evenkeel.operators.classifier import SignalModel
from evenkeel.operators.export_inputs import (
    input_values,
    label_exports,
    get_named_extra_inputs,
    with_input_positions,
)
from evenkeel.operators.labels import (
    OUTCOMES,
    PROBABILITY_COLUMNS,
    get_gap_columns,
    is_training_row,
    build_labelled_series,
    build_labelled_table,
)
from evenkeel.operators.rows import get_latest_records
from evenkeel.operators.series import Series
from evenkeel.operators.series_models import predict_per_series
from evenkeel.operators.stationarity import run_stationarity_tests
from evenkeel.runtime import materialize
from evenkeel.settings import (
    ALL_EXTRAS,
    HIGH_CONFIDENCE,
    MODEL_INPUTS,
    SIGNAL_CONFIDENCE,
    BacktestSettings,
    SignalSettings,
)
from evenkeel.sources.bar_exports import find_skipped_exports
from evenkeel.sources.outputs import Output

WITH_ALL_EXTRAS = SignalSettings(model_inputs=(*MODEL_INPUTS, ALL_EXTRAS))

# Schema of a saved table of labelled chart exports; not every column has to be present. ``extras`` is a JSON object
# holding the row's values for the extra columns of its source file.
_EXPORT_TYPES = {
    "bar_file_id": "bigint",
    "line_no": "int",
    "symbol": "string",
    "bar_time": "timestamp_ntz",
    **dict.fromkeys(export_inputs.BASE_INPUTS, "double"),
    "label": "int",
    "is_test": "boolean",
    "in_gap": "boolean",
    "prediction": "int",
    "extras": "string",
}


def _select_export_columns(labelled: DataFrame) -> DataFrame:
    return labelled.select(
        *(name for name in _EXPORT_TYPES if name in labelled.columns)
    )


def _serialize_extras(labelled: DataFrame) -> DataFrame:
    return (
        labelled.withColumn("extras", F.to_json("extras"))
        if "extras" in labelled.columns
        else labelled
    )


def run_signal_study(
    bar_files: DataFrame, folder: str, settings: SignalSettings = SignalSettings()
) -> DataFrame:
    """Build labelled features from chart exports, with one classifier and one test report per file.

    Each file is treated as one series, ordered by line number. Publishes ``labelled_features``, ``test_report`` and
    ``skipped_files``.
    """
    predictions = predict_per_series(
        label_exports(bar_files, settings), input_values(settings), settings.boosting
    )
    labelled = materialize(_select_export_columns(predictions))
    Output(bar_files.sparkSession, folder).publish(
        labelled_features=_serialize_extras(labelled),
        test_report=_test_report(labelled, "bar_file_id", "symbol"),
        skipped_files=find_skipped_exports(bar_files, get_named_extra_inputs(settings)),
    )
    return labelled


def load_saved_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Load the labelled table saved by a chart export study, parsing ``extras`` back into a map."""
    output = Output(spark, folder)
    columns = output.read_untyped("labelled_features").columns
    labelled = output.read(
        "labelled_features",
        ", ".join(f"{name} {_EXPORT_TYPES[name]}" for name in columns),
    )
    extras = F.from_json("extras", "map<string, string>", {"mode": "FAILFAST"})
    return labelled.withColumn("extras", extras) if "extras" in columns else labelled


def run_input_study(
    bar_files: DataFrame, folder: str, settings: SignalSettings = WITH_ALL_EXTRAS
) -> DataFrame:
    """Save the labelled exports with their extra columns, then review the model inputs using only the saved table.

    Publishes ``labelled_features`` and ``skipped_files``, and the review in the subfolder ``inputs``.
    """
    Output(bar_files.sparkSession, folder).publish(
        labelled_features=_serialize_extras(
            _select_export_columns(label_exports(bar_files, settings).rows())
        ),
        skipped_files=find_skipped_exports(bar_files, get_named_extra_inputs(settings)),
    )
    return run_input_review(
        load_saved_exports(bar_files.sparkSession, folder), f"{folder}/inputs", settings
    )


def run_input_review(
    labelled: DataFrame, folder: str, settings: SignalSettings = SignalSettings()
) -> DataFrame:
    """Fit a model per file in a saved table and report each input's training statistics and feature importance.

    Publishes ``inputs`` and ``test_report``.
    """
    file_keys = ["bar_file_id", "symbol"]
    n_base_inputs = len(export_inputs.get_base_inputs(settings))
    array_columns = [
        input_values(settings).alias("inputs"),
        export_inputs.input_names(settings).alias("names"),
    ]
    rows = with_input_positions(materialize(labelled), settings)
    rows = rows.select(
        *file_keys,
        "line_no",
        "label",
        "is_test",
        *get_gap_columns(rows),
        *array_columns,
    )
    series = Series.of(rows, ["bar_file_id"], ["line_no"])
    predictions = materialize(
        predict_per_series(series, F.col("inputs"), settings.boosting)
    )
    train_values = predictions.where("is_fitted").select(
        "*", F.posexplode("inputs").alias("input_no", "value")
    )
    input_name = F.get("names", "input_no").alias("input_name")
    is_extra = (F.col("input_no") >= n_base_inputs).alias("is_extra")
    correlation = F.try_divide(
        F.covar_pop("value", "label"), stddev_or_null("value") * stddev_or_null("label")
    )
    summary = (
        train_values.where(F.isnotnull("value"))
        .groupBy("bar_file_id", input_name, "symbol", is_extra)
        .agg(
            F.count("*").alias("train_rows"),
            F.avg("value").alias("mean_value"),
            correlation.alias("label_corr"),
            F.max(F.get("importances", "input_no")).alias("importance"),
        )
    )
    output = Output(labelled.sparkSession, folder)
    return output.publish_and_reload(
        inputs=summary, test_report=_test_report(predictions, *file_keys)
    )


def run_export_review(
    labelled: DataFrame, folder: str, settings: SignalSettings = SignalSettings()
) -> DataFrame:
    """Explore a saved export table (subfolder ``exploration``) and evaluate a pooled model (subfolder ``review``).

    Each file is explored separately, as ``<symbol> #<file id>``. The pooled model uses only the extra inputs common
    to all files, with prefixed names such as ``extra_volume``.
    """
    labelled = with_input_positions(materialize(labelled), settings)
    keyed_by_file = labelled.withColumn(
        "symbol", F.concat_ws(" #", "symbol", "bar_file_id")
    )
    run_feature_exploration(keyed_by_file, f"{folder}/exploration", order_by="line_no")
    common_extras = (
        export_inputs.get_common_extra_inputs(labelled)
        if export_inputs.uses_extra_inputs(settings)
        else []
    )
    extras = {
        _escape_extra_header(name): parse_number(F.col("extras")[F.lit(name)])
        for name in common_extras
    }
    pooled_settings = replace(
        settings, model_inputs=(*export_inputs.get_base_inputs(settings), *extras)
    )
    return run_model_review(
        labelled.withColumns(extras) if extras else labelled,
        f"{folder}/review",
        pooled_settings,
    )


def _escape_extra_header(header: str) -> str:
    """Return the column name for an extra header, percent-encoding characters that Spark would parse as syntax."""
    return "extra_" + re.sub(r"[.`%]", lambda match: f"%{ord(match[0]):x}", header)


def run_symbol_models(
    raw_bars: DataFrame, folder: str, settings: SignalSettings = SignalSettings()
) -> DataFrame:
    """Fit a classifier per symbol in the feed and predict all its rows. Publishes ``test_report``."""
    labelled = build_labelled_series(raw_bars, settings)
    labelled = labelled.select(
        "bar_time",
        "label",
        "is_test",
        *get_gap_columns(labelled.rows()),
        *settings.model_inputs,
    )
    predictions = predict_per_series(
        labelled, F.array(*settings.model_inputs), settings.boosting
    )
    predictions = materialize(
        predictions.select(*BAR_KEYS, "label", "is_test", "prediction").dropna(
            subset="prediction"
        )
    )
    Output(raw_bars.sparkSession, folder).publish(
        test_report=_test_report(predictions, "symbol")
    )
    return predictions


def _test_report(predictions: DataFrame, *keys: str) -> DataFrame:
    return evaluation.classification_report(
        predictions.where("is_test AND prediction IS NOT NULL"), keys
    )


def save_labelled_features(
    raw_bars: DataFrame, folder: str, settings: SignalSettings = SignalSettings()
) -> DataFrame:
    """Publish the feed's ``labelled_features`` and return the reloaded table, with types and timestamps preserved."""
    output = Output(raw_bars.sparkSession, folder)
    return output.publish_and_reload(
        labelled_features=build_labelled_table(raw_bars, settings)
    )


def run_feature_exploration(
    labelled: DataFrame, folder: str, order_by: str = "bar_time"
) -> DataFrame:
    """Run exploratory analysis on a saved labelled table and return a summary per symbol.

    Publishes ``z_scores``, ``box_statistics``, ``correlations`` and ``stationarity``.
    """
    columns = dict.fromkeys(
        [*BAR_KEYS, order_by, "close_price", *exploration.CORRELATION_COLUMNS]
    )
    labelled = materialize(labelled.select(*columns))
    series = Series.of(labelled, ["symbol"], [order_by])
    tables = {
        "z_scores": labelled.select(
            *BAR_KEYS, "close_price", "z_score_200", is_oversold().alias("is_oversold")
        ),
        "box_statistics": exploration.compute_boxplot_stats(series),
        "correlations": exploration.compute_correlation_matrices(labelled),
        "stationarity": run_stationarity_tests(series),
    }
    output = Output(labelled.sparkSession, folder)
    output.publish(**tables)

    def aggregate_by_symbol(table: str, **aggregates) -> DataFrame:
        saved = output.read(table, tables[table].schema)
        return saved.groupBy("symbol").agg(
            *[expr.alias(name) for name, expr in aggregates.items()]
        )

    a, b = F.col("feature_a"), F.col("feature_b")
    medians = {
        f"median_z_{name}": F.max(F.when(F.col("label") == label, F.col("median")))
        for label, name in OUTCOMES.items()
    }
    row_stats = labelled.groupBy("symbol").agg(
        F.count("*").alias("n_rows"),
        F.min("bar_time").alias("first_time"),
        F.max("bar_time").alias("last_time"),
        F.count_if(is_oversold()).alias("oversold_rows"),
    )
    correlations = aggregate_by_symbol(
        "correlations",
        z_label_corr=F.max(
            F.when((a == "z_score_200") & (b == "label"), F.col("correlation"))
        ),
        redundant_pairs=F.count_if(
            (a < b) & (a != "label") & (b != "label") & exploration.is_redundant()
        ).cast("int"),
    )
    stationarity = aggregate_by_symbol(
        "stationarity", stationary_features=F.count_if("is_stationary").cast("int")
    )
    return (
        row_stats.join(aggregate_by_symbol("box_statistics", **medians), "symbol")
        .join(correlations, "symbol")
        .join(stationarity, "symbol")
    )


def fit_and_test(
    labelled: DataFrame, settings: SignalSettings = SignalSettings()
) -> tuple[SignalModel | None, DataFrame]:
    """Fit one model on the training rows of all symbols and return it with the scored test rows."""
    rows = materialize(
        labelled.select(
            *BAR_KEYS,
            "label",
            "is_test",
            *get_gap_columns(labelled),
            *settings.model_inputs,
        )
    )
    model = classifier.fit(rows.where(is_training_row(rows)), settings)
    scored = classifier.score(rows.where("is_test"), model)
    return model, scored.select(*BAR_KEYS, "label", *PROBABILITY_COLUMNS, "prediction")


def run_model_review(
    labelled: DataFrame, folder: str, settings: SignalSettings = SignalSettings()
) -> DataFrame:
    """Refit the classifier on a saved labelled table and compute its confusion matrix on the test rows.

    Publishes ``confusions``, ``probabilities``, ``importances`` and ``threshold_precision``, all
    from the same model.
    """
    model, scored = fit_and_test(labelled, settings)
    scored = materialize(scored)
    confusion_matrix = evaluation.confusion_matrix(
        scored, [], confident_rows=F.col("prob_profit") > HIGH_CONFIDENCE
    )
    return Output(labelled.sparkSession, folder).publish_and_reload(
        confusions=confusion_matrix.select(
            "actual", "predicted", "actual_rows", "n_rows", "confident_rows"
        ),
        probabilities=scored,
        importances=classifier.importances(labelled.sparkSession, model),
        threshold_precision=evaluation.threshold_precision(scored, []),
    )


def run_walk_forward(
    raw_bars: DataFrame, folder: str, settings: SignalSettings = SignalSettings()
) -> DataFrame:
    """Retrain and evaluate for each calendar year. Publishes ``years`` and the out-of-sample ``probabilities``."""
    scores = materialize(
        validation.score_walk_forward(
            build_labelled_series(raw_bars, settings), settings
        )
    )
    return Output(raw_bars.sparkSession, folder).publish_and_reload(
        years=validation.summarize_walk_forward(scores),
        probabilities=scores.select(
            "test_year", *BAR_KEYS, "label", *PROBABILITY_COLUMNS, "prediction"
        ),
    )


def run_tuning(
    raw_bars: DataFrame, folder: str, settings: SignalSettings = SignalSettings()
) -> DataFrame:
    """Tune hyperparameters on validation rows. Publishes ``trials`` and saves the refitted best model in ``model``."""
    spark = raw_bars.sparkSession
    trials, model = validation.tune_hyperparameters(
        build_labelled_series(raw_bars, settings), settings
    )
    if model:
        model.save(spark, f"{folder}/model")
    Output(spark, folder).publish(trials=trials)
    return trials


def run_latest_scoring(
    raw_bars: DataFrame,
    folder: str,
    settings: SignalSettings = SignalSettings(),
    confidence: float = SIGNAL_CONFIDENCE,
) -> DataFrame:
    """Fit and save a ``model`` on all rows with a complete horizon, then rank symbols by their latest complete bar.

    The ranking uses the reloaded model and is published as ``ranked_signals``.
    """
    spark = raw_bars.sparkSession
    labelled = materialize(build_labelled_table(raw_bars, settings))
    model = classifier.fit(labelled.where("horizon_complete"), settings)
    if model:
        model.save(spark, f"{folder}/model")
        model = SignalModel.load(spark, f"{folder}/model")
    return Output(spark, folder).publish_and_reload(
        ranked_signals=rank_newest_bars(labelled, model, confidence)
    )


def rank_newest_bars(
    complete_bars: DataFrame,
    model: SignalModel | None,
    confidence: float = SIGNAL_CONFIDENCE,
) -> DataFrame:
    """Score each symbol's latest complete bar and rank all symbols by profit probability."""
    scored = classifier.score(
        get_latest_records(complete_bars, ["symbol"], "bar_time"), model
    )
    scored = materialize(
        scored.select(*BAR_KEYS, "close_price", "z_score_200", *PROBABILITY_COLUMNS)
    )
    ranked = Series.of(scored, [], [F.desc("prob_profit"), "symbol"]).numbered().rows()
    return ranked.select(
        *scored.columns,
        (F.col("prob_profit") > confidence).alias("is_signal"),
        (F.col("row_no") + 1).alias("signal_rank"),
    )


def save_export_models(
    bar_files: DataFrame, folder: str, settings: SignalSettings = WITH_ALL_EXTRAS
) -> DataFrame:
    """Fit a model per chart export, using its own inputs and all complete-horizon rows. Publishes ``models`` as Parquet."""
    output = Output(bar_files.sparkSession, folder, "parquet")
    return output.publish_and_reload(
        models=export_models.fit_export_models(bar_files, settings)
    )


def run_export_scoring(
    bar_files: DataFrame,
    model_folder: str,
    folder: str,
    confidence: float = SIGNAL_CONFIDENCE,
) -> DataFrame:
    """Rank chart exports by the profit probability of their latest bar, using the saved model for each symbol.

    No model is trained. Publishes ``ranked_signals`` and ``unscored_files``, which lists a reason per file.
    """
    models = Output(bar_files.sparkSession, model_folder).read_untyped("models")
    output = Output(bar_files.sparkSession, folder)
    if output.holds("models"):
        raise SettingsError(
            f"Scores would replace the models in {folder}. Give them a folder of their own."
        )
    scored = materialize(export_models.score_latest_bars(bar_files, models))
    ranked = (
        Series.of(scored, [], [F.desc("prob_profit"), "bar_file_id"]).numbered().rows()
    )
    signal_columns = [
        (F.col("prob_profit") > confidence).alias("is_signal"),
        (F.col("row_no") + 1).alias("signal_rank"),
    ]
    return output.publish_and_reload(
        ranked_signals=ranked.select(*scored.columns, *signal_columns),
        unscored_files=export_models.find_unscored_files(bar_files, models, scored),
    )


def run_backtest(
    score_log: DataFrame,
    raw_bars: DataFrame,
    folder: str,
    settings: BacktestSettings = BacktestSettings(),
) -> DataFrame:
    """Backtest each model's confident buy signals, net of fees and slippage. Publishes ``trades`` and ``accounts``."""
    scores = evaluation.get_latest_scores(score_log)
    closes = build_close_series(raw_bars)
    trades = materialize(backtest.backtest_trades(scores, closes, settings))
    Output(score_log.sparkSession, folder).publish(
        trades=trades, accounts=backtest.summarize_accounts(trades, settings)
    )
    return trades
