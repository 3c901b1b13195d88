"""A table of models, one per chart export, that can be persisted and used to score later exports.

Each model stores its input names, and inputs are resolved by name when scoring. A later export can therefore reorder
its columns or add new ones. Models remain DataFrame rows throughout, so there is no limit on their number.
"""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.text import parse_number
from evenkeel.operators import export_inputs
from evenkeel.operators.bars import with_features
from evenkeel.operators.rows import get_latest_records
from evenkeel.operators.series import Series
from evenkeel.operators.series_models import fit_per_series, score_per_key
from evenkeel.runtime import Lookup, broadcast_if_small, materialize
from evenkeel.settings import SignalSettings, FeatureWindows
from evenkeel.sources.bar_exports import parse_bar_exports, find_skipped_exports
from evenkeel.sources.delimited import sniff_format
from evenkeel.sources.file_pieces import first_chunks

_INPUT_COLUMNS = ["own_inputs", "extra_inputs"]


def fit_export_models(
    bar_files: DataFrame, settings: SignalSettings = SignalSettings()
) -> DataFrame:
    """Fit one model per file on all rows with a complete label horizon. Files with no such rows get no model.

    Besides the trees, each row holds everything needed for scoring: the file id, ``symbol``, ``own_inputs``,
    ``extra_inputs``, ``train_rows`` and the feature ``windows`` as JSON.
    """
    extra_names = (
        export_inputs.extra_input_names()
        if export_inputs.uses_extra_inputs(settings)
        else F.array()
    )
    name_cols = [F.lit(export_inputs.get_base_inputs(settings)), extra_names]
    name_cols = [
        column.cast("array<string>").alias(name)
        for name, column in zip(_INPUT_COLUMNS, name_cols)
    ]
    labelled_df = (
        export_inputs.label_exports(bar_files, settings)
        .rows()
        .where("horizon_complete")
    )
    inputs = export_inputs.input_values(settings).cast("array<double>").alias("inputs")
    train_df = materialize(
        labelled_df.select(
            "bar_file_id", "symbol", "line_no", "label", inputs, *name_cols
        )
    )
    forests = fit_per_series(
        Series.of(
            train_df.drop("symbol", *_INPUT_COLUMNS), ["bar_file_id"], ["line_no"]
        ),
        settings.boosting,
    )
    metadata_df = train_df.groupBy("bar_file_id", "symbol", *_INPUT_COLUMNS).agg(
        F.count("*").alias("train_rows")
    )
    return metadata_df.withColumn(
        "windows", F.lit(json.dumps(asdict(settings.windows)))
    ).join(forests, "bar_file_id")


def _latest_model_lookup(models: DataFrame) -> Lookup:
    """Build a lookup from symbol to the ``model_file_id`` and input names of its model with the highest file id."""
    latest_models = get_latest_records(
        models.selectExpr("symbol", "bar_file_id AS model_file_id", *_INPUT_COLUMNS),
        ["symbol"],
        "model_file_id",
    )
    max_row_bytes = models.agg(
        F.max(F.octet_length(F.to_json(F.concat(*_INPUT_COLUMNS))))
    ).first()[0]
    return Lookup(latest_models, ["symbol"], row_bytes=max_row_bytes or 0)


def _inputs_by_name() -> Column:
    base_input_map = F.map_from_arrays(
        F.lit(list(export_inputs.BASE_INPUTS)), F.array(*export_inputs.BASE_INPUTS)
    )
    return F.concat(
        F.transform("own_inputs", lambda name: F.try_element_at(base_input_map, name)),
        F.transform(
            "extra_inputs", lambda name: parse_number(F.try_element_at("extras", name))
        ),
    )


def score_latest_bars(bar_files: DataFrame, models: DataFrame) -> DataFrame:
    """Predict the three class probabilities for each file's last line with a timestamp and all its symbol's model inputs.

    ``models`` must come from a single ``fit_export_models`` call. It is read several times, so persist it first.
    """
    windows_row = models.select("windows").first()
    windows = (
        FeatureWindows(**json.loads(windows_row.windows))
        if windows_row
        else FeatureWindows()
    )
    bars = Series.of(
        materialize(parse_bar_exports(bar_files, with_extras=True)),
        ["bar_file_id"],
        ["line_no"],
    )
    features_df = _latest_model_lookup(models).join(
        with_features(bars, windows).rows(), ["bar_file_id", "line_no"]
    )
    output_cols = [
        "bar_file_id",
        "symbol",
        "model_file_id",
        "line_no",
        "bar_time",
        "close_price",
    ]
    features_df = features_df.select(*output_cols, _inputs_by_name().alias("inputs"))
    complete_df = features_df.where(
        F.isnotnull("bar_time") & F.forall("inputs", F.isnotnull)
    )
    latest_df = materialize(get_latest_records(complete_df, ["bar_file_id"], "line_no"))
    forests = models.withColumnRenamed("bar_file_id", "model_file_id")
    return score_per_key(latest_df, "model_file_id", forests, ["bar_file_id"]).drop(
        "inputs"
    )


def find_unscored_files(
    bar_files: DataFrame, models: DataFrame, scored_df: DataFrame
) -> DataFrame:
    """Return the files that were not scored, each with a ``reason`` and any ``missing_columns``."""
    unscored_files = first_chunks(bar_files).join(
        broadcast_if_small(scored_df.select("bar_file_id")), "bar_file_id", "left_anti"
    )
    skipped_files = find_skipped_exports(unscored_files).select(
        "bar_file_id", "missing_columns"
    )
    headers = sniff_format(unscored_files, whole=False).select(
        "bar_file_id", "symbol", "file_name", "column_names"
    )
    headers = _latest_model_lookup(models).join(
        materialize(headers.join(skipped_files, "bar_file_id", "left")),
        ["bar_file_id"],
        "left",
    )
    missing_inputs = F.nullif(
        F.array_join(F.array_except("extra_inputs", "column_names"), ", "), F.lit("")
    )
    reason = (
        F.when(F.isnotnull("missing_columns"), "missing_columns")
        .when(F.isnull("model_file_id"), "no_model")
        .otherwise("no_complete_bar")
    )
    headers = headers.withColumn(
        "missing_columns", F.coalesce("missing_columns", missing_inputs)
    )
    return headers.select(
        "bar_file_id", "symbol", "file_name", reason.alias("reason"), "missing_columns"
    )
