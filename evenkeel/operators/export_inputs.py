"""Labelling of chart exports, where each file can have its own set of model inputs.

A file's extra columns are stored in the ``extras`` map, and the positions of those used as inputs in ``input_places``.
No row carries another file's columns, so any number of files can each have indicators that no other file has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.errors import NoUsableInputError, SettingsError
from evenkeel.functions.numeric import all_not_null
from evenkeel.functions.text import parse_number
from evenkeel.operators.bars import BAR_VALUE_COLUMNS, FEATURES, with_features
from evenkeel.operators.labels import label_and_split
from evenkeel.operators.series import Series
from evenkeel.runtime import Lookup, materialize, repartition_for_compute
from evenkeel.settings import ALL_EXTRAS, SignalSettings
from evenkeel.sources import bar_exports

BASE_INPUTS = (*BAR_VALUE_COLUMNS, *FEATURES)


def get_base_inputs(settings: SignalSettings) -> list[str]:
    """Return the configured model inputs that are available in every file."""
    return [name for name in settings.model_inputs if name in BASE_INPUTS]


def get_named_extra_inputs(settings: SignalSettings) -> list[str]:
    """Return the model inputs that name an extra column. A file missing any of them yields no rows."""
    return [
        name for name in settings.model_inputs if name not in (*BASE_INPUTS, ALL_EXTRAS)
    ]


def uses_extra_inputs(settings: SignalSettings) -> bool:
    return len(get_base_inputs(settings)) < len(settings.model_inputs)


def with_input_positions(df: DataFrame, settings: SignalSettings) -> DataFrame:
    """Add the positions in ``extras`` of each file's named inputs and, with ``ALL_EXTRAS``, of any column holding a number."""
    named_inputs = get_named_extra_inputs(settings)
    if not uses_extra_inputs(settings):
        return df
    if "extras" not in df.columns:
        raise SettingsError(
            "The table was saved without further columns, so none can be a model input."
        )
    inputs_exist = F.array(
        *(F.bool_or(F.map_contains_key("extras", name)) for name in named_inputs)
    )
    max_extras, found_flags = df.agg(F.max(F.size("extras")), inputs_exist).first()
    if unknown_inputs := [
        name for name, found in zip(named_inputs, found_flags) if found is False
    ]:
        raise SettingsError(
            f"Unknown model inputs: {', '.join(sorted(unknown_inputs))}."
        )
    if ALL_EXTRAS not in settings.model_inputs:
        positions = F.transform(
            F.lit(named_inputs),
            lambda name: (F.array_position(F.map_keys("extras"), name) - 1).cast("int"),
        )
        return df.withColumn("input_places", positions)
    exploded_df = df.select(
        "bar_file_id", F.posexplode("extras").alias("place", "name", "text")
    )
    inputs_df = exploded_df.where(
        parse_number(F.col("text")).isNotNull() | F.col("name").isin(named_inputs)
    )
    positions = inputs_df.groupBy("bar_file_id").agg(
        F.sort_array(F.collect_set("place")).alias("input_places")
    )
    joined_df = Lookup(
        positions, ["bar_file_id"], row_bytes=4 * (max_extras or 0)
    ).join(df, ["line_no"], "left")
    return joined_df.withColumn("input_places", F.coalesce("input_places", F.array()))


def extra_input_names() -> Column:
    return F.transform(
        "input_places", lambda position: F.get(F.map_keys("extras"), position)
    )


def _extra_input_values() -> Column:
    return F.transform(
        "input_places",
        lambda position: parse_number(F.get(F.map_values("extras"), position)),
    )


def input_values(settings: SignalSettings) -> Column:
    """Return an array of a row's input values: the base inputs followed by the file's extra inputs."""
    base_values = F.array(*get_base_inputs(settings))
    return (
        F.concat(base_values, _extra_input_values())
        if uses_extra_inputs(settings)
        else base_values
    )


def input_names(settings: SignalSettings) -> Column:
    """Return an array of the input names, in the same order as ``input_values``."""
    base_names = F.lit(get_base_inputs(settings))
    return (
        F.concat(base_names, extra_input_names())
        if uses_extra_inputs(settings)
        else base_names
    )


def label_exports(bar_files: DataFrame, settings: SignalSettings) -> Series:
    """Build one labelled series per file, ordered by line number. Extra columns are kept if any is a model input.

    A row is kept only if it has a timestamp, oscillator values, all features, an open price if the file has that
    column, and a numeric value for each of the file's extra inputs.
    """
    bars = materialize(
        bar_exports.parse_bar_exports(
            bar_files, uses_extra_inputs(settings), reserved=["label", *FEATURES]
        )
    )
    if bars.isEmpty():
        raise NoUsableInputError(
            f"No bar file has rows under the columns {', '.join(bar_exports.REQUIRED_HEADERS)}."
        )
    is_complete = all_not_null(*FEATURES, "bar_time", "k", "d") & (
        F.isnotnull("open_price") | ~F.col("has_open")
    )
    if uses_extra_inputs(settings):
        is_complete &= F.forall(_extra_input_values(), F.isnotnull)
    series = Series.of(
        with_input_positions(bars, settings), ["bar_file_id"], ["line_no"]
    )
    complete_series = with_features(series, settings.windows).where(is_complete)
    # Partition by file for labelling so that per-file model fitting can reuse the partitioning without another shuffle.
    return label_and_split(
        complete_series.map(
            lambda short_df: repartition_for_compute(short_df, "bar_file_id"),
            lambda long_df: long_df,
        ),
        settings,
    )


def get_common_extra_inputs(df: DataFrame) -> list[str]:
    """Return the extra inputs present in every file, which a pooled model can therefore use."""
    file_inputs = df.select(
        "bar_file_id", extra_input_names().alias("names")
    ).distinct()
    input_counts = (
        file_inputs.select(F.explode("names").alias("name")).groupBy("name").count()
    )
    return sorted(
        row.name
        for row in input_counts.where(F.col("count") == file_inputs.count()).collect()
    )
