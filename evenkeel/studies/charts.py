"""Prepare a price feed for signal research by writing one daily chart export per symbol."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.errors import NoUsableInputError
from evenkeel.operators.indicators import (
    PRICE_COLUMNS,
    aggregate_daily_bars,
    with_indicators,
)
from evenkeel.runtime import broadcast_if_small, materialize
from evenkeel.settings import IndicatorSettings
from evenkeel.sources.bar_exports import COLUMN_TO_HEADER
from evenkeel.sources.outputs import Output
from evenkeel.sources.raw_files import read_raw
from evenkeel.sources.single_files import write_csv_per_key

_READABLE_CHARS = 40


def run_daily_exports(
    deliveries: DataFrame,
    folder: str,
    settings: IndicatorSettings = IndicatorSettings(),
) -> DataFrame:
    """Aggregate a feed into daily bars, compute indicators, and write one chart export per symbol, oldest bar first.

    Publishes ``daily_bars``, the files under ``exports``, and an ``index`` mapping each symbol to its subfolder.
    Symbols can contain arbitrary characters, so subfolder names combine a sanitized prefix with a hash.
    """
    daily_bars = materialize(
        with_indicators(aggregate_daily_bars(deliveries), settings)
    )
    sanitized_symbol = F.regexp_replace(
        F.left("symbol", F.lit(_READABLE_CHARS)), "[^A-Za-z0-9]", "_"
    )
    export_key = F.concat_ws("-", sanitized_symbol, F.md5("symbol")).alias("export")
    export_df = daily_bars.select(
        export_key,
        F.col("bar_day").alias("time"),
        *(F.col(name).alias(COLUMN_TO_HEADER[name]) for name in PRICE_COLUMNS),
        *(
            F.col(f"ma_{period}").alias(f"{period}_period")
            for period in settings.moving_averages
        ),
        "k",
        "d",
    )
    Output(deliveries.sparkSession, folder, "parquet").publish(
        daily_bars=daily_bars,
        index=daily_bars.groupBy("symbol", export_key).agg(
            F.count("*").alias("n_days"), F.max("bar_day").alias("last_day")
        ),
        exports=partial(write_csv_per_key, export_df, "export", ["time"]),
    )
    return daily_bars


def read_daily_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest exports in ``folder`` as the ``bar_files`` input for the signal studies."""
    output = Output(spark, folder)
    if not output.holds("exports"):
        raise NoUsableInputError(
            f"{folder} holds no daily exports. Run the exports mode into it first."
        )
    files = read_raw(spark, f"{output.current().path}/exports/export=*")
    files = files.withColumn(
        "export", F.regexp_extract("path", r"/export=([^/]+)/[^/]+\z", 1)
    )
    return files.join(
        broadcast_if_small(output.read("index", "symbol string, export string")),
        "export",
    ).select(
        F.xxhash64("symbol").alias("bar_file_id"),
        "symbol",
        F.substring_index("path", "/", -2).alias("file_name"),
        F.col("content").alias("file_bytes"),
    )
