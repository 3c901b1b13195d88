"""Train a model per chart export and backtest it on out-of-sample bars, net of trading costs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.operators import backtest
from evenkeel.operators.export_inputs import (
    input_values,
    label_exports,
    get_named_extra_inputs,
)
from evenkeel.operators.series import Series
from evenkeel.operators.series_models import predict_per_series
from evenkeel.runtime import materialize
from evenkeel.settings import TradingSettings
from evenkeel.sources.bar_exports import find_skipped_exports
from evenkeel.sources.file_pieces import first_chunks
from evenkeel.sources.outputs import Output

_FILE_KEYS = ["bar_file_id", "symbol"]
_SCORED_COLUMNS = [
    "bar_file_id",
    "line_no",
    "symbol",
    "bar_time",
    "close_price",
    "label",
    "is_test",
    "prob_profit",
]


def run_trading_study(
    bar_files: DataFrame, folder: str, settings: TradingSettings = TradingSettings()
) -> DataFrame:
    """Fit a classifier per file and backtest its signals on the test rows in line order, with one account per file.

    Publishes ``capital_curves`` (one row per labelled bar of each file that has a model), ``trades``,
    ``accounts`` (final equity alongside the buy-and-hold benchmark) and ``files_without_model``.
    Training rows and rows with a non-positive close are not traded, and have null position and equity.
    """
    predictions = predict_per_series(
        label_exports(bar_files, settings), input_values(settings), settings.boosting
    )
    labelled = materialize(predictions.select(_SCORED_COLUMNS))
    scored = labelled.where(F.isnotnull("prob_profit"))
    is_tradable = F.col("is_test") & (F.col("close_price") > 0)

    bars = Series.of(scored.where(is_tradable), ["bar_file_id"], ["line_no"])
    trades = materialize(
        backtest.backtest_series_trades(bars, settings.backtest, settings.barriers)
    )
    backtest_curves = materialize(
        backtest.capital_curves(bars, trades, settings.backtest)
    )
    curves = backtest_curves.unionByName(
        scored.where(~is_tradable), allowMissingColumns=True
    )
    Output(bar_files.sparkSession, folder).publish(
        capital_curves=curves,
        trades=trades.withColumnsRenamed(
            {"entry_time": "entry_line", "exit_time": "exit_line"}
        ),
        accounts=_summarise_accounts(curves, settings),
        files_without_model=_files_without_model(bar_files, labelled, settings),
    )
    return curves


def _summarise_accounts(curves: DataFrame, settings: TradingSettings) -> DataFrame:
    def final_value(column: str):
        last_non_null = F.max_by(column, F.when(F.isnotnull(column), F.col("line_no")))
        return F.coalesce(last_non_null, F.lit(settings.backtest.capital)).alias(
            f"final_{column}"
        )

    counts = {"trades": "buy", "closed_trades": "sell"}
    counts = [
        F.count_if(F.col("position") == position).alias(name)
        for name, position in counts.items()
    ]
    return curves.groupBy(_FILE_KEYS).agg(
        *counts, final_value("equity"), final_value("hold_equity")
    )


def _files_without_model(
    bar_files: DataFrame, labelled: DataFrame, settings: TradingSettings
) -> DataFrame:
    counts = labelled.groupBy("bar_file_id").agg(
        F.count("*").alias("n_rows"), F.count("prob_profit").alias("n_scored")
    )
    skipped_files = find_skipped_exports(
        bar_files, get_named_extra_inputs(settings)
    ).select("bar_file_id", "missing_columns")
    reason = (
        F.when(F.isnotnull("missing_columns"), "missing_columns")
        .when(F.col("n_rows") == 0, "no_complete_rows")
        .otherwise("no_rows_to_fit")
    )
    files = (
        first_chunks(bar_files)
        .select(*_FILE_KEYS, "file_name")
        .join(counts, "bar_file_id", "left")
    )
    files = (
        files.fillna(0, ["n_rows", "n_scored"])
        .where("n_scored = 0")
        .join(skipped_files, "bar_file_id", "left")
    )
    return files.select(
        *_FILE_KEYS, "file_name", reason.alias("reason"), "missing_columns", "n_rows"
    )
