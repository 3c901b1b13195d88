"""Registry of live tables: maps each name to its input feeds and a factory taking a store, an inbox and settings."""

from __future__ import annotations

from operator import attrgetter

from pyspark.sql import SparkSession

from evenkeel.operators.weights import get_latest_weights
from evenkeel.settings import LiveSettings
from evenkeel.sources.tables import SCHEMAS
from evenkeel.streaming import bars, ledger, signals


def _simple_table_factory(table_cls: type, *setting_names: str):
    """Return a factory for a table that needs only its feeds from the inbox, passing it the named settings."""

    def open_table(
        spark: SparkSession,
        store: str,
        inbox: str,
        settings: LiveSettings = LiveSettings(),
    ):
        return table_cls(
            spark, store, *(attrgetter(name)(settings) for name in setting_names)
        )

    return open_table


def _open_scores(
    spark: SparkSession, store: str, inbox: str, settings: LiveSettings = LiveSettings()
) -> bars.LiveScores:
    scores = bars.LiveScores(spark, store, f"{inbox}/model", settings.confidence)
    if scores.model is None:
        raise FileNotFoundError(f"No saved model in {inbox}/model.")
    return scores


def _open_equity_monitor(
    spark: SparkSession, store: str, inbox: str, _: LiveSettings = LiveSettings()
) -> ledger.EquityMonitor:
    weights_df = spark.read.schema(SCHEMAS["strategy_weights"]).parquet(
        f"{inbox}/strategy_weights"
    )
    return ledger.EquityMonitor(spark, store, get_latest_weights(weights_df))


LIVE_TABLES = {
    "bars": (["price_bars"], _simple_table_factory(bars.CurrentBars)),
    "features": (
        ["price_bars"],
        _simple_table_factory(bars.LiveFeatures, "signal.windows"),
    ),
    "labels": (
        ["price_bars"],
        _simple_table_factory(bars.LiveLabels, "signal.barriers"),
    ),
    "labelled": (["price_bars"], _simple_table_factory(bars.LabelledStore, "signal")),
    "scores": (["price_bars"], _open_scores),
    "precision": (
        ["signal_scores", "price_bars"],
        _simple_table_factory(signals.LivePrecision, "confidence", "signal.barriers"),
    ),
    "days": (["trades"], _simple_table_factory(ledger.DailyLedger)),
    "equity": (["trades"], _open_equity_monitor),
    "sheets": (["sheet_rows"], _simple_table_factory(ledger.SheetLedger)),
    "reports": (
        ["report_files"],
        _simple_table_factory(ledger.ReportLedger, "decimal_mark"),
    ),
}
