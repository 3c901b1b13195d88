"""Backfills of the live tables. Each plan replays history in arrival order and returns the stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.operators.labels import build_labelled_table
from evenkeel.operators.weights import get_latest_weights
from evenkeel.runtime import new_scratch_path
from evenkeel.sources.tables import read_table
from evenkeel.streaming import bars, feeds, ledger
from evenkeel.streaming.feeds import LiveTable
from evenkeel.streaming.signals import LivePrecision
from evenkeel.studies.ingest import trade_totals
from evenkeel.studies.signals import fit_and_test

REFRESH_DAYS = 30


def _load_incrementally(rows: DataFrame, table: LiveTable) -> DataFrame:
    for batch_id, batch_df in enumerate(feeds.split_by_arrival(rows, "received_at")):
        table.apply(f"backfill-{batch_id}", batch_df)
    return table.read()


def _run_stream(
    spark: SparkSession, data_dir: str, folder: str, table: LiveTable, *sources: str
) -> DataFrame:
    feeds.replay(
        {name: read_table(spark, data_dir, name) for name in sources}, table, folder
    )
    return table.read()


def bar_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert batches containing duplicates, corrections and late-arriving bars into the current bars table."""
    store = bars.CurrentBars(spark, new_scratch_path(spark, "bar-store"))
    return _load_incrementally(read_table(spark, data_dir, "price_bars"), store)


def daily_pnl_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily PnL table incrementally, without rereading trades from earlier batches."""
    store = ledger.DailyLedger(spark, new_scratch_path(spark, "daily-store"))
    return _load_incrementally(read_table(spark, data_dir, "trades"), store)


def labelled_store_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored labels that are added, removed or changed by bars received in the last 30 days."""
    raw_bars = read_table(spark, data_dir, "price_bars")
    (max_received_at,) = raw_bars.agg(F.max("received_at").cast("string")).first()
    is_historical = F.col("received_at") < F.lit(max_received_at).cast(
        "timestamp_ntz"
    ) - F.expr(f"INTERVAL {REFRESH_DAYS} DAYS")
    store = bars.LabelledStore(spark, new_scratch_path(spark, "labelled-store"))
    store.apply("history", raw_bars.where(is_historical))
    previous_labels = store.read()
    store.apply("refresh", raw_bars.where(~is_historical))
    return bars.diff_labels(previous_labels, store.read())


def stream_report_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream report files and their re-exports into a ledger, and return the totals per strategy."""
    folder = new_scratch_path(spark, "live-reports")
    trades = _run_stream(
        spark, data_dir, folder, ledger.ReportLedger(spark, folder), "report_files"
    )
    date_cols = {
        f"{bound}_day": F.col(f"{bound}_opened_at").cast("date")
        for bound in ("first", "last")
    }
    totals = trade_totals(trades, "portfolio_id", "layout", "strategy", "file_id")
    return totals.withColumns(date_cols).drop("first_opened_at", "last_opened_at")


def stream_daily_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily PnL per strategy from a stream of raw sheet rows."""
    folder = new_scratch_path(spark, "live-sheets")
    return _run_stream(
        spark, data_dir, folder, ledger.SheetLedger(spark, folder), "sheet_rows"
    )


def stream_equity_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each portfolio's equity, drawdown and equity curve linearity from a stream of trades."""
    folder = new_scratch_path(spark, "live-equity")
    monitor = ledger.EquityMonitor(
        spark,
        folder,
        get_latest_weights(read_table(spark, data_dir, "strategy_weights")),
    )
    return _run_stream(spark, data_dir, folder, monitor, "trades")


def stream_bar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update features and oversold alerts from a stream with duplicates, corrections and late-arriving bars."""
    folder = new_scratch_path(spark, "live-features")
    return _run_stream(
        spark, data_dir, folder, bars.LiveFeatures(spark, folder), "price_bars"
    )


def stream_barrier_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label streamed bars as soon as a barrier is touched or the horizon has elapsed."""
    folder = new_scratch_path(spark, "live-labels")
    return _run_stream(
        spark, data_dir, folder, bars.LiveLabels(spark, folder), "price_bars"
    )


def stream_signal_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model, then use it to compute probabilities and buy signals for streamed bars."""
    folder = new_scratch_path(spark, "live-scores")
    model, _ = fit_and_test(
        build_labelled_table(read_table(spark, data_dir, "price_bars"))
    )
    if model:
        model.save(spark, f"{folder}/model")
    scores = bars.LiveScores(spark, folder, f"{folder}/model")
    return (
        _run_stream(spark, data_dir, folder, scores, "price_bars")
        if model
        else scores.read()
    )


def stream_signal_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each model's daily win rate from streams of signals and the bars that determine their outcomes."""
    folder = new_scratch_path(spark, "live-precision")
    return _run_stream(
        spark,
        data_dir,
        folder,
        LivePrecision(spark, folder),
        "signal_scores",
        "price_bars",
    )
