"""Tests that live tables converge to the same result regardless of load order and restarts."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from evenkeel.operators import classifier
from evenkeel.operators.labels import PROBABILITY_COLUMNS, build_labelled_table
from evenkeel.operators.rows import create_local_df
from evenkeel.operators.weights import get_latest_weights
from evenkeel.plans import live
from evenkeel.settings import Boosting, SignalSettings
from evenkeel.sources import stored_table
from evenkeel.sources.stored_table import StoredTable
from evenkeel.sources.tables import SCHEMAS, read_table
from evenkeel.streaming import bars, feeds, ledger
from evenkeel.streaming.signals import LivePrecision
from evenkeel.studies.signals import fit_and_test
from tests import plain_reader
from tests.support import assert_rows_equal, group_rows, only, sql_rows, read_table_rows


@pytest.mark.parametrize(
    ("table_type", "query"),
    [
        (bars.CurrentBars, "bar_store_upsert"),
        (bars.LiveFeatures, "stream_bar_features"),
        (bars.LiveLabels, "stream_barrier_labels"),
        (bars.LabelledStore, "labelled_features"),
    ],
)
def test_bar_tables_handle_out_of_order_and_duplicate_loads(
    spark, awkward_dir, tmp_path, table_type, query
):
    bars_df = read_table(spark, awkward_dir, "price_bars")
    bucket = F.pmod(F.xxhash64("bar_id"), F.lit(100))
    loads = [
        ("half", bucket < 50),
        ("most", bucket.between(50, 98)),
        ("half", bucket < 50),
        ("few", bucket >= 98),
    ]
    for load_id, condition in loads:
        table_type(spark, tmp_path).apply(load_id, bars_df.where(condition))
    assert_rows_equal(table_type(spark, tmp_path).read(), sql_rows(awkward_dir, query))
    assert_rows_equal(
        bars.CurrentBars(spark, tmp_path).quarantine.read(),
        bars_df.where("bar_time IS NULL").distinct(),
    )


def make_deliveries(spark, first_id, closes):
    start = datetime(2024, 1, 1)
    rows = [
        (
            first_id + day,
            "x",
            start + timedelta(days=day),
            1.0,
            1.0,
            1.0,
            close,
            1.0,
            1.0,
            1.0,
            1.0,
            start,
        )
        for day, close in closes.items()
    ]
    return create_local_df(spark, rows, SCHEMAS["price_bars"])


def test_labels_are_deferred_emitted_and_retracted(spark, tmp_path):
    def apply_and_get_labels(first_id, closes):
        table = bars.LiveLabels(spark, tmp_path)
        table.apply(f"from-{first_id}", make_deliveries(spark, first_id, closes))
        return {row.bar_time.day - 1: row.label for row in table.read().collect()}

    assert apply_and_get_labels(0, {0: 100.0, 1: 100.0}) == {}
    assert apply_and_get_labels(100, dict.fromkeys(range(2, 12), 110.0)) == {
        0: 1,
        1: 1,
        2: 0,
        3: 0,
        4: 0,
    }
    assert apply_and_get_labels(200, dict.fromkeys(range(2, 12))) == {}
    assert apply_and_get_labels(300, {12: 90.0}) == {0: -1, 1: -1}


def test_new_bar_upserts_only_its_own_row(spark, tmp_path):
    table = bars.LiveFeatures(spark, tmp_path)
    table.apply(
        "history",
        make_deliveries(spark, 0, {day: 100.0 + day % 7 for day in range(700)}),
    )
    table.apply("today", make_deliveries(spark, 0, {700: 50.0}))
    (row,) = table.table.changed_by("today").collect()
    assert row.z_score_200 < -1.5


@pytest.fixture
def opened(monkeypatch):
    """Record the paths that stored tables scan, and snapshot each partition on every second load to it."""
    scanned_paths = []
    original_scan = StoredTable._scan
    monkeypatch.setattr(stored_table, "LOADS_PER_SNAPSHOT", 2)
    monkeypatch.setattr(
        StoredTable,
        "_scan",
        lambda table, paths: scanned_paths.extend(paths) or original_scan(table, paths),
    )
    return scanned_paths


def partition_months(paths, table_name):
    return sorted(
        {int(path.rpartition("=")[2]) for path in paths if f"/{table_name}/" in path}
    )


@pytest.mark.parametrize(
    ("table_type", "months"),
    [
        (bars.CurrentBars, [202401]),
        (bars.LiveLabels, [202401, 202402, 202612]),
        (bars.LiveFeatures, [*range(202401, 202409), *range(202606, 202613)]),
    ],
)
def test_new_and_late_bars_scan_only_required_month_partitions(
    spark, tmp_path, opened, table_type, months
):
    table = table_type(spark, tmp_path / "loads")
    closes = {day: 100.0 + day % 7 for day in range(1096)}
    table.apply("history", make_deliveries(spark, 0, dict.fromkeys(closes, 1.0)))
    table.apply("corrections", make_deliveries(spark, 2000, closes))
    assert len(list(tmp_path.glob("loads/bars/*snapshot/rows/part=*"))) == 36
    opened.clear()
    table.apply("today", make_deliveries(spark, 4000, {29: 70.0, 1096: 50.0}))
    assert partition_months(opened, "bars") == months

    full_load = table_type(spark, tmp_path / "at-once")
    full_load.apply(
        "all",
        make_deliveries(spark, 2000, closes).union(
            make_deliveries(spark, 4000, {29: 70.0, 1096: 50.0})
        ),
    )
    assert_rows_equal(table.read(), full_load.read())


def test_late_trade_scans_only_its_month_partition(spark, tmp_path, opened):
    def make_trades(*months):
        timestamps = [datetime(2024, month, 5) for month in months]
        return create_local_df(
            spark,
            [(1, "a", ts, 1, None, None, ts) for ts in timestamps],
            SCHEMAS["trades"],
        )

    table = ledger.DailyLedger(spark, tmp_path)
    for load_id in "first", "second":
        table.apply(load_id, make_trades(*range(1, 13)))
    opened.clear()
    table.apply("today", make_trades(1, 12))
    assert partition_months(opened, "days") == [202401, 202412]
    assert sorted(row.n_trades for row in table.read().collect()) == [2] * 10 + [3] * 2


def test_refresh_reports_change_type_per_row(spark, data_dir):
    cutoff = max(
        row["received_at"] for row in read_table_rows(data_dir, "price_bars")
    ) - timedelta(days=30)
    old = group_rows(
        sql_rows(data_dir, "labelled_features", price_bars=f"received_at < '{cutoff}'"),
        "symbol",
        "bar_time",
    )
    new = group_rows(sql_rows(data_dir, "labelled_features"), "symbol", "bar_time")
    expected = []
    for key in old.keys() | new.keys():
        (before,), (after,) = old.get(key, [{}]), new.get(key, [{}])
        changes = {
            "added": not before,
            "removed": not after,
            "relabelled": before.get("label") != after.get("label"),
        }
        expected.append(
            {"symbol": key[0], "bar_time": key[1], "old_label": before.get("label")}
            | {
                name: after.get(name)
                for name in ("label", "z_score_200", "vol_ratio", "is_test")
            }
            | {
                "change": next(
                    (
                        change_type
                        for change_type, applies in changes.items()
                        if applies
                    ),
                    "kept",
                )
            }
        )
    assert_rows_equal(live.labelled_store_refresh(spark, data_dir), expected)
    assert {row["change"] for row in expected} >= {"added", "relabelled", "kept"}


def test_report_stream_matches_reference_reader(spark, data_dir):
    expected = [
        (
            portfolio_id,
            layout,
            strategy,
            file_id,
            len(trades),
            sum(trade["pnl"] for trade in trades),
        )
        + tuple(
            agg(trade["opened_at"].date() for trade in trades) for agg in (min, max)
        )
        for layout in ("master", "folder")
        for (portfolio_id, strategy, file_id), trades in group_rows(
            plain_reader.trades(data_dir, layout), "portfolio_id", "strategy", "file_id"
        ).items()
    ]
    assert sorted(
        map(tuple, live.stream_report_ingest(spark, data_dir).collect())
    ) == sorted(expected)


def test_streaming_scores_match_batch_scores(spark, awkward_dir):
    labelled_df = build_labelled_table(read_table(spark, awkward_dir, "price_bars"))
    scored_df = classifier.score(labelled_df, fit_and_test(labelled_df)[0])
    expected = scored_df.selectExpr(
        "symbol",
        "bar_time",
        "z_score_200",
        *PROBABILITY_COLUMNS,
        "prob_profit > 0.55 AS is_signal",
    )
    assert_rows_equal(live.stream_signal_scoring(spark, awkward_dir), expected)


def test_live_scores_keep_initial_model_after_restart(spark, tmp_path):
    training_df = create_local_df(spark, [(1.0, 1), (2.0, -1)], "k double, label int")
    for rounds in 1, 2:
        model = classifier.fit(
            training_df, SignalSettings(boosting=Boosting(rounds), model_inputs=("k",))
        )
        model.save(spark, tmp_path / "model")
        assert (
            len(
                bars.LiveScores(
                    spark, tmp_path / "store", tmp_path / "model"
                ).model.forest.leaf
            )
            == 1
        )


def stream_with_restarts(spark, data_dir, base_dir, open_table, monkeypatch, *sources):
    """Stream the source tables in two random micro-batches, failing and restarting after each commit of the second."""
    inboxes = {name: str(base_dir / "inbox" / name) for name in sources}
    for name, inbox in inboxes.items():
        read_table(spark, data_dir, name).repartition(2).write.parquet(inbox)
    original_commit = StoredTable.commit

    def commit_then_fail(table, load_id, *args, **kwargs):
        is_new = not table.has(load_id)
        original_commit(table, load_id, *args, **kwargs)
        if is_new and load_id == "batch-1":
            raise InterruptedError("stopped on purpose")

    monkeypatch.setattr(StoredTable, "commit", commit_then_fail)
    for n_restarts in range(6):
        try:
            feeds.follow(
                feeds.read_inboxes(spark, inboxes, max_files=1),
                open_table(),
                str(base_dir / "checkpoint"),
            ).awaitTermination()
        except StreamingQueryException as error:
            assert "stopped on purpose" in str(error)
        else:
            assert n_restarts > 0
            return open_table()
    raise AssertionError("The stream never finished.")


def test_equity_monitor_resumes_after_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    weights_df = get_latest_weights(read_table(spark, awkward_dir, "strategy_weights"))
    table = stream_with_restarts(
        spark,
        awkward_dir,
        tmp_path,
        lambda: ledger.EquityMonitor(spark, tmp_path, weights_df),
        monkeypatch,
        "trades",
    )
    assert_rows_equal(
        table.read(), sql_rows(awkward_dir, "stream_equity_monitor"), 1e-6
    )
    assert_rows_equal(table.days.read(), sql_rows(awkward_dir, "daily_pnl_upsert"))


def test_sheet_ledger_resumes_after_failure(spark, awkward_dir, tmp_path, monkeypatch):
    table = stream_with_restarts(
        spark,
        awkward_dir,
        tmp_path,
        lambda: ledger.SheetLedger(spark, tmp_path),
        monkeypatch,
        "sheet_rows",
    )
    expected = sql_rows(awkward_dir, "stream_daily_pnl")
    assert_rows_equal(table.read(), expected)
    assert table.quarantine.read().count() + sum(
        day["n_trades"] for day in expected
    ) == len(read_table_rows(awkward_dir, "sheet_rows"))


def test_signal_precision_resumes_after_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    table = stream_with_restarts(
        spark,
        awkward_dir,
        tmp_path,
        lambda: LivePrecision(spark, tmp_path),
        monkeypatch,
        "signal_scores",
        "price_bars",
    )
    assert_rows_equal(table.read(), sql_rows(awkward_dir, "stream_signal_precision"))


def test_report_ledger_resumes_after_failure(spark, awkward_dir, tmp_path, monkeypatch):
    table = stream_with_restarts(
        spark,
        awkward_dir,
        tmp_path,
        lambda: ledger.ReportLedger(spark, tmp_path),
        monkeypatch,
        "report_files",
    )
    layouts = ("master", "folder")
    assert_rows_equal(
        table.read(),
        [
            trade | {"layout": name}
            for name in layouts
            for trade in plain_reader.trades(awkward_dir, name)
        ],
    )
    invalid_files = [
        file
        for name in layouts
        for file in plain_reader.current_files(awkward_dir, name)
        if file["status"] != "ok"
    ]
    assert_rows_equal(
        table.unusable_files().select("file_id", "status"),
        only(invalid_files, "file_id", "status"),
    )


def test_invalid_export_retracts_trades_and_older_export_does_not_restore_them(
    spark, awkward_dir, tmp_path
):
    table = ledger.ReportLedger(spark, tmp_path)
    files_df = read_table(spark, awkward_dir, "report_files")
    counts = []
    for i, file_name in enumerate(["fine.csv", "broken.csv", "fine.csv"]):
        table.apply(f"upload-{i}", files_df.where(F.col("file_name") == file_name))
        counts.append(table.read().count())
    assert counts == [1, 0, 0]
