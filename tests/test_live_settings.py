"""Tests that live tables apply a study's settings and reject changes once those settings are pinned."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from evenkeel.__main__ import main
from evenkeel.errors import SettingsError
from evenkeel.operators import classifier
from evenkeel.operators.classifier import SignalModel
from evenkeel.operators.labels import PROBABILITY_COLUMNS, build_labelled_table
from evenkeel.operators.rows import create_local_df
from evenkeel.runtime import materialize
from evenkeel.settings import (
    Barriers,
    Boosting,
    LiveSettings,
    SignalSettings,
    FeatureWindows,
)
from evenkeel.sources.tables import SCHEMAS, read_table
from evenkeel.sources.versions import VersionStore
from evenkeel.streaming import bars, ledger
from evenkeel.streaming.catalog import LIVE_TABLES
from evenkeel.streaming.pinned import PinnedSettings
from evenkeel.studies.runner import load_signal_settings
from tests.support import assert_rows_equal

SETTINGS = SignalSettings(
    Barriers(profit=0.02, horizon=3),
    Boosting(rounds=2),
    windows=FeatureWindows(40, 4, 5, 10, 2),
)
SETTINGS_TEXT = """
[signal]
input = "charts"
barriers = { profit = 0.02, horizon = 3 }
boosting = { rounds = 2 }
windows = { long = 40, short = 4, volatility = 5, usual_volatility = 10, velocity = 2 }
"""


@pytest.fixture(scope="module")
def loads(spark, awkward_dir):
    bars_df = read_table(spark, awkward_dir, "price_bars")
    is_late = F.pmod(F.xxhash64("bar_id"), F.lit(200)) == 0
    return bars_df.where(~is_late), bars_df.where(is_late)


@pytest.fixture(scope="module")
def labelled(spark, awkward_dir):
    return materialize(
        build_labelled_table(read_table(spark, awkward_dir, "price_bars"), SETTINGS)
    )


@pytest.fixture
def follow(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("evenkeel.__main__.build_session", lambda: spark)
    return lambda *args: main(
        [
            "follow",
            *args,
            "--inbox",
            f"{tmp_path}/inbox",
            "--store",
            f"{tmp_path}/store",
        ]
    )


def reopen(spark, base_dir, name, **settings):
    return LIVE_TABLES[name][1](
        spark, f"{base_dir}/store", f"{base_dir}/inbox", LiveSettings(**settings)
    )


def test_live_table_matches_batch_study_with_same_settings_file(
    spark, tmp_path, loads, labelled, follow, capsys
):
    (tmp_path / "my.toml").write_text(SETTINGS_TEXT)
    assert (
        load_signal_settings(f"{tmp_path}/my.toml"),
        load_signal_settings(None),
    ) == (SETTINGS, SignalSettings())
    for batch_df in loads:
        batch_df.write.mode("append").parquet(f"{tmp_path}/inbox/price_bars")
        assert follow("labelled", "--settings", f"{tmp_path}/my.toml") == 0
    assert follow("labelled") == 2
    assert "was built with windows" in capsys.readouterr().err
    assert_rows_equal(
        reopen(spark, tmp_path, "labelled", signal=SETTINGS).read(), labelled
    )
    with pytest.raises(SettingsError, match="barriers"):
        reopen(
            spark, tmp_path, "labelled", signal=replace(SETTINGS, barriers=Barriers())
        )
    reopen(spark, tmp_path, "labelled", signal=replace(SETTINGS, test_share=0.5))


def test_live_scores_use_feature_windows_from_training(
    spark, tmp_path, loads, labelled
):
    model = classifier.fit(labelled, SETTINGS)
    model.save(spark, tmp_path / "model")
    for i, batch_df in enumerate(loads):
        table = bars.LiveScores(spark, tmp_path / "store", tmp_path / "model")
        table.apply(f"load-{i}", batch_df)
    expected = classifier.score(labelled, model).select(
        "symbol", "bar_time", "z_score_200", *PROBABILITY_COLUMNS
    )
    assert_rows_equal(table.read().drop("is_signal"), expected)

    model_store = VersionStore(spark, tmp_path / "model")
    without_windows_df = spark.read.parquet(f"{model_store.newest().path}/trees").drop(
        "windows"
    )
    with model_store.writing("model") as version:
        without_windows_df.write.parquet(f"{version.path}/trees")
    assert SignalModel.load(spark, tmp_path / "model").windows == FeatureWindows()


def test_streamed_reports_detect_decimal_mark_per_file(spark, tmp_path, follow):
    files = [
        {"file_id": i, "portfolio_id": 1, "layout": "folder", "file_name": f"{i}.csv"}
        | {
            "exported_at": datetime(2024, 2, 2),
            "file_bytes": f"Data;a;b;Lucro\n01/02/2024;;;{amount}".encode(),
        }
        for i, amount in enumerate(["12.5", "7,25"])
    ]
    columns = create_local_df(spark, [], SCHEMAS["report_files"]).columns
    files_df = create_local_df(
        spark,
        [[file[name] for name in columns] for file in files],
        SCHEMAS["report_files"],
    )
    files_df.write.parquet(f"{tmp_path}/inbox/report_files")
    assert (follow("reports", "--decimal-mark", "per_file"), follow("reports")) == (
        0,
        2,
    )
    trades_df = reopen(spark, tmp_path, "reports", decimal_mark="per_file").read()
    assert sorted(row.pnl for row in trades_df.collect()) == [
        Decimal("7.25"),
        Decimal("12.5"),
    ]


def test_weight_changes_recompute_only_affected_portfolios(spark, tmp_path):
    def open_monitor(subdir, weights):
        rows = [(portfolio_id, "a", weight) for portfolio_id, weight in weights.items()]
        weights_df = create_local_df(
            spark, rows, "portfolio_id bigint, strategy string, weight double"
        )
        return ledger.EquityMonitor(spark, tmp_path / subdir, weights_df)

    def make_trades(day, portfolio_ids):
        ts = datetime(2024, 1, day)
        return create_local_df(
            spark,
            [(pid, "a", ts, 10, None, None, ts) for pid in portfolio_ids],
            SCHEMAS["trades"],
        )

    first_df = make_trades(1, range(1, 6))
    second_df = make_trades(2, [1])
    new_weights = {1: 1.0, 2: 3.0, 4: 2.0, 5: 1.0, 6: 1.0}
    open_monitor("loads", {1: 1.0, 2: 1.0, 3: 1.0, 5: 1.0}).apply("first", first_df)
    table = open_monitor("loads", new_weights)
    full_load = open_monitor("at-once", new_weights)
    table.apply("second", second_df)
    full_load.apply("all", first_df.union(second_df))
    assert_rows_equal(table.read(), full_load.read())
    assert dict(table.read().select("portfolio_id", "equity").collect()) == {
        1: 20,
        2: 30,
        3: 0,
        4: 20,
        5: 10,
    }
    assert {
        row.portfolio_id for row in table.status.changed_by("second").collect()
    } == {1, 2, 3, 4}


def test_settings_can_change_until_pinned_and_partial_writes_are_ignored(
    spark, tmp_path
):
    store_dir = f"{tmp_path}/store"
    (tmp_path / "store/settings/v000001-confidence").mkdir(parents=True)
    stale_settings = PinnedSettings(spark, store_dir, confidence=0.9)
    PinnedSettings(spark, store_dir, confidence=0.6).pin()
    PinnedSettings(spark, store_dir, barriers=SETTINGS.barriers).pin()
    with pytest.raises(SettingsError, match="confidence = 0.6, not 0.9"):
        stale_settings.pin()
    for settings in {"confidence": 0.6}, {"signal": SETTINGS}:
        with pytest.raises(SettingsError):
            reopen(spark, tmp_path, "precision", **settings)
    assert (
        reopen(
            spark, tmp_path, "precision", confidence=0.6, signal=SETTINGS
        ).labels.barriers
        == SETTINGS.barriers
    )
