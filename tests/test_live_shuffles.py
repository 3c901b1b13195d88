"""Tests that live bar tables need no extra shuffles of bar values when they are too large to broadcast."""

import re

import pytest

from evenkeel.sources.stored_table import StoredTable
from evenkeel.streaming import bars
from tests.support import assert_rows_equal
from tests.test_live_tables import make_deliveries

CLOSES = {day: 100.0 + day % 7 for day in range(300)}


@pytest.fixture
def plans(spark, capsys, monkeypatch):
    """Return a function that gets the plans printed since its last call, including those of checkpointed DataFrames."""
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: df.explain("formatted") or original_checkpoint(df),
    )
    return lambda: capsys.readouterr().out


def count_shuffles(column, plan):
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", plan))


def test_incremental_load_shuffles_prices_once_before_commit(
    spark, tmp_path, no_broadcasts, plans, monkeypatch
):
    history_df = make_deliveries(spark, 0, CLOSES)
    today_df = make_deliveries(spark, 1000, {250: 70.0, 300: 50.0})
    history_df = history_df.union(history_df.replace("x", "untouched"))
    table = bars.LiveFeatures(spark, tmp_path / "loads")
    full_load = bars.LiveFeatures(spark, tmp_path / "at-once")
    full_load.update("all", history_df.union(today_df))
    table.update("history", history_df)
    plans()
    original_commit = StoredTable.commit
    monkeypatch.setattr(
        StoredTable,
        "commit",
        lambda *args: args[-1].explain("formatted") or original_commit(*args),
    )
    table.update("today", today_df)
    assert count_shuffles("high_price", plans()) == 1
    assert table.table.changed_by("today").count() == 51
    assert_rows_equal(table.read(), full_load.read())
    assert_rows_equal(table.months.read(), full_load.months.read())


def test_labelled_read_shuffles_once_and_prunes_columns(
    spark, tmp_path, no_broadcasts, plans
):
    store = bars.LabelledStore(spark, tmp_path)
    store.apply("history", make_deliveries(spark, 0, CLOSES))
    plans()
    labelled_df = store.read().select("label", "vol_ratio", "is_test")
    labelled_df.explain("formatted")
    plan = plans()
    assert count_shuffles("symbol", plan) == 1
    assert "high_price" not in plan
    assert len(labelled_df.collect()) == 101


def test_long_series_is_updated_only_from_corrected_bar_onward(
    spark, tmp_path, request
):
    table = bars.LiveFeatures(spark, tmp_path)
    table.update("history", make_deliveries(spark, 0, CLOSES))
    request.getfixturevalue("tiny_groups")
    table.update("today", make_deliveries(spark, 1000, {290: 70.0}))
    changed_rows = table.table.changed_by("today").collect()
    assert sorted(row.bar_id for row in changed_rows) == [*range(291, 300), 1290]
    assert None not in [row.z_score_200 for row in changed_rows]
