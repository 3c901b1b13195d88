"""Live tables read a load and their own rows no more often than they must. All rows are made up for the tests."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from evenkeel.operators.labels import build_labelled_table
from evenkeel.operators.rows import create_local_df
from evenkeel.operators.series import Series
from evenkeel.sources.tables import SCHEMAS
from evenkeel.streaming import bars
from evenkeel.streaming.signals import LivePrecision
from tests.support import assert_rows_equal
from tests.test_live_tables import make_deliveries

CLOSES = {day: 100.0 + day % 7 for day in range(230)}


def with_read_counter(df):
    """Return an instrumented copy of the DataFrame and a function that reports how many times it was scanned."""
    n_rows = df.count()
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return (
        df.coalesce(1).mapInArrow(count_rows, df.schema),
        lambda: rows_read.value / n_rows,
    )


def with_null_column(column, df):
    return df.withColumn(column, F.lit(None).cast(df.schema[column].dataType))


def test_labelled_store_scans_initial_load_three_times_and_incremental_load_once(
    spark, tmp_path, request, capsys
):
    history_df, history_scan_count = with_read_counter(
        make_deliveries(spark, 0, CLOSES)
    )
    today_df, today_scan_count = with_read_counter(
        make_deliveries(spark, 1000, {215: 70.0, 230: 50.0})
    )
    store = bars.LabelledStore(spark, tmp_path)
    for load_id, load_df in (
        ("history", history_df),
        ("today", today_df),
        ("today", today_df),
    ):
        store.apply(load_id, load_df)
    assert (history_scan_count(), today_scan_count()) == (3, 1)

    expected = build_labelled_table(history_df.union(today_df))
    request.getfixturevalue("tiny_groups")
    long_series_df = store.read()
    assert_rows_equal(long_series_df, expected)
    long_series_df.select("symbol", "bar_time", "label").explain("formatted")
    assert "LeftOuter" not in capsys.readouterr().out


def test_initial_and_incremental_loads_handle_nulls_and_duplicates_identically(
    spark, tmp_path
):
    base_df = make_deliveries(spark, 0, {0: 100.0, 1: None, 2: float("nan"), 4: 110.0})
    null_key_dfs = [
        with_null_column(name, make_deliveries(spark, 100, {3: 50.0}))
        for name in ("bar_id", "symbol", "bar_time")
    ]
    load_df = (
        base_df.union(base_df)
        .union(null_key_dfs[0])
        .union(null_key_dfs[1])
        .union(null_key_dfs[2])
    )
    initial = bars.LiveLabels(spark, tmp_path / "first")
    incremental = bars.LiveLabels(spark, tmp_path / "later")
    incremental.apply("empty", load_df.limit(0))
    for table in initial, incremental:
        table.apply("all", load_df)
        stored = {
            row.bar_time.day - 1: (row.label, row.horizon_complete)
            for row in table.table.read().collect()
        }
        assert stored == {0: (1, False), 4: (0, False)} | dict.fromkeys(
            [1, 2, 3], (None, None)
        )
        assert [(row.symbol, row.n_bars) for row in table.months.read().collect()] == [
            ("x", 2)
        ]
        assert table.quarantine.read().count() == 1


def test_live_precision_scans_batch_once_and_quarantines_full_rows(spark, tmp_path):
    day = datetime(2024, 1, 1)
    score_rows = [
        (1, "x", 0.8),
        (1, "x", 0.8),
        (2, None, 0.8),
        (3, "y", 0.8),
        (4, "y", None),
    ]
    score_rows = [
        (score_id, "m", symbol, day, 0.1, 0.1, probability, day)
        for score_id, symbol, probability in score_rows
    ]
    scores_df = create_local_df(spark, score_rows, SCHEMAS["signal_scores"]).withColumn(
        "feed", F.lit("signal_scores")
    )
    valid_df = make_deliveries(spark, 0, {0: 100.0, 1: 110.0})
    null_time_df = with_null_column("bar_time", make_deliveries(spark, 9, {0: 5.0}))
    prices_df = (
        valid_df.union(valid_df)
        .union(null_time_df)
        .withColumn("feed", F.lit("price_bars"))
    )
    batch_df, scan_count = with_read_counter(
        scores_df.unionByName(prices_df, allowMissingColumns=True)
    )
    table = LivePrecision(spark, tmp_path)
    for load_id, load_df in (
        ("first", batch_df),
        ("first", batch_df),
        ("empty", batch_df.limit(0)),
    ):
        table.apply(load_id, load_df)
    assert list(map(tuple, table.read().collect())) == [
        ("m", date(2024, 1, 1), 2, 1, 0, 0, 1, 1.0)
    ]
    assert_rows_equal(table.labels.quarantine.read(), null_time_df)
    assert scan_count() == 1


@pytest.mark.parametrize("symbol", ["x", None])
def test_precomputed_counts_identify_long_series_without_scanning(
    spark, tiny_groups, symbol
):
    df, scan_count = with_read_counter(
        spark.range(20).withColumn(
            "symbol", F.when(F.col("id") < 6, "y").otherwise(symbol)
        )
    )
    counts_df = spark.createDataFrame(
        [(symbol, 7), (symbol, 7), ("y", 6)], "symbol string, n_rows long"
    )
    series = Series.of(df, ["symbol"], ["id"], counts_df)
    assert scan_count() == 0
    assert (series.short.count(), series.long.count()) == (6, 14)
