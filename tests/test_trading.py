"""Tests for the pipeline from price feed to daily exports to capital curves, checked against a bar-by-bar backtest."""

import csv
from datetime import datetime, timedelta

import numpy as np
import pytest

from evenkeel.kernels import trees
from evenkeel.operators.rows import create_local_df
from evenkeel.plans import models
from evenkeel.plans import signals as signal_plans
from evenkeel.settings import AccountSettings, Barriers, Boosting, IndicatorSettings
from evenkeel.sources.bar_exports import parse_bar_exports
from evenkeel.sources.tables import SCHEMAS
from evenkeel.studies import charts, runner
from tests import plain_signals
from tests.awkward_tables import START
from tests.support import (
    assert_rows_equal,
    group_rows,
    only,
    collect_rows,
    read_published_csv,
    read_table_rows,
)

SETTINGS = """
[exports]
input = "feed"
k_span = 5

[signal]
input = "exports"
format = "daily_exports"
{study}

[trading]
input = "exports"
format = "daily_exports"
{study}
backtest = {{ capital = 50, fees = 0.01, slippage = 0.002, confidence = 0.45 }}
""".format(
    study="""
model_inputs = ["k", "z_score_200"]
test_share = 0.4
gap = 5
windows = { long = 25, short = 4, volatility = 5, usual_volatility = 6, velocity = 2 }
barriers = { profit = 0.03, loss = 0.06, horizon = 4 }
boosting = { rounds = 2, depth = 2, learning_rate = 0.5 }"""
)


def simulate_account(rows, account, barriers):
    """Return one account's rows with the simulated position, equity and buy-and-hold equity."""
    bars = [
        row
        for row in sorted(rows, key=lambda row: row["line_no"])
        if row["is_test"] and row["close_price"] > 0
    ]
    buy_factor = (1 + account.slippage) * (1 + account.fees)
    sell_factor = (1 - account.slippage) * (1 - account.fees)
    equity, units, states = account.capital, 0, {}
    for i, close in enumerate(closes := [bar["close_price"] for bar in bars]):
        if not units and bars[i]["prob_profit"] > account.confidence:
            position = "buy"
            units = equity / (close * buy_factor)
            exit_idx = i + plain_signals.barrier_outcome(closes[i:], barriers)[1]
        else:
            position = "cash" if not units else "sell" if i == exit_idx else "hold"
        equity = units * close * sell_factor or equity
        units = 0 if position == "sell" else units
        states[bars[i]["line_no"]] = (
            position,
            equity,
            account.capital / (closes[0] * buy_factor) * close * sell_factor,
        )
    columns = ("position", "equity", "hold_equity")
    return [
        row | dict(zip(columns, states.get(row["line_no"], [None] * 3))) for row in rows
    ]


def check_accounts(curves, output_dir, account, barriers):
    rows_by_file = group_rows(curves, "bar_file_id")
    assert_rows_equal(
        curves,
        [
            row
            for rows in rows_by_file.values()
            for row in simulate_account(rows, account, barriers)
        ],
    )
    accounts = group_rows(read_published_csv(output_dir, "accounts"), "bar_file_id")
    trades = read_published_csv(output_dir, "trades")
    assert accounts.keys() == set(map(str, rows_by_file))
    for file_id, rows in rows_by_file.items():
        final_state = max(
            (row["line_no"], row["equity"]) if row["equity"] else (-1, account.capital)
            for row in rows
        )
        assert float(accounts[str(file_id)][0]["final_equity"]) == pytest.approx(
            final_state[1]
        )
    for position, line_col in ("buy", "entry_line"), ("sell", "exit_line"):
        assert sorted(
            (int(trade["bar_file_id"]), int(trade[line_col]))
            for trade in trades
            if trade[line_col]
        ) == sorted(
            (row["bar_file_id"], row["line_no"])
            for row in curves
            if row["position"] == position
        )


def test_trading_study_with_default_settings(spark, data_dir, tmp_path):
    curves = collect_rows(models.signal_trading_study(spark, data_dir, str(tmp_path)))
    check_accounts(
        curves,
        tmp_path / "trading",
        AccountSettings(10_000, 0.001, 0.0005, 0.55),
        Barriers(0.05, 0.04, 7),
    )
    shared_cols = (
        "bar_file_id",
        "line_no",
        "symbol",
        "close_price",
        "label",
        "is_test",
    )
    labelled = group_rows(
        collect_rows(models.signal_study(spark, data_dir).select(*shared_cols)),
        "bar_file_id",
    )
    fitted = {
        file_id: rows
        for file_id, rows in labelled.items()
        if sum(not row["is_test"] for row in rows) > 7
    }
    assert_rows_equal(
        only(curves, *shared_cols), [row for rows in fitted.values() for row in rows]
    )

    for rows in group_rows(
        sorted(curves, key=lambda row: row["line_no"]), "bar_file_id"
    ).values():
        training = [
            (row["prob_profit"], row["label"] == 1)
            for row in rows
            if not row["is_test"]
        ]
        probabilities, is_profit = np.array(training[:-7]).T
        if len(is_profit) >= 100 and 0.2 <= is_profit.mean() <= 0.8:
            assert np.mean((probabilities - is_profit) ** 2) < is_profit.var()
    assert all(
        row["bar_time"]
        for row in read_published_csv(tmp_path / "trading", "capital_curves")
    )
    unfitted_ids = [
        int(row["bar_file_id"])
        for row in read_published_csv(tmp_path / "trading", "files_without_model")
    ]
    assert sorted([*unfitted_ids, *fitted]) == sorted(
        file["bar_file_id"] for file in read_table_rows(data_dir, "bar_files")
    )


def make_price_feed(spark, bars):
    rows = [
        (bar_id, *bar, None, None, None, None, START) for bar_id, bar in enumerate(bars)
    ]
    return create_local_df(spark, rows, SCHEMAS["price_bars"])


def test_intraday_feed_to_capital_curves_with_single_settings_file(
    spark, tmp_path, request
):
    bars, rng = [], np.random.default_rng(3)
    for symbol, n_days in {"long": 200, "barely started": 31, "new": 10}.items():
        closes = (100 * np.exp(np.cumsum(rng.normal(0, 0.015, 3 * n_days)))).tolist()
        times = (
            datetime(2024, 1, 1) + timedelta(hours=8 * i) for i in range(len(closes))
        )
        bars += [
            (symbol, time, close, close + 1, close - 1, close)
            for time, close in zip(times, closes)
        ]
    make_price_feed(spark, bars).write.parquet(str(tmp_path / "feed"))
    (tmp_path / "settings.toml").write_text(SETTINGS)
    jobs = runner.load_jobs(
        ["exports", "signal", "trading"],
        tmp_path / "settings.toml",
        str(tmp_path),
        str(tmp_path),
    )
    daily_bars, labelled = (
        collect_rows(runner.run_job(spark, job).where("symbol = 'long'"))
        for job in jobs[:2]
    )
    request.getfixturevalue("tiny_groups")
    curves = sorted(
        collect_rows(runner.run_job(spark, jobs[2])), key=lambda row: row["line_no"]
    )

    check_accounts(
        curves,
        tmp_path / "trading",
        AccountSettings(50, 0.01, 0.002, 0.45),
        Barriers(0.03, 0.06, 4),
    )
    assert {row["position"] for row in curves} == {None, "buy", "hold", "sell", "cash"}
    reasons = {
        row["symbol"]: row["reason"]
        for row in read_published_csv(tmp_path / "trading", "files_without_model")
    }
    assert reasons == {"barely started": "no_rows_to_fit", "new": "no_complete_rows"}

    labelled.sort(key=lambda row: row["line_no"])
    daily_bars.sort(key=lambda bar: bar["bar_day"])
    closes, k = np.array([(bar["close_price"], bar["k"] or 0) for bar in daily_bars]).T
    volatility = [
        np.diff(np.log(closes))[end - 5 : end].std(ddof=1) for end in range(194, 200)
    ]
    assert len(labelled) == 200 - 24
    assert [
        labelled[-1][name]
        for name in ("z_score_200", "z_score_9", "vol_ratio", "k_velocity")
    ] == pytest.approx(
        [
            (closes[-1] - closes[-25:].mean()) / closes[-25:].std(ddof=1),
            (closes[-1] - closes[-9:].mean()) / closes[-4:].std(ddof=1),
            volatility[-1] / np.mean(volatility),
            k[-1] - k[-3],
        ]
    )
    features = np.array(
        [[row[name] for row in labelled] for name in ("k", "z_score_200")]
    )
    n_train = int(176 * 0.6) - 5
    classes = np.array([row["label"] + 1 for row in labelled])
    probabilities = trees.fit_in_memory(
        features[:, :n_train], classes[:n_train], Boosting(2, 2, 0.5)
    ).probabilities(features)
    assert [row["prob_profit"] for row in curves] == pytest.approx(
        probabilities[2], abs=1e-12
    )
    assert [row["prediction"] for row in labelled] == list(
        probabilities.argmax(axis=0) - 1
    )


def test_daily_bars_match_hand_computed_values(spark, tmp_path):
    def make_bar(day, hour, *prices, symbol="a"):
        return symbol, datetime(2024, 3, day, hour), *prices

    bars = [
        make_bar(9, 1, None, 5.0, 3.0, 4.0),
        make_bar(9, 2, 4.5, 8.0, float("-inf"), 7.0),
        make_bar(9, 23, 1.0, 99.0, 0.0, 9.0),
    ]
    bars += [
        make_bar(9, 23, 1.0, 99.0, 0.0, None),
        make_bar(10, 2, None, 9.0, 7.0, 12.0),
        make_bar(14, 0, 2.0, 7.0, 7.0, 8.0),
    ]
    bars += [make_bar(15, 0, 2.0, 7.0, 7.0, 7.0), ("a", None, 1.0, 1.0, 1.0, 1.0)]
    edge_case_symbols = ["A", "", "a/b:c ", "é" * 300]
    bars += [
        make_bar(1, 0, None, None, None, 1e-7, symbol=symbol)
        for symbol in edge_case_symbols
    ]
    daily_df = charts.run_daily_exports(
        make_price_feed(spark, bars),
        tmp_path,
        IndicatorSettings((2,), k_span=2, d_span=2),
    )
    assert [
        (row.bar_day.day, *row[2:])
        for row in sorted(daily_df.where("symbol = 'a'").collect())
    ] == [
        (9, 2, 4.5, 8, 3, 7, None, None, None),
        (10, 1, None, 9, 7, 12, 9.5, 150, None),
        (14, 1, 2, 7, 7, 8, 10, 50, 100),
        (15, 1, 2, 7, 7, 7, 7.5, None, None),
    ]
    exports = charts.read_daily_exports(spark, tmp_path).collect()
    assert sorted(export.symbol for export in exports) == sorted(
        ["a", *edge_case_symbols]
    )


def test_exports_overwrite_previous_run_and_round_trip(
    spark, sample_dir, awkward_dir, tmp_path
):
    signal_plans.daily_chart_exports(spark, awkward_dir, str(tmp_path))
    daily_df = signal_plans.daily_chart_exports(spark, sample_dir, str(tmp_path))
    files_df = charts.read_daily_exports(spark, tmp_path)
    parsed_df = parse_bar_exports(files_df).drop("bar_file_id", "line_no", "has_open")
    expected_df = daily_df.selectExpr(
        "*", "CAST(bar_day AS timestamp_ntz) AS bar_time"
    ).select(parsed_df.columns)
    assert sorted(parsed_df.collect()) == sorted(expected_df.collect())
    assert files_df.count() == daily_df.select("symbol").distinct().count()
    for file in files_df.collect():
        header, *lines = csv.reader(file.file_bytes.decode().splitlines())
        assert (
            header
            == "time open high low close 9_period 20_period 200_period k d".split()
        )
        assert lines == sorted(lines)
