"""Compare the backtest with a reference implementation that simulates each account one signal at a time."""

import pytest

from evenkeel.plans import scores
from evenkeel.settings import BacktestSettings, Barriers
from evenkeel.sources.tables import read_table
from evenkeel.studies.signals import run_backtest
from tests import plain_signals
from tests.support import assert_rows_equal, group_rows, read_published_csv


def reference_trades(data_dir, settings):
    valid_bars = {
        symbol: [bar for bar in bars if (bar["close_price"] or 0) > 0]
        for symbol, bars in plain_signals.bars(data_dir).items()
    }
    bar_indices = {
        (symbol, bar["bar_time"]): idx
        for symbol, bars in valid_bars.items()
        for idx, bar in enumerate(bars)
    }
    signals = [
        score
        for score in plain_signals.scores(data_dir)
        if score["prob_profit"] > settings.confidence
    ]
    cost_factor = (
        (1 - settings.slippage)
        * (1 - settings.fees)
        / ((1 + settings.slippage) * (1 + settings.fees))
    )
    for (model_name, symbol), account_signals in group_rows(
        signals, "model_name", "symbol"
    ).items():
        capital, min_entry_idx, bars = settings.capital, 0, valid_bars.get(symbol, [])
        for idx in sorted(
            bar_indices.get((symbol, signal["bar_time"]), -1)
            for signal in account_signals
        ):
            if idx < min_entry_idx:
                continue
            label, n_bars = plain_signals.barrier_outcome(
                [bar["close_price"] for bar in bars[idx : idx + 20]], settings.barriers
            )
            exit_fields = dict.fromkeys(
                ["label", "exit_time", "exit_close", "net_return", "capital"]
            )
            min_entry_idx = idx + n_bars + 1
            if min_entry_idx <= len(bars):
                exit_bar = bars[idx + n_bars]
                growth = (
                    exit_bar["close_price"] / bars[idx]["close_price"] * cost_factor
                )
                capital *= growth
                exit_fields = dict(
                    zip(
                        exit_fields,
                        [
                            label,
                            exit_bar["bar_time"],
                            exit_bar["close_price"],
                            growth - 1,
                            capital,
                        ],
                    )
                )
            entry_fields = {
                "entry_time": bars[idx]["bar_time"],
                "entry_close": bars[idx]["close_price"],
            }
            yield {
                "model_name": model_name,
                "symbol": symbol,
            } | entry_fields | exit_fields


def test_trades_and_final_capital(spark, data_dir, tmp_path):
    expected = list(
        reference_trades(
            data_dir,
            BacktestSettings(10_000.0, 0.001, 0.0005, 0.55, Barriers(0.05, 0.04, 7)),
        )
    )
    assert_rows_equal(scores.signal_backtest(spark, data_dir, str(tmp_path)), expected)
    accounts = group_rows(
        read_published_csv(tmp_path, "accounts"), "model_name", "symbol"
    )
    assert (
        accounts.keys() == group_rows(expected, "model_name", "symbol").keys() != set()
    )
    for key, trades in group_rows(expected, "model_name", "symbol").items():
        balances = [
            10_000,
            *(trade["capital"] for trade in trades if trade["exit_time"]),
        ]
        assert int(accounts[key][0]["closed_trades"]) == len(balances) - 1
        assert float(accounts[key][0]["final_capital"]) == pytest.approx(balances[-1])


def test_chunked_backtest_of_large_accounts_with_custom_settings(
    spark, awkward_dir, tiny_groups, tmp_path
):
    settings = BacktestSettings(
        capital=50.0,
        fees=0.01,
        slippage=0,
        confidence=0.1,
        barriers=Barriers(0.03, 0.06, 5),
    )
    expected = list(reference_trades(awkward_dir, settings))
    assert max(map(len, group_rows(expected, "model_name", "symbol").values())) > 12
    scores_df, bars_df = (
        read_table(spark, awkward_dir, name) for name in ("signal_scores", "price_bars")
    )
    assert_rows_equal(run_backtest(scores_df, bars_df, tmp_path, settings), expected)
