"""Query tests on synthetic tables small enough to compute the expected results by hand."""

import math
import statistics
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from evenkeel.plans.catalog import queries
from tests import plain_signals
from tests.support import assert_rows_equal, write_table

START = datetime(2024, 1, 1)
RESULTS = {
    (1, "a"): [2, 2, 2],
    (2, "a"): [1, 2, -1],
    (3, "a"): [3, -2, 1],
    (4, "a"): [-1, -1, -1],
    (5, "steady"): [2, 2, 2],
    (5, "early"): [1, 2, -1],
    (5, "Early "): [3, -2, 2],
    (6, "a"): [1] * 90 + [92],
}
WEIGHTS = {
    **dict.fromkeys(RESULTS, 1.0),
    (5, "early"): 2.0,
    (5, "Early "): 0.0,
    (7, "idle"): 22.0,
    (7, "short"): -1.0,
}
CANDIDATES = [
    (1, 1, "a", 1),
    (2, 2, "a", 3),
    (3, 3, "a", 1),
    (4, 4, "a", 1),
    (5, 5, "steady", 0),
]
CANDIDATES += [(6, 5, "steady", 1), (6, 5, "early", 2)]
# These closing prices are labelled profit, loss, timeout and timeout.
CLOSES = [100.0, 106.0, 100.0, 101.0]
SCORES = {
    "m": [(0.1, 0.2, 0.7), (0.3, 0.3, 0.4), (0.2, 0.6, 0.2), (0.5, 0.3, 0.2)],
    "n": [(0.25, 0.25, 0.5), (0.5, 0.25, 0.25)],
}
AMOUNTS = ["1.234,56", "12.5", "-R$ 50,00", "n/a", " ", None]


def day(offset):
    return START + timedelta(days=offset)


@pytest.fixture(scope="module")
def check(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("worked")
    trades = [
        (*key, day(t), pnl, "x", None, day(t + 1))
        for key, pnls in RESULTS.items()
        for t, pnl in enumerate(pnls)
    ]
    trades += [(8, None, day(0), 5, "x", None, day(3))] * 2 + [
        (8, "a", None, None, "x", None, day(0))
    ]
    bars = [
        (t, "x", day(t), 1.0, 2.0, 1.0, close, 1.0, 1.0, 1.0, 1.0, day(t))
        for t, close in enumerate(CLOSES)
    ]
    bad_bars = [
        (10, day(0), 5.0),
        (10, day(0), 5.0),
        (11, day(0), 0.0),
        (12, None, 5.0),
        (13, day(2), math.nan),
    ]
    bars += [
        (bar_id, "y", time, 1.0, 1.0, 2.0, close, 1.0, 1.0, 1.0, 1.0, START)
        for bar_id, time, close in bad_bars
    ]
    scores = [
        (name, "x", day(t), *probs, START)
        for name, series in SCORES.items()
        for t, probs in enumerate(series)
    ]
    tables = {
        "trades": trades,
        "price_bars": bars,
        "signal_scores": [
            (i, *score)
            for i, score in enumerate(
                [*scores, ("m", "z", START, 0.0, 0.1, 0.9, START)]
            )
        ],
        "strategy_weights": [
            (i, *key, weight, START) for i, (key, weight) in enumerate(WEIGHTS.items())
        ],
        "candidate_weights": CANDIDATES,
        "sheet_rows": [(i, 1, "a", "", text) for i, text in enumerate(AMOUNTS)],
    }
    for name, rows in tables.items():
        write_table(input_dir, name, rows)

    def assert_query_result(query_name, *expected, where="true"):
        result_df = queries()[query_name](spark, str(input_dir)).where(where)
        assert_rows_equal(
            result_df,
            [dict(zip(result_df.columns, row, strict=True)) for row in expected],
            1e-6,
        )

    return assert_query_result


def test_linear_fit_and_scores_of_three_day_equity_curves(check):
    check(
        "equity_linearity",
        (1, 3, 6.0, 2.0, 2.0, 0.0, 1.0, 0.0),
        (2, 3, 2.0, 0.5, 1.5, 0.5, 0.25, 0.999998),
        (3, 3, 2.0, -0.5, 2.5, 0.5, 0.25, 1.5e12),
        (4, 3, -3.0, -1.0, -1.0, 0.0, 1.0, 1e12),
        where="portfolio_id < 5",
    )


def test_scores_candidates_in_whole_lots(check):
    # The last candidate holds 7 and 14 lots, so its equity curve is 28, 70, 70.
    check(
        "score_candidates",
        (1, 1, 126, 1.0, True, -126.0, 0.0),
        (2, 2, 42, 0.25, True, -42.0, 0.75),
        (3, 3, 42, 0.25, True, -42.0, 0.75),
        (4, 4, -63, 1.0, False, 1e12, 1e12),
        (5, 5, None, None, False, 1e12, 1e12),
        (5, 6, 70, 0.75, True, -70.0, 0.25),
    )


def test_rolling_linearity(check):
    # The second window is linear except for its last day, which lies 91 above the line.
    equity = [*range(2, 91), 182]
    outlier_fit = (
        1 + 91 * 44.5 / (90 * (90**2 - 1) / 12),
        statistics.correlation(range(90), equity) ** 2,
    )
    check(
        "rolling_linearity",
        (6, date(2024, 3, 30), 1.0, 1.0, 90.0),
        (6, date(2024, 3, 31), *outlier_fit, 181.0),
    )


def test_strategy_leaderboard(check):
    check(
        "strategy_leaderboard",
        (4, "a", 3, -3, -1.0, 1.0, None),
        (5, "steady", 3, 6, 2.0, 1.0, 1),
        (5, "early", 3, 2, 0.5, 0.25, 2),
        (5, "Early ", 3, 3, 0.0, 0.0, 3),
        where="portfolio_id IN (4, 5)",
    )


def test_drawdown_episodes(check):
    day_1, day_2, day_3 = (day(t).date() for t in range(3))
    check(
        "drawdown_episodes",
        (2, "a", day_3, 1, 3, 1, day_3, None),
        (3, "a", day_2, 2, 3, 2, day_2, None),
        (4, "a", day_1, 3, 0, 3, day_3, None),
        (5, "early", day_3, 1, 3, 1, day_3, None),
        (5, "Early ", day_2, 1, 3, 2, day_2, day_3),
    )


def test_strategy_removal_impact(check):
    # The weighted equity curve of portfolio 5 is 4, 10, 10.
    expected = [
        (4, "a", 1.0, 1.0, -3.0, 0.0),
        (5, "steady", 0.75, 0.25, 6.0, 4.0),
        (5, "early", 0.75, 1.0, 4.0, 6.0),
    ]
    check("strategy_removal_impact", *expected, where="portfolio_id IN (4, 5)")


def test_correlation_excludes_zero_weights_and_is_null_for_constant_pnl(check):
    pairs = [
        ("early", "early", 1.0),
        ("early", "steady", None),
        ("steady", "early", None),
        ("steady", "steady", None),
    ]
    check(
        "strategy_correlation",
        *[(5, a, b, 3, value) for a, b, value in pairs],
        where="portfolio_id = 5",
    )


def test_classification_report(check):
    # The model predicts profit, profit, timeout and loss.
    check(
        "classification_report",
        ("m", "-1", 0.0, 0.0, 0.0, 1),
        ("m", "0", 1.0, 0.5, 2 / 3, 2),
        ("m", "1", 0.5, 1.0, 2 / 3, 1),
        ("m", "accuracy", 0.5, 0.5, 0.5, 4),
        ("m", "macro avg", 0.5, 0.5, 4 / 9, 4),
        ("m", "weighted avg", 0.625, 0.5, 0.5, 4),
        where="model_name = 'm'",
    )


def test_confusion_matrix(check):
    cells = [
        ("profit", "profit", 0.5),
        ("loss", "profit", 0.5),
        ("timeout", "timeout", 1.0),
        ("timeout", "loss", 1.0),
    ]
    expected = [
        ("m", actual, predicted, 1, share) for actual, predicted, share in cells
    ]
    check("confusion_matrix", *expected, where="model_name = 'm' AND n_scores > 0")


def test_precision_by_threshold(check):
    perfect_precision_rows = [
        (name, pct, 1, 1, 1.0, True)
        for name, pcts in (("m", range(40, 61, 5)), ("n", (35, 40, 45)))
        for pct in pcts
    ]
    check("threshold_precision", ("m", 35, 2, 1, 0.5, False), *perfect_precision_rows)


def test_high_confidence_signals_with_and_without_matching_bar(check):
    check(
        "high_confidence_signals",
        ("m", "x", START, 0.7, 100.0, 1, 1, False, 2),
        ("m", "z", START, 0.9, *[None] * 4, 2),
    )


def test_precision_recall_curve(check):
    expected = [
        (1, 0.7, 1, 1, 1.0, 1.0, True),
        (2, 0.4, 2, 1, 0.5, 1.0, False),
        (3, 0.2, 4, 1, 0.25, 1.0, False),
    ]
    check(
        "precision_curve", *[("m", *row) for row in expected], where="model_name = 'm'"
    )


def test_probability_calibration(check):
    expected = [
        ("m", "timeout", 2, 1, 0.2, 0.0),
        ("m", "timeout", 3, 2, 0.3, 0.5),
        ("m", "timeout", 6, 1, 0.6, 1.0),
    ]
    check(
        "probability_calibration",
        *expected,
        where="model_name = 'm' AND outcome = 'timeout'",
    )


def test_model_comparison_uses_only_bars_scored_by_both(check):
    check(
        "model_head_to_head",
        ("m", "n", 2, -math.log(0.7 * 0.3) / 2, math.log(2), 0.5, 1.0, 0.5),
    )


def test_audit_flags_misparsed_amounts(check):
    check(
        "amount_misread_audit",
        (1, 1, "12.5", 125, Decimal("12.5"), False, True, False),
        (2, 1, "-R$ 50,00", 50, 5000, False, False, True),
        (3, 1, "n/a", 0, 0, True, False, False),
    )


def test_ledger_quality_audit(check):
    expected = [(5, 9, 0, 0, 0, 9, 0, 0, 0, 3, 1), (8, 3, 2, 1, 1, 0, 2, 1, 5, 1, 0)]
    check("ledger_quality_audit", *expected, where="portfolio_id IN (5, 8)")


def test_bar_quality_audit(check):
    check(
        "bar_quality_audit",
        ("x", 4, 0, 0, 4, 0, 0, 0, 0, 86_400, False),
        ("y", 5, 1, 1, 2, 1, 2, 2, 1, 172_800, False),
    )


def test_allocation_limit_audit(check):
    expected = [(5, 3.0, 0, 0, 0, 0, False), (7, 21.0, 1, 1, 2, 0, False)]
    check("allocation_limit_audit", *expected, where="portfolio_id IN (5, 7)")


def reference_features(bars):
    def safe_apply(func, *values):
        try:
            return None if None in values else func(*values)
        except (ZeroDivisionError, ValueError):
            return None

    def rolling_agg(agg, values, window):
        return (
            agg(values[-window:])
            if len(values) >= window and None not in values[-window:]
            else None
        )

    def z_score(close, mean, std):
        return (close - mean) / std

    closes = [None]
    returns = []
    volatilities = []
    k_values = [None] * 3
    for bar in bars:
        close = bar["close_price"]
        returns.append(
            safe_apply(
                lambda current, previous: math.log(current / previous),
                close,
                closes[-1],
            )
        )
        volatilities.append(rolling_agg(statistics.stdev, returns, 20))
        closes.append(close)
        k_values.append(bar["k"])
        yield {name: bar[name] for name in ("symbol", "bar_time", "close_price")} | {
            "log_ret": returns[-1],
            "z_score_200": safe_apply(
                z_score,
                close,
                *(
                    rolling_agg(agg, closes, 200)
                    for agg in (statistics.fmean, statistics.stdev)
                ),
            ),
            "z_score_9": safe_apply(
                z_score, close, bar["ma_9"], rolling_agg(statistics.stdev, closes, 9)
            ),
            "ma_spread": safe_apply(
                lambda short_ma, long_ma: short_ma / long_ma - 1,
                bar["ma_9"],
                bar["ma_20"],
            ),
            "volatility_20": volatilities[-1],
            "vol_ratio": safe_apply(
                lambda current, mean: current / mean,
                volatilities[-1],
                rolling_agg(statistics.fmean, volatilities, 100),
            ),
            "rel_range": safe_apply(
                lambda high, low, price: (high - low) / price,
                bar["high_price"],
                bar["low_price"],
                close,
            ),
            "k_velocity": safe_apply(
                lambda current, previous: current - previous, k_values[-1], k_values[-4]
            ),
        }


def test_bar_features_match_reference_implementation(spark, awkward_dir):
    expected = [
        row
        for bars in plain_signals.bars(awkward_dir).values()
        for row in reference_features(bars)
    ]
    assert_rows_equal(queries()["bar_features"](spark, awkward_dir), expected)
