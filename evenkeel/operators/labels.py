"""Triple-barrier labels, and the labelled table used to train signal models."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from evenkeel.operators.bars import (
    BAR_KEYS,
    FEATURES,
    build_bar_series,
    is_complete,
    with_features,
)
from evenkeel.operators.series import Series
from evenkeel.settings import Barriers, SignalSettings

LOSS, TIMEOUT, PROFIT = -1, 0, 1
OUTCOMES = {LOSS: "loss", TIMEOUT: "timeout", PROFIT: "profit"}
PROBABILITY_COLUMNS = tuple(f"prob_{outcome}" for outcome in OUTCOMES.values())

LABELLED_COLUMNS = (
    *BAR_KEYS,
    "close_price",
    "k",
    "d",
    *FEATURES,
    "label",
    "horizon_complete",
    "is_test",
    "sees_test",
)


def _lead_values(column: str, window: WindowSpec, horizon: int) -> Column:
    """Return the next ``horizon`` values of a column as an array, padded with nulls past the end of the series."""
    return F.array(
        *[F.lead(column, offset).over(window) for offset in range(1, horizon + 1)]
    )


def _bars_to_first_touch(comparison: str, factor: float, horizon: int) -> Column:
    """Return the number of bars until ``next_closes`` first reaches ``factor`` times the close, or null if it never does."""
    cases = (
        f"WHEN next_closes[{n}] {comparison} close_price * {float(factor)!r}D THEN {n + 1}"
        for n in range(horizon)
    )
    return F.expr(f"CASE {' '.join(cases)} END")


def _first_touch_label(bars_to_profit: Column, bars_to_touch: Column) -> Column:
    """Return the label for the first barrier touched. A close that crosses both barriers counts as a profit."""
    return (
        F.when(bars_to_touch.isNull(), TIMEOUT)
        .when(bars_to_profit == bars_to_touch, PROFIT)
        .otherwise(LOSS)
    )


def with_labels(
    series: Series, barriers: Barriers = Barriers(), time_col: str = "bar_time"
) -> Series:
    """Label each bar by the barrier that subsequent closes reach first. Highs and lows are ignored.

    Besides ``label``, this adds ``bars_to_touch``, ``horizon_complete``, and the ``settled_time`` and
    ``exit_close`` of the exit bar, which are null while the outcome is unresolved. ``settled_time`` is
    read from ``time_col``.
    """
    horizon = barriers.horizon

    def add_labels(bars: DataFrame, window: WindowSpec) -> DataFrame:
        bars_to_profit = F.col("to_profit")
        bars_to_touch = F.col("bars_to_touch")
        exit_offset = F.coalesce(bars_to_touch, F.lit(horizon))
        lookahead_cols = {
            "next_closes": _lead_values("close_price", window, horizon),
            "next_times": _lead_values(time_col, window, horizon),
        }
        outcome_cols = {
            "label": _first_touch_label(bars_to_profit, bars_to_touch),
            "horizon_complete": F.element_at("next_closes", horizon).isNotNull(),
            "settled_time": F.element_at("next_times", exit_offset),
            "exit_close": F.element_at("next_closes", exit_offset),
        }
        return (
            bars.withColumns(lookahead_cols)
            .withColumn(
                "to_profit", _bars_to_first_touch(">=", 1 + barriers.profit, horizon)
            )
            .withColumn(
                "bars_to_touch",
                F.least(
                    bars_to_profit,
                    _bars_to_first_touch("<=", 1 - barriers.loss, horizon),
                ),
            )
            .withColumns(outcome_cols)
            .drop("to_profit", *lookahead_cols)
        )

    return series.sliding(add_labels, after=horizon)


def with_train_test_split(
    labelled_series: Series, settings: SignalSettings = SignalSettings()
) -> Series:
    """Flag the last ``test_share`` of each series with ``is_test``.

    ``sees_test`` flags training rows whose label horizon overlaps the test set. If a gap is configured,
    ``in_gap`` flags the training rows to exclude from fitting.
    """
    n_train = F.floor(F.col("n_rows") * (1.0 - settings.test_share))
    is_test = F.col("row_no") >= n_train
    horizon_end = F.least(
        F.col("row_no") + settings.barriers.horizon, F.col("n_rows") - 1
    )
    split_flags = {"is_test": is_test, "sees_test": ~is_test & (horizon_end >= n_train)}
    if settings.gap:
        split_flags["in_gap"] = ~is_test & (F.col("row_no") + settings.gap >= n_train)
    return labelled_series.numbered().with_columns(split_flags)


def get_gap_columns(labelled_df: DataFrame) -> list[str]:
    """Return ``["in_gap"]`` if the table was split with a gap, otherwise an empty list."""
    return [name for name in labelled_df.columns if name == "in_gap"]


def is_training_row(labelled_df: DataFrame) -> Column:
    """Return a predicate for rows that are in neither the test set nor the gap."""
    return (
        ~F.col("is_test") & ~F.col("in_gap")
        if get_gap_columns(labelled_df)
        else ~F.col("is_test")
    )


def label_and_split(
    complete_series: Series, settings: SignalSettings = SignalSettings()
) -> Series:
    """Label complete feature rows, and split each series into training and test rows."""
    return with_train_test_split(
        with_labels(complete_series.numbered(), settings.barriers), settings
    )


def build_labelled_series(
    raw_bars: DataFrame, settings: SignalSettings = SignalSettings()
) -> Series:
    """Compute features over all bars in the feed, then label and split the complete rows."""
    return label_and_split(
        with_features(build_bar_series(raw_bars), settings.windows).where(
            is_complete()
        ),
        settings,
    )


def build_labelled_table(
    raw_bars: DataFrame, settings: SignalSettings = SignalSettings()
) -> DataFrame:
    """Return the result of ``build_labelled_series`` as a DataFrame."""
    labelled_df = build_labelled_series(raw_bars, settings).rows()
    return labelled_df.select(*LABELLED_COLUMNS, *get_gap_columns(labelled_df))


def sweep_barriers(
    series: Series,
    profit_pcts: Sequence[int],
    loss_pcts: Sequence[int],
    horizons: Sequence[int],
) -> DataFrame:
    """Compute each symbol's class balance for every combination of barriers (in percent) and horizons.

    Each barrier's first touch is computed once, over the longest horizon, and reused across combinations.
    """
    max_horizon = max(horizons)
    touch_cols = {
        f"up_{pct}": _bars_to_first_touch(">=", 1 + pct / 100, max_horizon)
        for pct in profit_pcts
    }
    touch_cols |= {
        f"down_{pct}": _bars_to_first_touch("<=", 1 - pct / 100, max_horizon)
        for pct in loss_pcts
    }

    def add_touch_columns(bars: DataFrame, window: WindowSpec) -> DataFrame:
        return bars.withColumn(
            "next_closes", _lead_values("close_price", window, max_horizon)
        ).withColumns(touch_cols)

    param_grid_sql = ", ".join(
        f"({profit_pct} AS profit_pct, {loss_pct} AS loss_pct, {horizon} AS horizon, up_{profit_pct} AS to_profit, down_{loss_pct} AS to_loss)"
        for profit_pct, loss_pct, horizon in product(profit_pcts, loss_pcts, horizons)
    )
    first_touch = F.least("to_profit", "to_loss")
    bars_to_touch = F.when(first_touch <= F.col("horizon"), first_touch)
    label = _first_touch_label(F.col("to_profit"), bars_to_touch)
    return (
        series.sliding(add_touch_columns, after=max_horizon)
        .rows()
        .selectExpr("symbol", f"inline(array({param_grid_sql}))")
        .groupBy("symbol", "profit_pct", "loss_pct", "horizon")
        .agg(
            *[
                F.count_if(label == value).alias(f"n_{OUTCOMES[value]}")
                for value in (PROFIT, LOSS, TIMEOUT)
            ],
            F.avg(bars_to_touch).alias("mean_bars_to_touch"),
        )
    )
