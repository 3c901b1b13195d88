"""Backtest buy signals across any number of accounts, each holding one position at a time.

Whether a signal is executed depends on the previous trade, but a trade blocks at most one horizon of signals. An
account with many signals is therefore split into chunks, each chunk is simulated from every possible starting
signal, and a short sequential pass over the chunk summaries selects the paths that chain together.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from evenkeel.operators.bars import BAR_KEYS
from evenkeel.operators.labels import with_labels
from evenkeel.operators.rows import map_groups, apply_per_group
from evenkeel.operators.series import Series
from evenkeel.runtime import get_max_group_rows, materialize
from evenkeel.settings import AccountSettings, BacktestSettings, Barriers

ACCOUNT_KEYS = ["model_name", "symbol"]


def _net_growth_factor(
    entry_close: Column, exit_close: Column, account: AccountSettings
) -> Column:
    """Return the growth factor of a round trip at these closes, net of slippage and fees on entry and exit."""
    net_proceeds = exit_close * (1 - account.slippage) * (1 - account.fees)
    return net_proceeds / (entry_close * (1 + account.slippage) * (1 + account.fees))


def _build_candidate_trades(
    labelled: DataFrame, keys: Sequence[str], time_col: str, account: AccountSettings
) -> DataFrame:
    """Build a candidate trade per signal above the confidence threshold. Open trades have no label, exit or return."""
    return labelled.where(F.col("prob_profit") > account.confidence).select(
        *keys,
        F.col(time_col).alias("entry_time"),
        F.col("close_price").alias("entry_close"),
        F.col("settled_time").alias("exit_time"),
        "exit_close",
        F.when(F.isnotnull("settled_time"), F.col("label")).alias("label"),
        (
            _net_growth_factor(F.col("close_price"), F.col("exit_close"), account) - 1
        ).alias("net_return"),
    )


def _simulate_chunk_paths(horizon: int, piece: pa.Table) -> pa.Table:
    """Simulate a chunk from each possible ``start`` signal, returning the trades and their cumulative ``growth``."""
    piece = piece.sort_by("row_no")
    first_row_no = piece["row_no"][0].as_py()
    successors = (piece["next_no"].to_numpy() - first_row_no).tolist()
    paths = []
    for start in range(min(horizon + 1, len(piece)) if first_row_no else 1):
        executed = [start]
        while successors[executed[-1]] < len(piece):
            executed.append(successors[executed[-1]])
        trades = piece.take(executed).append_column(
            "start", [np.full(len(executed), first_row_no + start)]
        )
        growth = pa.array(
            np.cumprod([1, *(1 + trades["net_return"].to_numpy())]), from_pandas=True
        )
        paths.append(
            trades.append_column("growth_before", growth[:-1]).append_column(
                "growth", growth[1:]
            )
        )
    return pa.concat_tables(paths)


def _chain_chunk_paths(_: dict, plays: pa.Table) -> dict:
    """Chain one account's chunk paths from its first signal, returning each path's start and prior growth."""
    paths_by_start = {path["start"]: path for path in plays.to_pylist()}
    chain = [paths_by_start[0]]
    while chain[-1]["next_no"] in paths_by_start:
        chain.append(paths_by_start[chain[-1]["next_no"]])
    prior_growth = np.cumprod([1.0, *(path["growth"] for path in chain[:-1])])
    return {"start": [path["start"] for path in chain], "earlier_growth": prior_growth}


def backtest_trades(
    scores: DataFrame, closes: Series, settings: BacktestSettings = BacktestSettings()
) -> DataFrame:
    """Return each account's trades with the compounded ``capital`` after each one.

    A signal after the previous trade's exit invests all capital at its bar's close, and exits at the close that
    touches a barrier or ends the horizon. Non-positive closes and signals without a matching bar are ignored.
    """
    bars = with_labels(closes.where(F.col("close_price") > 0), settings.barriers).rows()
    candidates = _build_candidate_trades(
        scores.join(bars, list(BAR_KEYS)), ACCOUNT_KEYS, "bar_time", settings
    )
    return _execute_trades(
        candidates, ACCOUNT_KEYS, settings, settings.barriers.horizon
    ).drop("stake")


def backtest_series_trades(
    bars: Series,
    account: AccountSettings = AccountSettings(),
    barriers: Barriers = Barriers(),
) -> DataFrame:
    """Like ``backtest_trades``, with one account per series. Requires positive closes and a ``prob_profit`` column.

    Times come from the series' single ordering column. ``stake`` is the capital before each trade.
    """
    (time_col,) = bars.order_by
    candidates = _build_candidate_trades(
        with_labels(bars, barriers, time_col).rows(), bars.keys, time_col, account
    )
    return _execute_trades(candidates, list(bars.keys), account, barriers.horizon)


def capital_curves(
    bars: Series, trades: DataFrame, account: AccountSettings = AccountSettings()
) -> DataFrame:
    """Add ``position``, ``equity`` and ``hold_equity`` to the bars used by ``backtest_series_trades``.

    The position is ``buy`` at an entry, ``sell`` at an exit, ``hold`` in between and ``cash`` otherwise. Open trades
    are marked to market at the bar's close, net of costs, as is the buy-and-hold benchmark entered at the first bar.
    """
    (time_col,), close, trade = bars.order_by, F.col("close_price"), F.col("trade")
    trade_struct = F.struct(
        "entry_time", "exit_time", "entry_close", "stake", "capital"
    ).alias("opened")
    entries = trades.select(
        *bars.keys, F.col("entry_time").alias(time_col), trade_struct
    )
    joined = Series.of(
        materialize(bars.rows().join(entries, [*bars.keys, time_col], "left")),
        bars.keys,
        [time_col],
    )
    joined = joined.highest_before(earlier="opened").with_totals(
        first_close=F.min_by(close, time_col)
    )
    position = (
        F.when(F.isnotnull("opened"), "buy")
        .when(trade.isNull() | (trade["exit_time"] < F.col(time_col)), "cash")
        .when(trade["exit_time"] == F.col(time_col), "sell")
        .otherwise("hold")
    )
    cash_balance = F.coalesce(trade["capital"], F.lit(account.capital))
    position_value = trade["stake"] * _net_growth_factor(
        trade["entry_close"], close, account
    )
    with_latest_trade = joined.rows().withColumn(
        "trade", F.coalesce("opened", "earlier")
    )
    return with_latest_trade.select(
        *bars.rows().columns,
        position.alias("position"),
        F.when(position == "cash", cash_balance)
        .otherwise(position_value)
        .alias("equity"),
        (
            account.capital * _net_growth_factor(F.col("first_close"), close, account)
        ).alias("hold_equity"),
    )


def _execute_trades(
    candidates: DataFrame, keys: list[str], account: AccountSettings, horizon: int
) -> DataFrame:
    """Return each account's executed trades, with the capital before (``stake``) and after (``capital``) each one."""
    candidates = materialize(candidates)

    def add_next_signal(signals: DataFrame, window: WindowSpec) -> DataFrame:
        next_entries = (
            F.lead("entry_time", offset).over(window)
            for offset in range(1, horizon + 1)
        )
        n_blocked = sum(
            F.when(time <= F.coalesce("exit_time", time), 1).otherwise(0)
            for time in next_entries
        )
        return signals.withColumn("next_no", F.col("row_no") + n_blocked + 1)

    chunk_size = max(get_max_group_rows(candidates.sparkSession), horizon + 1)
    signals = (
        Series.of(candidates, keys, ["entry_time"])
        .numbered()
        .sliding(add_next_signal, after=horizon)
        .rows()
    )
    chunks = signals.withColumn("piece", F.expr(f"row_no div {chunk_size}"))
    schema = StructType(
        [
            *chunks.schema,
            *StructType.fromDDL("start bigint, growth_before double, growth double"),
        ]
    )
    paths = materialize(
        map_groups(
            chunks, [*keys, "piece"], partial(_simulate_chunk_paths, horizon), schema
        )
    )

    is_multi_chunk = F.col("n_rows") > chunk_size
    path_keys = [*keys, "start"]
    end_state_aggs = [
        F.max("next_no").alias("next_no"),
        F.max_by("growth", "row_no").alias("growth"),
    ]
    summaries = paths.where(is_multi_chunk).groupBy(path_keys).agg(*end_state_aggs)
    chained = apply_per_group(
        summaries, keys, _chain_chunk_paths, "start bigint, earlier_growth double"
    )
    single_chunk = paths.where(~is_multi_chunk).withColumn("earlier_growth", F.lit(1.0))
    start_capital = account.capital * F.col("earlier_growth")
    capital_cols = [
        (start_capital * F.col("growth_before")).alias("stake"),
        (start_capital * F.col("growth")).alias("capital"),
    ]
    return single_chunk.unionByName(
        paths.where(is_multi_chunk).join(chained, path_keys)
    ).select(*candidates.columns, *capital_cols)


def summarize_accounts(
    trades: DataFrame, settings: BacktestSettings = BacktestSettings()
) -> DataFrame:
    """Return each account's ``closed_trades`` count and its ``final_capital`` after the last closed trade."""
    final_capital = F.coalesce(
        F.max_by("capital", "exit_time"), F.lit(settings.capital)
    )
    return trades.groupBy(ACCOUNT_KEYS).agg(
        F.count("exit_time").alias("closed_trades"),
        final_capital.alias("final_capital"),
    )
