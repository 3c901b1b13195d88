"""Aggregate trades into daily results aligned to each portfolio's calendar.

Trades are aggregated by strategy and day first. This bounds every strategy or portfolio curve to one
row per calendar day, regardless of trade volume, so window functions over them are safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.functions.numeric import all_not_null, money_sum
from evenkeel.operators.rows import get_latest_records
from evenkeel.operators.series import Series
from evenkeel.runtime import Lookup, materialize, repartition_for_compute
from evenkeel.sources.reports import MASTER

STRATEGY_KEYS = ["portfolio_id", "strategy"]
DAY_KEYS = [*STRATEGY_KEYS, "trade_day"]

MAX_WIDE_COLUMNS = 10_000


def get_dated_trades(trades: DataFrame) -> DataFrame:
    """Keep trades with non-null strategy keys and open time, and add the open date as ``trade_day``."""
    valid_trades = trades.where(all_not_null(*STRATEGY_KEYS, "opened_at"))
    return valid_trades.withColumn("trade_day", F.col("opened_at").cast("date"))


def aggregate_daily_pnl(trades: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute exact ``pnl`` and ``n_trades`` per strategy for each day with a trade."""
    by_day = get_dated_trades(trades).groupBy(*DAY_KEYS, *extra_keys)
    return by_day.agg(money_sum("pnl").alias("pnl"), F.count("*").alias("n_trades"))


def get_traded_strategies(trades: DataFrame) -> DataFrame:
    return get_dated_trades(trades).select(*STRATEGY_KEYS).distinct()


def fill_idle_days(days: DataFrame) -> DataFrame:
    """Add zero-filled rows for the missing days between each strategy's first and last trade."""
    day = F.col("trade_day")
    next_day = F.lead(day).over(Window.partitionBy(*STRATEGY_KEYS).orderBy(day))
    has_trades = F.col("days_on") == 0
    return (
        days.withColumn(
            "idle_days", F.coalesce(F.datediff(next_day, day) - 1, F.lit(0))
        )
        .withColumn("days_on", F.explode(F.sequence(F.lit(0), "idle_days")))
        .select(
            *STRATEGY_KEYS,
            F.date_add(day, "days_on").alias("trade_day"),
            *[
                F.when(has_trades, F.col(name)).otherwise(0).alias(name)
                for name in ("pnl", "n_trades")
            ],
        )
    )


class DailyResults:
    """Daily strategy results and the portfolio calendars they are aligned to. Trades are read only once.

    ``calendars`` has one row per portfolio with ``first_day`` and ``n_days``. Calendars that can
    exclude days also list the excluded date ranges in ``gaps``.
    """

    def __init__(self, days: DataFrame, calendars: Lookup):
        self.days = days
        self.calendars = calendars.table
        self._calendar_of = calendars

    @classmethod
    def unbroken(cls, days: DataFrame) -> DailyResults:
        """Align to a continuous calendar from each portfolio's first trade to its last, as for a master sheet."""
        days = materialize(days)
        n_days = F.datediff(F.max("trade_day"), F.min("trade_day")) + 1
        calendars = days.groupBy("portfolio_id").agg(
            F.min("trade_day").alias("first_day"), n_days.alias("n_days")
        )
        return cls(days, Lookup(calendars, ["portfolio_id"]))

    @classmethod
    def on_own_spans(cls, days: DataFrame) -> DailyResults:
        """Align to the union of the strategies' date ranges, as for a folder of reports."""
        days = materialize(days)
        return cls(
            days,
            Lookup(
                _merge_date_ranges(days, ["portfolio_id"], owner=F.col("strategy")),
                ["portfolio_id"],
            ),
        )

    @classmethod
    def of_reports(cls, trades: DataFrame) -> DailyResults:
        """Use each portfolio's master sheet if it has trades, otherwise its report folder, with the matching calendar."""
        days = materialize(aggregate_daily_pnl(trades, "layout"))
        is_master = F.col("layout") == MASTER
        candidate_calendars = _merge_date_ranges(
            days,
            ["portfolio_id", "layout"],
            owner=F.when(~is_master, F.col("strategy")),
        )
        preferred_calendars = get_latest_records(
            candidate_calendars.withColumn("is_master", is_master),
            ["portfolio_id"],
            "is_master",
        )
        calendar_lookup = Lookup(
            preferred_calendars.drop("is_master"), ["portfolio_id"]
        )
        selected_days = calendar_lookup.join(
            days.withColumnRenamed("layout", "source"), DAY_KEYS
        ).where("source = layout")
        return cls(selected_days.select(*DAY_KEYS, "pnl", "n_trades"), calendar_lookup)

    def place(self, df: DataFrame) -> DataFrame:
        """Join the calendar to rows that have a ``trade_day``, and add the zero-based day index ``t``."""
        day = F.col("trade_day")
        t = F.datediff(day, "first_day")
        if "gaps" in self.calendars.columns:
            t = F.aggregate(
                "gaps",
                t,
                lambda acc, gap: F.when(gap.start < day, acc - gap.length).otherwise(
                    acc
                ),
            )
        return self._calendar_of.join(df, ["trade_day"]).withColumn("t", t)

    def fill(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one row per key and calendar day, filling ``pnl`` with 0 for days missing from ``df``.

        ``in_span`` indicates whether the day falls between the key's first and last input row.
        """
        window = Window.partitionBy(*keys).orderBy("t")
        t = F.col("t")
        source_t = F.col("own_t")
        next_t = F.col("next_t")
        day = F.date_add("first_day", t)
        if "gaps" in self.calendars.columns:
            day = F.aggregate(
                "gaps",
                day,
                lambda acc, gap: acc
                + F.when(gap.start <= acc, gap.length).otherwise(0),
            )
        range_cols = {
            "own_t": t,
            "next_t": F.lead(t).over(window),
            "from_t": F.when(F.lag(t).over(window).isNull(), 0).otherwise(t),
        }
        filled_cols = {
            "trade_day": day,
            "pnl": F.when(t == source_t, F.col("pnl")).otherwise(0),
            "in_span": t.between(source_t, F.coalesce(next_t, source_t)),
        }
        return (
            repartition_for_compute(self.place(df), *keys)
            .withColumns(range_cols)
            .withColumn(
                "t", F.explode(F.sequence("from_t", F.coalesce(next_t, "n_days") - 1))
            )
            .withColumns(filled_cols)
            .drop(*range_cols, "first_day", "gaps", "n_trades")
        )

    def matrix(self) -> DataFrame:
        """Return the dense day-by-strategy matrix of every portfolio, in long format."""
        return self.fill(self.days, STRATEGY_KEYS)

    def histories(self) -> DataFrame:
        """Return one row per strategy, with its trading days collected into a ``history`` array of ``(t, pnl)``."""
        by_strategy = self.place(self.days).groupBy(
            *STRATEGY_KEYS, "first_day", "n_days"
        )
        return by_strategy.agg(F.collect_list(F.struct("t", "pnl")).alias("history"))


def _merge_date_ranges(
    days: DataFrame, keys: Sequence[str], owner: Column
) -> DataFrame:
    """Build one calendar per key by merging the date ranges from each ``owner``'s first trade to its last."""
    date_ranges = (
        days.groupBy(*keys, owner)
        .agg(F.min("trade_day").alias("start"), F.max("trade_day").alias("end"))
        .groupBy(*keys, "start")
        .agg(F.max("end").alias("end"))
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_length = F.greatest(F.datediff("start", "uncovered"), F.lit(0))
    gap = F.when(
        gap_length > 0,
        F.struct(F.col("uncovered").alias("start"), gap_length.alias("length")),
    )
    return (
        date_ranges.withColumn(
            "uncovered", F.date_add(F.max("end").over(preceding_window), 1)
        )
        .groupBy(*keys)
        .agg(
            F.min("start").alias("first_day"),
            (F.datediff(F.max("end"), F.min("start")) + 1 - F.sum(gap_length))
            .cast("int")
            .alias("n_days"),
            F.sort_array(F.collect_list(gap)).alias("gaps"),
        )
    )


def assign_column_indices(strategies: DataFrame) -> DataFrame:
    """Assign each portfolio's strategies a zero-based ``column_no`` in name order."""
    numbered_df = (
        Series.of(materialize(strategies), ["portfolio_id"], ["strategy"])
        .numbered()
        .rows()
    )
    return numbered_df.select(
        *STRATEGY_KEYS, F.col("row_no").cast("int").alias("column_no")
    )


def pivot_daily_matrix(matrix: DataFrame, portfolio_id: int) -> DataFrame:
    """Pivot one portfolio's matrix to a row per day and a column per strategy, in name order."""
    portfolio_df = matrix.where(F.col("portfolio_id") == portfolio_id)
    strategy_names = sorted(
        row.strategy
        for row in portfolio_df.select("strategy").distinct().take(MAX_WIDE_COLUMNS + 1)
    )
    if len(strategy_names) > MAX_WIDE_COLUMNS:
        raise ValueError(
            f"Portfolio {portfolio_id} has over {MAX_WIDE_COLUMNS} strategies; use the long form."
        )
    position = F.array_position(
        F.lit(strategy_names).cast("array<string>"), F.col("strategy")
    )
    # Names may contain dots or differ only in case, so pivot on position and rename last to avoid resolving them.
    by_day = portfolio_df.withColumn("position", position).groupBy("trade_day")
    return (
        by_day.pivot("position", list(range(1, len(strategy_names) + 1)))
        .sum("pnl")
        .toDF("trade_day", *strategy_names)
    )
