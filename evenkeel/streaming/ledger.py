"""Live tables built incrementally from trades, sheet rows and report files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.functions.numeric import MONEY_TYPE, money_sum
from evenkeel.operators import equity
from evenkeel.operators.ledger import DAY_KEYS, DailyResults, get_dated_trades
from evenkeel.runtime import broadcast_if_small, materialize, run_concurrently
from evenkeel.sources import reports
from evenkeel.sources.stored_table import HashBuckets, StoredTable, month_of
from evenkeel.sources.tables import SCHEMAS
from evenkeel.streaming.pinned import PinnedSettings

_DAY_KEY_SCHEMA = "portfolio_id bigint, strategy string, trade_day date"
# Sheet rows arrive in ID order, so the quarantine table is partitioned into ID ranges this many bits wide.
_ID_RANGE_BITS = 28


def _upsert_daily_totals(
    table: StoredTable, load_id: str, trades: DataFrame, **agg_funcs: Callable
) -> None:
    """Merge trades into the stored daily totals, reading only the affected partitions."""
    if table.has(load_id):
        return
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    new_totals = materialize(
        get_dated_trades(trades)
        .withColumn("n_trades", F.lit(1))
        .groupBy(*DAY_KEYS)
        .agg(*agg_exprs)
    )
    table.commit(
        load_id,
        new_totals.unionByName(table.read(like=new_totals))
        .groupBy(*DAY_KEYS)
        .agg(*agg_exprs),
    )


class DailyLedger:
    """Daily PnL per strategy. A late-arriving trade updates the day it was opened, with no limit on lateness."""

    def __init__(
        self, spark: SparkSession, folder: str, partition: Column | None = None
    ):
        schema = f"{_DAY_KEY_SCHEMA}, pnl {MONEY_TYPE}, n_trades bigint, last_received_at timestamp_ntz"
        partition = month_of("trade_day") if partition is None else partition
        self.table = StoredTable(spark, f"{folder}/days", schema, DAY_KEYS, partition)

    def apply(self, load_id: str, trades: DataFrame) -> None:
        trades = trades.withColumnRenamed("received_at", "last_received_at")
        _upsert_daily_totals(
            self.table,
            load_id,
            trades,
            pnl=money_sum,
            n_trades=F.sum,
            last_received_at=F.max,
        )

    def read(self) -> DataFrame:
        return self.table.read()


class SheetLedger:
    """Daily PnL per strategy from raw sheet rows, with a quarantine table for invalid rows."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{_DAY_KEY_SCHEMA}, n_trades bigint, pnl {MONEY_TYPE}, zeroed_amounts bigint"
        self.table = StoredTable(
            spark, f"{folder}/days", schema, DAY_KEYS, month_of("trade_day")
        )
        quarantine_schema = f"{SCHEMAS['sheet_rows']}, reason string"
        id_range = F.shiftright("sheet_row_id", _ID_RANGE_BITS)
        self.quarantine = StoredTable(
            spark, f"{folder}/unusable", quarantine_schema, ["sheet_row_id"], id_range
        )

    def apply(self, load_id: str, sheet_rows: DataFrame) -> None:
        parsed = reports.parse_sheet_rows(sheet_rows).withColumn(
            "zeroed_amounts", (~F.col("is_parsed")).cast("int")
        )
        reason = F.when(F.isnull("opened_at"), "bad_date").when(
            F.isnull("strategy"), "no_strategy"
        )
        updates = [
            lambda: _upsert_daily_totals(
                self.table,
                load_id,
                parsed,
                n_trades=F.sum,
                pnl=money_sum,
                zeroed_amounts=F.sum,
            ),
            lambda: self.quarantine.commit(
                load_id,
                parsed.withColumn("reason", reason).where(F.isnotnull("reason")),
            ),
        ]
        run_concurrently(sheet_rows.sparkSession, updates)

    def read(self) -> DataFrame:
        return self.table.read()


class EquityMonitor:
    """Equity, drawdown and linearity per portfolio for fixed ``weights``.

    If the table is reopened with different weights, the next load also recomputes the affected portfolios.
    """

    def __init__(self, spark: SparkSession, folder: str, weights: DataFrame):
        schema = """
            portfolio_id bigint, last_day date, equity double, n_trades bigint,
            current_drawdown double, max_drawdown double, linearity_r2 double, weights_hash bigint"""
        # Recomputing a curve needs its full history, so partition by portfolio rather than by month.
        self.days = DailyLedger(spark, folder, HashBuckets("portfolio_id"))
        self.status = StoredTable(
            spark,
            f"{folder}/status",
            schema,
            ["portfolio_id"],
            HashBuckets("portfolio_id"),
        )
        self.weights, self._has_own_weights = weights, self.status.is_new()
        weights_hash = F.bit_xor(F.xxhash64("strategy", "weight")).alias("weights_hash")
        self._hashes = weights.groupBy("portfolio_id").agg(weights_hash)

    def apply(self, load_id: str, trades: DataFrame) -> None:
        """Upsert the daily totals, then recompute equity curves for the affected portfolios only."""
        self.days.apply(load_id, trades)
        if self.status.has(load_id):
            return
        affected_ids = (
            self.days.table.changed_by(load_id).select("portfolio_id").distinct()
        )
        if not self._has_own_weights:
            affected_ids = materialize(
                affected_ids.union(self._reweighted()).distinct()
            )
        results = DailyResults.unbroken(
            self.days.table.read(like=affected_ids, on=["portfolio_id"])
        )
        summaries = equity.summarize_curves(
            equity.build_equity_curves(results, self.weights)
        )
        counts = results.days.groupBy("portfolio_id").agg(
            F.sum("n_trades").alias("n_trades")
        )
        self.status.commit(
            load_id,
            summaries.join(counts, "portfolio_id").join(
                self._hashes, "portfolio_id", "left"
            ),
        )
        self._has_own_weights = True

    def _reweighted(self) -> DataFrame:
        """Return the portfolios whose current weights differ from those used for their stored metrics."""
        stored_hashes = self.status.read().selectExpr(
            "portfolio_id", "weights_hash AS stored_hash"
        )
        joined = stored_hashes.join(self._hashes, "portfolio_id", "full")
        return joined.where("NOT stored_hash <=> weights_hash").select("portfolio_id")

    def read(self) -> DataFrame:
        return self.status.read().drop("weights_hash")


class ReportLedger:
    """Trades from the latest export of each report. A re-export deletes all trades from the superseded file."""

    def __init__(self, spark: SparkSession, folder: str, decimal_mark: str = ","):
        self.decimal_mark = decimal_mark
        self._settings = PinnedSettings(spark, folder, decimal_mark=decimal_mark)
        schema = """
            portfolio_id bigint, layout string, report_name string, file_id bigint, file_name string,
            status string, columns_found string, n_lines int"""
        self.exports = StoredTable(
            spark,
            f"{folder}/exports",
            schema,
            reports.REPORT_KEYS,
            HashBuckets("portfolio_id"),
        )
        keys = ["file_id", "line_no"]
        self.trades = StoredTable(
            spark,
            f"{folder}/trades",
            reports.LEDGER_SCHEMA,
            keys,
            HashBuckets("file_id"),
        )

    def apply(self, load_id: str, files: DataFrame) -> None:
        # Exports are committed last, so a retry after a failure can still identify the superseded files.
        if self.exports.has(load_id):
            return
        self._settings.pin()
        latest_exports = materialize(
            reports.get_latest_exports(reports.add_report_names(files))
        )
        new_exports = materialize(self.exports.newer(latest_exports, "file_id"))
        files = reports.add_report_names(files).join(
            broadcast_if_small(new_exports), "file_id", "left_semi"
        )
        # Emit a tombstone for every line of a superseded file to avoid reading the stored trades.
        line_no = F.explode(F.sequence(F.lit(0), "n_lines")).alias("line_no")
        tombstones = self.exports.read(like=new_exports).select(
            "file_id", line_no, F.lit(True).alias("withdrawn")
        )
        new_trades = reports.get_valid_trades(
            reports.validate_records(files, self.decimal_mark)
        )
        changes = new_trades.unionByName(tombstones, allowMissingColumns=True)
        self.trades.commit(load_id, changes, delete_where=F.isnotnull("withdrawn"))
        metadata_cols = [reports.columns_found(), F.size("lines").alias("n_lines")]
        self.exports.commit(
            load_id, reports.resolve_column_roles(files).select("*", *metadata_cols)
        )

    def read(self) -> DataFrame:
        return self.trades.read()

    def unusable_files(self) -> DataFrame:
        """Return the current exports that yield no trades, with the reason in ``status``."""
        return self.exports.read().where("status != 'ok'")
