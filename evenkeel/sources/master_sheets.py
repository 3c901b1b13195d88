"""Compile a ledger into master sheets that round-trip losslessly through the report reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.errors import ValidationError
from evenkeel.runtime import materialize
from evenkeel.sources.large_sheets import parse_sheet_records
from evenkeel.sources.raw_files import as_report_files
from evenkeel.sources.reports import MASTER, get_valid_trades, report_trades
from evenkeel.sources.single_files import PART_ROWS, write_csv_per_key
from evenkeel.sources.versions import VersionStore

# Sheets larger than this are read back in splits rather than whole. The result is the same either way.
WHOLE_SHEET_BYTES = 64 << 20

SHEET_DIALECT = {
    "sep": ";",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_TRADE_COLUMNS = ("portfolio_id", "strategy", "opened_at", "pnl")


def compile_master_sheets(
    trades: DataFrame,
    folder: str,
    whole_sheet_bytes: int = WHOLE_SHEET_BYTES,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Write exactly one master sheet per portfolio, regardless of size, and return the trades read back from them.

    Trades are sorted by time. A sheet with more than ``part_rows`` trades is written in parallel as part files, which
    are then concatenated. The new sheets replace the previous version only after the round-trip check passes.
    """
    trades = materialize(trades.select(*_TRADE_COLUMNS))
    with VersionStore(trades.sparkSession, folder).writing("sheets") as version:
        path = f"{version.path}/sheets"
        sort_columns = ["Abertura", "Estratégia", "Resultado"]
        write_csv_per_key(
            _format_sheet_columns(trades),
            "portfolio_id",
            sort_columns,
            path,
            part_rows,
            **SHEET_DIALECT,
        )
        read_back = materialize(
            _read_sheets(trades.sparkSession, path, whole_sheet_bytes)
        )
        _check_round_trip(trades, read_back)
    return read_back


def _format_sheet_columns(trades: DataFrame) -> DataFrame:
    return trades.select(
        "portfolio_id",
        F.col("strategy").alias("Estratégia"),
        F.col("opened_at").cast("string").alias("Abertura"),
        F.translate(F.col("pnl").cast("string"), ".", ",").alias("Resultado"),
        # Pad to four columns so that header detection doesn't pick a data row whose strategy name has many commas.
        F.lit(None).cast("string").alias("Observação"),
    )


def _read_sheets(spark: SparkSession, path: str, whole_sheet_bytes: int) -> DataFrame:
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    portfolio_id = F.regexp_extract(
        "path", r"/portfolio_id=([^/]+)/[^/]+\z", 1
    ).try_cast("bigint")
    is_large = F.col("length") > whole_sheet_bytes
    ledger = report_trades(
        as_report_files(raw.where(~is_large), portfolio_id, F.lit(MASTER))
    ).select(*_TRADE_COLUMNS)
    if not raw.where(is_large).count():
        return ledger
    text_df = spark.read.text(path, recursiveFileLookup=True).where(
        F.col("_metadata.file_size") > whole_sheet_bytes
    )
    return ledger.union(
        get_valid_trades(parse_sheet_records(text_df, portfolio_id)).select(
            *_TRADE_COLUMNS
        )
    )


def _check_round_trip(written: DataFrame, read_back: DataFrame) -> None:
    combined = written.withColumn("side", F.lit(1)).unionByName(
        read_back.withColumn("side", F.lit(-1))
    )
    mismatch = (
        combined.groupBy(*_TRADE_COLUMNS)
        .agg(F.sum("side").alias("surplus"))
        .where("surplus != 0")
        .first()
    )
    if mismatch:
        raise ValidationError(f"A trade does not survive the master sheet: {mismatch}")
