"""Tests that chunked reads of chart exports match whole-file reads."""

import math
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from evenkeel.runtime import FILE_BYTES_KEY, materialize
from evenkeel.settings import Boosting, TradingSettings, FeatureWindows
from evenkeel.sources.bar_exports import parse_bar_exports, find_skipped_exports
from evenkeel.sources.delimited import audit_schemas, padded_records
from evenkeel.sources.file_pieces import first_chunks
from evenkeel.sources.raw_files import read_chart_exports
from evenkeel.sources.storage import Storage
from evenkeel.studies.trading import run_trading_study
from tests.support import (
    assert_rows_equal,
    group_rows,
    collect_rows,
    read_published_csv,
)

RANGE_BYTES = 331
HEADER = "time,open,high,low,close,9_period,20_period,K,D,Nota"


def make_bar_lines(n_days=90, note="x"):
    """Return synthetic CSV lines, including blank lines and lines with too few or too many fields."""
    closes = [round(100 + 9 * math.sin(day / 3), 2) for day in range(n_days)]
    lines = [
        f"{date(2024, 1, 1) + timedelta(day)},{close},{close + 1},{close - 1},{close},99,98,{day % 50},40,{note}"
        for day, close in enumerate(closes)
    ]
    return [
        {3: "", 14: "", 17: f"{line},,", 20: line[:20]}.get(day, line)
        for day, line in enumerate(lines)
    ]


FILES = {
    "marked.csv": "\r\n".join([HEADER, *make_bar_lines(note="ação"), ""]).encode(
        "utf-8-sig"
    ),
    "_preamble 5%.csv": "\r".join(
        [*["Chart"] * 14, HEADER, *make_bar_lines()]
    ).encode(),
    "late accent.csv": "\n".join([HEADER, *make_bar_lines(note="é")]).encode()
    + b"\xe9",
    "tabs.csv": "\n".join([HEADER, *make_bar_lines()]).replace(",", "\t").encode()
    + b"\n2024-09-01\t1,2,3,4" * 40,
    "mixed breaks.csv": (
        "\r".join([HEADER, *make_bar_lines(14), "a"])
        + "\n" * 700
        + "\n".join(make_bar_lines(5, "y" * 900))
    ).encode(),
    "few long lines.csv": "\n".join([HEADER, *make_bar_lines(3, "y" * 900)]).encode(),
    "no oscillator.csv": "\n".join(
        [HEADER.replace(",K,", ",R,"), *make_bar_lines()]
    ).encode(),
    "small.csv": "\n".join([HEADER, *make_bar_lines(2)]).encode(),
    "blank.csv": b"\n" * 900,
    "empty.csv": b"",
    "backup.zip": bytes(range(256)) * 4,
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("charts")
    for name, content in FILES.items():
        (folder / name).write_bytes(content)
    return str(folder)


@pytest.fixture(scope="module")
def whole(spark, folder):
    return materialize(
        read_chart_exports(spark, folder).drop("n_repeated", "n_skipped")
    )


@pytest.fixture(scope="module")
def pieces(spark, folder):
    spark.conf.set(FILE_BYTES_KEY, RANGE_BYTES)
    try:
        return read_chart_exports(spark, folder)
    finally:
        spark.conf.unset(FILE_BYTES_KEY)


def test_large_export_is_split_across_partitions_and_archive_is_not_read(pieces, whole):
    chunks_by_file = group_rows(
        collect_rows(pieces.withColumn("task", F.spark_partition_id())), "file_name"
    )
    assert chunks_by_file.keys() == FILES.keys() and whole.count() == len(FILES)
    assert (
        len(chunks_by_file["marked.csv"]) > 10
        and len(group_rows(chunks_by_file["marked.csv"], "task")) > 1
    )
    assert (
        max(len(chunk["file_bytes"]) for chunk in chunks_by_file["marked.csv"])
        < len(FILES["marked.csv"]) / 3
    )
    assert [chunk["file_bytes"] for chunk in chunks_by_file["backup.zip"]] == [None]


def test_chunked_read_preserves_line_numbers_and_file_encoding(pieces, whole):
    assert_rows_equal(
        padded_records(pieces, "file_name"), padded_records(whole, "file_name")
    )
    bars = collect_rows(parse_bar_exports(pieces, with_extras=True))
    assert_rows_equal(bars, parse_bar_exports(whole, with_extras=True))
    notes = {
        row["symbol"]: dict(row["extras"])["nota"]
        for row in bars
        if row["line_no"] == 40
    }
    assert (notes["marked"], notes["late accent"], notes["tabs"]) == ("ação", "Ã©", "x")


def test_schema_audit_and_skipped_list_report_each_file_once(pieces, whole):
    assert_rows_equal(
        audit_schemas(pieces, "file_name"), audit_schemas(whole, "file_name")
    )
    skipped = collect_rows(find_skipped_exports(pieces))
    assert_rows_equal(skipped, find_skipped_exports(whole))
    assert sorted(row["symbol"] for row in skipped) == [
        "backup.zip",
        "blank",
        "empty",
        "no oscillator",
    ]


def test_header_detection_reads_only_first_chunks(pieces):
    plans = [
        df._jdf.queryExecution().optimizedPlan().toString()
        for df in (pieces, first_chunks(pieces))
    ]
    assert [plan.count("MapInArrow") for plan in plans] == [2, 1]


def test_trading_study_matches_for_chunked_and_whole_files(pieces, whole, tmp_path):
    settings = TradingSettings(
        boosting=Boosting(rounds=3), windows=FeatureWindows(10, 3, 3, 4, 1)
    )
    curves = collect_rows(run_trading_study(pieces, str(tmp_path / "pieces"), settings))
    assert_rows_equal(
        curves, run_trading_study(whole, str(tmp_path / "whole"), settings)
    )
    assert group_rows(curves, "symbol").keys() == {
        "marked",
        "_preamble 5%",
        "late accent",
        "tabs",
        "mixed breaks",
    }
    assert_rows_equal(
        *(
            read_published_csv(tmp_path / run, "files_without_model")
            for run in ("pieces", "whole")
        )
    )


def test_unsupported_filesystem_falls_back_to_whole_file_reads(
    spark, folder, whole, monkeypatch
):
    monkeypatch.setattr(Storage, "real_url", lambda *_: "unknown://store/folder")
    assert_rows_equal(read_chart_exports(spark, folder).select(whole.columns), whole)
