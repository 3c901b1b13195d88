"""Tests for report and chart export ingestion against hand-computed cases and a pure-Python reference reader."""

import re
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from evenkeel.errors import ValidationError, NoUsableInputError
from evenkeel.functions.delimited import split_fields
from evenkeel.functions.text import parse_amount, parse_trade_time
from evenkeel.operators.ledger import pivot_daily_matrix
from evenkeel.operators.rows import create_local_df
from evenkeel.plans import audits, ingest
from evenkeel.sources import raw_files
from evenkeel.sources.large_sheets import read_sheet_records
from evenkeel.sources.master_sheets import compile_master_sheets
from evenkeel.sources.outputs import Output
from evenkeel.sources.reports import validate_records, report_trades, skipped_reports
from evenkeel.sources.versions import VersionStore
from evenkeel.studies.ingest import daily_results, run_sheet_ingest
from tests import plain_reader
from tests.support import assert_rows_equal, group_rows, only, collect_rows

TRADE_SCHEMA = (
    "portfolio_id bigint, strategy string, opened_at timestamp_ntz, pnl decimal(20,4)"
)


def apply(spark, column_fn, texts):
    return [
        row[0]
        for row in create_local_df(spark, [(text,) for text in texts], "text string")
        .select(column_fn(F.col("text")))
        .collect()
    ]


def test_parse_amount_matches_known_values(spark):
    cases = {
        "1.234,56": "1234.56",
        "(1.234,56)": "-1234.56",
        "R$ -50,00": "-50",
        '"7,5"': "7.5",
        ",5": "0.5",
    }
    cases |= {
        "12.5": "125",
        "-R$ 50,00": "50",
        "(-5,00)": "5",
        "-0,00005": "-0.0001",
        "1 250,00": "1",
    }
    assert apply(spark, parse_amount, cases) == [
        Decimal(value) for value in cases.values()
    ]
    assert apply(spark, parse_amount, ["abc", "", None, "1" + "0" * 16]) == [None] * 4


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text('0159.,-+()" R', max_size=24), min_size=100, max_size=100))
def test_parse_amount_matches_reference(spark, texts):
    assert apply(spark, parse_amount, texts) == [
        plain_reader.amount(text) for text in texts
    ]


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.from_regex(
            r"[0-3]?[0129][/.-][01]?[0-3][/-][12][0269][0-9]{2}([ T][0-2][34]:[056]0(:[56]9)?)?",
            fullmatch=True,
        ),
        min_size=40,
        max_size=40,
    )
)
def test_parse_trade_time_matches_reference(spark, texts):
    assert apply(spark, parse_trade_time, texts) == [
        plain_reader.trade_time(text) for text in texts
    ]


def test_split_fields_handles_very_long_quoted_field(spark):
    note = 'a;"b' * 50_000
    line = 'x;"' + note.replace('"', '""') + '";'
    assert apply(spark, lambda text: split_fields(text, F.lit(";")), [line]) == [
        ["x", note, ""]
    ]


def test_dialects_and_column_roles_match_reference(spark, data_dir):
    for result in ingest.report_dialects(spark, data_dir), ingest.report_column_roles(
        spark, data_dir
    ):
        assert_rows_equal(result, only(plain_reader.files(data_dir), *result.columns))


def test_report_records_match_reference(spark, data_dir):
    expected = [
        {"file_id": file["file_id"], **record}
        for file in plain_reader.files(data_dir)
        for record in file["records"]
    ]
    assert_rows_equal(ingest.report_records(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "table", "key"),
    [
        (ingest.report_schema_audit, "report_files", "file_id"),
        (ingest.bar_schema_audit, "bar_files", "bar_file_id"),
    ],
)
def test_schema_audit_matches_reference(spark, data_dir, query, table, key):
    def infer_type(values):
        unsigned_values = [re.sub("^[-+]", "", value.strip(" ")) for value in values]
        for type_name, max_dots in ("integer", 0), ("float", 1):
            if all(
                re.fullmatch("[0-9]+", unsigned.replace(".", "", max_dots))
                for unsigned in unsigned_values
            ):
                return type_name if values else "empty"
        return "text"

    expected = []
    for file in plain_reader.files(data_dir, table):
        for column_no, name in enumerate(file["column_names"]):
            values = [
                record["fields"][column_no]
                for record in file["records"]
                if record["fields"]
            ]
            non_null = [value for value in values if value is not None]
            stats = {
                "n_records": len(values),
                "n_filled": len(non_null),
                "inferred_type": infer_type(non_null),
            }
            expected.append(
                {
                    key: file[key],
                    "column_no": column_no,
                    "column_name": name,
                    **stats,
                    "first_values": values[:3],
                }
            )
    assert_rows_equal(query(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "layout"),
    [(ingest.master_sheet_ingest, "master"), (ingest.strategy_folder_ingest, "folder")],
)
def test_ingest_accounts_for_every_file_and_line(
    spark, data_dir, tmp_path, query, layout
):
    assert_rows_equal(
        query(spark, data_dir, str(tmp_path)), plain_reader.trades(data_dir, layout)
    )

    output = Output(spark, tmp_path)
    current_files = plain_reader.current_files(data_dir, layout)
    rejected = [
        {"file_id": file["file_id"], "line_no": record["line_no"], "reason": reason}
        for file in current_files
        for record in file["records"]
        if (reason := plain_reader.classify_record(file, record)) != "kept"
    ]
    assert_rows_equal(
        output.read("dropped_lines", "file_id bigint, line_no int, reason string"),
        rejected,
    )
    ingested_ids = {file["file_id"] for file in current_files if file["status"] == "ok"}
    skipped = [
        file
        for file in plain_reader.files(data_dir)
        if file["layout"] == layout and file["file_id"] not in ingested_ids
    ]
    assert_rows_equal(
        output.read("skipped_files", "file_id bigint"), only(skipped, "file_id")
    )


def test_skipped_files_include_reason(spark, awkward_dir):
    skipped = {
        (row["file_name"], row["reason"]): row
        for row in collect_rows(ingest.skipped_report_files(spark, awkward_dir))
    }
    assert (
        skipped["broken.csv", "no_strategy"]["columns_found"]
        == "estrategia, date, lucro, x"
    )
    assert {
        ("fine.csv", "replaced"),
        ("up.CSV", "not_a_report"),
        ("no date.csv", "no_date"),
    } <= skipped.keys()


def test_rejected_lines_preserve_raw_text(spark, awkward_dir):
    rejected = {
        (row["line"], row["reason"])
        for row in collect_rows(ingest.dropped_report_lines(spark, awkward_dir))
    }
    assert {
        ("Total;;;;9,00;;", "bad_date"),
        ("a;x;1;05/01/2023;1;2;;", "too_long"),
    } <= rejected


def test_report_returns_matrix_matches_reference(spark, data_dir, tmp_path):
    expected = plain_reader.preferred_matrix(data_dir)
    assert_rows_equal(
        ingest.report_returns_matrix(spark, data_dir, str(tmp_path)), expected
    )
    excluded_df = Output(spark, tmp_path).read(
        "portfolios_without_data", "portfolio_id bigint, n_files bigint"
    )
    portfolio_ids = group_rows(plain_reader.files(data_dir), "portfolio_id").keys()
    assert {
        row.portfolio_id for row in excluded_df.collect()
    } == portfolio_ids - group_rows(expected, "portfolio_id").keys()


def test_line_accounting_matches_reference(spark, data_dir, tmp_path):
    expected = []
    for file in plain_reader.files(data_dir):
        outcomes = Counter(
            plain_reader.classify_record(file, record) for record in file["records"]
        )
        valid_records = [
            record
            for record in file["records"]
            if plain_reader.classify_record(file, record) == "kept"
        ]
        amounts = [
            plain_reader.amount(record["fields"][file["amount_column"]])
            for record in valid_records
        ]
        expected.append(
            {
                "file_id": file["file_id"],
                "status": file["status"],
                "n_records": len(file["records"]),
            }
            | {
                name: outcomes[name]
                for name in ("unusable", "too_long", "bad_date", "no_strategy", "kept")
            }
            | {"padded": sum(record["status"] == "padded" for record in valid_records)}
            | {
                "zeroed_amounts": amounts.count(None),
                "total_pnl": sum(filter(None, amounts)),
            }
        )
    assert_rows_equal(
        ingest.ingest_line_accounting(spark, data_dir, str(tmp_path)), expected
    )
    n_rejected = sum(file["n_records"] - file["kept"] for file in expected)
    assert (
        Output(spark, tmp_path)
        .read("quarantine", "line string")
        .where("line IS NOT NULL")
        .count()
        == n_rejected
    )


def test_master_folder_reconciliation_matches_reference(spark, data_dir):
    sheet_trades, folder_trades = (
        group_rows(
            [
                trade | {"day": trade["opened_at"].date()}
                for trade in plain_reader.trades(data_dir, layout)
            ],
            "portfolio_id",
            "strategy",
            "day",
        )
        for layout in ("master", "folder")
    )
    common_portfolios = {key[0] for key in sheet_trades} & {
        key[0] for key in folder_trades
    }
    expected = []
    for key in sheet_trades.keys() | folder_trades.keys():
        (n_sheet, sheet_pnl), (n_folder, folder_pnl) = (
            (
                len(source.get(key, [])),
                sum(trade["pnl"] for trade in source.get(key, [])),
            )
            for source in (sheet_trades, folder_trades)
        )
        findings = {
            "only_master": not n_folder,
            "only_folder": not n_sheet,
            "count_differs": n_sheet != n_folder,
        }
        if key[0] in common_portfolios and (n_sheet, sheet_pnl) != (
            n_folder,
            folder_pnl,
        ):
            finding = next(
                (name for name, applies in findings.items() if applies),
                "amount_differs",
            )
            expected.append(
                (
                    *key,
                    n_sheet,
                    n_folder,
                    sheet_pnl,
                    folder_pnl,
                    sheet_pnl - folder_pnl,
                    finding,
                )
            )
    assert sorted(
        map(tuple, audits.master_folder_reconcile(spark, data_dir).collect())
    ) == sorted(expected)


def test_chart_export_ingest_matches_reference(spark, data_dir):
    assert_rows_equal(
        ingest.bar_file_ingest(spark, data_dir), plain_reader.read_bars(data_dir)
    )


def test_skipped_exports_list_missing_columns(spark, awkward_dir, tmp_path):
    ingest.bar_file_ingest(spark, awkward_dir, str(tmp_path))
    skipped = dict(
        Output(spark, tmp_path)
        .read("skipped_files", "bar_file_id bigint, missing_columns string")
        .collect()
    )
    assert skipped.keys() == {3, 5, 6}
    assert skipped[3] == "close"


def test_compiled_sheets_round_trip(spark, data_dir, tmp_path):
    by_strategy = group_rows(
        plain_reader.trades(data_dir, "folder"), "portfolio_id", "strategy"
    )
    expected = [
        (
            *key,
            len(trades),
            sum(trade["pnl"] for trade in trades),
            *[agg(trade["opened_at"] for trade in trades) for agg in (min, max)],
        )
        for key, trades in by_strategy.items()
    ]
    assert sorted(
        map(
            tuple, ingest.compile_master_sheet(spark, data_dir, str(tmp_path)).collect()
        )
    ) == sorted(expected)

    sheets = [
        plain_reader.parse_file({"layout": "master", "file_bytes": path.read_bytes()})
        for path in tmp_path.rglob("*.csv")
    ]
    assert len(sheets) == len({portfolio_id for portfolio_id, _ in by_strategy})
    assert {
        plain_reader.classify_record(sheet, record)
        for sheet in sheets
        for record in sheet["records"]
    } == {"kept"}


@pytest.mark.parametrize(
    ("whole_sheet_bytes", "part_rows"), [(500, 10), (100, 2), (10**6, 10**6)]
)
def test_portfolio_of_any_size_round_trips_as_single_sheet(
    spark, tmp_path, whole_sheet_bytes, part_rows
):
    rows = [
        (1 + i // 90, f"s{i % 7}", datetime(2024, 1, 2), Decimal("-0.0001"))
        for i in range(93)
    ]
    trades_df = create_local_df(spark, rows, TRADE_SCHEMA).repartition(5)
    assert_rows_equal(
        compile_master_sheets(trades_df, tmp_path, whole_sheet_bytes, part_rows),
        trades_df,
    )
    (sheet,) = tmp_path.glob("*/sheets/portfolio_id=1/*.csv")
    assert report_trades(raw_files.read_master_sheet(spark, str(sheet))).count() == 90


def test_sheets_that_would_lose_a_trade_are_not_published(spark, tmp_path):
    trades_df = create_local_df(
        spark, [(1, "two\nlines", datetime(2024, 1, 2), Decimal(1))], TRADE_SCHEMA
    )
    with pytest.raises(ValidationError):
        compile_master_sheets(trades_df, tmp_path)
    assert VersionStore(spark, tmp_path).finished() == []


def test_master_sheet_file_matches_known_values(spark, tmp_path):
    # Synthetic data that deliberately includes a missing field, an extra field and an invalid date.
    lines = [
        "Relatório de operações",
        "Conta: 123",
        "Estratégia;Abertura;Ativo;Resultado",
    ]
    lines += [
        "a.1;13/02/2024;X;1.000,50",
        "a.1;13/02/2024;X;(200,00)",
        "A.1;15/02/2024;Y;30,00",
    ]
    lines += [
        "A.1;16/02/2024;Y",
        "A.1;17/02/2024;Y;9,00;extra",
        "a.1;31/02/2024;X;5,00",
    ]
    (tmp_path / "sheet.csv").write_text("\n".join(lines), encoding="latin-1")

    wide_df = pivot_daily_matrix(
        daily_results(
            raw_files.read_master_sheet(spark, str(tmp_path / "sheet.csv"))
        ).matrix(),
        1,
    )
    assert wide_df.columns == ["trade_day", "A.1", "a.1"]
    assert sorted(map(tuple, wide_df.collect())) == [
        (date(2024, 2, 13), 0, Decimal("800.5")),
        (date(2024, 2, 14), 0, 0),
        (date(2024, 2, 15), 30, 0),
        (date(2024, 2, 16), 0, 0),
    ]


def test_gaps_between_date_ranges_are_filled_for_sheets_but_not_folders(
    spark, tmp_path
):
    day_ranges = {"50% a+b": (13, 15), "é": (18, 19)}
    (tmp_path / "7/strategies").mkdir(parents=True)
    (tmp_path / "8").mkdir()
    for name, days in day_ranges.items():
        (tmp_path / f"7/strategies/{name}.csv").write_text(
            "data;lucro\n" + "".join(f"{day}/03/2024;1\n" for day in days)
        )
    rows = [
        f"{name};{day}/03/2024;1\n" for name, days in day_ranges.items() for day in days
    ]
    (tmp_path / "8/master.csv").write_text(
        "strategy;data;lucro\n" + "".join(rows), encoding="utf-8"
    )

    matrix = group_rows(
        collect_rows(
            daily_results(raw_files.read_portfolio_tree(spark, str(tmp_path))).matrix()
        ),
        "portfolio_id",
        "strategy",
    )
    assert sorted(row["trade_day"].day for row in matrix[7, "50% a+b"]) == [
        13,
        14,
        15,
        18,
        19,
    ]
    assert sorted(row["trade_day"].day for row in matrix[8, "50% a+b"]) == list(
        range(13, 20)
    )
    assert (
        raw_files.read_strategy_folder(spark, str(tmp_path / "7/strategies")).count()
        == 2
    )


def test_every_file_is_ingested_or_skipped_with_reason(spark, tmp_path):
    report = "data;lucro\n13/03/2024;1\n"
    contents = {
        "7/strategies/a.csv": report,
        "7/strategies/_b 50%.csv": report,
        "7/strategies/.hidden.csv": report,
        "7/strategies/empty.csv": "",
        "7/strategies/notes.txt": report,
        "7/stray.csv": report,
        "_8/strategies/d.csv": report,
        "desk_a/strategies/c.csv": report,
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(content)

    tree_df = raw_files.read_portfolio_tree(spark, str(tmp_path))
    for files_df in tree_df, raw_files.read_strategy_folder(
        spark, str(tmp_path / "7/strategies"), 7
    ):
        assert sorted(
            report_trades(files_df).select("portfolio_id", "strategy").collect()
        ) == [(7, "_b 50%"), (7, "a")]
    assert {
        row.file_name.removeprefix(f"file:{tmp_path}/"): row.reason
        for row in skipped_reports(tree_df).collect()
    } == {
        ".hidden.csv": "not_a_report",
        "empty.csv": "empty",
        "notes.txt": "not_a_report",
        "7/stray.csv": "not_a_report",
        "_8/strategies/d.csv": "no_portfolio",
        "desk_a/strategies/c.csv": "no_portfolio",
    }


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "257")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize(
    ("name", "encoding", "line_break"),
    [("a.csv", "utf-8-sig", "\r\n"), ("_a.csv", "latin-1", "\r"), ("a", "utf-8", "\n")],
)
def test_split_sheet_read_matches_whole_file_read(
    spark, tmp_path, tiny_splits, name, encoding, line_break
):
    # Synthetic data with blank lines, missing or extra fields and invalid dates. Only the last line is non-ASCII.
    lines = [
        (
            f'"s;{i % 3}";{i % 33}/01/2024;x;({i},50)' + ";" * (i % 11 == 0)
            if i % 7
            else ""
        )
        for i in range(70)
    ]
    lines = [
        "Extrato",
        "",
        "Strategy;Data;Ativo;Resultado",
        *lines,
        "short;01/02/2024",
        "ação;02/02/2024;x;1",
    ]
    (tmp_path / name).write_bytes(line_break.join(lines).encode(encoding))
    split_df = read_sheet_records(spark, str(tmp_path / name), portfolio_id=1).drop(
        "file_id"
    )
    assert split_df.rdd.getNumPartitions() > 5
    assert split_df.where("strategy = 'ação'").first().line_no == 74
    assert_rows_equal(
        split_df,
        validate_records(raw_files.read_master_sheet(spark, str(tmp_path / name))).drop(
            "file_id"
        ),
    )


def test_multi_portfolio_sheet_requires_portfolio_column_and_accounts_for_every_line(
    spark, tmp_path
):
    sheet_path = tmp_path / "desk.csv"
    output_dir = tmp_path / "out"
    with pytest.raises(NoUsableInputError, match="there are 0"):
        run_sheet_ingest(spark, str(sheet_path), output_dir)
    for header, missing_role in ("Strategy;Data;Resultado", "portfolio"), (
        "Carteira;Strategy;Data",
        "amount",
    ):
        sheet_path.write_text(header)
        with pytest.raises(
            NoUsableInputError,
            match=f"no {missing_role} column. Its columns are: .*strategy, data",
        ):
            run_sheet_ingest(spark, str(sheet_path), output_dir)

    sheet_path.write_text(
        "Carteira;Strategy;Data;Resultado\n7;a;1/2/2024;1,5\nx;a;1/2/2024;1\n8;a;never;1\n9;b;2024-02-03;?"
    )
    assert sorted(run_sheet_ingest(spark, str(sheet_path), output_dir).collect()) == [
        (1, 7, "a", datetime(2024, 2, 1), Decimal("1.5")),
        (4, 9, "b", datetime(2024, 2, 3), 0),
    ]
    rejected_df = Output(spark, output_dir).read(
        "dropped_lines", "line_no bigint, reason string"
    )
    assert sorted(rejected_df.collect()) == [(2, "no_portfolio"), (3, "bad_date")]
