"""Pure Python reference implementation for parsing reports and chart exports, one file at a time."""

import csv
import math
import re
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import cache

from tests.support import group_rows, read_table_rows

AMOUNT_NAMES = ["resultado", "result_dia", "lucro", "p/l", "diário l."]
DATE_NAMES = ["data", "abertura", "date"]
STRATEGY_NAMES = ["arquivo", "estratégia", "strategy"]
BAR_NAMES = {
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
    "close": "close_price",
}
BAR_NAMES |= {"9_period": "ma_9", "20_period": "ma_20", "k": "k", "d": "d"}


def amount(text, decimal_mark=","):
    if text is None:
        return None
    ignored_chars = '"().,'.replace(decimal_mark, "")
    normalized = "".join(char for char in text if char not in ignored_chars).replace(
        ",", "."
    )
    match = re.search(r"[-+]?([0-9]*\.[0-9]+|[0-9]+)", normalized)
    if not match:
        return None
    value = Decimal(match[0]).quantize(
        Decimal("0.0001"), ROUND_HALF_UP, Context(prec=len(text) + 9)
    )
    if abs(value) >= 10**16:
        return None
    return -value if 0 <= text.find("(") < text.rfind(")") else value


def trade_time(text):
    date_part, *time_parts = re.split("[ T]", (text or "").strip(" "), maxsplit=1)
    if time_parts and not re.fullmatch(r"\d\d:\d\d(:\d\d)?", time_parts[0], re.ASCII):
        return None
    if re.fullmatch(r"\d{4}-\d\d-\d\d", date_part, re.ASCII):
        date_fields = date_part.split("-")
    elif match := re.fullmatch(r"\d\d?([/.-])\d\d?\1\d{4}", date_part, re.ASCII):
        date_fields = date_part.split(match[1])[::-1]
    else:
        return None
    try:
        timestamp = datetime(
            *map(int, date_fields + (time_parts[0].split(":") if time_parts else []))
        )
    except ValueError:
        return None
    return timestamp if 1678 <= timestamp.year <= 2261 else None


def bar_time(text):
    match = re.fullmatch(
        r"(\d{4}-\d\d-\d\d)([ T]\d\d:\d\d:\d\d)?(Z|[-+]\d\d:\d\d)?",
        (text or "").strip(" "),
        re.ASCII,
    )
    try:
        timestamp = (
            datetime.fromisoformat(
                match[1] + (match[2] or "T00:00:00") + (match[3] or "Z")
            )
            if match
            else None
        )
    except ValueError:
        return None
    return timestamp and timestamp.astimezone(UTC).replace(tzinfo=None)


def number(text):
    try:
        value = float(text or "")
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def parse_file(file):
    """Return the file's row extended with its CSV dialect, column mapping and parsed records."""
    content = file["file_bytes"] or b""
    try:
        charset, text = "utf-8", content.decode("utf-8").removeprefix("\ufeff")
    except UnicodeDecodeError:
        charset, text = "latin-1", content.decode("latin-1")
    lines = text.replace("\r\n", "\n").replace("\r", "\n").split("\n")
    header_line = next(
        (i for i, line in enumerate(lines[:15]) if max(map(line.count, ",;")) >= 3), 0
    )
    delimiter = max(",;\t|", key=lines[header_line].count)
    parsed_lines = [next(csv.reader([line], delimiter=delimiter)) for line in lines]
    names = [name.strip().lower() for name in parsed_lines[header_line]]

    records = []
    for line_no, cells in enumerate(parsed_lines):
        if line_no > header_line and lines[line_no].strip(" "):
            status = (
                "ok"
                if len(cells) == len(names)
                else "padded" if len(cells) < len(names) else "too_long"
            )
            fields = (
                None
                if status == "too_long"
                else [cell or None for cell in cells]
                + [None] * (len(names) - len(cells))
            )
            records.append(
                {
                    "line_no": line_no,
                    "field_count": len(cells),
                    "status": status,
                    "fields": fields,
                }
            )

    column_indices = {
        role: next((names.index(alias) for alias in aliases if alias in names), None)
        for role, aliases in {
            "amount": AMOUNT_NAMES,
            "date": DATE_NAMES,
            "strategy": STRATEGY_NAMES,
        }.items()
    }
    required_roles = (
        ["amount", "date", "strategy"]
        if file.get("layout") == "master"
        else ["amount", "date"]
    )
    return file | {
        "charset": charset,
        "header_line": header_line,
        "delimiter": delimiter,
        "column_names": names,
        "records": records,
        "status": next(
            (f"no_{role}" for role in required_roles if column_indices[role] is None),
            "ok",
        ),
        **{f"{role}_column": index for role, index in column_indices.items()},
    }


@cache
def files(data_dir, table="report_files"):
    return [parse_file(file) for file in read_table_rows(data_dir, table)]


def classify_record(file, record):
    if file["status"] != "ok":
        return "unusable"
    if record["status"] == "too_long":
        return "too_long"
    if trade_time(record["fields"][file["date_column"]]) is None:
        return "bad_date"
    return (
        "no_strategy"
        if file["layout"] == "master"
        and record["fields"][file["strategy_column"]] is None
        else "kept"
    )


def current_files(data_dir, layout):
    latest_by_key = {}
    for file in sorted(files(data_dir), key=lambda file: file["file_id"]):
        if file["layout"] == layout == "master":
            latest_by_key[file["portfolio_id"]] = file
        elif file["layout"] == layout and re.fullmatch(
            r"[^./][^/]*\.csv", file["file_name"]
        ):
            latest_by_key[
                file["portfolio_id"], file["file_name"].replace(".csv", "")
            ] = file
    return list(latest_by_key.values())


def trades(data_dir, layout):
    return [
        {
            "file_id": file["file_id"],
            "line_no": record["line_no"],
            "portfolio_id": file["portfolio_id"],
            "strategy": (
                record["fields"][file["strategy_column"]]
                if layout == "master"
                else file["file_name"].replace(".csv", "")
            ),
            "opened_at": trade_time(record["fields"][file["date_column"]]),
            "pnl": amount(record["fields"][file["amount_column"]]) or 0,
        }
        for file in current_files(data_dir, layout)
        for record in file["records"]
        if classify_record(file, record) == "kept"
    ]


def matrix(data_dir, layout):
    """Return the dense daily P&L matrix for one layout's trades, using that layout's calendar."""
    rows = []
    for portfolio_id, portfolio_trades in group_rows(
        trades(data_dir, layout), "portfolio_id"
    ).items():
        portfolio_trades = [
            trade | {"day": trade["opened_at"].date()} for trade in portfolio_trades
        ]
        days, daily_trades = set(), group_rows(portfolio_trades, "strategy", "day")
        for group in (
            [portfolio_trades]
            if layout == "master"
            else group_rows(portfolio_trades, "strategy").values()
        ):
            first_day, last_day = min(trade["day"] for trade in group), max(
                trade["day"] for trade in group
            )
            days.update(
                first_day + timedelta(days=offset)
                for offset in range((last_day - first_day).days + 1)
            )
        rows += [
            {
                "portfolio_id": portfolio_id,
                "strategy": strategy,
                "trade_day": day,
                "layout": layout,
                "t": t,
            }
            | {
                "pnl": sum(
                    trade["pnl"] for trade in daily_trades.get((strategy, day), [])
                )
            }
            for strategy in group_rows(portfolio_trades, "strategy")
            for t, day in enumerate(sorted(days))
        ]
    return rows


def preferred_matrix(data_dir):
    master_rows = matrix(data_dir, "master")
    master_portfolio_ids = {row["portfolio_id"] for row in master_rows}
    return master_rows + [
        row
        for row in matrix(data_dir, "folder")
        if row["portfolio_id"] not in master_portfolio_ids
    ]


def read_bars(data_dir):
    rows = []
    for file in files(data_dir, "bar_files"):
        if {"time", *BAR_NAMES} - {"open"} <= set(file["column_names"]):
            for record in filter(lambda record: record["fields"], file["records"]):
                cells = dict(
                    reversed(list(zip(file["column_names"], record["fields"])))
                )
                metadata = {
                    "bar_file_id": file["bar_file_id"],
                    "line_no": record["line_no"],
                    "symbol": file["symbol"],
                }
                values = {
                    column: number(cells.get(name))
                    for name, column in BAR_NAMES.items()
                }
                rows.append(metadata | {"bar_time": bar_time(cells["time"])} | values)
    return rows
