"""A full set of input tables that consists of edge cases. Every value is made up for the tests."""

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count, product

from tests.support import write_table

NAN, INF = math.nan, math.inf
START = datetime(2023, 1, 1)

# 02:30 on this day does not exist in the test session's time zone.
DST_TRANSITION = datetime(2023, 3, 12, 2, 30)

NAMES = [
    "",
    " a",
    "A",
    "a",
    "a ",
    'say "hi"; ok',
    "x,y,z,w",
    "É",
    "é",
    "50%+b.c",
    "back\\slash",
    "#1",
    "\U0001f600",
    "\uff5e",
]

AMOUNTS = [
    *(
        "1.234,56",
        "(1.234,56)",
        "R$ -50,00",
        '"7,5"',
        ",5",
        "12.5",
        "-R$ 50,00",
        "(-5,00)",
        "1,234.56",
        "1,2,3",
    ),
    *(
        "0,00005",
        "-0,00005",
        "0,000049999",
        "9999999999999999,99994",
        "9999999999999999,99995",
        "1" * 60,
        "0" * 60 + "7",
    ),
    *(
        "−3,00",
        "1 250,00",
        "5-",
        ")5(",
        "(5",
        "((5))",
        "(\n5)",
        '-"4"',
        "-(4)",
        "+,5",
        "7,",
        "-.5",
        "1.5 x,",
        "1.234",
    ),
    *("١٢", "abc", "", "  ", "\t", "-", "()", None),
]
DATES = [
    *(
        "03/04/2022",
        "3/4/2022",
        "03-04-2022 09:05",
        "03.04.2022T23:59:59",
        "2022-04-03",
        " 2022-04-03 10:00  ",
    ),
    *(
        "29/02/2024",
        "29/02/2023",
        "31/04/2022",
        "07/19/2022",
        "03/04-2022",
        "2022-4-3",
        "2022/04/03",
        "03/04/22",
    ),
    *(
        "01/01/1678",
        "31/12/1677",
        "31/12/2261",
        "01/01/2262",
        "00/01/2022",
        "12/03/2023 02:30",
        "44562",
    ),
    *(
        "03/04/2022 24:00",
        "03/04/2022 10:60",
        "03/04/2022 23:59:60",
        "03/04/2022 9:05",
        "03/04/2022  09:05",
    ),
    *(
        "03/04/2022T",
        "03/04/2022 h",
        "03/04/2022\n",
        "\t03/04/2022",
        "2022-04-03T10:00:00Z",
        "٠٣/04/2022",
        "",
        None,
    ),
]


def write(folder):
    rng = random.Random(7)
    bars, trade_rows = price_bars(rng), trades(rng)
    tables = {
        "price_bars": bars,
        "signal_scores": signal_scores(rng, bars),
        "bar_files": bar_files(rng),
        "trades": trade_rows,
        "strategy_weights": strategy_weights(rng, trade_rows),
        "candidate_weights": candidate_weights(rng, trade_rows),
        "frontier_points": frontier_points(),
        "report_files": report_files(rng),
        "sheet_rows": sheet_rows(rng),
        "execution_costs": execution_costs(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_table(folder, name, rows)
    return str(folder)


def make_cyclic_bars(rng, n_bars):
    """Yield bars (OHLC, two moving averages, stochastic %K and %D) following a noisy cycle that a model can learn."""
    for step in range(n_bars):
        close = round(100 + 12 * math.sin(step / 8) + rng.gauss(0, 1), 2)
        k = round(50 + 45 * math.cos(step / 8) + rng.gauss(0, 2), 2)
        yield [
            close - 0.5,
            close + rng.random(),
            close - rng.random(),
            close,
            close + rng.gauss(0, 1),
            100.0,
            k,
            k - rng.random(),
        ]


def price_bars(rng):
    lengths = {
        "cycle": 900,
        'a,"b" ': 260,
        "": 230,
        "dirty": 700,
        "halted": 480,
        "one": 1,
        "just": 200,
        "few": 215,
    }
    series = {
        symbol: list(make_cyclic_bars(rng, n_bars))
        for symbol, n_bars in lengths.items()
    }
    for index, (column, value) in enumerate(
        product(range(8), [None, NAN, INF, 0.0, -1.0])
    ):
        series["dirty"][215 + 3 * index][column] = value
    for bar in series["dirty"][680:692]:
        bar[3] = None
    for bar in series["halted"][210:440]:
        bar[3] = 0.1
    for bar in series[""]:
        bar[6] = 0.3

    ids, rows = count(1), []
    for symbol, bars in series.items():
        step = (
            timedelta(minutes=30, microseconds=250)
            if symbol == "halted"
            else timedelta(days=1)
        )
        start_time = (
            DST_TRANSITION - 205 * step
            if symbol == "halted"
            else START + timedelta(days=900 - len(bars))
        )
        for index, bar in enumerate(bars):
            time = start_time + index * step
            rows.append(
                (
                    next(ids),
                    symbol,
                    time,
                    *bar,
                    time
                    + timedelta(
                        days=rng.choice([1] * 30 + [45, 400]) if index < 600 else 1
                    ),
                )
            )
    for row in rng.sample([row for row in rows if row[1] in ("cycle", "dirty")], 40):
        close = (
            None
            if row[1] == "dirty" and row[2] < START + timedelta(days=520)
            else 101.5
        )
        rows.append(
            (
                next(ids),
                *row[1:6],
                close,
                *row[7:11],
                row[11] + timedelta(days=rng.choice([-300, 2, 300])),
            )
        )
    max_arrival_time = START + timedelta(days=905)
    rows = [(*row[:11], min(row[11], max_arrival_time)) for row in rows]
    rows.append(
        (
            next(ids),
            "few",
            START + timedelta(days=895),
            None,
            *series["few"][210][1:],
            max_arrival_time,
        )
    )
    rows += [
        (next(ids), symbol, None, *series["one"][0], START)
        for symbol in ("cycle", "timeless")
    ]
    return rows + rng.sample(rows, 50) + rows[-1:] * 3 + rows[:1] * 40


def signal_scores(rng, bars):
    valid_probs = [
        (0.2, 0.2, 0.6),
        (0.05, 0.4, 0.55),
        (0.4, 0.4, 0.2),
        (0.3, 0.35, 0.35),
        (0.0, 0.0, 1.0),
        (0.7, 0.2, 0.1),
    ]
    invalid_probs = [
        (None, 0.5, 0.5),
        (0.1, NAN, 0.9),
        (10.0, 20.0, 70.0),
        (-0.1, 0.2, 0.9),
    ]
    bar_keys = sorted(
        {row[1:3] for row in bars if row[2] and row[2] > START + timedelta(days=820)}
    ) + [("unlisted", START)]
    ids, rows = count(1), []
    for model, coverage in {
        "steps": 0.9,
        "Steps": 0.4,
        "é fine": 0.6,
        "shy": 0.2,
    }.items():
        for symbol, time in bar_keys * 2:
            if rng.random() < coverage:
                prob_profit = rng.random()
                probs = (
                    (0.7, 0.2, 0.1)
                    if model == "shy"
                    else rng.choice(
                        [
                            *valid_probs,
                            rng.choice(invalid_probs),
                            (0.0, 1 - prob_profit, prob_profit),
                        ]
                    )
                )
                rows.append(
                    (
                        next(ids),
                        model,
                        symbol,
                        time,
                        *probs,
                        time + timedelta(days=rng.randint(-90, 90)),
                    )
                )
    return rows + rows[:20]


def bar_files(rng):
    def make_export_lines(
        header, n_bars, time_format="%Y-%m-%d", delimiter=",", column_slice=slice(None)
    ):
        timestamps = (START + timedelta(days=day, minutes=150) for day in count())
        return [
            header,
            *[
                delimiter.join(
                    [
                        next(timestamps).strftime(time_format),
                        *map(str, bar[column_slice]),
                    ]
                )
                for bar in make_cyclic_bars(rng, n_bars)
            ],
        ]

    header = "time,open,high,low,close,9_period,20_period,K,D"
    dirty_lines = make_export_lines(header, 420, "%Y-%m-%dT%H:%M:%S-03:00")
    edge_case_numbers = [
        "NaN",
        "inf",
        "1e999",
        " 1e2 ",
        "+.5",
        "5.",
        "1d",
        "0x10",
        "",
        '"7"',
    ]
    edge_case_times = [
        "2023-02-30",
        "2023-05-01 10:00",
        "2023-05-01Z",
        "2023-05-01+05:30",
        "2023-05-01T00:00:00-00:30",
        "x",
    ]
    for index, text in enumerate(edge_case_numbers):
        cells = dirty_lines[300 + index].split(",")
        dirty_lines[300 + index] = ",".join([cells[0], text, *cells[2:]])
    for index, text in enumerate(edge_case_times):
        dirty_lines[330 + index] = ",".join(
            [text, *dirty_lines[330 + index].split(",")[1:]]
        )
    dirty_lines[350:350] = ["", "   ", dirty_lines[349], dirty_lines[349] + ",extra"]
    dirty_lines.append("2024-06-01,1,2")
    contents = [
        ("\ufeff" + "\r\n".join(dirty_lines)).encode(),
        "\n".join(
            [
                "Símbolo",
                "",
                *make_export_lines(
                    " Time; HIGH ;low;close;9_period;20_period;k;d",
                    330,
                    "%Y-%m-%d %H:%M:%S",
                    ";",
                    slice(1, None),
                ),
            ]
        ).encode("latin-1"),
        "\r".join(
            make_export_lines(header + ",close", 200, "%Y-%m-%dT%H:%M:%SZ")
        ).encode(),
        "\n".join(make_export_lines(header.replace("close", "last"), 5)).encode(),
        header.encode(),
        b"",
        None,
    ]
    return [
        (file_id, "twin" if file_id < 2 else f"s{file_id}", f"{file_id}.csv", content)
        for file_id, content in enumerate(contents)
    ]


def trades(rng):
    rows = []

    def add_trade(portfolio, strategy, day, pnl):
        opened_at = (
            None
            if day is None
            else START + timedelta(days=day, minutes=rng.choice([0, 150, 1439]))
        )
        delay = timedelta(
            hours=rng.choice([5, 48, 900]), microseconds=rng.choice([0, 1])
        )
        amount = None if pnl is None else Decimal(str(pnl)).quantize(Decimal("0.0001"))
        rows.append(
            (
                portfolio,
                strategy,
                opened_at,
                amount,
                rng.choice(["X", None]),
                rng.choice(["", "note", None]),
                (opened_at or START) + delay,
            )
        )

    for portfolio, names, n_days, drift in [
        (1, NAMES, 240, 4),
        (2, "abcde", 130, 3),
        (3, "abcdefg", 100, -30),
        (4, "abc", 95, 5),
    ]:
        for name, day in product(names, range(n_days)):
            if rng.random() < 0.5:
                add_trade(portfolio, name, day, rng.gauss(drift, 20))
    for portfolio, name, opened_at, pnl, *_ in list(rows):
        if (portfolio, name) == (1, "A"):
            add_trade(5, "copy", (opened_at - START).days, 3 * pnl)
            add_trade(
                5, "near copy", (opened_at - START).days, float(pnl) + rng.gauss(0, 6)
            )
    for name in "abcdef":
        add_trade(6, name, 70, 10)
        add_trade(7, name, 3, rng.randint(-9, 9))
        add_trade(7, name, 4, rng.randint(-3, 9))
        add_trade(8, name, rng.randrange(200), 0)
    for day in range(100):
        daily_pnl = round(rng.gauss(0, 10), 2)
        for name, pnl in {
            "long": daily_pnl + 50 * (day == 0),
            "short": -daily_pnl,
            "steady": 2,
        }.items():
            add_trade(9, name, day, pnl)
    for name, day, pnl in [
        ("a", 0, -5),
        ("a", 2, 5),
        ("b", 5, 9),
        ("b", 6, -1),
        ("c", 7, 4),
        ("d", 150, None),
        ("d", 151, 3),
    ]:
        add_trade(10, name, day, pnl)
    for day, pnl in enumerate(
        ["9000000000000000.0001", "-4000000000000000.0003", "7000000000000000.0007"]
    ):
        add_trade(11, "huge", day, pnl)
    for name, day in [(None, 1), ("a", None), (None, None)]:
        add_trade(1, name, day, 1)
        add_trade(12, name, day, None)
    return (
        rows + rng.sample([row for row in rows if row[0] in (2, 3)], 30) + rows[-2:] * 2
    )


def _strategies(trade_rows):
    return sorted({row[:2] for row in trade_rows if row[1] is not None})


def strategy_weights(rng, trade_rows):
    entries = [
        (*key, rng.choice([None, 1.0, 7.0]))
        for key in _strategies(trade_rows)
        if key[0] not in (4, 11)
    ]
    entries += [
        (*key, round(rng.uniform(0, 4.2), 3))
        for key in _strategies(trade_rows)
        if key[0] in (1, 3, 5, 6, 7, 8, 10)
    ]
    entries += [
        (3, name, weight)
        for name, weight in zip("abcde", [NAN, INF, None, -0.5, 0.001])
    ]
    entries += [(2, name, 4.2) for name in "abcde"] + [
        (9, name, 0.1) for name in ("long", "short", "steady")
    ]
    entries += [(1, "never traded", 0.01), (99, "alone", 21.0)]
    return [
        (row_id, *entry, START - timedelta(days=row_id))
        for row_id, entry in enumerate(entries)
    ]


def candidate_weights(rng, trade_rows):
    ids, rows = count(1), []
    for portfolio in [*range(1, 13), 99]:
        names = [
            name
            for portfolio_id, name in _strategies(trade_rows)
            if portfolio_id == portfolio
        ] + ["unknown"]
        random_weights = [
            [
                rng.choice([None, -1, 0, rng.uniform(0, 21), rng.uniform(0, 21)])
                for _ in names
            ]
            for _ in range(90 if portfolio == 1 else 6)
        ]
        edge_case_weights = [
            [0] * len(names),
            [1] * len(names),
            [0] * (len(names) - 1) + [5],
            [9999.9999, 0.0001],
            [1, 1],
        ]
        for weights in random_weights + edge_case_weights + random_weights[:2] * 8:
            candidate_id = next(ids)
            rows += [
                (
                    candidate_id,
                    portfolio,
                    name,
                    None if w is None else round(Decimal(w), 4),
                )
                for name, w in zip(names, weights)
            ]
    return rows


def frontier_points():
    ratios = {
        1: [0.5, 0.7, 0.7, NAN, None],
        2: [-0.3, -0.1, -INF],
        3: [NAN, None],
        4: [INF, 9.0, INF],
        5: [0.0, -0.0],
    }
    ids = count(1)
    return [
        (next(ids), portfolio, NAN, None, ratio)
        for portfolio, values in ratios.items()
        for ratio in values
    ]


def sheet_rows(rng):
    pairs = [(date, rng.choice(AMOUNTS)) for date in DATES] + [
        (rng.choice(DATES[:6]), amount) for amount in AMOUNTS
    ]
    return [
        (row_id, rng.choice([1, 2]), rng.choice(["a", "", None]), *pair)
        for row_id, pair in enumerate(pairs * 2)
    ]


def report_files(rng):
    def quote_field(text):
        return '"' + text.replace('"', '""') + '"'

    def make_entries(n_lines, first_day=0, drift=5):
        days = sorted(
            START + timedelta(days=first_day + rng.randrange(50))
            for _ in range(n_lines)
        )
        return [
            (f"{day:%d/%m/%Y}", f"{rng.gauss(drift, 20):.2f}".replace(".", ","))
            for day in days
        ]

    def make_report(n_lines, first_day=0, drift=5):
        return "\n".join(
            [
                "Data;Ativo;Qtd.;Lucro",
                *[
                    f"{day};X;1;{pnl}"
                    for day, pnl in make_entries(n_lines, first_day, drift)
                ],
            ]
        ).encode()

    single_line_values = [
        text
        for text in AMOUNTS + DATES
        if text and "\n" not in text and text not in ("01/01/1678", "31/12/2261")
    ]
    sheet_lines = [
        "Relatório; de; operações",
        "",
        " ESTRATÉGIA\xa0;Date;P/L;data;Resultado;resultado;",
    ]
    sheet_lines += [
        f"{quote_field(rng.choice(NAMES[:12]))};x;1;{day};{pnl};2;"
        for day, pnl in make_entries(2100)
    ]
    sheet_lines += [
        "a;x;1;05/01/2023",
        "a;x;1;05/01/2023;1;2;;",
        ";;;;;;",
        "   ",
        "\t",
        sheet_lines[2],
        "Total;;;;9,00;;",
    ]
    edge_case_lines = [
        "data|diário l.",
        *[
            f"12/03/2023 02:30|{quote_field(text)}"
            for text in single_line_values
            if "9999" not in text
        ],
        *[f"{text}|1" for text in single_line_values if '"' not in text],
    ]
    files = [
        (1, "master", "old.csv", "strategy,date,lucro,x\na,01/01/2023,1,\n".encode()),
        (1, "master", ".new.txt", "\r\n".join(sheet_lines).encode("latin-1")),
        *[(1, "folder", f"{name}.csv", make_report(12)) for name in NAMES],
        (2, "master", "fine.csv", "strategy,date,lucro,x\na,01/01/2023,1,\n".encode()),
        (
            2,
            "master",
            "broken.csv",
            "estrategia,date,lucro,x\na,01/01/2023,1,\n".encode(),
        ),
        *[
            (2, "folder", f"{name}.csv", make_report(25, first_day))
            for name, first_day in zip("abcdef", [0, 0, 20, 90, 90, 200])
        ],
        (2, "folder", "a.csv.csv", make_report(20)),
        (2, "folder", "gone.csv", make_report(5)),
        (2, "folder", "gone.csv", None),
        *[
            (2, "folder", name, make_report(3))
            for name in ("up.CSV", "sub/x.csv", ".hidden.csv", "note.txt")
        ],
        (3, "folder", "typed.csv", ("\ufeff" + "\r".join(edge_case_lines)).encode()),
        (3, "master", "empty.csv", "arquivo\tabertura\tresult_dia".encode()),
        (
            4,
            "master",
            "late header.csv",
            (
                "note\n" * 14 + 'strategy,date,lucro,x\n"a,b",2023-01-02,"1,5",\n'
            ).encode(),
        ),
        (4, "folder", "a,b.csv", "date;lucro\n02/01/2023;2\n03/01/2023;0".encode()),
        (
            5,
            "master",
            "too late.csv",
            ("note\n" * 15 + "strategy,date,lucro,x\na,2023-01-02,1,\n").encode(),
        ),
        (
            5,
            "folder",
            "false header.csv",
            'date,lucro,x\n01/01/2023,"1,5",a\n02/01/2023,2,b'.encode(),
        ),
        (5, "folder", "blank first.csv", b"\ndate;lucro\n01/01/2023;1"),
        (5, "folder", "no date.csv", b"dia;lucro\n01/01/2023;1"),
        (5, "folder", "empty.csv", b""),
        (5, "folder", "marked latin.csv", b"\xef\xbb\xbfdate;lucro\n01/01/2023;\xe9"),
        (
            5,
            "folder",
            "types.csv",
            b'i;f;t;e;s\n+1; 1. ;1e3;;\x20\n -2 ;.5;1.2.3;"";\n3;4;.;;\n',
        ),
        *[
            (6, "folder", f"{name}.csv", make_report(20, drift=-60))
            for name in "abcdef"
        ],
    ]
    return [
        (file_id, *file[:3], START + timedelta(days=rng.randrange(99)), file[3])
        for file_id, file in enumerate(files)
    ]


def execution_costs(rng):
    rows = []
    for portfolio, n_orders in {1: 300, 2: 4, 3: 30, 4: 30, 5: 5, 6: 20}.items():
        for _ in range(n_orders):
            lots = 3 if portfolio == 3 else rng.randint(1, 20)
            notional = 0.1 * lots + 7 if portfolio == 4 else rng.uniform(10, 900)
            spread = rng.uniform(0, 5)
            holding_time = rng.uniform(1, 400)
            expected_cost = (
                1.5 + 0.6 * lots + 0.02 * notional + 0.9 * spread - 0.004 * holding_time
            )
            cost = 0.1 if portfolio == 6 else expected_cost + rng.gauss(0, 0.3)
            rows.append((portfolio, lots, notional, spread, holding_time, cost))
    rows += rows[:5] + [
        (1, None, 1.0, 1.0, 1.0, 1.0),
        (1, 1, NAN, 1.0, 1.0, 1.0),
        (7, 1, 1.0, 1.0, 1.0, -INF),
    ]
    return [(row_id, *row) for row_id, row in enumerate(rows)]
