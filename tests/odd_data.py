"""A full set of synthetic input tables covering every edge case that their constraints allow."""

import datetime as dt
import random

import numpy as np

from tests.tables import (
    NAN,
    parse_timestamp,
    make_bar,
    bars,
    day,
    to_vendor_bars,
    make_five_minute_bars,
    random_walk,
    weekdays,
)

# Symbols that differ only in case or whitespace, are empty, are not path-safe, or have code points beyond 16 bits.
EDGE_CASE_SYMBOLS = ("abc", "ABC", " ABC", "", "É/%=", "￮", "\U0001d4b3")
# Daylight saving time starts on this date, so 02:30 does not exist in New York.
DST_START_DATE = "2024-03-10"


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    tables_allowing_duplicates = {
        "daily_bars": _daily_bars(rng),
        "intraday_bars": _intraday_bars(rng),
        "vendor_bars": _vendor_bars(rng),
        "trades": _trades(rng),
        "corporate_actions": _corporate_actions(),
        "headlines": _headlines(),
    }
    tables = {
        name: rows + rng.sample(rows, len(rows) // 10) + rows[:1] * 200
        for name, rows in tables_allowing_duplicates.items()
    }
    tables |= {
        "vendor_frames": _vendor_frames(),
        "instruments": _instruments(),
        "validation_runs": _validation_runs(rng),
        "trading_days": _trading_days(),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _inject_invalid_values(
    rows: list[tuple], rng: random.Random, share: float = 0.06
) -> list[tuple]:
    """Set one of the last five columns to an invalid value in a random fraction (``share``) of the rows."""
    output_rows = []
    for row in map(list, rows):
        if rng.random() < share:
            column_index = rng.randrange(-5, 0)
            row[column_index] = rng.choice(
                [None, -1, 2**40]
                if column_index == -1
                else [None, NAN, 0.0, -1.0, 5000.0]
            )
        output_rows.append(tuple(row))
    return output_rows


def _daily_bars(rng: random.Random) -> list[tuple]:
    market_closes = np.array(random_walk(265, seed=1))
    rows = bars(
        "ZZIDX", [*market_closes[:100], *[market_closes[99]] * 70, *market_closes[170:]]
    )
    for seed, symbol in enumerate(EDGE_CASE_SYMBOLS, start=2):
        symbol_bars = bars(
            symbol,
            (market_closes * random_walk(265, seed, step=0.003 * seed) / 100).tolist(),
        )
        rows += _inject_invalid_values(
            symbol_bars[:50] + symbol_bars[50 + seed :],
            rng,
            share=0.06 if seed % 2 else 0,
        )
    for index in range(60):
        rows += bars(
            f"TIED{index}",
            [float(rng.randint(10, 12)) for _ in range(30)],
            "2024-11-25",
        )
    pre_halt_closes = random_walk(60, seed=20)
    rows += bars(
        "HALTED",
        pre_halt_closes + [pre_halt_closes[-1]] * 1100 + random_walk(30, seed=21),
        "2020-01-01",
    )
    rows += [("FLAT", date, 5.1, 5.1, 5.1, 5.1, 0) for date in weekdays(140)]
    rows += (
        bars("ONE", [7.0])
        + bars("NOTHING", [None, NAN, None])
        + bars("ZERO", [0.0, *random_walk(25), 0.0, *random_walk(25)])
    )
    sparse_dates = (
        "1969-12-31",
        "2023-01-31",
        "2024-01-02",
        "2024-01-06",
        "2024-12-30",
    )
    return rows + [make_bar("GAPS", day(date), 3.0) for date in sparse_dates]


def _intraday_bars(rng: random.Random) -> list[tuple]:
    rows = _inject_invalid_values(
        make_five_minute_bars(
            "ZZIDX", random_walk(2400, seed=3, step=0.002), "2024-12-26 00:00"
        ),
        rng,
        0.02,
    )
    rows += _inject_invalid_values(
        make_five_minute_bars(
            "abc", random_walk(80, seed=4), f"{DST_START_DATE} 00:00"
        ),
        rng,
    )
    rows += make_five_minute_bars("FLAT", [5.1] * 40, "2025-01-02 14:30")
    rows += make_five_minute_bars("", [1.0], "1969-12-31 23:57:30")
    return rows + make_five_minute_bars("NOTHING", [None, NAN])


def _vendor_bars(rng: random.Random) -> list[tuple]:
    rows = to_vendor_bars(bars("SOUND", random_walk(300), "2023-11-01"), "2024-12-27")
    for seed, symbol in enumerate(EDGE_CASE_SYMBOLS):
        history = bars(symbol, random_walk(40, seed), "2024-11-11")
        for run_date in rng.sample(["2024-12-27", "2024-12-31", "2025-01-03"], 2):
            delivered_bars = _inject_invalid_values(
                history[-rng.choice([7, 40]) :], rng, 0.1
            )
            rows += to_vendor_bars(
                delivered_bars, run_date, rng.choice([None, NAN, 50.0])
            )
    rows += to_vendor_bars(
        [("FLAT", date, 5.0, 5.0, 5.0, 5.0, 0) for date in weekdays(20)], "2024-12-31"
    )
    return rows + to_vendor_bars(
        [make_bar("WEEKEND", day("2024-12-28"), 1.0), *bars("NOTHING", [None, NAN])],
        "2025-01-03",
    )


def _trades(rng: random.Random) -> list[tuple]:
    start_times = [
        parse_timestamp(f"{DST_START_DATE} 01:00"),
        parse_timestamp("2024-12-31 13:00"),
        parse_timestamp("2025-01-01 23:00"),
        parse_timestamp("2025-01-02 19:00"),
    ]
    invalid_values_by_column = [
        (2, [None]),
        (4, [None, NAN, 0.0, -1.0, 999.0]),
        (5, [None, 0, -5]),
        (6, [None, "vorx"]),
    ]
    rows = []
    for trade_id in range(-100, 3400):
        traded_at = rng.choice(start_times) + dt.timedelta(
            seconds=rng.randrange(2400) * 5
        )
        delay = dt.timedelta(
            seconds=rng.choice([0.25, 0.25, 0.25, -3, 600, 600.000001, 86400])
        )
        symbol = (
            rng.choice([None, "zzidx", "UNLISTED", *EDGE_CASE_SYMBOLS])
            if trade_id % 4 == 0
            else "ZZIDX"
        )
        row = [
            trade_id,
            symbol,
            traded_at,
            traded_at + delay,
            round(rng.uniform(95, 105), 2),
            rng.randint(1, 500),
            "VORX",
        ]
        if rng.random() < 0.08:
            column_index, invalid_values = rng.choice(invalid_values_by_column)
            row[column_index] = rng.choice(invalid_values)
        rows.append(tuple(row))
    sparse_times = (
        "2024-12-31 14:30",
        "2024-12-31 15:00",
        "2024-12-31 15:30:00.000001",
        "2024-12-31 21:00",
    )
    return rows + [
        (
            2**62 + index,
            "THIN",
            parse_timestamp(time),
            parse_timestamp(time),
            2.0,
            2**40,
            "MIBB",
        )
        for index, time in enumerate(sparse_times)
    ]


def _vendor_frames() -> list[tuple]:
    times = [1_710_036_000_000_000_999 + index * 300 * 10**9 for index in range(30)]
    closes = random_walk(30)
    valid_columns = [
        (f"('{field}', 'AAA')", closes)
        for field in ("Close", "High", "Low", "Open", "Volume")
    ]
    # Deliberately malformed headers.
    malformed_headers = ["(Close, X)", "('Close')", "()", "", " High", "('a', 'b'"]
    malformed_headers += ["('a' 'b')", "('a',,)", "('a', 'b')\n", "('', 'X')"]
    payloads = [
        (times, valid_columns),
        (
            times[::-1],
            [
                *valid_columns,
                ("('Adj Close', 'AAA')", [NAN, None, *closes[2:]]),
                ("('Échanges', 'É')", closes),
            ],
        ),
        (
            [None, times[2], *times[2:]],
            [('("CLOSE",)', closes), ("( 'Low' , \"it's\", 'x', )", closes)],
        ),
        (
            times,
            [
                *valid_columns,
                ("('Close', 'aaa')", closes[::-1]),
                ("('close', '')", closes[:5]),
                ("Close", None),
            ],
        ),
        (
            times,
            [
                ("Close", closes),
                *((header, closes) for header in malformed_headers[:-1]),
            ],
        ),
        (
            times[:2],
            [
                (malformed_headers[-1], closes),
                ("Volume", [-2.7, 2.7, 9.0]),
                ("Date", None),
            ],
        ),
        (times, [*valid_columns, (None, closes)]),
        (times, [*valid_columns, None]),
        (times, None),
        (times, []),
        (None, valid_columns),
        ([], [("Close", [])]),
        ([times[0] - nanos for nanos in range(30)], valid_columns),
    ]
    time_headers = ["('Date', '')", "Date", None] * 5
    return [
        (index, "AAA", day("2025-01-03"), time_headers[index], *payload)
        for index, payload in enumerate(payloads)
    ]


def _instruments() -> list[tuple]:
    sectors = ["Mining", "mining", "unknown", "all", None]
    peers = [
        (symbol, None, "share", sectors[index % 5], 1)
        for index, symbol in enumerate(EDGE_CASE_SYMBOLS[1:], 1)
    ]
    tied = [
        (f"TIED{index}", "Tied", "share", sectors[index // 50], 2)
        for index in range(55)
    ]
    others = [
        ("ZZIDX", "Fund", "fund", None, 1),
        ("FLAT", None, None, "Mining", 1),
        ("ONE", None, None, None, None),
    ]
    return peers + tied + others


def _corporate_actions() -> list[tuple]:
    splits = [
        ("ABC", "2024-03-01", 2.0),
        ("ABC", "2024-03-01", 3.0),
        ("ABC", "2024-03-01", NAN),
        ("ABC", "2024-06-01", 0.1),
        ("ABC", None, 5.0),
        ("abc", "2030-01-01", 4.0),
        ("HALTED", "2024-06-12", 0.0),
        ("UNLISTED", "2024-01-01", 2.0),
    ]
    renames = [
        (f"CHAIN{step}", "2024-01-01", f"CHAIN{step + 1}") for step in range(17)
    ] + [
        ("ONE", "2024-01-01", "CHAIN10"),
        ("ABC", "2024-02-01", "abc"),
        ("ABC", "2024-01-01", "OUTDATED"),
        ("FLAT", "2024-01-01", "FLAT"),
        ("GAPS", "2024-01-01", "LOOP1"),
        ("LOOP1", "2024-01-01", "LOOP2"),
        ("LOOP2", "2024-01-01", "LOOP1"),
        ("ZERO", None, "IGNORED"),
        ("ZZIDX", "2024-01-01", None),
    ]
    rows = [
        (symbol, date and day(date), "split", ratio, None, None)
        for symbol, date, ratio in splits
    ]
    rows += [
        (symbol, date and day(date), "rename", None, None, new_symbol)
        for symbol, date, new_symbol in renames
    ]
    return [
        (index, *row)
        for index, row in enumerate(
            [*rows, ("ABC", day("2024-05-01"), "Split", 9.0, None, "X")]
        )
    ]


def _headlines() -> list[tuple]:
    times = [
        "2001-01-01",
        "2024-01-05 20:59:59.999999",
        "2024-01-05 21:00",
        "2024-01-07",
    ]
    times += ["2024-01-12", "2024-01-15", "2031-01-01", None]
    symbol_lists = [["ABC", "ABC", None, "abc"], [], None, [""]]
    titles = [
        "Acme lifts profit",
        "  ACME  lifts\tprofit ",
        "Acme lifts losses",
        "",
        None,
    ]
    stories = [
        (time and parse_timestamp(time), symbols)
        for time in times
        for symbols in symbol_lists
    ]
    labels = [1, None, -1, 0, 1, 5, 0]
    return [
        (index, *story, titles[index % 5], labels[index % 7])
        for index, story in enumerate(stories)
    ]


def _validation_runs(rng: random.Random) -> list[tuple]:
    def make_rule_results() -> list | None:
        results = [
            ("rule", "close", rng.choice([True, False, False, None]), 1, 0, None)
            for _ in range(3)
        ]
        return rng.choice(
            [results, results, results, results[:1], [None, *results], [], None]
        )

    run_keys = [
        (suite, date, symbol)
        for suite in ("a", "A/é")
        for date in weekdays(8)
        for symbol in ("ABC", "abc", "")
    ]
    stored_at = [parse_timestamp("2024-02-01"), parse_timestamp("2024-02-02")]
    return [
        (index, *rng.choice(run_keys), rng.choice(stored_at), make_rule_results())
        for index in range(90)
    ]


def _trading_days() -> list[tuple]:
    dates = [
        date
        for date in weekdays(280, "2024-01-02")
        if date not in (day("2024-07-04"), day("2025-01-01"))
    ]
    return [
        (date, parse_timestamp(f"{date} 14:30"), parse_timestamp(f"{date} 21:00"))
        for date in dates
    ]
