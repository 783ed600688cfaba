"""Tests for parsing vendor headers and reading raw files with different schemas."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barmill.functions.headers import (
    extract_header_field,
    extract_header_ticker,
    parse_header,
)
from barmill.functions.sql import to_aliased_columns
from barmill.sources import raw_files
from barmill.sources.raw_files import RawSchemaError, read_raw_files
from tests.tables import NAN, parse_timestamp, day, make_df, collect_sorted_rows

# Synthetic headers; the last few are deliberately malformed.
HEADER_CASES = [
    ("('Close', 'ABC')", "close", "ABC"),
    ("('Date', '')", "date", None),
    ("Datetime", "datetime", None),
    ("('Adj Close', 'a.B')", "adj close", "a.B"),
    ('("Close",)', "close", None),
    ("( 'Low' ,\"it's\", 'x' , )", "low", "it's"),
    ("('ÉCHANGES', 'É')", "échanges", "É"),
    ("('', 'X')", "", "X"),
    ("(Close, ABC)", "(close, abc)", None),
    ("('Close')", "('close')", None),
    ("('Close',,)", "('close',,)", None),
    ("('Close', 'X')\n", "('close', 'x')\n", None),
    (" High", " high", None),
    ("()", "()", None),
]


@pytest.mark.parametrize(("header", "field", "ticker"), HEADER_CASES)
def test_parses_headers_from_column_names(header, field, ticker):
    assert parse_header(header) == (field, ticker)


def test_parses_headers_from_column_values(spark):
    parsed = make_df(spark, "h string", HEADER_CASES).select(
        "h",
        *to_aliased_columns(
            field=extract_header_field("h"), ticker=extract_header_ticker("h")
        ),
    )
    assert collect_sorted_rows(parsed) == sorted(HEADER_CASES)


def write(folder, name, columns):
    pq.write_table(pa.table(columns), f"{folder}/{name}.parquet")


def test_infers_schemas_from_files(spark, folder):
    time_columns = {
        "nanos": pa.array([parse_timestamp("2024-03-10")], pa.timestamp("ns")),
        "zoned": pa.array([parse_timestamp("2024-03-10")], pa.timestamp("us", "UTC")),
        "plain [copy 1]": pa.array([parse_timestamp("2024-03-10")], pa.timestamp("ms")),
        "number": [1_710_028_800 * 10**9],
        "date": [day("2024-03-10")],
    }
    for name, time_values in time_columns.items():
        write(
            folder,
            name,
            {
                "Date": time_values,
                f"('Close', '{name}')": [1.5],
                f"('Volume', '{name}')": [NAN],
            },
        )
    write(
        folder,
        "other",
        {
            "volume": [7],
            "Adj Close": [NAN],
            "CLOSE": [2],
            "Note": ["x"],
            "date": time_columns["date"],
        },
    )

    result = read_raw_files(spark, folder, symbol="given")
    expected = [
        (name, day("2024-03-10"), 1.5, None, None, None) for name in time_columns
    ]
    assert collect_sorted_rows(
        result, "symbol", "date", "close", "adj_close", "volume", "note"
    ) == sorted([*expected, ("given", day("2024-03-10"), 2.0, None, 7, "x")])
    assert dict(result.dtypes)["volume"] == "bigint"


def test_intraday_timestamps_ignore_session_time_zone(spark, folder):
    timestamp = parse_timestamp("2024-03-10 02:30")
    write(
        folder,
        "a",
        {
            "Datetime": pa.array([timestamp], pa.timestamp("ns", "UTC")),
            "('Close', 'A')": [1.0],
        },
    )
    write(
        folder,
        "b",
        {
            "Datetime": pa.array([timestamp], pa.timestamp("us", "UTC")),
            "('Close', 'B')": [1.0],
        },
    )
    assert collect_sorted_rows(read_raw_files(spark, folder)) == [
        ("A", timestamp, 1.0),
        ("B", timestamp, 1.0),
    ]


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ({"('Close', 'A')": [1.0]}, "no date or datetime"),
        ({"Date": [0], "('Open', 'A')": [1.0]}, "no close"),
        ({"Date": [0], "Close": [1.0]}, "no symbol"),
        ({"Date": [0], "('Close', 'A')": [1.0], "('Close', 'B')": [1.0]}, "same name"),
    ],
)
def test_schema_error_includes_file_name(spark, folder, columns, complaint):
    write(folder, "good", {"Date": [0], "('Close', 'A')": [1.0]})
    write(folder, "unusable", columns)
    with pytest.raises(RawSchemaError, match=f"unusable.parquet: .*{complaint}"):
        read_raw_files(spark, folder)


def test_rejects_mixed_daily_and_intraday_files(spark, folder):
    for time_column in ("Date", "Datetime"):
        write(folder, time_column, {time_column: [0], "('Close', 'A')": [1.0]})
    with pytest.raises(RawSchemaError, match="both daily and intraday"):
        read_raw_files(spark, folder)


def test_rejects_empty_directory(spark, folder):
    with pytest.raises(RawSchemaError, match="no raw files"):
        read_raw_files(spark, folder)


def test_single_schema_directories_are_read_by_directory_path(spark, folder):
    for name, header in (("a b", "Close"), ("a b/é%20", "close")):
        Path(folder, name).mkdir()
        for index in range(3):
            write(
                f"{folder}/{name}",
                f"file-{index}",
                {"symbol": [name], "Date": [0], header: [float(index)]},
            )
    assert not any(
        "file-" in str(selection)
        for _, selection in raw_files._group_files_by_schema(spark, folder)
    )
    expected = [(name, close) for name in ("a b", "a b/é%20") for close in range(3)]
    assert (
        collect_sorted_rows(read_raw_files(spark, folder), "symbol", "close")
        == expected
    )
