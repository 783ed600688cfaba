"""Tests for selecting, adjusting and bucketing bars with non-default settings."""

import pytest

from barmill.functions.times import bar_seconds
from barmill.operators.as_of import join_previous_day
from barmill.operators.bars import adjust_prices, select_period, warmup_rows, with_date
from barmill.operators.trades import flag_mispriced, trades_to_bars
from tests.tables import (
    NAN,
    parse_timestamp,
    make_bar,
    day,
    make_df,
    collect_sorted_rows,
    make_trade,
)

DATES = [
    "2023-03-31",
    "2023-04-01",
    "2024-01-01",
    "2024-02-29",
    "2024-03-01",
    "2024-03-27",
    "2024-03-31",
]


@pytest.mark.parametrize(
    ("period", "first"),
    [("max", 0), ("1y", 1), ("ytd", 2), ("1mo", 4), ("5d", 5), ("1d", 6)],
)
def test_select_period_filters_to_lookback_period(spark, period, first):
    source_df = make_df(
        spark,
        "daily_bars",
        [make_bar("AAA", day(date), 1.0) for date in [*DATES, "2024-04-01"]],
    )
    assert collect_sorted_rows(
        select_period(source_df, period, day("2024-03-31")), "date"
    ) == [(day(date),) for date in DATES[first:]]


def test_rejects_invalid_periods_and_bar_sizes(spark):
    with pytest.raises(ValueError, match="a period is"):
        select_period(make_df(spark, "daily_bars", []), "1 year", day("2024-03-31"))
    for size in ("0m", "25h", "2d", "5 minutes"):
        with pytest.raises(ValueError, match="a bar size"):
            bar_seconds(size)


def test_prices_are_scaled_to_adjusted_close(spark):
    schema = "case int, adj_close double, close double, high double, low double, open double, volume bigint"
    closes = [(5.0, 10.0), (NAN, 10.0), (5.0, 0.0), (5.0, None)]
    source_df = make_df(
        spark,
        schema,
        [(case, *pair, 12.0, 8.0, 9.0, 7) for case, pair in enumerate(closes)],
    )
    assert collect_sorted_rows(adjust_prices(source_df)) == [
        (0, 5, 6, 4, 4.5, 7),
        (1, 10, 12, 8, 9, 7),
        (2, 5, None, None, None, 7),
        (3, 5, None, None, None, 7),
    ]
    assert collect_sorted_rows(
        adjust_prices(source_df.drop("adj_close"))
    ) == collect_sorted_rows(source_df.drop("adj_close"))


def test_date_column_is_derived_only_when_missing(spark):
    source_df = make_df(
        spark,
        "datetime timestamp_ntz, date string",
        [(parse_timestamp("2024-03-10 23:59"), "own")],
    )
    assert collect_sorted_rows(with_date(source_df), "date") == [("own",)]
    assert collect_sorted_rows(with_date(source_df.drop("date")), "date") == [
        (day("2024-03-10"),)
    ]


def test_warmup_rows_are_inferred_from_column_names():
    assert warmup_rows(["mom_5d", "mom_120d", "mom_20d", "ema_200", "mom_rank"]) == 120
    assert warmup_rows(["close"]) == 0


def test_buckets_reset_at_midnight_when_interval_does_not_divide_day(spark):
    trades_df = make_df(
        spark,
        "trades",
        [
            make_trade(1, "2024-03-09 23:59", 1.0),
            make_trade(2, "2024-03-10 02:30", 2.0),
        ],
    )
    assert collect_sorted_rows(trades_to_bars(trades_df, "7h"), "datetime") == [
        (parse_timestamp("2024-03-09 21:00"),),
        (parse_timestamp("2024-03-10"),),
    ]


def test_median_of_even_window_averages_middle_prices(spark):
    prices = [100.0, 10.0, 20.0, 16.5, 30.0]
    trades_df = make_df(
        spark,
        "trades",
        [
            make_trade(index, "2024-03-11 15:00", price)
            for index, price in enumerate(prices)
        ],
    )
    flagged_df = flag_mispriced(trades_df, window=2, tolerance=0.125)
    assert collect_sorted_rows(flagged_df, "trade_id", "median_price") == [
        (0, None),
        (1, None),
        (2, 55),
        (3, None),
        (4, 18.25),
    ]


def test_as_of_join_excludes_event_date(spark):
    daily_df = make_df(
        spark,
        "daily_bars",
        [make_bar("AAA", day(date), float(index)) for index, date in enumerate(DATES)],
    )
    times = [
        "2024-03-01 00:00",
        "2024-03-01 23:59:59.999999",
        "2024-03-02 00:00",
        "2030-01-01",
    ]
    events_df = make_df(
        spark,
        "trades",
        [make_trade(index, time, 1.0) for index, time in enumerate(times)],
    )
    joined_df = join_previous_day(events_df, daily_df, "traded_at")
    assert collect_sorted_rows(joined_df, "trade_id", "close") == [
        (0, 3),
        (1, 3),
        (2, 4),
        (3, 6),
    ]
