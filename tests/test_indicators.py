"""Tests for indicators, covering reference values, parity with pandas and edge cases."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from barmill import (
    FeatureSpec,
    Series,
    add_features,
    add_indicators,
    curate,
    indicators,
)
from barmill.functions.windows import rolling_covariances
from barmill.operators.series import Indicator
from barmill.plans.features import build_features_from_raw_bars
from tests.comparison import assert_same_rows
from tests.tables import (
    NAN,
    make_bar,
    bars,
    day,
    make_df,
    to_sorted_pandas,
    collect_sorted_rows,
    random_walk,
)


def make_daily_bars_df(spark, rows):
    return make_df(spark, "daily_bars", rows)


@pytest.fixture(scope="module")
def uptrend(spark):
    """Return features for 252 calendar days with the close rising by 0.5 each day."""
    rows = [
        make_bar("AAA", day("2024-01-02") + dt.timedelta(index), 100 + index / 2)
        for index in range(252)
    ]
    return to_sorted_pandas(add_features(make_daily_bars_df(spark, rows)), "date")


def test_uptrend_features_match_reference_values(uptrend):
    columns = [
        "mom_5d",
        "mom_20d",
        "ema_9",
        "ema_20",
        "atr_14d",
        "rsi_14d",
        "macd_line",
        "macd_signal",
    ]
    expected = {
        0: [NAN, NAN, 100, 100, NAN, NAN, 0, 0],
        1: [NAN, NAN, 100.277778, 100.2625, NAN, NAN, 0.011218, 0.006232],
        13: [0.024038, NAN, 104.822026, 104.037626, 2.065, 100, 0.633723, 0.411957],
        20: [0.023256, 0.1, 108.097747, 106.712295, 2.135, 100, 1.221232, 0.911602],
        251: [0.011211, 0.046404, 223.5, 220.75, 4.445, 100, 3.5, 3.499999],
    }
    assert_allclose(
        uptrend.loc[list(expected), columns], list(expected.values()), rtol=0, atol=1e-6
    )


def test_nulls_occur_only_in_warmup_and_row_count_is_preserved(uptrend):
    null_counts = uptrend.isna().sum()
    assert null_counts[null_counts > 0].to_dict() == {
        "mom_5d": 5,
        "mom_10d": 10,
        "mom_20d": 20,
        "atr_14d": 13,
        "rsi_14d": 13,
    }
    assert len(uptrend) == 252
    assert uptrend.is_month_end.sum() == 9
    assert (uptrend.atr_14d.dropna() > 0).all()
    assert (uptrend.rsi_14d.dropna() == 100).all()


def test_emas_start_exactly_at_first_close(uptrend):
    assert uptrend.loc[
        0, ["ema_9", "ema_20", "macd_line", "macd_signal", "macd_hist"]
    ].tolist() == [100, 100, 0, 0, 0]


@pytest.mark.parametrize("recursive", [False, True])
def test_emas_match_pandas_across_blocks(spark, recursive):
    closes = pd.Series(random_walk(10_000)).mask(
        lambda series: (series.index % 97 < 2) | (series.index // 1500 == 3)
    )
    alphas = {
        f"mean_{index}": alpha
        for index, alpha in enumerate([1, 0.999, 0.5, 0.2, 2 / 27, 0.01, 0.0005])
    }
    emas = (
        indicators.exponential_mean("close", alpha, name, recursive)
        for name, alpha in alphas.items()
    )
    result = to_sorted_pandas(
        add_indicators(
            make_daily_bars_df(spark, bars("AAA", closes, "1980-01-01")), *emas
        ),
        "date",
    )
    for name, alpha in alphas.items():
        expected = (
            closes.ewm(alpha=alpha, adjust=not recursive, ignore_na=True)
            .mean()
            .where(closes.notna())
        )
        assert_allclose(result[name], expected, rtol=1e-11, err_msg=name)


def test_emas_of_columns_with_different_null_patterns_can_be_combined(spark):
    rows = [
        (*row[:-1], None if index % 3 else index)
        for index, row in enumerate(bars("AAA", random_walk(4000)))
    ]
    emas = indicators.ema([9]), indicators.exponential_mean(
        "volume", 0.2, "usual_volume"
    )
    result = to_sorted_pandas(
        add_indicators(make_daily_bars_df(spark, rows), *emas), "date"
    )
    assert_allclose(result.ema_9, result.close.ewm(span=9).mean(), rtol=1e-12)
    assert_allclose(
        result.usual_volume.dropna(),
        result.volume.dropna().ewm(alpha=0.2).mean(),
        rtol=1e-12,
    )


@pytest.mark.parametrize("level", [1e-100, 1e300])
def test_ema_is_numerically_stable_at_extreme_magnitudes(spark, level):
    result = to_sorted_pandas(
        add_indicators(
            make_daily_bars_df(spark, bars("AAA", [level] * 2100)), indicators.ema([7])
        ),
        "date",
    )
    assert_allclose(result.ema_7, level, rtol=1e-12)


def test_recursive_ema_matches_reference_values(spark):
    closes = [612.702729, 624.809998, 622.140015, 624.219971, 627.909973]
    ema = indicators.exponential_mean("close", 2 / 21, "mean", recursive=True)
    result = to_sorted_pandas(
        add_indicators(make_daily_bars_df(spark, bars("AAA", closes)), ema), "date"
    )
    assert_allclose(
        result["mean"],
        [612.702729, 613.855802, 614.644775, 615.556698, 616.733201],
        rtol=0,
        atol=1e-6,
    )


def test_wilder_rsi_matches_reference_values(spark):
    closes = [623.619995, 624.809998, 622.140015, 624.219971, 627.909973]
    # One gain and one loss seed the average gain and loss with the reference example's starting values.
    gain = 2.2124173168 * 14 * 14 / 13
    loss = 1.0198078692 * 14
    warmup_closes = [closes[0] + loss - gain] * 13 + [closes[0] + loss]
    rsi = to_sorted_pandas(
        curate(make_daily_bars_df(spark, bars("AAA", warmup_closes + closes))), "date"
    ).rsi
    assert_allclose(
        rsi[-5:],
        [68.448737, 69.317680, 64.992697, 66.733989, 69.620970],
        rtol=0,
        atol=1e-5,
    )


def test_curated_indicators_match_pandas(spark):
    result = to_sorted_pandas(
        curate(make_daily_bars_df(spark, bars("AAA", random_walk(3000)))), "date"
    )
    change = result.close.diff().fillna(0)
    avg_gain = (
        change.clip(lower=0).ewm(alpha=1 / 14, adjust=False, min_periods=14).mean()
    )
    avg_loss = (
        (-change).clip(lower=0).ewm(alpha=1 / 14, adjust=False, min_periods=14).mean()
    )
    assert_allclose(result.rsi, 100 * avg_gain / (avg_gain + avg_loss), rtol=1e-11)
    assert_allclose(
        result.ema_20,
        result.close.ewm(span=20, adjust=False, min_periods=20).mean(),
        rtol=1e-12,
    )


def test_wilder_rsi_does_not_underflow_during_long_trading_halt(spark):
    pre_halt_closes = random_walk(50)
    rsi = to_sorted_pandas(
        curate(
            make_daily_bars_df(
                spark,
                bars(
                    "AAA",
                    [*pre_halt_closes, *[pre_halt_closes[-1]] * 12_000, 1.0],
                    "1970-01-01",
                ),
            )
        ),
        "date",
    ).rsi
    assert 0 < rsi[49] < 100
    assert (rsi[49:-1] == rsi[49]).all()
    assert rsi.iloc[-1] == 0


@pytest.mark.parametrize(
    ("closes", "wilder", "simple"),
    [
        ([5.0] * 30, 100, NAN),
        (list(range(30, 0, -1)), 0, 0),
        (list(np.cumsum(random_walk(30))), 100, 100),
    ],
)
def test_rsi_of_constant_and_monotonic_series(spark, closes, wilder, simple):
    after_warmup = to_sorted_pandas(
        build_features_from_raw_bars(make_daily_bars_df(spark, bars("AAA", closes))),
        "date",
    )[13:]
    np.testing.assert_array_equal(after_warmup.rsi, wilder)
    np.testing.assert_array_equal(after_warmup.rsi_14d, simple)


def test_rolling_statistics_match_pandas(spark):
    closes = [
        None if index == 250 else close for index, close in enumerate(random_walk(600))
    ]
    window_sizes = (1, 2, 20, 37, 50, 200)
    means = (indicators.moving_average("close", size) for size in window_sizes)
    covariances = (
        Indicator(layers=rolling_covariances(size, **{f"cov_{size}": ("close", "low")}))
        for size in window_sizes
    )
    result = to_sorted_pandas(
        add_indicators(
            make_daily_bars_df(spark, bars("AAA", closes)), *means, *covariances
        ),
        "date",
    )
    for size in window_sizes:
        assert_allclose(
            result[f"close_sma_{size}"], result.close.rolling(size).mean(), rtol=1e-12
        )
        assert_allclose(
            result[f"cov_{size}"], result.close.rolling(size).cov(result.low), atol=1e-9
        )


def test_month_end_uses_observed_dates_not_calendar(spark):
    dates = ["2024-01-31", "2025-01-05", "2025-03-28", "2025-04-01"]
    flags_df = add_indicators(
        make_daily_bars_df(spark, [make_bar("AAA", day(date), 1.0) for date in dates]),
        indicators.calendar_flags(),
    )
    result = to_sorted_pandas(flags_df, "date")
    assert result.day_of_week.tolist() == [3, 7, 5, 2]
    assert result.is_month_end.tolist() == [0, 1, 1, 1]


def test_feature_spec_sets_column_names_and_input_columns_pass_through(spark):
    source_df = make_daily_bars_df(spark, bars("AAA", random_walk(10))).selectExpr(
        "*", "'x' AS `vendor.note`"
    )
    features_df = add_features(
        source_df, spec=FeatureSpec((3, 200), (2,), 4, 5, (2, 300, 3))
    )
    assert features_df.columns == [
        *source_df.columns,
        *(
            "ema_3",
            "ema_200",
            "mom_2d",
            "atr_4d",
            "rsi_5d",
            "macd_line",
            "macd_signal",
            "macd_hist",
        ),
        *("day_of_week", "month", "is_month_end"),
    ]
    result = to_sorted_pandas(features_df, "date")
    macd_line = result.close.ewm(span=2).mean() - result.close.ewm(span=300).mean()
    assert_allclose(result.macd_signal, macd_line.ewm(span=3).mean(), atol=1e-10)


def test_table_without_symbol_column_is_treated_as_single_series(spark):
    source_df = make_daily_bars_df(spark, bars("AAA", random_walk(40)))
    expected = add_features(curate(source_df)).drop("symbol").toArrow()
    assert_same_rows(add_features(curate(source_df.drop("symbol"))).toArrow(), expected)


def test_series_supports_composite_and_null_partition_keys(spark):
    rows = [(None, 1, 1, 2.0), (None, 1, 2, 3.0), (None, 2, 3, 9.0)]
    source_df = make_df(spark, "venue string, book int, step int, close double", rows)
    result_df = add_indicators(
        source_df, indicators.momentum([1]), series=Series(("venue", "book"), ("step",))
    )
    assert collect_sorted_rows(result_df, "step", "mom_1d") == [
        (1, None),
        (2, 0.5),
        (3, None),
    ]


def test_features_are_independent_of_row_order_and_other_symbols(spark):
    symbol_bars = bars("AAA", random_walk(80))
    single_symbol_df = add_features(curate(make_daily_bars_df(spark, symbol_bars)))
    multi_symbol_df = build_features_from_raw_bars(
        make_daily_bars_df(
            spark,
            symbol_bars[::-1] + bars("BBB", random_walk(90, seed=1)) + symbol_bars[:9],
        ).repartition(5)
    )
    assert_same_rows(
        multi_symbol_df.where("symbol = 'AAA'").toArrow(),
        single_symbol_df.toArrow(),
        tolerance=0,
    )


@pytest.mark.parametrize(
    "make",
    [
        lambda: indicators.ema([0]),
        lambda: indicators.simple_rsi(0),
        lambda: indicators.momentum([5, -2]),
        lambda: indicators.exponential_mean("close", 1.5, "mean"),
    ],
)
def test_rejects_invalid_indicator_parameters(make):
    with pytest.raises(ValueError, match="not"):
        make()


def test_ema_of_constant_series_equals_close_exactly(spark):
    ema_df = add_indicators(
        make_daily_bars_df(spark, bars("FLAT", [100.1] * 1200)), indicators.ema()
    )
    assert set(collect_sorted_rows(ema_df, "ema_9", "ema_20")) == {(100.1, 100.1)}
