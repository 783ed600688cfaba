"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from barmill import add_features, add_indicators, evaluate, indicators
from barmill.catalogue import all_queries
from barmill.operators.bars import select_complete_bars, select_period, select_symbols
from barmill.plans.features import build_features_from_raw_bars
from barmill.quality.suites import legacy_feature_suite
from barmill.session import session_settings
from barmill.sources.tables import load
from tests.tables import (
    day,
    make_five_minute_bars,
    make_df,
    collect_sorted_rows,
    random_walk,
)

LAZY_QUERIES = (
    *(
        "momentum",
        "ema_pair",
        "macd",
        "rolling_means",
        "indicator_parameter_sweep",
        "trade_price_ewm",
    ),
    *(
        "second_bar_indicators",
        "flatten_headers",
        "unpivot_vendor_frames",
        "daily_bars_from_trades",
    ),
    *(
        "adjust_for_splits",
        "fill_missing_sessions",
        "features_as_of_trades",
        "fetch_coverage",
        "rolling_beta",
    ),
    *(
        "missing_session_gaps",
        "reconcile_intraday_with_daily",
        "momentum_ranks",
        "daily_news_features",
    ),
)


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count(operator, plan_text):
    return len(re.findall(rf"^\(\d+\) {operator}$", plan_text, re.MULTILINE))


def test_all_features_use_one_shuffle_and_two_sorts(spark, small_dir, plan):
    plan_text = plan(add_features(load(spark, small_dir, "daily_bars")))
    assert (
        count("Exchange", plan_text),
        count("Sort", plan_text),
        count("Window", plan_text),
    ) == (1, 2, 5)


def test_inline_curation_adds_no_shuffle(spark, small_dir, plan):
    plan_text = plan(build_features_from_raw_bars(load(spark, small_dir, "daily_bars")))
    assert (
        count("Exchange", plan_text),
        count("Sort", plan_text),
        count("Window", plan_text),
    ) == (1, 2, 5)


def test_partial_aggregation_deduplicates_before_shuffle(spark, plan):
    duplicates_df = spark.range(600_000).selectExpr(
        "'AAA' AS symbol", "DATE '2024-01-01' + INT(id % 2) AS date", "1D AS close"
    )
    result = add_indicators(
        select_complete_bars(duplicates_df), indicators.momentum([1])
    )
    plan_text = plan(result)
    assert plan_text.index("partial_collect_set") < plan_text.index("hashpartitioning")
    assert collect_sorted_rows(result, "mom_1d") == [(None,), (0,)]


def test_segmented_series_computes_input_and_windows_once(spark, plan, tiny_segments):
    source_df = make_df(
        spark, "intraday_bars", make_five_minute_bars("HOT", random_walk(3000))
    ).distinct()
    assert "LocalTableScan" not in plan(add_indicators(source_df, indicators.ema()))
    # The only window left in the plan carries RSI state across segments, using their final values.
    assert (
        count("Window", plan(add_indicators(source_df, indicators.wilder_rsi()))) == 1
    )


def test_only_trades_with_unlisted_symbols_are_shuffled(spark, small_dir, plan):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_text = plan(all_queries()["unknown_symbols"](spark, small_dir))
    assert "BroadcastHashJoin LeftSemi" in plan_text
    assert plan_text.index("Join type: LeftSemi") < plan_text.index("hashpartitioning")


def test_very_different_spans_still_share_a_sort(spark, small_dir, plan):
    assert (
        count(
            "Sort", plan(all_queries()["indicator_parameter_sweep"](spark, small_dir))
        )
        == 2
    )


def test_suite_scans_table_once_with_column_pruning(spark, small_dir, plan):
    plan_text = plan(
        evaluate(load(spark, small_dir, "daily_bars"), legacy_feature_suite())
    )
    assert re.findall(r"ReadSchema: (.*)", plan_text) == [
        "struct<symbol:string,date:date>"
    ]
    assert count("Exchange", plan_text) == 1


def test_momentum_prunes_unused_columns(spark, small_dir, plan):
    plan_text = plan(all_queries()["momentum"](spark, small_dir))
    assert "ReadSchema: struct<symbol:string,date:date,close:double>" in plan_text


def test_symbol_and_period_filters_are_pushed_down(spark, small_dir, plan):
    filtered_df = select_symbols(load(spark, small_dir, "vendor_bars"), ["A", "B"])
    plan_text = plan(select_period(filtered_df, "1y", day("2024-02-29")))
    assert "In(symbol, [A,B])" in plan_text
    assert "GreaterThan(date,2023-02-28)" in plan_text


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_has_no_python_udfs_or_cartesian_products(
    spark, small_dir, plan, tiny_segments, name
):
    assert not re.search(
        r"Python|Pandas|Arrow|Cartesian|NestedLoop",
        plan(all_queries()[name](spark, small_dir)),
    )
