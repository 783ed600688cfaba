"""Tests that compare approximate and blockwise computations with exact results."""

import numpy as np
import pandas as pd
import pytest

from barmill import evaluate
from barmill.operators.bars import RETURN_LIMIT, compute_log_returns
from barmill.plans.features import build_features_from_raw_bars
from barmill.quality import feed_monitors, profiles
from barmill.quality import queries as quality_queries
from barmill.quality.rules import Suite
from barmill.research import peers, similarity
from barmill.research import queries as research_queries
from barmill.sources.tables import load
from barmill.sql_definitions import load_sql_definition
from tests import brute_force
from tests.comparison import assert_same_rows, run_sql
from tests.tables import (
    bars,
    make_df,
    collect_sorted_rows,
    make_trade,
    random_walk,
    write_tables,
)


def assert_quantile(values, probability, estimate, slack):
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (probability + slack) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - slack) * len(values) - 1


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_rule_bounds_are_within_tolerance(spark, data_dir):
    exact = brute_force.load_complete_bars(data_dir)
    actual_rows = collect_sorted_rows(
        quality_queries.approx_rule_bounds(spark, data_dir)
    )
    assert len(actual_rows) == 3
    for feature, count, *bounds in actual_rows:
        assert count == exact[feature].count()
        for probability, bound in zip((0.005, 0.5, 0.995), bounds):
            assert_quantile(exact[feature].dropna(), probability, bound, slack=0.001)


def test_proposed_bounds_can_be_evaluated_as_suite(spark, small_dir):
    features_df = build_features_from_raw_bars(load(spark, small_dir, "daily_bars"))
    suite = profiles.bounds_as_suite(
        profiles.propose_bounds(features_df, ["mom_5d"], tail=0.05), "ranges"
    )
    results_df = evaluate(features_df, Suite.from_json(suite.to_json()), keys=())
    assert collect_sorted_rows(results_df, "unexpected_percent") == [
        (pytest.approx(10, abs=0.2),)
    ]


def test_approx_trade_quantiles_are_within_tolerance(spark, data_dir):
    trades = run_sql(load_sql_definition("valid_trades"), data_dir).to_pandas()
    trades_by_symbol_date = trades.groupby(["symbol", trades.traded_at.dt.date])
    actual_rows = collect_sorted_rows(
        quality_queries.approx_trade_quantiles(spark, data_dir)
    )
    assert len(actual_rows) == len(trades_by_symbol_date)
    for symbol, date, count, *prices, delay in actual_rows:
        daily_trades = trades_by_symbol_date.get_group((symbol, date))
        assert count == len(daily_trades)
        for probability, price in zip((0.05, 0.5, 0.95), prices):
            assert_quantile(daily_trades.price, probability, price, slack=0.005)
        assert_quantile(
            (daily_trades.reported_at - daily_trades.traded_at)
            / pd.Timedelta(seconds=1),
            0.99,
            delay,
            slack=0.005,
        )


def test_approx_distinct_coverage_is_within_tolerance(spark, data_dir):
    trades = pd.read_parquet(f"{data_dir}/trades.parquet")
    dates = trades.reported_at.dt.date
    actual_rows = collect_sorted_rows(
        quality_queries.approx_distinct_coverage(spark, data_dir)
    )
    assert len(actual_rows) == dates.nunique()
    for date, count, *estimates in actual_rows:
        daily_trades = trades[dates == date]
        exact_counts = [
            daily_trades.trade_id.nunique(),
            daily_trades.symbol.nunique(),
            trades.symbol[dates <= date].nunique(),
        ]
        assert count == len(daily_trades)
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_cumulative_coverage_updates_incrementally(spark, folder):
    for date, symbols in (
        ("2025-01-02", "AB"),
        ("2025-01-03", "X"),
        ("2025-01-03", "BC"),
    ):
        rows = [
            make_trade(ord(symbol), f"{date} 15:00", 1.0, symbol) for symbol in symbols
        ]
        feed_monitors.store_daily_summaries(make_df(spark, "trades", rows), folder)
    coverage_df = feed_monitors.estimate_cumulative_coverage(spark, folder)
    assert collect_sorted_rows(coverage_df, "distinct_symbols", "symbols_to_date") == [
        (2, 2),
        (2, 3),
    ]


def assert_neighbours(actual_rows, data_dir):
    returns_matrix = brute_force.build_returns_matrix(data_dir)
    unit_vectors = returns_matrix.div(
        np.linalg.norm(returns_matrix, axis=1), axis=0
    ).dropna()
    cosine_similarities = (unit_vectors @ unit_vectors.T).round(12)
    expected_pairs = set()
    for symbol, row in cosine_similarities.iterrows():
        nearest_neighbours = (
            row[row >= 0.7].drop(symbol).sort_values(ascending=False, kind="stable")[:5]
        )
        expected_pairs |= {
            (symbol, neighbour) for neighbour in nearest_neighbours.index
        }
    assert len(expected_pairs) > 50
    assert (
        len(expected_pairs - {row[:2] for row in actual_rows})
        <= len(expected_pairs) / 10
    )
    assert pd.Series([row[0] for row in actual_rows]).value_counts().max() <= 5
    for symbol, neighbour, score in actual_rows:
        assert symbol != neighbour
        assert (
            0.7
            <= score
            == pytest.approx(cosine_similarities[symbol][neighbour], abs=1e-11)
        )


def test_approx_similar_symbols_meets_recall_target(spark, large_dir):
    assert_neighbours(
        collect_sorted_rows(research_queries.approx_similar_symbols(spark, large_dir)),
        large_dir,
    )


def test_similar_symbols_maintains_recall_with_large_market_lsh_bands(
    spark, large_dir, monkeypatch
):
    selected_buckets = []
    original_promising_buckets = similarity.promising_buckets

    def record_buckets(*args):
        buckets_df = original_promising_buckets(*args)
        selected_buckets.extend(buckets_df.collect())
        return buckets_df

    monkeypatch.setattr(similarity, "promising_buckets", record_buckets)
    returns_df = compute_log_returns(load(spark, large_dir, "daily_bars"), RETURN_LIMIT)
    assert_neighbours(
        collect_sorted_rows(similarity.find_similar_symbols(returns_df, 2024, bits=8)),
        large_dir,
    )
    assert (
        len(selected_buckets)
        < len(brute_force.build_returns_matrix(large_dir))
        * len({row.band for row in selected_buckets})
        / 4
    )


def test_similar_symbols_handles_many_duplicate_and_near_duplicate_series(
    spark, folder
):
    base_closes = np.array(random_walk(80))
    rows = [
        row
        for index in range(40)
        for row in bars(f"COPY{index}", random_walk(80, seed=99))
    ]
    rows += [
        row
        for seed in range(1, 60)
        for row in bars(f"ALIKE{seed}", base_closes * random_walk(80, seed, step=0.002))
    ]
    data_dir = write_tables(
        folder,
        daily_bars=rows + bars("FLAT", [1.0] * 80) + bars("SHORT", base_closes[:60]),
    )
    returns_df = compute_log_returns(load(spark, data_dir, "daily_bars"), RETURN_LIMIT)
    assert_neighbours(
        collect_sorted_rows(
            similarity.find_similar_symbols(returns_df, 2024, bucket_size=4)
        ),
        data_dir,
    )
    assert (
        similarity.find_similar_symbols(returns_df, 2024, threshold=1.0).count()
        == 40 * 5
    )


@pytest.mark.parametrize(
    ("name", "analyse"),
    [
        ("peer_correlations", peers.correlate_peers),
        ("correlation_clusters", peers.cluster_peers),
    ],
)
def test_blockwise_peer_analysis_matches_sql_definition(spark, data_dir, name, analyse):
    returns_df = compute_log_returns(load(spark, data_dir, "daily_bars"))
    blockwise_df = analyse(
        returns_df, load(spark, data_dir, "instruments"), block_size=3
    )
    assert_same_rows(
        blockwise_df.toArrow(), run_sql(load_sql_definition(name), data_dir)
    )


def test_correlation_is_null_for_constant_returns(spark):
    source_df = make_df(
        spark,
        "daily_bars",
        bars("A", 2.0 ** np.arange(70)) + bars("B", random_walk(70)),
    )
    instruments_df = make_df(
        spark, "symbol string, peer_group bigint", [("A", 1), ("B", 1)]
    )
    assert collect_sorted_rows(
        peers.correlate_peers(compute_log_returns(source_df), instruments_df)
    ) == [("A", "B", 1, 69, None)]
