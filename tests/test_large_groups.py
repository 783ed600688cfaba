"""Tests for data skew handling: groups too large for one task are split without changing the results."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from barmill import INTRADAY, Series, add_indicators, indicators
from barmill.operators import queries
from barmill.operators.as_of import join_previous_day
from barmill.operators.graph import connected_components, resolve_chains
from barmill.operators.lookups import KEY_ROWS_SETTING, salted_left_join
from barmill.operators.ranks import (
    exact_median,
    with_global_row_number,
    with_rank_counts,
)
from barmill.operators.slices import slice_large_groups
from barmill.plans.features import build_features_from_raw_bars
from barmill.session import session_settings
from barmill.sources.scratch import materialize
from tests.comparison import assert_same_rows
from tests.tables import (
    bars,
    make_five_minute_bars,
    make_df,
    to_sorted_pandas,
    collect_sorted_rows,
    make_trade,
    random_walk,
    write_tables,
)

UNSPLIT = Series(INTRADAY.keys, INTRADAY.order, bounded=True)


def test_skewed_key_is_detected_and_sliced(spark):
    source_df = spark.range(900_000).selectExpr(
        "IF(id % 3 = 0, 'HOT', STRING(id % 1000)) AS symbol", "0 AS time", "id"
    )
    sliced = slice_large_groups(source_df, ["symbol"], ["time", "id"])
    sizes = to_sorted_pandas(
        sliced.sizes().selectExpr("_group.symbol", "_slice", "_size", "_before"),
        "_slice",
    )
    assert set(sizes.symbol) == {"HOT"}
    assert sizes._size.sum() == 300_000
    assert sizes._size.max() < sliced.segment_rows < 100_000
    assert (sizes._before == sizes._size.cumsum() - sizes._size).all()


def test_balanced_groups_are_not_sliced(spark):
    assert (
        slice_large_groups(
            spark.range(200_000).selectExpr("id % 50 AS symbol", "id"),
            ["symbol"],
            ["id"],
        )
        is None
    )


def test_split_series_features_match_unsplit(spark, tiny_segments):
    initial_closes = random_walk(3000)
    closes = [*initial_closes, *[initial_closes[-1]] * 6000, *random_walk(2000, seed=1)]
    source_df = make_df(
        spark,
        "intraday_bars",
        make_five_minute_bars("HOT", closes)
        + make_five_minute_bars("CALM", random_walk(30)),
    )
    split_df = build_features_from_raw_bars(source_df, indicators.bar_number())
    unsplit_df = build_features_from_raw_bars(
        source_df, indicators.bar_number(), series=UNSPLIT
    )
    assert_same_rows(split_df.toArrow(), unsplit_df.toArrow(), 1e-11)


@pytest.mark.parametrize(
    "others", [[], [indicators.shift("close", -7, "later"), indicators.momentum([20])]]
)
def test_split_ema_matches_unsplit_across_long_null_gap(spark, tiny_segments, others):
    closes = [
        *[None] * 300,
        *random_walk(500),
        *[None] * 2000,
        *random_walk(500, seed=1),
    ]
    source_df = make_df(spark, "intraday_bars", make_five_minute_bars(None, closes))
    requested_indicators = indicators.ema([3]), *others
    split, unsplit = (
        add_indicators(source_df, *requested_indicators, series=series).toArrow()
        for series in (INTRADAY, UNSPLIT)
    )
    assert_same_rows(split, unsplit, 1e-12)


def test_split_trade_price_ewm_matches_pandas(spark, folder, tiny_segments):
    prices = pd.Series(random_walk(25_000, step=0.001)).mask(
        lambda prices: prices.index % 97 == 5
    )
    rows = [
        make_trade(trade_id, f"2025-01-02 15:{trade_id // 500:02d}", price)
        for trade_id, price in prices.items()
    ]
    result_df = queries.trade_price_ewm(spark, write_tables(folder, trades=rows))
    assert not any(
        folder in file for file in result_df.inputFiles()
    ), "a split series is read from scratch space"
    actual = to_sorted_pandas(result_df, "trade_id")
    for column, adjust in (("ewm_adjusted", True), ("ewm_recursive", False)):
        expected = (
            prices.ewm(alpha=0.01, adjust=adjust, ignore_na=True)
            .mean()
            .mask(prices.isna())
        )
        assert_allclose(actual[column], expected, rtol=1e-12)


def test_as_of_join_distributes_hot_key_without_broadcast(spark):
    columns = (
        "id",
        "IF(id % 3 = 0, 'HOT', STRING(id % 500)) AS symbol",
        "DATE '2024-02-01' AS day",
    )
    events_df = materialize(spark.range(0, 90_000, 1, 8).selectExpr(*columns), "events")
    # Scale down the AQE skew join thresholds to suit this small dataset.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.maxPartitionBytes": "1m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        joined_df = join_previous_day(
            events_df, make_df(spark, "daily_bars", bars("HOT", [1.0, 2.0])), "day"
        )
        hot_key_rows = to_sorted_pandas(
            joined_df.selectExpr("*", "spark_partition_id() AS task"), "id"
        ).query("symbol == 'HOT'")
    assert (hot_key_rows.close == 2).all()
    # AQE splits a skewed partition into chunks about the size of the non-skewed partitions.
    assert hot_key_rows.task.value_counts().max() <= events_df.count() / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


@pytest.fixture
def tied_values(spark):
    """Return a DataFrame with skewed group sizes in which about half of the values are 0."""
    rng = np.random.default_rng(0)
    groups = rng.choice(["a", "b", "c"], 3001, p=[0.8, 0.197, 0.003]).tolist()
    values = np.where(
        rng.random(3001) < 0.5, 0, rng.normal(1, 1, 3001).round(2)
    ).tolist()
    return make_df(
        spark, "id int, key string, value double", zip(range(3001), groups, values)
    )


def test_rank_counts_match_pandas_with_many_ties(tied_values, tiny_segments):
    result = to_sorted_pandas(
        with_rank_counts(tied_values, ["key"], "value", ["id"]).select(
            "*", "standing.*"
        ),
        "id",
    )
    values = result.groupby("key").value
    assert_allclose(result.below + 1, values.rank("min"))
    assert_allclose(result.below + result.equal, values.rank("max"))
    assert_allclose(result.total, values.transform("size"))


@pytest.mark.parametrize("condition", ["true", "value != 0", "id < 2"])
def test_medians_are_exact(tied_values, tiny_segments, condition):
    filtered_df = tied_values.where(condition)
    expected = to_sorted_pandas(filtered_df, "id").groupby("key").value.median()
    assert_allclose(
        to_sorted_pandas(exact_median(filtered_df, ["key"], "value", ["id"]), "key")[
            "median"
        ],
        expected,
    )


def test_global_row_numbers_are_ordered_across_partitions(tied_values, tiny_segments):
    numbered = (
        with_global_row_number(tied_values, ["value", "id"])
        .selectExpr("*", "spark_partition_id() AS part")
        .toPandas()
    )
    assert numbered.position.tolist() == list(range(1, 3002))
    assert numbered.equals(numbered.sort_values(["value", "id"]))
    assert numbered.part.value_counts().max() < 100


def test_resolves_long_chains_and_excludes_cycles(spark):
    edges = [(node, node + 1) for node in range(70)] + [
        (100, 101),
        (101, 102),
        (102, 101),
        (200, 200),
    ]
    resolved_df = resolve_chains(make_df(spark, "node int, target int", edges))
    assert collect_sorted_rows(resolved_df) == [
        (node, 70, 70 - node) for node in range(70)
    ]


def test_connected_components_of_paths_with_random_node_order(spark):
    paths = np.split(np.random.default_rng(0).permutation(120), [90, 118])
    edges = [(int(a), int(b)) for path in paths for a, b in zip(path, path[1:])]
    expected = sorted(
        (node, path.min()) for path in paths for node in path if node != path.min()
    )
    assert (
        collect_sorted_rows(
            connected_components(make_df(spark, "a int, b int", [*edges, (500, 500)]))
        )
        == expected
    )


@pytest.fixture
def salting_alone(spark):
    """Lower the hot key threshold and disable broadcast joins and AQE, so only salting handles skew."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, {**settings, KEY_ROWS_SETTING: "20"}):
        yield


def test_salted_join_distributes_hot_key_across_partitions(spark, salting_alone):
    edges_df = spark.range(6000).selectExpr(
        "id AS node", "IF(id % 3 = 0, 0, id) AS target"
    )
    lookup_df = spark.range(3000).selectExpr("id AS target", "-id AS onward")
    result = to_sorted_pandas(
        salted_left_join(edges_df, lookup_df, "target", 6000).selectExpr(
            "*", "spark_partition_id() AS task"
        ),
        "node",
    )
    assert result.node.tolist() == list(range(6000))
    assert_allclose(result.onward, -result.target.where(result.target < 3000))
    assert result.query("target == 0").task.value_counts().max() < 500


def test_connected_components_with_high_degree_nodes(spark, salting_alone):
    star_edges = [(leaf, leaf % 3) for leaf in range(3, 600)]
    components_df = connected_components(
        make_df(spark, "a int, b int", [*star_edges, (600, 1), (600, 2)])
    )
    assert collect_sorted_rows(components_df) == [
        (2, 1),
        *((leaf, min(centre, 1)) for leaf, centre in star_edges),
        (600, 1),
    ]
