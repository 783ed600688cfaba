"""Return correlations and clustering within peer groups."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barmill.functions.sql import to_aliased_columns
from barmill.operators.bars import collect_return_histories
from barmill.operators.graph import connected_components
from barmill.operators.tiles import (
    Comparison,
    compare_within_groups,
    build_returns_matrix,
)
from barmill.session import pickle_module_by_value
from barmill.sources.scratch import Workspace, materialize

pickle_module_by_value(__name__)

# Below this fraction of the sum of squares, catastrophic cancellation makes a variance from raw sums unreliable.
_CANCELLATION_LIMIT = 1e-4


def correlate_peers(
    returns: DataFrame,
    instruments: DataFrame,
    least_days: int = 60,
    block_size: int = 256,
) -> DataFrame:
    """Compute the Pearson ``correlation`` of each pair of peers over their ``shared_days``.

    The correlation is null if either series is constant on those days.
    """
    schema = "symbol_a string, symbol_b string, peer_group bigint, shared_days bigint, correlation double"
    compare = partial(_find_correlated_pairs, least_days=least_days)
    return _compare_peers(
        collect_return_histories(returns), instruments, compare, schema, block_size
    )


def cluster_peers(
    returns: DataFrame,
    instruments: DataFrame,
    threshold: float = 0.6,
    least_days: int = 60,
    block_size: int = 256,
) -> DataFrame:
    """Cluster peers into connected components, using correlations of at least ``threshold`` as edges.

    Every symbol with a return is labelled with its cluster's smallest symbol and size. Each tile emits only a
    spanning forest of its edges, to avoid shuffling all correlated pairs.
    """
    compare = partial(_find_spanning_edges, least_days=least_days, threshold=threshold)
    with Workspace() as work:
        histories = work.table(collect_return_histories(returns), "histories")
        edges = _compare_peers(
            histories, instruments, compare, "a string, b string", block_size
        )
        components = connected_components(edges)
        symbols = materialize(histories.select("symbol"), "symbols")
    sizes = components.groupBy(*to_aliased_columns(cluster_symbol="component")).agg(
        *to_aliased_columns(others="count(1)")
    )
    labelled = symbols.join(
        components.withColumnRenamed("node", "symbol"), "symbol", "left"
    ).selectExpr("symbol", "coalesce(component, symbol) AS cluster_symbol")
    return labelled.join(sizes, "cluster_symbol", "left").selectExpr(
        "symbol", "cluster_symbol", "coalesce(others, 0) + 1 AS cluster_size"
    )


def _compare_peers(
    histories: DataFrame,
    instruments: DataFrame,
    compare: Comparison,
    schema: str,
    block_size: int,
) -> DataFrame:
    members = instruments.filter("peer_group IS NOT NULL").select(
        "symbol", "peer_group"
    )
    return compare_within_groups(
        members, ["peer_group"], histories, compare, schema, block_size
    )


def _stable_correlation(x: np.ndarray, y: np.ndarray) -> float:
    both_present = ~np.isnan(x + y)
    x, y = x[both_present], y[both_present]
    if np.ptp(x) == 0 or np.ptp(y) == 0:
        return np.nan
    return np.corrcoef(x - x[0], y - y[0])[0, 1]


def _pairwise_correlations(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, least_days: int
) -> tuple[np.ndarray, ...]:
    """Return the lower and higher row index, shared day count and correlation of pairs with enough shared days."""
    returns = build_returns_matrix(tile, absent=np.nan)
    present = (~np.isnan(returns)).astype(float)
    values = np.nan_to_num(returns)
    pair_mask = present[left] @ present[right].T >= max(least_days, 1)
    if np.array_equal(left, right):
        pair_mask = np.triu(pair_mask, 1)

    def pairwise_dot(left_matrix: np.ndarray, right_matrix: np.ndarray) -> np.ndarray:
        return (left_matrix[left] @ right_matrix[right].T)[pair_mask]

    shared_days = pairwise_dot(present, present)
    sum_x = pairwise_dot(values, present)
    sum_y = pairwise_dot(present, values)
    sum_sq_x = pairwise_dot(values**2, present)
    sum_sq_y = pairwise_dot(present, values**2)
    sum_sq_dev_x = sum_sq_x - sum_x**2 / shared_days
    sum_sq_dev_y = sum_sq_y - sum_y**2 / shared_days
    with np.errstate(divide="ignore", invalid="ignore"):
        correlation = (
            pairwise_dot(values, values) - sum_x * sum_y / shared_days
        ) / np.sqrt(sum_sq_dev_x * sum_sq_dev_y)

    a, b = (side[index] for side, index in zip((left, right), np.nonzero(pair_mask)))
    unstable = (sum_sq_dev_x < _CANCELLATION_LIMIT * sum_sq_x) | (
        sum_sq_dev_y < _CANCELLATION_LIMIT * sum_sq_y
    )
    for pair in np.flatnonzero(unstable):
        correlation[pair] = _stable_correlation(returns[a[pair]], returns[b[pair]])
    return (
        np.minimum(a, b),
        np.maximum(a, b),
        shared_days.astype(np.int64),
        np.clip(correlation, -1, 1),
    )


def _find_correlated_pairs(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, least_days: int
) -> pa.Table:
    a, b, shared_days, correlation = _pairwise_correlations(
        tile, left, right, least_days
    )
    return pa.table(
        {
            "symbol_a": tile["symbol"].take(a),
            "symbol_b": tile["symbol"].take(b),
            "peer_group": tile["peer_group"].take(a),
            "shared_days": shared_days,
            "correlation": pa.array(correlation, mask=np.isnan(correlation)),
        }
    )


def _find_spanning_edges(
    tile: pa.Table,
    left: np.ndarray,
    right: np.ndarray,
    least_days: int,
    threshold: float,
) -> pa.Table:
    """Return edges from each symbol to the smallest symbol of its connected component within the tile."""
    a, b, _, correlation = _pairwise_correlations(tile, left, right, least_days)
    a = a[correlation >= threshold]
    b = b[correlation >= threshold]
    labels = np.arange(len(tile))
    while (labels[a] != labels[b]).any():
        np.minimum.at(labels, a, labels[b])
        np.minimum.at(labels, b, labels[a])
        labels = labels[labels]
    non_root_nodes = np.flatnonzero(labels != np.arange(len(tile)))
    return pa.table(
        {
            "a": tile["symbol"].take(non_root_nodes),
            "b": tile["symbol"].take(labels[non_root_nodes]),
        }
    )
