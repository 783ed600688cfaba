"""Trend and volatility regimes, learned by k-means clustering.

Spark first aggregates all points into grid cells. Multiple initialisations run on that small summary, and the best
is then refined on the full dataset, which takes two or three passes instead of dozens per initialisation.
"""

import numpy as np
from pyspark.sql import DataFrame

from barmill.functions.sql import double, to_aliased_columns, with_exprs
from barmill.functions.windows import ROW_COLUMN, trailing_window
from barmill.models.registry import ModelRegistry
from barmill.operators.series import Indicator, add_indicators

MODEL_NAME = "regimes"
_FEATURE_COLUMNS = ("trend", "volatility")
# Cell width grows with distance from the mean, so even a trillion points occupy fewer than 500 cells per axis.
_CELLS_PER_DEVIATION = 16
_KMEANS_INIT_RUNS = 16
_CONVERGENCE_THRESHOLD = 0.005


def compute_regime_features(returns: DataFrame, window: int = 20) -> DataFrame:
    """Compute the mean (``trend``) and sample standard deviation (``volatility``) of each full window of returns."""
    frame = trailing_window(window)
    feature_exprs = {
        "trend": f"avg(log_return) {frame}",
        "volatility": f"stddev_samp(log_return) {frame}",
    }
    features = add_indicators(
        returns,
        Indicator(
            feature_exprs,
            [{"is_full": f"{ROW_COLUMN} >= {window}"}],
            lookback=window - 1,
        ),
    )
    return features.filter("is_full").selectExpr("symbol", "date", *_FEATURE_COLUMNS)


def fit_regimes(
    features: DataFrame, registry: ModelRegistry, num_regimes: int = 4, seed: int = 0
) -> int:
    """Fit and register the feature scaling and the centroids, sorted by ascending volatility. Return the version."""
    stat_exprs = (
        f"coalesce({statistic}({column}), 0D)"
        for statistic in ("avg", "stddev_pop")
        for column in _FEATURE_COLUMNS
    )
    means, stddevs = np.reshape(
        features.selectExpr(*stat_exprs).first(), (2, -1)
    ).tolist()
    scaling = {"means": means, "deviations": [stddev or 1.0 for stddev in stddevs]}
    scaled_df = _standardise(features, scaling)

    cell_key = ", ".join(
        f"floor(asinh({column}) * {_CELLS_PER_DEVIATION})" for column in ("_x", "_y")
    )
    grid = scaled_df.groupBy(*to_aliased_columns(cell=f"struct({cell_key})")).agg(
        *to_aliased_columns(x="avg(_x)", y="avg(_y)", n="count(1)")
    )
    summary = np.array([row[1:] for row in sorted(grid.collect())] or [(0.0, 0.0, 1.0)])
    rng = np.random.default_rng(seed)
    runs = (
        _weighted_k_means(summary[:, :2], summary[:, 2], num_regimes, rng)
        for _ in range(_KMEANS_INIT_RUNS)
    )
    _, centroids = min(runs, key=lambda run: run[0])
    return registry.register(
        MODEL_NAME,
        scaling | {"centres": _refine_centroids(scaled_df, centroids).tolist()},
    )


def assign_regimes(
    features: DataFrame, registry: ModelRegistry, version: int | None = None
) -> DataFrame:
    """Add a ``regime`` column with the index of the registered model's nearest centroid."""
    model = registry.load(MODEL_NAME, version)
    return _standardise(features, model).selectExpr(
        *features.columns, f"{_nearest_centroid(model['centres'])} AS regime"
    )


def _standardise(features: DataFrame, scaling: dict) -> DataFrame:
    column_stats = zip(
        ("_x", "_y"), _FEATURE_COLUMNS, scaling["means"], scaling["deviations"]
    )
    scaled_exprs = {
        alias: f"({column} - {double(mean)}) / {double(stddev)}"
        for alias, column, mean, stddev in column_stats
    }
    return with_exprs(features, scaled_exprs)


def _nearest_centroid(centroids: np.ndarray | list) -> str:
    distances = ", ".join(
        f"pow(_x - {double(x)}, 2) + pow(_y - {double(y)}, 2)" for x, y in centroids
    )
    return f"INT(array_position(array({distances}), array_min(array({distances}))) - 1)"


def _refine_centroids(scaled_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm until almost no points are reassigned. Every iteration lowers the cost."""
    prev_centroids = None
    while True:
        is_reassigned = (
            "true"
            if prev_centroids is None
            else f"{_nearest_centroid(prev_centroids)} != {_nearest_centroid(centroids)}"
        )
        aggregates = to_aliased_columns(
            x="avg(_x)",
            y="avg(_y)",
            points="count(1)",
            moved=f"count_if({is_reassigned})",
        )
        rows = (
            scaled_df.groupBy(*to_aliased_columns(regime=_nearest_centroid(centroids)))
            .agg(*aggregates)
            .collect()
        )
        if prev_centroids is not None and sum(
            row.moved for row in rows
        ) <= _CONVERGENCE_THRESHOLD * sum(row.points for row in rows):
            break
        prev_centroids = centroids
        centroids = centroids.copy()
        for row in rows:
            centroids[row.regime] = row.x, row.y
    # ``centroids`` now holds the means of the clusters defined by ``prev_centroids``.
    return prev_centroids[np.argsort(centroids[:, 1], kind="stable")]


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means once with k-means++ initialisation, and return the cost and centroids."""

    def compute_squared_distances(centroids: np.ndarray) -> np.ndarray:
        return (points[:, 0] - centroids[:, :1]) ** 2 + (
            points[:, 1] - centroids[:, 1:]
        ) ** 2

    centroids, sampling_weights = np.empty((0, 2)), weights
    while len(centroids) < num_clusters and sampling_weights.any():
        centroids = np.vstack(
            [
                centroids,
                points[
                    rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )
        sampling_weights = weights * compute_squared_distances(centroids).min(axis=0)
    cost = np.inf
    while True:
        squared_distances = compute_squared_distances(centroids)
        prev_cost, cost, labels = (
            cost,
            float(weights @ squared_distances.min(axis=0)),
            squared_distances.argmin(axis=0),
        )
        if not cost < prev_cost:
            return cost, centroids
        cluster_weights, *sums = (
            np.bincount(labels, weights * values, len(centroids))
            for values in (1, *points.T)
        )
        centroids[cluster_weights > 0] = (
            np.transpose(sums)[cluster_weights > 0]
            / cluster_weights[cluster_weights > 0, None]
        )
