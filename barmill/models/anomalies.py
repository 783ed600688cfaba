"""Anomaly detection for daily bars.

Features are normalized by each symbol's recent range and volume, so one model serves all symbols. The score is
the Mahalanobis distance from the normal bars. It detects anomalies that range checks miss: a tenfold price, a close
far from the bar's open, or a large move on no volume.
"""

import numpy as np
from pyspark.sql import DataFrame

from barmill.functions.sql import double, with_exprs
from barmill.functions.windows import Ewm, lag
from barmill.models.linear import LinearModel, Moments, compute_moments_by_group
from barmill.models.registry import ModelRegistry
from barmill.operators.series import Indicator, add_indicators

MODEL_NAME = "bar_anomalies"

_CLOSE, _HIGH, _LOW, _OPEN = (
    f"ln(greatest({price}, 1e-9))" for price in ("close", "high", "low", "open")
)
_LOG_VOLUME = "log1p(greatest(volume, 0))"
# Smooth, cap and floor the baseline daily range, so one bad bar barely moves it and a trading halt cannot zero it.
_HABIT_ALPHA = 0.05
_RANGE_CAP = 0.15
_RANGE_FLOOR = 0.002
# Measure the opening gap from the median of the last five closes if the previous close is over 5x off that median.
_REFERENCE_LEVEL = "IF(abs(_previous - _median) > ln(5), _median, _previous)"
_RANGE_SCALE = f"(_usual_range + {double(_RANGE_FLOOR)})"
ANOMALY_FEATURES = {
    "gap": f"({_OPEN} - coalesce({_REFERENCE_LEVEL}, {_OPEN})) / {_RANGE_SCALE}",
    "body": f"({_CLOSE} - {_OPEN}) / {_RANGE_SCALE}",
    "upper_wick": f"({_HIGH} - greatest({_OPEN}, {_CLOSE})) / {_RANGE_SCALE}",
    "lower_wick": f"(least({_OPEN}, {_CLOSE}) - {_LOW}) / {_RANGE_SCALE}",
    "activity": f"{_LOG_VOLUME} - _usual_volume",
}
_REFITS = 2
_TRIM_DISTANCE = 5.0
_MIN_VARIANCE = 1e-4


def compute_anomaly_features(bars: DataFrame) -> DataFrame:
    """Compute ``ANOMALY_FEATURES`` for each complete daily bar, without look-ahead."""
    baselines = {
        "_usual_range": Ewm(
            f"least(abs({_HIGH} - {_LOW}), {double(_RANGE_CAP)})", _HABIT_ALPHA
        ),
        "_usual_volume": Ewm(_LOG_VOLUME, _HABIT_ALPHA),
    }
    lagged_closes = ", ".join(lag(_CLOSE, offset) for offset in range(1, 6))
    median = (
        f"IF({lag(_CLOSE, 5)} IS NULL, NULL, sort_array(array({lagged_closes}))[2])"
    )
    lag_exprs = {"_previous": lag(_CLOSE), "_median": median}
    features = add_indicators(
        bars, Indicator(lag_exprs, [baselines, ANOMALY_FEATURES], lookback=5)
    )
    return features.selectExpr("symbol", "date", *ANOMALY_FEATURES)


def train_anomaly_model(
    features: DataFrame, registry: ModelRegistry, tolerance: float = 4.0
) -> int:
    """Fit and register the mean and covariance of the normal bars, along with the anomaly score threshold.

    The training data contains anomalies, so each fit excludes the outliers found by the previous one.
    The threshold is ``tolerance`` times the typical score of the normal bars, regardless of the number of outliers.
    """
    distance = (
        f"greatest({', '.join(f'abs({feature})' for feature in ANOMALY_FEATURES)})"
    )
    for _ in range(_REFITS):
        inlier_moments = compute_moments_by_group(
            features.filter(f"{distance} <= {double(_TRIM_DISTANCE)}"),
            list(ANOMALY_FEATURES),
        )
        moments = sum(
            inlier_moments.values(), Moments.of_nothing(list(ANOMALY_FEATURES))
        )
        covariance = moments.covariance + _MIN_VARIANCE * np.eye(len(ANOMALY_FEATURES))
        model = {
            "traits": list(ANOMALY_FEATURES),
            "means": moments.means.tolist(),
            "covariance": covariance.tolist(),
        }
        distance = _mahalanobis_distance(model)
    typical_score = float(
        np.sqrt(np.trace(np.linalg.solve(covariance, moments.covariance)))
    )
    version = registry.register(
        MODEL_NAME,
        model | {"threshold": max(tolerance * typical_score, _TRIM_DISTANCE)},
    )
    registry.log_metrics(
        MODEL_NAME, version, {"bars": features.count(), "normal_bars": moments.count}
    )
    return version


def score_anomalies(
    features: DataFrame, registry: ModelRegistry, version: int | None = None
) -> DataFrame:
    """Return each bar's ``score``, ``is_anomaly`` flag and feature with the top absolute z-score (``oddest_trait``)."""
    model = registry.load(MODEL_NAME, version)
    feature_stats = zip(
        model["traits"], model["means"], np.sqrt(np.diag(model["covariance"]))
    )
    z_scores = ", ".join(
        f"struct(abs({feature} - {double(mean)}) / {double(stddev)} AS distance, '{feature}' AS trait)"
        for feature, mean, stddev in feature_stats
    )
    return with_exprs(features, {"score": _mahalanobis_distance(model)}).selectExpr(
        "symbol",
        "date",
        "score",
        f"score > {double(model['threshold'])} AS is_anomaly",
        f"greatest({z_scores}).trait AS oddest_trait",
    )


def _mahalanobis_distance(model: dict) -> str:
    whitening = np.linalg.inv(np.linalg.cholesky(model["covariance"]))
    axes = (
        LinearModel(-row @ model["means"], dict(zip(model["traits"], row)))
        for row in whitening
    )
    return f"sqrt({' + '.join(f'pow({axis.sql}, 2)' for axis in axes)})"
