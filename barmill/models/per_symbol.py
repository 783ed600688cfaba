"""Iterative estimators fitted independently for each symbol.

A daily history is bounded by the number of calendar days, so it is collected into one row and the iteration runs
inside the task, rather than as one Spark job per step.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barmill.operators.bars import collect_return_histories
from barmill.session import pickle_module_by_value

pickle_module_by_value(__name__)

MAX_PERSISTENCE = 0.99
# (alpha, beta) pairs, in thousandths. The search starts on a coarse grid, which is finer where volatility is
# highly persistent, and then runs a greedy local search with two step sizes.
_COARSE_PAIRS = list(product(range(0, 1000, 50), repeat=2))
_PERSISTENT_PAIRS = list(product(range(10, 50, 10), range(900, 990, 10)))
_GRID_STEPS = (10, 2)
_ARROW_TYPES = {"int": pa.int32(), "bigint": pa.int64(), "double": pa.float64()}


def sigma_clip(
    returns: DataFrame, deviations: float = 4, min_returns: int = 30
) -> DataFrame:
    """Compute the mean and standard deviation of each symbol's returns after iteratively removing outliers."""
    histories = collect_return_histories(returns).filter(
        f"size(returns) >= {min_returns}"
    )
    column_types = {
        "rounds": "int",
        "kept": "bigint",
        "removed": "bigint",
        "mean_return": "double",
        "sd_return": "double",
    }
    return _estimate_per_symbol(
        histories, partial(_clip_outliers, deviations=deviations), column_types
    )


def fit_garch(returns: DataFrame, min_returns: int = 250) -> DataFrame:
    """Fit GARCH(1,1) with variance targeting per symbol, reporting its Gaussian ``loss`` and ``next_volatility``."""
    histories = collect_return_histories(returns).filter(
        f"size(returns) >= {min_returns} AND exists(returns, r -> r != 0)"
    )
    column_types = {"return_count": "bigint"} | dict.fromkeys(
        ("alpha", "beta", "loss", "next_volatility"), "double"
    )
    return _estimate_per_symbol(histories, _search_garch, column_types)


def _estimate_per_symbol(
    histories: DataFrame,
    estimator: Callable[[np.ndarray], tuple],
    column_types: dict[str, str],
) -> DataFrame:
    def estimate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            estimates = zip(
                *(estimator(history.values.to_numpy()) for history in batch["returns"])
            )
            arrays = [
                pa.array(values, _ARROW_TYPES[dtype])
                for values, dtype in zip(estimates, column_types.values())
            ]
            yield pa.record_batch(
                [batch["symbol"], *arrays], names=["symbol", *column_types]
            )

    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in ({"symbol": "string"} | column_types).items()
    )
    return histories.select("symbol", "returns").mapInArrow(estimate_partition, schema)


def _clip_outliers(returns: np.ndarray, deviations: float) -> tuple:
    inliers, iterations = returns, 0
    while np.ptp(inliers) > 0:
        is_inlier = np.abs(inliers - inliers.mean()) <= deviations * inliers.std(ddof=1)
        if is_inlier.all():
            break
        inliers = inliers[is_inlier]
        iterations = iterations + 1
    return (
        iterations,
        len(inliers),
        len(returns) - len(inliers),
        inliers.mean(),
        inliers.std(ddof=1),
    )


def _garch_variances(
    squared_returns: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> np.ndarray:
    """Compute the conditional variance before every return and after the last, for each (alpha, beta) pair.

    The variance is ``target_variance + alpha * shocks``, where ``shocks`` sums past excess squared returns with decay
    factor ``beta``. The sum is computed once per distinct ``beta``, by a prefix scan that doubles the span each step.
    """
    target_variance = squared_returns.mean()
    unique_betas, beta_indices = np.unique(betas, return_inverse=True)
    shocks = np.tile(
        np.r_[0.0, squared_returns - target_variance], (len(unique_betas), 1)
    )
    span = 1
    while span < len(squared_returns):
        shocks[:, span:] += unique_betas[:, None] ** span * shocks[:, :-span]
        span *= 2
    return target_variance + alphas[:, None] * shocks[beta_indices]


def _find_best_garch_params(
    squared_returns: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Return the feasible (alpha, beta) pair with the lowest loss, that loss, and the one-step-ahead variance."""
    candidates = candidates[
        (candidates >= 0).all(axis=1)
        & ((candidates / 1000).sum(axis=1) <= MAX_PERSISTENCE)
    ]
    variances = _garch_variances(squared_returns, *(candidates / 1000).T)
    losses = (np.log(variances[:, :-1]) + squared_returns / variances[:, :-1]).mean(
        axis=1
    )
    best_index = losses.argmin()
    return candidates[best_index], losses[best_index], variances[best_index, -1]


def _search_garch(returns: np.ndarray) -> tuple:
    squared_returns = returns**2
    offsets = np.array(list(product(range(-2, 3), repeat=2)))
    params, loss, variance = _find_best_garch_params(
        squared_returns, np.array(_COARSE_PAIRS + _PERSISTENT_PAIRS)
    )
    for step in _GRID_STEPS:
        prev_loss = np.inf
        while loss < prev_loss:
            prev_loss = loss
            params, loss, variance = _find_best_garch_params(
                squared_returns, params + step * offsets
            )
    return len(returns), *(params / 1000), loss, np.sqrt(variance)
