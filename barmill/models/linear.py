"""Ordinary least squares regression from sufficient statistics.

A single aggregation yields a small Gram matrix per group. The matrices are additive, so any number of models can be
fitted and evaluated on any union of the groups and any subset of the columns without rescanning the data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from barmill.functions.sql import double, to_aliased_columns, quote

# Columns are treated as collinear if the normalised Gram matrix has an eigenvalue below this threshold.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per feature column."""

    intercept: float
    coefficients: dict[str, float]

    @property
    def sql(self) -> str:
        """The model's prediction as a SQL expression."""
        terms = (
            f"{double(weight)} * {quote(column)}"
            for column, weight in self.coefficients.items()
        )
        return f"({' + '.join([double(self.intercept), *terms])})"


@dataclass(frozen=True)
class Moments:
    """The Gram matrix (sums of pairwise products) of the constant 1 followed by ``columns``."""

    columns: tuple[str, ...]
    products: np.ndarray

    @classmethod
    def of_nothing(cls, columns: Sequence[str]) -> "Moments":
        """Return the moments of an empty dataset."""
        return cls(tuple(columns), np.zeros((len(columns) + 1, len(columns) + 1)))

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.columns, self.products + other.products)

    @property
    def count(self) -> int:
        """The number of rows."""
        return int(self.products[0, 0])

    @property
    def means(self) -> np.ndarray:
        """The mean of each column, or zeros if there are no rows."""
        return self.products[0, 1:] / max(self.count, 1)

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance matrix of the columns, or zeros if there are no rows."""
        return self.products[1:, 1:] / max(self.count, 1) - np.outer(
            self.means, self.means
        )

    def fit(self, features: Sequence[str], target: str) -> LinearModel | None:
        """Fit a least-squares model with an intercept. Return None if the solution is not unique."""
        gram = self._among([*features, target])
        scale = np.sqrt(np.diag(gram)[:-1])
        if not scale.all():
            return None
        normalised = gram[:-1, :-1] / np.outer(scale, scale)
        if np.linalg.eigvalsh(normalised)[0] < _COLLINEARITY_TOLERANCE:
            return None
        intercept, *weights = (
            np.linalg.solve(normalised, gram[:-1, -1] / scale) / scale
        ).tolist()
        return LinearModel(intercept, dict(zip(features, weights)))

    def rmse(self, model: LinearModel | None, target: str) -> float | None:
        """Return the model's root mean squared error on these rows, or None if there is no model or no rows."""
        if model is None or not self.count:
            return None
        residual_weights = np.array(
            [model.intercept, *model.coefficients.values(), -1.0]
        )
        squared_error = (
            residual_weights
            @ self._among([*model.coefficients, target])
            @ residual_weights
        )
        return float(np.sqrt(max(squared_error, 0.0) / self.count))

    def _among(self, columns: Sequence[str]) -> np.ndarray:
        indices = [0, *(self.columns.index(column) + 1 for column in columns)]
        return self.products[np.ix_(indices, indices)]


def compute_moments_by_group(
    df: DataFrame, columns: Sequence[str], group_expr: str = "true"
) -> dict[object, Moments]:
    """Compute the moments of null-free ``columns`` for each value of ``group_expr``, which must have low cardinality."""
    factors = ["1D", *map(quote, columns)]
    upper_indices = np.triu_indices(len(factors))
    sums = ", ".join(
        f"sum({factors[i]} * {factors[j]})" for i, j in zip(*upper_indices)
    )
    moments_by_group = {}
    for key, values in (
        df.groupBy(*to_aliased_columns(key=group_expr))
        .agg(*to_aliased_columns(sums=f"array({sums})"))
        .collect()
    ):
        moments_by_group[key] = moments = Moments.of_nothing(columns)
        moments.products[upper_indices] = moments.products.T[upper_indices] = values
    return moments_by_group
