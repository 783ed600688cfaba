"""Extract common factors from one year of returns.

The symbol-by-date matrix is tall, but its Gram matrix has only one row per date. Each task computes a partial
Gram matrix, and the eigenvectors of their sum are the right singular vectors of the full returns matrix.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barmill.functions.sql import to_aliased_columns
from barmill.models.registry import ModelRegistry
from barmill.operators.tiles import build_returns_matrix
from barmill.research.similarity import days_of_year
from barmill.session import pickle_module_by_value

pickle_module_by_value(__name__)

MODEL_NAME = "return_factors"


def fit_factors(
    histories: DataFrame, registry: ModelRegistry, year: int, num_factors: int = 3
) -> int:
    """Fit the top factors of a year's return histories, register their daily values, and return the model version.

    Factors beyond the matrix rank are dropped. Each is signed so that its largest-magnitude exposure is positive.
    """
    days = days_of_year(year)
    partial_grams = histories.mapInArrow(
        partial(_partial_gram_matrix, days=days), "cell bigint, product double"
    )
    cells = (
        partial_grams.groupBy("cell")
        .agg(*to_aliased_columns(product="sum(product)"))
        .toArrow()
    )
    gram = np.zeros((len(days), len(days)))
    gram.flat[cells["cell"].to_numpy()] = cells["product"].to_numpy()

    eigenvalues, eigenvectors = np.linalg.eigh(gram, UPLO="L")
    rank_tolerance = eigenvalues[-1] * len(days) * np.finfo(float).eps
    factors = eigenvectors[:, eigenvalues > rank_tolerance].T[::-1][:num_factors].copy()
    sign_flips = (
        _project_onto_factors(histories, days, factors)
        .groupBy("factor")
        .agg(*to_aliased_columns(flip="max(exposure) < -min(exposure)"))
    )
    for factor, flip in sign_flips.collect():
        factors[factor - 1] *= -1 if flip else 1
    dates = days.astype("datetime64[D]").astype(str).tolist()
    return registry.register(
        MODEL_NAME, {"year": year, "dates": dates, "factors": factors.tolist()}
    )


def compute_factor_exposures(
    histories: DataFrame, registry: ModelRegistry, version: int | None = None
) -> DataFrame:
    """Compute each symbol's ``exposure`` to each registered ``factor`` from its returns in the model's year."""
    model = registry.load(MODEL_NAME, version)
    days = days_of_year(model["year"])
    return _project_onto_factors(
        histories, days, np.reshape(model["factors"], (-1, len(days)))
    )


def _partial_gram_matrix(
    batches: Iterator[pa.RecordBatch], days: np.ndarray
) -> Iterator[pa.RecordBatch]:
    gram = np.zeros((len(days), len(days)))
    for batch in batches:
        returns = build_returns_matrix(batch, days)
        gram += returns.T @ returns
    cells = np.flatnonzero(np.tril(gram))
    yield pa.record_batch({"cell": cells, "product": gram.flat[cells]})


def _project_onto_factors(
    histories: DataFrame, days: np.ndarray, factors: np.ndarray
) -> DataFrame:
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for factor_id, exposure in enumerate(
                factors @ build_returns_matrix(batch, days).T, start=1
            ):
                factor_ids = np.full(len(batch), factor_id, np.int32)
                yield pa.record_batch(
                    {
                        "symbol": batch["symbol"],
                        "factor": factor_ids,
                        "exposure": exposure,
                    }
                )

    return histories.mapInArrow(project, "symbol string, factor int, exposure double")
