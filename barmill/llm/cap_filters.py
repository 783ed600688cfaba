"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a unit vector passes it if their inner product exceeds the cap height. Similar vectors
tend to pass the same filters. Each direction combines one random codeword from each of three orthogonal subspaces,
so a few hundred inner products are enough to enumerate a vector's matching filters out of millions.
"""

import math
from dataclasses import dataclass

import numpy as np

from barmill.llm.batches import lengths_to_offsets, concat_ranges
from barmill.session import pickle_module_by_value

pickle_module_by_value(__name__)

_SUBSPACES = 3
_MAX_CODEWORDS = 256
_FILTERS_PER_CODE = 5
# Shorter vectors are zero-padded because a product code covers a low-dimensional sphere unevenly.
_MIN_DIMENSIONS = 66


def _cap_volumes(dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Return cap heights from 1 down to 0 and the fraction of the sphere above each."""
    heights = np.linspace(1, 0, 1 << 14)
    volumes = np.cumsum((1 - heights**2) ** ((dimensions - 3) / 2))
    return heights, volumes / volumes[-1] / 2


@dataclass(frozen=True)
class ProductCodes:
    """Independent product codes: ``codewords`` indexed by (code, subspace, word, dimension), and the cap ``height``."""

    codewords: np.ndarray
    height: float

    @classmethod
    def draw(
        cls, dimensions: int, threshold: float, codes: int, seed: int = 0
    ) -> "ProductCodes":
        """Sample codes with the smallest caps such that two vectors at cosine ``threshold`` share about a third."""
        subspace_dim = math.ceil(max(dimensions, _MIN_DIMENSIONS) / _SUBSPACES)
        padded_dim = subspace_dim * _SUBSPACES
        heights, volumes = _cap_volumes(padded_dim)
        max_height = 1 / math.hypot(
            1, math.tan(math.acos(threshold) / 2) * math.sqrt(padded_dim)
        )
        min_volume = max(
            np.interp(-max_height, -heights, volumes),
            _FILTERS_PER_CODE / _MAX_CODEWORDS**_SUBSPACES,
        )
        num_words = round((_FILTERS_PER_CODE / min_volume) ** (1 / _SUBSPACES))

        rng = np.random.default_rng(seed)
        codewords = np.empty((codes, _SUBSPACES, num_words, dimensions), np.float32)
        for code in codewords:
            rotation = np.linalg.qr(rng.standard_normal((padded_dim, dimensions)))[0]
            subcodes = rng.standard_normal((_SUBSPACES, num_words, subspace_dim))
            subcodes /= np.linalg.norm(subcodes, axis=2, keepdims=True) * math.sqrt(
                _SUBSPACES
            )
            code[:] = subcodes @ rotation.reshape(_SUBSPACES, subspace_dim, dimensions)
        return cls(
            codewords,
            float(
                np.interp(_FILTERS_PER_CODE / num_words**_SUBSPACES, volumes, heights)
            ),
        )

    def list_decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of the filters that each unit vector passes, as a flat array with per-vector offsets.

        A vector that passes none of a code's filters falls back to that code's nearest filter.
        """
        matches = [
            self._decode(vectors.astype(np.float32), code)
            for code in range(len(self.codewords))
        ]
        rows, filter_ids = map(np.concatenate, zip(*matches))
        return filter_ids[np.argsort(rows, kind="stable")], lengths_to_offsets(
            np.bincount(rows, minlength=len(vectors))
        )

    def _decode(self, vectors: np.ndarray, code: int) -> tuple[np.ndarray, np.ndarray]:
        """Enumerate codeword combinations one subspace at a time, pruning those that cannot reach the cap height."""
        scores = vectors @ self.codewords[code].transpose(0, 2, 1)
        max_scores = scores.max(axis=2, keepdims=True)
        slack = np.maximum(max_scores.sum(axis=0) - self.height, 0)
        rows = np.arange(len(vectors))
        filter_ids = np.full(len(vectors), code)
        remaining_slack = slack[:, 0]
        for losses in max_scores - scores:
            candidate_rows, candidate_words = np.nonzero(losses <= slack)
            counts = np.bincount(candidate_rows, minlength=len(vectors))
            candidate_indices = concat_ranges(
                lengths_to_offsets(counts)[rows], counts[rows]
            )
            parents = np.repeat(np.arange(len(rows)), counts[rows])
            remaining_slack = (
                remaining_slack[parents]
                - losses[candidate_rows, candidate_words][candidate_indices]
            )
            feasible = remaining_slack >= 0
            rows = rows[parents[feasible]]
            remaining_slack = remaining_slack[feasible]
            filter_ids = (
                filter_ids[parents[feasible]] * losses.shape[1]
                + candidate_words[candidate_indices[feasible]]
            )
        return rows, filter_ids
