"""Approximate nearest neighbour search over symbol returns, using locality-sensitive hashing (LSH).

Random hyperplanes hash each return vector to a 64-byte signature (Charikar, 2002), and each band of its bits is a
bucket key. Candidate pairs are found using signatures alone. A vector is fetched only for the first bucket in which
it collides with a candidate neighbour. Vectors are then compared exactly, so reported similarities are exact, but
some neighbours may be missed.
"""

import datetime as dt
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barmill.functions.sql import to_aliased_columns
from barmill.operators.bars import collect_return_histories
from barmill.operators.tiles import compare_within_groups, build_returns_matrix
from barmill.session import pickle_module_by_value
from barmill.sources.scratch import Workspace, materialize

pickle_module_by_value(__name__)

_MIN_BITS = 2
_SIGNATURE_BITS = 512
# Round similarities so that identical vectors tie exactly, regardless of floating-point summation order.
_SIMILARITY_DIGITS = 13


def days_of_year(year: int) -> np.ndarray:
    """Return every date in ``year`` as days since the Unix epoch."""
    start, end = (
        (dt.date(y, 1, 1) - dt.date(1970, 1, 1)).days for y in (year, year + 1)
    )
    return np.arange(start, end)


def collect_year_histories(
    returns: DataFrame, year: int, least_returns: int
) -> DataFrame:
    """Collect the return histories for ``year``, keeping symbols with at least ``least_returns`` returns."""
    return collect_return_histories(returns.filter(f"year(date) = {year}")).filter(
        f"size(days) >= {least_returns}"
    )


def find_similar_symbols(
    returns: DataFrame,
    year: int,
    neighbours: int = 5,
    threshold: float = 0.7,
    least_returns: int = 60,
    recall: float = 0.97,
    bucket_size: int = 256,
    bits: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Find each symbol's approximate nearest neighbours by the cosine ``similarity`` of their returns in ``year``.

    Args:
        returns: Daily log returns. Missing returns are treated as 0.
        year: The year to compare.
        neighbours: Maximum number of neighbours per symbol. Ties are broken by ascending symbol.
        threshold: Minimum similarity to report.
        least_returns: Symbols with fewer returns in the year are excluded.
        recall: Probability of finding a pair exactly at the threshold. More similar pairs have higher recall.
        bucket_size: Target mean bucket size. Larger buckets are split into tiles, never truncated.
        bits: Number of bits per band. Derived from ``bucket_size`` by default; ``recall`` holds for any value.
        seed: Random seed for the hyperplanes.
    """
    nonzero_histories = collect_year_histories(returns, year, least_returns).filter(
        "exists(returns, value -> value != 0)"
    )
    fingerprint = "struct(xxhash64(days, returns), hash(days, returns)) AS shape"
    with Workspace() as work:
        vectors = work.table(nonzero_histories.selectExpr("*", fingerprint), "vectors")
        # Among symbols with identical returns, only the first neighbours + 1 in sort order can be reported as a
        # neighbour. Search only these representatives; the remaining duplicates reuse the last one's neighbours.
        duplicate_rank = (
            "row_number() OVER (PARTITION BY shape ORDER BY symbol) AS place"
        )
        representatives = work.table(
            vectors.selectExpr("*", duplicate_rank).filter(
                f"place <= {neighbours + 1}"
            ),
            "searched",
        )

        bits = bits or max(
            _MIN_BITS,
            math.ceil(math.log2(max(representatives.count(), 1) / bucket_size)),
        )
        collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
        bands = (
            math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
            if collision_prob < 1
            else 1
        )
        histories = representatives.select("symbol", "days", "returns")
        candidates = compare_within_groups(
            promising_buckets(
                work, histories, year, threshold, bands, bits, 4 * bucket_size, seed
            ),
            ["band", "bucket"],
            histories,
            partial(
                _find_nearest_neighbours_in_tile,
                neighbours=neighbours,
                threshold=threshold,
            ),
            "symbol string, neighbour string, similarity double",
            block_size=4 * bucket_size,
        )
        similarity_rank = "row_number() OVER (PARTITION BY symbol ORDER BY similarity DESC, neighbour) AS closeness"
        top_neighbours = (
            candidates.groupBy("symbol", "neighbour")
            .agg(*to_aliased_columns(similarity="max(similarity)"))
            .selectExpr("*", similarity_rank)
            .filter(f"closeness <= {neighbours}")
            .selectExpr("symbol AS stand_in", "neighbour", "similarity")
        )
        last_representatives = representatives.filter(
            f"place = {neighbours + 1}"
        ).selectExpr("shape", "symbol AS last_searched")
        representative_lookup = vectors.join(
            last_representatives, "shape", "left"
        ).selectExpr("symbol", "least(symbol, last_searched) AS stand_in")
        return materialize(
            representative_lookup.join(top_neighbours, "stand_in").drop("stand_in"),
            "neighbours",
        )


def promising_buckets(
    work: Workspace,
    histories: DataFrame,
    year: int,
    threshold: float,
    bands: int,
    bits: int,
    block: int,
    seed: int,
) -> DataFrame:
    """Return each ``band`` and ``bucket`` where a ``symbol`` first collides with one that has a similar signature."""
    rng = np.random.default_rng(seed)
    days = days_of_year(year)
    hyperplanes = rng.standard_normal((len(days), _SIGNATURE_BITS)).astype(np.float32)
    band_masks = rng.permuted(
        np.tile(np.arange(_SIGNATURE_BITS) < bits, (bands, 1)), axis=1
    )
    # The Hamming distance at the threshold is binomial. Accept up to three standard deviations above its mean.
    mismatch_prob = math.acos(threshold) / math.pi
    max_distance = _SIGNATURE_BITS * mismatch_prob + 3 * math.sqrt(
        _SIGNATURE_BITS * mismatch_prob * (1 - mismatch_prob)
    )

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sign_bits = build_returns_matrix(batch, days) @ hyperplanes > 0
            buckets = np.transpose(
                [sign_bits[:, mask] @ (1 << np.arange(bits)) for mask in band_masks]
            )
            signatures = list(map(bytes, np.packbits(sign_bits, axis=1)))
            yield pa.record_batch(
                {
                    "symbol": batch["symbol"],
                    "signature": signatures,
                    "buckets": list(buckets),
                }
            )

    def find_candidates(
        tile: pa.Table, left: np.ndarray, right: np.ndarray
    ) -> pa.Table:
        words = np.frombuffer(
            b"".join(tile["signature"].to_pylist()), np.uint64
        ).reshape(len(tile), -1)
        distances = sum(
            np.bitwise_count(word[left, None] ^ word[right]).astype(np.int16)
            for word in words.T
        )
        rows, columns = np.nonzero(
            (distances <= max_distance) & (left[:, None] != right)
        )
        pairs = np.array([left[rows], right[columns]])
        for mask in np.packbits(band_masks[: tile["band"][0].as_py()], axis=1).view(
            np.uint64
        ):
            if not pairs.size:
                break
            pairs = pairs[:, ((words[pairs[0]] ^ words[pairs[1]]) & mask).any(axis=1)]
        return tile.select(["symbol", "band", "bucket"]).take(np.unique(pairs))

    hashed = work.table(
        histories.mapInArrow(
            compute_signatures, "symbol string, signature binary, buckets array<bigint>"
        ),
        "signed",
    )
    members = hashed.selectExpr("symbol", "posexplode(buckets) AS (band, bucket)")
    schema = "symbol string, band int, bucket bigint"
    candidates = compare_within_groups(
        members,
        ["band", "bucket"],
        hashed.drop("buckets"),
        find_candidates,
        schema,
        block,
    )
    return work.table(candidates.distinct(), "promising")


def _find_nearest_neighbours_in_tile(
    tile: pa.Table,
    left: np.ndarray,
    right: np.ndarray,
    neighbours: int,
    threshold: float,
) -> pa.Table:
    vectors = build_returns_matrix(tile)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = np.round(vectors[left] @ vectors[right].T, _SIMILARITY_DIGITS)
    rows, columns = np.nonzero((cosines >= threshold) & (left[:, None] != right))
    symbol_idx = left[rows]
    neighbour_idx = right[columns]
    similarity = cosines[rows, columns]
    if not np.array_equal(left, right):
        symbol_idx, neighbour_idx, similarity = (
            np.r_[symbol_idx, neighbour_idx],
            np.r_[neighbour_idx, symbol_idx],
            np.tile(similarity, 2),
        )
    order = np.lexsort((neighbour_idx, -similarity, symbol_idx))
    top_k = order[
        np.arange(len(order)) - np.searchsorted(symbol_idx[order], symbol_idx[order])
        < neighbours
    ]
    symbols = tile["symbol"]
    return pa.table(
        {
            "symbol": symbols.take(symbol_idx[top_k]),
            "neighbour": symbols.take(neighbour_idx[top_k]),
            "similarity": similarity[top_k],
        }
    )
