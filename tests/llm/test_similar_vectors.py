"""Tests for spherical-cap filters and the vector similarity search built on them."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barmill.llm import queries, similar_vectors
from barmill.llm.cap_filters import ProductCodes
from barmill.llm.similar_vectors import DEFAULT_NUM_CODES, find_similar_vectors
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    to_multiset,
    write_data_dir,
    min_component_ids,
)


def random_unit_vectors(count, dimensions, seed):
    vectors = np.random.default_rng(seed).standard_normal((count, dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors, cosine, seed):
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    orthogonal = random_unit_vectors(*vectors.shape, seed)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def make_vector_table(rows):
    types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    }
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(types.items())
    }
    return pa.table(
        {**columns, **dict.fromkeys(CONFLICTING_COLUMNS, pa.repeat(0, len(rows)))}
    )


def brute_force(table):
    ids, groups = table["vec_id"].to_pylist(), {}
    for row_index, (vector, label) in enumerate(
        zip(table["embedding"].to_pylist(), table["label"].to_pylist())
    ):
        if (
            label is not None
            and vector
            and None not in vector
            and np.isfinite(vector).all()
            and any(vector)
        ):
            groups.setdefault((label, len(vector)), {})[row_index] = np.array(
                vector
            ) / np.linalg.norm(vector)
    edges = []
    for group in groups.values():
        row_indices = np.array(list(group))
        vectors = np.array(list(group.values()))
        edges += row_indices[
            np.argwhere(np.triu(vectors @ vectors.T >= 0.93, 1))
        ].tolist()
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(ids))
    return [
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, degree, min_id in zip(ids, degrees, min_component_ids(ids, edges))
    ]


def test_list_decoding_returns_directions_above_threshold_and_best_match():
    codes = ProductCodes(ProductCodes.draw(64, 0.93, 1).codewords[:, :, :20], 0.35)
    vectors = random_unit_vectors(50, 64, 1)
    filters, offsets = codes.list_decode(vectors)
    first, second, third = codes.codewords[0]
    directions = (first[:, None, None] + second[:, None] + third).reshape(-1, 64)
    for scores, decoded_filters in zip(
        vectors @ directions.T, np.split(filters, offsets[1:-1])
    ):
        assert set(decoded_filters) == {
            *np.flatnonzero(scores >= 0.35),
            scores.argmax(),
        }


@pytest.mark.parametrize("dimensions", [3, 64, 384])
def test_filter_collision_rate_is_high_at_threshold_and_low_for_orthogonal_pairs(
    dimensions,
):
    codes = ProductCodes.draw(dimensions, 0.93, DEFAULT_NUM_CODES)
    vectors = random_unit_vectors(2000, dimensions, 1)

    def compute_collision_rate(other_vectors):
        filter_lists = (
            np.split(filters, offsets[1:-1])
            for filters, offsets in map(codes.list_decode, (vectors, other_vectors))
        )
        return np.mean(
            [not set(left).isdisjoint(right) for left, right in zip(*filter_lists)]
        )

    assert compute_collision_rate(rotate_vectors(vectors, 0.93, 2)) >= 0.995
    assert compute_collision_rate(rotate_vectors(vectors, 0.0, 3)) <= 0.002


@pytest.mark.parametrize("empty", [False, True])
def test_query_matches_brute_force(spark, folder, medium_dir, empty):
    source_rows = [
        tuple(row.values())
        for row in pq.read_table(f"{medium_dir}/embeddings.parquet").to_pylist()
    ]
    vectors = np.array([vector for _, vector, _ in source_rows[:60]])
    synthetic_rows = [
        (
            1000 * step + row_index,
            list(3 * vector),
            source_rows[row_index][2] + (step == 4),
        )
        for step, cosine in enumerate([0.9299, 0.94, 0.99, 0.999], 1)
        for row_index, vector in enumerate(rotate_vectors(vectors, cosine, step))
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    edge_cases = [(-i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)] + [
        (7000, [1.0, 2.0], None)
    ] * 2
    edge_cases += [
        (None, [1.0, 2.0], 1),
        (7001, [1e30, 2e30], 1),
        (7002, [1.0, 2.0, 0.0], 1),
        (7001, [5.0], 1),
        *source_rows[:5],
    ]
    table = make_vector_table(
        [] if empty else source_rows + synthetic_rows + edge_cases
    )
    assert to_multiset(
        queries.similar_embeddings(spark, write_data_dir(folder, embeddings=table))
    ) == to_multiset(brute_force(table))


def test_tiled_comparison_of_large_cluster_counts_each_edge_once(spark, as_if_huge):
    cluster = rotate_vectors(
        np.repeat(random_unit_vectors(1, 16, 0), 40, axis=0), 0.97, 1
    )
    table = make_vector_table(
        [(vec_id, list(cluster[vec_id % 40]), 0) for vec_id in range(50)]
    )
    assert to_multiset(
        find_similar_vectors(spark.createDataFrame(table), block_size=15)
    ) == to_multiset(brute_force(table))


@pytest.fixture
def moved(monkeypatch):
    """Record the number of vectors each search shuffles to its comparison tiles."""
    counts = []
    original_compare = similar_vectors._compare

    def compare_spy(tiles_df, threshold):
        counts.append(tiles_df.count())
        return original_compare(tiles_df, threshold)

    monkeypatch.setattr(similar_vectors, "_compare", compare_spy)
    return counts


def test_pair_is_not_compared_in_every_shared_bucket(spark, moved):
    vectors = random_unit_vectors(200, 64, 0)
    table = make_vector_table(
        [
            (vec_id, list(vector), 0)
            for vec_id, vector in enumerate(
                [*vectors, *rotate_vectors(vectors, 0.99, 1)]
            )
        ]
    )
    assert to_multiset(
        find_similar_vectors(spark.createDataFrame(table))
    ) == to_multiset(brute_force(table))
    # A pair with cosine similarity 0.99 shares dozens of buckets.
    assert moved[0] < 3 * len(table)


def test_dense_near_duplicate_cluster_avoids_all_pairs_comparison(spark, moved):
    centre = random_unit_vectors(1, 64, 0)
    cluster = rotate_vectors(np.repeat(centre, 1500, axis=0), 0.995, 1)
    outliers = rotate_vectors(np.repeat(centre, 2, axis=0), 0.975, 2)
    rows = [
        (vec_id, list(vector), 0)
        for vec_id, vector in enumerate(
            [*outliers, *cluster, *cluster[:9], *random_unit_vectors(50, 64, 3)]
        )
    ]
    table = make_vector_table(rows)
    assert to_multiset(
        find_similar_vectors(spark.createDataFrame(table), block_size=50)
    ) == to_multiset(brute_force(table))
    # An all-pairs comparison of the 30 blocks would shuffle every vector about 2,000 times.
    assert moved[0] < 100 * len(rows)
