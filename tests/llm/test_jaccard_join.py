"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barmill.llm import jaccard_join, queries
from barmill.llm.jaccard_join import (
    PASS_SHINGLES_SETTING,
    drop_near_duplicates,
    find_near_duplicates,
    similar_pairs,
)
from barmill.llm.parities import symmetric_difference_lower_bounds, build_parity_bitmaps
from barmill.llm.shingles import (
    RANKED_SHINGLES_SETTING,
    compute_frequency_levels,
    build_shingle_sets,
)
from barmill.session import session_settings
from tests.llm.corpora import (
    to_multiset,
    write_data_dir,
    make_document_table,
    documents,
    replace_words,
    read_documents,
    min_component_ids,
    make_edge_case_documents,
    random_text,
)


def shingles(text, shingle_size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force(rows, shingle_size, threshold_percent):
    sets = [shingles(text, shingle_size) for _, text in rows]
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(rows)), 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n and 100 * n >= threshold_percent * (len(sets[a]) + len(sets[b]) - n)
    ]
    ids = [doc_id for doc_id, _ in rows]
    return list(zip(ids, map(len, sets), min_component_ids(ids, edges))), edges


def make_near_threshold_documents():
    """Build a large cluster near the similarity threshold, a long chain, and texts that share most of their words."""
    base_text = random_text(100, 1)
    chain_words = random_text(700, 2).split()
    passage = random_text(60, 3)
    cluster_texts = [replace_words(base_text, 1 + i % 4, i) for i in range(150)]
    chain_texts = [
        " ".join(chain_words[start : start + 100]) for start in range(0, 600, 6)
    ]
    shared_passage_texts = [
        f"{passage} {random_text(i % 14, 100 + i)}" for i in range(80)
    ]
    short_texts = [random_text(i % 9, i, "a")[: i % 40] for i in range(80)]
    return list(
        enumerate(
            cluster_texts + chain_texts + shared_passage_texts + short_texts, 1000
        )
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "A", "b" * 31, "\0", " ", "\n", "é", "É"])).map(
            "".join
        ),
        min_size=2,
    )
)
def test_hashed_shingle_sets_preserve_sizes_and_overlaps(texts):
    hashes, offsets = build_shingle_sets(pa.array(texts), 3)
    actual = list(map(set, np.split(hashes, offsets[1:-1])))
    expected = [shingles(text, 3) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert len(actual[0] & actual[1]) == len(expected[0] & expected[1])


@pytest.mark.parametrize("empty", [False, True])
def test_query_matches_brute_force(spark, folder, medium_dir, empty):
    words = random_text(103, 7).split()
    boundary_rows = [
        (5000, " ".join(words)),
        (5001, " ".join(words[:88])),
        (5002, " ".join(words[-87:])),
    ]
    rows = (
        []
        if empty
        else read_documents(medium_dir)
        + make_edge_case_documents()
        + make_near_threshold_documents()
        + boundary_rows
    )
    result_df = queries.near_duplicate_groups(
        spark, write_data_dir(folder, documents=make_document_table(rows))
    )
    assert to_multiset(result_df) == to_multiset(brute_force(rows, 4, 85)[0])


def test_salted_deduplication_keeps_one_unchanged_row_per_component(spark, as_if_huge):
    rows = make_near_threshold_documents()
    expected = [
        row
        for row, (doc_id, _, component_id) in zip(rows, brute_force(rows, 5, 80)[0])
        if doc_id == component_id
    ]
    # Disable frequency ranking to force the worst-case shingle ordering.
    with session_settings(spark, {RANKED_SHINGLES_SETTING: "0"}):
        assert to_multiset(
            drop_near_duplicates(documents(spark, rows + rows[:9]))
        ) == to_multiset(documents(spark, expected))


def test_returns_all_similar_pairs_between_distinct_sets(spark):
    rows = make_near_threshold_documents()[100:250]
    pairs_df = similar_pairs(
        documents(spark, [*rows, (9999, rows[0][1] + "\n")]),
        words=2,
        threshold=0.7,
        fragments=3,
    )
    expected = [(rows[a][0], rows[b][0]) for a, b in brute_force(rows, 2, 70)[1]]
    assert to_multiset(pairs_df.select("doc_a", "doc_b")) == to_multiset(
        [*expected, (rows[0][0], 9999)]
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_verify = jaccard_join._JaccardJoin.verify

    def verify_spy(join, pairs_df):
        candidate_counts.append(pairs_df.count())
        return original_verify(join, pairs_df)

    monkeypatch.setattr(jaccard_join._JaccardJoin, "verify", verify_spy)
    base_text = random_text(150, 0)
    result_df = find_near_duplicates(
        documents(spark, [(i, replace_words(base_text, 1, i)) for i in range(1000)])
    )
    assert to_multiset(result_df.select("component_id")) == {(0,): 1000}
    assert sum(candidate_counts) < 5000


def test_near_threshold_cluster_without_base_text_avoids_all_pairs_comparison(
    spark, monkeypatch
):
    candidate_counts = []
    original_verify = jaccard_join._JaccardJoin.verify

    def verify_spy(join, pairs_df):
        candidate_counts.append(pairs_df.count())
        return original_verify(join, pairs_df)

    monkeypatch.setattr(jaccard_join._JaccardJoin, "verify", verify_spy)
    monkeypatch.setattr(jaccard_join, "_BLOCK_SETS", 200)
    base_text = random_text(140, 0)
    rows = [(i, replace_words(base_text, 1 + i % 2, i)) for i in range(700)]
    result_df = find_near_duplicates(documents(spark, rows), words=4, threshold=0.85)
    assert to_multiset(
        result_df.select("doc_id", "n_shingles", "component_id")
    ) == to_multiset(brute_force(rows, 4, 85)[0])
    assert sum(candidate_counts) < 10 * len(rows)


def test_segments_are_materialized_in_bounded_passes(spark, monkeypatch):
    rows_per_pass = []
    original_segments = jaccard_join._JaccardJoin._segments

    def segments_spy(join, texts_df):
        rows_per_pass.append(texts_df.count())
        return original_segments(join, texts_df)

    monkeypatch.setattr(jaccard_join._JaccardJoin, "_segments", segments_spy)
    rows = [(i, replace_words(random_text(100, i // 2), i % 2, i)) for i in range(200)]
    with session_settings(spark, {PASS_SHINGLES_SETTING: "7000"}):
        pairs_df = similar_pairs(documents(spark, rows))
    assert to_multiset(pairs_df.select("doc_a", "doc_b")) == to_multiset(
        (i, i + 1) for i in range(0, 200, 2)
    )
    assert len(rows_per_pass) == 3 and max(rows_per_pass) < 120


def test_ranks_shingles_that_repeat_only_across_partitions(spark):
    passage = random_text(200, 0)
    docs_df = spark.range(0, 96, numPartitions=96).selectExpr(
        f"concat('{passage} ', id) AS text"
    )
    levels = compute_frequency_levels(docs_df, 4)
    assert (
        np.mean(
            levels[build_shingle_sets(pa.array([passage]), 4)[0] & (len(levels) - 1)]
            > 0
        )
        > 0.9
    )


def test_mixed_width_bitmaps_give_lower_bound_on_symmetric_difference():
    words = random_text(3000, 0).split()
    texts = [
        " ".join(words[start:end])
        for start in (0, 9)
        for end in (0, 20, 255, 270, 520, 3000)
    ]
    bitmaps = build_parity_bitmaps(*build_shingle_sets(pa.array(texts), 4))
    sets = [shingles(text, 4) for text in texts]
    left_indices, right_indices = np.indices((len(texts), len(texts) - 1)).reshape(
        2, -1
    )
    exact_sizes = np.array(
        [len(sets[a] ^ sets[b + 1]) for a, b in zip(left_indices, right_indices)]
    )
    bounds = symmetric_difference_lower_bounds(
        bitmaps, left_indices, bitmaps[1:], right_indices
    )
    assert (bounds <= exact_sizes).all()
    assert (bounds >= 0.75 * exact_sizes)[exact_sizes < 50].all()
