"""Tests for the run-length Burrows-Wheeler transform (BWT) index and repeated passage detection."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barmill.llm import queries
from barmill.llm.anchors import WINDOWS_PER_CHUNK, partition_by_anchor
from barmill.llm.repeated_passages import strip_repeated_bytes, remove_repeated_text
from barmill.llm.run_index import RunIndex, find_long_matches, build_suffix_array
from barmill.sources.scratch import Workspace
from tests.llm.corpora import (
    to_multiset,
    write_data_dir,
    make_document_table,
    documents,
    replace_words,
    read_documents,
    make_edge_case_documents,
    random_text,
)


def mark_repeated_bytes(texts: list[bytes], window: int) -> list[bytearray]:
    counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    masks = [bytearray(len(text)) for text in texts]
    for text, mask in zip(texts, masks):
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                mask[start : start + window] = b"\1" * window
    return masks


def brute_force(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    for (doc_id, _), text, mask in zip(rows, texts, mark_repeated_bytes(texts, window)):
        retained_bytes = bytes(
            byte for byte, is_repeated in zip(text, mask) if not is_repeated
        )
        yield doc_id, text, tuple(
            run.span() for run in re.finditer(b"\1+", mask)
        ), retained_bytes


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=60))
def test_index_computes_bwt_and_matching_statistics(text):
    text = [*text, 0]
    symbols = np.array(text, np.int16)
    positions = range(len(text))
    suffix_array = sorted(positions, key=lambda start: text[start:])
    assert build_suffix_array(symbols).tolist() == suffix_array
    index = RunIndex.build(symbols)
    assert np.repeat(index.heads, index.lengths).tolist() == [
        text[start - 1] for start in suffix_array
    ]
    lcp_lengths = [
        [len(os.path.commonprefix([text[a:], text[b:]])) for b in positions if a != b]
        for a in positions
    ]
    assert index.matching_statistics(symbols).tolist() == [
        max(lengths, default=0) for lengths in lcp_lengths
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("\0a", max_size=25).map(str.encode), min_size=1, max_size=5),
    st.integers(1, 7),
)
def test_matches_do_not_cross_text_boundaries(texts, window):
    masks = [bytearray(len(text)) for text in texts]
    for row_index, start, end in zip(*find_long_matches(pa.array(texts), window)):
        masks[row_index][start:end] = b"\1" * (end - start)
    assert masks == mark_repeated_bytes(texts, window)


def test_index_compresses_repetitive_text():
    base_symbols = np.frombuffer(random_text(100, 0).encode(), np.uint8).astype(
        np.int16
    )
    assert (
        len(RunIndex.build(np.append(np.tile(base_symbols, 200), 0)).heads)
        <= len(base_symbols) + 2
    )


@pytest.mark.parametrize("empty", [False, True])
def test_query_matches_brute_force(spark, folder, small_dir, empty):
    passage = random_text(80, 9, "abcdefgh")
    boundary_rows = [
        (20, passage[:199]),
        (21, f"<{passage[:199]}>"),
        (22, f"({passage[200:400]})"),
        (23, passage[200:400]),
    ]
    periodic_rows = [
        (24, "z" * 200),
        (25, "y" * 201),
        (26, f"{passage[::-1]}|{passage[::-1]}"),
    ]
    rows = (
        []
        if empty
        else read_documents(small_dir)
        + make_edge_case_documents()
        + boundary_rows
        + periodic_rows
    )
    result_df = queries.repeated_bytes(
        spark, write_data_dir(folder, documents=make_document_table(rows))
    )
    assert to_multiset(result_df) == to_multiset(
        (
            doc_id,
            len(text),
            len(text) - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, text, spans, retained_bytes in brute_force(rows, 200)
    )


def test_resharding_high_frequency_passage_preserves_exact_results(spark, as_if_huge):
    passage = random_text(30, 1)
    base_text = random_text(120, 2)
    rows = [
        (n, f"{random_text(10, n, 'ab')} {passage} {random_text(10, -n, 'ab')}")
        for n in range(3, 100)
    ]
    rows += [(n, replace_words(base_text, 3, n)) for n in range(100, 160)] + [
        (160, random_text(4000, 0, "ab"))
    ]
    results = strip_repeated_bytes(
        documents(spark, rows), window=24, shard_bytes=600
    ).collect()
    assert to_multiset(
        (row.doc_id, tuple(map(tuple, row.spans)), row.kept) for row in results
    ) == to_multiset(
        (doc_id, spans, retained_bytes)
        for doc_id, _, spans, retained_bytes in brute_force(rows, 24)
    )


def test_shuffles_only_candidate_repeated_text(spark):
    passage = random_text(300, 0)
    rows = [
        (n, random_text(2000, n) + (passage if n < 3 else "")) for n in range(1, 20)
    ]
    texts_df = documents(spark, rows).selectExpr("doc_id AS key", "text AS data")
    with Workspace() as workspace:
        shuffled_rows = partition_by_anchor(
            workspace,
            texts_df,
            window=200,
            anchor_bytes=100,
            home_windows=WINDOWS_PER_CHUNK,
        ).collect()
    # An anchor on a chunk boundary appears in both chunks, so a few nearby windows are shuffled unnecessarily.
    assert all(
        abs(row.offset - WINDOWS_PER_CHUNK) <= 101 and len(row.data) <= 300
        for row in shuffled_rows
        if row.key > 2
    )
    assert sum(len(row.data) for row in shuffled_rows if row.key <= 2) < 3 * len(
        passage.encode()
    )


def test_removal_preserves_utf8_boundaries_and_other_columns(spark):
    passage = random_text(60, 0)
    # These characters share their last or first UTF-8 byte, so the repeated span starts and ends mid-character.
    rows = [
        (1, f"a é{passage}é b"),
        (2, f"c ĩ{passage}è d"),
        (3, passage),
        (4, None),
        (5, ""),
        (6, "clean"),
    ]
    expected = [(1, "a  b"), (2, "c  d"), (4, None), (5, ""), (6, "clean")]
    assert to_multiset(remove_repeated_text(documents(spark, rows))) == to_multiset(
        documents(spark, expected)
    )
