"""Tests for best-fit decreasing bin packing and sequence assembly."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barmill.llm import queries
from barmill.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    split_into_pieces,
    pack_pieces,
)
from barmill.llm.tokens import ID_TYPE, read_vocabulary
from tests.llm.corpora import (
    to_multiset,
    write_data_dir,
    make_document_table,
    read_documents,
    make_edge_case_documents,
)


def check_sequence_lengths(pieces, capacity):
    """Assert that sequences fit within capacity with no gaps or overlaps, and return their lengths."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert all(length <= capacity for length in sequence_lengths.values())
    return list(sequence_lengths.values())


@settings(deadline=None, database=None)
@given(
    st.integers(1, 33).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), min_size=1)
        )
    )
)
def test_best_fit_tree_search_matches_linear_scan(case):
    capacity, lengths = case
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in loads if load + length <= capacity]
        loads.append(
            length
            + (loads.pop(loads.index(max(candidate_loads))) if candidate_loads else 0)
        )
    bin_ids, _ = best_fit_decreasing(np.array(lengths), capacity)
    assert sorted(np.bincount(bin_ids, lengths)) == sorted(loads)


@pytest.mark.parametrize("empty", [False, True])
def test_packs_each_token_exactly_once_with_low_padding(
    spark, folder, medium_dir, empty
):
    rows = [] if empty else read_documents(medium_dir) + make_edge_case_documents()
    tokenizer = Tokenizer.from_str(read_vocabulary(queries.WORD_VOCABULARY))
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], ID_TYPE
        )
        pieces = {
            start: ids[start : start + 2048] for start in range(0, len(ids), 2048)
        }
        expected += [
            (doc_id, start, len(piece), zlib.crc32(piece), len(ids))
            for start, piece in pieces.items()
        ]
    packed_rows = queries.packed_pieces(
        spark, write_data_dir(folder, documents=make_document_table(rows))
    ).collect()
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(expected)
    lengths = check_sequence_lengths(packed_rows, 2048)
    assert sum(lengths) >= 0.99 * 2048 * len(lengths)


def test_rows_with_same_doc_id_are_spread_across_shards(spark):
    columns = (
        "IF(id % 2 = 0, NULL, id) AS doc_id",
        "0L AS start",
        "1 + id % 7 AS length",
        "id AS shard",
        "0 AS offset",
    )
    packed_rows = pack_pieces(
        spark.range(2000).selectExpr(*columns), capacity=16, shard_pieces=100
    ).collect()
    assert sorted(row.shard for row in packed_rows) == list(range(2000))
    assert (
        max(to_multiset([row.sequence_id >> 32] for row in packed_rows).values()) <= 200
    )
    assert np.mean(check_sequence_lengths(packed_rows, 16)) > 15


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    rows = [
        (1, np.arange(10, 24, dtype=ID_TYPE).tobytes()),
        (2, None),
        (3, bytes(20)),
        (4, bytes(12)),
    ]
    pieces_df = split_into_pieces(
        spark.createDataFrame(rows, "doc_id long, ids binary"), capacity=8, end_id=1
    )
    sequences = (
        assemble_sequences(pack_pieces(pieces_df, 8), 8, pad_id=9)
        .orderBy("sequence_id")
        .collect()
    )
    assert [np.frombuffer(row.ids, ID_TYPE).tolist() for row in sequences] == [
        [10, 11, 12, 13, 14, 15, 16, 17],
        [18, 19, 20, 21, 22, 23, 1, 1],
        [0, 0, 0, 0, 0, 1, 9, 9],
        [0, 0, 0, 1],
    ]
    assert sequences[1].pieces == [(0, 7, 1, 8), (7, 1, 2, 0)]
