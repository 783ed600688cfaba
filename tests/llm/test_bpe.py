"""Tests for the backtracking BPE encoder, using the tokenizers library as the reference."""

import hashlib
import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barmill.llm import bpe, queries
from barmill.llm.tokens import ID_TYPE, CachedWordEncoder, read_vocabulary, tokenize
from barmill.session import session_settings
from tests.llm.corpora import (
    to_multiset,
    write_data_dir,
    make_document_table,
    documents,
    read_documents,
    make_edge_case_documents,
    random_text,
)

TEXT_FRAGMENTS = [
    *" \n\t.,'1aé=\xa0 　\x1c\x85😀՘",
    "  ",
    "'s",
    "the",
    "aaaa",
    "<|endoftext|>",
    "<|endoftext",
]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
    max_size=6,
)


@pytest.fixture(scope="module")
def codec():
    return bpe.BpeCodec(read_vocabulary(queries.BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_vocabulary(queries.BYTE_VOCABULARY))


def pack_token_ids(ids):
    return np.array(ids, ID_TYPE).tobytes()


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS)
def test_encode_matches_reference(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        pack_token_ids(library.encode(text).ids) for text in texts
    ]
    assert codec.decode(ids).to_pylist() == texts


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_000, 50_300)))
def test_decode_matches_reference(codec, library, ids):
    assert codec.decode(pa.array([pack_token_ids(ids)])).to_pylist() == [
        library.decode(ids, skip_special_tokens=False)
    ]


@pytest.mark.parametrize("name", [queries.WORD_VOCABULARY, queries.BYTE_VOCABULARY])
def test_per_word_tokenization_matches_reference(spark, name):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_str(read_vocabulary(name))
    fragments = [
        *TEXT_FRAGMENTS,
        *"İΣßǅʼ\u0301\u0958漢",
        " word",
        "\nWord",
        "<|ENDOFTEXT|>",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 12)))
        for doc_id in range(3000)
    ]
    expected = [
        (doc_id, pack_token_ids(tokenizer.encode(text, add_special_tokens=False).ids))
        for doc_id, text in rows
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        assert to_multiset(
            tokenize(documents(spark, rows).coalesce(1), name)
        ) == to_multiset(expected)


def test_encodes_very_long_words_without_splitting(codec, library):
    words = [
        "a" * 100_001,
        "=" * 5000,
        " " * 50_000,
        random_text(20_000, 0).replace(" ", ""),
        "0123456789" * 5000,
    ]
    assert codec.encode(pa.array(words)).to_pylist() == [
        pack_token_ids(library.encode(word).ids) for word in words
    ]


def test_never_emits_tokens_unreachable_by_merges():
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    spec = {
        "model": {"vocab": vocabulary, "merges": ["b c", "a b", "ab c"]},
        "added_tokens": [],
    }
    assert bpe.BpeCodec(json.dumps(spec)).encode(
        pa.array(["abc", "abab"])
    ).to_pylist() == [pack_token_ids([0, 3]), pack_token_ids([4, 4])]


def test_word_cache_encodes_each_word_once_and_evicts_when_full():
    cache_misses = []
    encoder = CachedWordEncoder(
        lambda words: cache_misses.extend(words) or [[len(word)] for word in words],
        capacity=100,
    )
    assert encoder(pa.array(["a bb bb", None])).to_pylist() == [
        pack_token_ids([1, 3, 3]),
        b"",
    ]
    encoder(pa.array(["a bb " + "c" * 100]))
    encoder(pa.array(["a"]))
    assert cache_misses == ["a", " bb", " " + "c" * 100, "a"]


@pytest.mark.parametrize("empty", [False, True])
def test_round_trip_query_matches_reference(spark, folder, small_dir, library, empty):
    rows = [] if empty else read_documents(small_dir) + make_edge_case_documents()
    expected = []
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        expected.append(
            (
                doc_id,
                len(ids),
                *(
                    hashlib.sha256(data).hexdigest()
                    for data in (pack_token_ids(ids), decoded)
                ),
            )
        )
    assert to_multiset(
        queries.token_round_trip(
            spark, write_data_dir(folder, documents=make_document_table(rows))
        )
    ) == to_multiset(expected)


def test_encoded_ids_decode_to_original_text(spark):
    rows = [(1, "It's a test."), (None, "é😀")]
    encoded = bpe.encode(documents(spark, rows).coalesce(1), queries.BYTE_VOCABULARY)
    assert to_multiset(bpe.decode(encoded, queries.BYTE_VOCABULARY)) == to_multiset(
        rows
    )


def test_rejects_non_byte_level_vocabulary(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents(spark, []), queries.WORD_VOCABULARY)
