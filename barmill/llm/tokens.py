"""Tokenize documents, using a cache to encode each distinct word once per worker.

A document's ``ids`` are packed into one binary value of little-endian uint32s, the format training loaders read.
"""

import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructType
from tokenizers import Tokenizer

from barmill.llm.batches import (
    split_bytes,
    flatten_bytes,
    cache_per_worker,
    split_batches_by_size,
)
from barmill.session import pickle_module_by_value

pickle_module_by_value(__name__)

ID_TYPE = np.dtype("<u4")
BATCH_BYTES = 4 << 20
_CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 1024

_WHITESPACE_BYTES = [
    chr(code).encode() for code in range(0x3001) if chr(code).isspace()
]
_PROBE_TEXT = " It's  a\nsmall probe:\n\n 12 words, or so. "

Encode = Callable[[list[str]], list[list[int]]]


def read_vocabulary(path: str) -> str:
    """Read a tokenizer file. Relative paths are resolved against ``$TOKENIZER_DIR`` if it is set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")


def _word_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: at text boundaries, where whitespace starts, and between a letter and a period or comma."""
    delimiter_offsets = np.flatnonzero(
        (data == ord(" "))
        | (data == ord("\n"))
        | (data == ord("."))
        | (data == ord(","))
    )
    prev_byte = data.take(delimiter_offsets - 1, mode="clip")
    second_prev_byte = data.take(delimiter_offsets - 2, mode="clip")
    is_whitespace_suffix = np.zeros((256, 256), bool)
    for space in _WHITESPACE_BYTES:
        is_whitespace_suffix[
            space[-2] if len(space) > 1 else slice(None), space[-1]
        ] = True
    after_letter = ((prev_byte | 32) >= ord("a")) & ((prev_byte | 32) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[delimiter_offsets] = np.where(
        data[delimiter_offsets] <= ord(" "),
        ~is_whitespace_suffix[second_prev_byte, prev_byte],
        after_letter,
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def is_one_word(text: str) -> bool:
    """Return whether ``CachedWordEncoder`` leaves ``text`` unsplit in any context, as special tokens require."""
    return len(_word_bounds(*flatten_bytes(pa.array([f"a{text}"])))) == 2


def _encode_each(encode: Encode, texts: pa.Array) -> pa.Array:
    chunks = [pa.array([], pa.binary())]
    for start in range(0, len(texts), _WORDS_PER_CALL):
        batch = texts.slice(start, _WORDS_PER_CALL).cast(pa.string()).fill_null("")
        ids = pa.array(encode(batch.to_pylist()), pa.list_(pa.uint32()))
        chunks.append(
            split_bytes(ids.values.to_numpy().astype(ID_TYPE), ids.offsets.to_numpy())
        )
    return pa.concat_arrays(chunks)


class CachedWordEncoder:
    """Encode texts word by word, with a cache that is cleared once it exceeds ``capacity`` bytes.

    A word ends before the following whitespace, period or comma. Tokens from ``encode`` must not span that boundary.
    """

    def __init__(self, encode: Encode, capacity: int = _CACHE_BYTES) -> None:
        self._encode, self._capacity = encode, capacity
        self._words = self._ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, treating nulls as empty strings."""
        data, offsets = flatten_bytes(texts)
        word_offsets = _word_bounds(data, offsets)
        words = split_bytes(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return split_bytes(ids, id_offsets[np.searchsorted(word_offsets, offsets)])

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > self._capacity:
            self._words = self._ids = pa.array([], pa.binary())
        word_indices = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = np.flatnonzero(
            word_indices.is_valid()
        )
        is_cache_miss = cache_indices < 0
        cache_indices[is_cache_miss] = len(self._words) + np.arange(
            np.count_nonzero(is_cache_miss)
        )
        new_words = words.filter(is_cache_miss)
        self._ids = pa.concat_arrays([self._ids, _encode_each(self._encode, new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)


class _LibraryTokenizer:
    """Wrapper around ``tokenizers.Tokenizer`` that does not pad, truncate or add special tokens."""

    def __init__(self, vocabulary: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocab_items = self._tokenizer.get_vocab().items() if suffix else ()
        self._word_ends = frozenset(
            token_id for token, token_id in vocab_items if token.endswith(suffix)
        )
        self.specials = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Return the token ids of each text."""
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Like ``encode``, but join alphabetic words into one text for speed if tokens have end-of-word markers."""
        alpha_mask = (
            [word.lstrip(" \n").isalpha() for word in words] if self._word_ends else []
        )
        (ids,) = self.encode([" ".join(compress(words, alpha_mask))])
        end_offsets = [
            end for end, token_id in enumerate(ids, 1) if token_id in self._word_ends
        ]
        if not end_offsets or len(end_offsets) != sum(alpha_mask):
            return self.encode(words)
        alpha_ids = (
            ids[start:end] for start, end in zip([0, *end_offsets], end_offsets)
        )
        other_ids = iter(
            self.encode(
                [word for word, is_alpha in zip(words, alpha_mask) if not is_alpha]
            )
        )
        return [next(alpha_ids if is_alpha else other_ids) for is_alpha in alpha_mask]


def _build_library_encoder(vocabulary: str) -> Callable[[pa.Array], pa.Array]:
    tokenizer = _LibraryTokenizer(vocabulary)
    probe = pa.array([_PROBE_TEXT])
    word_encoder = CachedWordEncoder(tokenizer.encode_words)
    text_encoder = partial(_encode_each, tokenizer.encode)
    return (
        word_encoder
        if word_encoder(probe) == text_encoder(probe)
        and all(map(is_one_word, tokenizer.specials))
        else text_encoder
    )


def tokenize(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, using a ``tokenizers`` file and adding no special tokens.

    Null or empty text produces no tokens. Null and duplicate document ids pass through, and other columns are
    ignored. Falls back to encoding whole texts if word-by-word encoding changes the result for a probe text.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, _build_library_encoder, read_vocabulary(vocabulary_path)
    )

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": get_encoder()(batch["text"])}
            )

    texts = docs.select("doc_id", "text")
    return texts.mapInArrow(
        encode_texts, StructType([texts.schema[0]]).add("ids", BinaryType())
    )
