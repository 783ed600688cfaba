"""Byte-level BPE encoding by longest-match backtracking, and decoding through an offset table.

A token sequence equals the output of rank-ordered merging if and only if every adjacent pair is compatible, meaning
that re-encoding leaves it unchanged. The encoder therefore takes the longest token compatible with the previous one
and backtracks if there is none. Failed positions are memoized, so time is linear even for a multi-megabyte word.
"""

import json
import math
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Regex, pre_tokenizers

from barmill.llm.batches import (
    split_bytes,
    flatten_bytes,
    cache_per_worker,
    split_batches_by_size,
)
from barmill.llm.tokens import (
    BATCH_BYTES,
    ID_TYPE,
    CachedWordEncoder,
    is_one_word,
    read_vocabulary,
)
from barmill.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Pre-tokenization pattern that byte-level vocabularies are trained with. No token spans two matches.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PAIR_CACHE_SIZE = 1 << 17


def _build_unicode_to_byte_map() -> dict[int, int]:
    """Map vocabulary code points to bytes. Visible bytes represent themselves; the rest use U+0100 onwards."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {
        **{byte: byte for byte in visible},
        **{256 + index: byte for index, byte in enumerate(remapped)},
    }


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in spec["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
        *(not is_one_word(token["content"]) for token in spec["added_tokens"]),
    ]
    if (
        model["type"],
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    ) != ("BPE", "ByteLevel", True) or any(unsupported):
        raise ValueError("only plain byte-level BPE vocabularies are supported")


class BpeCodec:
    """Encoder and decoder for one vocabulary. Bytes are stored as Latin-1 strings for Aho-Corasick matching."""

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        unicode_to_byte = _build_unicode_to_byte_map()
        ids = spec["model"]["vocab"]
        token_texts = {
            token: name.translate(unicode_to_byte) for name, token in ids.items()
        }
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]

        self._ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }
        # Maps each reachable token to (merge rank, left token, right token). Single bytes rank before all merges.
        self._origin = {
            token: (-1, token, token)
            for token, text in token_texts.items()
            if len(text) == 1
        }
        for rank, (left, right) in enumerate(merges):
            pair = ids[left], ids[right]
            if all(token in self._origin for token in pair) and self._stay_apart(
                *pair, until=rank
            ):
                self._origin.setdefault(ids[left + right], (rank, *pair))
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

        # A match is (token, length, next shorter match at the same start). Tokens are matched in reverse
        # because the automaton reports matches by end position.
        self._automaton = ahocorasick.Automaton()
        for token in sorted(self._origin, key=lambda token: len(token_texts[token])):
            reversed_text = token_texts[token][::-1]
            prefixes = (
                self._automaton.get(reversed_text[start:], None)
                for start in range(1, len(reversed_text))
            )
            self._automaton.add_word(
                reversed_text,
                (token, len(reversed_text), next(filter(None, prefixes), None)),
            )
        self._automaton.make_automaton()

        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        special_pattern = (
            "|".join(map(regex.escape, sorted(self._special, key=len, reverse=True)))
            or "(?!)"
        )
        self._split_special = regex.compile(f"({special_pattern})").split
        self._split_known = regex.compile(_SPLIT_PATTERN).findall
        self._split_recent = pre_tokenizers.Split(
            Regex(_SPLIT_PATTERN), "isolated"
        ).pre_tokenize_str
        self.encode = CachedWordEncoder(
            lambda words: [self._encode_text(word) for word in words]
        )

        contents = {
            token: text.encode("latin-1") for token, text in token_texts.items()
        }
        contents |= {token: text.encode() for text, token in self._special.items()}
        # Store all token bytes in one buffer with an offset table. Unknown ids map to the empty last entry.
        self._contents = pa.array(
            [contents.get(token, b"") for token in range(max(contents) + 2)],
            pa.large_binary(),
        )

    def _stay_apart(self, left: int, right: int, until: float = math.inf) -> bool:
        """Check that no merge ranked below ``until`` crosses the token boundary, undoing merges latest first."""
        while self._ranks.get((left, right), math.inf) >= until:
            left_rank, _, left_suffix = self._origin[left]
            right_rank, right_prefix, _ = self._origin[right]
            if left_rank > right_rank:
                left, until = left_suffix, left_rank
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so a merge across the boundary wins the tie.
                right, until = right_prefix, right_rank + 1
            else:
                return True
        return False

    def _split(self, text: str) -> list[str]:
        # Regex engines disagree on recently added Unicode characters, so defer to the tokenizers engine for those.
        if not text.isprintable() and "Cn" in map(unicodedata.category, text):
            return [piece for piece, _ in self._split_recent(text)]
        return self._split_known(text)

    def _encode_text(self, text: str) -> list[int]:
        tokens = []
        for part in self._split_special(text):
            if part in self._special:
                tokens.append(self._special[part])
            else:
                for piece in self._split(part):
                    tokens += self._encode_piece(piece.encode().decode("latin-1"))
        return tokens

    def _encode_piece(self, piece: str) -> list[int]:
        # Positions count the remaining bytes. At each position, the automaton reports the longest match first.
        remaining = len(piece)
        longest_matches: list[tuple | None] = [None] * (remaining + 1)
        for end, match in self._automaton.iter(piece[::-1]):
            if not longest_matches[end + 1]:
                longest_matches[end + 1] = match
        stack = []
        failed_positions = set()
        is_compatible = self._compatible
        match = longest_matches[remaining]
        while remaining:
            if not match:
                failed_positions.add(remaining)
                _, length, match = stack.pop()
                remaining += length
            elif remaining - match[1] in failed_positions or (
                stack and not is_compatible(stack[-1][0], match[0])
            ):
                match = match[2]
            else:
                stack.append(match)
                remaining -= match[1]
                match = longest_matches[remaining]
        return [match[0] for match in stack]

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each packed sequence of token ids to text."""
        data, offsets = flatten_bytes(ids)
        text_bytes, token_offsets = flatten_bytes(
            self._contents.take(np.minimum(data.view(ID_TYPE), len(self._contents) - 1))
        )
        texts = split_bytes(text_bytes, token_offsets[offsets // ID_TYPE.itemsize])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )


def encode(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Tokenize each row with BPE and return ``doc_id`` and ``ids``. Special token text is encoded as its token id.

    Null or empty text produces no tokens, and text is never truncated. Null and duplicate document ids pass through,
    other columns are ignored, and empty input produces empty output.
    """
    return _apply_codec(
        docs,
        "text",
        vocabulary_path,
        lambda codec, texts: [codec.encode(texts)],
        "ids binary",
    )


def decode(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """Return ``doc_id`` and decoded ``text``. Null becomes empty, invalid UTF-8 U+FFFD; unknown ids are skipped."""
    return _apply_codec(
        encoded,
        "ids",
        vocabulary_path,
        lambda codec, ids: [codec.decode(ids)],
        "text string",
    )


def round_trip(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass, returning ``doc_id``, ``ids`` and the decoded ``text``."""

    def encode_and_decode(codec: BpeCodec, texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    return _apply_codec(
        docs, "text", vocabulary_path, encode_and_decode, "ids binary, text string"
    )


def _apply_codec(
    df: DataFrame,
    column: str,
    vocabulary_path: str,
    transform: Callable[[BpeCodec, pa.Array], list[pa.Array]],
    output_ddl: str,
) -> DataFrame:
    vocabulary = read_vocabulary(vocabulary_path)
    _check_supported(json.loads(vocabulary))
    get_codec = cache_per_worker(df.sparkSession, BpeCodec, vocabulary)
    input_df = df.select("doc_id", column)
    schema = StructType([input_df.schema[0], *StructType.fromDDL(output_ddl)])

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, column, BATCH_BYTES):
            yield pa.record_batch(
                [batch["doc_id"], *transform(get_codec(), batch[column])], schema.names
            )

    return input_df.mapInArrow(transform_batches, schema)
