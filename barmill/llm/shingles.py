"""Encode word shingles as integers that sort rarest first.

A shingle's code has a 58-bit hash in the low bits and a corpus frequency level in the high bits. For a pair of
documents with a million words each, the probability of a hash collision is about one in 100,000, and a collision
changes a count by one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from barmill.llm.batches import (
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
    split_batches_by_size,
)
from barmill.session import pickle_module_by_value
from barmill.sources.scratch import Workspace

pickle_module_by_value(__name__)

RANKED_SHINGLES_SETTING = "spark.barmill.llm.rankedShingles"
"""Session config: maximum number of frequent shingles assigned a level. Each takes 16 bytes on every Python worker."""

HASH_BITS = 58
BATCH_BYTES = 1 << 20
_COUNTED_BYTES = 4 << 20
_CELLS_PER_SHINGLE = 16
_MIN_SHINGLES = 1 << 18
_RANKED_SHINGLES = 1 << 22
_SAMPLE_BITS = 4
_SHORT_WORD_BYTES = 32
_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def _mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to 64-bit integers in place."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all word hashes and the word count of each text."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())).fill_null(""), " " * 8, ""
    )
    data, offsets = flatten_bytes(padded)
    in_word = (data != ord(" ")) & (data - np.uint8(ord("\t")) > ord("\r") - ord("\t"))
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    lengths = ends - starts
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = _mix(lengths.astype(np.uint64))
    for byte_offset in range(0, _SHORT_WORD_BYTES, 8):
        active_words = (
            np.flatnonzero(lengths > byte_offset) if byte_offset else slice(None)
        )
        block = (
            uint64_view[starts[active_words] + byte_offset]
            & _BYTE_MASKS[np.minimum(lengths[active_words] - byte_offset, 8)]
        )
        hashes[active_words] = _mix(hashes[active_words] ^ block)
    for word in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
        hashes[word] = xxhash.xxh3_64_intdigest(data[starts[word] : ends[word]])
    return hashes, np.diff(np.searchsorted(starts, offsets))


def build_shingle_sets(
    texts: pa.Array, shingle_size: int, levels: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle codes in one flat array, with the offsets that delimit them.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_size`` words yields
    one shingle, and a null or blank text yields none.
    """
    hashes, word_counts = _hash_words(texts)
    # Zero-pad each text so that a short one still fills a single shingle.
    starts = lengths_to_offsets(word_counts + shingle_size)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = hashes
    codes = padded[:-shingle_size].copy()
    for word_offset in range(1, shingle_size):
        codes *= np.uint64(0x9E3779B97F4A7C15)
        codes += padded[word_offset : word_offset - shingle_size]
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    codes = (
        codes[concat_ranges(starts[:-1], shingle_counts)] >> np.uint64(64 - HASH_BITS)
    ).view(np.int64)
    if levels is not None:
        codes |= levels[codes & (len(levels) - 1)].astype(np.int64) << HASH_BITS

    offsets = lengths_to_offsets(shingle_counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        codes[start:end].sort()
    is_new = np.ones(len(codes) + 1, bool)
    is_new[1:-1] = codes[1:] != codes[:-1]
    is_new[offsets] = True
    distinct_indices = np.flatnonzero(is_new)
    return codes[distinct_indices[:-1]], np.searchsorted(distinct_indices, offsets)


def compute_frequency_levels(docs: DataFrame, shingle_size: int) -> np.ndarray:
    """Build a bounded lookup table that maps the most frequent shingles to a level, their log document frequency.

    Shingles that recur within a batch of a few megabytes are always counted. Other occurrences are sampled at 1 in 16,
    so most unique shingles are never shuffled, while one shared by a few dozen documents is still detected across
    batches. The table only determines shingle order; the join is exact under any order.
    """

    def count_recurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", _COUNTED_BYTES):
            parts = split_batches_by_size([batch], "text", BATCH_BYTES)
            codes = np.sort(
                np.concatenate(
                    [
                        build_shingle_sets(part["text"], shingle_size)[0]
                        for part in parts
                    ]
                )
            )
            bounds = run_bounds(codes)
            codes = codes[bounds[:-1]]
            doc_counts = np.diff(bounds)
            sample_hashes = codes.view(np.uint64) * np.uint64(
                xxhash.xxh3_64_intdigest(codes) | 1
            )
            keep_mask = (doc_counts > 1) | (
                sample_hashes >> np.uint64(64 - _SAMPLE_BITS) == 0
            )
            yield pa.record_batch(
                {"code": codes[keep_mask], "documents": doc_counts[keep_mask]}
            )

    max_shingles = int(
        docs.sparkSession.conf.get(RANKED_SHINGLES_SETTING, str(_RANKED_SHINGLES))
    )
    counts = docs.select("text").mapInArrow(
        count_recurring, "code long, documents long"
    )
    max_level = 2 ** (63 - HASH_BITS) - 1
    estimate_sql = f"sum(IF(documents = 1, {1 << _SAMPLE_BITS}, documents))"
    level = expr(f"CAST(least(log2({estimate_sql}), {max_level}) AS TINYINT) AS level")
    shingle_levels = (
        counts.groupBy("code")
        .agg(level, F.sum("documents").alias("seen"))
        .filter("seen > 1")
        .drop("seen")
    )
    with Workspace() as workspace:
        ranked = workspace.table(shingle_levels, "frequencies")
        min_level, total = 0, 0
        for level, num_shingles in sorted(
            ranked.groupBy("level").count().collect(), reverse=True
        ):
            total += num_shingles
            if total > max_shingles:
                min_level = level + 1
                break
        frequent = ranked.filter(col("level") >= min_level).toArrow()
    levels = np.zeros(
        _CELLS_PER_SHINGLE << (max(len(frequent), _MIN_SHINGLES) - 1).bit_length(),
        np.int8,
    )
    np.maximum.at(
        levels,
        frequent["code"].to_numpy() & (len(levels) - 1),
        frequent["level"].to_numpy(),
    )
    return levels
