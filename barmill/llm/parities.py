"""Parity bitmaps that bound the overlap of two sets using a tenth of their memory (Sandes et al., 2020).

Each element flips one bit. Common elements cancel out, so the Hamming distance between two bitmaps is a lower bound
on the size of the sets' symmetric difference. Filtering on this bound produces no false negatives.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from barmill.llm.batches import lengths_to_offsets
from barmill.session import pickle_module_by_value

pickle_module_by_value(__name__)

_ELEMENTS_PER_WORD = 16
_MIN_WORDS = 16
_WORDS_PER_BATCH = 1 << 17


def build_parity_bitmaps(codes: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build one bitmap per set of hashes. Widths in 64-bit words are powers of two, so bitmaps can be XOR-folded."""
    sizes = np.diff(offsets)
    widths = 1 << np.ceil(
        np.log2(np.maximum(sizes / _ELEMENTS_PER_WORD, _MIN_WORDS))
    ).astype(np.int64)
    starts = lengths_to_offsets(widths)
    words = np.zeros(starts[-1], np.int64)
    word_indices = np.repeat(starts[:-1], sizes) + (
        codes >> 6 & np.repeat(widths - 1, sizes)
    )
    np.bitwise_xor.at(words, word_indices, 1 << (codes & 63))
    return pa.ListArray.from_arrays(starts, words)


def symmetric_difference_lower_bounds(
    left: pa.ListArray,
    left_rows: np.ndarray,
    right: pa.ListArray,
    right_rows: np.ndarray,
) -> np.ndarray:
    """Return a lower bound on the symmetric difference size for each ``left[left_rows]``, ``right[right_rows]`` pair."""

    def fold_bitmaps(
        bitmaps: pa.ListArray, rows: np.ndarray, width: int, target_width: int
    ) -> np.ndarray:
        words = sliding_window_view(bitmaps.values.to_numpy().view(np.uint64), width)[
            bitmaps.offsets.to_numpy()[rows]
        ]
        return (
            words
            if width == target_width
            else np.bitwise_xor.reduce(
                words.reshape(len(rows), -1, target_width), axis=1
            )
        )

    width_keys = (
        left.value_lengths().to_numpy().astype(np.int64)[left_rows] << 32
        | right.value_lengths().to_numpy()[right_rows]
    )
    distances = np.zeros(len(left_rows), np.int64)
    for width_key in np.unique(width_keys).tolist():
        widths = divmod(width_key, 1 << 32)
        pair_indices = np.flatnonzero(width_keys == width_key)
        target_width, batch_size = min(widths), max(1, _WORDS_PER_BATCH // max(widths))
        for batch in np.split(
            pair_indices, range(batch_size, len(pair_indices), batch_size)
        ):
            diff_bits = fold_bitmaps(
                left, left_rows[batch], widths[0], target_width
            ) ^ fold_bitmaps(right, right_rows[batch], widths[1], target_width)
            distances[batch] = np.bitwise_count(diff_bits).sum(axis=1)
    return distances
