"""Run-length index (r-index; Gagie, Navarro and Prezza, 2018) for finding repeats in one shard of text.

The Burrows-Wheeler transform (BWT) of repetitive text has few runs of equal symbols. The index stores those runs and
samples the suffix array only at run boundaries. That is enough for matching statistics: within a run, adjacent
suffixes are preceded by the same symbol, so their match length is that of the previous text position minus one.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from barmill.llm.batches import flatten_bytes, run_bounds
from barmill.session import pickle_module_by_value

pickle_module_by_value(__name__)

_END, _SEPARATOR, _FIRST_BYTE = range(3)
_SYMBOL_BITS = 9
_SYMBOLS_PER_BATCH = 1 << 19


def _sort_with_indices(
    keys: np.ndarray, key_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their indices. When both fit in an int64, a packed sort is faster than ``argsort``."""
    index_bits = len(keys).bit_length()
    if key_bits + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling over the tied groups. The text must end with a unique 0 sentinel."""
    size = len(symbols)
    rank_bits = len(symbols).bit_length()
    prefix_length = 4
    keys = np.zeros(size, np.int64)
    key_bits = prefix_length * _SYMBOL_BITS
    for offset in range(min(prefix_length, size)):
        keys <<= _SYMBOL_BITS
        keys[: size - offset] |= symbols[offset:]
    suffixes, ranks = np.empty((2, size), np.int32)
    tied = slots = np.arange(size)
    while len(tied):
        keys, order = _sort_with_indices(keys, key_bits)
        bounds = run_bounds(keys)
        sizes = np.diff(bounds)
        tied = tied[order]
        group_ranks = np.repeat(slots[bounds[:-1]], sizes)
        ranks[tied] = group_ranks
        is_tied = np.repeat(sizes > 1, sizes)
        tied, slots = tied[is_tied], slots[is_tied]
        keys = group_ranks[is_tied] << rank_bits | ranks[tied + prefix_length]
        key_bits = 2 * rank_bits
        prefix_length *= 2
    suffixes[ranks] = np.arange(size)
    return suffixes


def _common_prefix_lengths(
    symbols: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix pair, comparing in blocks of increasing width."""
    lengths, active_pairs, width = (
        np.zeros(len(left_starts), np.int64),
        np.arange(len(left_starts)),
        2,
    )
    while len(active_pairs):
        width = max(1, min(2 * width, _SYMBOLS_PER_BATCH // len(active_pairs)))
        offsets = lengths[active_pairs, None] + np.arange(width)
        left, right = (
            symbols.take(starts[active_pairs, None] + offsets, mode="clip")
            for starts in (left_starts, right_starts)
        )
        mismatches = left != right
        has_mismatch = mismatches.any(axis=1)
        lengths[active_pairs] += np.where(
            has_mismatch, mismatches.argmax(axis=1), width
        )
        active_pairs = active_pairs[~has_mismatch]
    return lengths


@dataclass(frozen=True)
class RunIndex:
    """Run-length encoded BWT: each run's symbol, length, and the text positions of its first and last suffix."""

    heads: np.ndarray
    lengths: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray

    @classmethod
    def build(cls, symbols: np.ndarray) -> "RunIndex":
        """Build the index of a text that ends with a unique 0 sentinel. The full suffix array is discarded."""
        suffixes = build_suffix_array(symbols)
        bwt = symbols[suffixes - 1]
        bounds = run_bounds(bwt)
        return cls(
            bwt[bounds[:-1]],
            np.diff(bounds),
            suffixes[bounds[:-1]],
            suffixes[bounds[1:] - 1],
        )

    def matching_statistics(self, symbols: np.ndarray) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each position of the indexed text.

        LCPs are computed only at run boundaries. A running maximum propagates each match end to later positions.
        """
        prev_samples = self.last_samples[:-1]
        next_samples = self.first_samples[1:]
        lcp = _common_prefix_lengths(symbols, prev_samples, next_samples)
        positions = np.arange(len(symbols))
        ends = positions.copy()
        ends[next_samples] = next_samples + lcp
        ends[prev_samples] = np.maximum(ends[prev_samples], prev_samples + lcp)
        return np.maximum.accumulate(ends) - positions


def find_long_matches(
    texts: pa.Array, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start and end of each byte span covered by windows that occur more than once in ``texts``."""
    data, offsets = flatten_bytes(texts)
    symbols = np.append(
        np.insert(data.astype(np.int16) + _FIRST_BYTE, offsets[1:], _SEPARATOR),
        np.int16(_END),
    )
    starts = offsets + np.arange(len(offsets))
    remaining_bytes = np.repeat(starts[1:] - 1, np.diff(starts)) - np.arange(starts[-1])
    match_lengths = np.minimum(
        RunIndex.build(symbols).matching_statistics(symbols)[:-1], remaining_bytes
    )
    range_starts, range_ends = (
        np.flatnonzero(np.diff(match_lengths >= window, prepend=False)).reshape(-1, 2).T
    )
    rows = np.searchsorted(starts, range_starts, "right") - 1
    return rows, range_starts - starts[rows], range_ends - 1 + window - starts[rows]
